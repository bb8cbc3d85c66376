"""Tests for fuzzy line deduplication against an all-pairs reference."""

import random
import re
import unicodedata
from itertools import combinations, compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyglass.llm import edit_distance, simhash
from tallyglass.llm.edit_distance import levenshtein, within_distance
from tallyglass.llm.lines import LineDedup
from tallyglass.llm.queries import tables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    are_similar,
    create_corpus,
    apply_word_edits,
    apply_character_edits,
    assign_random_ids,
    generate_words,
    reference_connected_components,
)
from tests.support import assert_rows, get_sample_data_dir

SHORT_TEXTS = st.text("ab é", max_size=25)


def fingerprints(lines: list[str]) -> np.ndarray:
    words = simhash.normalised_words(pa.array(lines))
    return simhash.simhashes(
        words.counts, words.hashes(), words.lengths, LineDedup().blocks
    )


def extract_blocks(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int32)[:, 2 * simhash.DENSE_PARTS :]


def are_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    radius_masks = [
        LineDedup()._within_radius(left[:, :num_parts], right[:, :num_parts])
        for num_parts in (1, simhash.DENSE_PARTS)
    ]
    return (extract_blocks(left) == extract_blocks(right)).any(axis=1) & np.all(
        radius_masks, axis=0
    )


def normalise_line(line: str) -> str:
    chars = (
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in re.sub("[0-9]", "0", line)
    )
    return " ".join("".join(chars).split())


def expected_texts(texts: dict, dedup: LineDedup) -> list[tuple]:
    lines = {
        (doc_id, line_number): line
        for doc_id in sorted(texts)
        for line_number, line in enumerate((texts[doc_id] or "").split("\n"))
    }
    normalised = {key: normalise_line(line) for key, line in lines.items()}
    first_seen = {}
    for key, line in normalised.items():
        if line:
            first_seen.setdefault(line, key)
    pairs, hashes = combinations(first_seen, 2), fingerprints(list(first_seen))
    if not dedup.exact:
        pairs = compress(
            pairs,
            are_candidates(
                *(hashes[indices] for indices in np.triu_indices(len(first_seen), 1))
            ),
        )
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in pairs
        if are_similar(a, b, dedup.similarity)
    ]
    representatives = set(
        reference_connected_components(first_seen.values(), edges).values()
    )
    rows = []
    for doc_id, text in texts.items():
        line_keys = [key for key in lines if key[0] == doc_id]
        retained_lines = [
            lines[key]
            for key in line_keys
            if key in representatives or not normalised[key]
        ]
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(line_keys) - len(retained_lines),
            )
        )
    return rows


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(1)
    base_words = generate_words(rng, 50)
    words_to_permute = generate_words(rng, 12)
    long_line = generate_words(rng, 3000)
    lines = [
        *(apply_word_edits(rng, base_words, rng.randrange(8)) for _ in range(120)),
        # SimHash ignores word order, so these share a fingerprint, but most exceed the edit distance limit.
        *(
            words_to_permute[:8] + rng.sample(words_to_permute[8:], 4)
            for _ in range(15)
        ),
        *(rng.sample(words_to_permute, 12) for _ in range(15)),
        *(generate_words(rng, rng.randrange(30)) for _ in range(80)),
        *[["Share", "this", "page"]] * 30,
        long_line,
        apply_word_edits(rng, long_line, 9),
    ]
    rng.shuffle(lines)
    documents = [
        "\n".join(map(" ".join, lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    return assign_random_ids([*documents, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])


def test_keeps_one_line_per_connected_component(spark, texts):
    docs_df = create_corpus(spark, texts)
    deduped_df = LineDedup(exact=True).remove(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "n_removed_lines"]
    assert_rows(
        deduped_df.select("doc_id", "text", "n_removed_lines"),
        expected_texts(texts, LineDedup(exact=True)),
    )


def test_exact_mode_matches_reference_with_skewed_buckets(spark, as_if_huge, texts):
    dedup = LineDedup(blocks=4, tile_lines=2, exact=True)
    deduped_df = dedup.remove(create_corpus(spark, texts, False))
    assert_rows(
        deduped_df.select("doc_id", "text", "n_removed_lines"),
        expected_texts(texts, dedup),
    )


def test_links_similar_pairs_sharing_a_block_with_skewed_buckets(spark, texts):
    dedup = LineDedup(tile_lines=3)
    deduped_df = dedup.remove(create_corpus(spark, texts))
    assert_rows(
        deduped_df.select("doc_id", "text", "n_removed_lines"),
        expected_texts(texts, dedup),
    )


def test_simhash_blocking_reaches_90_percent_recall_against_exact_join(spark):
    docs_df = tables.DOCUMENTS.scan(spark, get_sample_data_dir("sf0.1"))
    lines = [
        line
        for (text,) in docs_df.select("text").collect()
        for line in text.split("\n")
    ]
    nonempty_lines = list(
        filter(
            None,
            simhash.normalised_text(
                simhash.normalised_words(pa.array(lines))
            ).to_pylist(),
        )
    )
    removed_counts = [
        LineDedup(exact=exact).remove(docs_df, "n").groupBy().sum("n").first()[0]
        for exact in (False, True)
    ]
    approx_merges, exact_merges = (
        count - (len(nonempty_lines) - len(set(nonempty_lines)))
        for count in removed_counts
    )
    assert 2_000 < 0.9 * exact_merges <= approx_merges <= exact_merges


def test_digit_and_symbol_normalisation_can_be_disabled(spark):
    texts = {1: "2019 | 1,204 | 37.5\nx+y", 2: "2020 | 8,911 | 12.0\nx-y\nX+Y"}
    deduped_df = LineDedup(fold_digits=False, drop_symbols=False).remove(
        create_corpus(spark, texts, False)
    )
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(1, texts[1]), (2, "2020 | 8,911 | 12.0\nx-y")],
    )


def test_removes_near_duplicates_only_at_or_above_similarity_threshold(spark):
    # The lines and typos are synthetic.
    rng, lines = random.Random(7), []
    for num_words in [2, 3, 5, 8, 12, 20, 50, 120] * 2:
        line = " ".join(generate_words(rng, num_words))
        max_edits = len(line) * 15 // 100
        evenly_edited = "".join(
            "x" if pos % 6 == 2 and pos < 6 * max_edits else char
            for pos, char in enumerate(line)
        )
        lines += [
            line,
            evenly_edited,
            apply_character_edits(rng, line, max_edits),
            "z" * (max_edits + 1) + line[max_edits + 1 :],
        ]
    texts = assign_random_ids(lines)
    deduped_df = LineDedup(exact=True).remove(create_corpus(spark, texts, False))
    assert_rows(
        deduped_df.select("doc_id", "text", "n_removed_lines"),
        expected_texts(texts, LineDedup(exact=True)),
    )


def test_detects_duplicates_despite_case_digits_punctuation_and_typos(spark):
    paragraph = " ".join(generate_words(random.Random(2), 200))
    texts = {
        1: f"© 2021 Émile's Shop\n\n{paragraph}",
        2: f"Own words\n---\n2024 ÉMILE’S  shop!\r\n{paragraph}x\n---",
        3: "own words.",
    }
    deduped_df = (
        LineDedup()
        .remove(create_corpus(spark, texts, False))
        .select("doc_id", "text", "n_removed_lines")
    )
    assert_rows(
        deduped_df, [(1, texts[1], 0), (2, "Own words\n---\n---", 2), (3, "", 1)]
    )


@pytest.mark.parametrize("new_words", [0, 1], ids=["dropped", "replaced"])
@pytest.mark.parametrize(
    ("length", "recall"), [(12, 0.6), (20, 0.9), (50, 0.95), (600, 0.95)]
)
def test_candidate_recall_for_single_word_edits(length, recall, new_words):
    rng = random.Random(3)
    lines = [generate_words(rng, length) for _ in range(500)]
    edited_lines = [
        [*words[:7], *generate_words(rng, new_words), *words[8:]] for words in lines
    ]
    hashes = [
        fingerprints(list(map(" ".join, batch))) for batch in (lines, edited_lines)
    ]
    assert are_candidates(*hashes).mean() > recall
    assert not are_candidates(hashes[0][1:], hashes[0][:-1]).any()


@pytest.mark.parametrize("length", [60, 262, 700])
def test_appending_a_word_preserves_at_least_half_of_the_blocks(length):
    words = generate_words(random.Random(length), length + 20)
    blocks = extract_blocks(
        fingerprints(
            [" ".join(words[:stop]) for stop in range(length - 20, length + 20)]
        )
    )
    assert (blocks[1:] == blocks[:-1]).mean(axis=1).min() >= 0.5


def test_block_sample_size_prevents_bucket_skew_from_common_words(monkeypatch):
    rng = random.Random(6)
    lines = [" ".join(["the", "of", *generate_words(rng, 5)]) for _ in range(2000)]

    def get_max_bucket_size() -> int:
        return max(
            np.unique_counts(block).counts.max()
            for block in extract_blocks(fingerprints(lines)).T
        )

    assert get_max_bucket_size() <= 3
    monkeypatch.setattr(simhash, "_JURY_LETTERS", 1)
    assert get_max_bucket_size() > 30


@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(0, 12))
def test_edit_distance_matches_dynamic_programming_reference(left, right, max_edits):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert levenshtein(left, right) == row[-1]
    assert within_distance(left, right, max_edits) == (row[-1] <= max_edits)


def test_long_near_duplicate_avoids_quadratic_levenshtein(monkeypatch):
    monkeypatch.setattr(
        "tallyglass.llm.edit_distance.levenshtein", lambda *_: pytest.fail("quadratic")
    )
    words = generate_words(random.Random(4), 100_000)
    edited_words = apply_word_edits(random.Random(5), words[:1000] + words[4000:], 500)
    assert within_distance(" ".join(words), " ".join(edited_words), 50_000)


@given(st.lists(st.tuples(SHORT_TEXTS, SHORT_TEXTS, st.integers(0, 20)), max_size=30))
def test_batch_within_distance_matches_pairwise_levenshtein(pairs):
    expected = [
        levenshtein(left, right) <= max_edits for left, right, max_edits in pairs
    ]
    assert edit_distance.batch_within_distance(pairs).tolist() == expected


def test_batch_within_distance_is_exact_at_the_limit_across_lengths():
    # The lines and typos are synthetic.
    rng, pairs = random.Random(10), []
    for num_words in [*range(1, 60), 150, 400, 2_000]:
        line = " ".join(generate_words(rng, num_words))
        num_edits = len(line) // 9 + 1
        for variant in (
            apply_character_edits(rng, line, num_edits),
            line[num_edits:] + "😀" * num_edits,
            "語" * num_edits + line,
            line[:-num_edits],
        ):
            distance = levenshtein(line, variant)
            pairs += [
                (line, variant, distance),
                (variant, line, distance),
                (line, variant, distance - 1),
            ]
    assert edit_distance.batch_within_distance(pairs).tolist() == [
        True,
        True,
        False,
    ] * (len(pairs) // 3)


def test_cell_links_avoids_per_pair_levenshtein(monkeypatch):
    rng = random.Random(11)
    words = generate_words(rng, 40)
    orderings = [rng.sample(words, 40) for _ in range(12)]
    lines = [
        " ".join(variant)
        for ordering in orderings
        for variant in (ordering, [*ordering[1:], ordering[0]])
    ]
    cell_columns = {
        "bucket": [0] * 24,
        "cell": [0] * 24,
        "component": list(range(24)),
        "is_seeker": [True] * 24,
    }
    cell = pa.record_batch(cell_columns | LineDedup()._describe(pa.array(lines))[1])
    monkeypatch.setattr(
        edit_distance, "levenshtein", lambda *_: pytest.fail("one pair at a time")
    )
    assert sorted(zip(*LineDedup()._cell_links(cell))) == [
        (index + 1, index) for index in range(0, 24, 2)
    ]


@given(
    st.lists(st.text("aÉ語😀1 ,«", max_size=12), min_size=1, max_size=8), st.booleans()
)
def test_normalised_lengths_match_normalised_text(lines, drop_symbols):
    words = simhash.normalised_words(pa.array(lines), drop_symbols=drop_symbols)
    assert simhash.normalised_lengths(words).tolist() == list(
        map(len, simhash.normalised_text(words).to_pylist())
    )
