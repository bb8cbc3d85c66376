"""Tests for substring deduplication against an in-memory index of all sliding word windows."""

import random
from collections import defaultdict

import pytest

from tallyglass.llm.substrings import SubstringDedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus,
    apply_word_edits,
    assign_random_ids,
    generate_words,
    spaced_words,
)
from tests.support import assert_rows


def index_window_positions(texts: dict, width: int) -> dict[tuple, list]:
    positions = defaultdict(list)
    for doc_id in sorted(texts):
        words = spaced_words(texts[doc_id])
        for start in range(len(words) - width + 1):
            positions[tuple(words[start : start + width])].append((doc_id, start))
    return positions


def expected_words(texts: dict, width: int) -> list[tuple]:
    duplicates = [
        position
        for positions in index_window_positions(texts, width).values()
        for position in positions[1:]
    ]
    removed = {
        (doc_id, start + offset)
        for doc_id, start in duplicates
        for offset in range(width)
    }
    rows = []
    for doc_id, text in texts.items():
        words = spaced_words(text)
        retained_words = [
            word
            for position, word in enumerate(words)
            if (doc_id, position) not in removed
        ]
        rows.append(
            (
                doc_id,
                len(words),
                len(words) - len(retained_words),
                " ".join(retained_words),
            )
        )
    return rows


def collect_cleaned_words(cleaned_df) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, row.n_removed, " ".join(spaced_words(row.text)))
        for row in cleaned_df.collect()
    ]


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(10)
    passage = generate_words(rng, 70)
    long_doc = generate_words(rng, 10_000)
    documents = [
        *(
            generate_words(rng, rng.randrange(30))
            + passage[rng.randrange(60) :]
            + generate_words(rng, 5)
            for _ in range(40)
        ),
        *(apply_word_edits(rng, passage, 2) for _ in range(10)),
        *(generate_words(rng, 300, vocabulary=2) for _ in range(8)),
        generate_words(rng, 7) * 9,
        ["echo"] * 5000,
        ["ĝ" * 500 + word for word in passage[:21]] * 2,
        long_doc,
        apply_word_edits(rng, long_doc, 30),
    ]
    return assign_random_ids(
        [
            *(rng.choice([" ", "\n", " \t"]).join(words) for words in documents),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )


def test_removes_duplicate_windows_after_first_occurrence(spark, texts):
    docs_df = create_corpus(spark, texts)
    cleaned_df = SubstringDedup().remove(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_words", "n_removed"]
    assert_rows(collect_cleaned_words(cleaned_df), expected_words(texts, 20))


def test_small_shards_do_not_affect_results(spark, as_if_huge, texts):
    cleaned_df = SubstringDedup(width=6, shard_words=300).remove(
        create_corpus(spark, texts, False)
    )
    assert_rows(collect_cleaned_words(cleaned_df), expected_words(texts, 6))


def test_finds_all_occurrences_of_duplicate_phrases(spark, texts):
    occurrences_by_phrase = defaultdict(list)
    for row in (
        SubstringDedup(shard_words=1000)
        .occurrences(create_corpus(spark, texts, False))
        .collect()
    ):
        occurrences_by_phrase[bytes(row.phrase_id)].append(
            (row.doc_id, row.start, row.is_first)
        )
    expected_by_first_position = {
        positions[0]: positions
        for positions in index_window_positions(texts, 20).values()
        if len(positions) > 1
    }
    assert occurrences_by_phrase
    for actual in map(sorted, occurrences_by_phrase.values()):
        assert actual == [
            (*position, i == 0)
            for i, position in enumerate(expected_by_first_position[actual[0][:2]])
        ]


def test_preserves_whitespace_in_retained_text(spark):
    texts = {1: "a b c", 2: "  Start\n\na b\tc end.\n", 3: "a b c", 4: None, 5: "A b c"}
    cleaned_df = SubstringDedup(width=3).remove(create_corpus(spark, texts, False))
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        (texts | {2: "  Start\n\nend.\n", 3: ""}).items(),
    )
