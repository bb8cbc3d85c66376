"""Tests for phrase and proximity search against a brute-force sliding-window reference."""

import random
import re

import pytest

from tallyglass.llm.decontamination import measure_contamination
from tallyglass.llm.positional_index import PositionalIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus,
    apply_word_edits,
    assign_random_ids,
    generate_words,
)
from tests.support import assert_rows, table

ITEM_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_contaminated_positions(
    words: list[str], item_terms: list[str], width: int, slop: int
) -> set[int]:
    contaminated = set()
    for window in {
        tuple(item_terms[start : start + width])
        for start in range(max(len(item_terms) - width + 1, bool(item_terms)))
    }:
        for start in (pos for pos, word in enumerate(words) if word == window[0]):
            lookahead = iter(
                enumerate(words[start : start + len(window) + slop], start)
            )
            positions = [
                next((pos for pos, word in lookahead if word == term), None)
                for term in window
            ]
            contaminated.update(
                range(start, positions[-1] + 1) if None not in positions else ()
            )
    return contaminated


def expected_report(
    texts: dict, items: list, width: int = 13, slop: int = 2
) -> list[tuple]:
    rows = []
    for doc_id, text in texts.items():
        row = [doc_id, len(words := terms(text))]
        for max_slop in (0, slop):
            matches = [
                (
                    item_id,
                    find_contaminated_positions(
                        words, terms(item_text), width, max_slop
                    ),
                )
                for item_id, item_text in items
            ]
            row += [
                len(set().union(*(positions for _, positions in matches))),
                sorted(
                    {item_id for item_id, positions in matches if positions} - {None}
                ),
            ]
        rows.append((*row, row[2] > 0 and 20 * row[2] >= len(words)))
    return rows


@pytest.fixture(scope="module")
def texts_and_items() -> tuple[dict, list]:
    rng = random.Random(2)
    questions = [generate_words(rng, size) for size in (40, 25, 13, 12, 3, 30)] + [
        generate_words(rng, 20, vocabulary=2),
        ["la"] * 50,
    ]
    documents = [
        *(
            generate_words(rng, rng.randrange(400))
            + apply_word_edits(rng, rng.choice(questions), rng.randrange(3))
            for _ in range(60)
        ),
        *(generate_words(rng, 400, vocabulary=2) for _ in range(5)),
        questions[2][:6],
        questions[2][6:],
        questions[2] + generate_words(rng, 247),
        questions[2] + generate_words(rng, 248),
        ["la"] * 3000,
    ]
    texts = assign_random_ids(
        [
            *(rng.choice([" ", ", ", "_"]).join(words).title() for words in documents),
            *EDGE_CASE_TEXTS,
        ]
    )
    items = [
        *zip([10, 9, 100, 3, 3, None, 7, 8], map(" ".join, questions)),
        (11, None),
        (12, "?!"),
        (13, "cödé 語"),
    ]
    return texts, [*items, items[0]]


def test_exact_and_proximity_coverage(spark, texts_and_items):
    texts, items = texts_and_items
    assert_rows(
        measure_contamination(
            create_corpus(spark, texts), table(spark, ITEM_SCHEMA, items)
        ),
        expected_report(texts, items),
    )


def test_persisted_multi_segment_index_is_reusable_across_searches(
    spark, as_if_huge, texts_and_items, tmp_path
):
    texts, items = texts_and_items
    PositionalIndex.build(create_corpus(spark, texts, False), str(tmp_path))
    index = PositionalIndex.load(spark, str(tmp_path))
    assert_rows(
        measure_contamination(index, table(spark, ITEM_SCHEMA, items), width=4, slop=1),
        expected_report(texts, items, 4, 1),
    )
    assert_rows(
        measure_contamination(index, table(spark, ITEM_SCHEMA, [])),
        expected_report(texts, []),
    )


def test_search_returns_word_ranges_with_small_block_size(spark):
    index = PositionalIndex.build(
        create_corpus(spark, {1: "x A b c d, y a b z c", 2: "a b", 3: "c d"}, False)
    )
    items_df = table(
        spark, "item_id string, text string", [("long", "a b c d"), ("short", "c d")]
    )
    expected = [
        (1, "long", True, 1, 5),
        (1, "long", False, 6, 10),
        (1, "short", True, 3, 5),
        (3, "short", True, 0, 2),
    ]
    assert_rows(index.search(items_df, width=3, slop=1, block_bytes=10), expected)
