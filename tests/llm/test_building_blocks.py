"""Tests for tokenization and hashing, recurring fingerprints, connected components and deduplication by ID."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyglass.llm.components import connected_components, find_local_roots
from tallyglass.llm.corpus import deduplicate_documents, exclude_documents
from tallyglass.llm.recurrence import map_recurring
from tallyglass.llm.words import (
    WHITE_SPACE,
    Words,
    split_batches,
    build_translation_table,
)
from tests.llm.corpora import ascii_lower, reference_connected_components, spaced_words
from tests.support import assert_rows, table

TEXTS = st.lists(
    st.none()
    | st.lists(
        st.sampled_from(["a", "A", "é", "\0", " ", "\n", "x" * 7, "y" * 63])
    ).map("".join)
)


@given(TEXTS, st.integers(1, 6), st.booleans())
def test_window_hashes_match_iff_words_match(texts, width, keep_short):
    words = Words.split(
        pa.array(texts, pa.string()),
        build_translation_table(WHITE_SPACE, lower_case=True),
    )
    tokenized_texts = [spaced_words(ascii_lower(text)) for text in texts]
    assert words.as_strings().to_pylist() == [
        word for tokens in tokenized_texts for word in tokens
    ]

    counts, hashes = words.windows(width, keep_short)
    expected_counts = [
        max(len(tokens) - width + 1, keep_short and bool(tokens))
        for tokens in tokenized_texts
    ]
    windows = [
        tuple(tokens[start : start + width])
        for tokens, count in zip(tokenized_texts, expected_counts)
        for start in range(count)
    ]
    assert counts.tolist() == expected_counts
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_split_batches_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["a" * 500, None, "b" * 50, "c" * 50, "d" * 50]})
    assert [len(chunk) for chunk in split_batches([batch], capacity=200)] == [1, 2, 2]


@pytest.mark.parametrize("expected", [3_000_000, 10**13])
def test_recurring_fingerprints_include_count_and_first_occurrence(
    spark, as_if_huge, capsys, monkeypatch, expected
):
    # Cap the bucket count to avoid thousands of idle tasks; finer-grained groups compensate for fewer buckets.
    monkeypatch.setattr("tallyglass.llm.parcels.MAX_BUCKETS", 6)
    rng = random.Random(1)
    texts = {
        doc_id: [
            str(rng.choice([0, rng.randrange(900)])) for _ in range(rng.randrange(20))
        ]
        for doc_id in range(-9, 99)
    }
    occurrences_by_word = defaultdict(list)
    for doc_id, words in texts.items():
        for position, word in enumerate(words):
            occurrences_by_word[word].append((doc_id, position))

    rows = rng.sample(
        [(doc_id, " ".join(words)) for doc_id, words in texts.items()], len(texts)
    )
    result_df = map_recurring(
        table(spark, "doc_id bigint, text string", rows),
        lambda column: Words.split(
            column, build_translation_table(WHITE_SPACE)
        ).windows(1),
        expected,
        lambda recurring: pa.table(recurring._asdict()),
        "doc_id bigint, place bigint, occurrences bigint, first_doc_id bigint, first_place bigint",
    )
    assert_rows(
        result_df,
        [
            (*occurrence, len(group), *group[0])
            for group in occurrences_by_word.values()
            if len(group) > 1
            for occurrence in group
        ],
    )
    result_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert any("fingerprint#" in columns for columns in shuffle_inputs)
    assert any("first_place#" in columns for columns in shuffle_inputs)


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_local_roots_are_the_smallest_connected_nodes(edges):
    roots = find_local_roots(31, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(31), edges)


def test_graph_too_large_for_one_task_is_contracted_iteratively(spark):
    chain_edges = [(node, node + 1) for node in range(-50, 150)]
    star_edges = [(1100, node) for node in range(1000, 1200)]
    edges = [*chain_edges, *star_edges, (5000, 5001), (5001, 5000)]
    result_df = connected_components(
        table(spark, "a bigint, b bigint", [*edges, (7000, 7000)]), edges_per_task=100
    )
    assert_rows(
        result_df,
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_deduplicates_and_excludes_documents_by_id(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, "b", "z"),
        (2, None, None),
        (2, None, None),
        (None, "c", "x"),
    ]
    docs = deduplicate_documents(
        table(spark, "doc_id bigint, text string, is_unwanted string", rows)
    )
    assert_rows(docs, [(1, "b", "z"), (2, None, None)])
    assert_rows(
        exclude_documents(docs, table(spark, "doc_id bigint", [(2,), (2,), (None,)])),
        [(1, "b", "z")],
    )
