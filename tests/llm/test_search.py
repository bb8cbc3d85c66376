"""Tests for ranked search against a brute-force reference that scores every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyglass.llm import search
from tallyglass.llm.search import LexicalSearch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus,
    assign_random_ids,
    generate_words,
)
from tests.support import assert_rows, table


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_ranks(
    texts: dict, queries: dict, top_k: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    term_freqs = {
        doc_id: Counter(extract_terms(text))
        for doc_id, text in texts.items()
        if extract_terms(text)
    }
    num_docs = len(term_freqs)
    total_length = sum(tf.total() for tf in term_freqs.values())
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    rows = []
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    for item_id, text in queries.items():
        scores, query_terms = {}, set(extract_terms(text))
        for doc_id, tf in term_freqs.items():
            norm = 100 - b + b * tf.total() * num_docs // total_length
            scores[doc_id] = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                for t in query_terms & set(tf)
            )
        top_doc_ids = sorted(
            filter(scores.get, scores), key=lambda doc_id: (-scores[doc_id], doc_id)
        )[:top_k]
        rows += [
            (item_id, rank, doc_id, scores[doc_id])
            for rank, doc_id in enumerate(top_doc_ids, 1)
        ]
    return rows


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(11)
    documents = [
        " ".join(generate_words(rng, rng.randrange(1, 90), vocabulary=400))
        for _ in range(150)
    ]
    long_doc = "-".join(generate_words(rng, 200_000, vocabulary=900))
    return assign_random_ids(
        [
            *documents,
            *[documents[0].upper()] * 40,
            long_doc,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )


@pytest.fixture(scope="module")
def items(texts) -> dict:
    rng = random.Random(12)
    queries = [
        ", ".join(generate_words(rng, rng.randrange(1, 40), vocabulary=500))
        for _ in range(25)
    ]
    return dict(
        enumerate(
            [
                *queries,
                next(iter(texts.values())),
                "absent words",
                "one one ONE",
                *EDGE_CASE_TEXTS,
            ]
        )
    )


def test_ranks_scores_and_ties_match_reference(spark, texts, items):
    rows = [*items.items(), (0, items[0]), (1, None), (None, items[2])]
    queries_df = table(spark, "item_id bigint, text string", rows).selectExpr(
        "*", "1 AS rank", "2 AS doc_id"
    )
    ranked_df = LexicalSearch().rank(
        create_corpus(spark, texts).selectExpr("*", "1 AS score", "2 AS item_id"),
        queries_df,
    )
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(ranked_df, expected_ranks(texts, items))


def test_small_blocks_and_batches_do_not_affect_results(
    spark, as_if_huge, texts, items
):
    queries_by_id = {f"q{item_id}": text for item_id, text in items.items()}
    queries_df = table(spark, "item_id string, text string", queries_by_id.items())
    ranked_df = LexicalSearch(3, 12, 75, block_bytes=2_500).rank(
        create_corpus(spark, texts, False).repartition(7), queries_df
    )
    assert_rows(ranked_df, expected_ranks(texts, queries_by_id, 3, 12, 75))


@pytest.mark.parametrize(
    ("document", "question"),
    [([], ["a"]), (["a"], []), ([None, "..."], ["a"]), (["a"], [None])],
)
def test_returns_no_rows_when_corpus_or_queries_have_no_terms(
    spark, document, question
):
    queries_df = table(spark, "item_id bigint, text string", enumerate(question))
    assert_rows(
        LexicalSearch().rank(
            create_corpus(spark, dict(enumerate(document))), queries_df
        ),
        [],
    )


def test_heaps_stay_bounded_and_break_ties_by_id_regardless_of_input_order():
    rng = np.random.default_rng(0)
    heaps = search._TopKHeaps(items=4, capacity=5)
    ids = rng.permutation(np.array([-(2**63), 2**63 - 1, *range(598)]))
    scores = rng.integers(0, 3, (600, 4)) * [0, 1, 1, 1]
    for rows in np.array_split(np.arange(600), 9):
        heaps.offer(ids[rows], scores[rows])
    expected = [
        (item_id, ids[row], 2)
        for item_id in (1, 2, 3)
        for row in np.lexsort((ids, -scores[:, item_id]))[:5]
    ]
    assert sorted(
        zip(*heaps.as_rows(pa.array(range(4))).to_pydict().values())
    ) == sorted(expected)


def test_length_norm_does_not_overflow_on_large_corpus():
    statistics = search._CorpusStatistics(10**11, 6 * 10**13, np.array([20_000]))
    batch = pa.record_batch({"length": [10**8], "terms": [[0]], "counts": [[10**7]]})
    norm = 10 + 90 * 10**19 // (6 * 10**13)
    assert LexicalSearch()._impacts(batch, statistics).tolist() == [
        20_000 * (10**16 // (10**10 + 8 * norm))
    ]
