"""Tests for the Jaccard join against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyglass.llm.components import find_local_roots
from tallyglass.llm.jaccard import JaccardJoin, sparse_product
from tallyglass.operators.joins import balanced_join
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus,
    apply_word_edits,
    assign_random_ids,
    generate_words,
    reference_connected_components,
    spaced_words,
)
from tests.support import assert_rows


def build_shingle_sets(texts: dict, width: int = 5) -> dict[int, frozenset]:
    words_by_doc = {
        doc_id: spaced_words(ascii_lower(text)) for doc_id, text in texts.items()
    }
    return {
        doc_id: frozenset(
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        )
        for doc_id, words in words_by_doc.items()
    }


def find_similar_pairs(
    shingle_sets: dict, threshold_percent: int = 75
) -> list[tuple[int, int]]:
    pairs = combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def expected_components(texts: dict) -> list[tuple]:
    shingle_sets = build_shingle_sets(texts)
    edges = find_similar_pairs(shingle_sets)
    roots = reference_connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            roots[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingle_sets
    ]


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(9)
    base_words = generate_words(rng, 90)
    window_source = generate_words(rng, 200)
    footer = generate_words(rng, 30)
    long_doc = generate_words(rng, 20_000)
    documents = [
        *(apply_word_edits(rng, base_words, rng.randrange(6)) for _ in range(50)),
        *(window_source[start : start + 60] for start in range(0, 140, 7)),
        *(generate_words(rng, rng.randrange(12)) + footer for _ in range(30)),
        *(generate_words(rng, rng.randrange(1, 9), vocabulary=2) for _ in range(30)),
        long_doc,
        apply_word_edits(rng, long_doc, 40),
    ]
    return assign_random_ids(
        [
            *map(" ".join, documents),
            "\t".join(base_words).upper(),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )


def test_components_and_link_counts_are_exact(spark, texts):
    assert_rows(
        JaccardJoin().components(create_corpus(spark, texts), count_links=True),
        expected_components(texts),
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_small_tiles_do_not_change_results(spark, as_if_huge, texts, count_links):
    components_df = JaccardJoin(tile_rows=7 if count_links else 2).components(
        create_corpus(spark, texts, False), count_links
    )
    assert_rows(
        components_df, [row[: 3 + count_links] for row in expected_components(texts)]
    )


def test_large_near_duplicate_cluster_yields_exact_components_with_small_join_output(
    spark, monkeypatch
):
    rng, join_row_counts = random.Random(3), []
    original = generate_words(rng, 150)
    substitutions = [(rng.randrange(150), word) for word in generate_words(rng, 300)]
    edits_per_doc = [
        dict(rng.sample(substitutions, rng.choice([1, 2] * 20 + [4, 5, 6])))
        for _ in range(3_000)
    ]
    texts = assign_random_ids(
        " ".join(edits.get(pos, word) for pos, word in enumerate(original))
        for edits in edits_per_doc
    )

    def spy_balanced_join(*args):
        join_row_counts.append((joined_df := balanced_join(*args)).count())
        return joined_df

    monkeypatch.setattr("tallyglass.llm.jaccard.balanced_join", spy_balanced_join)
    components_df = JaccardJoin(tile_rows=200).components(
        create_corpus(spark, texts, False)
    )
    doc_ids, shingle_sets = zip(*sorted(build_shingle_sets(texts).items()))
    shingle_ids = {
        shingle: index for index, shingle in enumerate(frozenset.union(*shingle_sets))
    }
    incidence = np.zeros((len(shingle_sets), len(shingle_ids)), np.float32)
    for row, shingles in zip(incidence, shingle_sets):
        row[[shingle_ids[shingle] for shingle in shingles]] = 1
    overlaps = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    roots = find_local_roots(
        len(doc_ids),
        *np.nonzero(4 * overlaps >= 3 * (sizes[:, None] + sizes - overlaps)),
    )
    assert_rows(
        components_df,
        [
            (doc_id, len(shingles), doc_ids[root])
            for doc_id, shingles, root in zip(doc_ids, shingle_sets, roots)
        ],
    )
    assert len(set(roots)) > 1 and 0 < sum(join_row_counts) < len(texts)


def test_pairs_link_representatives_of_distinct_shingle_sets(spark, texts):
    edges_df, membership_df = JaccardJoin(width=3, threshold=0.6, tile_rows=20).pairs(
        create_corpus(spark, texts, False)
    )
    shingle_sets = build_shingle_sets(texts, 3)
    representatives = {
        doc_id: (
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == shingle_sets[doc_id]
            )
            if shingle_sets[doc_id]
            else doc_id
        )
        for doc_id in shingle_sets
    }
    expected = find_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in representatives.values()}, 60
    )
    overlaps = [(a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in expected]
    assert_rows(
        edges_df,
        [
            (a, b, overlap, overlap / len(shingle_sets[a] | shingle_sets[b]))
            for a, b, overlap in overlaps
        ],
    )
    assert_rows(membership_df, representatives.items())


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c d e f g", 2: "a b c d e f g h", 3: "c d e f g h i j"}
    components_df = JaccardJoin().components(
        create_corpus(spark, texts, False), count_links=True
    )
    assert_rows(components_df, [(1, 3, 1, 1), (2, 4, 1, 1), (3, 4, 3, 0)])


@pytest.mark.parametrize("density", [0.0, 0.02, 0.6])
def test_sparse_product_matches_dense_product(density):
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 1500)) < density * rng.random(1500)
        for num_rows in (70, 90)
    )
    product = sparse_product(
        *((matrix.sum(axis=1), matrix.nonzero()[1]) for matrix in (left, right))
    )
    assert np.array_equal(product, left.astype(int) @ right.T)
