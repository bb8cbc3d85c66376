"""Tests for SimHash deduplication and the vantage-point join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tallyglass.llm.simhash_dedup import SimHashDedup
from tallyglass.llm.vantage import HammingJoin, VantageTree, hamming_distance
from tallyglass.llm.xxh64 import hash_byte_ranges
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
from tests.support import assert_rows, table


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = spaced_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def expected_groups(texts: dict) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    roots = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    return [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in fingerprints]


def generate_skewed_points(count: int) -> np.ndarray:
    """Generate random 64-bit points, some with near neighbours, and about a third in one dense cluster."""
    rng = np.random.default_rng(count)

    def generate_flip_masks(size: int, num_bits: int, num_flips: int) -> np.ndarray:
        return np.bitwise_xor.reduce(
            1 << rng.integers(64 - num_bits, 64, (num_flips, size))
        )

    uniform_points = rng.integers(-(2**63), 2**63, count // 3)
    neighbours = [
        uniform_points[: count // 9] ^ generate_flip_masks(count // 9, 64, num_flips)
        for num_flips in (1, 2, 3)
    ]
    return np.unique(
        np.concatenate(
            [
                uniform_points,
                *neighbours,
                uniform_points[0] ^ generate_flip_masks(count // 3, 24, 5),
                [0, -1, 1],
            ]
        )
    )


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(13)
    base_doc = generate_words(rng, 300)
    sliding_window_words = generate_words(rng, 460)
    long_doc = generate_words(rng, 20_000)
    documents = [
        *(apply_word_edits(rng, base_doc, rng.randrange(4)) for _ in range(60)),
        *(sliding_window_words[start : start + 400] for start in range(0, 60, 2)),
        *(
            generate_words(rng, length, vocabulary=2)
            for length in [1, 2, 3, 4, 5, 6, 257, 258] * 3
        ),
        long_doc,
        apply_word_edits(rng, long_doc, 5),
    ]
    return assign_random_ids(
        [
            *map(" ".join, documents),
            "\t\n".join(base_doc).upper(),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )


@pytest.fixture(scope="module")
def groups(texts) -> list[tuple]:
    return expected_groups(texts)


def test_fingerprints_and_components_match_reference(
    spark, either_route, texts, groups
):
    docs_df = create_corpus(spark, texts).selectExpr(
        "*", "1 AS fingerprint", "2 AS component_id"
    )
    actual = SimHashDedup(shard_points=20).components(docs_df).collect()
    assert (
        len({root for _, _, root in groups})
        < len({fingerprint for _, fingerprint, _ in groups}) - 20
    )
    assert_rows(
        [(doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual],
        groups,
    )


def test_keeps_one_document_per_component_and_preserves_schema(spark, texts, groups):
    docs_df = create_corpus(spark, texts)
    deduplicated_df = SimHashDedup().remove(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id"), {(root,) for _, _, root in groups})


def test_pairs_link_representatives_of_distinct_fingerprints(spark, texts):
    pairs_df, membership_df = SimHashDedup(width=2, radius=4).pairs(
        create_corpus(spark, texts, False)
    )
    fingerprints = {
        doc_id: reference_simhash(text, 2) for doc_id, text in texts.items()
    }
    representatives = {
        doc_id: min(
            other_id
            for other_id in fingerprints
            if fingerprints[other_id] == fingerprints[doc_id]
        )
        for doc_id in fingerprints
    }
    distances = [
        (a, b, (fingerprints[a] ^ fingerprints[b]).bit_count())
        for a, b in combinations(sorted(set(representatives.values())), 2)
    ]
    assert_rows(pairs_df, [pair for pair in distances if pair[2] <= 4])
    assert_rows(membership_df, representatives.items())


def test_null_and_blank_texts_share_zero_fingerprint(spark):
    components_df = SimHashDedup().components(
        create_corpus(spark, {5: None, 3: "", 4: " \n"}, False)
    )
    assert_rows(components_df, [(5, 0, 3), (3, 0, 3), (4, 0, 3)])


@pytest.mark.parametrize(
    ("radius", "shard_points"), [(0, 500), (1, 60), (2, 10**6), (2, 200), (5, 500)]
)
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, shard_points):
    points = generate_skewed_points(2_000)
    fingerprints_df = table(spark, "fingerprint bigint", zip(points.tolist()))
    actual = HammingJoin(radius, shard_points).pairs(fingerprints_df).toArrow()
    expected_indices = np.argwhere(
        np.triu(hamming_distance(points[:, None], points) <= radius, 1)
    )
    assert (
        sorted(map(sorted, zip(*actual.to_pydict().values())))
        == points[expected_indices].tolist()
    )


def test_triangle_inequality_prunes_most_of_tree():
    points = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    tree = VantageTree.grow(points, levels=10)
    assert np.bincount(tree.homes(points)).max() < 4 * len(points) / 2**10
    visits = sum(len(rows) for rows, _ in tree.reach(points, 2, tree.homes(points)))
    assert visits / len(points) < 0.02 * 2**10


@given(st.lists(st.binary(max_size=70), max_size=40), st.integers(0, 2**64 - 1))
def test_batched_hash_matches_xxh64(chunks, seed):
    chunks = [*chunks, *(bytes(range(200, 200 + size)) for size in range(40))]
    lengths = np.array(list(map(len, chunks)))
    actual = hash_byte_ranges(
        np.frombuffer(b"".join(chunks), np.uint8),
        lengths.cumsum() - lengths,
        lengths,
        seed,
    )
    assert actual.tolist() == [xxhash.xxh64_intdigest(chunk, seed) for chunk in chunks]
