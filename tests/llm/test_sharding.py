"""Tests that shards are balanced, deterministic and stratified by source, with contiguous slots."""

from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tallyglass.functions.randomness import random_bits
from tallyglass.llm.sharding import assign_shards, write_shards
from tests.support import assert_rows, get_physical_plan, table

SCHEMA = "doc_id bigint, text string, source string, slot string, rank string"
MIXTURE = {"web": 401, "books": 200, "code": 200, None: 97, "rare": 5}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in MIXTURE.items() for _ in range(count)]
    rows = [
        (
            doc_id,
            [None, "", "long " * 9999][doc_id] if doc_id < 3 else "text",
            source,
            "x",
            "y",
        )
        for doc_id, source in enumerate(sources)
    ]
    return table(
        spark, SCHEMA, [*rows, rows[5], (None, "a row without an id", "web", "x", "y")]
    )


def test_shards_and_shard_prefixes_preserve_source_mixture(spark, either_route, docs):
    rows = assign_shards(docs, 7, seed=1).orderBy("shard", "slot").collect()
    total = sum(MIXTURE.values())
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted(row.doc_id for row in rows) == list(range(total))
    assert (
        list(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert [row.slot for row in rows] == [
        slot for size in shard_sizes.values() for slot in range(size)
    ]
    for shard, size in shard_sizes.items():
        for prefix_size in (20, size):
            source_counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < prefix_size
            )
            assert all(
                abs(source_counts[source] - prefix_size * count / total) < 2
                for source, count in MIXTURE.items()
            )


def test_assignments_match_reference_sort_by_fractional_rank(spark, docs):
    random_keys_df = (
        docs.dropna(subset="doc_id")
        .select(random_bits(["doc_id"], 1, "shard"), "doc_id", "source")
        .distinct()
    )
    source_counts, ranked = Counter(), []
    for _, doc_id, source in sorted(random_keys_df.collect()):
        source_counts[source] += 1
        ranked.append(
            (
                Fraction(2 * source_counts[source] - 1, MIXTURE[source]),
                source is None,
                source,
                doc_id,
            )
        )
    shards = [position * 7 // len(ranked) for position in range(len(ranked))]
    expected = [
        (row[-1], shards[i], i - shards.index(shards[i]), "y")
        for i, row in enumerate(sorted(ranked))
    ]
    assert_rows(
        assign_shards(docs, 7, seed=1).select("doc_id", "shard", "slot", "rank"),
        expected,
    )


def test_order_depends_on_seed_but_not_partitioning(spark, docs):
    def collect_assignments(df, seed):
        return sorted(
            assign_shards(df, 4, seed=seed).select("doc_id", "shard", "slot").collect()
        )

    assert (
        collect_assignments(docs.repartition(3), 1)
        == collect_assignments(docs, 1)
        != collect_assignments(docs, 2)
    )


def test_fewer_rows_than_shards(spark):
    sharded_df = assign_shards(
        table(spark, SCHEMA, [(1, "a", "x", None, None), (2, "b", "y", None, None)]), 16
    )
    assert_rows(sharded_df.select("doc_id", "shard", "slot"), [(1, 0, 0), (2, 8, 0)])
    assert "Python" not in get_physical_plan(sharded_df)


def test_written_shards_are_in_slot_order(spark, docs, tmp_path):
    write_shards(assign_shards(docs, 3), str(tmp_path))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"*/shard={shard}/*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(301))
