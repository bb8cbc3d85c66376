"""Tests that the batched shuffle groups all entries by key and keeps batches large at any estimated corpus size."""

import numpy as np
import pyarrow as pa
import pytest

from tallyglass.llm import arrays, parcels
from tallyglass.llm.parcels import Parcels
from tests.support import assert_rows

COLUMNS = {"key": pa.int64(), "value": pa.int32()}


@pytest.mark.parametrize(("buckets", "groups_per_bucket"), [(1, 1), (5, 1), (3, 40)])
def test_entries_with_same_key_are_shuffled_to_same_group(
    spark, as_if_huge, buckets, groups_per_bucket
):
    shuffle = Parcels(
        COLUMNS,
        lambda entries: arrays.mix64(entries["key"]),
        buckets,
        groups_per_bucket,
    )

    def pack_batches(batches):
        id_arrays = (batch.column("id").to_numpy() for batch in batches)
        return shuffle.pack(
            {"key": ids % 701, "value": ids.astype(np.int32)} for ids in id_arrays
        )

    def sum_by_key(groups):
        for entries in groups:
            assert len(entries["key"]) <= 3 * 9_000 / (buckets * groups_per_bucket)
            yield from pa.table(entries).group_by("key").aggregate(
                [("value", "sum")]
            ).to_batches()

    packed_df = spark.range(9_000, numPartitions=3).mapInArrow(
        pack_batches, shuffle.schema
    )
    sums_df = shuffle.map_groups(packed_df, sum_by_key, "key bigint, value_sum bigint")
    assert_rows(sums_df, [(key, sum(range(key, 9_000, 701))) for key in range(701)])


def test_per_entry_overhead_stays_bounded_as_corpus_grows(spark):
    entries = {"key": np.arange(2_000_000), "value": np.zeros(2_000_000, np.int32)}
    for estimated_entries in (10**8, 10**11, 10**14):
        shuffle = Parcels.sized(
            spark, COLUMNS, lambda batch: arrays.mix64(batch["key"]), estimated_entries
        )
        assert len(entries["key"]) / sum(map(len, shuffle.pack([entries]))) > 400
        assert (
            12 * estimated_entries / (shuffle.buckets * shuffle.groups_per_bucket)
            <= parcels.GROUP_BYTES
        )
