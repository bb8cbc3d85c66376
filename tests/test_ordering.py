"""Tests that row numbers, running totals and lag/lead match Spark windows without forcing a group into one task."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from tallyglass.operators import positions
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.settings import configured
from tests.support import assert_rows, get_physical_plan, table


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    start = datetime(2023, 1, 1)
    return table(
        spark,
        "id bigint, name string, zero double, moment timestamp_ntz, amount bigint",
        [
            (
                row_id,
                rng.choice(
                    ["hot"] * 12
                    + [None, None, "", "ｚ", "🙂", f"rare {rng.randint(0, 20)}"]
                ),
                rng.choice([0.0, -0.0, 0.0, 1.5]),
                rng.choice([None, start + timedelta(microseconds=rng.randint(0, 9))]),
                rng.choice([None, rng.randint(-9, 9)]),
            )
            for row_id in range(200)
        ],
    )


@pytest.mark.parametrize("partitions", ["2", "7", "150"])
@pytest.mark.parametrize("by", [[], ["name", "zero"]], ids=["whole table", "groups"])
def test_windows_match_spark_windows_for_any_partition_count(
    spark, as_if_huge, rows, by, partitions
):
    amount = col("amount")
    window = Window.partitionBy(*by).orderBy(asc_nulls_last("moment"), "id")
    expected_df = rows.select(
        "id",
        F.sum(coalesce(amount, lit(0))).over(window),
        F.sum(coalesce(amount / 2, lit(0.0))).over(Window.partitionBy(*by)),
        lag(amount, 3).over(window),
        lead(amount, 2).over(window),
    )
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        actual_df = OrderedGroups(rows, ["moment", "id"], by).with_windows(
            running={"so_far": amount},
            totals={"all": amount / 2},
            neighbours={"back": (amount, -3), "on": (amount, 2)},
        )
        assert "hashpartitioning" not in get_physical_plan(actual_df)
        assert_rows(
            actual_df.select("id", "so_far", "all", "back", "on"), expected_df.collect()
        )


def test_lag_and_lead_cross_sparsely_sampled_partition_boundaries(spark, as_if_huge):
    df = spark.range(30_000).withColumn("site", expr("id % 3"))
    offset_specs = {"back": (col("id"), -2), "on": (col("id"), 1)}
    actual_df = OrderedGroups(df, ["id"], ["site"]).with_windows(
        neighbours=offset_specs
    )
    is_correct = (
        "back <=> if(id >= 6, id - 6, NULL) AND on <=> if(id < 29997, id + 3, NULL)"
    )
    assert actual_df.selectExpr("count(*)", f"count_if({is_correct})").first() == (
        30_000,
        30_000,
    )


def test_positions_match_row_number_within_and_across_groups(either_route, rows):
    order_by = [asc_nulls_last("amount"), "id"]
    expected_df = rows.select(
        "id",
        row_number().over(Window.partitionBy("name").orderBy(*order_by)) + 9,
        row_number().over(Window.orderBy(asc_nulls_last("name"), *order_by)) + 9,
    )
    groups = OrderedGroups(rows, ["amount", "id"], by=["name"], across_groups=True)
    assert_rows(
        groups.with_position("own", 10, "overall").select("id", "own", "overall"),
        expected_df.collect(),
    )


def test_skewed_group_is_split_across_partitions(spark, as_if_huge):
    df = spark.range(20_000).withColumn("site", expr("if(id % 10 < 9, -1, id)"))
    numbered_df = positions.with_position(df, ["id"], "place", by=["site"])
    partition_sizes = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count_if(col("place") >= 0))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 7_000
    assert "SinglePartition" not in get_physical_plan(
        positions.with_position(df, ["id"], "place")
    )


def test_many_balanced_groups_use_hash_partitioning(spark, as_if_huge):
    df = spark.range(2_000).withColumn("site", expr("id % 100"))
    assert "hashpartitioning" in get_physical_plan(
        positions.with_position(df, ["id"], "place", by=["site"])
    )


def test_missing_values_sort_last(spark):
    df = table(
        spark,
        "id int, x double",
        [(1, None), (2, 3.0), (0, math.nan), (3, -1.0), (4, math.nan)],
    )
    assert [row.id for row in positions.sort_rows(df, ["x", "id"]).collect()] == [
        3,
        2,
        0,
        1,
        4,
    ]
    assert [row.id for row in positions.head(df, ["x", "id"], 2).collect()] == [3, 2]
    assert [row.id for row in positions.tail(df, ["x", "id"], 2).collect()] == [1, 4]


@pytest.mark.parametrize(
    "start, stop", [(0, 3), (57, 140), (-5, None), (190, 999), (9, 9)]
)
def test_slice_rows_matches_python_slicing(as_if_huge, rows, start, stop):
    actual_df = positions.slice_rows(rows, ["id"], start, stop, "place").select(
        "id", "place"
    )
    assert_rows(actual_df, [(row_id, row_id) for row_id in range(200)[start:stop]])


def test_top_rows_overall_and_per_group(spark):
    df = table(
        spark,
        "team string, name string, n int",
        [("a", "x", 1), ("a", "y", 5), ("b", "z", 5), ("a", "w", 3)],
    )
    order_by = [-col("n"), "name"]
    assert_rows(
        positions.top_rows(df, order_by, 2).select("name", "place"),
        [("y", 1), ("z", 2)],
    )
    assert_rows(
        positions.top_rows(df, order_by, 2, ["team"]).select("name", "place"),
        [("y", 1), ("w", 2), ("z", 1)],
    )
