"""Tests that salted and size-aware joins return the same results as standard joins."""

import pytest
from pyspark.sql.functions import coalesce, col, expr, lit, repeat, spark_partition_id

from tallyglass import settings
from tallyglass.operators import combining, joins
from tallyglass.settings import configured
from tests.support import assert_rows, get_physical_plan, table

LEFT = [(row_id, [1, 1, 1, None, None, 7, row_id][row_id % 7]) for row_id in range(70)]
RIGHT = [(1, "a"), (1, "b"), (None, "c"), (6, "d"), (2**40, "e")]


def _brute_force_join(how: str, nulls_match: bool) -> list[tuple]:
    def find_matches(key):
        return [
            tag
            for right_key, tag in RIGHT
            if right_key == key and (nulls_match or key is not None)
        ]

    if how in ("left_semi", "left_anti"):
        return [
            (row_id, key)
            for row_id, key in LEFT
            if bool(find_matches(key)) == (how == "left_semi")
        ]
    rows = [
        (row_id, key, tag)
        for row_id, key in LEFT
        for tag in find_matches(key) or [None] * (how != "inner")
    ]
    matched_tags = {tag for _, _, tag in rows}
    return rows + [
        (None, key, tag)
        for key, tag in RIGHT
        if how == "full" and tag not in matched_tags
    ]


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_balanced_join(spark, either_route, how, nulls_match):
    left = table(spark, "id int, key int", LEFT)
    right = table(spark, "key bigint, tag string", RIGHT)
    joined_df = joins.balanced_join(left, right, ["key"], how, nulls_match)
    assert_rows(
        joined_df.select(sorted(joined_df.columns)), _brute_force_join(how, nulls_match)
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "full", "left_anti"])
def test_symmetric_skew_join_handles_hot_keys_on_either_or_both_sides(
    spark, as_if_huge, how, nulls_match
):
    left = table(spark, "id int, key int", LEFT)
    right = table(spark, "key bigint, tag string", [*RIGHT * 4, (7, "f"), (99, "g")])
    reference_df = left.join(
        right,
        left.key.eqNullSafe(right.key) if nulls_match else left.key == right.key,
        how,
    )
    expected_df = (
        reference_df
        if how == "left_anti"
        else reference_df.select("id", coalesce(left.key, right.key), "tag")
    )
    joined_df = joins.symmetric_skew_join(left, right, ["key"], how, nulls_match)
    assert_rows(joined_df.select(sorted(joined_df.columns)), expected_df.collect())


def test_merge_distributes_right_side_hot_key_across_partitions(spark, as_if_huge):
    right = spark.range(9_000, numPartitions=4).withColumn(
        "key", expr("if(id % 10 < 9, 0, id)")
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        merged_df = combining.merge_on_key(
            spark.range(9_000).toDF("key"), right, ["key"]
        )
        partition_sizes = [
            size
            for _, size in merged_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 5_000


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(300, 300), (3_000, 30), (30, 3_000)]
)
def test_merge_partitions_both_sides_of_shared_hot_key(
    spark, as_if_huge, left_rows, right_rows
):
    left = spark.range(left_rows + 9).selectExpr(
        "id AS one", f"if(id < {left_rows}, NULL, id - {left_rows}) AS key"
    )
    right = spark.range(right_rows + 5).selectExpr(
        "id AS two", f"if(id < {right_rows}, NULL, id - {right_rows}) key"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        merged_pdf = (
            combining.merge_on_key(left, right, ["key"])
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert (
        len(merged_pdf)
        == len(merged_pdf.drop_duplicates(["one", "two"]))
        == left_rows * right_rows + 5
    )
    rows_per_task = (
        merged_pdf[merged_pdf.key.isna()].groupby("task")[["one", "two"]].nunique()
    )
    assert (
        len(rows_per_task) == 16
        and rows_per_task.one.max() < 0.8 * left_rows
        and rows_per_task.two.max() < 0.8 * right_rows
    )
    assert rows_per_task.sum().sum() <= 8 * min(left_rows, right_rows) + 2 * max(
        left_rows, right_rows
    )


def test_grid_shape_scales_with_both_loads_within_cell_limit():
    shapes = [
        joins.grid_shape(*loads, 64)
        for loads in [(1, 500), (3, 5), (250, 2), (900, 900), (100, 1600)]
    ]
    assert shapes == [(1, 64), (3, 5), (32, 2), (8, 8), (2, 32)]


@pytest.mark.parametrize("right_copies", [1, 9])
def test_skewed_merge_preserves_columns_that_collide_with_internal_names(
    spark, as_if_huge, right_copies
):
    left = spark.range(50).selectExpr("0 AS key", "id AS _salt", "id AS _right_0")
    right = spark.range(right_copies).selectExpr("0 AS key", "id AS _task")
    merged_df = combining.merge_on_key(left, right, ["key"], "full").select(
        "key", "_salt", "_right_0", "_task"
    )
    assert_rows(
        merged_df,
        [
            (0, left_id, left_id, right_id)
            for left_id in range(50)
            for right_id in range(right_copies)
        ],
    )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "copies"]
)
def test_balanced_join_distributes_hot_key_across_partitions(
    spark, as_if_huge, columns
):
    left = (
        spark.range(9_000, numPartitions=24)
        .withColumn("key", expr("if(id % 10 < 9, 0, id)"))
        .select(columns)
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.balanced_join(left, spark.range(9_000).toDF("key"), ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 5_000


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df = spark.range(50).toDF("key")
    large_lookup_df = df.withColumn("text", repeat(col("key").cast("string"), 1_000))
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            settings.BROADCAST_BYTE_LIMIT: "20000",
        },
    ):
        assert "BroadcastHashJoin" in get_physical_plan(
            joins.join_lookup(df, df.withColumn("text", lit("x")), ["key"])
        )
        assert "Broadcast" not in get_physical_plan(
            joins.join_lookup(df, large_lookup_df, ["key"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_broadcasts_hot_keys_and_shuffles_remaining_keys(
    spark, as_if_huge, how
):
    df = spark.range(3_000).selectExpr("id", "if(id > 0, 3000 div id, NULL) AS key")
    counts_df = df.filter("key < 1000").groupBy("key").count()
    with configured(spark, {settings.BROADCAST_BYTE_LIMIT: "2000"}):
        joined_df = joins.LookupTable(counts_df, frequency=col("count")).attach_to(
            df, ["key"], how
        )
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" in get_physical_plan(joined_df)
    assert_rows(joined_df, df.join(counts_df, "key", how).collect())


def test_collect_levels_raises_above_limit_instead_of_truncating(spark):
    with configured(spark, {settings.LEVEL_LIMIT: "3"}):
        assert len(joins.collect_levels(spark.range(3), "ids")) == 3
        with pytest.raises(joins.TooManyLevelsError):
            joins.collect_levels(spark.range(4), "ids")


def test_set_operations_sort_results_and_ignore_missing_values(spark):
    left = table(spark, "x double", [(3.0,), (1.0,), (3.0,), (None,), (float("nan"),)])
    right = table(spark, "x double", [(2.0,), (3.0,), (None,), (float("nan"),)])
    assert [row.x for row in combining.union_distinct(left, right, "x").collect()] == [
        1,
        2,
        3,
    ]
    assert [
        row.x for row in combining.intersect_distinct(left, right, "x").collect()
    ] == [3]


def test_semi_and_anti_joins_are_complementary(spark):
    left = table(spark, "x int", [(1,), (1,), (2,), (None,)])
    right = table(spark, "x int", [(2,), (2,), (None,)])
    assert_rows(combining.anti_join(left, right, ["x"]), [(1,), (1,)])
    assert_rows(combining.semi_join(left, right, ["x"]), [(2,), (None,)])


def test_concat_rows_casts_mixed_types_to_string(spark):
    numbers_df = table(spark, "x int", [(1,), (0,)])
    letters_df = table(spark, "x string", [("q",), ("p",)])
    combined_df = combining.concat_rows(
        {"numbers": (numbers_df, ["x"]), "letters": (letters_df, ["x"])}
    )
    assert_rows(
        combined_df.select("row_no", "x"), [(0, "0"), (1, "1"), (2, "p"), (3, "q")]
    )
