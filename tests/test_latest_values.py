"""Tests for forward fill within ordered groups, using a Python loop as the reference."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tallyglass.operators.ordered import OrderedGroups
from tallyglass.operators.ranges import BORROWED, PIECE, RANGE, KeyRanges
from tallyglass.settings import configured
from tests.support import assert_rows, get_physical_plan, table

READING_SCHEMA = "site string, step bigint, value timestamp_ntz"


@pytest.mark.parametrize("filled_share", [0.004, 0.4])
def test_forward_fill_handles_skew_without_leaking_across_groups(
    spark, either_route, filled_share
):
    rng = random.Random(2)
    rows = []
    expected = []
    latest_by_site = {}
    for step in range(1500):
        site = rng.choice(["hot"] * 6 + [None, None, "", f"site {step % 40}"])
        value = (
            datetime(2023, 3, 6) + timedelta(microseconds=step)
            if rng.random() < filled_share
            else None
        )
        latest_by_site[site] = value or latest_by_site.get(site)
        rows.append((site, step, value))
        expected.append((site, step, value, latest_by_site[site]))
    rng.shuffle(rows)
    ordered_groups = OrderedGroups(
        table(spark, READING_SCHEMA, rows), ["step"], by=["site"]
    )
    assert_rows(ordered_groups.with_latest("latest", col("value")), expected)


def test_empty_input_returns_empty_result(spark):
    assert (
        OrderedGroups(table(spark, READING_SCHEMA, []), ["step"])
        .with_latest("latest", col("value"))
        .isEmpty()
    )


@pytest.mark.parametrize("label", [RANGE, PIECE, BORROWED])
def test_label_filter_does_not_duplicate_range_lookup(spark, as_if_huge, label):
    df = spark.range(2_000).selectExpr("id % 2 AS site", "id AS step")
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        labelled_df = KeyRanges.sample(df, [col("site")], [col("step")], 2_000).label(
            df
        )
    assert (
        get_physical_plan(labelled_df.filter(f"int({label}) > 0")).count(" >= ")
        == get_physical_plan(labelled_df).count(" >= ")
        == 4
    )


def test_forward_fill_spans_hundreds_of_ranges(spark, as_if_huge):
    df = spark.range(4_000).selectExpr(
        "'hot' AS site", "id AS step", "if(id % 700 = 0, id, NULL) AS value"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "300"}):
        filled_df = OrderedGroups(df, ["step"], by=["site"]).with_latest(
            "latest", col("value")
        )
        assert_rows(
            filled_df.select("step", "latest"),
            [(step, step - step % 700) for step in range(4_000)],
        )
