"""Tests for the width, coverage and reproducibility of bootstrap confidence intervals for the mean."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tallyglass.functions.randomness import random_normal
from tallyglass.operators.bootstrap import bootstrap_means
from tallyglass.plans.passengers.charts import fare_bootstrap_interval
from tallyglass.settings import configured
from tests.support import (
    assert_rows,
    get_physical_plan,
    read_records,
    get_sample_data_dir,
    table,
)


@pytest.mark.parametrize("is_odd", [False, True])
def test_fare_intervals_match_normal_approximation(spark, odd_tables, is_odd):
    data_dir = odd_tables if is_odd else get_sample_data_dir("sf0.01")
    fares = (
        pd.DataFrame(read_records(data_dir, "passengers"))
        .dropna(subset="fare")
        .groupby("pclass")
        .fare
    )
    intervals_df = fare_bootstrap_interval(spark, data_dir)
    assert get_physical_plan(intervals_df).count("FileScan") == 1
    actual = intervals_df.collect()
    assert sorted(row.pclass for row in actual) == sorted(fares.groups)
    for pclass, n, mean, low, high in actual:
        class_fares = fares.get_group(pclass)
        std_error = class_fares.std(ddof=0) / math.sqrt(n)
        tolerance = 0.5 * std_error + (class_fares - mean).abs().max() / n
        assert (n, mean) == (
            len(class_fares),
            pytest.approx(class_fares.mean()),
        ) and class_fares.min() <= low <= high <= class_fares.max()
        assert n < 30 or (low, high) == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=tolerance
        )


@pytest.mark.parametrize("level", [0.8, 0.95])
def test_interval_coverage_matches_confidence_level(spark, level):
    df = spark.range(60_000).select(
        expr("id % 600 AS trial"), random_normal(["id"], 7, 3, seed=1).alias("x")
    )
    intervals_df = bootstrap_means(
        df, "x", ["trial"], seed=5, resamples=400, level=level
    )
    (coverage,) = intervals_df.selectExpr(
        "avg(int(7 BETWEEN ci_low AND ci_high))"
    ).first()
    assert coverage == pytest.approx(
        level, abs=3 * math.sqrt(level * (1 - level) / 600)
    )


def test_resampling_depends_on_seed_not_partitioning(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 'a', 'b') `the.kind`", "id % 2 AS seed", "id % 701 AS value"
    )
    keys = ["the.kind", "seed"]
    baseline = bootstrap_means(df, "value", keys, seed=1).collect()
    shuffle_config = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(
        spark, shuffle_config | {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        assert_rows(bootstrap_means(df.repartition(7), "value", keys, seed=1), baseline)
    assert not {row.ci_low for row in baseline} & {
        row.ci_low for row in bootstrap_means(df, "value", keys, 2).collect()
    }


def test_handles_missing_values_single_values_and_no_group_keys(spark):
    rows = [(1.0, 2.5), (1.0, math.nan), (2.0, None), (None, 2.5), (math.nan, 2.5)]
    df = table(spark, "kind double, x double", rows)
    assert_rows(bootstrap_means(df, "x", ["kind"], seed=0), [(1.0, 1, 2.5, 2.5, 2.5)])
    assert_rows(bootstrap_means(df, "x", [], seed=0), [(3, 2.5, 2.5, 2.5)])
    assert_rows(bootstrap_means(df.filter("kind = 2"), "x", [], seed=0), [])
