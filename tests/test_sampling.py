"""Tests that sampling operators return exact sizes, follow the expected distributions and ignore partitioning."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyglass.operators import grouping, sampling
from tallyglass.plans.admissions.rows import generate_series, shuffle_and_split
from tallyglass.plans.admissions.statistics import scatter_sample
from tallyglass.plans.images.digits import sample_with_replacement
from tallyglass.plans.passengers.charts import age_swarm_sample
from tallyglass.plans.passengers.survival import (
    survival_bootstrap_interval,
    survival_by_family_size,
)
from tests.support import assert_rows, read_records, get_sample_data_dir


def test_shuffle_is_a_permutation_uncorrelated_with_key(spark):
    pdf = (
        shuffle_and_split(spark, get_sample_data_dir("sf0.01"))
        .toPandas()
        .sort_values("stt")
    )
    num_rows = len(pdf)
    permutation = pdf.shuffle_no.to_numpy()
    assert sorted(permutation) == list(range(num_rows))
    assert set(pdf.test_rows) == {pdf.is_test.sum()} == {math.ceil(num_rows / 5)}
    assert abs(np.corrcoef(permutation, np.arange(num_rows))[0, 1]) < 4 / math.sqrt(
        num_rows
    )
    assert abs(np.corrcoef(permutation[1:], permutation[:-1])[0, 1]) < 4 / math.sqrt(
        num_rows
    )


@pytest.mark.parametrize(
    "size, share, held_out",
    [(0, 0.2, 0), (1, 0.2, 1), (10, 0.3, 3), (100, 0.07, 7), (50, 1.0, 50)],
)
def test_train_test_split_has_exact_test_size(spark, size, share, held_out):
    assert (
        sampling.train_test_split(spark.range(size), ["id"], share, 1)
        .filter("is_test")
        .count()
        == held_out
    )


def test_multi_pass_split_matches_prefix_of_random_order(spark, monkeypatch):
    df = spark.range(30_000).selectExpr("string(id % 7) AS a", "id AS b")
    expected = (
        sampling.order_randomly(df, ["a", "b"], 5)
        .with_position("place")
        .filter("place < 6000")
        .select("b")
        .collect()
    )
    monkeypatch.setattr(sampling, "_SORTED_AT_ONCE", 1)
    split_df = sampling.train_test_split(df.repartition(5), ["a", "b"], 0.2, 5)
    assert_rows(split_df.filter("is_test").select("b"), expected)
    other_seed_df = sampling.train_test_split(df, ["a", "b"], 0.2, 6)
    assert set(other_seed_df.filter("is_test").select("b").collect()) != set(expected)


def test_generated_columns_match_expected_sequences_and_distributions(spark):
    pdf = (
        generate_series(spark, get_sample_data_dir("sf0.01"))
        .toPandas()
        .sort_values("stt")
    )
    num_rows = len(pdf)
    error_scale = 1 / math.sqrt(len(pdf))
    assert list(pdf.stepped) == list(range(30, 30 + 2 * num_rows, 2))
    assert list(pdf.spaced) == pytest.approx(np.linspace(15, 55, num_rows))
    assert set(pdf.uniform_draw) == set(range(100))
    assert pdf.uniform_draw.mean() == pytest.approx(49.5, abs=120 * error_scale)
    assert [pdf.normal_draw.mean(), pdf.normal_draw.std()] == pytest.approx(
        [5, 0.5], abs=2 * error_scale
    )
    assert pdf.normal_draw.between(4.5, 5.5).mean() == pytest.approx(
        0.6827, abs=2 * error_scale
    )
    assert abs(pdf.uniform_draw.corr(pdf.normal_draw)) < 4 * error_scale


def test_sample_with_replacement_has_expected_duplicate_rate(spark):
    df = spark.range(0, 30_000, 3)
    sample = sampling.sample_with_replacement(df, ["id"], {"all": None}, 1).collect()
    assert sorted(row.draw_no for row in sample) == list(range(10_000))
    assert len({row.id for row in sample}) == pytest.approx(6_321, abs=130)
    assert_rows(
        sampling.sample_with_replacement(df.repartition(3), ["id"], {"all": None}, 1),
        sample,
    )


def test_images_are_sampled_from_training_split_only(spark, odd_tables):
    images = read_records(odd_tables, "digit_images")
    train_labels = {
        row["image_id"]: row["digit"] for row in images if row["split_name"] == "train"
    }
    sample = sample_with_replacement(spark, odd_tables).collect()
    assert Counter(row.sample_name for row in sample) == {
        "preview": 9,
        "resample": len(train_labels),
    }
    assert all(
        (row.digit, row.population) == (train_labels[row.image_id], len(train_labels))
        for row in sample
    )


def test_stratified_sample_is_unchanged_when_prefilter_keeps_too_few_rows(
    spark, either_route, monkeypatch
):
    df = spark.range(5_000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'few' WHEN id > 99 THEN 'many' END AS kind"
    )
    sample = sampling.sample_per_class(df, ["id"], ["kind"], 100, 1).collect()
    assert Counter((row.kind, row.class_rows) for row in sample) == {
        ("few", 7): 7,
        ("many", 4_900): 100,
    }
    assert sum(row.id > 2_550 for row in sample) == pytest.approx(50, abs=18)
    monkeypatch.setattr(sampling, "_THINNING_MARGIN", -5.0)
    assert_rows(
        sampling.sample_per_class(df.repartition(3), ["id"], ["kind"], 100, 1), sample
    )


def test_chart_samples_keep_all_rows_of_small_classes(spark, odd_tables):
    points = [
        (row["kv"], row["stt"], row["t1"], row["dh1"])
        for row in read_records(odd_tables, "admissions")
    ]
    assert_rows(
        scatter_sample(spark, odd_tables).drop("draw_no", "class_rows"),
        [p for p in points if None not in p],
    )
    ages = [
        (row["pclass"], row["sex"], row["passenger_id"], row["age"])
        for row in read_records(odd_tables, "passengers")
    ]
    assert_rows(
        age_swarm_sample(spark, odd_tables).drop("draw_no", "class_rows"),
        [a for a in ages if None not in a],
    )


def test_bootstrap_intervals_match_row_level_resampling(spark):
    df = spark.range(1_200).selectExpr(
        "id % 3 AS kind", "int(id % 3 = 1 OR id % 3 = 2 AND id < 360) AS outcome"
    )
    all_zeros, all_ones, mixed = sorted(
        grouping.bootstrap_rates(df, "outcome", ["kind"], 1).collect()
    )
    assert (all_zeros, all_ones) == ((0, 400, 0, 0, 0), (1, 400, 1, 1, 1))
    reference_rates = (
        np.random.default_rng(0).choice(np.arange(400) < 120, (5_000, 400)).mean(axis=1)
    )
    assert [mixed.ci_low, mixed.ci_high] == pytest.approx(
        np.quantile(reference_rates, [0.025, 0.975]), abs=0.008
    )
    assert (
        mixed
        in grouping.bootstrap_rates(df.repartition(5), "outcome", ["kind"], 1).collect()
    )


@pytest.mark.parametrize(
    "analysis, needed",
    [
        (survival_bootstrap_interval, ["pclass", "sex", "embarked"]),
        (survival_by_family_size, ["sibsp", "parch"]),
    ],
)
def test_survival_intervals_use_all_rows_with_known_outcome(
    spark, odd_tables, analysis, needed
):
    passengers = [
        row
        for row in read_records(odd_tables, "passengers")
        if all(row[name] is not None for name in needed)
    ]
    outcome_counts = Counter(row["survived"] for row in passengers)
    groups = analysis(spark, odd_tables).collect()
    assert sum(group.n for group in groups) == outcome_counts[0] + outcome_counts[1]
    assert sum(group.n * group.rate for group in groups) == pytest.approx(
        outcome_counts[1]
    )
    assert all(
        0 <= group.ci_low <= group.rate <= group.ci_high <= 1 for group in groups
    )
