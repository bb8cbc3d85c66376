"""Check statistics against NumPy and pandas on data with many ties, missing values and extreme magnitudes."""

from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, lit

from tallyglass.operators import (
    binning,
    correlation,
    distributions,
    frequencies,
    grouping,
    matrices,
)
from tallyglass.plans.admissions.statistics import qq_points
from tallyglass.plans.epidemic.by_country import approx_group_profile
from tests.support import assert_rows, read_records, table


def test_column_statistics_match_pandas(spark, either_route):
    rng = np.random.default_rng(0)
    values = pd.Series(
        np.concatenate([1e6 + rng.lognormal(size=400), np.full(200, 1e6)])
    )
    distribution = distributions.Distribution(
        table(spark, "x double", zip([*values, None])), "x"
    )
    summary_df = distribution.summary(
        "n", "mean", "std", "median", "smallest_mode", "skewness", "kurtosis"
    )
    assert_rows(
        summary_df,
        [
            (
                600,
                values.mean(),
                values.std(),
                values.median(),
                1e6,
                values.skew(),
                values.kurt(),
            )
        ],
    )
    probabilities = [0.0, 0.1, 1 / 3, 0.334, 0.9, 1.0]
    assert_rows(
        distribution.quantiles(probabilities).select("p", "quantile"),
        zip(probabilities, values.quantile(probabilities)),
    )


def test_ungrouped_statistics(spark):
    df = table(spark, "x int", zip([1, 2, 2, 3, 3, 4, 40]))
    assert_rows(frequencies.modes(df, "x"), [(2, 2, 2, True), (3, 2, 2, False)])
    assert_rows(
        distributions.box_summary(df, "x"),
        [(7, 2.0, 3.0, 3.5, 1.5, -0.25, 5.75, 1.0, 4.0, 1)],
    )
    assert_rows(
        distributions.flag_outliers(df, "x").filter("beyond_fence").drop("z"),
        [(40, True, True, False)],
    )
    assert binning.density_curve(df, "x", points=5).count() == 5


def test_automatic_bins_match_numpy(spark):
    values = np.random.default_rng(1).normal(size=500)
    counts, edges = np.histogram(values, "auto")
    histogram_df = binning.histogram(table(spark, "x double", zip(values)), "x")
    assert_rows(
        histogram_df, zip(range(len(counts)), edges, edges[1:], counts.tolist())
    )


def test_histogram_of_constant_column_has_single_unit_width_bin(spark):
    assert_rows(
        binning.histogram(table(spark, "x double", [(3.0,), (3.0,)]), "x"),
        [(0, 2.5, 3.5, 2)],
    )


def test_equal_width_bins_match_pandas(spark):
    values = [0.5, 9.5, 3.5, 6.5, 6.6, 4.0]
    binned_df = binning.cut_equal_width(table(spark, "x double", zip(values)), "x", 3)
    assert_rows(
        binned_df.select("x", "bin"),
        zip(values, pd.cut(values, 3, labels=False).tolist()),
    )


def test_qq_points(spark, either_route, odd_tables):
    scores = np.array(
        [
            row["t1"]
            for row in read_records(odd_tables, "admissions")
            if row["t1"] is not None
        ]
    )
    score_ranges = {
        "all": (-99, 99),
        "weak": (0, 5),
        "average": (5, 7),
        "fair": (7, 8),
        "good": (8, 99),
    }
    expected = []
    for name, (low, high) in score_ranges.items():
        group_scores = scores[(low <= scores) & (scores < high)]
        for point_no in range(1, 101):
            p = (point_no - 0.5) / 100
            expected.append(
                (
                    name,
                    point_no,
                    len(group_scores),
                    p,
                    np.quantile(group_scores, p),
                    NormalDist().inv_cdf(p),
                )
            )
    assert_rows(qq_points(spark, odd_tables), expected)


def test_correlation_is_numerically_stable_with_large_offset_and_unpaired_outlier(
    spark, either_route
):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "a": rng.normal(size=80),
            "b": 1e7 + rng.integers(0, 9, 80),
            "c": rng.normal(size=80),
        }
    )
    pdf.loc[0, ["a", "b", "c"]] = 1e13, np.nan, np.nan
    df = table(spark, "a double, b double, c double", pdf.values.tolist())
    result_df = correlation.correlation_matrix(df, ["a", "b", "c"]).filter(
        "column_a < column_b"
    )
    complete_pdf = pdf[1:]
    pairs = [("a", "b"), ("a", "c"), ("b", "c")]
    assert_rows(
        result_df,
        [
            (
                x,
                y,
                79,
                complete_pdf[x].cov(complete_pdf[y]),
                complete_pdf[x].corr(complete_pdf[y]),
            )
            for x, y in pairs
        ],
    )
    assert_rows(
        correlation.correlation(df, "a", "c"),
        [(79, complete_pdf.a.cov(complete_pdf.c), complete_pdf.a.corr(complete_pdf.c))],
    )


def test_approximate_profile_of_large_group_is_within_tolerance(spark):
    df = spark.range(300_000).select(
        lit("all").alias("land"), expr("id * 7919 % 100000 AS x")
    )
    profile = grouping.approximate_profile(df, "x", ["land"], {"n_values": "x"}).first()
    assert (profile.n, profile.lowest, profile.highest) == (300_000, 0, 99_999)
    assert [profile.q1, profile.median, profile.q3] == pytest.approx(
        [25_000, 50_000, 75_000], abs=500
    )
    assert profile.n_values == pytest.approx(100_000, rel=0.03)


def test_approximate_profile_of_small_groups_is_exact(spark, odd_tables):
    reports_by_country = defaultdict(list)
    for report in read_records(odd_tables, "case_reports"):
        reports_by_country[report["country_region"]].append(report)
    profiles = approx_group_profile(spark, odd_tables).collect()
    assert {profile.country_region for profile in profiles} == set(
        reports_by_country
    ) - {None}
    for profile in profiles:
        reports = reports_by_country[profile.country_region]
        values = np.array(
            [
                report["confirmed"]
                for report in reports
                if report["confirmed"] is not None
            ]
        )
        assert profile.n_sites == len(
            {report["site_id"] for report in reports} - {None}
        )
        assert (profile.n, profile.n_values) == (len(values), len(set(values)))
        for p, quantile in [
            (0.25, profile.q1),
            (0.5, profile.median),
            (0.75, profile.q3),
        ]:
            assert (
                (values < quantile).sum()
                <= p * len(values)
                <= (values <= quantile).sum()
            )


def test_integer_transpose_product_is_exact_beyond_double_precision(spark, as_if_huge):
    vectors = [[1, 2]] * 70 + [[2**30 + 1, -(2**29) - 3]] * 3
    exact_matrix = np.array(vectors, dtype=object)
    result_df = matrices.transpose_product(
        table(spark, "v array<int>", zip(vectors)), "v", "v", (2, 2)
    )
    assert_rows(
        result_df,
        [
            (i, j, entry)
            for (i, j), entry in np.ndenumerate(exact_matrix.T @ exact_matrix)
        ],
    )


def test_transpose_product_supports_doubles_and_rejects_wrong_vector_length(spark):
    df = table(
        spark, "a array<double>, b array<int>", [([0.5], [1, 2]), ([0.25], [4, 4])]
    )
    assert_rows(
        matrices.transpose_product(df, "a", "b", (1, 2)), [(0, 0, 1.5), (0, 1, 2.0)]
    )
    with pytest.raises(PythonException, match="must have 3 elements"):
        matrices.transpose_product(df, "a", "b", (1, 3)).collect()


def test_chart_statistics_match_for_preaggregated_and_raw_rows(spark):
    df = spark.range(500).selectExpr(
        "id % 3 AS kind", "if(id % 50 = 0, NULL, double(900 div (id + 1))) AS x"
    )
    counts_df = df.groupBy("kind", "x").count()
    for chart_fn in (binning.histogram, distributions.box_summary):
        assert_rows(
            chart_fn(counts_df, "x", by=["kind"], frequency="count"),
            chart_fn(df, "x", by=["kind"]).collect(),
        )


def test_histogram_emits_all_automatic_bins_with_extreme_outlier(spark):
    histogram_df = binning.histogram(
        table(spark, "x double", zip([0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 700_001.0])),
        "x",
    )
    assert histogram_df.selectExpr(
        "count(*)", "min(bin)", "max(bin)", "sum(n)"
    ).first() == (200_001, 0, 200_000, 8)
