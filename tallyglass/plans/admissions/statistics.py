"""Descriptive statistics for candidate scores: missing values, distributions, correlations and chart data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from tallyglass.functions.scoring import cut_edges
from tallyglass.operators import (
    binning,
    correlation,
    distributions,
    frequencies,
    missing,
    sampling,
)
from tallyglass.operators.filling import fill_constant
from tallyglass.plans.admissions.table import (
    ADMISSIONS,
    ATTAINMENT_EDGES,
    ATTAINMENT_NAMES,
    MAJORITY_CODE,
    SCORES,
)
from tallyglass.plans.common import SEED

HISTOGRAM_BINS = 15
SCATTER_POINTS_PER_REGION = 500


def _maths_attainment_class() -> Column:
    return cut_edges("t1", ATTAINMENT_EDGES, ATTAINMENT_NAMES, closed="left")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts."""
    return missing.table_shape(ADMISSIONS.scan(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table shape and each column's type, missing count and distinct count."""
    return missing.null_profile(ADMISSIONS.scan(spark, data_dir))


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each score and ``dt``."""
    return distributions.describe(ADMISSIONS.scan(spark, data_dir), [*SCORES, "dt"])


def score_distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's mean, median, mode, skewness and kurtosis, and classify its distribution shape."""
    return distributions.distribution_shape(ADMISSIONS.scan(spark, data_dir), SCORES)


def nested_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the first entrance score at each level of the block, region and ethnicity hierarchy."""
    candidates = fill_constant(
        ADMISSIONS.read(spark, data_dir, "kt", "kv", "dt", "dh1"), MAJORITY_CODE
    )
    return distributions.nested_summary(candidates, "dh1", ["kt", "kv", "dt"])


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute, relative and cumulative frequencies of sex, region, block, ethnicity and two scores."""
    candidates = ADMISSIONS.read(spark, data_dir, "gt", "kv", "kt", "dt", "t1", "dh1")
    return frequencies.frequency_table(candidates, candidates.columns)


def histogram_fixed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the first maths mark with 15 equal-width bins."""
    return binning.histogram(
        ADMISSIONS.read(spark, data_dir, "t1"), "t1", HISTOGRAM_BINS
    )


def maths_mark_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data for the first maths mark: class frequencies, per-class histograms and overall density."""
    marks = ADMISSIONS.read(spark, data_dir, "t1").dropna()
    row_count, value_range = marks.selectExpr(
        "count(*)", "ifnull(max(t1) - min(t1), 0)"
    ).first()
    exploded_df = marks.withColumn(
        "group_name", explode(array(lit("all"), _maths_attainment_class()))
    )
    counts_df = frequencies.value_counts(exploded_df, "group_name").selectExpr(
        "'frequency' AS chart",
        "group_name",
        "0 AS point_no",
        "n",
        f"n / {row_count or 1} AS share",
    )
    hist_df = binning.histogram(
        exploded_df, "t1", HISTOGRAM_BINS, ["group_name"]
    ).selectExpr(
        "'histogram' AS chart",
        "group_name",
        "bin AS point_no",
        "bin_low AS x",
        "bin_high AS x_end",
        "n",
    )
    density_df = binning.density_curve(
        marks, "t1", area=row_count * value_range / HISTOGRAM_BINS
    ).selectExpr(
        "'density' AS chart",
        "'all' AS group_name",
        "point_no",
        "x",
        "density AS height",
    )
    charts_df = counts_df.unionByName(hist_df, allowMissingColumns=True).unionByName(
        density_df, allowMissingColumns=True
    )
    return charts_df.select(
        "chart", "group_name", "point_no", "x", "x_end", "n", "share", "height"
    )


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for the first maths mark, overall and per attainment class."""
    groups = explode(array(lit("all"), _maths_attainment_class()))
    marks = ADMISSIONS.read(spark, data_dir, "t1").withColumn("group_name", groups)
    return distributions.qq_points(marks, "t1", by=["group_name"])


def attainment_class_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the central tendency and distribution shape of the first maths mark per attainment class."""
    marks = ADMISSIONS.read(spark, data_dir, "t1").withColumn(
        "t1_class", _maths_attainment_class()
    )
    return distributions.distribution_shape(marks, ["t1"], by=["t1_class"]).drop(
        "column_name"
    )


def attainment_class_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the first maths mark per attainment class."""
    marks = ADMISSIONS.read(spark, data_dir, "t1").withColumn(
        "t1_class", _maths_attainment_class()
    )
    return distributions.box_summary(marks, "t1", by=["t1_class"])


def attainment_line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build multi-line chart data: the count of each maths mark per attainment class, including zero counts."""
    marks = ADMISSIONS.read(spark, data_dir, "t1").withColumn(
        "t1_class", _maths_attainment_class()
    )
    return frequencies.crosstab_shares(marks, "t1", "t1_class").drop("row_share")


def correlation_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the first entrance score and first maths mark, overall and per region."""
    candidates = ADMISSIONS.read(spark, data_dir, "t1", "dh1", "kv")
    correlation_df = correlation.correlation(
        candidates, "t1", "dh1", by=["kv"], overall=True
    )
    return correlation_df.selectExpr("if(kv IS NULL, 'all', 'kv') AS scope", "*")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covariance and correlation for every pair of scores, using pairwise-complete rows."""
    return correlation.correlation_matrix(ADMISSIONS.scan(spark, data_dir), SCORES)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of up to 500 points per region, to plot maths mark against entrance score."""
    points = ADMISSIONS.read(spark, data_dir, "stt", "t1", "dh1", "kv").dropna()
    sample_df = sampling.sample_per_class(
        points, ["stt"], ["kv"], SCATTER_POINTS_PER_REGION, SEED
    )
    return sample_df.select("kv", "draw_no", "class_rows", "stt", "t1", "dh1")
