"""Chart data for passenger age, fare, class and sex."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyglass.functions.strings import replace_values
from tallyglass.operators import binning, distributions, frequencies, sampling
from tallyglass.operators.bootstrap import bootstrap_means
from tallyglass.plans.admissions.table import ADMISSIONS
from tallyglass.plans.common import SEED
from tallyglass.plans.passengers.features import PASSENGERS, SEX_CODES

SWARM_POINTS = 200


def crosstab_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate class by sex, with counts and row and column proportions."""
    passengers = PASSENGERS.read(spark, data_dir, "pclass", "sex").withColumn(
        "sex", replace_values("sex", SEX_CODES)
    )
    return frequencies.crosstab_shares(passengers, "pclass", "sex")


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for passenger age by class, and for candidates' first maths score by sex."""
    chart_inputs = {
        "age_by_pclass": PASSENGERS.read(spark, data_dir, "pclass", "age"),
        "t1_by_gt": ADMISSIONS.read(spark, data_dir, "gt", "t1"),
    }
    ages, scores = [
        df.select(lit(name), df[0].cast("string"), df[1])
        for name, df in chart_inputs.items()
    ]
    points = ages.union(scores).toDF("chart", "group_value", "value")
    return distributions.box_summary(points, "value", by=["chart", "group_value"])


def histogram_auto_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an age histogram per class, using shared bins and an automatic bin count."""
    return binning.histogram(
        PASSENGERS.read(spark, data_dir, "pclass", "age"), "age", "auto", by=["pclass"]
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve of age for each class."""
    return binning.density_curve(
        PASSENGERS.read(spark, data_dir, "pclass", "age"), "age", by=["pclass"]
    )


def age_swarm_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified random sample of up to 200 ages per class and sex, for a swarm plot."""
    ages = PASSENGERS.read(
        spark, data_dir, "passenger_id", "pclass", "sex", "age"
    ).dropna()
    sampled_df = sampling.sample_per_class(
        ages, ["passenger_id"], ["pclass", "sex"], SWARM_POINTS, SEED
    )
    return sampled_df.select(
        "pclass", "sex", "draw_no", "class_rows", "passenger_id", "age"
    )


def fare_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare per class with its 95% bootstrap confidence interval, for an error bar chart."""
    fares = bootstrap_means(PASSENGERS.read(spark, data_dir), "fare", ["pclass"], SEED)
    return fares.withColumnRenamed("mean", "mean_fare")
