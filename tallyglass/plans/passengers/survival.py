"""Passenger survival counts, rates and confidence intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from tallyglass.functions.strings import map_values
from tallyglass.operators.grouping import bootstrap_rates, outcome_breakdowns
from tallyglass.operators.reshaping import crosstab
from tallyglass.plans.common import SEED
from tallyglass.plans.passengers.features import (
    PASSENGERS,
    SEX_CODES,
    derive_features,
    with_family_size,
)

BREAKDOWNS = (
    "sex",
    "pclass",
    "sex,age_group",
    "family_size",
    "fare_band",
    "pclass,sex,embarked",
)
FARE_BAND_WIDTH = 10


def passenger_survival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survivors, deaths and survival rates by sex, class, age group, family size, fare band and port."""
    fare_band = floor(col("fare") / FARE_BAND_WIDTH) * FARE_BAND_WIDTH
    passengers = derive_features(PASSENGERS.read(spark, data_dir)).withColumn(
        "fare_band", fare_band
    )
    counts = outcome_breakdowns(
        passengers, "survived", {name: name.split(",") for name in BREAKDOWNS}
    )
    group_columns = [
        "sex",
        "pclass",
        "age_group",
        "family_size",
        "fare_band",
        "embarked",
    ]
    return counts.selectExpr(
        "breakdown",
        *group_columns,
        "positives AS survivors",
        "negatives AS deaths",
        "rate"
    )


def survival_by_sex_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate survival by sex, with one count column per sex."""
    passengers = PASSENGERS.read(spark, data_dir, "survived", "sex").withColumn(
        "sex", map_values("sex", SEX_CODES)
    )
    return crosstab(passengers, "survived", "sex", levels=["F", "M"]).toDF(
        "survived", "women", "men"
    )


def survival_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by class, sex and port, with 95% bootstrap confidence intervals."""
    return bootstrap_rates(
        PASSENGERS.read(spark, data_dir),
        "survived",
        ["pclass", "sex", "embarked"],
        SEED,
    )


def survival_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by family size, with 95% bootstrap confidence intervals."""
    return bootstrap_rates(
        with_family_size(PASSENGERS.read(spark, data_dir)),
        "survived",
        ["family_size"],
        SEED,
    )
