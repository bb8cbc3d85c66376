"""Per-country statistics for confirmed cases. The data may be heavily skewed towards one country."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.operators import frequencies, grouping
from tallyglass.operators.distributions import flag_outliers
from tallyglass.plans.epidemic.reports import CASE_REPORTS

COUNTRY_KEY = ["country_region"]


def _read_confirmed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return CASE_REPORTS.read(
        spark, data_dir, "report_id", *COUNTRY_KEY, "confirmed"
    ).dropna()


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, min, max and mean of cases per country, and whether all or any rows report deaths."""
    measures = {
        "n_rows": ("confirmed", "size"),
        "n": ("confirmed", "count"),
        "total": ("confirmed", "sum"),
        "highest": ("confirmed", "max"),
        "lowest": ("confirmed", "min"),
        "mean": ("confirmed", "mean"),
        "all_nonzero": ("deaths", "all"),
        "any_nonzero": ("deaths", "any"),
    }
    return grouping.group_aggregate(
        CASE_REPORTS.read(spark, data_dir), COUNTRY_KEY, measures
    )


def approx_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each country cheaply, using approximate quartiles and distinct counts of sites and case values."""
    distinct_columns = {"n_sites": "site_id", "n_values": "confirmed"}
    return grouping.approximate_profile(
        CASE_REPORTS.read(spark, data_dir), "confirmed", COUNTRY_KEY, distinct_columns
    )


def modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently reported case counts per country, including ties."""
    return frequencies.modes(
        _read_confirmed_cases(spark, data_dir).distinct(), "confirmed", COUNTRY_KEY
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that are outliers within their country, by the IQR fences or the two-sigma rule."""
    reports = _read_confirmed_cases(spark, data_dir)
    flagged_df = flag_outliers(
        reports, "confirmed", COUNTRY_KEY, norm=reports.distinct()
    )
    return flagged_df.filter("beyond_fence OR beyond_2_sigma").distinct()
