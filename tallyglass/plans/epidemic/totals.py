"""Aggregate site reports into daily totals, worldwide and for the countries with the most cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, posexplode

from tallyglass.functions.columns import as_column, array_literal
from tallyglass.operators.grouping import dedupe, group_aggregate
from tallyglass.operators.positions import head
from tallyglass.operators.reshaping import pivot
from tallyglass.plans.epidemic.reports import (
    ARRIVAL_ORDER,
    CASE_REPORTS,
    COUNTS,
    prepare_site_day_reports,
    split_country_region,
)
from tallyglass.sources.versions import publish
from tallyglass.workspace import checkpoint, new_scratch_path

TOP_COUNTRY_COUNT = 8


def latest_per_site_day(reports: DataFrame) -> DataFrame:
    """Return the latest report for each site and day, dropping duplicate and superseded reports."""
    return dedupe(
        prepare_site_day_reports(reports),
        ["site_id", "report_day"],
        ARRIVAL_ORDER,
        keep_last=True,
    )


def worldwide_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worldwide daily totals and the percentage change in cases from the previous calendar day."""
    latest_df = latest_per_site_day(
        CASE_REPORTS.read(spark, data_dir).drop("country_region")
    )
    measures = {
        "n_sites": ("site_id", "size"),
        **{name: (name, "sum") for name in COUNTS},
    }
    daily_df = checkpoint(group_aggregate(latest_df, ["report_day"], measures))
    previous_df = daily_df.selectExpr(
        "date_add(report_day, 1) AS report_day", "double(confirmed) AS previous"
    )
    pct_change = expr("try_divide(100 * (confirmed - previous), previous)")
    return (
        daily_df.join(previous_df, "report_day", "left")
        .withColumn("increase_rate", pct_change)
        .drop("previous")
    )


def key_countries_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a daily pivot table of the top eight countries by confirmed cases, and return it in long format."""
    reports = CASE_REPORTS.read(spark, data_dir).drop("recovered", "deaths")
    latest_df = split_country_region(latest_per_site_day(reports)).filter(
        "country != '' AND confirmed IS NOT NULL"
    )
    daily_df = checkpoint(
        latest_df.groupBy("report_day", "country").agg(
            F.sum("confirmed").alias("confirmed")
        )
    )
    totals_df = daily_df.groupBy("country").agg(F.sum("confirmed").alias("total"))
    top_countries = [
        row.country
        for row in head(
            totals_df, [-col("total"), "country"], TOP_COUNTRY_COUNT
        ).collect()
    ]

    top_countries_df = daily_df.filter(col("country").isin(top_countries))
    wide_df = pivot(
        top_countries_df,
        ["report_day"],
        "country",
        ["confirmed"],
        ["sum"],
        levels=top_countries,
    )
    published_df = publish(
        wide_df, f"{out_dir or new_scratch_path(spark, 'key-countries')}/key_countries"
    )
    case_counts = array(*map(as_column, published_df.columns[1:])).cast("array<bigint>")
    return published_df.select(
        "report_day", posexplode(case_counts).alias("place", "confirmed")
    ).select(
        "report_day",
        get(array_literal(top_countries, "string"), "place").alias("country"),
        (col("place") + 1).alias("column_no"),
        "confirmed",
    )
