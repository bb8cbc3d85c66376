"""The case reports table and the transformations that prepare raw reports.

Rows with the same ``report_id`` are duplicate deliveries of one report. A revision for a site and day gets a
new id. Counts are cumulative per site.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tallyglass.functions.columns import evaluate_once
from tallyglass.functions.dates import parse_dates, parse_timestamps
from tallyglass.functions.scoring import cut_edges
from tallyglass.functions.strings import map_values, split_to_columns
from tallyglass.sources.csv_files import read_csv
from tallyglass.sources.tables import Table

CASE_REPORTS = Table(
    "case_reports",
    "report_id bigint, received_at timestamp_ntz, site_id bigint, report_date string, country_region string, "
    "confirmed bigint, recovered bigint, deaths bigint",
)
COUNTS = ["confirmed", "recovered", "deaths"]
ARRIVAL_ORDER = ["received_at", "report_id"]

DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")
# Region codes. "NA" is North America, not a missing value.
REGION_CODES = {
    "Africa": "AF",
    "Asia": "AS",
    "Europe": "EU",
    "South America": "SA",
    "North America": "NA",
}
# Right-closed severity bins for confirmed cases.
SEVERITY_EDGES = (0, 3000, 5000, math.inf)
SEVERITY_LABELS = ("normal", "medium", "worst")


def with_report_day(reports: DataFrame) -> DataFrame:
    """Add ``report_day``, which is null for unparseable or invalid dates."""
    return reports.withColumn(
        "report_day", evaluate_once(parse_dates("report_date", DATE_FORMATS))
    )


def parse_report_timestamps(
    reports: DataFrame, column: str = "stamp_text"
) -> DataFrame:
    """Parse dates with an optional time into ``parsed_at``, and add a ``status``: parsed, missing or unreadable."""
    parsed_df = reports.withColumn(
        "parsed_at", evaluate_once(parse_timestamps(column, DATE_FORMATS))
    )
    status = (
        when(isnotnull("parsed_at"), "parsed")
        .when(col(column) != "", "unreadable")
        .otherwise("missing")
    )
    return parsed_df.withColumn("status", status)


def split_country_region(reports: DataFrame) -> DataFrame:
    """Split ``country_region`` into ``country`` and ``region`` columns."""
    return reports.withColumns(
        split_to_columns("country_region", ["country", "region"], ";")
    )


def recode_region(reports: DataFrame) -> DataFrame:
    """Map ``region`` to ``region_code``, which is null for unmapped regions."""
    return reports.withColumn("region_code", map_values("region", REGION_CODES))


def grade_severity(reports: DataFrame) -> DataFrame:
    """Bin confirmed cases into the severity label ``evaluation``, which is null for missing or negative counts."""
    severity = cut_edges(
        "confirmed", SEVERITY_EDGES, SEVERITY_LABELS, include_lowest=True
    )
    return reports.withColumn("evaluation", severity)


def prepare_reports(reports: DataFrame) -> DataFrame:
    """Derive day, country, region code and severity. This is a projection, so it supports batch and streaming."""
    return (
        reports.transform(with_report_day)
        .transform(split_country_region)
        .transform(recode_region)
        .transform(grade_severity)
        .select(
            "report_id", "report_day", "country", "region_code", *COUNTS, "evaluation"
        )
    )


def prepare_site_day_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a site id and a valid date, replacing ``report_date`` with the parsed ``report_day``."""
    return (
        with_report_day(reports)
        .dropna(subset=["site_id", "report_day"])
        .drop("report_date")
    )


def case_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report with its day, country, region code and severity."""
    return prepare_reports(CASE_REPORTS.read(spark, data_dir))


def case_severity_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reports from a directory of CSV files with headers, and derive day, country, region code and severity."""
    return prepare_reports(
        read_csv(spark, data_dir, CASE_REPORTS.schema, keep_empty_text=True)
    )
