"""Deduplicate case reports and impute missing values."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.functions.strings import replace_values
from tallyglass.operators import filling
from tallyglass.operators.grouping import dedupe
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.plans.epidemic.reports import (
    ARRIVAL_ORDER,
    CASE_REPORTS,
    COUNTS,
    prepare_site_day_reports,
)
from tallyglass.workspace import materialize

PREVIEW_ROWS = 10


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Return one row per ``report_id``, materialized for reuse.

    Duplicates of a report match on all columns, so a partial hash aggregate merges them before the shuffle.
    """
    return materialize(reports.distinct())


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first report received for each site and raw date string, with the group's row count."""
    deduped_df = dedupe(
        CASE_REPORTS.read(spark, data_dir),
        ["site_id", "report_date"],
        ARRIVAL_ORDER,
        count_name="n_rows",
    )
    return deduped_df.select(
        "site_id", "report_date", "report_id", "country_region", *COUNTS, "n_rows"
    )


def fill_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing confirmed cases with the country median, and missing recoveries with the country mean."""
    columns = ["report_id", "country_region", "confirmed", "recovered"]
    reports = deduplicate_reports(CASE_REPORTS.read(spark, data_dir, *columns))
    filled_df = filling.fill_by_group(
        reports, ["country_region"], {"confirmed": "median", "recovered": "mean"}
    )
    return filled_df.toDF(
        "report_id", "country_region", "confirmed_filled", "recovered_filled"
    )


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each site's missing recoveries from adjacent reports, falling back to means of ever larger groups."""
    columns = ["report_id", "site_id", "report_date", "country_region", "recovered"]
    reports = deduplicate_reports(
        prepare_site_day_reports(CASE_REPORTS.read(spark, data_dir, *columns))
    )
    filled_df = filling.fill_series_gaps(
        reports,
        "recovered",
        ["site_id"],
        order_by=["report_day", "report_id"],
        peers=["country_region"],
        constant=0,
    )
    source = replace_values("source", {"series": "site", "peers": "country"})
    return filled_df.select(
        "report_id", "site_id", "simple_fill", "cascade_fill", source.alias("source")
    )


def head_tail_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten, the last ten and the third quarter of the distinct reports, in arrival order."""
    columns = ["report_id", "site_id", "report_date", "confirmed"]
    reports = CASE_REPORTS.read(spark, data_dir, "received_at", *columns).distinct()
    ordered = OrderedGroups(reports, ARRIVAL_ORDER, store=materialize)
    size = ordered.row_count
    row_ranges = {
        "head": (0, PREVIEW_ROWS),
        "tail": (size - PREVIEW_ROWS, size),
        "slice": (size // 2, 3 * size // 4),
    }
    return ordered.slices(row_ranges, "selection", "row_no").select(
        "selection", "row_no", *columns
    )
