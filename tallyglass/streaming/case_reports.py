"""Streaming tables over case reports that handle late, duplicate and revised records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tallyglass.plans.epidemic.reports import (
    ARRIVAL_ORDER,
    COUNTS,
    prepare_reports,
    prepare_site_day_reports,
)
from tallyglass.sources.keyed_table import KeyedTable
from tallyglass.streaming import runner


class SeverityCounts:
    """Report counts and confirmed case totals per day, region and severity."""

    KEY = ["report_day", "region_code", "evaluation"]
    SCHEMA = "report_day date, region_code string, evaluation string, n_reports bigint, confirmed bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = KeyedTable(
            spark, f"{folder}/table", self.SCHEMA, self.KEY, self._most_complete
        )

    def follow(
        self,
        reports: DataFrame,
        trigger_interval: str | None = None,
        num_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that deduplicates and aggregates reports.

        No watermark is set, because duplicates and late reports must be handled after any delay. The state
        store holds one ID per report, distributed evenly across ``num_partitions`` partitions.
        """
        dated_reports = (
            prepare_reports(reports)
            .dropna(subset=["report_day"])
            .select("report_id", *self.KEY, "confirmed")
        )
        counts = (
            runner.deduplicate_stream(dated_reports, "report_id")
            .groupBy(*self.KEY)
            .agg(
                expr("count(*) AS n_reports"),
                expr("ifnull(sum(confirmed), 0) AS confirmed"),
            )
        )
        return runner.start(
            counts,
            lambda batch_df, _: self._table.upsert(batch_df),
            self._folder,
            trigger_interval,
            num_partitions,
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read()

    def _most_complete(self, counts: DataFrame) -> DataFrame:
        # Counts increase monotonically, so the row with the most reports is the latest for its key.
        grouped = counts.groupBy(*self.KEY)
        return grouped.agg(
            F.max("n_reports").alias("n_reports"),
            max_by("confirmed", "n_reports").alias("confirmed"),
        )


class LatestSiteReports:
    """The latest report for each site by report day, with ties going to the last to arrive."""

    SCHEMA = (
        "site_id bigint, first_day date, report_day date, received_at timestamp_ntz, report_id bigint, "
        "country_region string, confirmed bigint, recovered bigint, deaths bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = KeyedTable(
            spark, f"{folder}/table", self.SCHEMA, ["site_id"], self._current
        )

    def follow(
        self, reports: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting a stream of reports. The stored table is the only state."""
        valid_reports = prepare_site_day_reports(reports).withColumn(
            "first_day", col("report_day")
        )
        return runner.start(
            valid_reports,
            lambda batch_df, _: self._table.upsert(batch_df),
            self._folder,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return each site's latest counts and its earliest report date, ``first_day``."""
        return self._table.read().drop("received_at")

    @staticmethod
    def _current(reports: DataFrame) -> DataFrame:
        latest_report = F.max(
            struct("report_day", *ARRIVAL_ORDER, "country_region", *COUNTS)
        ).alias("current")
        sites = reports.groupBy("site_id").agg(
            F.min("first_day").alias("first_day"), latest_report
        )
        return sites.select("site_id", "first_day", "current.*")
