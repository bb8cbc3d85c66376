"""Command entry points that stream Parquet files from a landing folder into a stored table.

Each job processes the available files and returns the table. If ``every`` is set to a trigger interval,
such as ``"1 minute"``, the job keeps running.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.plans.corpus.table import CORPUS_FILES
from tallyglass.plans.epidemic.reports import CASE_REPORTS
from tallyglass.streaming.case_reports import LatestSiteReports, SeverityCounts
from tallyglass.streaming.reviews import ReviewScores
from tallyglass.streaming.runner import read_parquet_stream


def follow_severity_counts(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update daily case report counts per region and severity."""
    counts = SeverityCounts(spark, f"{out_dir}/severity_counts")
    counts.follow(
        read_parquet_stream(spark, CASE_REPORTS, data_dir), every
    ).awaitTermination()
    return counts.read()


def follow_latest_figures(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the latest case counts for each reporting site."""
    latest_reports = LatestSiteReports(spark, f"{out_dir}/latest_figures")
    latest_reports.follow(
        read_parquet_stream(spark, CASE_REPORTS, data_dir), every
    ).awaitTermination()
    return latest_reports.read()


def follow_review_scores(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Score incoming reviews with the model saved by ``sentiment_model_terms`` in the same ``out_dir``."""
    scores = ReviewScores(spark, f"{out_dir}/review_scores")
    documents = read_parquet_stream(spark, CORPUS_FILES, data_dir)
    scores.follow(documents, f"{out_dir}/sentiment_model", every).awaitTermination()
    return scores.read()
