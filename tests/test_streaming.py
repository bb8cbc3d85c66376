"""Check that streaming jobs match batch results after restarting from failures during a micro-batch commit."""

import shutil
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number

from tallyglass.plans.corpus.table import CORPUS_FILES, unlabelled
from tallyglass.plans.epidemic.reports import (
    CASE_REPORTS,
    prepare_reports,
    prepare_site_day_reports,
)
from tallyglass.sources import filesystem
from tallyglass.sources.tables import Table
from tallyglass.streaming.case_reports import LatestSiteReports, SeverityCounts
from tallyglass.streaming.reviews import ReviewScores
from tallyglass.streaming.runner import read_parquet_stream
from tallyglass.text.bayes import SentimentModel
from tests.support import assert_rows


@pytest.fixture
def run_with_failures(spark, odd_tables, tmp_path, monkeypatch):
    """Stream a table's files over four runs, failing once just before and once just after a micro-batch commit."""
    landing_dir = tmp_path / "landing"
    write_commit_marker = filesystem.write_text
    landing_dir.mkdir()

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        write_commit_marker(*args)
        raise InterruptedError

    def run(source: Table, start_query: Callable) -> None:
        first_file, *remaining_files = sorted(Path(source.path(odd_tables)).iterdir())
        shutil.copy(first_file, landing_dir)
        start_query(
            read_parquet_stream(spark, source, str(landing_dir), 1)
        ).awaitTermination()
        for part_file in remaining_files:
            shutil.copy(part_file, landing_dir)
        for failing_write in (fail_before_commit, fail_after_commit):
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(filesystem, "write_text", failing_write)
                start_query(
                    read_parquet_stream(spark, source, str(landing_dir), 1)
                ).awaitTermination()
        start_query(
            read_parquet_stream(spark, source, str(landing_dir), 1)
        ).awaitTermination()

    return run


def test_severity_counts(spark, odd_tables, tmp_path, run_with_failures):
    job = SeverityCounts(spark, f"{tmp_path}/job")
    run_with_failures(CASE_REPORTS, job.follow)
    reports_df = prepare_reports(
        CASE_REPORTS.read(spark, odd_tables).distinct()
    ).filter("report_day IS NOT NULL")
    expected_df = (
        reports_df.fillna(0, "confirmed")
        .groupBy(*job.KEY)
        .agg(count("*"), F.sum("confirmed"))
    )
    assert_rows(job.read(), expected_df.collect())


def test_latest_site_reports(spark, odd_tables, tmp_path, run_with_failures):
    job = LatestSiteReports(spark, f"{tmp_path}/job")
    run_with_failures(CASE_REPORTS, job.follow)
    site_window = Window.partitionBy("site_id")
    latest_first_window = site_window.orderBy(
        desc("report_day"), desc("received_at"), desc("report_id")
    )
    ranked_df = prepare_site_day_reports(
        CASE_REPORTS.read(spark, odd_tables)
    ).withColumns(
        {
            "first_day": F.min("report_day").over(site_window),
            "rank": row_number().over(latest_first_window),
        }
    )
    assert_rows(
        job.read(), ranked_df.filter("rank = 1").select(job.read().columns).collect()
    )


def test_review_scores(spark, odd_tables, tmp_path, run_with_failures):
    documents_df = CORPUS_FILES.read(spark, odd_tables)
    job = ReviewScores(spark, f"{tmp_path}/job")
    model = SentimentModel.fit(documents_df)
    model.save(f"{tmp_path}/model")
    run_with_failures(
        CORPUS_FILES, lambda stream_df: job.follow(stream_df, f"{tmp_path}/model")
    )
    assert_rows(job.read(), model.classify(unlabelled(documents_df)).collect())
