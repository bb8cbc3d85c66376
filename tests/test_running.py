"""Tests for the CLI, the shared checkpoint directory, and analyses on empty or tiny inputs."""

import logging
from types import SimpleNamespace

import pytest

from tallyglass import cli, workspace
from tallyglass.plans.common import get_query_sql
from tallyglass.sources import filesystem
from tallyglass.sources.versions import read_published
from tests.odd_tables import write_tables
from tests.support import assert_rows, run_selected

WITHOUT_SQL = {
    name: analysis
    for name, analysis in cli.discover_analyses().items()
    if not get_query_sql(analysis) and not name.endswith("_csv")
}


def test_job_prints_result_and_logs_missing_values(spark, odd_tables, capsys, caplog):
    with caplog.at_level(logging.INFO, "tallyglass"):
        assert cli.main(["pulse_readings_with_patients", "--data", odd_tables]) == 0
    assert "pulse_filled" in capsys.readouterr().out
    assert "Missing before filling" in caplog.text and "missing_share" in caplog.text


@pytest.mark.parametrize("job", ["entrance_score_regression", "admission_model_train"])
@pytest.mark.parametrize("is_damaged", [False, True])
def test_unreadable_input_is_reported_and_stops_the_job(
    spark, tmp_path, capsys, job, is_damaged
):
    if is_damaged:
        # Write a file that is deliberately not valid Parquet to simulate corrupt input.
        (tmp_path / "admissions.parquet").write_text("not a table")
    assert (
        cli.main([job, "--data", str(tmp_path), "--out", f"{tmp_path}/out"])
        == cli.EXIT_UNREADABLE_INPUT
    )
    assert "Cannot read the input" in capsys.readouterr().err
    assert not (tmp_path / "out" / job).exists()


def test_stream_scores_with_model_saved_by_another_job(
    spark, odd_tables, tmp_path, capsys
):
    stream_args = [
        "follow_review_scores",
        "--data",
        f"{odd_tables}/corpus_files.parquet",
        "--out",
        str(tmp_path),
    ]
    assert cli.main(stream_args) == cli.EXIT_UNREADABLE_INPUT
    assert (
        cli.main(
            ["sentiment_model_terms", "--data", odd_tables, "--out", str(tmp_path)]
        )
        == 0
    )
    assert cli.main(stream_args) == 0
    assert "pos" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["follow_severity_counts", "follow_latest_figures"])
def test_stream_processes_available_files(spark, odd_tables, tmp_path, capsys, job):
    assert (
        cli.main(
            [
                job,
                "--data",
                f"{odd_tables}/case_reports.parquet",
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert "2023-03" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", ["fill_series_gaps", "shuffle_and_split", "review_sentiment"]
)
def test_result_is_unchanged_after_losing_shuffle_output_and_cached_blocks(
    spark, odd_tables, as_if_huge, job
):
    result_df = cli.discover_analyses()[job](spark, odd_tables)
    expected = result_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    assert_rows(result_df, expected)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///scratch"


def test_local_mode_without_checkpoint_dir_falls_back_to_warehouse_dir():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local[2]"),
        conf={"spark.sql.warehouse.dir": "/w/"},
    )
    assert workspace.get_shared_folder(session) == "/w/checkpoints"


def test_scratch_data_is_deleted_on_exit_and_retained_result_on_outer_exit(spark):
    with workspace.scratch(spark):
        with workspace.scratch(spark) as retain:
            intermediate_df = workspace.materialize(spark.range(5))
            result_df = retain(intermediate_df.filter("id > 2"))
        assert not filesystem.exists(spark, intermediate_df.inputFiles()[0])
        assert_rows(result_df, [(3,), (4,)])
    assert not filesystem.exists(spark, result_df.inputFiles()[0])


@pytest.fixture(scope="module")
def on_next_to_no_data(request, spark, empty_tables, tmp_path_factory):
    tiny_tables = write_tables(tmp_path_factory.mktemp("tiny"), rows_per_table=2)
    fixed_row_counts = {
        "admission_model_coefficients": 4,
        "nicotine_ols_coefficients": 6,
    }

    def check_analysis(name: str) -> None:
        assert len(
            WITHOUT_SQL[name](spark, empty_tables).collect()
        ) == fixed_row_counts.get(name, 0)
        WITHOUT_SQL[name](spark, tiny_tables).collect()

    return run_selected(request, check_analysis)
