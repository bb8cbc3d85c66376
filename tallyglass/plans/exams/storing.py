"""Upsert exam results into a current-score table and export them as JSON."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from tallyglass.operators.binning import get_column_range
from tallyglass.plans.exams.table import EXAM_RESULTS
from tallyglass.sources import column_json
from tallyglass.sources.keyed_table import ROWS_PER_BUCKET, KeyedTable
from tallyglass.workspace import new_scratch_path

SCORE_SCHEMA = "stt bigint, result_no bigint, score double, attempts bigint, qualified string, first_result_no bigint"
NUM_BATCHES = 2


def _get_latest_per_candidate(assignments: DataFrame) -> DataFrame:
    latest = max_by(
        struct("result_no", "score", "attempts", "qualified"), "result_no"
    ).alias("latest")
    deduplicated_df = assignments.groupBy("stt").agg(
        latest, F.min("first_result_no").alias("first_result_no")
    )
    return deduplicated_df.select("stt", "latest.*", "first_result_no")


def get_score_table(
    spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> KeyedTable:
    """Return the keyed table that stores each candidate's current score and first scored result number."""
    return KeyedTable(
        spark, folder, SCORE_SCHEMA, ["stt"], _get_latest_per_candidate, rows_per_bucket
    )


def upsert_scores(table: KeyedTable, results: DataFrame) -> None:
    """Upsert a batch of results, skipping rows with a missing candidate number or score."""
    table.upsert(
        results.dropna(subset=["stt", "score"]).withColumn(
            "first_result_no", col("result_no")
        )
    )


def exam_scores_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all results into the current-score table, in batches ordered by ``result_no``."""
    table = get_score_table(
        spark, f"{out_dir or new_scratch_path(spark, 'exam-scores')}/current_scores"
    )
    results = EXAM_RESULTS.read(spark, data_dir)
    min_id, max_id = get_column_range(results, "result_no")
    batch_bounds = [
        min_id + (max_id + 1 - min_id) * batch // NUM_BATCHES
        for batch in range(NUM_BATCHES + 1)
    ]
    for start, stop in pairwise(batch_bounds):
        upsert_scores(table, results.filter(col("result_no").between(start, stop - 1)))
    return table.read()


def write_column_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the results as column-oriented JSON shards of 1,000 rows, indexed by ``result_no``."""
    output_path = f"{out_dir or new_scratch_path(spark, 'exam-json')}/results_json"
    shards = column_json.write_column_json(
        EXAM_RESULTS.read(spark, data_dir), output_path, "result_no"
    )
    return shards.toDF(
        "shard_no", "n_rows", "first_result_no", "last_result_no", "document"
    )


def column_json_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the results as column-oriented JSON and read them back."""
    out_dir = out_dir or new_scratch_path(spark, "exam-json")
    write_column_json(spark, data_dir, out_dir)
    return column_json.read_column_json_table(
        spark, f"{out_dir}/results_json", EXAM_RESULTS.schema
    )
