"""Key joins, positional joins and set operations between exam results and admission records."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.operators import combining
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.plans.admissions.table import ADMISSIONS, EXAM_SCORES
from tallyglass.plans.exams.table import EXAM_RESULTS


def merge_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join exam results to admission records on the candidate number."""
    results = EXAM_RESULTS.read(
        spark, data_dir, "result_no", "stt", "score", "attempts"
    )
    return combining.merge_on_key(
        results,
        ADMISSIONS.read(spark, data_dir, "stt", "gt", "kv", "kt", "dh1"),
        ["stt"],
    )


def aligned_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join entrance score ``a`` and exam score ``b`` by candidate, then add, subtract, multiply and divide them."""
    exam_df = EXAM_RESULTS.read(
        spark, data_dir, "stt", "result_no", "score"
    ).withColumnRenamed("score", "b")
    entrance_df = ADMISSIONS.read(spark, data_dir, "stt", "dh1").withColumnRenamed(
        "dh1", "a"
    )
    aligned_df = combining.aligned_arithmetic(exam_df, entrance_df, ["stt"], "a", "b")
    return aligned_df.select(
        "stt", "result_no", "a", "b", "total", "difference", "product", "quotient"
    )


def concat_columns_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate admission records and exam results column-wise by row position."""
    candidates = ADMISSIONS.read(spark, data_dir, "stt", "kt", "dh1")
    results = EXAM_RESULTS.read(spark, data_dir, "result_no", "candidate_name", "score")
    return combining.concat_columns_by_position(
        [(candidates, ["stt"]), (results, ["result_no"])]
    )


def reindex_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex admission records to follow the exam results' order, with nulls for unmatched candidates."""
    labels = EXAM_RESULTS.read(spark, data_dir, "result_no", "stt")
    reindexed_df = combining.reindex(
        ADMISSIONS.read(spark, data_dir, "stt", "kt", *EXAM_SCORES), labels, ["stt"]
    )
    numbered_df = OrderedGroups(labels, ["result_no"]).with_position(
        "list_no", onto=reindexed_df
    )
    return numbered_df.select("list_no", "stt", "is_found", "kt", *EXAM_SCORES)


def union_and_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted union and intersection of the candidate numbers in the two tables."""
    candidates = ADMISSIONS.read(spark, data_dir, "stt")
    results = EXAM_RESULTS.read(spark, data_dir, "stt")
    return combining.union_and_intersection(candidates, results, "stt")
