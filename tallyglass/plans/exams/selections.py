"""Filters, derived columns and conditional updates on exam results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyglass.operators import combining, missing, selection
from tallyglass.plans.exams.table import EXAM_RESULTS

DEDUCTION_RATE = 0.02


def filter_and_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to high scores with more than two attempts, then add deduction and type-cast columns."""
    filtered_df = EXAM_RESULTS.read(spark, data_dir).filter(
        (col("attempts") > 2)
        & col("score").between(15, 20)
        & col("qualified").isin("yes", "no")
    )
    deduction = col("score") * DEDUCTION_RATE
    is_qualified = col("qualified") == "yes"
    derived_columns = {
        "entry_type": lit("normal"),
        "deduction": deduction,
        "net_score": col("score") - deduction,
        "whole_score": col("score"),
        "attempts_text": col("attempts"),
        "is_qualified": is_qualified,
        "qualified_flag": is_qualified,
    }
    return (
        selection.select_columns(
            filtered_df, "result_no", slice("candidate_name", "qualified")
        )
        .transform(selection.rename_columns, {"candidate_name": "candidate"})
        .withColumns(derived_columns)
        .transform(
            selection.cast_columns,
            {"whole_score": "int", "attempts_text": "string", "qualified_flag": "int"},
        )
        .transform(selection.drop_columns, ["qualified"])
    )


def unscored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results with a missing score."""
    return missing.rows_missing(EXAM_RESULTS.read(spark, data_dir), ["score"]).drop(
        "score"
    )


def search_any_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results where any column contains ``a``, and those where any column contains 70 or 75."""
    matches = selection.search_cells(EXAM_RESULTS.read(spark, data_dir), ["a", "7[05]"])
    return matches.select(
        "pattern", "result_no", "row_label", "candidate_name", "matched_columns"
    )


def lookup_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up results by a single label, a list of labels and a label range."""
    results = EXAM_RESULTS.read(
        spark, data_dir, "result_no", "row_label", "candidate_name", "score"
    )
    selectors = {
        "one": col("row_label") == "d",
        "list": col("row_label").isin("a", "b", "f"),
        "range": selection.label_range(
            results, "row_label", "b", "h", order_by="result_no"
        ),
    }
    return selection.explode_by_conditions(results, selectors, "selector")


def update_and_mask_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update values by row label, assign grades, and mask values of 11 or more."""
    label = col("row_label")
    return (
        EXAM_RESULTS.read(
            spark, data_dir, "result_no", "row_label", "score", "attempts"
        )
        .transform(selection.update_where, label == "d", {"score": 19.0})
        .transform(selection.update_where, label.isin("a", "b", "f"), {"attempts": 0})
        .withColumn("grade", lit("normal"))
        .transform(selection.update_where, col("score") > 15, {"grade": "good"})
        .transform(
            selection.mask_cells,
            ["score", "attempts"],
            lambda value: value < 11,
            prefix="masked_",
        )
    )


def anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results for candidates who have never qualified."""
    results = EXAM_RESULTS.read(
        spark, data_dir, "result_no", "stt", "score", "qualified"
    )
    return combining.anti_join(results, results.filter("qualified = 'yes'"), ["stt"])
