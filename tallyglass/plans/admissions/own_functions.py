"""User-defined Python functions applied to the rows and columns of the admissions table."""

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession

from tallyglass.functions.scoring import GRADE_EDGES, GRADE_LABELS
from tallyglass.operators import custom
from tallyglass.operators.reductions import Reduction, apply_column
from tallyglass.plans.admissions.table import (
    ADMISSIONS,
    ATTAINMENT_CODES,
    ATTAINMENT_EDGES,
    EXAM_SCORES,
    SCORES,
)

MEAN = Reduction(
    summarise=lambda values: (float(values.sum()), len(values)),
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    finish=lambda state: state[0] / state[1],
)


def _grade_score(score: float | None) -> str | None:
    return None if score is None else GRADE_LABELS[bisect_right(GRADE_EDGES, score) - 1]


def _exam_mean(scores: dict[str, float | None]) -> float | None:
    return (
        None
        if None in scores.values()
        else (scores["dh1"] + scores["dh2"] + scores["dh3"]) / 3
    )


def _classify_attainment(mark: float | None) -> tuple[int, str] | None:
    class_idx = -1 if mark is None else bisect_right(ATTAINMENT_EDGES, mark) - 1
    return (class_idx, ATTAINMENT_CODES[class_idx]) if class_idx >= 0 else None


def apply_row_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's grade, mean exam score and attainment class with Python UDFs."""
    return (
        ADMISSIONS.read(spark, data_dir, "stt", "t1", *EXAM_SCORES)
        .transform(custom.apply_scalar, "dh1", _grade_score, "dh1_band", "string")
        .transform(custom.apply_row, EXAM_SCORES, _exam_mean, "exam_mean", "double")
        .transform(
            custom.apply_expand,
            "t1",
            _classify_attainment,
            "t1_class_no int, t1_class string",
        )
        .drop("t1", *EXAM_SCORES)
    )


def apply_column_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each score column with a Python reduction, overall and per exam block."""
    means_df = apply_column(
        ADMISSIONS.scan(spark, data_dir),
        SCORES,
        MEAN,
        "double",
        by=["kt"],
        overall=True,
    )
    return means_df.selectExpr("if(kt IS NULL, 'all', 'kt') AS scope", "*")
