"""Compute yearly averages, grades and admission decisions from raw marks, and build summary reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, expr

from tallyglass.functions import scoring
from tallyglass.functions.columns import evaluate_once
from tallyglass.operators import frequencies
from tallyglass.operators.filling import fill_constant, fill_mean
from tallyglass.operators.grouping import group_aggregate, outcome_breakdowns
from tallyglass.operators.selection import select_by_type
from tallyglass.plans.admissions.table import (
    ADMISSIONS,
    EXAM_SCORES,
    MAJORITY_CODE,
    get_term_mark_columns,
)
from tallyglass.sources.csv_files import write_csv

# Maps school years 10, 11 and 12 (numbered 1 to 3) to the term whose marks represent that year.
YEAR_TERMS = {1: 1, 2: 2, 3: 6}
YEAR_MARKS = [
    mark for term in YEAR_TERMS.values() for mark in get_term_mark_columns(term)
]
# Maths and literature have double weight in the yearly average.
SUBJECT_WEIGHTS = (2, 1, 1, 1, 2, 1, 1, 1)
# Weights of the three exam scores by exam block. All other blocks use equal weights.
BLOCK_WEIGHTS = {"A": (2, 1, 1), "A1": (2, 1, 1), "B": (1, 2, 1)}
PASS_MARK = 5.0
TEN_POINT_SCALE = (0, 10)
FOUR_POINT_SCALE = (0, 4)


def fill_missing_values(candidates: DataFrame) -> DataFrame:
    """Fill missing minority codes with 0 and impute missing scores with the column mean."""
    score_columns = [
        name
        for name in select_by_type(candidates, "numeric").columns
        if name not in ("stt", "dt")
    ]
    filled_df = fill_mean(candidates, score_columns)
    return (
        fill_constant(filled_df, MAJORITY_CODE)
        if "dt" in candidates.columns
        else filled_df
    )


def with_year_grades(candidates: DataFrame) -> DataFrame:
    """Add the weighted average ``tbm``, grade ``xl`` and four-point average ``us_tbm`` for each school year."""
    averages = {
        f"tbm{year}": scoring.weighted_score(
            get_term_mark_columns(term), SUBJECT_WEIGHTS
        )
        for year, term in YEAR_TERMS.items()
    }
    grades = {f"xl{year}": scoring.grade_band(f"tbm{year}") for year in YEAR_TERMS}
    rescaled = {
        f"us_{name}": scoring.rescale(name, TEN_POINT_SCALE, FOUR_POINT_SCALE)
        for name in averages
    }
    return candidates.withColumns(averages).withColumns(grades | rescaled)


def with_decision(candidates: DataFrame) -> DataFrame:
    """Add the admission decision ``kqxt``: 1 if the mean exam score, weighted by block, meets the pass mark."""
    exam_mean = scoring.score_by_category(EXAM_SCORES, "kt", BLOCK_WEIGHTS)
    return candidates.withColumn(
        "kqxt", scoring.threshold_decision(exam_mean, PASS_MARK)
    )


def build_scorecard(candidates: DataFrame) -> DataFrame:
    """Impute missing values and add grades and decisions: one scan for the means, then a shuffle-free projection."""
    # The generator splits codegen between imputation and grading. A single method would be too large to JIT-compile.
    filled_df = fill_missing_values(candidates).withColumn(
        "kt", evaluate_once(col("kt"))
    )
    return filled_df.transform(with_year_grades).transform(with_decision)


def _read_filled_admissions(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return fill_missing_values(ADMISSIONS.read(spark, data_dir, *columns))


def admissions_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all candidates with imputed values, yearly averages, grades and the admission decision.

    If ``out_dir`` is set, also export the result there as CSV.
    """
    scorecard_df = build_scorecard(ADMISSIONS.scan(spark, data_dir))
    if out_dir:
        write_csv(scorecard_df, out_dir, "scorecard_csv")
    return scorecard_df


def scorecard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate candidate count, pass count and mean four-point average by exam block and final-year grade."""
    scorecard_df = build_scorecard(
        ADMISSIONS.read(spark, data_dir, *YEAR_MARKS, *EXAM_SCORES, "kt")
    )
    measures = {
        "candidates": ("kqxt", "size"),
        "passed": ("kqxt", "sum"),
        "mean_us_tbm3": ("us_tbm3", "mean"),
    }
    return group_aggregate(
        scorecard_df.withColumn("xl3", evaluate_once(col("xl3"))),
        ["kt", "xl3"],
        measures,
    )


def admissions_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures by exam block, region, sex, ethnicity, and block within region."""
    decisions_df = with_decision(
        _read_filled_admissions(spark, data_dir, [*EXAM_SCORES, "kt", "kv", "gt", "dt"])
    )
    formatted_df = decisions_df.withColumn(
        "dt", expr("string(try_cast(dt - dt % 1 AS decimal(38, 0)))")
    )
    breakdowns = {
        "kt": ["kt"],
        "kv": ["kv"],
        "gt": ["gt"],
        "dt": ["dt"],
        "kt_kv": ["kt", "kv"],
    }
    return outcome_breakdowns(formatted_df, "kqxt", breakdowns).selectExpr(
        "breakdown",
        "coalesce(kt, kv, gt, dt) AS level",
        "if(breakdown = 'kt_kv', kv, NULL) AS second_level",
        "n AS candidates",
        "positives AS passed",
        "negatives AS failed",
        "rate AS pass_rate",
    )


def grade_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count female candidates by school year and grade, including zero counts."""
    female_df = with_year_grades(
        _read_filled_admissions(spark, data_dir, [*YEAR_MARKS, "gt"])
    ).filter("gt = 'F'")
    counts_df = frequencies.count_series(
        female_df, [f"xl{year}" for year in YEAR_TERMS], scoring.GRADE_LABELS
    )
    return counts_df.toDF("series", "band", "band_no", "n")


def four_point_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables of the three yearly four-point averages, rounded to two decimals."""
    graded_df = with_year_grades(_read_filled_admissions(spark, data_dir, YEAR_MARKS))
    averages_df = graded_df.select(
        *[bround(f"us_tbm{year}", 2).alias(f"us_tbm{year}") for year in YEAR_TERMS]
    )
    return frequencies.frequency_table(averages_df, averages_df.columns).drop(
        "text_value"
    )


def subgroup_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate ethnicity for men, region for high-scoring ethnic-majority men, and passing scores in region 2NT."""
    subgroups_df = _read_filled_admissions(
        spark, data_dir, [*EXAM_SCORES, "kv", "gt", "dt"]
    ).selectExpr(
        "if(gt = 'M', dt, NULL) AS male_dt",
        "if(gt = 'M' AND dt = 0 AND dh1 >= 5 AND dh2 >= 4 AND dh3 >= 4, kv, NULL) AS strong_male_kv",
        *[
            f"if(kv = '2NT' AND {score} >= 5, {score}, NULL) AS `2nt_{score}`"
            for score in EXAM_SCORES
        ],
    )
    frequency_df = frequencies.frequency_table(subgroups_df, subgroups_df.columns)
    return frequency_df.selectExpr(
        "variable AS subgroup", "text_value", "number_value", "n", "share"
    )
