"""Reshaping, sorting and derived columns for the admissions table."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, get, lit

from tallyglass.functions import arrays, randomness, sequences
from tallyglass.functions.columns import array_literal
from tallyglass.operators import sampling
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.operators.positions import head, tail
from tallyglass.operators.reshaping import melt
from tallyglass.plans.admissions.table import (
    ADMISSIONS,
    MARKS,
    SUBJECTS,
    get_term_mark_columns,
)
from tallyglass.plans.common import SEED
from tallyglass.session import run_concurrently

PREVIEW_ROWS = 10
TEST_SHARE = 0.2


def admissions_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten and the last ten candidates."""
    candidates = ADMISSIONS.read(spark, data_dir)
    head_df = head(candidates, ["stt"], PREVIEW_ROWS).selectExpr("'head' AS part", "*")
    return head_df.union(
        tail(candidates, ["stt"], PREVIEW_ROWS).selectExpr("'tail' AS part", "*")
    )


def melt_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per candidate and school mark, parsing the subject and term from the column name."""
    long_df = melt(
        ADMISSIONS.scan(spark, data_dir), ["stt", "gt", "kt"], MARKS, value_name="score"
    )
    subject = get(array_literal([mark[0] for mark in MARKS], "string"), "variable_no")
    term = get(array_literal([int(mark[1]) for mark in MARKS], "int"), "variable_no")
    return long_df.select(
        "stt",
        "gt",
        "kt",
        "variable",
        subject.alias("subject"),
        term.alias("term"),
        "score",
    )


def sort_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each candidate's sort positions: by the first entrance score, and by sex then the second entrance score."""
    candidates = ADMISSIONS.read(spark, data_dir, "stt", "gt", "dh1", "dh2")
    by_score, by_sex = run_concurrently(
        spark,
        lambda: OrderedGroups(candidates, ["dh1", "stt"]),
        lambda: OrderedGroups(
            candidates, ["dh2", "stt"], by=["gt"], across_groups=True
        ),
    )
    ranked_df = by_score.with_position("dh1_position")
    return by_sex.with_position(
        "position_in_gt", overall_name="gt_dh2_position", onto=ranked_df
    )


def shuffle_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the candidates a deterministic random order and flag the first 20% as the test set."""
    ordered = sampling.order_randomly(
        ADMISSIONS.read(spark, data_dir, "stt"), ["stt"], SEED
    )
    test_size = sampling.compute_holdout_size(ordered.row_count, TEST_SHARE)
    return ordered.with_position("shuffle_no").selectExpr(
        "*",
        f"shuffle_no < {test_size} AS is_test",
        f"{ordered.row_count}L AS n_rows",
        f"{test_size}L AS test_rows",
    )


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate fixed-step, evenly spaced, constant and seeded random columns for the candidates."""
    ordered = OrderedGroups(ADMISSIONS.read(spark, data_dir, "stt"), ["stt"])
    return ordered.with_position("i").withColumns(
        {
            "stepped": sequences.stepped("i", start=30, step=2),
            "spaced": sequences.linspace("i", ordered.row_count, start=15, stop=55),
            "constant_value": lit(5.0),
            "uniform_draw": randomness.random_integer(["stt"], 0, 100, SEED).cast(
                "int"
            ),
            "normal_draw": randomness.random_normal(
                ["stt"], mean=5, deviation=0.5, seed=SEED
            ),
        }
    )


def array_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply element-wise arithmetic, comparisons and masking to each candidate's first- and last-term marks."""
    first_term = get_term_mark_columns(1)
    last_term = get_term_mark_columns(6)
    vectors_df = ADMISSIONS.read(
        spark, data_dir, "stt", *first_term, *last_term
    ).select("stt", array(*first_term).alias("a"), array(*last_term).alias("b"))
    comparisons = {
        "greater": operator.gt,
        "greater_equal": operator.ge,
        "less": operator.lt,
        "less_equal": operator.le,
    }
    result_exprs = {
        "plus_two": arrays.elementwise("a", operator.add, 2),
        "product": arrays.elementwise("a", operator.mul, "b"),
        "root": arrays.square_root("a"),
        **{
            f"is_{name}": arrays.compare("a", op, "b")
            for name, op in comparisons.items()
        },
        "chosen": arrays.select_by_mask(
            arrays.compare("a", operator.gt, "b"), "a", "b"
        ),
        "negated": arrays.update_where(
            "a", lambda mark, _: mark.between(9, 15), operator.neg
        ),
        "ends_only": arrays.update_where(
            "a", lambda _, idx: idx.between(1, len(SUBJECTS) - 2), lambda _: lit(0.0)
        ),
        "dot": arrays.dot("a", "b"),
    }
    return vectors_df.withColumns(result_exprs).drop("a", "b")
