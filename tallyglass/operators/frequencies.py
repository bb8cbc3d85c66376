"""Value counts, frequency tables, modes and crosstabs."""

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
)

from tallyglass.functions.columns import as_column, array_literal, sql_string_literal
from tallyglass.functions.missing import nan_to_null_sql
from tallyglass.operators.joins import LookupTable, join_lookup
from tallyglass.operators.nulls import with_keys
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.operators.selection import get_column_kind
from tallyglass.session import run_concurrently
from tallyglass.workspace import checkpoint


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct non-missing values of ``column`` with their count ``n``."""
    keys = [*by, column]
    return with_keys(df, keys).groupBy(*map(as_column, keys)).agg(expr("count(*) AS n"))


def get_value_column_names(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each input column to its value column in ``cell_counts``. Columns of the same type share one."""
    types = list(dict.fromkeys(df.schema[name].dataType for name in columns))
    return {name: f"slot_{types.index(df.schema[name].dataType)}" for name in columns}


def cell_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts for columns of mixed types, reading each column once and without casting.

    Returns one row per ``column_no`` (the index in ``columns``) and value, with its count ``n``. Each column's
    missing values are counted in a single row flagged ``is_missing``.
    """
    value_columns = get_value_column_names(df, columns)

    def count_values(value_column: str) -> DataFrame:
        indices = [
            i for i, name in enumerate(columns) if value_columns[name] == value_column
        ]
        values_sql = ", ".join(nan_to_null_sql(df, columns[i]) for i in indices)
        counts = (
            df.selectExpr(f"posexplode(array({values_sql}))")
            .groupBy("pos", "col")
            .count()
        )
        column_no = f"array({', '.join(map(str, indices))})[pos] AS column_no"
        return counts.selectExpr(
            column_no,
            f"col AS {value_column}",
            "count AS n",
            "col IS NULL AS is_missing",
        )

    counts_by_type = map(count_values, dict.fromkeys(value_columns.values()))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        counts_by_type,
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's mode (the smallest value on a tie), or ``None`` if it has no values.

    Spark's ``mode`` gathers all distinct values in one task. Here the final shuffle moves only each task's top value.
    """
    mode_exprs = [
        f"min(if(column_no = {i} AND NOT is_missing, struct(-n AS rarity, {value_column} AS value), NULL)).value"
        for i, value_column in enumerate(get_value_column_names(df, columns).values())
    ]
    return dict(zip(columns, cell_counts(df, columns).selectExpr(*mode_exprs).first()))


def modes(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return all modes of each group, with ``n``, ``n_modes`` and ``is_smallest``."""
    counts = checkpoint(value_counts(df, column, by))
    ties = counts.groupBy(*by, "n").agg(
        expr("count(*) AS n_modes"), F.min(as_column(column)).alias("_smallest")
    )
    mode_stats = ties.groupBy(*by).agg(
        F.max("n").alias("_most"),
        max_by("n_modes", "n").alias("n_modes"),
        max_by("_smallest", "n").alias("_smallest"),
    )
    modes_df = join_lookup(counts, mode_stats, by, "inner").filter("n = _most")
    is_smallest = as_column(column) == col("_smallest")
    return modes_df.select(
        *by, as_column(column), "n", "n_modes", is_smallest.alias("is_smallest")
    )


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``variable``'s non-missing values in ascending order, with counts, proportions and running totals.

    Values of numeric columns are stored in ``number_value``, and all others in ``text_value``.
    """
    structs = []
    for name in columns:
        value = nan_to_null_sql(df, name)
        text, number = (
            ("NULL", value)
            if get_column_kind(df.schema[name].dataType) == "numeric"
            else (value, "NULL")
        )
        structs.append(
            f"struct({sql_string_literal(name)} variable, string({text}) text_value, double({number}) number_value)"
        )
    counts = (
        df.selectExpr(f"inline(array({', '.join(structs)}))")
        .filter("text_value IS NOT NULL OR number_value IS NOT NULL")
        .groupBy("variable", "text_value", "number_value")
        .agg(expr("count(*) AS n"))
    )
    ordered = OrderedGroups(
        counts, ["text_value", "number_value"], by=["variable"], store=checkpoint
    )
    windowed = ordered.with_windows(
        running={"place": lit(1), "running_n": col("n")}, totals={"total": col("n")}
    )
    return windowed.selectExpr(
        "variable",
        "place",
        "text_value",
        "number_value",
        "n",
        "n / total AS share",
        "running_n",
        "running_n / total AS running_share",
    )


def count_series(
    df: DataFrame, columns: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Count each ``level`` in each column (``series``) for a grouped bar chart, including zero counts."""
    counts = [
        struct(
            lit(name).alias("series"),
            array(*[count_if(as_column(name) == level) for level in levels]).alias(
                "counts"
            ),
        )
        for name in columns
    ]
    return (
        df.agg(array(*counts).alias("all_series"))
        .select(inline("all_series"))
        .select("series", posexplode("counts").alias("level_no", "n"))
        .select(
            "series",
            get(array_literal(levels, "string"), "level_no").alias("level"),
            "level_no",
            "n",
        )
    )


def crosstab_shares(df: DataFrame, row: str, column: str) -> DataFrame:
    """Cross-tabulate two variables, returning ``n``, ``row_share`` and ``column_share`` for every pair of values.

    Unobserved combinations have ``n`` 0. Either variable may have high cardinality: the values of both are
    indexed, and the cells are generated from a range partitioned evenly across tasks.
    """
    counts = checkpoint(value_counts(df, column, [row]).toDF("_row", "_column", "n"))

    def build_marginal(name: str) -> LookupTable:
        totals = counts.groupBy(name).agg(F.sum("n").alias(f"{name}_total"))
        return LookupTable(
            OrderedGroups(totals, [name]).with_position(f"{name}_no"),
            levels=expr("count(*)"),
        )

    rows, columns = run_concurrently(
        df.sparkSession,
        lambda: build_marginal("_row"),
        lambda: build_marginal("_column"),
    )
    n_cols = columns.figures["levels"]
    cells = df.sparkSession.range(rows.figures["levels"] * n_cols)
    cell_indices = cells.selectExpr(
        f"id div {n_cols or 1} AS _row_no", f"id % {n_cols or 1} AS _column_no"
    )
    grid = columns.attach_to(rows.attach_to(cell_indices, ["_row_no"]), ["_column_no"])
    filled = grid.join(counts, ["_row", "_column"], "left").fillna({"n": 0})
    shares = filled.selectExpr(
        "_row",
        "_column",
        "n",
        "n / _row_total AS row_share",
        "n / _column_total AS column_share",
    )
    return shares.withColumnsRenamed({"_row": row, "_column": column})
