"""Pivoting and unpivoting between long and wide formats."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, coalesce, get, lit

from tallyglass.functions.columns import as_column, array_literal, quoted
from tallyglass.functions.missing import nan_to_null, nan_to_null_sql
from tallyglass.operators.grouping import AGGREGATES
from tallyglass.operators.joins import collect_levels
from tallyglass.operators.nulls import with_keys
from tallyglass.operators.selection import get_column_kind


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Make column names unique, ignoring case as Spark does. Duplicates get the suffix `` (2)`` and so on."""
    unique_names: dict[str, str] = {}
    for base in names:
        name, suffix = base, 1
        while name.casefold() in unique_names:
            suffix += 1
            name = f"{base} ({suffix})"
        unique_names[name.casefold()] = name
    return list(unique_names.values())


def pivot_levels(df: DataFrame, index: Sequence[str], column: str) -> list[Any]:
    """Return the sorted distinct values of the pivot ``column``, ignoring rows with a missing key."""
    level_rows = collect_levels(
        with_keys(df, [*index, column]).select(as_column(column)).distinct(),
        f"values of {column}",
    )
    return sorted(level for (level,) in level_rows)


def pivot(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    values: Sequence[str],
    aggregates: Sequence[str] = ("mean",),
    levels: Sequence[Any] | None = None,
    fill: float | None = None,
) -> DataFrame:
    """Pivot to one row per ``index`` key and one column per value, aggregate and level of ``column``.

    Columns are named ``value__aggregate__level``, or just by the level if there is a single measure.
    If omitted, ``levels`` are inferred from the data and sorted. Rows with a missing key are dropped,
    and empty cells are null unless ``fill`` is given.
    """
    valid_df = with_keys(df, [*index, column])
    if levels is None:
        levels = pivot_levels(df, index, column)
    if not levels:
        return valid_df.select(*index).distinct()
    measures = [(value, agg_name) for value in values for agg_name in aggregates]
    level_idx_expr = array_position(array(*map(lit, levels)), as_column(column)) - 1
    wide_df = (
        valid_df.withColumn("_level_no", level_idx_expr)
        .groupBy(*index)
        .pivot("_level_no", list(range(len(levels))))
        .agg(
            *[
                AGGREGATES[agg_name](nan_to_null(df, value))
                for value, agg_name in measures
            ]
        )
        .toDF(
            *index,
            *[
                f"_{level_idx}_{measure_idx}"
                for level_idx in range(len(levels))
                for measure_idx in range(len(measures))
            ],
        )
    )
    value_exprs, names = [], []
    for measure_idx, (value, agg_name) in enumerate(measures):
        for level_idx, level in enumerate(levels):
            value_exprs.append(coalesce(f"_{level_idx}_{measure_idx}", lit(fill)))
            names.append(
                f"{value}__{agg_name}__{level}" if len(measures) > 1 else str(level)
            )
    return wide_df.select(*index, *value_exprs).toDF(
        *deduplicate_names([*index, *names])
    )


def crosstab(
    df: DataFrame, row: str, column: str, levels: Sequence[Any] | None = None
) -> DataFrame:
    """Build a two-way contingency table, with zeros for combinations that never occur."""
    return pivot(df, [row], column, [column], ["size"], levels, fill=0)


def melt(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    variable_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` to long format; ``variable_no`` is the source column's index in ``columns``.

    Rows with missing values are kept. If numeric and categorical columns are mixed, all are cast to string.
    """
    is_mixed = len({get_column_kind(df.schema[name].dataType) for name in columns}) > 1
    values_sql = ", ".join(
        (
            f"string({nan_to_null_sql(df, name)})"
            if is_mixed
            else nan_to_null_sql(df, name)
        )
        for name in columns
    )
    long_df = df.selectExpr(
        *map(quoted, ids),
        f"posexplode(array({values_sql})) AS (variable_no, {quoted(value_name)})",
    )
    variable = get(array_literal(columns, "string"), "variable_no").alias(variable_name)
    return long_df.select(
        *map(as_column, ids), "variable_no", variable, as_column(value_name)
    )
