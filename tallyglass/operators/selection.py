"""Column selection, row filtering and conditional updates.

Operations already covered by Spark's ``filter``, ``between``, ``isin`` and ``withColumns`` are not wrapped.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from tallyglass.functions.columns import any_of, as_column, names_where, quoted
from tallyglass.functions.missing import nan_to_null
from tallyglass.functions.strings import format_decimal

ColumnKind = Literal["numeric", "categorical"]


def _require_columns(df: DataFrame, names: Sequence[str]) -> None:
    if missing_columns := [name for name in names if name not in df.columns]:
        raise KeyError(f"No such columns: {', '.join(missing_columns)}")


def get_column_kind(data_type: DataType) -> ColumnKind:
    """Classify a Spark data type as numeric or categorical."""
    return "numeric" if isinstance(data_type, NumericType) else "categorical"


def select_by_type(df: DataFrame, kind: ColumnKind) -> DataFrame:
    """Select either the numeric or the categorical columns."""
    return df.selectExpr(
        *[
            quoted(field.name)
            for field in df.schema
            if get_column_kind(field.dataType) == kind
        ]
    )


def select_columns(df: DataFrame, *selectors: str | int | slice) -> DataFrame:
    """Select columns by name, by position, or by a slice of either.

    A slice of names includes its end; a slice of positions excludes it.
    """
    names = []
    for selector in selectors:
        if isinstance(selector, slice):
            start = (
                df.columns.index(selector.start)
                if isinstance(selector.start, str)
                else selector.start
            )
            stop = (
                df.columns.index(selector.stop) + 1
                if isinstance(selector.stop, str)
                else selector.stop
            )
            names += df.columns[start : stop : selector.step]
        else:
            names.append(
                df.columns[selector] if isinstance(selector, int) else selector
            )
    return df.select(*map(as_column, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises ``KeyError`` for an unknown column."""
    _require_columns(df, names)
    return df.drop(*names)


def rename_columns(
    df: DataFrame, names: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Rename some columns with a mapping, or all of them with a list. An unknown column raises ``KeyError``."""
    if not isinstance(names, Mapping):
        return df.toDF(*names)
    _require_columns(df, list(names))
    return df.toDF(*[names.get(name, name) for name in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns. Integer casts truncate toward zero, and values that can't be cast become null."""
    return df.withColumns(
        {
            name: nan_to_null(df, name).try_cast(data_type)
            for name, data_type in types.items()
        }
    )


def explode_by_conditions(
    df: DataFrame, conditions: Mapping[str, Column], output_column: str
) -> DataFrame:
    """Apply several named filters in one scan, emitting each row once per matching condition."""
    return df.filter(any_of(conditions.values())).select(
        explode(names_where(conditions)).alias(output_column), "*"
    )


def search_cells(df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the rows in which any column, converted to a string, matches a regular expression.

    A row appears once per matching ``pattern``, with a comma-separated list of its
    ``matched_columns``. Missing values never match.
    """
    string_exprs = []
    for field in df.schema:
        column = nan_to_null(df, field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        string_exprs.append(
            format_decimal(column) if is_float else column.cast("string")
        )

    def match_pattern(pattern: str) -> Column:
        matches = [
            when(col("_texts")[i].rlike(pattern), name)
            for i, name in enumerate(df.columns)
        ]
        return struct(
            lit(pattern).alias("pattern"),
            concat_ws(",", *matches).alias("matched_columns"),
        )

    matches_df = df.withColumn("_texts", array(*string_exprs)).select(
        "*", inline(array(*map(match_pattern, patterns)))
    )
    return matches_df.filter(col("matched_columns") != "").drop("_texts")


def label_range(
    df: DataFrame, label_column: str, first: Any, last: Any, order_by: str
) -> Column:
    """Build a predicate for the rows from the first labelled ``first`` through the last labelled ``last``.

    The range follows ``order_by``, not the labels' sort order, and is empty if either label is absent. The
    bounds are computed eagerly, so the predicate is a simple comparison that can be pushed down to the scan.
    """
    labels = as_column(label_column)
    position = as_column(order_by)
    endpoints_df = df.filter(labels.isin(first, last))
    start, stop = endpoints_df.agg(
        F.min(when(labels == first, position)), F.max(when(labels == last, position))
    ).first()
    return (
        lit(False) if start is None or stop is None else position.between(start, stop)
    )


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Set the given columns to literals or expressions in the rows that match ``condition``."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(as_column(name))
            for name, value in values.items()
        }
    )


def mask_cells(
    df: DataFrame,
    columns: Sequence[str],
    keep: Callable[[Column], Column],
    prefix: str = "",
) -> DataFrame:
    """Set values that fail the ``keep`` predicate to null. With a ``prefix``, write the results to new columns."""
    return df.withColumns(
        {
            prefix + name: when(keep(nan_to_null(df, name)), nan_to_null(df, name))
            for name in columns
        }
    )
