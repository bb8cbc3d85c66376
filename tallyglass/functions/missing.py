"""Normalize missing values, such as NaN and sentinel strings, to SQL null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DoubleType, FloatType

from tallyglass.functions.columns import ColumnLike, as_column, quoted


def nan_to_null_sql(df: DataFrame, name: str) -> str:
    """Build SQL that replaces NaN with null in a column. Wide tables are planned much faster from SQL strings."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, (DoubleType, FloatType)):
        return f"nanvl({quoted(name)}, CAST(NULL AS {data_type.simpleString()}))"
    return quoted(name)


def nan_to_null(df: DataFrame, column: ColumnLike) -> Column:
    """Replace NaN with null in a named column of ``df``. Expressions are returned unchanged."""
    return expr(nan_to_null_sql(df, column)) if isinstance(column, str) else column


def count_non_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the non-null, non-NaN values across ``columns`` in each row."""
    return expr(
        " + ".join(f"int({nan_to_null_sql(df, name)} IS NOT NULL)" for name in columns)
    )


def replace_sentinels(text: ColumnLike, sentinels: Sequence[str]) -> Column:
    """Replace values that exactly match a sentinel, such as ``-`` or ``NA``, with null."""
    text = as_column(text)
    return when(~text.isin(*sentinels), text) if sentinels else text
