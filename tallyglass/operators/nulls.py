"""Shared handling of NaN values and missing grouping keys for operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyglass.functions.columns import quoted
from tallyglass.functions.missing import nan_to_null_sql


def nan_as_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in ``columns`` (all by default), since Spark sorts NaN above every number."""
    exprs = {
        name: nan_to_null_sql(df, name)
        for name in (df.columns if columns is None else columns)
    }
    replacements = {
        name: f"{expr} AS {quoted(name)}"
        for name, expr in exprs.items()
        if expr != quoted(name)
    }
    return (
        df.selectExpr(*[replacements.get(name, quoted(name)) for name in df.columns])
        if replacements
        else df
    )


def _keys_not_null_sql(df: DataFrame, keys: Sequence[str]) -> str:
    return " AND ".join(f"{nan_to_null_sql(df, key)} IS NOT NULL" for key in keys)


def with_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any key column, as they belong to no group."""
    return df.filter(_keys_not_null_sql(df, keys)) if keys else df


def with_overall(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``with_keys`` plus a null-keyed copy of every row, so one aggregation gives group and grand totals.

    An all-null row is appended so that the grand total group exists even when the input is empty.
    """
    if keys:
        expanded_df = df.selectExpr(
            "*",
            f"explode(if({_keys_not_null_sql(df, keys)}, array(false, true), array(false))) AS _keyed",
        )
        key_exprs = {
            key: f"if(_keyed, {quoted(key)}, NULL) AS {quoted(key)}" for key in keys
        }
        df = expanded_df.selectExpr(
            *[key_exprs.get(name, quoted(name)) for name in df.columns]
        )
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
