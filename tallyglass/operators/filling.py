"""Impute missing values from column, group or series statistics. Non-missing values are left unchanged."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, expr, lit, try_divide, when

from tallyglass.functions.columns import ColumnLike, as_column, quoted
from tallyglass.functions.missing import nan_to_null, nan_to_null_sql
from tallyglass.operators.distributions import Distribution
from tallyglass.operators.frequencies import column_modes
from tallyglass.operators.joins import LookupTable, join_lookup, with_summary
from tallyglass.operators.nulls import with_keys
from tallyglass.operators.ordered import OrderedGroups


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's mean in one scan. Columns with no values map to ``None``."""
    return dict(
        zip(
            columns,
            df.selectExpr(
                *[f"avg(double({nan_to_null_sql(df, name)}))" for name in columns]
            ).first(),
        )
    )


def fill_constant(df: DataFrame, fills: Mapping[str, Any]) -> DataFrame:
    """Fill missing values with a constant per column. Unlike ``fillna``, a float widens an integer column."""
    return df.withColumns(
        {
            name: coalesce(nan_to_null(df, name), lit(value))
            for name, value in fills.items()
        }
    )


def fill_mean(
    df: DataFrame, columns: Sequence[str], rounded: Sequence[str] = ()
) -> DataFrame:
    """Fill missing values with the column mean, rounded half-even to an integer for columns in ``rounded``."""
    fill_exprs = {}
    for name, mean in column_means(df, columns).items():
        mean_sql = (
            "NULL" if mean is None else f"'{round(mean) if name in rounded else mean}'"
        )
        fill_exprs[name] = (
            f"ifnull(double({nan_to_null_sql(df, name)}), double({mean_sql})) AS {quoted(name)}"
        )
    return df.selectExpr(*[fill_exprs.get(name, quoted(name)) for name in df.columns])


def fill_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values in columns of any type with the mode, choosing the smallest value on a tie."""
    return fill_constant(df, column_modes(df, columns))


def fill_by_group(
    df: DataFrame, by: Sequence[str], fills: Mapping[str, Literal["mean", "median"]]
) -> DataFrame:
    """Fill missing values in each named column with the group's mean or exact median.

    A value remains missing if a group key is missing or the group has no values. ``df`` is scanned twice,
    and is not shuffled when there are few groups.
    """
    valid_df = with_keys(df, by)
    aliases = {name: f"_fill_{i}" for i, name in enumerate(fills)}
    means = [
        avg(nan_to_null(df, name).cast("double")).alias(aliases[name])
        for name in fills
        if fills[name] == "mean"
    ]
    stats_dfs = [valid_df.groupBy(*by).agg(*means)] if means else []
    for name in (name for name in fills if fills[name] == "median"):
        stats_dfs.append(
            Distribution(valid_df, name, by).summary("median").toDF(*by, aliases[name])
        )
    group_stats = reduce(
        lambda left, right: (
            left.join(right, list(by)) if by else with_summary(left, right)
        ),
        stats_dfs,
    )
    fill_exprs = {
        name: coalesce(nan_to_null(df, name).cast("double"), alias)
        for name, alias in aliases.items()
    }
    return (
        join_lookup(df, group_stats, by)
        .withColumns(fill_exprs)
        .select(*map(as_column, df.columns))
    )


def fill_series_gaps(
    df: DataFrame,
    column: str,
    series: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    peers: Sequence[str],
    constant: float | None = None,
) -> DataFrame:
    """Impute missing values in ordered series from neighbouring rows. Imputed values are never used as inputs.

    ``simple_fill`` uses the mean of the previous and next values, falling back to the series mean.
    ``cascade_fill`` uses the first non-null candidate below, and ``source`` records which one:
    the original value (``given``), the mean of the previous and next values (``around``), the mean of the
    previous two (``before``), the mean of the next two (``after``), the ``series`` mean, the mean of rows
    with the same ``peers`` keys, the ``overall`` mean, and the ``constant``.
    """
    value = nan_to_null(df, column).cast("double")
    peer_sums = LookupTable(
        df.groupBy(*peers).agg(
            F.sum(value).alias("_peer_sum"), count(value).alias("_peer_n")
        ),
        overall=expr("try_divide(sum(_peer_sum), sum(_peer_n))"),
    )
    windowed = OrderedGroups(df, order_by, series).with_windows(
        totals={"_series_sum": value, "_series_n": value.isNotNull().cast("int")},
        neighbours={
            "_back_2": (value, -2),
            "_back_1": (value, -1),
            "_ahead_1": (value, 1),
            "_ahead_2": (value, 2),
        },
    )
    candidates: dict[str, Column] = {
        "given": value,
        "around": expr("(_back_1 + _ahead_1) / 2"),
        "before": expr("(_back_2 + _back_1) / 2"),
        "after": expr("(_ahead_1 + _ahead_2) / 2"),
        "series": try_divide("_series_sum", "_series_n"),
        "peers": try_divide("_peer_sum", "_peer_n"),
        "overall": lit(peer_sums.figures["overall"]).cast("double"),
        "constant": lit(constant).cast("double"),
    }
    return peer_sums.attach_to(windowed, peers).select(
        *map(as_column, df.columns),
        coalesce(value, candidates["around"], candidates["series"]).alias(
            "simple_fill"
        ),
        coalesce(*candidates.values()).alias("cascade_fill"),
        coalesce(
            *[when(fill.isNotNull(), name) for name, fill in candidates.items()]
        ).alias("source"),
    )
