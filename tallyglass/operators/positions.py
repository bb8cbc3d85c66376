"""Sorting, row numbering and selecting rows by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from tallyglass.functions.columns import ColumnLike, as_column
from tallyglass.functions.missing import nan_to_null
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.operators.ranges import sort_key


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    name: str,
    by: Sequence[ColumnLike] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers, either globally or within each group of ``by``."""
    return OrderedGroups(df, order_by, by).with_position(name, start)


def sort_rows(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Sort ascending, with missing values last."""
    return df.orderBy(*[nan_to_null(df, key).asc_nulls_last() for key in order_by])


def head(df: DataFrame, order_by: Sequence[ColumnLike], n: int) -> DataFrame:
    """Return the first ``n`` rows. Each partition keeps only its own top ``n``, which avoids a full sort."""
    return sort_rows(df, order_by).limit(n)


def tail(df: DataFrame, order_by: Sequence[ColumnLike], n: int) -> DataFrame:
    """Return the last ``n`` rows, in ascending order."""
    tail_df = df.orderBy(
        *[nan_to_null(df, key).desc_nulls_first() for key in order_by]
    ).limit(n)
    return sort_rows(tail_df, order_by)


def slice_rows(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    start: int,
    stop: int | None,
    name: str,
) -> DataFrame:
    """Return a Python-style slice of any offset or length, with each row's position in column ``name``."""
    ordered = OrderedGroups(df, order_by)
    span = slice(start, stop).indices(ordered.row_count)[:2]
    return ordered.slices({"slice": span}, "_span", name).drop("_span")


def top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    n: int,
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows overall or per group, ranked from 1. Intended for small ``n``.

    Each partition emits only its own top rows, so this scales to groups of any size.
    """
    order_cols = [nan_to_null(df, key) for key in order_by]
    if by and n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark only pushes down limits below this threshold. A plain window would put a whole group in one task.
        return with_position(df, order_by, name, by=by, start=1).filter(
            as_column(name) <= n
        )
    if by:
        window = Window.partitionBy(*[nan_to_null(df, key) for key in by]).orderBy(
            *map(asc_nulls_last, order_cols)
        )
        return df.withColumn(name, row_number().over(window)).filter(
            as_column(name) <= n
        )
    entry = struct(sort_key(order_cols).alias("key"), struct("*").alias("row"))
    top_df = head(df, order_by, n).agg(sort_array(collect_list(entry)).alias("entries"))
    return top_df.select(posexplode("entries.row")).select(
        "col.*", (col("pos") + 1).alias(name)
    )
