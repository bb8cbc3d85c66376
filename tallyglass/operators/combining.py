"""Joins, row and column concatenation, and set operations on DataFrames."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, try_divide

from tallyglass.functions.columns import ColumnLike, as_column, names_where
from tallyglass.functions.missing import nan_to_null
from tallyglass.operators.joins import JoinType, balanced_join, symmetric_skew_join
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.session import run_concurrently
from tallyglass.workspace import materialize

OrderedTable = tuple[DataFrame, Sequence[ColumnLike]]


def _build_ordered_groups(tables: Sequence[OrderedTable]) -> list[OrderedGroups]:
    return run_concurrently(
        tables[0][0].sparkSession, *[partial(OrderedGroups, *table) for table in tables]
    )


def merge_on_key(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    suffixes: Sequence[str] = ("_x", "_y"),
) -> DataFrame:
    """Perform a null-safe equi-join that handles skewed keys on either side.

    Non-key columns present on both sides get the corresponding suffix.
    """
    overlap = set.intersection(
        *(set(map(str.lower, df.columns)) for df in (left, right))
    ) - set(map(str.lower, on))
    if how not in ("left_semi", "left_anti"):
        left, right = (
            df.toDF(
                *[
                    name + suffix if name.lower() in overlap else name
                    for name in df.columns
                ]
            )
            for df, suffix in zip((left, right), suffixes, strict=True)
        )
    return symmetric_skew_join(left, right, on, how, nulls_match=True)


def concat_columns(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Concatenate two tables column-wise with a full outer join, keeping all keys from both."""
    return merge_on_key(left, right, on, "full")


def concat_columns_by_position(
    tables: Sequence[OrderedTable], position_column: str = "row_no"
) -> DataFrame:
    """Concatenate tables column-wise, each in its own sort order. Shorter tables are padded with nulls."""
    numbered = [
        ordered.with_position(position_column)
        for ordered in _build_ordered_groups(tables)
    ]
    return reduce(
        lambda left, right: left.join(right, position_column, "full"), numbered
    )


def aligned_arithmetic(
    left: DataFrame, right: DataFrame, on: Sequence[str], first: str, second: str
) -> DataFrame:
    """Align two series by key and compute the sum, difference, product and quotient of ``first`` and ``second``.

    Unmatched keys and division by zero produce nulls.
    """
    aligned = concat_columns(left, right, on)
    lhs = nan_to_null(aligned, first)
    rhs = nan_to_null(aligned, second)
    return aligned.withColumns(
        {
            "total": lhs + rhs,
            "difference": lhs - rhs,
            "product": lhs * rhs,
            "quotient": try_divide(lhs, rhs),
        }
    )


def reindex(
    df: DataFrame,
    labels: DataFrame,
    on: Sequence[str],
    indicator_column: str = "is_found",
) -> DataFrame:
    """Return each row of ``labels`` with its matching values from ``df``, or nulls if unmatched."""
    joined = balanced_join(
        labels, df.withColumn(indicator_column, lit(True)), on, "left"
    )
    return joined.withColumn(indicator_column, as_column(indicator_column).isNotNull())


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key is absent from ``other``. Unlike ``NOT IN``, the comparison is null-safe."""
    return merge_on_key(
        df, other.select(*map(as_column, on)).distinct(), on, "left_anti"
    )


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key is present in ``other``, using a null-safe comparison."""
    return merge_on_key(
        df, other.select(*map(as_column, on)).distinct(), on, "left_semi"
    )


def concat_rows(tables: Mapping[str, OrderedTable]) -> DataFrame:
    """Union named tables by column name, numbering each table's rows in its own sort order.

    ``source`` is the source table's name, ``source_row_no`` the row's position in that table, and ``row_no``
    its position in the result. Missing columns are filled with nulls. A column that is a string in any table
    is cast to string in all of them.
    """
    string_columns = {
        name
        for df, _ in tables.values()
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    dfs, offset = [], 0
    for source, ordered in zip(tables, _build_ordered_groups(list(tables.values()))):
        metadata_columns = {
            "source": lit(source),
            "row_no": col("source_row_no") + offset,
        }
        casts = {
            name: as_column(name).cast("string")
            for name in ordered.table.columns
            if name in string_columns
        }
        dfs.append(
            ordered.with_position("source_row_no").withColumns(metadata_columns | casts)
        )
        offset += ordered.row_count
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _flag_membership(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-missing values from either side, with an ``in_both`` flag."""
    left_values = left.select(
        nan_to_null(left, column).alias(column), lit(0).alias("_side")
    )
    right_values = right.select(
        nan_to_null(right, column).alias(column), lit(1).alias("_side")
    )
    values = left_values.unionByName(right_values).filter(as_column(column).isNotNull())
    return values.groupBy(as_column(column)).agg(
        expr("min(_side) < max(_side) AS in_both")
    )


def union_distinct(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Return the sorted distinct values of ``column`` found in either table."""
    return (
        _flag_membership(left, right, column).drop("in_both").orderBy(as_column(column))
    )


def intersect_distinct(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Return the sorted distinct values of ``column`` found in both tables."""
    return (
        _flag_membership(left, right, column)
        .filter("in_both")
        .drop("in_both")
        .orderBy(as_column(column))
    )


def union_and_intersection(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Compute both sets with one aggregation and sort, returning ``operation``, the value and its 0-based ``place``."""
    ordered = OrderedGroups(
        _flag_membership(left, right, column), [column], store=materialize
    )
    ranked = ordered.with_windows(
        running={"_in_union": lit(1), "_in_intersection": col("in_both").cast("int")}
    )
    operations = names_where({"union": lit(True), "intersection": col("in_both")})
    return ranked.withColumn("operation", explode(operations)).select(
        "operation",
        as_column(column),
        expr("if(operation = 'union', _in_union, _in_intersection) - 1 AS place"),
    )
