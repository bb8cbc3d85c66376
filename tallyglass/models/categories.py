"""Map categories of several columns to numeric values, stored in a DataFrame to support any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, when

from tallyglass.functions.columns import unique_column_name
from tallyglass.functions.missing import nan_to_null_sql
from tallyglass.models.stored import PersistableParameters
from tallyglass.operators.joins import estimate_broadcast_bytes, join_sized_lookup
from tallyglass.workspace import checkpoint, materialize_with_metrics


def category_sql(df: DataFrame, column: str) -> str:
    """Return a SQL expression that casts a column to a string category, with null for missing values."""
    return f"string({nan_to_null_sql(df, column)})"


def modes_by_column(num_columns: int) -> Column:
    """Aggregate ``place``, ``category`` and ``rows`` into each column's mode. Ties go to the smallest category."""
    modes = [
        f"min(if(place = {i}, struct(-rows, category), NULL)).category"
        for i in range(num_columns)
    ]
    return expr(f"array({', '.join(modes)})")


@dataclass(frozen=True)
class CategoryTable(PersistableParameters):
    """A lookup ``table`` of ``place`` (column index), ``category``, ``rows`` (training row count) and ``value``.

    The other fields have one element per column: its name, mode, cardinality and estimated broadcast size
    in bytes.
    """

    table: DataFrame
    columns: list[str]
    modes: list[str | None]
    sizes: list[int]
    size_bytes: list[int]

    @classmethod
    def store(
        cls, df: DataFrame, columns: Sequence[str], **extra_metrics: Column
    ) -> tuple[Self, dict[str, Any]]:
        """Materialize the table and compute ``extra_metrics`` in the same pass. They may use any column of ``df``."""
        table_columns = ["place", "category", "rows", "value"]
        indices = range(len(columns))
        row_bytes = estimate_broadcast_bytes(df.select(table_columns))
        table, metrics = materialize_with_metrics(
            df,
            lambda observed: checkpoint(observed.select(table_columns)),
            modes=modes_by_column(len(columns)),
            sizes=expr(
                f"array({', '.join(f'count_if(place = {i})' for i in indices)})"
            ),
            size_bytes=array(
                *[F.sum(when(col("place") == i, row_bytes)) for i in indices]
            ),
            **extra_metrics,
        )
        size_bytes = [size or 0 for size in metrics.pop("size_bytes")]
        return (
            cls(
                table,
                list(columns),
                metrics.pop("modes"),
                metrics.pop("sizes"),
                size_bytes,
            ),
            metrics,
        )

    def look_up(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Join each column's category values onto ``df`` and return the result with the added column names.

        Missing values are imputed with the mode, and unseen categories map to null. A shuffle is needed only for
        columns with too many categories to broadcast.
        """
        join_key = unique_column_name("_category", df.columns)
        value_columns = []
        for i, (column, mode, size_bytes) in enumerate(
            zip(self.columns, self.modes, self.size_bytes)
        ):
            value_columns.append(unique_column_name(f"_value_{i}", df.columns))
            lookup = self.table.filter(f"place = {i}").selectExpr(
                f"category AS {join_key}", f"value AS {value_columns[-1]}"
            )
            keyed = df.withColumn(
                join_key, coalesce(expr(category_sql(df, column)), lit(mode))
            )
            df = join_sized_lookup(keyed, lookup, [join_key], size_bytes).drop(join_key)
        return df, value_columns
