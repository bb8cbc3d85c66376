"""Operations on matrices stored as DataFrames, with one vector per row.

Each partition is multiplied locally with NumPy, and Spark sums the partial results element-wise. The
shuffle therefore scales with the size of the result, not the number of input rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zip_with

from tallyglass.functions.arrays import nested_shape, rank_and_element_type
from tallyglass.functions.columns import ColumnLike, as_column, array_literal

PartitionAggregator = Callable[[Iterator[pa.RecordBatch]], np.ndarray]


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of vectors to a 2D NumPy array. Ragged or null input raises an error."""
    elements = vectors.flatten()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if elements.null_count or (lengths != width).any():
        raise ValueError(f"Every vector must have {width} elements and no nulls.")
    return elements.to_numpy().reshape(len(vectors), width)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a 2D NumPy array to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_partitions(
    df: DataFrame, aggregator: PartitionAggregator, element_type: str = "double"
) -> DataFrame:
    """Reduce each partition to an array and sum the arrays element-wise, giving a ``total`` per flat ``cell`` index.

    Cells that are 0 in every partition are omitted.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = aggregator(batches).ravel()
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_sums),
                "part": partial_sums[partial_sums != 0],
            }
        )

    partials_df = df.mapInArrow(
        aggregate_partition, f"cell bigint, part {element_type}"
    )
    return partials_df.groupBy("cell").agg(F.sum("part").alias("total"))


def collect_cell_totals(totals_df: DataFrame, size: int) -> np.ndarray:
    """Collect the result of ``sum_over_partitions`` into a flat, dense array of the given size."""
    arrow_table = totals_df.toArrow()
    totals = np.zeros(size)
    totals[arrow_table["cell"].to_numpy()] = arrow_table["total"].to_numpy()
    return totals


def transpose_product(
    df: DataFrame, left: ColumnLike, right: ColumnLike, widths: tuple[int, int]
) -> DataFrame:
    """Compute ``A.T @ B`` as rows of ``i``, ``j`` and ``entry``, where each row of ``df`` holds a row of both matrices.

    Integer products are exact, and a 64-bit overflow raises an error. If the matrices are in
    separate DataFrames, join them on their row key first.
    """
    pairs_df = df.select(as_column(left).alias("left"), as_column(right).alias("right"))
    is_integral = all(data_type.endswith("int>") for _, data_type in pairs_df.dtypes)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product, magnitude_bound = np.zeros(widths), 0
        for batch in filter(len, batches):
            a = as_matrix(batch["left"], widths[0])
            b = as_matrix(batch["right"], widths[1])
            if is_integral:
                magnitude_bound += (
                    len(a)
                    * max(int(a.max()), -int(a.min()))
                    * max(int(b.max()), -int(b.min()))
                )
            if magnitude_bound >= 2**53 and product.dtype == np.float64:
                product = product.astype(np.int64)
            if magnitude_bound >= 2**63:
                # Use Python's arbitrary-precision integers so that int64 overflow can be detected.
                product = product.astype(object)
            product += a.astype(product.dtype).T @ b.astype(product.dtype)
        return product.astype(np.int64) if is_integral else product

    totals_df = sum_over_partitions(
        pairs_df, multiply_partition, "bigint" if is_integral else "double"
    )
    all_cells_df = df.sparkSession.range(widths[0] * widths[1]).toDF("cell")
    return all_cells_df.join(totals_df, "cell", "left").selectExpr(
        f"int(cell div {widths[1]}) AS i",
        f"int(cell % {widths[1]}) AS j",
        "ifnull(total, 0) AS entry",
    )


def mean_vector(df: DataFrame, vector: ColumnLike, width: int) -> list[float]:
    """Return the element-wise mean of a vector column, or zeros if ``df`` is empty."""

    def sum_and_count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(width + 1)
        for batch in batches:
            sums += np.append(
                as_matrix(batch.column(0), width).sum(axis=0, dtype=np.float64),
                len(batch),
            )
        return sums

    sums = collect_cell_totals(
        sum_over_partitions(
            df.select(as_column(vector).alias("vector")), sum_and_count
        ),
        width + 1,
    )
    return (sums[:-1] / max(sums[-1], 1)).tolist()


def add_to_rows(
    df: DataFrame, vector: ColumnLike, addend: Sequence[float], name: str
) -> DataFrame:
    """Add a constant vector element-wise to each row's vector."""
    constant = array_literal(addend, "double")
    return df.withColumn(
        name, zip_with(as_column(vector), constant, lambda x, y: x + y)
    )


def array_profile(df: DataFrame, column: str) -> DataFrame:
    """Profile an array column, returning counts per distinct shape along with its declared rank and element type."""
    rank, element_type = rank_and_element_type(df.schema[column].dataType)
    shapes_df = df.select(
        *[metric.alias(name) for name, metric in nested_shape(column, rank).items()]
    )
    counts_df = shapes_df.groupBy("shape", "is_ragged").agg(
        expr("count(*) AS n_arrays"), expr("ifnull(sum(n_elements), 0) AS n_elements")
    )
    schema_info = {
        "column_name": column,
        "n_dimensions": rank,
        "element_type": element_type.simpleString(),
    }
    return counts_df.select(
        *[lit(value).alias(name) for name, value in schema_info.items()], "*"
    )
