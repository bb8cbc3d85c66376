"""Distributed multiplication of two matrices stored as DataFrames, each with any number of rows.

If the right matrix fits within the broadcast limit, it is broadcast to avoid a shuffle. Otherwise the result is split
into square blocks. Each task computes one output block at a time from a sorted stream of input block pairs, so it
holds at most three blocks in memory. The shuffle replicates each element once per output block that depends on it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tallyglass import settings
from tallyglass.functions.columns import ColumnLike, as_column
from tallyglass.functions.vectors import sparse_vector, to_dense
from tallyglass.operators.batches import iter_sorted_groups
from tallyglass.operators.matrices import as_matrix, as_vectors

BLOCK_SIDE = 1_024
# A contiguous segment of one result row, starting at column index ``first``.
_ROW_SEGMENT_SCHEMA = "i bigint, first int, cells array<double>"


@dataclass(frozen=True)
class RowMatrix:
    """A distributed matrix of known shape. Each record in ``rows`` has a unique row index ``i`` and a ``cells`` vector."""

    rows: DataFrame
    height: int
    width: int

    @classmethod
    def of(
        cls, df: DataFrame, index_col: ColumnLike, vector_col: ColumnLike
    ) -> "RowMatrix":
        """Build a matrix from row vectors, inferring its shape in one scan. Null indices or ragged rows raise an error."""
        rows_df = df.select(
            as_column(index_col).cast("long").alias("i"),
            as_column(vector_col).alias("cells"),
        )
        size_sql = "if(i IS NULL, -1, ifnull(array_size(cells), -1))"
        height, min_width, max_width = rows_df.selectExpr(
            "count(*)", f"ifnull(min({size_sql}), 0)", f"ifnull(max({size_sql}), 0)"
        ).first()
        if min_width != max_width or min_width < 0:
            raise ValueError(
                "Every row of a matrix needs a label, and as many cells as all others."
            )
        return cls(rows_df, height, max_width)

    @classmethod
    def from_entries(
        cls, entries_df: DataFrame, height: int, width: int
    ) -> "RowMatrix":
        """Build a matrix from 0-based ``i``, ``j`` and ``entry`` rows. Missing entries are 0; duplicates are summed."""
        in_bounds_sql = f"i BETWEEN 0 AND {height - 1} AND j BETWEEN 0 AND {width - 1}"
        entry = expr(
            f"if({in_bounds_sql}, double(entry), raise_error('An entry lies outside the matrix.'))"
        )
        summed_df = entries_df.groupBy("i", "j").agg(F.sum(entry).alias("entry"))
        sparse_rows_df = summed_df.groupBy("i").agg(
            sort_array(collect_list(struct("j", "entry"))).alias("own")
        )
        all_rows_df = (
            entries_df.sparkSession.range(height)
            .toDF("i")
            .join(sparse_rows_df, "i", "left")
        )
        dense = to_dense(sparse_vector(width, col("own.j"), col("own.entry")))
        zeros = array_repeat(lit(0.0), width)
        return cls(
            all_rows_df.select("i", coalesce(dense, zeros).alias("cells")),
            height,
            width,
        )

    def times(self, right: "RowMatrix", block_side: int = BLOCK_SIDE) -> DataFrame:
        """Multiply by ``right`` in double precision, returning a row of ``i``, ``j`` and ``entry`` per result element.

        ``right`` must have consecutive row indices from 0, one per column of this matrix. Null elements raise an error.
        """
        if self.height and self.width != right.height:
            raise ValueError(
                f"A matrix of {self.width} columns can't be multiplied by one of {right.height} rows."
            )
        can_broadcast = 8 * right.height * (
            right.width + 2
        ) <= settings.broadcast_byte_limit(self.rows.sparkSession)
        segments_df, num_splits = (
            (self._by_broadcast(right, block_side), 1)
            if can_broadcast
            else self._by_blocks(right, block_side)
        )
        entries_df = segments_df.select("i", "first", posexplode("cells")).selectExpr(
            "i", "first + pos AS j", "col AS entry"
        )
        return (
            entries_df
            if num_splits == 1
            else entries_df.groupBy("i", "j").agg(F.sum("entry").alias("entry"))
        )

    def _by_broadcast(self, right: "RowMatrix", block_side: int) -> DataFrame:
        right_table = right.rows.toArrow().sort_by("i")
        _require_sequential_labels(
            np.array_equal(right_table["i"], np.arange(right.height))
        )
        right_broadcast = self.rows.sparkSession.sparkContext.broadcast(
            _as_double_matrix(right_table["cells"].combine_chunks(), right.width)
        )
        inner_dim = right.height
        chunk_size = max(block_side**2 // max(right.height, right.width, 1), 1)

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch[start : start + chunk_size]
                    for start in range(0, len(batch), chunk_size)
                ):
                    yield _build_segment_batch(
                        chunk["i"],
                        0,
                        _as_double_matrix(chunk["cells"], inner_dim)
                        @ right_broadcast.value,
                    )

        return self.rows.mapInArrow(multiply_partition, _ROW_SEGMENT_SCHEMA)

    def _by_blocks(self, right: "RowMatrix", block_side: int) -> tuple[DataFrame, int]:
        """Multiply block-wise. ``band``, ``panel`` and ``step`` index the row, column and inner-dimension blocks.

        If there are too few output blocks to keep all tasks busy, the inner dimension is split across tasks. Return
        the row segments and the number of splits, since the caller still has to sum their partial products.
        """
        indices_df = right.rows.filter(col("i").between(0, right.height - 1)).select(
            "i"
        )
        _require_sequential_labels(indices_df.distinct().count() == right.height)
        row_blocks, inner_blocks, col_blocks = (
            max(math.ceil(size / block_side), 1)
            for size in (self.height, right.height, right.width)
        )
        num_tasks = settings.shuffle_partitions(self.rows.sparkSession)
        width = right.width
        num_splits = max(1, min(inner_blocks, num_tasks // (row_blocks * col_blocks)))

        def slice_and_replicate(
            matrix: "RowMatrix",
            row_block_sql: str,
            slice_col: str,
            num_slices: int,
            copy_col: str,
            num_copies: int,
        ) -> DataFrame:
            slices_sql = f"transform(sequence(0, {num_slices - 1}), piece -> slice(cells, piece * {block_side} + 1, {block_side}))"
            sliced_df = matrix.rows.selectExpr(
                "i", row_block_sql, f"posexplode({slices_sql}) AS ({slice_col}, cells)"
            )
            return sliced_df.selectExpr(
                "*", f"explode(sequence(0L, {num_copies - 1})) AS {copy_col}"
            )

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (_, col_block), block_batches in iter_sorted_groups(
                batches, "block", "panel"
            ):
                product = 0
                block_width = min(block_side, width - col_block * block_side)
                for _, step_batches in iter_sorted_groups(block_batches, "step"):
                    pair = pa.concat_batches(list(step_batches))
                    left_block = pair[: pair["is_right"].false_count]
                    right_block = pair[pair["is_right"].false_count :]
                    product = product + _as_double_matrix(
                        left_block["cells"], len(right_block)
                    ) @ _as_double_matrix(right_block["cells"], block_width)
                yield _build_segment_batch(
                    left_block["i"], col_block * block_side, product
                )

        left_df = slice_and_replicate(
            self,
            f"pmod(xxhash64(i), {row_blocks}) AS band",
            "step",
            inner_blocks,
            "panel",
            col_blocks,
        )
        right_df = slice_and_replicate(
            right,
            f"i div {block_side} AS step",
            "panel",
            col_blocks,
            "band",
            row_blocks,
        )
        segments_df = left_df.withColumn("is_right", lit(False)).unionByName(
            right_df.withColumn("is_right", lit(True))
        )
        blocks_df = segments_df.withColumn(
            "block",
            expr(f"(band * {col_blocks} + panel) * {num_splits} + step % {num_splits}"),
        )
        num_tasks = min(row_blocks * col_blocks * num_splits, 4 * num_tasks)
        partitioned_df = blocks_df.drop("band").repartitionById(
            num_tasks, expr(f"int(block % {num_tasks})")
        )
        return (
            partitioned_df.sortWithinPartitions(
                "block", "step", "is_right", "i"
            ).mapInArrow(multiply_partition, _ROW_SEGMENT_SCHEMA),
            num_splits,
        )


def _require_sequential_labels(is_sequential: bool) -> None:
    if not is_sequential:
        raise ValueError(
            "The rows of the right matrix must be labelled 0, 1 and so on, each once."
        )


def _as_double_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return as_matrix(vectors, width).astype(np.float64, copy=False)


def _build_segment_batch(
    row_indices: pa.Array, col_offset: int, block: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "i": row_indices,
            "first": np.full(len(row_indices), col_offset, np.int32),
            "cells": as_vectors(block),
        }
    )
