"""Applying a caller's own reduction to many columns, without gathering a column in one task."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, get, posexplode, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from tallyglass.functions.columns import array_literal
from tallyglass.functions.missing import nan_to_null_sql
from tallyglass.operators.nulls import with_keys, with_overall

# For each column, the number of values seen and the reduction's state.
Partials = list[tuple[int, Any]]
# A task passes its partial results on whenever it holds more groups than this.
_MAX_BUFFERED_GROUPS = 10_000


@dataclass(frozen=True)
class Reduction:
    """A Python reduction in three parts, so that it can run on a column piece by piece.

    ``summarise`` turns some of the values, a non-empty NumPy array, into a small state. ``merge`` combines
    two states and must not care about their order. ``finish`` turns a state into the result.
    """

    summarise: Callable[[np.ndarray], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any] = lambda state: state

    def partials(self, columns: Sequence[pa.Array]) -> Partials:
        """The partial results of some rows."""
        values = [
            column.drop_null().to_numpy(zero_copy_only=False) for column in columns
        ]
        return [
            (len(each), self.summarise(each) if len(each) else None) for each in values
        ]

    def combine(self, one: Partials, other: Partials) -> Partials:
        """The partial results of two sets of rows together."""
        return [
            (
                (n + m, self.merge(mine, theirs))
                if n and m
                else (n, mine) if n else (m, theirs)
            )
            for (n, mine), (m, theirs) in zip(one, other)
        ]


def _build_keyed_schema(df: DataFrame, keys: Sequence[str], others: str) -> StructType:
    return StructType(
        [
            *[StructField(key, df.schema[key].dataType) for key in keys],
            *DataType.fromDDL(others),
        ]
    )


def _iter_batch_groups(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    if not keys:
        yield (), batch
        return
    numbered = pa.table(batch.append_column("row", pa.array(np.arange(len(batch)))))
    for group in numbered.group_by(keys).aggregate([("row", "list")]).to_pylist():
        yield tuple(group[key] for key in keys), batch.take(group["row_list"])


def _reduce_partitions(
    inputs: DataFrame, keys: list[str], reduction: Reduction
) -> DataFrame:
    """One row of pickled ``partials`` per task and group."""
    schema = _build_keyed_schema(inputs, keys, "partials binary")
    arrow_schema = to_arrow_schema(schema)

    def as_batch(held: dict[tuple, Partials]) -> pa.RecordBatch:
        rows = [
            dict(zip(keys, key), partials=cloudpickle.dumps(partials))
            for key, partials in held.items()
        ]
        return pa.RecordBatch.from_pylist(rows, arrow_schema)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Partials] = {}
        for batch in batches:
            for key, rows in _iter_batch_groups(batch, keys):
                partials = reduction.partials(rows.columns[len(keys) :])
                held[key] = (
                    reduction.combine(held[key], partials) if key in held else partials
                )
            if len(held) > _MAX_BUFFERED_GROUPS:
                yield as_batch(held)
                held = {}
        yield as_batch(held)

    return inputs.mapInArrow(run_task, schema)


def _merge_partials(
    partials: DataFrame,
    keys: list[str],
    width: int,
    reduction: Reduction,
    result_type: str,
) -> DataFrame:
    """One row of ``results`` per group. Its partial results are folded as they stream by."""
    schema = _build_keyed_schema(
        partials, keys, f"results array<struct<n: bigint, result: {result_type}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def conclude(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged: Partials = [(0, None)] * width
        for batch in batches:
            for stored in batch["partials"].drop_null().to_pylist():
                merged = reduction.combine(merged, cloudpickle.loads(stored))
        results = [(n, reduction.finish(state) if n else None) for n, state in merged]
        row = {name: value.as_py() for name, value in zip(keys, key)}
        yield pa.RecordBatch.from_pylist([{**row, "results": results}], arrow_schema)

    return partials.groupBy(*keys).applyInArrow(conclude, schema)


def apply_column(
    df: DataFrame,
    columns: Sequence[str],
    reduction: Reduction | Callable[[Column], Column],
    result_type: str,
    by: Sequence[str] = (),
    overall: bool = False,
) -> DataFrame:
    """Reduce each column's present values to one ``result`` per group and ``column_name``.

    ``reduction`` is Python code, or builds an aggregate such as ``lambda x: F.max(x) - F.min(x)``.
    ``n`` counts the values, and the result is null without any. With ``overall``, further rows with
    null keys cover the whole table. Either way only partial results are shuffled.
    """
    keys = [f"key_{place}" for place in range(len(by))]
    values = [f"value_{place}" for place in range(len(columns))]
    inputs = df.selectExpr(
        *[nan_to_null_sql(df, name) for name in [*by, *columns]]
    ).toDF(*keys, *values)
    grouped = with_overall if overall or not by else with_keys
    if isinstance(reduction, Reduction):
        partials = grouped(_reduce_partitions(inputs, keys, reduction), keys)
        reduced = _merge_partials(partials, keys, len(values), reduction, result_type)
    else:
        results = [
            struct(count(x), when(count(x) > 0, reduction(col(x))).cast(result_type))
            for x in values
        ]
        reduced = (
            grouped(inputs, keys).groupBy(*keys).agg(array(*results).alias("results"))
        )
    name = get(array_literal(columns, "string"), "pos")
    cells = reduced.select(*keys, posexplode("results")).select(*keys, name, "col.*")
    return cells.toDF(*by, "column_name", "n", "result")
