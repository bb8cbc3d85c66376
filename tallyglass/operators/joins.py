"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallyglass import settings
from tallyglass.functions.columns import (
    all_of,
    as_column,
    array_literal,
    quoted,
    unique_column_name,
)
from tallyglass.operators.nulls import nan_as_null
from tallyglass.session import run_concurrently
from tallyglass.workspace import materialize, materialize_with_metrics

LookupType = Literal["inner", "left", "left_semi"]
JoinType = Literal["inner", "left", "full", "left_semi", "left_anti"]

# Salt up to this many of the most frequent keys, or four per shuffle partition if that is more. Any key past the
# cap has under a quarter of an average partition's rows, and is joined without salting.
MIN_SALTED_KEYS = 1_000
# Expected number of rows in the skew detection sample for a key that is exactly at the group row limit.
_SAMPLE_ROWS_AT_SKEW_THRESHOLD = 100
_ROW_OVERHEAD_BYTES = 48
_FILTER_WORD_BYTES = 64

# Maps each skewed key's hash to its load: the number of tasks needed for its rows on one side of the join.
_KeyLoads = dict[int, int]


class TooManyLevelsError(ValueError):
    """Raised when there are too many distinct values to pivot into columns or use as a vocabulary."""


def collect_levels(df: DataFrame, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising an error instead of truncating if it exceeds the level limit."""
    limit = settings.level_limit(df.sparkSession)
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyLevelsError(
            f"There are more than {limit} {description}. Raise {settings.LEVEL_LIMIT} if that is intended."
        )
    return rows


def with_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Append the columns of the single-row ``summary_df`` to every row, using a scalar subquery."""
    enriched_df = df.withColumn("_summary", summary_df.select(struct("*")).scalar())
    return enriched_df.select("*", "_summary.*").drop("_summary")


class LookupTable:
    """A materialized lookup table with one row per key, whose estimated size determines the join strategy.

    A table within the broadcast limit is broadcast to avoid shuffling the large side. Larger tables use
    a salted shuffle join. If the table records how often each key is used, as a vocabulary does, pass
    that column as ``frequency``: the frequent keys are then still broadcast, and only the rows with
    rare keys are shuffled.

    Additional aggregate ``metrics`` are computed in the same pass as the size, and stored in ``figures``.
    """

    def __init__(
        self,
        table: DataFrame,
        is_stored: bool = False,
        frequency: Column | None = None,
        **metrics: Column,
    ):
        row_bytes = estimate_broadcast_bytes(table)
        limit = settings.broadcast_byte_limit(table.sparkSession)
        metrics["_bytes"] = F.sum(row_bytes)
        if frequency is not None:
            metrics["_uses"] = F.sum(frequency)
        if is_stored:
            self.table = table
            self.figures = (
                table.agg(*[metric.alias(name) for name, metric in metrics.items()])
                .first()
                .asDict()
            )
        else:
            self.table, self.figures = materialize_with_metrics(table, **metrics)
        self._is_small = (self.figures["_bytes"] or 0) <= limit
        self._common = None
        if frequency is not None and not self._is_small:
            # Keep rows whose share of the total frequency exceeds their share of the byte limit, so together they fit.
            self._common = self.table.filter(
                frequency * float(limit) > row_bytes * float(self.figures["_uses"])
            )

    def attach_to(
        self, rows: DataFrame, on: Sequence[str], how: LookupType = "left"
    ) -> DataFrame:
        """Join ``rows`` to the lookup table. Null keys never match."""
        rows, on = nan_as_null(rows, on), list(on)
        if self._is_small:
            return rows.join(broadcast(self.table), on, how)
        if self._common is None:
            return balanced_join(rows, self.table, on, how)
        frequent_df = broadcast(self._common)
        unmatched_df = materialize(rows.join(frequent_df, on, "left_anti"))
        matched_df = rows.join(frequent_df, on, "inner" if how == "left" else how)
        return matched_df.unionByName(balanced_join(unmatched_df, self.table, on, how))


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: LookupType = "left"
) -> DataFrame:
    """Join a lookup table to ``rows``. With no join keys, ``lookup_df`` is a single row appended to every row."""
    return (
        LookupTable(lookup_df).attach_to(rows, on, how)
        if on
        else with_summary(rows, lookup_df)
    )


def join_sized_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], lookup_bytes: int
) -> DataFrame:
    """Left-join a lookup table with one row per key, given the sum of its ``estimate_broadcast_bytes``."""
    if lookup_bytes <= settings.broadcast_byte_limit(rows.sparkSession):
        return rows.join(broadcast(lookup_df), list(on), "left")
    return balanced_join(rows, lookup_df, on, "left")


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling ``rows``.

    Key types must match on both sides. The keys are broadcast as the non-zero words of a Bloom filter capped at the
    broadcast limit, so millions of keys only raise the false positive rate. Null is treated as a regular key.
    """
    num_words = max(
        settings.broadcast_byte_limit(rows.sparkSession) // _FILTER_WORD_BYTES, 1
    )
    hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    word_index = expr(f"pmod({hash_sql} >> 18, {num_words})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int({hash_sql} >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    index_col, word_col = (
        unique_column_name(name, rows.columns) for name in ("_word_no", "_word")
    )
    bloom_filter_df = keys.groupBy(word_index.alias(index_col)).agg(
        bit_or(bitmask).alias(word_col)
    )
    probed_df = rows.join(
        broadcast(bloom_filter_df), word_index == col(index_col), "left"
    )
    may_match = col(word_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(may_match).drop(index_col, word_col), probed_df.filter(
        ~may_match
    ).drop(index_col, word_col)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join two large tables, salting the keys that are skewed in ``left``.

    Skewed keys are detected by sampling. Their left rows are distributed across several salt values, and their
    right rows are replicated for each salt. All other rows are joined as usual.
    """
    left = nan_as_null(left, on)
    right = nan_as_null(right, on)
    return _salted_join(
        left,
        right,
        on,
        how,
        nulls_match,
        _find_skewed_keys(left, _key_hash(left, right, on)),
    )


def symmetric_skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join like ``balanced_join``, but handle key skew on either side.

    Keys that are skewed in ``right`` are joined separately, each on a grid of tasks that partitions both sides.
    """
    left, right = nan_as_null(left, on), nan_as_null(right, on)
    if how in ("left_semi", "left_anti"):
        return balanced_join(
            left, right.select(*map(as_column, on)).distinct(), on, how, nulls_match
        )
    key = _key_hash(left, right, on)
    left_loads, right_loads = run_concurrently(
        left.sparkSession,
        *[partial(_find_skewed_keys, df, key) for df in (left, right)],
    )
    if not right_loads:
        return _salted_join(left, right, on, how, nulls_match, left_loads)
    is_skewed = key.isin(list(right_loads))
    grid_right = right.filter(is_skewed)
    grid_left = left.filter(is_skewed)
    left_only_loads = {
        key_hash: load
        for key_hash, load in left_loads.items()
        if key_hash not in right_loads
    }
    result_dfs = [
        _salted_join(
            left.filter(~is_skewed),
            right.filter(~is_skewed),
            on,
            how,
            nulls_match,
            left_only_loads,
        ),
        _grid_join(grid_left, grid_right, on, nulls_match, left_loads, right_loads),
    ]
    if how != "inner":
        result_dfs.append(
            symmetric_skew_join(grid_left, grid_right, on, "left_anti", nulls_match)
        )
    if how == "full":
        result_dfs.append(
            symmetric_skew_join(grid_right, grid_left, on, "left_anti", nulls_match)
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType,
    nulls_match: bool,
    key_loads: _KeyLoads,
) -> DataFrame:
    if not key_loads:
        return _join(left, right, on, how, nulls_match)
    if how == "full":
        unmatched_df = _join(
            right,
            left.select(*map(as_column, on)).distinct(),
            on,
            "left_anti",
            nulls_match,
        )
        return _salted_join(
            left, right, on, "left", nulls_match, key_loads
        ).unionByName(unmatched_df, True)
    is_skewed = _key_hash(left, right, on).isin(list(key_loads))
    salt_col = unique_column_name("_salt", left.columns + right.columns)
    num_salts = min(
        max(key_loads.values()), 4 * settings.shuffle_partitions(left.sparkSession)
    )
    left_salt = when(is_skewed, _compute_salt(left, lit(num_salts))).otherwise(0)
    right_salt = explode(sequence(lit(0), when(is_skewed, num_salts - 1).otherwise(0)))
    joined_df = _join(
        left.withColumn(salt_col, left_salt),
        right.withColumn(salt_col, right_salt),
        [*on, salt_col],
        how,
        nulls_match,
    )
    return joined_df.drop(salt_col)


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    nulls_match: bool,
    left_loads: _KeyLoads,
    right_loads: _KeyLoads,
) -> DataFrame:
    """Inner-join rows whose keys are all skewed on the right side (Okcan and Riedewald, 2011).

    Each left row is assigned to one row of its key's grid and each right row to one column, so every pair is joined
    in exactly one cell. Each cell of a key's grid maps to a different partition.
    """
    num_tasks = max(settings.shuffle_partitions(left.sparkSession), 4)
    key = _key_hash(left, right, on)
    shapes = [
        grid_shape(left_loads.get(key_hash, 1), load, num_tasks)
        for key_hash, load in right_loads.items()
    ]
    key_index = array_position(array_literal(right_loads, "bigint"), key).cast("int")
    height, width = (
        element_at(array_literal(sizes, "int"), key_index) for sizes in zip(*shapes)
    )
    task_col = unique_column_name("_task", left.columns + right.columns)

    def replicate_to_grid(
        df: DataFrame,
        num_salts: Column,
        salt_stride: Column,
        num_copies: Column,
        copy_stride: Column,
    ) -> DataFrame:
        salted_df = df.withColumn(
            task_col,
            pmod(key, lit(num_tasks)) + _compute_salt(df, num_salts) * salt_stride,
        )
        replicated_df = salted_df.withColumn(
            task_col,
            explode(
                sequence(
                    task_col,
                    col(task_col) + (num_copies - 1) * copy_stride,
                    copy_stride,
                )
            ),
        )
        return replicated_df.withColumn(
            task_col, (col(task_col) % num_tasks).cast("int")
        ).repartitionById(num_tasks, task_col)

    sides = replicate_to_grid(left, height, width, width, lit(1)), replicate_to_grid(
        right, width, lit(1), height, width
    )
    return _join(*sides, [*on, task_col], "inner", nulls_match, exact=[task_col]).drop(
        task_col
    )


def grid_shape(left_load: int, right_load: int, max_cells: int) -> tuple[int, int]:
    """Return a key's left and right split counts, given the tasks each side needs and ``max_cells`` of at least 4.

    Both sides are scaled down proportionally to minimise replication. A side that needs several tasks is always split.
    """
    min_load, max_load = sorted((left_load, right_load))
    small_side_splits = min(
        min_load, max(2, math.isqrt(max_cells * min_load // max_load))
    )
    large_side_splits = min(max_load, max_cells // small_side_splits)
    return (
        (large_side_splits, small_side_splits)
        if left_load >= right_load
        else (small_side_splits, large_side_splits)
    )


def _compute_salt(rows: DataFrame, num_salts: Column) -> Column:
    atomic_cols = [
        as_column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    ]
    # The partition ID spreads duplicate rows across salts, and is stable across task retries.
    return pmod(F.hash(*atomic_cols, spark_partition_id()), num_salts)


def _key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key consistently on both sides, even if their key types differ."""
    common_schema = (
        left.select(*map(as_column, on)).union(right.select(*map(as_column, on))).schema
    )
    return xxhash64(
        *[
            as_column(name).try_cast(field.dataType)
            for name, field in zip(on, common_schema)
        ]
    )


def _find_skewed_keys(rows: DataFrame, key: Column) -> _KeyLoads:
    """Sample ``rows`` and return the loads of keys with too many rows for one task, most frequent first."""
    row_limit = settings.group_row_limit(rows.sparkSession)
    num_partitions = settings.shuffle_partitions(rows.sparkSession)
    sample_threshold = min(row_limit, _SAMPLE_ROWS_AT_SKEW_THRESHOLD)
    sample_df = rows.select(key.alias("key")).sample(
        sample_threshold / row_limit, seed=0
    )
    counts_df = sample_df.groupBy("key").count().filter(col("count") > sample_threshold)
    skewed_keys = (
        counts_df.orderBy(desc("count"))
        .limit(max(MIN_SALTED_KEYS, 4 * num_partitions))
        .collect()
    )
    return {
        key_hash: math.ceil(count / sample_threshold) for key_hash, count in skewed_keys
    }


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType,
    nulls_match: bool,
    exact: Sequence[str] = (),
) -> DataFrame:
    """Join, optionally null-safe. ``exact`` keys are never null and use ``==`` so Spark can reuse their partitioning."""
    if not nulls_match:
        return left.join(right, list(on), how)
    right_aliases = {
        name: unique_column_name(f"_right_{index}", left.columns + right.columns)
        for index, name in enumerate(on)
    }
    condition = all_of(
        (
            as_column(name) == col(alias)
            if name in exact
            else as_column(name).eqNullSafe(col(alias))
        )
        for name, alias in right_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {
                name: coalesce(as_column(name), alias)
                for name, alias in right_aliases.items()
            }
        )
    return joined_df.drop(*right_aliases.values())


def estimate_broadcast_bytes(df: DataFrame) -> Column:
    """Estimate each row's memory usage, in bytes, on the build side of a hash join."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + 16 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"2L * ifnull(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"8L * ifnull(octet_length(to_json({quoted(field.name)})), 0)"
            )
    return expr(" + ".join(size_exprs))
