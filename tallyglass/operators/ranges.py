"""Range partitioning into roughly equal partitions, with boundaries embedded in the plan as literals.

``repartitionByRange`` samples new boundaries whenever it runs, so two passes over its output may
disagree. With fixed boundaries, every pass and every task retry assigns a row to the same range.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    get,
    isnull,
    lit,
    sequence,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from tallyglass import settings

RANGE = "_range"
PIECE = "_piece"
BORROWED = "_borrowed"

MIN_RANGE_ROWS = 1_000
MAX_RANGE_ROWS = 8_000_000
MAX_RANGES = 16_384
SAMPLED_KEYS_PER_RANGE = 64
# Every range contains at least this many sampled rows, so overlap never extends beyond an adjacent range.
MAX_RANGE_OVERLAP = 8

_KEY, _TARGET = "_key", "_target"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def sort_key(columns: Sequence[Column]) -> Column:
    """Build a struct that sorts by the given columns in ascending order, with nulls last."""
    fields = []
    for i, column in enumerate(columns):
        fields += [isnull(column).alias(f"n{i}"), column.alias(f"v{i}")]
    return F.struct(*fields)


def to_lossless_json(struct: Column) -> Column:
    """Serialise a struct to JSON that ``parse_json_literals`` can restore without loss."""
    return to_json(struct, _LOSSLESS_JSON_OPTIONS)


def parse_json_literals(json_strings: Sequence[str], data_type: DataType) -> Column:
    """Parse strings produced by ``to_lossless_json`` into a constant array of structs."""
    return from_json(
        lit(f"[{','.join(json_strings)}]"), ArrayType(data_type), _LOSSLESS_JSON_OPTIONS
    )


def choose_range_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, reduced for small tables and increased for very large ones."""
    min_range_rows = min(settings.group_row_limit(spark), MIN_RANGE_ROWS)
    default_count = min(settings.shuffle_partitions(spark), row_count // min_range_rows)
    return min(MAX_RANGES, max(default_count, math.ceil(row_count / MAX_RANGE_ROWS), 1))


@dataclass(frozen=True)
class KeyRanges:
    """``count`` ranges over (group key, sort key), with boundaries evenly spaced in a sorted sample.

    A boundary splits the group that contains it. The rows of a split group in range ``r`` have piece ID ``2r``
    if the group continues from an earlier range, or ``2r + 1`` if it starts in ``r`` and continues past it.
    """

    count: int = 1
    key: Column | None = None
    sampled: Sequence[str] = ()

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        group_by: Sequence[Column],
        order_by: Sequence[Column],
        row_count: int,
    ) -> "KeyRanges":
        """Build ranges from a bounded key sample, collected as JSON. The sample affects task skew, never results."""
        count = choose_range_count(df.sparkSession, row_count)
        if count == 1:
            return cls()
        key = F.struct(
            sort_key(group_by).alias("group"), sort_key(order_by).alias("order")
        )
        sample_size = SAMPLED_KEYS_PER_RANGE * max(count, 16)
        sample_df = (
            df.sample(min(1.0, sample_size / row_count), seed=0)
            .select(key.alias(_KEY))
            .orderBy(_KEY)
            .limit(2 * sample_size)
        )
        sampled_keys = [
            key_json
            for (key_json,) in sample_df.select(to_lossless_json(col(_KEY))).collect()
        ]
        return cls(
            max(1, min(count, len(sampled_keys) // MAX_RANGE_OVERLAP)),
            key,
            sampled_keys,
        )

    def label(self, df: DataFrame, overlap: int = 0) -> DataFrame:
        """Add each row's range ID, found by binary search, and piece ID, which is null if its group isn't split.

        Ranges overlap by ``overlap`` sampled keys, and therefore by at least that many rows. Rows
        replicated from an adjacent range are flagged in the ``BORROWED`` column.
        """
        if overlap > MAX_RANGE_OVERLAP:
            raise ValueError(
                f"Neighbours can be at most {MAX_RANGE_OVERLAP} rows away."
            )
        if self.count == 1:
            ranged_df = df.selectExpr("*", f"0 AS {RANGE}", f"int(NULL) AS {PIECE}")
        else:
            ranged_df = self._with_range(df.withColumn(_KEY, self.key))
        target_ranges = (
            self._overlapping(ranged_df, overlap)
            if overlap and self.count > 1
            else array(RANGE)
        )
        # A predicate pushed down into the binary search would double in size at every level and exhaust driver memory.
        # A generator blocks predicate pushdown, so every label must derive from the output of this explode.
        exploded_df = ranged_df.withColumn(_TARGET, explode(target_ranges))
        labelled_df = exploded_df.withColumns(
            {BORROWED: expr(f"{_TARGET} != {RANGE}"), RANGE: col(_TARGET)}
        )
        return (self._with_piece(labelled_df) if self.count > 1 else labelled_df).drop(
            _KEY, _TARGET
        )

    def distribute(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition into one partition per range."""
        return (
            labelled_df.repartitionById(self.count, RANGE)
            if self.count > 1
            else labelled_df
        )

    def group_of(self, piece_id: int) -> str:
        """Return a canonical group key string, equal for two pieces if and only if they belong to the same group."""
        boundary = self.sampled[self._start((piece_id + 1) // 2)]
        return repr(
            json.loads(
                boundary, parse_float=lambda text: "0.0" if text == "-0.0" else text
            )["group"]
        )

    def _start(self, range_id: int) -> int:
        return len(self.sampled) * range_id // self.count

    def _boundaries(self, offset: int = 0) -> list[str]:
        """Return the lower bounds of ranges 1 and up, shifted by ``offset`` positions in the sample."""
        return [
            self.sampled[self._start(range_id) + offset]
            for range_id in range(1, self.count)
        ]

    def _with_range(self, keyed_df: DataFrame) -> DataFrame:
        """Add the range ID by binary search over the boundaries, resolving one bit per tree level."""
        boundaries = self._boundaries()
        ranged_df = keyed_df.withColumn(RANGE, lit(0))
        key = col(_KEY)
        shifted_id = expr(f"2 * {RANGE}")
        for height in reversed(range(len(boundaries).bit_length())):
            level_keys = _parse_key_literals(
                keyed_df, boundaries[2**height - 1 :: 2 ** (height + 1)]
            )
            ranged_df = ranged_df.withColumn(
                RANGE, shifted_id + when(key >= get(level_keys, RANGE), 1).otherwise(0)
            )
        return ranged_df

    def _with_piece(self, ranged_df: DataFrame) -> DataFrame:
        boundaries = _parse_key_literals(ranged_df, self._boundaries())
        range_id = col(RANGE)
        group = col(f"{_KEY}.group")
        split_groups = boundaries["group"]
        spans_previous = get(split_groups, range_id - 1) == group
        spans_next = get(split_groups, range_id) == group
        return ranged_df.withColumn(
            PIECE, when(spans_previous, 2 * range_id).when(spans_next, 2 * range_id + 1)
        )

    def _overlapping(self, ranged_df: DataFrame, overlap: int) -> Column:
        """Return an array of the row's range ID and the IDs of any adjacent ranges whose overlap includes it."""
        key, range_id = col(_KEY), col(RANGE)
        near_start = key <= get(
            _parse_key_literals(ranged_df, self._boundaries(overlap - 1)), range_id - 1
        )
        near_end = key >= get(
            _parse_key_literals(ranged_df, self._boundaries(-overlap)), range_id
        )
        return sequence(
            when(near_start, range_id - 1).otherwise(range_id),
            when(near_end, range_id + 1).otherwise(range_id),
        )


def _parse_key_literals(keyed_df: DataFrame, keys: Sequence[str]) -> Column:
    return parse_json_literals(keys, keyed_df.schema[_KEY].dataType)
