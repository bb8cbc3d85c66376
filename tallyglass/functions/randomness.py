"""Deterministic random columns.

``rand(seed)`` depends on partitioning, so a retried task can produce different values. These functions
hash the seed and the row key instead, so a row gets the same value regardless of its partition.
Different ``stream`` names produce independent values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log1p,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from tallyglass.functions.columns import ColumnLike, as_column


def random_bits(key: Sequence[ColumnLike], seed: int, stream: str = "order") -> Column:
    """Generate a uniform 64-bit integer. Sort by it to randomize row order."""
    return xxhash64(lit(f"{stream}:{seed}"), *map(as_column, key))


def random_uniform(
    key: Sequence[ColumnLike], seed: int, stream: str = "uniform"
) -> Column:
    """Generate a uniform value in ``[0, 1)``."""
    return shiftrightunsigned(random_bits(key, seed, stream), 11) / float(2**53)


def random_integer(
    key: Sequence[ColumnLike], low: int, high: int, seed: int, stream: str = "integer"
) -> Column:
    """Generate a uniform integer in ``[low, high)``."""
    return pmod(random_bits(key, seed, stream), lit(high - low)) + low


def random_normal(
    key: Sequence[ColumnLike],
    mean: float,
    deviation: float,
    seed: int,
    stream: str = "normal",
) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log1p(-random_uniform(key, seed, f"{stream} radius")))
    angle = 2 * math.pi * random_uniform(key, seed, f"{stream} angle")
    return radius * cos(angle) * deviation + mean
