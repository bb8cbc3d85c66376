"""Size thresholds used to select an execution strategy. They never affect results.

Each is a regular Spark config property, so it can be passed to ``spark-submit`` or set on a running session.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

GROUP_ROW_LIMIT = "spark.tallyglass.groupRowLimit"
BROADCAST_BYTE_LIMIT = "spark.tallyglass.broadcastByteLimit"
LEVEL_LIMIT = "spark.tallyglass.levelLimit"


def group_row_limit(spark: SparkSession) -> int:
    """Return the maximum rows per key guaranteed to go to a single task. Larger groups may be split or salted."""
    return int(spark.conf.get(GROUP_ROW_LIMIT, "20000"))


def broadcast_byte_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast instead of shuffled."""
    return int(spark.conf.get(BROADCAST_BYTE_LIMIT, str(64 * 1024 * 1024)))


def level_limit(spark: SparkSession) -> int:
    """Return the maximum number of distinct values that may be expanded into columns or a vocabulary."""
    return int(spark.conf.get(LEVEL_LIMIT, "10000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
