"""Helpers for building a Spark session, running jobs concurrently and creating DataFrames from driver-side data."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

_DEFAULTS = {
    # Capturing the Python call site of every expression takes longer than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Fitting one model overflows the default codegen cache of 100 classes, so each refit would recompile them.
    "spark.sql.codegen.cache.maxEntries": 1_000,
}


def build_session(
    name: str = "tallyglass", local_cores: int | None = None, **config: str
) -> SparkSession:
    """Build a session on the master set by ``spark-submit``, or in local mode if ``local_cores`` is given.

    The library works with any session; this is a convenience for scripts and tests.
    """
    builder = SparkSession.builder.appName(name).config(map=_DEFAULTS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={"spark.sql.shuffle.partitions": local_cores, "spark.ui.enabled": False}
        )
    return builder.config(map=config).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so that each can use the cores the others leave idle."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small local DataFrame that can be read without triggering a Spark job. Missing fields are null."""
    spark_schema = DataType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
