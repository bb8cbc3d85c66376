"""Shared scratch storage, and lineage truncation through checkpoints or Parquet materialization.

All data is stored under ``spark.checkpoint.dir``, which is accessible to every executor, so
intermediate results survive executor loss. Scratch data is deleted when the enclosing ``scratch``
block exits or, outside such a block, when the Spark application ends.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import get_ident
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyglass import settings
from tallyglass.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_RUN_ID = f"run-{uuid.uuid4().hex}"
# Maps each thread ID to the folder of its innermost ``scratch`` block.
_block_folders: dict[int, str | None] = {}

Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a warehouse subfolder in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_DIR, None):
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path."""
    parent = _block_folders.get(get_ident())
    if parent is None:
        parent = f"{get_shared_folder(spark)}/tallyglass/{_RUN_ID}"
        filesystem.create_temp_folder(spark, parent)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Delete the block's scratch data on exit, and clean up shuffle files after each materialization.

    Yields a function that materializes a result so that it remains available after the block exits.
    """
    scratch_folder = new_scratch_path(spark, "steps")
    results_folder = new_scratch_path(spark, "results")
    outer_folder, _block_folders[get_ident()] = (
        _block_folders.get(get_ident()),
        scratch_folder,
    )
    try:
        yield lambda df: _write_with_shuffle_cleanup(
            df, f"{results_folder}/rows-{uuid.uuid4().hex}"
        )
    finally:
        _block_folders[get_ident()] = outer_folder
        filesystem.remove(spark, scratch_folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint. Use for aggregates that are read several times."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Use for row-level data, where later reads benefit from column pruning."""
    write = (
        _write_with_shuffle_cleanup
        if _block_folders.get(get_ident())
        else _write_and_read_back
    )
    return write(df, new_scratch_path(df.sparkSession, "rows"))


def create_rolling_store(spark: SparkSession) -> Store:
    """Return a function that materializes each iteration's state and then deletes the previous one."""
    folders = []

    def materialize_state(df: DataFrame) -> DataFrame:
        folders.append(new_scratch_path(spark, "state"))
        materialized_df = _write_with_shuffle_cleanup(df, folders[-1])
        if len(folders) > 1:
            filesystem.remove(spark, folders.pop(0))
        return materialized_df

    return materialize_state


def materialize_with_metrics(
    df: DataFrame, store: Store = checkpoint, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Truncate the lineage of ``df`` and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    materialized_df = store(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    # Skip the _SUCCESS marker: it is unused for scratch data and costs a file system round trip.
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        folder
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _write_with_shuffle_cleanup(df: DataFrame, folder: str) -> DataFrame:
    with settings.configured(df.sparkSession, _DROP_SHUFFLE_FILES):
        return _write_and_read_back(df, folder)
