"""Helpers for streaming files from a landing folder and writing to a ``foreachBatch`` sink."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyglass.operators.nulls import nan_as_null
from tallyglass.settings import configured
from tallyglass.sources.tables import Table

# Keep state off-heap and upload only each batch's changelog. Session settings override these defaults.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read Parquet files from a landing folder as a stream, using the table's schema."""
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return nan_as_null(reader.parquet(folder))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late duplicates arrive.

    The state store shuffle has no map-side combine, so identical rows are first deduplicated within each
    Arrow batch. Otherwise, every copy of a heavily duplicated row would go to one task and cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
    num_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that passes new and updated rows to ``write_batch`` and checkpoints under ``folder``.

    The query processes the available data and stops, unless given a ``trigger_interval`` such as ``"1 minute"``.
    ``num_partitions`` sets the number of state partitions and defaults to the session's shuffle partition count.
    Each partition adds one commit per batch, and the count cannot be changed after the first run.
    """
    config = stream.sparkSession.conf
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query_config = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if config.get(key, None) is None
    }
    if num_partitions:
        query_config["spark.sql.shuffle.partitions"] = str(num_partitions)
    # The query copies the session config at startup, so the settings can be restored afterwards.
    with configured(stream.sparkSession, query_config):
        return writer.option("checkpointLocation", f"{folder}/progress").start()
