"""Group word-level entries across a corpus without the overhead of one Spark row per entry.

Entries are shuffled in array columns. A *parcel* is one row holding the entries a task has buffered for one bucket.
The bucket count is capped at a few thousand, so the arrays stay long and each entry costs the same few bytes
regardless of corpus size. A bucket too large to fit in memory is repacked into smaller groups after the shuffle.
Spark sorts those groups within the partition, spilling as needed, and they are processed one at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, StructType

from tallyglass import settings
from tallyglass.llm import arrays
from tallyglass.operators.batches import iter_sorted_groups

GROUP_BYTES = 24_000_000
MAX_BUCKETS = 4_096
_MIN_BUCKET_ENTRIES = 50_000

# Equal-length arrays keyed by column name.
Entries = dict[str, np.ndarray]


def coalesce_entries(
    chunks: Iterable[Entries], size_bytes: int = GROUP_BYTES
) -> Iterator[Entries]:
    """Concatenate chunks of entries until they reach ``size_bytes``. Empty results are never yielded."""
    buffer, buffered_bytes = [], 0
    for entries in chunks:
        buffer.append(entries)
        buffered_bytes += sum(column.nbytes for column in entries.values())
        if buffered_bytes >= size_bytes:
            yield _concat_and_clear(buffer)
            buffered_bytes = 0
    if buffered_bytes:
        yield _concat_and_clear(buffer)


def _concat_and_clear(chunks: list[Entries]) -> Entries:
    """Concatenate the chunks and clear the list, to avoid keeping two copies in memory during processing."""
    combined = chunks[0]
    if len(chunks) > 1:
        combined = {
            name: np.concatenate([entries[name] for entries in chunks])
            for name in combined
        }
    chunks.clear()
    return combined


@dataclass(frozen=True)
class Parcels:
    """Hash-partitions entries into groups of bounded size. ``address`` returns the 64-bit hash of each entry."""

    columns: dict[str, pa.DataType]
    address: Callable[[Entries], np.ndarray]
    buckets: int
    groups_per_bucket: int

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        columns: dict[str, pa.DataType],
        address: Callable,
        expected_entries: int,
    ) -> "Parcels":
        """Choose bucket and group counts for ``expected_entries``. The estimate affects task size, never results."""
        num_groups = (
            math.ceil(
                expected_entries
                * sum(dtype.byte_width for dtype in columns.values())
                / GROUP_BYTES
            )
            or 1
        )
        parallelism = min(
            settings.shuffle_partitions(spark), expected_entries // _MIN_BUCKET_ENTRIES
        )
        num_buckets = max(min(num_groups, MAX_BUCKETS), parallelism)
        return cls(columns, address, num_buckets, math.ceil(num_groups / num_buckets))

    @property
    def schema(self) -> StructType:
        """The output schema of ``pack``."""
        list_types = {name: pa.list_(dtype) for name, dtype in self.columns.items()}
        return from_arrow_schema(pa.schema({"group": pa.int32()} | list_types))

    def pack(self, chunks: Iterable[Entries]) -> Iterator[pa.RecordBatch]:
        """Pack a task's entries into parcels."""
        return self._packed(chunks, self.buckets, shift=32)

    def map_groups(
        self,
        parcels: DataFrame,
        func: Callable[[Iterator[Entries]], Iterator[pa.RecordBatch]],
        schema: DataType | str,
    ) -> DataFrame:
        """Shuffle a DataFrame of parcels and apply ``func`` to the groups in each partition."""
        shuffled = parcels.repartitionById(self.buckets, "group")
        if self.groups_per_bucket > 1:
            shuffled = shuffled.mapInArrow(
                self._pack_finer, self.schema
            ).sortWithinPartitions("group")

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return func(
                _concat_and_clear(list(map(self._unpacked, group)))
                for _, group in iter_sorted_groups(batches, "group")
            )

        return shuffled.mapInArrow(process_partition, schema)

    def _pack_finer(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return self._packed(
            map(self._unpacked, batches), self.groups_per_bucket, shift=0
        )

    def _packed(
        self, chunks: Iterable[Entries], num_groups: int, shift: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack entries into ``num_groups`` groups, using the 32 hash bits starting at bit ``shift``."""
        for entries in coalesce_entries(chunks, GROUP_BYTES // 2):
            hash_bits = self.address(entries).view(np.uint64) >> shift & 0xFFFFFFFF
            group_ids = (hash_bits * num_groups >> 32).astype(
                np.min_scalar_type(num_groups)
            )
            order = np.argsort(group_ids, kind="stable")
            starts, sizes = arrays.find_runs(group_ids[order])
            list_columns = {
                name: arrays.to_list_array(
                    sizes, pa.array(entries[name].take(order), dtype)
                )
                for name, dtype in self.columns.items()
            }
            yield pa.record_batch(
                {"group": group_ids[order[starts]].astype(np.int32)} | list_columns
            )

    def _unpacked(self, parcels: pa.RecordBatch) -> Entries:
        return {
            name: arrays.flatten_lists(parcels.column(name))[1] for name in self.columns
        }
