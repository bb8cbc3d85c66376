"""A Parquet table with one row per key, maintained through upserts."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from tallyglass.operators.joins import split_by_keys
from tallyglass.session import create_local_dataframe
from tallyglass.sources import filesystem
from tallyglass.sources.versions import (
    list_complete_versions,
    find_latest_version,
    new_version,
)

ROWS_PER_BUCKET = 2_000_000
MAX_LAYERS = 8
# Isolating changed keys costs a second scan, worthwhile if the largest layer is this many times the size of the rest.
_COMPACTION_SIZE_RATIO = 2
_MANIFEST = "_layers.json"


class Layer(NamedTuple):
    """The name and row count of a version folder holding one row per key."""

    name: str
    rows: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each upsert writes only its own rows, as a new layer.

    ``resolve`` reduces rows of the table's schema to one per key. It must be insensitive to row order
    and duplicates, like a maximum. This makes upserts idempotent and the result independent of
    batch boundaries.

    Above ``MAX_LAYERS``, the newest layers are compacted into hash buckets based on their row count. An older layer
    is included only once the newer ones add up to its size, which keeps write amplification logarithmic.
    A table supports concurrent readers, but only one writer at a time. A writer deletes its own layers
    one compaction after they are superseded, giving in-flight readers that long to finish.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame]
    rows_per_bucket: int = ROWS_PER_BUCKET
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return the current rows (empty before the first upsert). After ``compact`` this is a plain scan.

        If one layer holds most of the table, its rows are shuffled only if their keys also appear in other layers.
        """
        layers = sorted(self.layers(), key=lambda layer: layer.rows)
        if len(layers) < 2:
            return self._scan(layers)
        *smaller_layers, largest_layer = layers
        if largest_layer.rows < _COMPACTION_SIZE_RATIO * sum(
            layer.rows for layer in smaller_layers
        ):
            return self._resolved(self._scan(layers))
        changes = self._scan(smaller_layers)
        matched, unmatched = split_by_keys(
            self._scan([largest_layer]), changes, self.key
        )
        return unmatched.union(self._resolved(matched.union(changes)))

    def upsert(self, df: DataFrame) -> None:
        """Merge ``df`` into the table atomically. Readers never see a partial write, even after a failure."""
        layers = self._add_layer(self.layers(), self._resolved(df))
        if len(layers) > MAX_LAYERS:
            candidate_indices = (
                index
                for index, layer in enumerate(layers)
                if layer.rows <= sum(newer.rows for newer in layers[index + 1 :])
            )
            self._merge(layers, next(candidate_indices, len(layers) - 2))

    def compact(self) -> None:
        """Merge all layers into one."""
        if len(layers := self.layers()) > 1:
            self._merge(layers, 0)

    def layers(self) -> list[Layer]:
        """Return the active layers, oldest first."""
        version = find_latest_version(self.spark, self.folder)
        manifest = (
            json.loads(filesystem.read_text(self.spark, f"{version}/{_MANIFEST}"))
            if version
            else []
        )
        return [Layer(*entry) for entry in manifest]

    def superseded(self) -> list[str]:
        """Return the version folders no longer in use. Those from earlier writers are left for a retention job."""
        active_paths = {f"{self.folder}/{layer.name}" for layer in self.layers()}
        return [
            path
            for path in list(list_complete_versions(self.spark, self.folder))[1:]
            if path not in active_paths
        ]

    def _merge(self, layers: list[Layer], start_index: int) -> None:
        for path in self._written.intersection(self.superseded()):
            filesystem.remove(self.spark, path)
            self._written.remove(path)
        num_buckets = math.ceil(
            sum(layer.rows for layer in layers[start_index:]) / self.rows_per_bucket
        )
        # Keys are unique within each layer, so there is no skew. One shuffle covers both the merge and the bucketing.
        self._add_layer(
            layers[:start_index],
            self._resolved(
                self._scan(layers[start_index:]).repartition(num_buckets, *self.key)
            ),
        )

    def _add_layer(self, existing_layers: list[Layer], df: DataFrame) -> list[Layer]:
        observation = Observation()
        with new_version(self.spark, self.folder) as path:
            df.observe(observation, expr("count(*) AS rows")).write.parquet(path)
            layer = Layer(path.rpartition("/")[2], observation.get["rows"])
            layers = [*existing_layers, layer] if layer.rows else existing_layers
            filesystem.write_text(self.spark, f"{path}/{_MANIFEST}", json.dumps(layers))
        self._written.add(path)
        return layers

    def _resolved(self, df: DataFrame) -> DataFrame:
        return self.resolve(df).to(DataType.fromDDL(self.schema))

    def _scan(self, layers: list[Layer]) -> DataFrame:
        if not layers:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.folder}/{layer.name}" for layer in layers]
        )
