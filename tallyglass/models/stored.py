"""Persistence for fitted parameters: plain values as JSON, with DataFrames stored alongside as Parquet."""

import dataclasses
import json
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tallyglass.sources import filesystem
from tallyglass.sources.versions import current, new_version

PARAMETER_FILE = "parameters.json"


class PersistableParameters:
    """Mixin adding ``save`` and ``load`` to a dataclass of plain values and DataFrames. Doubles round-trip exactly."""

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the parameters to an uncommitted version directory."""
        filesystem.write_text(
            spark, f"{path}/{PARAMETER_FILE}", json.dumps(self._to_values(path))
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the parameters as the current version in ``directory``, creating the directory if needed."""
        with new_version(spark, directory) as path:
            self.write(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load the most recently saved parameters from ``directory``."""
        path = current(spark, directory)
        return cls._from_values(
            spark,
            path,
            json.loads(filesystem.read_text(spark, f"{path}/{PARAMETER_FILE}")),
        )

    def _to_values(self, path: str) -> dict[str, Any]:
        """Serialise the fields to a dict. Each DataFrame is written to ``path/<field>`` and replaced by its schema."""
        values = {
            field.name: getattr(self, field.name) for field in dataclasses.fields(self)
        }
        for name, value in values.items():
            if isinstance(value, PersistableParameters):
                values[name] = value._to_values(f"{path}/{name}")
            elif isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{name}")
                values[name] = value.schema.simpleString()
        return values

    @classmethod
    def _from_values(
        cls, spark: SparkSession, path: str, values: dict[str, Any]
    ) -> Self:
        for field in dataclasses.fields(cls):
            if dataclasses.is_dataclass(field.type):
                values[field.name] = field.type._from_values(
                    spark, f"{path}/{field.name}", values[field.name]
                )
            elif field.type is DataFrame:
                schema = DataType.fromDDL(values[field.name])
                values[field.name] = spark.read.schema(schema).parquet(
                    f"{path}/{field.name}"
                )
        return cls(**values)
