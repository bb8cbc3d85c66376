"""Input tables with declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyglass.operators.nulls import nan_as_null


@dataclass(frozen=True)
class Table:
    """A Parquet file or folder named ``NAME.parquet`` in a data folder, with its schema as a DDL string."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def scan(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as stored, for operators that handle NaN themselves. No schema inference job is needed.

        On a wide table, checking each value twice would make the generated code too large for the JIT compiler.
        """
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
        """Read the given columns (all by default), replacing NaN with null."""
        df = self.scan(spark, data_dir)
        return nan_as_null(df.selectExpr(*columns) if columns else df)


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if the scan has too few partitions.

    Large inputs already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
