"""Detect whether a table's rows have changed since a previous run, without a full rescan.

A stored *manifest* records each file's size, modification time and row checksum. Later runs list the files
and use size and modification time to find the new or modified ones to read. The checksums are summed into a digest
that depends only on the rows, so touching, copying or compacting files does not change it.
"""

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, timestamp_micros, unix_micros

from tallyglass.functions.columns import quoted
from tallyglass.sources import filesystem
from tallyglass.sources.tables import Table
from tallyglass.sources.versions import find_latest_version, new_version

MANIFEST_SCHEMA = "file string, bytes bigint, modified timestamp, rows bigint, checksum decimal(38, 0)"
_FILE_METADATA_FIELDS = {
    "file": "file_path",
    "bytes": "file_size",
    "modified": "file_modification_time",
}
_FILE_METADATA_EXPRS = [
    f"_metadata.{field} AS {name}" for name, field in _FILE_METADATA_FIELDS.items()
]
_LISTING_DIGEST_EXPR = (
    f"ifnull(bit_xor(xxhash64({', '.join(_FILE_METADATA_FIELDS)})), 0) AS listing"
)
_CONTENT_DIGEST_EXPR = "concat(ifnull(sum(rows), 0), ' rows, checksum ', ifnull(sum(checksum), 0)) AS content"
_DIGESTS_FILE = "_digests.json"


def content_digest(
    spark: SparkSession, table: Table, data_dir: str, folder: str, refresh: bool = False
) -> str | None:
    """Return a digest of the table's rows, or ``None`` if the table doesn't exist. ``folder`` stores the manifest.

    A file rewritten with the same size and modification time is detected only with ``refresh``, which forces a full scan.
    """
    if not filesystem.exists(spark, table.path(data_dir)):
        return None
    listing = spark.read.load(
        table.path(data_dir), "binaryFile", recursiveFileLookup=True
    ).selectExpr(*_FILE_METADATA_EXPRS)
    df = table.scan(spark, data_dir)
    manifest_path = None if refresh else find_latest_version(spark, folder)
    if manifest_path is None:
        return _store(_compute_file_checksums(listing, df), folder)
    digests = json.loads(
        filesystem.read_text(spark, f"{manifest_path}/{_DIGESTS_FILE}")
    )
    if listing.selectExpr(_LISTING_DIGEST_EXPR).first()[0] == digests["listing"]:
        return digests["content"]

    previous_manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    (earliest_change_micros,) = (
        listing.join(previous_manifest, list(_FILE_METADATA_FIELDS), "left_anti")
        .agg(F.min(unix_micros("modified")))
        .first()
    )

    def needs_rescan(modified_col: str) -> Column:
        # Spark pushes modification time filters down to the file listing, so pruned files are never opened.
        return (
            lit(False)
            if earliest_change_micros is None
            else col(modified_col) >= timestamp_micros(lit(earliest_change_micros))
        )

    unchanged_files = previous_manifest.join(
        listing.filter(~needs_rescan("modified")),
        list(_FILE_METADATA_FIELDS),
        "left_semi",
    )
    rescan_inputs = listing.filter(needs_rescan("modified")), df.filter(
        needs_rescan("_metadata.file_modification_time")
    )
    return _store(
        unchanged_files.unionByName(_compute_file_checksums(*rescan_inputs)), folder
    )


def _compute_file_checksums(listing: DataFrame, df: DataFrame) -> DataFrame:
    """Build the manifest for the listed files. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in df.columns
    )
    row_hashes = df.selectExpr(
        *_FILE_METADATA_EXPRS,
        f"CAST(xxhash64({hash_inputs}) AS decimal(28, 0)) AS row_hash",
    )
    grouped_by_file = row_hashes.unionByName(listing, allowMissingColumns=True).groupBy(
        *_FILE_METADATA_FIELDS
    )
    return grouped_by_file.agg(
        count("row_hash").alias("rows"), F.sum("row_hash").alias("checksum")
    )


def _store(manifest: DataFrame, folder: str) -> str:
    spark = manifest.sparkSession
    observation = Observation()
    with new_version(spark, folder) as path:
        manifest.observe(
            observation, expr(_LISTING_DIGEST_EXPR), expr(_CONTENT_DIGEST_EXPR)
        ).write.parquet(path)
        filesystem.write_text(
            spark, f"{path}/{_DIGESTS_FILE}", json.dumps(observation.get)
        )
    return observation.get["content"]
