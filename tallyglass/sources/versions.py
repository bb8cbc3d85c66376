"""Versioned outputs with atomic commits.

Each write goes to a new numbered subfolder and is committed by a completion marker; readers use the
latest complete version. A job that fails midway therefore never corrupts earlier output, and nothing
is overwritten or deleted. Cleaning up old versions is left to a retention job.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyglass.session import run_concurrently
from tallyglass.sources import filesystem

COMPLETE_MARKER = "_COMPLETE"
_ORIGIN_FILE = "_ORIGIN"
_VERSION_NAME = re.compile(r"v(\d{8})-[0-9a-f]{8}")


def _list_version_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in filesystem.list_subfolders(spark, folder)
        if _VERSION_NAME.fullmatch(name)
    ]


def list_complete_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of a folder's complete versions, newest first."""
    for name in reversed(_list_version_names(spark, folder)):
        if filesystem.exists(spark, f"{folder}/{name}/{COMPLETE_MARKER}"):
            yield f"{folder}/{name}"


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or ``None`` if there is none."""
    return next(list_complete_versions(spark, folder), None)


def current(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to its latest complete version, or return it unchanged if it is unversioned."""
    latest_path = find_latest_version(spark, path)
    if latest_path is None and _list_version_names(spark, path):
        raise FileNotFoundError(f"No version of {path} is complete.")
    return latest_path or path


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new path to write to, and commit it as the folder's current version if the block succeeds."""
    names = _list_version_names(spark, folder)
    version_number = int(_VERSION_NAME.fullmatch(names[-1])[1]) + 1 if names else 1
    path = f"{folder}/v{version_number:08d}-{uuid.uuid4().hex[:8]}"
    yield path
    filesystem.write_text(spark, f"{path}/{COMPLETE_MARKER}", "")


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to Parquet as the folder's current version, and return a DataFrame that reads from it."""
    with new_version(df.sparkSession, folder) as path:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table most recently written by ``publish``."""
    return spark.read.parquet(current(spark, folder))


def write_origin(spark: SparkSession, path: str, digest: str | None) -> None:
    """Record the source digest, such as a ``content_digest``, in an uncommitted version."""
    if digest is not None:
        filesystem.write_text(spark, f"{path}/{_ORIGIN_FILE}", digest)


def read_origin(spark: SparkSession, path: str) -> str | None:
    """Return a version's source digest, or ``None`` if none was recorded."""
    origin_path = f"{path}/{_ORIGIN_FILE}"
    return (
        filesystem.read_text(spark, origin_path)
        if filesystem.exists(spark, origin_path)
        else None
    )


def find_fresh_version(
    spark: SparkSession, folder: str, get_source_digest: Callable[[], str | None]
) -> str | None:
    """Return the latest complete version if its source digest matches ``get_source_digest()``, otherwise ``None``.

    A current digest of ``None`` means the source is unknown, and matches any version.
    """
    latest_path = find_latest_version(spark, folder)
    return (
        latest_path
        if latest_path
        and get_source_digest() in (None, read_origin(spark, latest_path))
        else None
    )


def materialize_if_absent(
    spark: SparkSession,
    folder: str,
    build: Callable[[], DataFrame],
    get_source_digest: Callable[[], str | None] = lambda: None,
    refresh: bool = False,
) -> DataFrame:
    """Return the stored table, building it first if ``find_fresh_version`` finds none or ``refresh`` is set.

    Partially written versions are ignored.
    """
    get_source_digest = cache(get_source_digest)
    if not refresh and (
        fresh_path := find_fresh_version(spark, folder, get_source_digest)
    ):
        return spark.read.parquet(fresh_path)

    def build_and_write() -> DataFrame:
        df = build()
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with new_version(spark, folder) as path:
        table, digest = run_concurrently(spark, build_and_write, get_source_digest)
        write_origin(spark, path, digest)
    return table
