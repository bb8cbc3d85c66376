"""Shared utilities for the analyses: random seed, output directories and SQL statement lookup."""

import hashlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from tallyglass import __version__
from tallyglass.sources import filesystem
from tallyglass.workspace import get_shared_folder

SEED = 42


def get_shared_dir_for_input(spark: SparkSession, input_path: str, prefix: str) -> str:
    """Return a shared directory keyed by package version and input path, stable even if the input is deleted."""
    path_hash = hashlib.sha256(
        f"{__version__} {filesystem.address(spark, input_path)}".encode()
    )
    return (
        f"{get_shared_folder(spark)}/tallyglass/{prefix}-{path_hash.hexdigest()[:16]}"
    )


def get_query_sql(query: Callable) -> str | None:
    """Return the contents of the query's companion ``.sql`` file, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
