"""Read a corpus stored as UTF-8 text files in a ``CATEGORY/DOC_ID.txt`` layout."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, regexp_extract, substring_index

from tallyglass.session import create_local_dataframe
from tallyglass.sources import filesystem

CORPUS_SCHEMA = (
    "doc_id bigint, file_name string, category string, body string, n_chars bigint"
)
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


def list_corpus_categories(spark: SparkSession, folder: str) -> list[str]:
    """Return the corpus categories, one per subfolder."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    return filesystem.list_subfolders(spark, folder)


def read_corpus(
    spark: SparkSession, folder: str, categories: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per non-empty file, with its full, unmodified text in ``body``.

    Only files in the selected categories are listed. ``file_name`` is the path relative to the corpus root,
    and ``doc_id`` is the file stem as an integer, or null if it is not numeric.
    """
    selected_categories = [
        name
        for name in list_corpus_categories(spark, folder)
        if categories is None or name in categories
    ]
    if not selected_categories:
        return create_local_dataframe(spark, [], CORPUS_SCHEMA)
    paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", f"{folder}/{name}")
        for name in selected_categories
    ]
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(paths)
    )
    documents = files.selectExpr(
        "substring_index(path, '/', -2) AS file_name", "string(content) AS body"
    )
    return documents.select(
        regexp_extract("file_name", r"/(-?[0-9]+)\.txt\z", 1)
        .try_cast("long")
        .alias("doc_id"),
        "file_name",
        substring_index("file_name", "/", 1).alias("category"),
        "body",
        length("body").cast("long").alias("n_chars"),
    )
