"""Read text files as a DataFrame of numbered lines: ``file_id``, ``line_no`` and ``line_text``.

All text readers operate on this schema, so they accept both files in a folder and previously
ingested lines.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    substr,
    when,
)

from tallyglass.operators.joins import join_lookup
from tallyglass.workspace import materialize

Lines = DataFrame | str
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every physical line of a folder's files, numbered from 0 per file. ``file_id`` is the file path.

    Large files are still read in parallel splits, and lines are not shuffled: they are numbered
    within each split, then offset by the number of lines in the preceding splits.
    """
    raw_lines = spark.read.option("recursiveFileLookup", True).text(folder)
    lines = materialize(
        raw_lines.select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy("file_id", "split").agg(
        F.min("serial").alias("first"), expr("count(*) AS n")
    )
    preceding_line_count = F.sum("n").over(
        Window.partitionBy("file_id").orderBy("split")
    ) - col("n")
    offsets = splits.select(
        "file_id", "split", (preceding_line_count - col("first")).alias("shift")
    )
    return join_lookup(lines, offsets, ["file_id", "split"]).selectExpr(
        "file_id", "serial + shift AS line_no", "line_text"
    )


def as_lines(source: Lines) -> DataFrame:
    """Return numbered lines from a folder path or an existing DataFrame of lines."""
    lines = (
        read_lines(SparkSession.active(), source) if isinstance(source, str) else source
    )
    return lines.select("file_id", "line_no", "line_text")


def strip_byte_order_mark(lines: DataFrame) -> DataFrame:
    """Remove the byte order mark (BOM) that some editors add at the start of a file."""
    text = col("line_text")
    has_bom = (col("line_no") == 0) & text.startswith(BYTE_ORDER_MARK)
    return lines.withColumn(
        "line_text", when(has_bom, substr(text, lit(2))).otherwise(text)
    )
