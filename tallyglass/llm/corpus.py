"""Shared corpus helpers for deduplicating document IDs and joining per-document results back to the corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, max_by, spark_partition_id, struct
from pyspark.sql.types import AtomicType

from tallyglass.functions.columns import as_column, unique_column_name
from tallyglass.operators.joins import LookupTable, LookupType


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a column name based on ``name`` that does not collide with any column in ``df``."""
    return unique_column_name(name, df.columns)


def deduplicate_documents(
    docs: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ID, keeping the row with the greatest ``content_col`` value.

    Rows with a null ID are dropped because no result could reference them. The duplicate check reads only
    the ID column, and full rows are shuffled only if duplicates exist.
    """
    non_null_docs = docs.filter(as_column(id_col).isNotNull())
    if (
        non_null_docs.groupBy(as_column(id_col).alias("id"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return non_null_docs
    atomic_cols = [
        as_column(field.name)
        for field in docs.schema
        if isinstance(field.dataType, AtomicType)
    ]
    sort_key = struct(
        *[
            col.alias(f"cell{i}")
            for i, col in enumerate([as_column(content_col), *atomic_cols])
        ]
    )
    max_row = max_by(struct(*map(as_column, docs.columns)), sort_key)
    return (
        non_null_docs.groupBy(as_column(id_col).alias("id"))
        .agg(max_row.alias("row"))
        .select("row.*")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, the two columns sent to Python workers."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work if it has too few non-empty partitions.

    Counting the partitions reads no columns. A large corpus already has enough and is returned unchanged.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    non_empty_partitions = docs.select(spark_partition_id()).distinct().count()
    return (
        docs.repartition(parallelism, "doc_id")
        if 2 * non_empty_partitions <= parallelism
        else docs
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] = ("doc_id",),
    how: LookupType = "left",
) -> DataFrame:
    """Join a materialized table with unique keys, broadcasting it if its measured size is small and salting hot keys otherwise."""
    return LookupTable(lookup_df, is_stored=True).attach_to(df, on, how)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``excluded_docs``, preserving the original columns."""
    flag_col = temp_column_name(docs, "is_unwanted")
    exclusion_lookup = LookupTable(
        excluded_docs.select("doc_id", lit(True).alias(flag_col)).distinct()
    )
    return (
        exclusion_lookup.attach_to(docs, ["doc_id"])
        .filter(isnull(flag_col))
        .select(*map(as_column, docs.columns))
    )
