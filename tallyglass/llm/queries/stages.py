"""Pipeline stages from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)``, and all but the last return documents. Cleaning stages preserve the input
columns and return one row per id, as selected by ``deduplicate_documents``. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyglass.functions.columns import evaluate_once
from tallyglass.llm import decontamination, quality
from tallyglass.llm.corpus import (
    deduplicate_documents,
    ensure_parallelism,
    temp_column_name,
    exclude_documents,
)
from tallyglass.llm.jaccard import JaccardJoin
from tallyglass.llm.lines import LineDedup
from tallyglass.llm.pieces.encoding import PieceCodec
from tallyglass.llm.queries import tables
from tallyglass.workspace import scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_RETENTION_RATIO = 0.5


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules calibrated on the labels table, including null and empty texts."""
    docs = deduplicate_documents(docs)
    evaluated = quality.evaluate_quality(
        ensure_parallelism(docs), tables.LABELS.scan(spark, data_dir)
    )
    return exclude_documents(docs, evaluated.filter("NOT kept"))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate lines and update ``n_chars``. Drop a document only if the removal leaves too little text.

    A modified document must retain at least ``quality.MIN_WORDS`` words and ``MIN_RETENTION_RATIO`` of its characters.
    Anything less is just the edited part of a near duplicate, which would no longer be detected as one.
    """
    n_removed_col = temp_column_name(docs, "n_removed_lines")
    original_length_col = temp_column_name(docs, "length_before")
    cleaned = LineDedup().remove(
        docs.withColumn(original_length_col, F.length("text")), n_removed_col
    )
    is_unchanged = col(n_removed_col) == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    has_min_words = col("text").rlike(rf"\A(?:\s*+\S++){{{quality.MIN_WORDS}}}")
    has_enough_text = has_min_words & (
        F.length("text") >= MIN_RETENTION_RATIO * col(original_length_col)
    )
    return (
        cleaned.withColumn("text", evaluate_once(col("text")))
        .filter(is_unchanged | has_enough_text)
        .drop(n_removed_col, original_length_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group. Documents with no words are ungrouped and kept."""
    docs = deduplicate_documents(docs)
    return exclude_documents(
        docs, JaccardJoin().components(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark table. Documents with no words are kept."""
    docs = deduplicate_documents(docs)
    report = decontamination.measure_contamination(
        docs, tables.BENCHMARK.scan(spark, data_dir)
    )
    return exclude_documents(docs, report.filter("contaminated"))


def encode_pieces(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Replace each text with sampled segmentations, each with a round-trip check; see ``PieceCodec.sample``."""
    return PieceCodec(spark, tables.piece_model_path(tokenizer_dir)).sample(
        ensure_parallelism(docs), seed=tables.SEED
    )


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the named stages on the documents table, materializing each result as Parquet for the next stage."""
    docs = tables.DOCUMENTS.scan(spark, data_dir)
    for _, stage in stages:
        with scratch(spark) as persist:
            docs = persist(stage(spark, docs, data_dir))
    return docs
