"""Corpus pipeline: quality filtering, deduplication, benchmark decontamination and tokenization."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.llm.queries import stages

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("sentencepiece", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the documents in ``sf_dir`` and return sampled segmentations of those that pass every stage."""
    return stages.run_stages(spark, STAGES, sf_dir)
