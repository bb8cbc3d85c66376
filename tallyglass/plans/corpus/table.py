"""The corpus table, with one row per text file, and the stop word table.

A review's ``category`` is ``pos`` or ``neg``, or null if it is unlabelled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyglass.sources.tables import Table, spread
from tallyglass.text.bayes import NEGATIVE, POSITIVE
from tallyglass.text.vocabulary import collect_word_set

CORPUS_FILES = Table("corpus_files", "doc_id bigint, category string, body string")
STOP_WORDS = Table("stop_words", "word string")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``body`` of every document."""
    return spread(CORPUS_FILES.read(spark, data_dir, "doc_id", "body"), "doc_id")


def read_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews labelled positive or negative."""
    return CORPUS_FILES.read(spark, data_dir).filter(
        col("category").isin(POSITIVE, NEGATIVE)
    )


def unlabelled(documents: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``body`` of the unlabelled reviews."""
    return documents.filter("category IS NULL").drop("category")


def stop_words(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Load the set of stop words to remove during cleaning."""
    return collect_word_set(STOP_WORDS.read(spark, data_dir))
