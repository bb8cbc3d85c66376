"""Corpus tokenization, sentence splitting, word and n-gram frequencies, and context analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length, posexplode

from tallyglass.functions import tokens
from tallyglass.plans.corpus.table import read_documents, stop_words
from tallyglass.text import contexts, vocabulary

LONG_WORD_LENGTH = 12


def tokenize_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens in three forms: raw, without stop words, and fully cleaned."""
    return (
        read_documents(spark, data_dir)
        .select("doc_id", tokens.tokenize("body").alias("tokens"))
        .withColumn("n_tokens", array_size("tokens"))
        .withColumn(
            "without_stop_words",
            tokens.remove_stop_words("tokens", stop_words(spark, data_dir)),
        )
        .withColumn("clean_tokens", tokens.clean_tokens("without_stop_words"))
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into one row per tokenized sentence."""
    sentences = posexplode(tokens.sentences("body")).alias("sentence_no", "sentence")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", sentences)
        .select("doc_id", "sentence_no", "sentence.*")
    )


def corpus_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the corpus size and ten most frequent tokens: raw, without stop words, and fully cleaned."""
    return vocabulary.word_report(
        read_documents(spark, data_dir), stop_words(spark, data_dir)
    )


def vocabulary_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long words and words containing ``ious``, sorted and with counts."""
    filters = {
        "long": lambda token: length(token) > LONG_WORD_LENGTH,
        "ious": lambda token: token.contains("ious"),
    }
    return vocabulary.search_vocabulary(read_documents(spark, data_dir), filters)


def ngram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent bigrams and 10 most frequent trigrams in the cleaned corpus."""
    terms = tokens.clean_tokens(tokens.tokenize("body"), stop_words(spark, data_dir))
    return vocabulary.ngram_frequency(
        read_documents(spark, data_dir), terms, top={2: 15, 3: 10}
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bigram collocations by association score."""
    return vocabulary.collocations(
        read_documents(spark, data_dir), stop_words(spark, data_dir)
    )


def concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of ``stage`` and ``the stage`` with its surrounding context."""
    return contexts.concordance(read_documents(spark, data_dir), ["stage", "the stage"])


def common_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent contexts of ``stage``, and those it shares with ``scene``."""
    return contexts.common_contexts(
        read_documents(spark, data_dir), {"stage": 2, "stage scene": 20}
    )


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty words most distributionally similar to ``stage``."""
    return contexts.similar_words(read_documents(spark, data_dir), "stage")
