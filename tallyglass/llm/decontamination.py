"""Detect benchmark contamination in training documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit, sort_array

from tallyglass.llm.positional_index import PositionalIndex
from tallyglass.workspace import scratch


def measure_contamination(
    corpus: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    width: int = 13,
    slop: int = 2,
    min_percent: int = 5,
) -> DataFrame:
    """Measure how much of each document is covered by n-grams from the benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact matches), the sorted ``item_ids`` of those
    matches, ``n_near_hit`` and ``near_item_ids`` (the same, including proximity matches), and ``contaminated``,
    which is true if exact matches cover at least one word and at least ``min_percent`` percent of the words.

    A DataFrame corpus is indexed in scratch space; pass a stored index to reuse it across benchmarks. Null or
    empty texts are never flagged, and an empty benchmark flags nothing. Duplicate item IDs are listed once.
    Items with a null ID count toward coverage but are not listed. See ``PositionalIndex`` for tokenization,
    n-grams and ID handling.
    """
    with scratch(benchmark.sparkSession) as persist_result:
        index = (
            corpus
            if isinstance(corpus, PositionalIndex)
            else PositionalIndex.build(corpus)
        )
        matches = index.search(benchmark, width, slop)
        exact_coverage = _compute_coverage(
            matches.filter("is_exact"), "n_hit", "item_ids"
        )
        coverage = _compute_coverage(matches, "n_near_hit", "near_item_ids").join(
            exact_coverage, "doc_id", "left"
        )
        report = (
            index.documents()
            .join(coverage, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "n_words",
                "ifnull(n_hit, 0) AS n_hit",
                "ifnull(item_ids, array()) AS item_ids",
                "ifnull(n_near_hit, 0) AS n_near_hit",
                "ifnull(near_item_ids, array()) AS near_item_ids",
                f"ifnull(100 * n_hit >= {min_percent} * n_words, false) AS contaminated",
            )
        )
        return persist_result(report)


def _compute_coverage(
    matches: DataFrame, word_count_col: str, item_ids_col: str
) -> DataFrame:
    """Return each document's matched word count and item IDs, counting overlapping word ranges once."""
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        lit(0),
        col("stop") - greatest(col("start"), F.max("stop").over(preceding_window)),
    )
    by_document = matches.withColumn("fresh", newly_covered).groupBy("doc_id")
    return by_document.agg(
        F.sum("fresh").alias(word_count_col),
        sort_array(collect_set("item_id")).alias(item_ids_col),
    )
