"""Reports that apply each operator to a full table and return a compact row per document for audit comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    count,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from tallyglass.llm import decontamination, quality, sharding, urls
from tallyglass.llm.corpus import deduplicate_documents, ensure_parallelism
from tallyglass.llm.jaccard import JaccardJoin
from tallyglass.llm.lines import LineDedup
from tallyglass.llm.phrases.collocations import top_collocations
from tallyglass.llm.queries import stages, tables
from tallyglass.llm.quotations import to_conversations, link_replies
from tallyglass.llm.search import LexicalSearch
from tallyglass.llm.simhash_dedup import SimHashDedup
from tallyglass.llm.substrings import SubstringDedup
from tallyglass.llm.warc import reading, writing
from tallyglass.workspace import new_scratch_path, scratch, materialize_with_metrics

CRAWL_RULES = (
    urls.HostRule("allow", "org", "/"),
    urls.HostRule("block", "example.org", "/es/"),
    urls.HostRule("block", "example.org", "/en/1"),
    urls.HostRule("allow", "com", "/fr/"),
    urls.HostRule("block", "com", "/de/"),
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return (
        LineDedup()
        .remove(tables.DOCUMENTS.scan(spark, data_dir))
        .select("doc_id", "text", "n_removed_lines")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 13-grams, and which items match."""
    report = decontamination.measure_contamination(
        tables.DOCUMENTS.scan(spark, data_dir), tables.BENCHMARK.scan(spark, data_dir)
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "n_near_hit",
    )


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    docs = deduplicate_documents(tables.DOCUMENTS.scan(spark, data_dir))
    text_bytes = expr("binary(ifnull(text, ''))")
    # Replace the text with its size and checksum before joining the shard assignments, to avoid shuffling it.
    summary_cols = {
        "size": length(text_bytes).cast("long") + 1,
        "text_crc32": crc32(text_bytes),
        "text": lit(""),
    }
    sharded = sharding.assign_shards(
        docs.withColumns(summary_cols), tables.SHARDS, "source", tables.SEED
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return two distinct segmentations per document, with their scores and whether each decodes back to the text."""
    docs = tables.DOCUMENTS.scan(spark, data_dir).select("doc_id", "text")
    return stages.encode_pieces(spark, docs, data_dir, tokenizer_dir)


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Rebuild email threads in chat format, with each reply after its parent and quoted text removed."""
    return to_conversations(link_replies(messages))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules calibrated on the labels."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = ensure_parallelism(tables.DOCUMENTS.scan(spark, data_dir))
    evaluated = quality.evaluate_quality(docs, tables.LABELS.scan(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then list the records read back by the fault-tolerant reader.

    Pages of any size are read back. Raises ``RuntimeError`` if the archives have gaps, since pages would be lost.
    """
    with scratch(spark) as persist:
        archive_dir = out_dir or new_scratch_path(spark, "archives")
        path, max_record_bytes = writing.write_archives_with_stats(
            tables.PAGES.scan(spark, data_dir), archive_dir
        )
        read_results = reading.read_archives(
            spark, path, max_record_bytes=max_record_bytes
        ).selectExpr(
            f"bigint(fields['{writing.PAGE_ID_FIELD.lower()}']) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "payload_digest",
            "record_type",
            "record_id",
            "refers_to",
            "concat(gap_reason, ' at byte ', start, ' of ', file) AS gap",
        )
        records, gaps = materialize_with_metrics(
            read_results, persist, count=count("gap"), example=F.min("gap")
        )
        if gaps["count"]:
            raise RuntimeError(
                f"The archives just written have {gaps['count']} gap(s), such as: {gaps['example']}"
            )
    return reading.resolve_revisits(records, ["page_id", "payload_bytes"]).selectExpr(
        "page_id",
        "original.payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def get_url_verdicts(pages: DataFrame, block_list: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked using the crawl's host rules, falling back to the block list."""
    classified = urls.classify_urls(pages, block_list, CRAWL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "is_listed")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return JaccardJoin().components(tables.DOCUMENTS.scan(spark, data_dir))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document duplicate an earlier 20-gram, with a hash of the remaining words."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    cleaned = SubstringDedup().remove(tables.DOCUMENTS.scan(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by lexical match for each benchmark item, to detect paraphrased leaks."""
    return LexicalSearch().rank(
        tables.DOCUMENTS.scan(spark, data_dir), tables.BENCHMARK.scan(spark, data_dir)
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with counts for the phrase, its two parts and all words."""
    return top_collocations(tables.DOCUMENTS.scan(spark, data_dir)).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its group, linking fingerprints within a Hamming distance of 2."""
    groups = SimHashDedup().components(tables.DOCUMENTS.scan(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
