"""Tests for the corpus pipeline against a pure-Python reference implementation."""

import random

import corpus_pipeline
from tallyglass.llm.lines import LineDedup
from tallyglass.llm.queries import stages
from tests.llm.corpora import create_corpus, generate_words, spaced_words
from tests.llm.test_decontamination import expected_report
from tests.llm.test_jaccard import expected_components
from tests.llm.test_lines import expected_texts
from tests.llm.test_quality import expected_base_metrics
from tests.support import assert_rows, read_records, get_sample_data_dir


def find_near_duplicate_ids(texts: dict) -> set[int]:
    return {
        doc_id for doc_id, _, root, _ in expected_components(texts) if doc_id != root
    }


def test_pipeline_output_matches_python_reference(spark):
    data_dir = get_sample_data_dir()
    items = [
        (row["item_id"], row["text"]) for row in read_records(data_dir, "benchmark")
    ]
    # There are too few labels to calibrate a cutoff, so only the base quality rule applies.
    valid_texts = {
        row["doc_id"]: row["text"]
        for row in read_records(data_dir, "documents")
        if not expected_base_metrics(row["text"])[-1]
    }
    texts = {
        doc_id: text
        for doc_id, text, num_removed in expected_texts(valid_texts, LineDedup())
        if not num_removed
        or (
            len(spaced_words(text)) >= 20
            and len(text) >= stages.MIN_RETENTION_RATIO * len(valid_texts[doc_id])
        )
    }
    excluded_ids = find_near_duplicate_ids(texts) | {
        row[0] for row in expected_report(texts, items) if row[-1]
    }
    expected = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in excluded_ids
    }
    assert (
        (duplicate_ids := find_near_duplicate_ids(valid_texts))
        and not duplicate_ids & set(expected)
        and len(expected) > 0.8 * len(valid_texts)
    )

    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    cleaned_df = stages.run_stages(spark, cleaning_stages, data_dir)
    assert_rows(cleaned_df.select("doc_id", "text"), expected.items())
    encoded_df = encode(spark, cleaned_df, data_dir).select("doc_id", "round_trip")
    assert_rows(encoded_df.distinct(), [(doc_id, True) for doc_id in expected])


def test_drops_documents_with_too_little_text_after_line_deduplication(spark):
    rng = random.Random(4)
    article, footer, short_text, appended_text, unique_text = (
        " ".join(generate_words(rng, num_words)) for num_words in (400, 12, 19, 25, 20)
    )
    texts = {
        1: f"{article}\n{footer}",
        2: f"{article}\n{appended_text}",
        3: f"{short_text}\n{footer}",
        4: f"{unique_text}\n{footer}",
    }
    cleaned_df = stages.drop_repeated_lines(
        spark, create_corpus(spark, texts).selectExpr("*", "7 AS length_before"), ""
    )
    assert_rows(
        cleaned_df.select("doc_id", "text", "length_before"),
        [(1, texts[1], 7), (4, unique_text, 7)],
    )
