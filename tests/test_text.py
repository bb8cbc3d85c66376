"""Test text operators with non-default terms and sizes, and the classifier against a reference implementation."""

import math
import re

import pytest

from tallyglass.plans.corpus.reviews import presence_features, review_sentiment
from tallyglass.sources.versions import read_published
from tallyglass.text import contexts
from tallyglass.text.bayes import SentimentModel
from tests.support import assert_rows, read_records, get_sample_data_dir, table


def test_sentiment_scores_match_reference_bernoulli_naive_bayes(
    spark, either_route, odd_tables
):
    predictions = {
        row.doc_id: row for row in review_sentiment(spark, odd_tables).collect()
    }
    reviews = [
        row
        for row in read_records(odd_tables, "corpus_files")
        if row["category"] in ("pos", "neg")
    ]
    terms_by_doc = {
        row["doc_id"]: set(
            map(str.lower, re.findall(r"\w+|[^\w\s]+", row["body"] or ""))
        )
        for row in reviews
    }
    test_rows = [row for row in predictions.values() if row.is_test]
    assert set(predictions) == set(terms_by_doc) and len(test_rows) == math.ceil(
        len(reviews) / 4
    )

    train_rows = [row for row in predictions.values() if not row.is_test]
    vocabulary = set().union(*[terms_by_doc[row.doc_id] for row in train_rows])

    def compute_log_score(doc_id: int, category: str) -> float:
        class_docs = [
            terms_by_doc[row.doc_id] for row in train_rows if row.category == category
        ]
        term_probs = {
            term: (sum(term in doc_terms for doc_terms in class_docs) + 0.5)
            / (len(class_docs) + 1)
            for term in vocabulary
        }
        log_likelihoods = [
            math.log(p if term in terms_by_doc[doc_id] else 1 - p)
            for term, p in term_probs.items()
        ]
        return math.log(len(class_docs) + 0.5) + sum(log_likelihoods)

    for doc_id, row in predictions.items():
        assert row.log_odds == pytest.approx(
            compute_log_score(doc_id, "pos") - compute_log_score(doc_id, "neg"),
            abs=1e-8,
        )
        assert row.predicted == ("neg" if row.log_odds < 0 else "pos")
        assert row.accuracy == sum(
            test_row.predicted == test_row.category for test_row in test_rows
        ) / len(test_rows)


def test_sentiment_accuracy_exceeds_chance_on_held_out_reviews(spark):
    assert review_sentiment(spark, get_sample_data_dir("sf0.1")).first().accuracy > 0.7


def test_model_save_and_load_preserves_predictions(spark, tmp_path):
    # These reviews are synthetic test data.
    rows = [(1, "pos", "Fine film"), (2, "neg", "dull film")]
    reviews_df = table(spark, "doc_id int, category string, body string", rows)
    model = SentimentModel.fit(reviews_df)
    model.save(str(tmp_path))
    predictions_df = SentimentModel.load(spark, str(tmp_path)).classify(reviews_df)
    assert_rows(
        predictions_df,
        [(1, "pos", 2, 2 * math.log(3), "pos"), (2, "neg", 2, -2 * math.log(3), "neg")],
    )


def test_presence_features_publishes_vocabulary_table(spark, odd_tables, tmp_path):
    vocabulary_size = (
        presence_features(spark, odd_tables, str(tmp_path)).first().vocabulary_size
    )
    terms = read_published(spark, f"{tmp_path}/vocabulary").collect()
    assert [
        row.term_no for row in sorted(terms, key=lambda row: (-row.n, row.term))
    ] == list(range(vocabulary_size))


def test_concordance_handles_overlapping_and_non_ascii_phrases(spark):
    documents_df = table(
        spark, "doc_id int, body string", [(1, "la La la, ΟΔΟΣ'Α ends here")]
    )
    concordance_df = contexts.concordance(
        documents_df, ["la la", "οδος"], line_width=15, shown=1
    ).drop("doc_id")
    expected = [
        ("la la", 0, 1, "", "la La", "la ,", True),
        ("la la", 1, 2, "la", "La la", ", ΟΔ", False),
        ("οδος", 4, 1, "la ,", "ΟΔΟΣ", "' Α ", True),
    ]
    assert_rows(concordance_df, expected)
