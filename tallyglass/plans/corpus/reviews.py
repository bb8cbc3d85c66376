"""Train a sentiment model on labelled reviews and use it to classify reviews."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.models.metrics import accuracy
from tallyglass.operators.joins import with_summary
from tallyglass.operators.sampling import train_test_split
from tallyglass.plans.common import SEED
from tallyglass.plans.corpus.table import (
    CORPUS_FILES,
    read_labelled_reviews,
    stop_words,
    unlabelled,
)
from tallyglass.sources.tables import spread
from tallyglass.sources.versions import publish
from tallyglass.text import vocabulary
from tallyglass.text.bayes import SentimentModel
from tallyglass.workspace import checkpoint, new_scratch_path

TEST_SHARE = 0.25
INFORMATIVE_FEATURES = 30


def train_sentiment_model(reviews: DataFrame) -> SentimentModel:
    """Fit a sentiment model on labelled reviews."""
    return SentimentModel.fit(spread(reviews, "doc_id"))


def presence_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract word-presence features for each labelled review. Save the vocabulary to ``out_dir``."""
    reviews = spread(read_labelled_reviews(spark, data_dir), "doc_id")
    vocabulary_dir = (
        f"{out_dir or new_scratch_path(spark, 'review-features')}/vocabulary"
    )
    return vocabulary.presence_features(
        reviews, publish(vocabulary.build_vocabulary_index(reviews), vocabulary_dir)
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the labelled reviews, classify all of them, and report held-out accuracy."""
    reviews = train_test_split(
        read_labelled_reviews(spark, data_dir), ["doc_id"], TEST_SHARE, SEED
    )
    model = train_sentiment_model(reviews.filter("NOT is_test"))
    predictions = checkpoint(
        model.classify(spread(reviews, "doc_id")).drop("known_terms")
    )
    return with_summary(
        predictions, accuracy(predictions.filter("is_test"), "category")
    )


def sentiment_model_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on all labelled reviews, save the model for later scoring, and return its term table."""
    model = train_sentiment_model(read_labelled_reviews(spark, data_dir))
    model.save(f"{out_dir or new_scratch_path(spark, 'sentiment')}/sentiment_model")
    return model.terms.withColumns(
        dict(zip(["pos_chance", "neg_chance"], model.totals.chances()))
    )


def review_informative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most informative word features for distinguishing positive from negative reviews."""
    return train_sentiment_model(
        read_labelled_reviews(spark, data_dir)
    ).informative_features(INFORMATIVE_FEATURES)


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sentence of the unlabelled reviews with a model trained on the labelled reviews."""
    model = train_sentiment_model(read_labelled_reviews(spark, data_dir))
    predictions = model.classify_sentences(
        unlabelled(CORPUS_FILES.read(spark, data_dir)), stop_words(spark, data_dir)
    )
    return predictions.withColumnRenamed("known_terms", "known_words")
