"""A Bernoulli naive Bayes classifier for positive and negative sentiment.

The model is a table with one row per term, so the vocabulary needs no size limit. Scoring joins only the
terms present in a text; absent terms are accounted for by a single constant per model.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    posexplode,
    split,
    when,
)

from tallyglass.functions import tokens
from tallyglass.models.stored import PersistableParameters
from tallyglass.operators.joins import LookupTable
from tallyglass.operators.positions import top_rows
from tallyglass.sources.versions import current, new_version
from tallyglass.workspace import materialize_with_metrics

POSITIVE, NEGATIVE = "pos", "neg"
# Additive smoothing pseudocount, which prevents probabilities of 0 or 1.
SMOOTHING = 0.5
# Log odds within this tolerance of 0 are treated as a tie and classified as positive.
TIE_TOLERANCE = 1e-9
TERM_SCHEMA = "term string, pos_docs bigint, neg_docs bigint"


@dataclass(frozen=True)
class ClassTotals(PersistableParameters):
    """The number of training documents in each class."""

    pos_docs: int
    neg_docs: int

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds of the positive class."""
        return math.log((self.pos_docs + SMOOTHING) / (self.neg_docs + SMOOTHING))

    def chances(self, is_present: bool = True) -> tuple[Column, Column]:
        """Return the positive and negative class likelihoods of a term's presence or absence."""

        def estimate_likelihood(doc_count: Column, class_size: int) -> Column:
            return (
                (doc_count if is_present else class_size - doc_count) + SMOOTHING
            ) / (class_size + 2 * SMOOTHING)

        return estimate_likelihood(col("pos_docs"), self.pos_docs), estimate_likelihood(
            col("neg_docs"), self.neg_docs
        )

    def evidence(self, is_present: bool) -> Column:
        """Return the log-likelihood ratio of a term's presence or absence."""
        pos_likelihood, neg_likelihood = self.chances(is_present)
        return log(pos_likelihood / neg_likelihood)


@dataclass(frozen=True)
class SentimentModel:
    """A sentiment model holding the per-class document frequency of each lowercased ``term``."""

    terms: DataFrame
    totals: ClassTotals

    @classmethod
    def fit(cls, documents: DataFrame, label_col: str = "category") -> "SentimentModel":
        """Fit the model in a single pass over the documents labelled ``pos`` or ``neg``."""
        label = col(label_col)
        # Add an empty sentinel term to every document so that the maximum counts equal the class sizes.
        exploded_terms = explode(array_append(tokens.distinct_terms("body"), "")).alias(
            "term"
        )
        counts = (
            documents.filter(label.isin(POSITIVE, NEGATIVE))
            .select((label == POSITIVE).alias("is_positive"), exploded_terms)
            .groupBy("term")
            .agg(
                expr("count_if(is_positive) AS pos_docs"),
                expr("count_if(NOT is_positive) AS neg_docs"),
            )
        )
        class_sizes = {
            name: expr(f"ifnull(max({name}), 0)") for name in ("pos_docs", "neg_docs")
        }
        counts, totals = materialize_with_metrics(counts, **class_sizes)
        return cls(counts.filter("term != ''"), ClassTotals(**totals))

    def save(self, folder: str) -> None:
        """Save the model as the current version in ``folder``."""
        spark = self.terms.sparkSession
        with new_version(spark, folder) as path:
            self.terms.write.parquet(f"{path}/terms")
            self.totals.write(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SentimentModel":
        """Load the current model version from ``folder``."""
        path = current(spark, folder)
        return cls(
            spark.read.schema(TERM_SCHEMA).parquet(f"{path}/terms"),
            ClassTotals.load(spark, path),
        )

    @cached_property
    def _lookup(self) -> LookupTable:
        term_weights = self.terms.select(
            "term",
            expr("pos_docs + neg_docs AS uses"),
            self.totals.evidence(True).alias("if_present"),
            self.totals.evidence(False).alias("if_absent"),
        )
        total_absent_weight = expr("ifnull(sum(if_absent), 0)")
        return LookupTable(
            term_weights,
            is_stored=True,
            frequency=col("uses"),
            all_absent=total_absent_weight,
        )

    def classify(self, documents: DataFrame) -> DataFrame:
        """Classify documents using both the presence and absence of vocabulary terms.

        ``body`` is replaced by ``known_terms``, ``log_odds`` and ``predicted``.
        """
        term_weight = expr("if_present - if_absent")
        tokenized_df = documents.withColumn("body", tokens.distinct_terms("body"))
        return self._judge(
            tokenized_df,
            "body",
            term_weight,
            self.totals.prior_log_odds + self._lookup.figures["all_absent"],
        )

    def classify_sentences(
        self, documents: DataFrame, stop_words: Collection[str]
    ) -> DataFrame:
        """Classify each sentence, splitting lowercased text on full stops and tokenizing on spaces.

        Only present words are scored, because sentences are too short for absence to be informative.
        """
        exploded_sentences = posexplode(split(lower("body"), r"\.")).alias(
            "sentence_no", "sentence"
        )
        sentences = documents.select("doc_id", exploded_sentences).filter(
            "sentence != ''"
        )
        words = F.filter(
            array_distinct(split("sentence", " ")),
            lambda word: ~word.isin(sorted(stop_words)),
        )
        tokenized_df = sentences.select("doc_id", "sentence_no", words.alias("words"))
        predictions = self._judge(
            tokenized_df, "words", col("if_present"), self.totals.prior_log_odds
        )
        return sentences.join(predictions, ["doc_id", "sentence_no"])

    def _judge(
        self, df: DataFrame, terms_col: str, term_weight: Column, intercept: float
    ) -> DataFrame:
        group_cols = [name for name in df.columns if name != terms_col]
        joined_df = self._lookup.attach_to(
            df.select(*group_cols, explode_outer(terms_col).alias("term")), ["term"]
        )
        log_odds = coalesce(F.sum(term_weight), lit(0.0)) + intercept
        scored_df = joined_df.groupBy(*group_cols).agg(
            count("uses").cast("int").alias("known_terms"),
            when(F.abs(log_odds) > TIE_TOLERANCE, log_odds)
            .otherwise(0.0)
            .alias("log_odds"),
        )
        return scored_df.withColumn(
            "predicted", when(col("log_odds") < 0, NEGATIVE).otherwise(POSITIVE)
        )

    def informative_features(self, top: int) -> DataFrame:
        """Return the term presence and absence features with the highest likelihood ratio between classes.

        Only features observed in both classes are included.
        """
        absent_sql = f"false, {self.totals.pos_docs} - pos_docs, {self.totals.neg_docs} - neg_docs"
        features = self.terms.selectExpr(
            "term",
            f"stack(2, true, pos_docs, neg_docs, {absent_sql}) AS (is_present, pos_docs, neg_docs)",
        ).filter("pos_docs > 0 AND neg_docs > 0")
        pos_likelihood, neg_likelihood = self.totals.chances()
        scored_df = features.withColumns(
            {
                "favours": when(neg_likelihood > pos_likelihood, NEGATIVE).otherwise(
                    POSITIVE
                ),
                "ratio": greatest(pos_likelihood, neg_likelihood)
                / least(pos_likelihood, neg_likelihood),
            }
        )
        return top_rows(
            scored_df, [-F.round("ratio", 9), "term", "is_present"], top
        ).select("place", *scored_df.columns)
