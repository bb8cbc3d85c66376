"""Streaming review scoring with a pretrained sentiment model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyglass.operators.grouping import dedupe
from tallyglass.plans.corpus.table import unlabelled
from tallyglass.sources.keyed_table import KeyedTable
from tallyglass.streaming import runner
from tallyglass.text.bayes import SentimentModel


class ReviewScores:
    """A table of sentiment predictions for unlabelled reviews, updated by each micro-batch.

    Batches are compacted as they accumulate, so readers open only a few folders regardless of how long the job
    has run. Writes are idempotent, so replaying a batch after a failure is safe.
    """

    SCHEMA = "doc_id bigint, known_terms int, log_odds double, predicted string"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        deduplicate_scores = partial(
            dedupe, keys=["doc_id"], order_by=["known_terms", "log_odds"]
        )
        self.table = KeyedTable(
            spark, f"{folder}/table", self.SCHEMA, ["doc_id"], deduplicate_scores
        )

    def follow(
        self,
        documents: DataFrame,
        model_folder: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Load the model once and start scoring a stream of documents."""
        model = SentimentModel.load(self._spark, model_folder)

        def upsert_scores(batch_df: DataFrame, batch_id: int) -> None:
            self.table.upsert(model.classify(batch_df))

        return runner.start(
            unlabelled(documents), upsert_scores, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the current scores, excluding partially written batches."""
        return self.table.read()
