"""Predicting the first entrance score from maths marks, sex and region."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyglass import settings
from tallyglass.functions.vectors import to_dense
from tallyglass.models.linear import LinearModel
from tallyglass.models.metrics import regression_aggregates
from tallyglass.models.preprocessing import Preprocessor
from tallyglass.operators.binning import histogram
from tallyglass.operators.distributions import box_summary
from tallyglass.operators.missing import drop_null_rows
from tallyglass.operators.sampling import train_test_split
from tallyglass.plans.admissions.statistics import HISTOGRAM_BINS
from tallyglass.plans.admissions.table import ADMISSIONS
from tallyglass.plans.common import SEED
from tallyglass.session import run_concurrently
from tallyglass.sources.versions import publish
from tallyglass.workspace import materialize, new_scratch_path, materialize_with_metrics

NUMERIC = ["t1", "t2", "t3"]
CATEGORICAL = ["gt", "kv"]
TARGET = "dh1"
TEST_SHARE = 0.2

# Exploratory charts: the maths mark distribution, overall and by sex, and candidate counts by region.
# All are derived from a single frequency table grouped by sex, region and mark.
CHARTS = {
    "t1_histogram": lambda counts_df: histogram(
        counts_df, "t1", HISTOGRAM_BINS, frequency="count"
    ),
    "t1_boxes_by_gt": lambda counts_df: box_summary(
        counts_df, "t1", by=["gt"], frequency="count"
    ),
    "counts_by_kv": lambda counts_df: counts_df.groupBy("kv").agg(
        F.sum("count").alias("n")
    ),
}


def _write_charts(candidates: DataFrame, folder: str) -> None:
    counts_df, metrics = materialize_with_metrics(
        candidates.groupBy("gt", "kv", "t1").count(), rows=count("*")
    )
    if metrics["rows"] <= settings.group_row_limit(candidates.sparkSession):
        # Coalesce a small table to one partition to avoid further shuffles.
        counts_df = counts_df.coalesce(1)

    def publish_chart(name: str) -> None:
        publish(CHARTS[name](counts_df), f"{folder}/{name}")

    run_concurrently(
        candidates.sparkSession, *[partial(publish_chart, name) for name in CHARTS]
    )


def _evaluate_model(model: LinearModel, split: DataFrame) -> DataFrame:
    """Return all predictions with holdout metrics, computed in the same pass that materialises the predictions."""
    predictions_df = model.transform(split).select(
        "stt", TARGET, "is_test", "predicted"
    )
    holdout_aggs = regression_aggregates(
        *[when(col("is_test"), col(name)) for name in (TARGET, "predicted")]
    )
    materialized_df, metrics = materialize_with_metrics(
        predictions_df, materialize, **holdout_aggs
    )
    return materialized_df.withColumns(
        {name: lit(metrics[name]).cast("double") for name in holdout_aggs}
    )


def entrance_score_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the regression on 80% of the candidates, score both splits, and report the holdout error.

    The chart tables and the fitted model, including its preprocessing, are saved to ``out_dir``.
    """
    out_dir = out_dir or new_scratch_path(spark, "entrance-model")
    raw_df = ADMISSIONS.read(spark, data_dir, "stt", TARGET, *NUMERIC, *CATEGORICAL)
    candidates = drop_null_rows(raw_df, "any", [TARGET, "t1", *CATEGORICAL])

    def fit_and_predict() -> DataFrame:
        split_df = train_test_split(candidates, ["stt"], TEST_SHARE, SEED)
        model = LinearModel.fit(
            split_df.filter("NOT is_test"), TARGET, NUMERIC, CATEGORICAL
        )
        return run_concurrently(
            spark,
            partial(_evaluate_model, model, split_df),
            partial(model.save, spark, f"{out_dir}/model"),
        )[0]

    return run_concurrently(
        spark, fit_and_predict, partial(_write_charts, candidates, f"{out_dir}/charts")
    )[0]


def preprocess_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a feature vector for every candidate, fitting the preprocessor on those with an entrance score.

    The fitted imputation values, scaling parameters and category indices are saved to ``out_dir``.
    """
    raw_df = ADMISSIONS.read(spark, data_dir, "stt", TARGET, *NUMERIC, *CATEGORICAL)
    candidates = raw_df.withColumn("is_training", col(TARGET).isNotNull())
    preprocessor = Preprocessor.fit(
        candidates.filter("is_training"), NUMERIC, CATEGORICAL
    )
    preprocessor.save(
        spark, f"{out_dir or new_scratch_path(spark, 'entrance-features')}/preprocessor"
    )
    return preprocessor.transform(candidates).select(
        "stt", "is_training", to_dense("features").alias("features")
    )
