"""Preparation, training and evaluation jobs for predicting admission from three school marks.

The three jobs share an artifact directory containing the ``prepared`` dataset and the trained ``model`` with its
holdout set. Without an ``out_dir``, the directory is named after the input and persists independently of it.
Its ``input_manifest`` is used to detect changes to the input rows, which cause both artifacts to be rebuilt.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_divide

from tallyglass.functions.scoring import threshold_decision, weighted_score
from tallyglass.models.logistic import LogisticModel
from tallyglass.models.metrics import accuracy
from tallyglass.operators.filling import fill_mean
from tallyglass.operators.joins import with_summary
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.operators.sampling import train_test_split
from tallyglass.plans.admissions.scorecard import PASS_MARK
from tallyglass.plans.admissions.table import ADMISSIONS, EXAM_SCORES
from tallyglass.plans.common import SEED, get_shared_dir_for_input
from tallyglass.session import create_local_dataframe
from tallyglass.sources import versions
from tallyglass.sources.manifests import content_digest

FEATURES = ["t1", "l1", "h1"]
LABEL = "kqxt"
TEST_SHARE = 0.2
HOLDOUT_SCHEMA = "stt bigint, t1 double, l1 double, h1 double, kqxt int"

log = logging.getLogger(__name__)


def prepare_examples(candidates: DataFrame) -> DataFrame:
    """Mean-impute the first maths mark and derive the admission label from the unweighted mean exam score."""
    admitted = threshold_decision(weighted_score(EXAM_SCORES, [1, 1, 1]), PASS_MARK)
    return fill_mean(candidates, ["t1"]).withColumn(LABEL, admitted)


def _store(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    return out_dir or get_shared_dir_for_input(
        spark, ADMISSIONS.path(data_dir), "admission-model"
    )


def _make_input_digest_fn(
    spark: SparkSession, data_dir: str, artifact_dir: str, refresh: bool = False
) -> Callable[[], str | None]:
    return partial(
        content_digest,
        spark,
        ADMISSIONS,
        data_dir,
        f"{artifact_dir}/input_manifest",
        refresh,
    )


def admissions_prepare_once(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Return the saved labelled dataset, building it only if it is missing, the input changed or ``refresh`` is set."""
    artifact_dir = _store(spark, data_dir, out_dir)
    return versions.materialize_if_absent(
        spark,
        f"{artifact_dir}/prepared",
        lambda: prepare_examples(ADMISSIONS.read(spark, data_dir)),
        _make_input_digest_fn(spark, data_dir, artifact_dir, refresh),
        refresh,
    )


def _train_and_predict(
    spark: SparkSession, data_dir: str, artifact_dir: str, refresh: bool = False
) -> DataFrame:
    examples_df = (
        admissions_prepare_once(spark, data_dir, artifact_dir, refresh)
        .select("stt", *FEATURES, LABEL)
        .dropna()
    )
    origin = versions.read_origin(
        spark, versions.current(spark, f"{artifact_dir}/prepared")
    )
    examples_df = train_test_split(examples_df, ["stt"], TEST_SHARE, SEED)
    model = LogisticModel.fit(examples_df.filter("NOT is_test"), FEATURES, LABEL)
    with versions.new_version(spark, f"{artifact_dir}/model") as path:
        examples_df.filter("is_test").drop("is_test").write.parquet(f"{path}/holdout")
        model.write(spark, path)
        versions.write_origin(spark, path, origin)
    log.info(
        "Trained on %d candidates; the model and its held-out rows are in %s",
        model.n,
        path,
    )
    return model.transform(examples_df).withColumn(
        "train_accuracy", try_divide(lit(model.n_right), lit(model.n))
    )


def admission_model_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Train the admission model on 80% of the candidates, save it, and score both splits.

    The holdout features and labels are saved in one table, in the same version as the model.
    """
    return _train_and_predict(
        spark, data_dir, _store(spark, data_dir, out_dir), refresh
    )


def admission_model_evaluate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the saved holdout set with the saved model, training first only if the model is missing or stale."""
    artifact_dir = _store(spark, data_dir, out_dir)
    if not versions.find_fresh_version(
        spark,
        f"{artifact_dir}/model",
        _make_input_digest_fn(spark, data_dir, artifact_dir),
    ):
        _train_and_predict(spark, data_dir, artifact_dir)
    path = versions.current(spark, f"{artifact_dir}/model")
    model = LogisticModel.load(spark, path)
    holdout_df = spark.read.schema(HOLDOUT_SCHEMA).parquet(f"{path}/holdout")
    scored_df = model.transform(holdout_df).drop(*FEATURES)
    ordered = OrderedGroups(scored_df, ["stt"])
    holdout_size = lit(ordered.row_count).cast("long").alias("holdout_rows")
    indexed_df = ordered.with_position("holdout_no").select(
        "holdout_no", holdout_size, *scored_df.columns
    )
    return with_summary(indexed_df, accuracy(scored_df, LABEL))


def admission_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the admission model to convergence on all candidates and return its coefficients."""
    model = LogisticModel.fit(
        prepare_examples(ADMISSIONS.read(spark, data_dir, *FEATURES, *EXAM_SCORES)),
        FEATURES,
        LABEL,
    )
    terms = ["intercept", *FEATURES]
    fit_summary = {
        "objective": model.objective,
        "n": model.n,
        "n_positive": model.n_positive,
    }
    coefficients = model.coefficients or [None] * len(terms)
    rows = [
        {"term": term, "coefficient": value, **fit_summary}
        for term, value in zip(terms, coefficients)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "term string, coefficient double, objective double, n bigint, n_positive bigint",
    )
