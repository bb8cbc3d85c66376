"""Tests for neural network gradients, training reproducibility and held-out accuracy."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyglass import cli
from tallyglass.models import network
from tallyglass.plans.cars import prices
from tallyglass.plans.cars.prices import CAR_PRICES, car_price_network
from tallyglass.plans.images.digits import digit_classifier, digit_training_history
from tallyglass.settings import configured
from tallyglass.sources.versions import read_published
from tests.support import assert_rows, read_records, get_sample_data_dir


@pytest.mark.parametrize("outputs", [1, 3])
def test_gradients_match_finite_differences(outputs):
    rng = np.random.default_rng(0)
    layer_sizes = [4, 5, 3, outputs]
    weights = network._initialize_weights(layer_sizes, 0).astype(np.float64)
    inputs = rng.normal(size=(9, 4))
    targets = rng.integers(0, 3, 9).astype(np.float64)

    def compute_loss(params: np.ndarray) -> float:
        return network._loss(
            network._forward(network._layers(layer_sizes, params), inputs)[-1], targets
        )[0]

    expected = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network._gradient(
        network._layers(layer_sizes, weights), inputs, targets
    ) == pytest.approx(expected, abs=1e-7)


def test_training_is_independent_of_partitioning_and_history_matches_final_model(spark):
    df = spark.range(4_000).selectExpr(
        "id", "array(sin(id), cos(3 * id)) AS x", "int(x[0] * x[1] > 0) AS label"
    )
    model = network.Network.fit(df, ["id"], "x", "label", [2, 16, 2])
    assert (
        network.Network.fit(df.repartition(7), ["id"], "x", "label", [2, 16, 2]).weights
        == model.weights
    )
    label_prob = model.outputs("x")[col("label")]
    metrics = (
        df.select(label_prob.alias("chance"))
        .selectExpr("avg(-ln(chance))", "avg(int(chance > 0.5))")
        .first()
    )
    assert [model.history[-1]["loss"], model.history[-1]["accuracy"]] == pytest.approx(
        list(metrics), abs=1e-3
    )
    assert metrics[1] > 0.9


def test_minibatch_can_span_multiple_arrow_batches(spark):
    df = spark.range(500).selectExpr("id", "array(sin(id)) AS x", "2 * x[0] AS y")
    baseline = network.Network.fit(df, ["id"], "x", "y", [1, 4, 1])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert network.Network.fit(
            df, ["id"], "x", "y", [1, 4, 1]
        ).weights == pytest.approx(baseline.weights, abs=1e-4)


def test_identical_inputs_produce_identical_outputs(spark):
    layer_sizes = [101, 7, 3]
    untrained_model = network.Network(
        layer_sizes, network._initialize_weights(layer_sizes, 0).tolist(), []
    )
    df = spark.range(90).selectExpr(
        "transform(sequence(0, 100), i -> sin(i + id % 2)) AS x"
    )
    assert (
        df.union(df.limit(1)).select(untrained_model.outputs("x")).distinct().count()
        == 2
    )


def test_digit_classifier_is_accurate_on_held_out_images(spark, tmp_path):
    rows = digit_classifier(
        spark, get_sample_data_dir("sf0.1"), str(tmp_path)
    ).collect()
    assert {row.accuracy for row in rows} == {
        np.mean([row.predicted == row.digit for row in rows])
    }
    assert rows[0].accuracy >= 0.85
    assert all(sum(row.probabilities) == pytest.approx(1) for row in rows)
    assert all(row.predicted == np.argmax(row.probabilities) for row in rows)
    history = network.Network.load(spark, f"{tmp_path}/model").history
    assert history[-1]["loss"] < 1 and history[-1]["accuracy"] >= 0.7


def test_loss_decreases_on_small_training_set(spark):
    history = sorted(
        digit_training_history(spark, get_sample_data_dir("sf0.01")).collect()
    )
    assert [row.epoch for row in history] == [1, 2, 3, 4, 5]
    assert history[-1].loss < min(history[0].loss, 2.1)
    assert all(row.loss >= (1 - row.accuracy) * math.log(2) for row in history)


def test_malformed_and_unlabelled_images_are_excluded(spark, odd_tables):
    def is_valid_test_image(image: dict) -> bool:
        row_lengths = [
            len(row) if row and None not in row else 0 for row in image["pixels"] or []
        ]
        return (
            row_lengths == [28] * 28
            and image["digit"] in range(10)
            and image["split_name"] == "test"
        )

    expected = [
        (image["image_id"],)
        for image in read_records(odd_tables, "digit_images")
        if is_valid_test_image(image)
    ]
    assert_rows(digit_classifier(spark, odd_tables).select("image_id"), expected)


def test_price_network_beats_mean_baseline_and_is_saved_with_scaling(spark, tmp_path):
    cars = car_price_network(
        spark, get_sample_data_dir("sf0.01"), str(tmp_path)
    ).toPandas()
    test_pdf = cars[cars.is_test]
    train_mean = cars.price[~cars.is_test].mean()
    assert len(test_pdf) == math.ceil(3 * len(cars) / 10)
    assert (test_pdf.price - test_pdf.predicted_price).abs().mean() < 0.6 * (
        test_pdf.price - train_mean
    ).abs().mean()
    loaded_model = network.NetworkRegressor.load(spark, f"{tmp_path}/model")
    rescored_df = loaded_model.transform(
        CAR_PRICES.read(spark, get_sample_data_dir("sf0.01")).dropna()
    )
    assert_rows(
        rescored_df.select("car_id", "predicted"),
        zip(cars.car_id, cars.predicted_price),
    )


@pytest.mark.parametrize(
    "job", [digit_classifier, digit_training_history, car_price_network]
)
def test_model_is_independent_of_shuffle_partition_count(spark, job):
    results = []
    for num_partitions in ("4", "200"):
        with configured(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            results.append(job(spark, get_sample_data_dir("sf0.01")).collect())
    assert_rows(*results)


def test_digit_classifier_converges_with_64_replicas_from_cli(spark, tmp_path):
    path_args = ["--data", get_sample_data_dir("sf0.1"), "--out", str(tmp_path)]
    assert cli.main(["digit_classifier", *path_args, "--replicas", "64"]) == 0
    assert (
        "replicas=64"
        in network._TrainingState.load(spark, f"{tmp_path}/digit_training").origin
    )
    assert (
        read_published(spark, f"{tmp_path}/digit_classifier").first().accuracy >= 0.93
    )
    history = network.Network.load(spark, f"{tmp_path}/model").history
    assert [record["epoch"] for record in history] == [1, 2, 3, 4, 5] and history[-1][
        "loss"
    ] < 0.5


def test_price_network_beats_mean_baseline_with_64_replicas_on_small_shards(spark):
    cars = car_price_network(
        spark,
        get_sample_data_dir("sf0.01"),
        training=replace(prices.TRAINING, replicas=64),
    ).toPandas()
    test_pdf = cars[cars.is_test]
    train_mean = cars.price[~cars.is_test].mean()
    assert (test_pdf.price - test_pdf.predicted_price).abs().mean() < 0.6 * (
        test_pdf.price - train_mean
    ).abs().mean()


def test_interrupted_training_resumes_to_same_model_and_restarts_if_data_changes(
    spark, tmp_path, monkeypatch
):
    df = spark.range(600).selectExpr("id", "array(sin(id)) AS x", "2 * x[0] AS y")
    sweep_indices = []
    config = network.TrainingConfig(passes=3, blocks=2, block_momentum=0.5)
    original_sweep = network._Trainer.sweep

    def fit(train_df, progress_dir=str(tmp_path)):
        return network.Network.fit(
            train_df, ["id"], "x", "y", [1, 4, 1], config, progress_dir=progress_dir
        )

    def interrupt_third_sweep(trainer, examples_df, state):
        sweep_indices.append(state.sweeps)
        if len(sweep_indices) == 3:
            raise InterruptedError
        return original_sweep(trainer, examples_df, state)

    baseline = fit(df, None)
    monkeypatch.setattr(network._Trainer, "sweep", interrupt_third_sweep)
    with pytest.raises(InterruptedError):
        fit(df)
    resumed = fit(df.repartition(3))
    assert resumed.weights == baseline.weights and resumed.history == [
        pytest.approx(record) for record in baseline.history
    ]
    fit(df.withColumn("y", -col("y")))
    assert sweep_indices == [0, 1, 2, 2, 3, 0, 1, 2, 3]


@pytest.mark.parametrize("blocks", [1, 2])
def test_byte_limit_bounds_partition_size_without_changing_model(
    spark, monkeypatch, blocks
):
    df = spark.range(1_210).selectExpr("id", "array(sin(id)) AS x", "2 * x[0] AS y")
    partition_sizes = []
    config = network.TrainingConfig(passes=1, blocks=blocks)
    original_start = network._Trainer.start

    def record_partition_sizes(trainer, examples_df, progress_dir):
        partition_sizes.extend(
            size
            for _, size in examples_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_start(trainer, examples_df, progress_dir)

    baseline = network.Network.fit(df, ["id"], "x", "y", [1, 4, 1], config)
    monkeypatch.setattr(network, "_LEG_BYTES", 15_400, raising=False)
    monkeypatch.setattr(network._Trainer, "start", record_partition_sizes)
    chunked_model = network.Network.fit(df, ["id"], "x", "y", [1, 4, 1], config)
    assert sum(partition_sizes) == 1_210 and max(partition_sizes) <= 100
    assert chunked_model.weights == pytest.approx(baseline.weights, abs=1e-5)


def test_chunked_training_history_counts_each_row_once(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "id div 2 AS id", "array(sin(id div 2)) AS x", "int(x[0] > 0) AS y"
    )
    partition_counts = []
    config = network.TrainingConfig(passes=2)
    original_start = network._Trainer.start

    def record_partition_count(trainer, examples_df, progress_dir):
        partition_counts.append(examples_df.rdd.getNumPartitions())
        return original_start(trainer, examples_df, progress_dir)

    baseline_history = network.Network.fit(
        df, ["id"], "x", "y", [1, 4, 2], config
    ).history
    monkeypatch.setattr(network, "_LEG_BYTES", 11_550, raising=False)
    monkeypatch.setattr(network._Trainer, "start", record_partition_count)
    history = network.Network.fit(df, ["id"], "x", "y", [1, 4, 2], config).history
    assert partition_counts[0] >= 900 / 75 and [record["n"] for record in history] == [
        900,
        900,
    ]
    assert history == [pytest.approx(record, abs=1e-6) for record in baseline_history]
