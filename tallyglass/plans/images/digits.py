"""Handwritten digit classification with a small neural network."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, transform, when

from tallyglass.functions import arrays
from tallyglass.models.metrics import accuracy
from tallyglass.models.network import Network, TrainingConfig
from tallyglass.operators import sampling
from tallyglass.operators.joins import with_summary
from tallyglass.plans.common import SEED
from tallyglass.session import create_local_dataframe
from tallyglass.sources.tables import Table
from tallyglass.workspace import checkpoint, new_scratch_path

DIGIT_IMAGES = Table(
    "digit_images",
    "image_id bigint, pixels array<array<int>>, digit int, split_name string",
)
SIDE, WHITE, DIGITS = 28, 255, 10
PIXELS = SIDE * SIDE

# Units per layer: the input pixels, two hidden layers and the ten output classes.
LAYER_SIZES = (PIXELS, 10, 40, DIGITS)
TRAINING = TrainingConfig(passes=5, batch_size=32, learning_rate=0.01, seed=SEED)

log = logging.getLogger(__name__)


def is_whole() -> Column:
    """Return whether ``pixels`` has the expected 28x28 shape."""
    return arrays.has_shape("pixels", SIDE, SIDE)


def pixel_features() -> Column:
    """Flatten the pixels in row-major order and scale them to [0, 1]."""
    return transform(flatten("pixels"), lambda pixel: (pixel / WHITE).cast("float"))


def _read_valid_images(
    spark: SparkSession, data_dir: str, split_name: str
) -> DataFrame:
    images = DIGIT_IMAGES.read(spark, data_dir).filter(col("split_name") == split_name)
    return images.filter(col("digit").between(0, DIGITS - 1) & is_whole())


def train_digit_network(
    images: DataFrame, training: TrainingConfig = TRAINING, out_dir: str | None = None
) -> Network:
    """Train on valid, labelled images and log each epoch's loss. An interrupted run resumes from ``out_dir``."""
    inputs = flatten("pixels")
    checkpoint_dir = out_dir and f"{out_dir}/digit_training"
    network = Network.fit(
        images,
        ["image_id"],
        inputs,
        "digit",
        LAYER_SIZES,
        training,
        1 / WHITE,
        checkpoint_dir,
    )
    for epoch_metrics in network.history:
        log.info(
            "Pass %(epoch)d over %(n)d images: loss %(loss).4f, accuracy %(accuracy).4f",
            epoch_metrics,
        )
    return network


def image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network inputs: a flattened, scaled vector for each valid image, and one-hot encoded labels."""
    return (
        DIGIT_IMAGES.read(spark, data_dir)
        .withColumn("is_whole", is_whole())
        .select(
            "image_id",
            "split_name",
            "is_whole",
            when(col("is_whole"), pixel_features()).alias("features"),
            arrays.one_hot_label("digit", DIGITS).alias("label_indicator"),
        )
    )


def digit_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training: TrainingConfig = TRAINING,
) -> DataFrame:
    """Train on the training split and classify the test split. The model is saved with its training history."""
    network = train_digit_network(
        _read_valid_images(spark, data_dir, "train"), training, out_dir
    )
    network.save(spark, f"{out_dir or new_scratch_path(spark, 'digit-network')}/model")
    probabilities = network.outputs(flatten("pixels")).alias("probabilities")
    predictions = checkpoint(
        _read_valid_images(spark, data_dir, "test").select(
            "image_id", "digit", probabilities
        )
    )
    predictions = predictions.withColumn("predicted", arrays.argmax("probabilities"))
    return with_summary(predictions, accuracy(predictions, "digit"))


def digit_training_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training: TrainingConfig = TRAINING,
) -> DataFrame:
    """Return the learning curve: training loss and accuracy after each epoch (five by default)."""
    history = train_digit_network(
        _read_valid_images(spark, data_dir, "train"), training, out_dir
    ).history
    history_df = create_local_dataframe(
        spark, history, "epoch int, n bigint, loss double, accuracy double"
    )
    return history_df.withColumnRenamed("n", "n_images")


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training images with replacement: a nine-image preview and a full-size resample."""
    images = (
        DIGIT_IMAGES.read(spark, data_dir)
        .filter("split_name = 'train'")
        .select("image_id", "digit")
    )
    return sampling.sample_with_replacement(
        images, ["image_id"], {"preview": 9, "resample": None}, SEED
    )
