"""Binning, scaling and regression for used car prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyglass.functions.scoring import bin_label, rescale
from tallyglass.models.network import NetworkRegressor, TrainingConfig
from tallyglass.models.preprocessing import Scaler
from tallyglass.operators import binning
from tallyglass.operators.sampling import train_test_split
from tallyglass.plans.common import SEED
from tallyglass.sources.tables import Table
from tallyglass.workspace import new_scratch_path

FEATURES = ["age", "km", "weight", "hp", "met_color", "cc", "doors"]
CAR_PRICES = Table(
    "car_prices", ", ".join(f"{name} bigint" for name in ["car_id", *FEATURES, "price"])
)

TEST_SHARE = 0.3
# Number of units in each hidden layer of the price model.
HIDDEN_LAYERS = (5, 5)
TRAINING = TrainingConfig(passes=5, batch_size=20, learning_rate=0.02, seed=SEED)


def cut_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each price to one of three labelled equal-width bins, and rescale it to [0, 4]."""
    prices = CAR_PRICES.read(spark, data_dir, "car_id", "price")
    price_range = binning.get_column_range(prices, "price")
    return binning.cut_equal_width(prices, "price", 3, price_range).withColumns(
        {
            "bin_label": bin_label("bin", ["bad", "medium", "good"]),
            "shared_label": bin_label("bin", ["B", "A", "B"]),
            "rescaled": rescale("price", price_range, (0, 4)),
        }
    )


def standardize_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise and inverse-transform the features and price. Save the fitted scaler to ``out_dir``."""
    cars = CAR_PRICES.read(spark, data_dir)
    columns = [*FEATURES, "price"]
    scaler = Scaler.fit(cars, columns)
    scaler.save(spark, f"{out_dir or new_scratch_path(spark, 'car-scaling')}/scaler")
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            col(name).alias("raw_value"),
            lit(scaler.means[name]).cast("double").alias("mean"),
            lit(scaler.scales[name]).cast("double").alias("scale"),
            z.alias("z"),
            scaler.restore(name, z).alias("restored"),
        )
        for name, z in zip(columns, map(scaler.standardize, columns))
    ]
    return cars.select("car_id", inline(array(*feature_structs))).withColumn(
        "restored", F.round("restored", 6)
    )


def car_price_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training: TrainingConfig = TRAINING,
) -> DataFrame:
    """Train a small neural network on 70% of the complete listings, and predict prices for all of them.

    The model is saved to ``out_dir`` with its feature and price scaling. An interrupted run resumes
    from the last epoch checkpointed there.
    """
    cars = train_test_split(
        CAR_PRICES.read(spark, data_dir).dropna(), ["car_id"], TEST_SHARE, SEED
    )
    train_df = cars.filter("NOT is_test")
    checkpoint_dir = out_dir and f"{out_dir}/price_training"
    model = NetworkRegressor.fit(
        train_df, ["car_id"], FEATURES, "price", HIDDEN_LAYERS, training, checkpoint_dir
    )
    model.save(spark, f"{out_dir or new_scratch_path(spark, 'car-network')}/model")
    return model.transform(cars, "predicted_price")
