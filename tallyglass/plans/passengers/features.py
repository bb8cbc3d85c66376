"""Passenger table definition and feature engineering."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, try_add

from tallyglass.functions import strings
from tallyglass.functions.scoring import cut_edges
from tallyglass.models.preprocessing import OneHotEncoder
from tallyglass.operators.filling import column_means, fill_by_group, fill_constant
from tallyglass.operators.missing import Completeness
from tallyglass.sources.csv_files import read_csv
from tallyglass.sources.tables import Table
from tallyglass.workspace import materialize, new_scratch_path

PASSENGERS = Table(
    "passengers",
    "passenger_id bigint, survived int, pclass int, full_name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string",
)

# Short codes for sex, and the titles to extract from names.
SEX_CODES = {"male": "M", "female": "F"}
TITLES = ("Mr", "Mrs", "Miss", "Master")
# Age bin edges; upper bounds are inclusive.
AGE_EDGES = (-math.inf, 12, 18, 60, math.inf)
AGE_GROUPS = ("Kid", "Teen", "Adult", "Older")
UNKNOWN_CABIN = "Unknown"
ENCODED_COLUMNS = ("sex", "ticket", "cabin", "embarked")

log = logging.getLogger(__name__)


def fill_ages(passengers: DataFrame) -> DataFrame:
    """Impute missing ages with the class median, falling back to the rounded overall mean."""
    mean_age = column_means(passengers, ["age"])["age"]
    imputed_df = fill_by_group(passengers, ["pclass"], {"age": "median"})
    return fill_constant(
        imputed_df, {"age": None if mean_age is None else float(round(mean_age))}
    )


def with_family_size(passengers: DataFrame) -> DataFrame:
    """Add ``family_size`` (family members aboard, including the passenger) and an ``alone`` flag."""
    family_size = try_add(try_add("sibsp", "parch"), lit(1))
    return passengers.withColumns(
        {"family_size": family_size, "alone": (family_size == 1).cast("int")}
    )


def derive_features(
    passengers: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Derive name parts, title, sex code, imputed age, age group, family size and cabin type.

    Any ``passthrough_columns`` are also included in the output.
    """
    return (
        passengers.transform(fill_ages)
        .transform(with_family_size)
        .withColumns(
            strings.split_to_columns("full_name", ["first_name", "second_name"], ",")
        )
        .select(
            "passenger_id",
            "survived",
            "pclass",
            "first_name",
            "second_name",
            strings.extract_keyword("second_name", TITLES).alias("name_prefix"),
            strings.map_values("sex", SEX_CODES).alias("sex"),
            "age",
            cut_edges("age", AGE_EDGES, AGE_GROUPS).alias("age_group"),
            "family_size",
            "alone",
            strings.prefix_category("cabin", UNKNOWN_CABIN).alias("cabin_type"),
            "fare",
            "embarked",
            *passthrough_columns,
        )
    )


def _derive_features_with_metrics(passengers: DataFrame) -> DataFrame:
    """Derive features and log missing-value counts before and after imputation.

    The raw columns are passed through so that a single scan computes both sets of counts.
    """
    raw_aliases = {f"_raw_{name}": name for name in passengers.columns}
    combined_df = derive_features(
        passengers.withColumns(
            {alias: col(name) for alias, name in raw_aliases.items()}
        ),
        list(raw_aliases),
    )
    features = combined_df.drop(*raw_aliases)
    n_missing = Completeness.of(combined_df).n_missing
    log.info(
        "Missing before filling: %s",
        {name: n_missing[alias] for alias, name in raw_aliases.items()},
    )
    log.info(
        "Missing after filling: %s",
        {name: n_missing[name] for name in features.columns},
    )
    return features


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive passenger features, logging missing-value counts before and after imputation."""
    return _derive_features_with_metrics(PASSENGERS.read(spark, data_dir))


def passenger_features_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive passenger features from any tool's CSV file or directory with headers, parsing it only once."""
    return _derive_features_with_metrics(
        materialize(read_csv(spark, data_dir, PASSENGERS.schema, keep_empty_text=True))
    )


def sparse_one_hot_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode each passenger's sex, ticket, cabin and port as a sparse feature vector.

    The encoder is fitted on labelled rows and saved to ``out_dir``. Its cardinality is close to the passenger count.
    """
    passengers = PASSENGERS.read(spark, data_dir).withColumn(
        "is_training", isnotnull("survived")
    )
    encoder = OneHotEncoder.fit(passengers.filter("is_training"), ENCODED_COLUMNS)
    encoder.save(
        spark, f"{out_dir or new_scratch_path(spark, 'passenger-indicators')}/encoder"
    )
    n_features = lit(encoder.n_features).cast("long").alias("n_features")
    return encoder.transform(passengers).select(
        "passenger_id", "is_training", n_features, "positions"
    )
