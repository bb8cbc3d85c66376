"""Passenger table maintenance: imputing values, dropping sparse columns, appending rows and exporting to CSV."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyglass.functions.missing import count_non_missing
from tallyglass.operators import combining
from tallyglass.operators.filling import fill_constant, fill_mean, fill_mode
from tallyglass.operators.missing import Completeness, drop_null_columns
from tallyglass.plans.clinic.pulse import PULSE_RECORDS
from tallyglass.plans.common import get_shared_dir_for_input
from tallyglass.plans.passengers.features import PASSENGERS, UNKNOWN_CABIN
from tallyglass.session import run_concurrently, create_local_dataframe
from tallyglass.sources.csv_files import ROW_LABEL, read_csv, write_csv
from tallyglass.sources.versions import publish
from tallyglass.workspace import new_scratch_path

COLUMN_RETENTION_SCHEMA = "rule string, column_name string, n_rows bigint, n_present bigint, is_kept boolean, kept_no int"


def fill_mean_and_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in eight columns using the mean, rounded mean, mode or a constant."""
    mean_columns = ["fare", "age"]
    mode_columns = ["pclass", "sex", "ticket", "embarked"]
    fill_values = {"cabin": UNKNOWN_CABIN, "parch": 0}
    columns = [*mean_columns, *mode_columns, *fill_values]
    passengers = PASSENGERS.read(spark, data_dir, "passenger_id", *columns)
    imputed_df = (
        passengers.withColumn("n_before", count_non_missing(passengers, columns))
        .transform(fill_mean, mean_columns, rounded=["age"])
        .transform(fill_mode, mode_columns)
        .transform(fill_constant, fill_values)
    )
    return imputed_df.withColumn(
        "n_filled", count_non_missing(imputed_df, columns) - imputed_df["n_before"]
    ).drop("n_before")


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop sparse columns under three missing-value rules, write each result, and report the retained columns.

    A column must have no missing values under ``any``, at least one value under ``all``, and be at least 80%
    populated under ``threshold``.
    """
    out_dir = out_dir or new_scratch_path(spark, "narrowed-passengers")
    passengers = PASSENGERS.read(spark, data_dir)
    counts = Completeness.of(passengers)
    rules = {"any": "any", "all": "all", "threshold": math.ceil(4 * counts.n_rows / 5)}
    tables = {
        name: drop_null_columns(passengers, rule, counts)
        for name, rule in rules.items()
    }
    run_concurrently(
        spark,
        *[
            partial(publish, df, f"{out_dir}/{name}")
            for name, df in tables.items()
            if df.columns
        ],
    )
    report_rows = []
    for name, pruned_df in tables.items():
        positions = {
            column: position for position, column in enumerate(pruned_df.columns)
        }
        for column, n_present in counts.n_present.items():
            row = {
                "rule": name,
                "column_name": column,
                "is_kept": column in positions,
                "kept_no": positions.get(column),
            }
            report_rows.append({**row, "n_rows": counts.n_rows, "n_present": n_present})
    return create_local_dataframe(spark, report_rows, COLUMN_RETENTION_SCHEMA)


def concat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the clinic records to the passengers, matching columns by name, and assign new row numbers."""
    passengers = PASSENGERS.read(
        spark, data_dir, "full_name", "age", "passenger_id", "sex", "fare"
    )
    pulse_records = PULSE_RECORDS.read(
        spark, data_dir, "full_name", "age", "record_no", "weight"
    )
    combined_df = combining.concat_rows(
        {
            "passengers": (passengers, ["passenger_id"]),
            "pulse_records": (pulse_records, ["record_no"]),
        }
    )
    return combined_df.select(
        "row_no", "source", "source_row_no", *passengers.columns, "record_no", "weight"
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the passengers as CSV with a header and row labels, overwriting any previous export, and read it back."""
    out_dir = out_dir or get_shared_dir_for_input(
        spark, PASSENGERS.path(data_dir), "passenger-export"
    )
    csv_path = write_csv(
        PASSENGERS.read(spark, data_dir),
        out_dir,
        "passengers_csv",
        label_by=["passenger_id"],
    )
    return read_csv(spark, csv_path, f"{ROW_LABEL} bigint, {PASSENGERS.schema}")
