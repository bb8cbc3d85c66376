"""Clean clinic records and reshape their pulse readings to long format."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, get, when

from tallyglass.functions import strings
from tallyglass.functions.columns import (
    all_of,
    array_literal,
    evaluate_once,
    sql_string_literal,
)
from tallyglass.functions.missing import count_non_missing
from tallyglass.operators import missing
from tallyglass.operators.filling import fill_by_group, fill_constant, fill_series_gaps
from tallyglass.operators.grouping import dedupe
from tallyglass.operators.reshaping import melt
from tallyglass.operators.selection import explode_by_conditions
from tallyglass.sources.tables import Table
from tallyglass.workspace import materialize, materialize_with_metrics

# Reading column names encode the patient's sex, the start hour and the end hour.
READINGS = ["m0006", "m0612", "m1218", "f0006", "f0612", "f1218"]
# Sentinel value in the reading columns that do not apply to the patient's sex.
NOT_APPLICABLE = "-"
PULSE_PATTERN = r"\A[0-9]+\z"
# The clinic's conversion factor.
POUNDS_PER_KILOGRAM = 2.205

VISIT_SCHEMA = (
    "patient_id bigint, full_name string, age double, weight string, "
    + ", ".join(f"{name} string" for name in READINGS)
)
PULSE_RECORDS = Table("pulse_records", f"record_no bigint, {VISIT_SCHEMA}")
NAMES = ["first_name", "last_name"]
PERSON = [*NAMES, "age", "weight_kg"]

# Data quality metrics for the deduplicated records. NOT_APPLICABLE cells do not count as readings.
DETAIL_NULL_METRICS = {
    "missing_ages": "count_if(age IS NULL)",
    "missing_weights": "count_if(weight_kg IS NULL)",
}
READING_NULL_METRICS = {
    "cells": f"count(*) * {len(READINGS)}",
    "readings": "ifnull(sum(n_readings), 0)",
    "missing_pulses": "ifnull(sum(n_readings - n_pulses), 0)",
    "missing_share": "try_divide(sum(n_readings - n_pulses), sum(n_readings))",
}

log = logging.getLogger(__name__)


def _infer_sex() -> Column:
    def is_all_na(sex: str) -> Column:
        return all_of(
            col(name).eqNullSafe(NOT_APPLICABLE)
            for name in READINGS
            if name.startswith(sex)
        )

    return when(is_all_na("f") & ~is_all_na("m"), "m").when(
        is_all_na("m") & ~is_all_na("f"), "f"
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Split names, convert weights to kilograms, and keep the first record per person with an age or a weight.

    The deduplication key is name, age and weight, because one person may have several patient ids.
    """
    weight_kg = strings.normalize_units("weight", "kgs", {"lbs": POUNDS_PER_KILOGRAM})
    parsed_df = records.withColumn("weight_kg", evaluate_once(weight_kg)).withColumns(
        strings.split_to_columns("full_name", NAMES)
    )
    valid_df = missing.drop_null_rows(
        parsed_df.drop("full_name", "weight"), "all", ["age", "weight_kg"]
    )
    deduped_df = dedupe(valid_df, PERSON, order_by=["record_no"])
    return deduped_df.withColumns(
        {"first_name": strings.strip_non_ascii("first_name"), "sex": _infer_sex()}
    )


def _is_applicable(column: str) -> Column:
    return ~col(column).eqNullSafe(NOT_APPLICABLE)


def _with_reading_counts(records: DataFrame) -> DataFrame:
    """Add per-record counts of applicable readings (``n_readings``) and valid pulse values (``n_pulses``)."""
    reading_count_sql = " + ".join(
        f"int(NOT {name} <=> '{NOT_APPLICABLE}')" for name in READINGS
    )
    pulse_count_sql = " + ".join(
        f"int(({name} RLIKE {sql_string_literal(PULSE_PATTERN)}) IS TRUE)"
        for name in READINGS
    )
    return records.selectExpr(
        "*", f"{reading_count_sql} AS n_readings", f"{pulse_count_sql} AS n_pulses"
    )


def _materialize_records(records: DataFrame) -> tuple[DataFrame, float | None]:
    """Return the deduplicated records and their mean age. Log null metrics collected in the materialization pass."""
    metric_exprs = {
        name: expr(sql)
        for name, sql in (DETAIL_NULL_METRICS | READING_NULL_METRICS).items()
    }
    counts_df = _with_reading_counts(deduplicate_records(records))
    deduped_df, metrics = materialize_with_metrics(
        counts_df, materialize, mean_age=avg("age"), **metric_exprs
    )
    mean_age = metrics.pop("mean_age")
    log.info("Missing before filling: %s", metrics)
    return deduped_df, mean_age


def clean_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, then impute age with the overall mean and weight with the mean by sex."""
    deduped_df, mean_age = _materialize_records(records)
    return fill_by_group(
        fill_constant(deduped_df, {"age": mean_age}), ["sex"], {"weight_kg": "mean"}
    )


def _unpivot_readings(records: DataFrame) -> DataFrame:
    """Unpivot to one row per applicable reading, deriving ``sex`` and ``time_slot`` from the column name."""
    long_df = melt(
        records, ["record_no", "patient_id", *PERSON], READINGS, value_name="cell"
    ).filter(_is_applicable("cell"))
    sex = get(array_literal([name[0] for name in READINGS], "string"), "variable_no")
    time_slot = get(
        array_literal([f"{name[1:3]}-{name[3:]}" for name in READINGS], "string"),
        "variable_no",
    )
    pulse = when(col("cell").rlike(PULSE_PATTERN), col("cell").cast("double"))
    return long_df.withColumns(
        {"sex": sex, "time_slot": time_slot, "pulse": pulse}
    ).drop("variable", "cell")


def tidy_readings(records: DataFrame, with_person: bool = True) -> DataFrame:
    """Return one row per reading, imputing missing pulses. ``with_person`` adds the cleaned names, age and weight.

    A patient's readings form one series across visits. A record with a null patient id forms its own series.
    """
    readings = _unpivot_readings(
        clean_records(records) if with_person else _materialize_records(records)[0]
    )
    readings = readings.withColumn(
        "lone_record", when(col("patient_id").isNull(), col("record_no"))
    )
    filled_df = fill_series_gaps(
        readings,
        "pulse",
        series=["patient_id", "lone_record"],
        order_by=["record_no", "variable_no"],
        peers=["sex"],
    )
    tidy_df = filled_df.withColumnRenamed("cascade_fill", "pulse_filled")
    person_columns = PERSON if with_person else []
    return tidy_df.select(
        "record_no",
        "patient_id",
        *person_columns,
        "sex",
        "time_slot",
        "pulse",
        "pulse_filled",
    )


def pulse_patients_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person with first and last name, sex, and imputed age and weight in kilograms."""
    cleaned_df = clean_records(PULSE_RECORDS.read(spark, data_dir))
    return cleaned_df.select(
        "record_no", "patient_id", "first_name", "last_name", "sex", "age", "weight_kg"
    )


def pulse_readings_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pulse reading, with missing values imputed from the nearest readings."""
    return tidy_readings(PULSE_RECORDS.read(spark, data_dir), with_person=False)


def pulse_readings_with_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tidy readings with each patient's cleaned names, age and weight."""
    return tidy_readings(PULSE_RECORDS.read(spark, data_dir))


def pulse_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, applicable and missing reading counts, and the missing rate, after deduplication."""
    counts_df = _with_reading_counts(
        deduplicate_records(PULSE_RECORDS.read(spark, data_dir))
    )
    return counts_df.selectExpr(
        *[f"{sql} AS {name}" for name, sql in READING_NULL_METRICS.items()]
    )


def pulse_gaps_by_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of null or empty readings in the raw records, by sex and time slot."""
    long_df = melt(PULSE_RECORDS.read(spark, data_dir), [], READINGS, value_name="cell")
    applicable_df = long_df.filter(_is_applicable("cell"))
    counts_df = applicable_df.groupBy("variable").agg(
        expr("count(*) AS readings"), expr("count_if(cell != '') AS entered")
    )
    name_parts = strings.extract_groups(
        "variable", r"(\D)(\d\d)(\d\d)", ["sex", "from", "to"]
    )
    time_slot = strings.concat_strings([name_parts["from"], name_parts["to"]], "-")
    empty_share = expr("1 - entered / readings AS empty_share")
    return counts_df.select(
        name_parts["sex"].alias("sex"),
        time_slot.alias("time_slot"),
        "readings",
        empty_share,
    )


def null_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's missing rate across 100 ``record_no`` ranges."""
    null_rates_df = missing.null_map(PULSE_RECORDS.read(spark, data_dir), "record_no")
    return null_rates_df.withColumnRenamed("first_key", "first_record_no")


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records retained by each of four null-filtering rules on the patient columns."""
    columns = ["patient_id", "full_name", "age", "weight"]
    records = PULSE_RECORDS.read(spark, data_dir, "record_no", *columns)
    rules = {
        "any": missing.survives(records, "any", columns),
        "all": missing.survives(records, "all", columns),
        "subset": missing.survives(records, "any", ["age", "weight"]),
        "threshold": missing.survives(records, 3, columns),
    }
    return explode_by_conditions(
        records.withColumn("n_present", count_non_missing(records, columns)),
        rules,
        "rule",
    )
