"""Grouped aggregations: summary statistics, outcome rates and deduplication by key.

All use partial aggregation, so each task shuffles one row per group regardless of the group's size.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    max_by,
    min_by,
    percentile_approx,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from tallyglass.functions.columns import all_of, as_column
from tallyglass.functions.missing import nan_to_null
from tallyglass.functions.randomness import random_bits
from tallyglass.operators.nulls import with_keys
from tallyglass.operators.ranges import sort_key
from tallyglass.operators.selection import explode_by_conditions

# Aggregate functions by name. With no non-null values, "sum" is 0, "all" is true and "any" is false.
AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "size": lambda _: count(lit(1)),
    "count": count,
    "sum": lambda values: coalesce(F.sum(values), lit(0)),
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "std": stddev_samp,
    "all": lambda values: coalesce(bool_and(values.cast("boolean")), lit(True)),
    "any": lambda values: coalesce(bool_or(values.cast("boolean")), lit(False)),
}

# These give a quantile rank error of at most 0.1%, and a standard error of about 0.8% on distinct counts.
QUANTILE_ACCURACY = 1_000
DISTINCT_SKETCH_BITS = 14


def group_aggregate(
    df: DataFrame, by: Sequence[str], aggregations: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute named aggregations per group, e.g. ``{"total": ("amount", "sum")}``. Rows missing a key are dropped."""
    agg_exprs = [
        AGGREGATES[func](nan_to_null(df, column)).alias(name)
        for name, (column, func) in aggregations.items()
    ]
    return with_keys(df, by).groupBy(*by).agg(*agg_exprs)


def approximate_profile(
    df: DataFrame, column: str, by: Sequence[str], distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the exact count, min and max plus approximate quartiles, in one pass with fixed memory per group.

    ``distinct_cols`` maps additional output names to the columns whose approximate distinct counts they hold.
    """
    value = nan_to_null(df, column)

    def estimate_distinct_count(name: str) -> Column:
        hashed = when(nan_to_null(df, name).isNotNull(), xxhash64(as_column(name)))
        return hll_sketch_estimate(hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS))

    profile_df = (
        with_keys(df, by)
        .groupBy(*by)
        .agg(
            count(value).alias("n"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            percentile_approx(
                value.cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY
            ).alias("_quartiles"),
            *[
                estimate_distinct_count(source).alias(name)
                for name, source in distinct_cols.items()
            ],
        )
    )
    quartiles = [
        col("_quartiles")[index].alias(name)
        for index, name in enumerate(["q1", "median", "q3"])
    ]
    return profile_df.select(*by, "n", "lowest", "highest", *quartiles, *distinct_cols)


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_last: bool = False,
    count_name: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first or last row in ``order_by`` order. Missing keys compare equal.

    If ``count_name`` is given, add a column of that name with the number of input rows per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    agg_func = max_by if keep_last else min_by
    deduped_df = df.groupBy(*[nan_to_null(df, key).alias(key) for key in keys]).agg(
        agg_func(
            struct(*map(as_column, value_cols)),
            sort_key([nan_to_null(df, key) for key in order_by]),
        ).alias("_kept"),
        expr("count(*) AS _count"),
    )
    columns = [
        col("_kept")[name].alias(name) if name in value_cols else as_column(name)
        for name in df.columns
    ]
    return deduped_df.select(
        *columns, *([col("_count").alias(count_name)] if count_name else [])
    )


def outcome_breakdowns(
    df: DataFrame, outcome: str, breakdowns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Aggregate a binary (0/1) outcome over several named grouping sets in one scan.

    Return one row per ``breakdown`` and combination of its column values, with ``n``, ``positives``, ``negatives``
    and ``rate``. Columns outside that grouping set are null. A row with a missing value is excluded only from
    the breakdowns that use that column. A row whose outcome is not 0 or 1 is excluded from all of them.
    """
    group_cols = list(
        dict.fromkeys(name for names in breakdowns.values() for name in names)
    )
    counts_df = (
        df.filter(as_column(outcome).isin(0, 1))
        .groupBy(*[nan_to_null(df, name).alias(name) for name in group_cols])
        .agg(
            expr("count(*) AS n"), count_if(as_column(outcome) == 1).alias("positives")
        )
    )
    keys_not_null = {
        label: all_of(as_column(name).isNotNull() for name in names)
        for label, names in breakdowns.items()
    }

    def null_if_unused(name: str) -> Column:
        breakdown_labels = [
            label for label, names in breakdowns.items() if name in names
        ]
        return when(col("breakdown").isin(breakdown_labels), as_column(name)).alias(
            name
        )

    return (
        explode_by_conditions(counts_df, keys_not_null, "breakdown")
        .groupBy("breakdown", *map(null_if_unused, group_cols))
        .agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
        .selectExpr("*", "n - positives AS negatives", "positives / n AS rate")
    )


def bootstrap_rates(
    df: DataFrame,
    outcome: str,
    by: Sequence[str],
    seed: int,
    num_resamples: int = 1_000,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the rate of a binary (0/1) outcome per group, with a percentile bootstrap confidence interval.

    The number of positives in a resample is exactly binomial, so resamples are drawn from the group's
    size and rate. The rows are scanned once instead of once per resample.
    """
    tail_probs = [(1 - confidence) / 2, (1 + confidence) / 2]

    @arrow_udf("array<double>")
    def compute_interval(sizes: pa.Array, rates: pa.Array, seeds: pa.Array) -> pa.Array:
        bounds = []
        for size, rate, group_seed in zip(
            sizes.to_pylist(), rates.to_pylist(), seeds.to_pylist()
        ):
            positives = np.random.default_rng(group_seed % 2**64).binomial(
                size, rate, num_resamples
            )
            bounds.append(np.quantile(positives, tail_probs) / size)
        return pa.array(bounds, pa.list_(pa.float64()))

    valid_df = with_keys(df, by).filter(as_column(outcome).isin(0, 1))
    rates_df = (
        valid_df.groupBy(*by)
        .agg(expr("count(*) AS n"), avg(as_column(outcome)).alias("rate"))
        .filter("n > 0")
    )
    intervals_df = rates_df.withColumn(
        "_bounds", compute_interval("n", "rate", random_bits(by, seed, "bootstrap"))
    )
    return intervals_df.selectExpr(
        "*", "_bounds[0] AS ci_low", "_bounds[1] AS ci_high"
    ).drop("_bounds")
