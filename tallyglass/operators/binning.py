"""Histograms, equal-width binning and kernel density estimates over a column's observed range."""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import IntegralType

from tallyglass.functions.columns import as_column, array_literal
from tallyglass.functions.missing import nan_to_null
from tallyglass.functions.scoring import bin_index
from tallyglass.operators.distributions import TOLERANCE, Distribution
from tallyglass.operators.frequencies import value_counts
from tallyglass.operators.joins import join_lookup
from tallyglass.operators.nulls import with_keys
from tallyglass.workspace import checkpoint

# Extend the first bin's lower edge by this fraction of the range so that it includes the minimum.
LOWEST_EDGE_MARGIN = 0.001
# A single extreme outlier can produce millions of automatic bins, so generate them in chunks of this size.
_BINS_PER_CHUNK = 65_536


def get_column_range(df: DataFrame, column: str) -> tuple[float, float]:
    """Return a column's minimum and maximum, or ``(0, 0)`` if it has no values."""
    low, high = df.agg(
        F.min(nan_to_null(df, column)), F.max(nan_to_null(df, column))
    ).first()
    return (0, 0) if low is None else (low, high)


def cut_equal_width(
    df: DataFrame, column: str, bins: int, bounds: tuple[float, float] | None = None
) -> DataFrame:
    """Assign values to equal-width, right-closed bins, adding ``bin``, ``bin_low`` and ``bin_high``."""
    low, high = bounds or get_column_range(df, column)
    exact_edges = [
        Fraction(low) + (Fraction(high) - Fraction(low)) * i / bins
        for i in range(bins + 1)
    ]
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    edges = [math.floor(edge) if is_integral else float(edge) for edge in exact_edges]
    labels = array_literal(
        [
            float(low) - LOWEST_EDGE_MARGIN * float(high - low),
            *map(float, exact_edges[1:]),
        ],
        "double",
    )
    binned = df.withColumn("bin", bin_index(column, edges, include_lowest=True))
    return binned.withColumns(
        {"bin_low": get(labels, "bin"), "bin_high": get(labels, col("bin") + 1)}
    )


def _compute_auto_bins(distribution: Distribution) -> tuple[float, float, int]:
    """Return the minimum, the maximum and the larger of the Sturges and Freedman-Diaconis bin counts."""
    count, low, high, q1, q3 = distribution.summary(
        "n", "lowest", "highest", "q1", "q3"
    ).first()
    if low == high:
        return low or 0, high or 0, 1
    sturges_bins = math.ceil(math.log2(count) + 1)
    fd_bins = (
        math.ceil((high - low) * count ** (1 / 3) / (2 * (q3 - q1))) if q3 > q1 else 0
    )
    return low, high, max(sturges_bins, fd_bins)


def _explode_bins(groups: DataFrame, bins: int) -> DataFrame:
    chunks = groups.selectExpr(
        "*", f"explode(sequence(0L, {bins - 1}, {_BINS_PER_CHUNK})) AS _first"
    )
    chunk_bins_sql = (
        f"sequence(int(_first), int(least(_first + {_BINS_PER_CHUNK}, {bins}) - 1))"
    )
    return chunks.withColumn("bin", explode(expr(chunk_bins_sql))).drop("_first")


def histogram(
    df: DataFrame,
    column: str,
    bins: int | Literal["auto"] = "auto",
    by: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Count values in equal-width bins over the observed range, shared by all groups. Empty bins have ``n`` 0.

    Bins are left-closed, and the last also includes its right edge. ``frequency`` names a column of row weights.
    """
    valid_df = with_keys(df, [*by, column])
    if bins == "auto":
        low, high, bins = _compute_auto_bins(
            Distribution(valid_df, column, frequency=frequency)
        )
    else:
        low, high = get_column_range(valid_df, column)
    low, high = (
        (float(low), float(high))
        if low < high
        else (float(low) - 0.5, float(high) + 0.5)
    )
    raw_bin = floor(
        (as_column(column).cast("double") - low) / (high - low) * bins + TOLERANCE
    )
    binned = valid_df.groupBy(
        *by, least(raw_bin, lit(bins - 1)).cast("int").alias("bin")
    )
    counts = checkpoint(
        binned.agg(F.sum(as_column(frequency) if frequency else lit(1)).alias("count"))
    )
    zero_counts = _explode_bins(
        counts.select(*by, lit(0).alias("count")).distinct(), bins
    )
    lower, upper = [
        (col("bin") + offset) * (high - low) / bins + low for offset in (0, 1)
    ]
    filled = (
        counts.unionByName(zero_counts)
        .groupBy(*by, "bin")
        .agg(F.sum("count").alias("n"))
    )
    return filled.select(
        *by, "bin", lower.alias("bin_low"), upper.alias("bin_high"), "n"
    )


def density_curve(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    points: int = 200,
    area: float = 1.0,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on a grid over each group's range.

    The kernel sum is exact and uses distinct values weighted by their counts. Groups with fewer than two
    distinct values are omitted. Pass a histogram's ``area`` to scale the curve for use as an overlay.
    """
    values_df = with_keys(df, [*by, column]).select(
        *by, as_column(column).cast("double").alias("_value")
    )
    group_stats = values_df.groupBy(*by).agg(
        expr("count(*) AS _size"),
        expr("min(_value) AS _low"),
        expr("max(_value) AS _high"),
        expr("stddev_samp(_value) * pow(count(*), -0.2D) AS bandwidth"),
    )
    x_sql = f"_low + point_no * (_high - _low) / {points - 1}"
    z_sql = f"({x_sql} - _value) / bandwidth"
    return (
        join_lookup(value_counts(values_df, "_value", by), group_stats, by, "inner")
        .filter("_low < _high")
        .withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .groupBy(*by, "point_no")
        .agg(
            expr(f"max({x_sql}) AS x"),
            expr(
                f"sum(n * exp(-pow({z_sql}, 2) / 2)) / max(_size * bandwidth * sqrt(2 * pi())) AS density"
            ),
            expr("max(bandwidth) AS bandwidth"),
        )
        .withColumn("density", col("density") * area)
        .withColumn(
            "density", when(col("density") < TOLERANCE, 0.0).otherwise(col("density"))
        )
    )
