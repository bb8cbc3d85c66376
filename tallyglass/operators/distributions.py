"""Exact descriptive statistics: quantiles, moments, box plots and outliers.

Spark's exact ``percentile`` holds all of a group's distinct values in one task. This module first aggregates
rows into value counts, which are usually far smaller than the input, and ranks them using range
partitioning. Every statistic is then a plain aggregate over the ranked counts.
"""

from bisect import bisect_left
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    try_divide,
    when,
)

from tallyglass.functions.columns import all_of, as_column, array_literal, quoted
from tallyglass.functions.missing import nan_to_null, nan_to_null_sql
from tallyglass.operators.joins import join_lookup
from tallyglass.operators.nulls import nan_as_null, with_keys
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.workspace import checkpoint

IQR_MULTIPLIER = 1.5
# Differences this small are treated as floating-point noise.
TOLERANCE = 1e-9
_PROBABILITY_BUCKETS = 1_000


def _quantile_sql(p: str) -> str:
    """Build SQL that linearly interpolates between the two values around the 0-based rank ``p * (n - 1)``."""
    lower = f"min(if(_upto > floor({p} * (_size - 1)), _value, NULL))"
    upper = f"min(if(_upto > ceil({p} * (_size - 1)), _value, NULL))"
    return f"({lower} + ({upper} - {lower}) * ({p} * (max(_size) - 1) % 1))"


def _candidate_probabilities(probabilities: Sequence[float]) -> Column:
    """Return a superset of the numbered probabilities whose quantiles depend on a row's value.

    An array of each bucket's start offset in the sorted probabilities makes the lookup constant-time.
    """
    points = [{"point_no": i, "p": p} for i, p in enumerate(probabilities, start=1)]
    offsets = array_literal(
        [
            bisect_left(probabilities, i / _PROBABILITY_BUCKETS)
            for i in range(_PROBABILITY_BUCKETS + 2)
        ],
        "int",
    )

    def get_bucket(rank: str) -> Column:
        return expr(
            f"int(least(greatest({rank}, 0) / greatest(_size - 1, 1), 1) * {_PROBABILITY_BUCKETS})"
        )

    start = get(offsets, get_bucket("_upto - _n - 2"))
    end = get(offsets, get_bucket("_upto + 1") + 1)
    return F.slice(
        array_literal(points, "struct<point_no: int, p: double>"),
        start + 1,
        end - start,
    )


def _central_moment_sql(order: int) -> str:
    return f"(sum(_n * pow(_value - try_divide(_sum, _size), {order})) / sum(_n))"


_COUNT_SQL = "double(sum(_n))"
_HAS_VARIANCE_SQL = "min(_value) < max(_value)"
_STATISTICS = {
    "n": "ifnull(sum(_n), 0)",
    "total": "ifnull(max(_sum), 0)",
    "mean": f"if({_HAS_VARIANCE_SQL}, max(_sum) / {_COUNT_SQL}, min(_value))",
    "std": f"CASE WHEN {_HAS_VARIANCE_SQL} THEN sqrt({_central_moment_sql(2)} * {_COUNT_SQL} / ({_COUNT_SQL} - 1)) WHEN {_COUNT_SQL} > 1 THEN 0 END",
    "lowest": "min(_value)",
    "q1": _quantile_sql("0.25D"),
    "median": _quantile_sql("0.5D"),
    "q3": _quantile_sql("0.75D"),
    "highest": "max(_value)",
    "smallest_mode": "min(struct(-_n, _value))._value",
    "skewness": f"""if({_HAS_VARIANCE_SQL} AND {_COUNT_SQL} > 2,
        try_divide({_central_moment_sql(3)}, pow({_central_moment_sql(2)}, 1.5)) * sqrt({_COUNT_SQL} * ({_COUNT_SQL} - 1)) / ({_COUNT_SQL} - 2), NULL)""",
    "kurtosis": f"""if({_HAS_VARIANCE_SQL} AND {_COUNT_SQL} > 3,
        (({_COUNT_SQL} + 1) * (try_divide({_central_moment_sql(4)}, pow({_central_moment_sql(2)}, 2)) - 3) + 6) * ({_COUNT_SQL} - 1)
            / (({_COUNT_SQL} - 2) * ({_COUNT_SQL} - 3)), NULL)""",
}


class Distribution:
    """The distribution of a numeric column within each group of ``by``, computed in one scan of ``df``.

    Null keys form their own group. Groups whose values are all missing are kept, with ``n`` 0.
    For pre-aggregated input, pass the name of the count column as ``frequency``.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        by: Sequence[str] = (),
        frequency: str | None = None,
    ):
        self.by = list(by)
        values_df = nan_as_null(df, by).withColumn(
            "_value", nan_to_null(df, column).cast("double")
        )
        count_sql = (
            f"sum(if(_value IS NULL, 0, {quoted(frequency)}))"
            if frequency
            else "count(_value)"
        )
        counts = values_df.groupBy(*self.by, "_value").agg(expr(f"{count_sql} AS _n"))
        ordered = OrderedGroups(counts, ["_value"], self.by, store=checkpoint)
        self._counts = ordered.table
        self._ranked = ordered.with_windows(
            running={"_upto": col("_n")},
            totals={"_size": col("_n"), "_sum": expr("_n * _value")},
        )

    def summary(self, *statistics: str) -> DataFrame:
        """Return one row per group with the requested statistics.

        Supports ``n``, ``total``, ``mean``, ``std`` (sample), ``lowest``, ``q1``, ``median``,
        ``q3``, ``highest``, ``smallest_mode``, and the bias-corrected ``skewness`` and excess ``kurtosis``.
        """
        return self._ranked.groupBy(*self.by).agg(
            *[expr(f"{_STATISTICS[name]} AS {name}") for name in statistics]
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return ``point_no`` (ascending), ``n``, ``p`` and ``quantile`` for each non-empty group and probability."""
        return (
            self._ranked.filter("_n > 0")
            .select("*", inline(_candidate_probabilities(sorted(probabilities))))
            .groupBy(*self.by, "point_no", "p")
            .agg(F.max("_size").alias("n"), expr(f"{_quantile_sql('p')} AS quantile"))
            .select(*self.by, "point_no", "n", "p", "quantile")
        )

    def box_summary(self) -> DataFrame:
        """Return each group's quartiles, fences, whiskers and outlier count.

        Fences are rounded to nine decimals so that floating-point error doesn't make a value on a fence an outlier.
        """
        box_stats = self.summary("n", "q1", "median", "q3").selectExpr(
            "*",
            "q3 - q1 AS iqr",
            f"round(q1 - {IQR_MULTIPLIER}D * (q3 - q1), 9) AS low_fence",
            f"round(q3 + {IQR_MULTIPLIER}D * (q3 - q1), 9) AS high_fence",
        )
        within_fences = "_value BETWEEN low_fence AND high_fence"
        return (
            join_lookup(self._counts.filter("_n > 0"), box_stats, self.by, "inner")
            .groupBy(*box_stats.columns)
            .agg(
                expr(f"min(if({within_fences}, _value, NULL)) AS low_whisker"),
                expr(f"max(if({within_fences}, _value, NULL)) AS high_whisker"),
                expr(f"sum(if({within_fences}, 0, _n)) AS n_outliers"),
            )
        )


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``column_name`` with the requested statistics (see ``Distribution.summary``)."""
    values_sql = ", ".join(f"double({nan_to_null_sql(df, name)})" for name in columns)
    unpivoted = with_keys(df, by).selectExpr(
        *map(quoted, by), f"posexplode(array({values_sql})) AS (_column_no, _cell)"
    )
    if not by:
        # Add one null per column so that empty input still yields summary rows. Nulls don't affect the statistics.
        null_rows = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
            "int(id)", "double(NULL)"
        )
        unpivoted = unpivoted.union(null_rows)
    summary = Distribution(unpivoted, "_cell", [*by, "_column_no"]).summary(*statistics)
    return summary.select(
        *by,
        get(array_literal(columns, "string"), "_column_no").alias("column_name"),
        *statistics,
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, minimum, maximum and exact quartiles."""
    return summarise_columns(
        df, columns, ["n", "mean", "std", "lowest", "q1", "median", "q3", "highest"], by
    )


def distribution_shape(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's central tendency, skewness and kurtosis, and classify its shape.

    ``lean`` is the direction of the mean relative to the median. ``is_skewed`` flags absolute skewness above 1.
    ``peak`` is peaked for excess kurtosis above 1, flat below -1, and normal in between.
    """
    stats = summarise_columns(
        df,
        columns,
        ["n", "mean", "median", "smallest_mode", "skewness", "kurtosis"],
        by,
    )
    diff = col("mean") - col("median")
    kurtosis = col("kurtosis")
    return stats.withColumns(
        {
            "lean": when(diff > TOLERANCE, "right")
            .when(diff < -TOLERANCE, "left")
            .when(diff.isNotNull(), "symmetric"),
            "is_skewed": F.abs("skewness") > 1,
            "peak": when(kurtosis > 1, "peaked")
            .when(kurtosis < -1, "flat")
            .when(kurtosis.isNotNull(), "normal"),
        }
    )


def nested_summary(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Summarise a column by each non-empty prefix of ``keys``, as in a rollup. ``depth`` is the prefix length.

    Unused keys are null. A row with a missing key is excluded only at the depths that use that key.
    """
    exploded = df.withColumn("depth", explode(sequence(lit(1), lit(len(keys)))))
    is_used = {key: col("depth") > i for i, key in enumerate(keys)}
    valid_df = exploded.filter(
        all_of(
            ~used | nan_to_null(df, key).isNotNull() for key, used in is_used.items()
        )
    )
    masked_df = valid_df.withColumns(
        {key: when(used, as_column(key)) for key, used in is_used.items()}
    )
    statistics = [
        "n",
        "total",
        "mean",
        "lowest",
        "highest",
        "std",
        "q1",
        "median",
        "q3",
    ]
    return Distribution(masked_df, column, ["depth", *keys]).summary(*statistics)


def box_summary(
    df: DataFrame, column: str, by: Sequence[str] = (), frequency: str | None = None
) -> DataFrame:
    """Return box plot statistics for each group that has values. ``frequency`` names a column of row weights."""
    return Distribution(with_keys(df, by), column, by, frequency).box_summary()


def flag_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    sigmas: Sequence[int] = (2, 3),
    norm: DataFrame | None = None,
) -> DataFrame:
    """Flag outliers among non-missing values, using group statistics from ``norm`` if given, otherwise ``df``.

    Adds the ``z`` score, ``beyond_fence`` for the IQR rule and a ``beyond_N_sigma`` flag per entry of
    ``sigmas``. ``df`` is scanned at most twice, and is not shuffled when there are few groups.
    """
    valid_df, reference_df = [
        with_keys(source, [*by, column])
        for source in (df, df if norm is None else norm)
    ]
    summary = Distribution(reference_df, column, by).summary("mean", "std", "q1", "q3")
    stats = summary.toDF(*by, "_mean", "_std", "_q1", "_q3")
    value = as_column(column)
    fence_offset = IQR_MULTIPLIER * (col("_q3") - col("_q1"))
    z = try_divide(value - col("_mean"), "_std")
    flags = {
        "z": z,
        "beyond_fence": ~value.between(
            col("_q1") - fence_offset, col("_q3") + fence_offset
        ),
    }
    for threshold in sigmas:
        flags[f"beyond_{threshold}_sigma"] = coalesce(
            F.abs(z) > threshold + TOLERANCE, lit(False)
        )
    return (
        join_lookup(valid_df, stats, by, "inner")
        .withColumns(flags)
        .select(*map(as_column, df.columns), *flags)
    )


def qq_points(
    df: DataFrame, column: str, by: Sequence[str] = (), points: int = 100
) -> DataFrame:
    """Return sample and standard normal quantiles at the midpoints of ``points`` equal probability intervals."""
    probabilities = [(i + 0.5) / points for i in range(points)]
    normal_quantiles = array_literal(map(NormalDist().inv_cdf, probabilities), "double")
    quantiles = Distribution(with_keys(df, by), column, by).quantiles(probabilities)
    return quantiles.withColumnRenamed("quantile", "sample_quantile").withColumn(
        "normal_quantile", element_at(normal_quantiles, col("point_no"))
    )
