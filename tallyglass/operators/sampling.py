"""Deterministic random ordering, and splits and samples of exact size.

``key`` names the columns that uniquely identify a row. Results depend only on the keys and the seed, never on
storage layout, partitioning or task retries.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit, shiftright, struct

from tallyglass.functions.columns import as_column
from tallyglass.functions.randomness import random_bits, random_integer, random_uniform
from tallyglass.operators.joins import LookupTable
from tallyglass.operators.nulls import with_keys
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.operators.positions import top_rows
from tallyglass.workspace import materialize_with_metrics

_RADIX_BITS = 12
_SORTED_AT_ONCE = 10_000
# Before sorting, each class is downsampled to its sample size plus this many standard deviations.
_THINNING_MARGIN = 8.0


def compute_holdout_size(rows: int, fraction: float) -> int:
    """Return ``ceil(fraction * rows)`` without floating-point error."""
    return math.ceil(Fraction(str(fraction)) * rows)


def order_randomly(df: DataFrame, key: Sequence[str], seed: int) -> OrderedGroups:
    """Return a seeded random ordering for assigning row positions."""
    return OrderedGroups(df, [random_bits(key, seed), *key])


def _find_holdout_cutoff(ranks_df: DataFrame, fraction: float) -> Row | None:
    """Find the largest rank in the lowest ``fraction`` of ranks, using radix selection to avoid a full sort.

    Each scan counts rows by the next twelve bits of the hash and narrows the search to one bucket.
    """
    offset = None
    for shift in range(64 - _RADIX_BITS, 0, -_RADIX_BITS):
        hash_prefix = shiftright("rank._bits", shift)
        bucket_counts = sorted(ranks_df.groupBy(hash_prefix).count().collect())
        bucket_starts = list(
            accumulate((count for _, count in bucket_counts), initial=0)
        )
        if offset is None:
            offset = compute_holdout_size(bucket_starts[-1], fraction) - 1
        if offset < 0:
            return None
        bucket_idx = bisect_right(bucket_starts, offset) - 1
        bucket_prefix, count = bucket_counts[bucket_idx]
        ranks_df = ranks_df.filter(hash_prefix == bucket_prefix)
        offset = offset - bucket_starts[bucket_idx]
        if count <= _SORTED_AT_ONCE:
            break
    return ranks_df.orderBy("rank").offset(offset).first()["rank"]


def train_test_split(
    df: DataFrame,
    key: Sequence[str],
    test_fraction: float,
    seed: int,
    name: str = "is_test",
) -> DataFrame:
    """Flag exactly ``ceil(test_fraction * n)`` rows as the test set: the first in ``order_randomly`` order.

    Rows are not shuffled. The flag compares each row's hash with the last test row's, which is a literal.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}."
        )
    rank = struct(random_bits(key, seed).alias("_bits"), *map(as_column, key))
    ranks_df = df.select(rank.alias("rank"))
    cutoff = _find_holdout_cutoff(ranks_df, test_fraction)
    if cutoff is None:
        return df.withColumn(name, lit(False))
    return df.withColumn(
        name, rank <= struct(*map(lit, cutoff)).cast(ranks_df.schema["rank"].dataType)
    )


def sample_with_replacement(
    df: DataFrame, key: Sequence[str], sizes: Mapping[str, int | None], seed: int
) -> DataFrame:
    """Draw independent, uniform named samples with replacement. A size of ``None`` uses the input row count.

    Adds ``sample_name``, ``draw_no`` and ``population``. Empty input produces an empty result.
    """
    ordered = OrderedGroups(df, key)
    population = ordered.row_count

    def generate_draws(name: str, size: int | None) -> DataFrame:
        return df.sparkSession.range(
            population if size is None or not population else size
        ).select(
            lit(name).alias("sample_name"),
            col("id").alias("draw_no"),
            lit(population).cast("long").alias("population"),
            random_integer(["id"], 0, max(population, 1), seed, name).alias("_drawn"),
        )

    draws_df = reduce(
        DataFrame.unionByName,
        [generate_draws(name, size) for name, size in sizes.items()],
    )
    return draws_df.join(ordered.with_position("_drawn"), "_drawn").drop("_drawn")


def sample_per_class(
    df: DataFrame, key: Sequence[str], by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Draw a stratified sample of exactly ``size`` rows per class, or all rows of a smaller class.

    Selects the rows with the lowest random values and adds ``draw_no`` and ``class_rows``. Rows unlikely
    to be selected are filtered out at the scan; if that leaves a class with too few rows, the threshold
    is doubled and sampling is retried.
    """
    valid_df = with_keys(df, by)
    random_value = random_uniform(key, seed)
    class_counts_df = valid_df.groupBy(*by).agg(expr("count(*) AS class_rows"))
    class_lookup = LookupTable(
        class_counts_df, needed=expr(f"ifnull(sum(least(class_rows, {size})), 0)")
    )
    threshold = size + _THINNING_MARGIN * (math.sqrt(size) + 2)
    while True:
        filtered_df = class_lookup.attach_to(valid_df, by, "inner").filter(
            random_value * col("class_rows") < threshold
        )
        ranked_df = top_rows(
            filtered_df, [random_value, *key], size, by, "draw_no"
        ).withColumn("draw_no", col("draw_no") - 1)
        sample_df, metrics = materialize_with_metrics(ranked_df, rows=expr("count(*)"))
        if metrics["rows"] == class_lookup.figures["needed"]:
            return sample_df
        threshold *= 2
