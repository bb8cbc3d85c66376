"""Single-scan Poisson bootstrap confidence intervals for group means (Hanley and MacGibbon, 2006).

Sampling ``n`` of ``n`` rows with replacement would need them all in one partition. Giving each row a Poisson(1)
weight yields the same intervals and lets each task resample independently. Rows with equal values are aggregated
first, since the combined weight of ``k`` rows is Poisson-distributed with mean ``k``. Draws are seeded by group
and value, so they need no row key and don't depend on partitioning or row order.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr, lit, percentile, posexplode

from tallyglass.functions.columns import as_column
from tallyglass.functions.randomness import random_bits
from tallyglass.operators.batches import iter_sorted_groups
from tallyglass.operators.matrices import as_vectors
from tallyglass.operators.nulls import with_keys


def bootstrap_means(
    df: DataFrame,
    outcome: str,
    by: Sequence[str],
    seed: int,
    resamples: int = 1_000,
    level: float = 0.95,
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and percentile interval (``ci_low``, ``ci_high``) for a numeric outcome.

    Rows with a missing outcome or group key are excluded, as are empty resamples. If ``by`` is empty, all rows
    form one group. Large groups are resampled across tasks, each emitting only a count and a sum per resample.
    """
    if resamples < 1 or not 0 < level < 1:
        raise ValueError("Use at least one resample, and a level between 0 and 1.")
    keys = [f"key{i}" for i in range(len(by) + 1)]
    valid_df = with_keys(df, [*by, outcome]).select(
        *map(as_column, by), lit(0), as_column(outcome).cast("double")
    )
    counts = valid_df.toDF(*keys, "value").groupBy(*keys, "value").count()
    seeded = counts.withColumn("seed", random_bits([*keys, "value"], seed, "bootstrap"))

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in iter_sorted_groups(batches, *keys):
            # Index 0 holds the original sample.
            sizes = np.zeros((1, resamples + 1), np.int64)
            totals = np.zeros((1, resamples + 1))
            for batch in group:
                for value, count, row_seed in zip(
                    *(batch[name].to_pylist() for name in ("value", "count", "seed"))
                ):
                    weights = np.random.default_rng(row_seed % 2**64).poisson(
                        count, resamples + 1
                    )
                    weights[0] = count
                    sizes += weights
                    totals += weights * value
            key_batch = batch.select(keys)[:1]
            yield key_batch.append_column("size", as_vectors(sizes)).append_column(
                "total", as_vectors(totals)
            )

    schema = seeded.selectExpr(
        *keys, "array(count) AS size", "array(value) AS total"
    ).schema.toNullable()
    partials = (
        seeded.sortWithinPartitions(*keys)
        .mapInArrow(resample_partition, schema)
        .repartition(*keys)
    )
    means = (
        partials.select(
            *keys, posexplode(arrays_zip("size", "total")).alias("resample", "part")
        )
        .groupBy(*keys, "resample")
        .agg(
            F.sum("part.size").alias("n"),
            expr("try_divide(sum(part.total), sum(part.size)) AS mean"),
        )
    )
    intervals = means.groupBy(*keys).agg(
        expr("min_by(n, resample) AS n"),
        expr("min_by(mean, resample) AS mean"),
        percentile(
            expr("if(resample > 0, mean, NULL)"), [(1 - level) / 2, (1 + level) / 2]
        ).alias("bounds"),
    )
    result = intervals.selectExpr(*keys[:-1], "n", "mean", "bounds[0]", "bounds[1]")
    return result.toDF(*by, "n", "mean", "ci_low", "ci_high")
