"""Sample covariance and Pearson correlation using pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get

from tallyglass.functions.columns import as_column, array_literal
from tallyglass.functions.missing import nan_to_null_sql
from tallyglass.operators.nulls import with_keys, with_overall

# A sum of squared deviations below this fraction of the sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_THRESHOLD = 1e-6


def correlation(
    df: DataFrame,
    first: str,
    second: str,
    by: Sequence[str] = (),
    overall: bool = False,
) -> DataFrame:
    """Compute ``n``, ``covariance`` and ``correlation`` per group. Correlation is null if either column is constant.

    With ``overall``, the same scan produces an extra row with null keys that covers all complete rows.
    """
    x = as_column(first).cast("double").alias("_x")
    y = as_column(second).cast("double").alias("_y")
    pairs = with_keys(df, [first, second]).select(*by, x, y)
    pairs = with_overall(pairs, by) if overall else with_keys(pairs, by)
    return pairs.groupBy(*by).agg(
        expr("count(_x) AS n"),
        expr("covar_samp(_x, _y) AS covariance"),
        expr(
            "if(min(_x) < max(_x) AND min(_y) < max(_y),"
            " try_divide(covar_samp(_x, _y), sqrt(var_samp(_x) * var_samp(_y))), NULL) AS correlation"
        ),
    )


def _compute_batch_moments(values: np.ndarray) -> np.ndarray:
    """Compute the count, mean, sum of squared deviations (M2) and co-moment of column ``a`` where ``b`` is present."""
    is_present = ~np.isnan(values)
    weights = is_present.astype(np.float64)
    shifts = np.nan_to_num(
        values[is_present.argmax(axis=0), np.arange(values.shape[1])]
    )
    shifted = np.where(is_present, values - shifts, 0.0)
    n = weights.T @ weights
    sums = shifted.T @ weights
    sum_squares = (shifted * shifted).T @ weights
    offsets = sums / np.maximum(n, 1)
    mean = shifts[:, None] + offsets
    m2 = sum_squares - sums * offsets
    comoment = shifted.T @ shifted - offsets * sums.T
    for a, b in np.argwhere(m2 < _CANCELLATION_THRESHOLD * sum_squares):
        x, y = values[is_present[:, a] & is_present[:, b]][:, [a, b]].T
        mean[a, b] = x[0] + (x - x[0]).mean()
        deviations = x - mean[a, b]
        m2[a, b] = deviations @ deviations
        comoment[a, b] = comoment[b, a] = deviations @ (y - y[0] - (y - y[0]).mean())
    return np.stack([n, np.where(n > 0, mean, 0.0), m2, comoment])


def _merge_moments(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Merge the moments of two batches using the update formulas of Chan, Golub and LeVeque."""
    n = lhs[0] + rhs[0]
    weight = rhs[0] / np.maximum(n, 1)
    delta = rhs[1] - lhs[1]
    scaled_delta = lhs[0] * weight * delta
    return np.stack(
        [
            n,
            lhs[1] + delta * weight,
            lhs[2] + rhs[2] + scaled_delta * delta,
            lhs[3] + rhs[3] + scaled_delta * delta.T,
        ]
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    merged = None
    for batch in filter(len, batches):
        moments = _compute_batch_moments(
            np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            ).T
        )
        merged = moments if merged is None else _merge_moments(merged, moments)
    if merged is not None:
        n, mean, m2, comoment = merged
        a, b = np.nonzero(np.triu(n))
        yield pa.record_batch(
            [
                a,
                b,
                n[a, b].astype(np.int64),
                mean[a, b],
                mean[b, a],
                m2[a, b],
                m2[b, a],
                comoment[a, b],
            ],
            names=["a", "b", "n", "mean_a", "mean_b", "spread_a", "spread_b", "joint"],
        )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute covariance and correlation in one scan, with one row per ordered column pair, including the diagonal.

    Fifty columns would require thousands of SQL aggregates. Instead, each task computes all pairwise moments
    with four matrix products, and Spark merges one partial aggregate per pair and task.
    """
    partials = df.selectExpr(
        *[
            f"double({nan_to_null_sql(df, name)}) AS c{i}"
            for i, name in enumerate(columns)
        ]
    )
    partials = partials.mapInArrow(
        _compute_partition_moments,
        "a bigint, b bigint, n bigint, mean_a double, mean_b double, spread_a double, spread_b double, joint double",
    )
    window = Window.partitionBy("a", "b")
    # Subtract the minimum partition mean first so that a constant column has exactly zero variance.
    partials = partials.withColumns(
        {name: col(name) - F.min(name).over(window) for name in ("mean_a", "mean_b")}
    )
    mean_deltas = {
        f"gap_{side}": col(f"mean_{side}")
        - F.sum(expr(f"n * mean_{side}")).over(window) / F.sum("n").over(window)
        for side in "ab"
    }
    merged = (
        partials.withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            expr("sum(n) AS n"),
            expr(
                "sum(spread_a + n * gap_a * gap_a) * sum(spread_b + n * gap_b * gap_b) AS spreads"
            ),
            expr("sum(joint + n * gap_a * gap_b) AS joint"),
        )
    )
    n_cols = len(columns)
    names = array_literal(columns, "string")
    grid = df.sparkSession.range(n_cols * n_cols, numPartitions=1)
    grid = grid.selectExpr(
        f"int(id div {n_cols}) AS i",
        f"int(id % {n_cols}) AS j",
        "least(i, j) a",
        "greatest(i, j) b",
    )
    return grid.join(merged, ["a", "b"], "left").select(
        get(names, "i").alias("column_a"),
        get(names, "j").alias("column_b"),
        expr("ifnull(n, 0) AS n"),
        expr("try_divide(if(spreads = 0, 0, joint), n - 1) AS covariance"),
        expr("try_divide(joint, sqrt(spreads)) AS correlation"),
    )
