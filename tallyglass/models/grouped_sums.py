"""Compute the entries of a regression's normal equations in a single aggregation.

Numeric columns must be mean-imputed and standardised, but the means aren't known before the scan. The aggregation
therefore sums the zero-filled values along with their missing-value indicators. An imputed, standardised value is a
linear combination of those two and the constant 1, so its sums can be derived from theirs.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get

from tallyglass.functions.columns import array_literal
from tallyglass.functions.missing import nan_to_null_sql
from tallyglass.models.categories import category_sql, modes_by_column
from tallyglass.models.preprocessing import Scaler
from tallyglass.operators.joins import estimate_broadcast_bytes
from tallyglass.workspace import materialize_with_metrics

KEY = ["place", "category"]
OTHER_KEY = ["other_place", "other_category"]

# Sums of squares lose too much precision when they exceed the centred sums of squares by this factor.
_RECENTRE_THRESHOLD = 100


class NormalEquations(NamedTuple):
    """The fitted ``scaler``, the Gram matrix (``products``) of 1 and the scaled columns, and category ``entries``.

    An entry for a single category holds ``sum0``, ``sum1``, etc.: the sums of 1 and of each scaled column. An entry
    for a category pair also sets ``other_place`` and ``other_category``, and ``sum0`` is its co-occurrence count.
    Entries with the same key are additive.
    """

    scaler: Scaler
    products: np.ndarray
    entries: DataFrame
    size_bytes: int


def normal_equations(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> NormalEquations:
    """Build the normal equations in one scan, or two if a column's mean is large relative to its spread.

    Missing categories are imputed with the mode.
    """
    centres = np.zeros(len(numeric))
    aggregated, metrics = _aggregate(df, numeric, categorical, centres)
    moments = _Moments(metrics["dense"], len(numeric))
    if moments.is_off_centre:
        centres = moments.offsets
        aggregated, metrics = _aggregate(df, numeric, categorical, centres)
        moments = _Moments(metrics["dense"], len(numeric))

    transform = moments.mixture()
    modes = array_literal(metrics["modes"], "string")
    imputed = {
        category: coalesce(category, get(modes, index))
        for index, category in (KEY, OTHER_KEY)
    }
    valid = aggregated.withColumns(imputed).filter(
        "category IS NOT NULL AND isnull(other_place) = isnull(other_category)"
    )
    terms = [
        [f"sums[{i}] * {weight!r}D" for i, weight in enumerate(row) if weight]
        for row in transform.tolist()
    ]
    sums = [
        f"{' + '.join(row_terms) or '0D'} AS sum{i}"
        for i, row_terms in enumerate(terms)
    ]
    entries = valid.selectExpr(*KEY, *OTHER_KEY, "double(n) AS sum0", *sums[1:])
    return NormalEquations(
        moments.scaler(numeric, centres),
        transform @ moments.raw @ transform.T,
        entries,
        metrics["size"] or 0,
    )


def _aggregate(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    centres: np.ndarray,
) -> tuple[DataFrame, dict]:
    """Materialize grouped sums of the raw features: 1, each numeric column minus its centre, and missing indicators.

    There is one group per category and per category pair. In addition, rows where binary feature ``f`` is 1 are
    grouped under ``place = -1 - f``.
    """
    count = len(numeric)
    names = [f"f{i}" for i in range(1 + 2 * len(numeric))]
    numeric_exprs = [f"double({nan_to_null_sql(df, name)})" for name in numeric]
    centred = [
        f"ifnull({expr} - {centre!r}D, 0D)"
        for expr, centre in zip(numeric_exprs, centres.tolist())
    ]
    features = ["1D", *centred, *[f"double({expr} IS NULL)" for expr in numeric_exprs]]
    encoded = df.selectExpr(
        *[f"{feature} AS {name}" for feature, name in zip(features, names)],
        *[f"{expr} AS x{i}" for i, expr in enumerate(numeric_exprs)],
        *[f"{category_sql(df, name)} AS c{i}" for i, name in enumerate(categorical)],
    )

    category_keys = [f"{i}, c{i}" for i in range(len(categorical))]
    indicator_keys = [
        f"if(f{i} = 1, {-1 - i}, NULL), string(NULL)"
        for i in (0, *range(1 + count, len(names)))
    ]
    groups = [
        *[(key, "int(NULL), string(NULL)") for key in indicator_keys + category_keys],
        *combinations(category_keys, 2),
    ]
    stack_args = ", ".join(map(", ".join, groups))
    stacked = encoded.selectExpr(
        "*", f"stack({len(groups)}, {stack_args}) AS ({', '.join(KEY + OTHER_KEY)})"
    )
    # Zero or null out the values a group doesn't need, to reduce the shuffle size.
    masked = stacked.filter("place IS NOT NULL").selectExpr(
        *KEY,
        *OTHER_KEY,
        *[f"if(other_place IS NULL, {name}, 0D) AS {name}" for name in names],
        *[f"if(place = -1, f{1 + i}, 0D) AS u{i}" for i in range(count)],
        *[f"if(place = -1, x{i}, NULL) AS x{i}" for i in range(count)],
    )

    def aggregate_if(
        condition: str, func: str, exprs: Sequence[str], alias: str
    ) -> str:
        return f"if({condition}, array({', '.join(f'{func}({expr})' for expr in exprs)}), NULL) AS {alias}"

    aggregates = [
        "count(*) AS n",
        "if(other_place IS NULL AND category IS NOT NULL, count(*), 0) AS rows",
        aggregate_if("other_place IS NULL", "sum", names, "sums"),
        aggregate_if(
            "place = -1",
            "sum",
            [f"u{i} * u{j}" for i, j in zip(*np.triu_indices(count))],
            "products",
        ),
        *[
            aggregate_if("place = -1", func, [f"x{i}" for i in range(count)], func)
            for func in ("min", "max")
        ],
    ]
    grouped = masked.groupBy(*KEY, *OTHER_KEY).agg(*map(F.expr, aggregates))
    return materialize_with_metrics(
        grouped,
        dense=F.expr(
            "collect_list(if(place < 0, struct(place, sums, products, min, max), NULL))"
        ),
        modes=modes_by_column(len(categorical)),
        size=F.sum(
            estimate_broadcast_bytes(grouped.select(*KEY, *OTHER_KEY)) + 8 * count
        ),
    )


class _Moments:
    """The Gram matrix of the raw features (``raw``) and the per-column statistics derived from it."""

    def __init__(self, dense: Sequence[Row], count: int):
        self.raw = np.zeros((1 + 2 * count,) * 2)
        self._lows = [None] * count
        highs = [None] * count
        for group_index, sums, products, *bounds in dense:
            self.raw[-1 - group_index] = self.raw[:, -1 - group_index] = sums
            if products:
                i, j = np.add(np.triu_indices(count), 1)
                self.raw[i, j] = self.raw[j, i] = products
                self._lows, highs = bounds
        (num_rows,), totals, null_counts = np.split(self.raw[0], [1, 1 + count])
        sum_sq = self.raw.diagonal()[1 : 1 + count]
        self._varies = np.not_equal(self._lows, highs)
        self.offsets = totals / np.maximum(num_rows - null_counts, 1)
        centred_sum_sq = np.maximum(sum_sq - totals * self.offsets, 0)
        self.is_off_centre = (
            self._varies & (sum_sq > _RECENTRE_THRESHOLD * centred_sum_sq)
        ).any()
        self._scales = np.where(
            self._varies & (centred_sum_sq > 0),
            np.sqrt(centred_sum_sq / max(num_rows, 1)),
            1.0,
        )

    def mixture(self) -> np.ndarray:
        """Return the matrix that maps the raw features to the constant 1 and the scaled columns, one row each."""
        factors = self._varies / self._scales
        weights = np.column_stack(
            [-self.offsets * factors, np.diag(factors), np.diag(self.offsets * factors)]
        )
        return np.vstack([np.eye(1, len(self.raw)), weights])

    def scaler(self, columns: Sequence[str], centres: np.ndarray) -> Scaler:
        """Build a ``Scaler`` that applies the same standardisation to raw input rows."""
        means = np.where(
            self._varies, centres + self.offsets, np.array(self._lows, object)
        ).tolist()
        scales = [
            None if mean is None else scale
            for mean, scale in zip(means, self._scales.tolist())
        ]
        return Scaler(dict(zip(columns, means)), dict(zip(columns, scales)))
