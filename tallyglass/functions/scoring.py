"""Weighted scores, rescaling, binning and pass/fail thresholds."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, try_divide, when

from tallyglass.functions.columns import ColumnLike, as_column, array_literal

# Grade labels on the ten-point scale, from weak to excellent, and their bin edges.
GRADE_LABELS = ("Y", "TB", "K", "G", "XS")
GRADE_EDGES = (-math.inf, 5.0, 6.5, 8.0, 9.0, math.inf)


def weighted_score(scores: Sequence[ColumnLike], weights: Sequence[float]) -> Column:
    """Compute the weighted mean of a row's scores. Returns null if any score is null.

    Terms are summed left to right before dividing. This order must be preserved, because floating-point
    rounding determines the grade of a score on a bin edge.
    """
    pairs = zip(map(as_column, scores), weights, strict=True)
    terms = [score if weight == 1 else score * weight for score, weight in pairs]
    return reduce(add, terms) / sum(weights)


def score_by_category(
    scores: Sequence[ColumnLike],
    category: ColumnLike,
    weights: Mapping[str, Sequence[float]],
) -> Column:
    """Compute a weighted mean with per-category weights. Unlisted categories use equal weights."""
    result = weighted_score(scores, [1] * len(scores))
    for name, category_weights in weights.items():
        result = when(
            as_column(category) == name, weighted_score(scores, category_weights)
        ).otherwise(result)
    return result


def threshold_decision(score: ColumnLike, threshold: float) -> Column:
    """Return 1 if the score is at least ``threshold``, otherwise 0. Missing scores return 0."""
    return when(as_column(score).between(threshold, math.inf), 1).otherwise(0)


def rescale(
    value: ColumnLike, source: tuple[float, float], target: tuple[float, float]
) -> Column:
    """Rescale linearly from the ``source`` range to ``target``. Returns null if ``source`` has zero width."""
    normalized = try_divide(
        as_column(value).cast("double") - source[0], lit(float(source[1] - source[0]))
    )
    return normalized * (target[1] - target[0]) + target[0]


def bin_index(
    value: ColumnLike,
    edges: Sequence[float],
    closed: Literal["left", "right"] = "right",
    include_lowest: bool = False,
) -> Column:
    """Return the 0-based bin index given ascending ``edges``, or null for missing or out-of-range values."""
    value = as_column(value)
    is_below_range = (
        value < edges[0] if closed == "left" or include_lowest else value <= edges[0]
    )
    result = when(is_below_range, lit(None).cast("int"))
    for index, edge in enumerate(edges[1:]):
        result = result.when(value < edge if closed == "left" else value <= edge, index)
    return result


def bin_label(index: ColumnLike, labels: Sequence[str]) -> Column:
    """Look up the label for a 0-based bin index. Labels need not be unique."""
    return get(array_literal(labels, "string"), as_column(index))


def cut_edges(
    value: ColumnLike,
    edges: Sequence[float],
    labels: Sequence[str],
    closed: Literal["left", "right"] = "right",
    include_lowest: bool = False,
) -> Column:
    """Return the label of the bin that contains ``value``."""
    if len(labels) != len(edges) - 1:
        raise ValueError(
            f"{len(edges)} edges make {len(edges) - 1} bins, but there are {len(labels)} labels."
        )
    return bin_label(bin_index(value, edges, closed, include_lowest), labels)


def grade_band(score: ColumnLike) -> Column:
    """Return the grade for a score on the ten-point scale, or null if the score is missing."""
    return cut_edges(score, GRADE_EDGES, GRADE_LABELS, closed="left")
