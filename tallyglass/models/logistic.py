"""Binary logistic regression with an L2 penalty on unscaled features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, expr, lit

from tallyglass.functions.arrays import dot
from tallyglass.functions.columns import as_column, array_literal
from tallyglass.functions.missing import nan_to_null
from tallyglass.models.stored import PersistableParameters
from tallyglass.operators.nulls import with_keys
from tallyglass.workspace import materialize_with_metrics

MAX_PASSES = 100
# Newton's method converges quadratically, so once a step improves the objective by less than this
# fraction, further iterations make no difference.
_CONVERGENCE_TOLERANCE = 1e-11


def _compute_loss_and_derivatives(
    patterns: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total log loss, gradient and Hessian at ``coefficients`` in a single aggregation."""
    size = len(coefficients)
    upper_indices = list(zip(*np.triu_indices(size)))
    # An array literal keeps the coefficients out of the generated code, so every pass reuses that code.
    scored = patterns.withColumn(
        "margin", dot("x", array_literal(coefficients.tolist(), "double"))
    )
    loss, *sums = (
        scored.selectExpr("*", "1 / (1 + exp(-margin)) AS chance")
        .selectExpr(
            "sum(n * (greatest(margin, 0) + log1p(exp(-abs(margin)))) - ones * margin)",
            *[f"sum((n * chance - ones) * x[{i}])" for i in range(size)],
            *[
                f"sum(n * chance * (1 - chance) * x[{i}] * x[{j}])"
                for i, j in upper_indices
            ],
        )
        .first()
    )
    hessian = np.zeros((size, size))
    for (i, j), value in zip(upper_indices, sums[size:]):
        hessian[i, j] = hessian[j, i] = value
    return loss, np.array(sums[:size]), hessian


def _minimise(
    patterns: DataFrame, coefficients: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Minimise the penalised log loss with Newton's method, halving any step that increases the objective."""
    ridge = np.diag([0.0] + [penalty] * (len(coefficients) - 1))
    best_objective = math.inf
    step = np.zeros_like(coefficients)
    for _ in range(MAX_PASSES):
        candidate = coefficients + step
        loss, gradient, hessian = _compute_loss_and_derivatives(patterns, candidate)
        objective = loss + candidate @ ridge @ candidate / 2
        if objective > best_objective * (1 + _CONVERGENCE_TOLERANCE):
            step /= 2
            continue
        coefficients = candidate
        best_objective = objective
        gradient = gradient + ridge @ candidate
        step = -np.linalg.solve(hessian + ridge, gradient)
        expected_decrease = -gradient @ step / 2
        if expected_decrease <= _CONVERGENCE_TOLERANCE * best_objective:
            return coefficients + step, float(best_objective - expected_decrease)
    raise RuntimeError(f"Logistic regression did not converge in {MAX_PASSES} passes.")


@dataclass(frozen=True)
class LogisticModel(PersistableParameters):
    """A logistic regression that minimises total log loss plus ``penalty`` times half the sum of squared weights.

    ``coefficients`` starts with the unpenalised intercept. It is ``None`` if the training data had fewer than
    two classes, in which case the model always predicts the observed class. ``n_right`` is the number of
    correctly classified training rows.
    """

    features: list[str]
    n: int
    n_positive: int
    coefficients: list[float] | None = None
    objective: float | None = None
    n_right: int | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str, penalty: float = 1.0
    ) -> "LogisticModel":
        """Fit on the rows with no missing feature or label, scanning ``df`` once.

        Rows are first grouped by feature values. For discrete features such as grades, the resulting
        table doesn't grow with the input. Newton's method then converges to full precision in about
        six passes over it, whereas MLlib's L-BFGS takes dozens.
        """
        feature_columns = [
            as_column(name).cast("double").alias(name) for name in features
        ]
        grouped = (
            with_keys(df, [*features, label])
            .groupBy(*feature_columns)
            .agg(
                expr("count(*) AS _rows"),
                count_if(as_column(label) == 1).alias("_ones"),
            )
            .select(array(lit(1.0), *map(as_column, features)), "_rows", "_ones")
            .toDF("x", "n", "ones")
        )
        patterns, metrics = materialize_with_metrics(
            grouped, n=F.sum("n"), ones=F.sum("ones")
        )
        n = metrics["n"] or 0
        n_positive = metrics["ones"] or 0
        if n_positive in (0, n):
            return cls(list(features), n, n_positive, n_right=n)
        initial_coefficients = np.array(
            [math.log(n_positive / (n - n_positive))] + [0.0] * len(features)
        )
        coefficients, objective = _minimise(patterns, initial_coefficients, penalty)
        model = cls(list(features), n, n_positive, coefficients.tolist(), objective)
        return replace(model, n_right=model._count_right(patterns))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1 and the ``predicted`` label."""
        scored = df.withColumn("probability", self._probability(df))
        return scored.withColumn("predicted", (col("probability") > 0.5).cast("int"))

    def _count_right(self, patterns: DataFrame) -> int:
        feature_columns = [col("x")[i] for i in range(1, len(self.features) + 1)]
        df = patterns.select(*feature_columns, "n", "ones").toDF(
            *self.features, "_rows", "_ones"
        )
        return (
            self.transform(df)
            .selectExpr("sum(if(predicted = 1, _ones, _rows - _ones))")
            .first()[0]
        )

    def _probability(self, df: DataFrame) -> Column:
        if self.coefficients is None:
            return lit(1.0 if self.n_positive else 0.0)
        intercept, *weights = self.coefficients
        margin = sum(
            (
                nan_to_null(df, name) * weight
                for name, weight in zip(self.features, weights)
            ),
            lit(intercept),
        )
        return 1 / (1 + exp(-margin))
