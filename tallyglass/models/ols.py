"""Ordinary least squares for inference: standard errors, t tests, confidence intervals and the F test."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyglass.functions.missing import nan_to_null_sql
from tallyglass.models.significance import f_upper_tail, t_critical, t_two_sided
from tallyglass.session import create_local_dataframe

SIGNIFICANCE_LEVEL = 0.05
# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-9
# A variance ratio this small is round-off error: the predictors are collinear, or the fit is perfect.
_ROUNDOFF_TOLERANCE = 1e-12

COEFFICIENT_SCHEMA = (
    "model string, term string, n bigint, estimate double, std_error double, t_value double, p_value double,"
    " ci_low double, ci_high double, is_significant boolean"
)
FIT_SCHEMA = (
    "model string, n bigint, tss double, ess double, rss double, r2 double, adjusted_r2 double, f_value double,"
    " p_value double, is_significant boolean"
)


def _evaluate_significance(p: float) -> dict:
    return {
        "p_value": p if p >= MIN_P_VALUE else 0.0,
        "is_significant": bool(p < SIGNIFICANCE_LEVEL),
    }


@dataclass(frozen=True)
class Regression:
    """An OLS fit with an intercept. ``estimates`` is ``None`` if there are too few rows or the system is singular."""

    terms: list[str]
    n: int
    estimates: np.ndarray | None = None
    unit_variances: np.ndarray | None = None
    tss: float = 0.0
    rss: float = 0.0

    @classmethod
    def from_moments(
        cls,
        predictors: Sequence[str],
        n: int,
        means: Sequence[float],
        covariances: list,
    ) -> "Regression":
        """Fit from means and population covariances, ordered with the response first, then the predictors."""
        terms = ["intercept", *predictors]
        if n <= len(terms):
            return cls(terms, n)
        x_means = np.array(means[1:])
        scatter = n * np.array(covariances)
        scale = np.outer(*[np.sqrt(np.diag(scatter)[1:])] * 2)
        if (
            not scale.all()
            or np.linalg.eigvalsh(scatter[1:, 1:] / scale)[0] < _ROUNDOFF_TOLERANCE
        ):
            return cls(terms, n)
        inverse = np.linalg.inv(scatter[1:, 1:] / scale) / scale
        slopes = inverse @ scatter[0, 1:]
        tss = scatter[0, 0]
        rss = scatter[0, 0] - slopes @ scatter[0, 1:]
        estimates = np.array([means[0] - x_means @ slopes, *slopes])
        unit_variances = np.array(
            [1 / n + x_means @ inverse @ x_means, *np.diag(inverse)]
        )
        return cls(
            terms,
            n,
            estimates,
            unit_variances,
            float(tss),
            float(rss) if rss > _ROUNDOFF_TOLERANCE * tss else 0.0,
        )

    @property
    def residual_df(self) -> int:
        """The residual degrees of freedom."""
        return self.n - len(self.terms)

    def coefficients(self) -> list[dict]:
        """Return each term's estimate, t test and 95% confidence interval. These are omitted for a perfect fit."""
        rows = [{"term": term, "n": self.n} for term in self.terms]
        if self.estimates is not None and self.rss:
            std_errors = np.sqrt(self.unit_variances * self.rss / self.residual_df)
            critical_value = t_critical(1 - SIGNIFICANCE_LEVEL, self.residual_df)
            for row, estimate, std_error in zip(
                rows, self.estimates.tolist(), std_errors.tolist()
            ):
                row.update(
                    estimate=estimate, std_error=std_error, t_value=estimate / std_error
                )
                row.update(
                    ci_low=estimate - critical_value * std_error,
                    ci_high=estimate + critical_value * std_error,
                )
                row.update(
                    _evaluate_significance(
                        t_two_sided(estimate / std_error, self.residual_df)
                    )
                )
        return rows

    def fit_statistics(self) -> dict:
        """Return the sums of squares, R-squared and F test, where defined."""
        row: dict = {"n": self.n}
        if self.estimates is None:
            return row
        ess = self.tss - self.rss
        num_predictors = len(self.terms) - 1
        row.update(tss=self.tss, ess=ess, rss=self.rss)
        if self.tss:
            row.update(
                r2=ess / self.tss,
                adjusted_r2=1 - self.rss / self.tss * (self.n - 1) / self.residual_df,
            )
        if self.rss:
            f_value = (ess / num_predictors) / (self.rss / self.residual_df)
            row.update(
                f_value=f_value,
                **_evaluate_significance(
                    f_upper_tail(f_value, num_predictors, self.residual_df)
                ),
            )
        return row


def _parse_formula(df: DataFrame, formula: str) -> list[str]:
    response, _, predictors = formula.partition("~")
    columns = [name.strip() for name in [response, *predictors.split("+")]]
    if not set(columns) <= set(df.columns):
        raise ValueError(
            f"Expected 'response ~ predictor + predictor' over the table's columns, not {formula!r}."
        )
    return columns


def _moments_sql(df: DataFrame, columns: Sequence[str]) -> str:
    is_complete = " AND ".join(
        f"{nan_to_null_sql(df, name)} IS NOT NULL" for name in columns
    )
    values = [
        f"if({is_complete}, double({nan_to_null_sql(df, name)}), NULL)"
        for name in columns
    ]
    means = ", ".join(f"avg({x})" for x in values)
    covariances = ", ".join(
        f"array({', '.join(f'covar_pop({min(x, y)}, {max(x, y)})' for y in values)})"
        for x in values
    )
    return f"struct(count({values[0]}), array({means}), array({covariances}))"


def fit_formulas(df: DataFrame, formulas: Mapping[str, str]) -> dict[str, Regression]:
    """Fit named formulas such as ``y ~ a + b`` in a single scan, each on its own complete cases."""
    variables = {
        name: _parse_formula(df, formula) for name, formula in formulas.items()
    }
    moments = df.selectExpr(
        *[_moments_sql(df, columns) for columns in variables.values()]
    ).first()
    return {
        name: Regression.from_moments(variables[name][1:], *stats)
        for name, stats in zip(variables, moments)
    }


def build_coefficient_table(
    spark: SparkSession, models: Mapping[str, Regression]
) -> DataFrame:
    """Return coefficient statistics with one row per model and term."""
    rows = [
        {"model": name, **row}
        for name, model in models.items()
        for row in model.coefficients()
    ]
    return create_local_dataframe(spark, rows, COEFFICIENT_SCHEMA)


def build_fit_summary(
    spark: SparkSession, models: Mapping[str, Regression]
) -> DataFrame:
    """Return goodness-of-fit statistics with one row per model."""
    return create_local_dataframe(
        spark,
        [{"model": name, **model.fit_statistics()} for name, model in models.items()],
        FIT_SCHEMA,
    )
