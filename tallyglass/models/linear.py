"""Ordinary least squares regression on raw numeric and categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, get, lit

from tallyglass.functions.columns import array_literal
from tallyglass.models.categories import CategoryTable
from tallyglass.models.normal_equations import fit_least_squares
from tallyglass.models.preprocessing import Scaler
from tallyglass.models.stored import PersistableParameters
from tallyglass.operators.nulls import with_keys
from tallyglass.session import create_local_dataframe


@dataclass(frozen=True)
class LinearModel(PersistableParameters):
    """A fitted model that combines preprocessing and unregularised linear regression with an intercept.

    Numeric columns are mean-imputed and standardised. Missing categories are imputed with the mode, and unseen ones
    get their column's mean effect. ``intercept``, ``slopes`` and ``effects`` are in standard deviations of the target.
    """

    target: str
    scaler: Scaler
    intercept: float
    slopes: dict[str, float]
    effects: CategoryTable
    mean_effects: list[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
    ) -> "LinearModel":
        """Fit on the rows that have a target, usually in one scan. Categorical columns may have any cardinality."""
        scaler, (intercept, *slopes), *effects = fit_least_squares(
            with_keys(df, [target]), target, numeric, categorical
        )
        return cls(target, scaler, intercept, dict(zip(numeric, slopes)), *effects)

    def transform(self, df: DataFrame, output_column: str = "predicted") -> DataFrame:
        """Add a prediction column to raw input. Category effects are looked up, so no feature vector is built."""
        joined, effect_columns = self.effects.look_up(df)
        terms = [
            value * slope
            for value, slope in zip(
                self.scaler.standardize_all(self.slopes), self.slopes.values()
            )
        ]
        terms += [
            coalesce(effect, lit(mean))
            for effect, mean in zip(effect_columns, self.mean_effects)
        ]
        predicted = self.scaler.restore(self.target, sum(terms, lit(self.intercept)))
        return joined.withColumn(output_column, predicted).drop(*effect_columns)

    def coefficients(self) -> DataFrame:
        """Return each ``term`` with its ``coefficient`` in the target's units.

        Numeric coefficients are per standard deviation; categorical ones are relative to the column's mean effect.
        """
        table = self.effects.table
        scale = self.scaler.scales[self.target] or 1.0
        column_index = col("place")
        intercept = (self.intercept + sum(self.mean_effects)) * scale + (
            self.scaler.means[self.target] or 0.0
        )
        dense_terms = [
            ("intercept", intercept),
            *[(name, slope * scale) for name, slope in self.slopes.items()],
        ]
        records = [{"term": term, "coefficient": value} for term, value in dense_terms]
        category_terms = table.select(
            concat_ws(
                "=",
                get(array_literal(self.effects.columns, "string"), column_index),
                "category",
            ),
            (
                col("value")
                - get(array_literal(self.mean_effects, "double"), column_index)
            )
            * scale,
        )
        return create_local_dataframe(
            table.sparkSession, records, "term string, coefficient double"
        ).union(category_terms)
