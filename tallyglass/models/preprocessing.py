"""Imputation, scaling and encoding, fitted on training data and applied to any rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
)

from tallyglass.functions.columns import (
    ColumnLike,
    as_column,
    array_literal,
    quoted,
    unique_column_name,
)
from tallyglass.functions.missing import nan_to_null_sql
from tallyglass.functions.vectors import sparse_vector
from tallyglass.models.categories import CategoryTable, category_sql
from tallyglass.models.stored import PersistableParameters
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.session import run_concurrently, create_local_dataframe
from tallyglass.workspace import materialize


@dataclass(frozen=True)
class Scaler(PersistableParameters):
    """Per-column mean and population standard deviation. The scale is 1 if constant, or ``None`` if all missing.

    MLlib's ``StandardScaler`` uses the sample standard deviation and has no inverse transform.
    """

    means: dict[str, float | None]
    scales: dict[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], gaps_filled: bool = False
    ) -> "Scaler":
        """Fit in one scan. If ``gaps_filled`` is set, compute the scale as it would be after mean imputation."""
        values = [f"double({nan_to_null_sql(df, name)})" for name in columns]
        agg_exprs = [
            f"struct(count({x}), avg({x}), var_pop({x}), min({x}), max({x}))"
            for x in values
        ]
        row_count, *summaries = df.selectExpr("count(*)", *agg_exprs).first()
        means, scales = {}, {}
        for name, (count, mean, variance, min_value, max_value) in zip(
            columns, summaries
        ):
            if min_value == max_value:
                means[name], scales[name] = min_value, 1.0 if count else None
            else:
                means[name], scales[name] = mean, math.sqrt(
                    variance * (count / row_count if gaps_filled else 1)
                )
        return cls(means, scales)

    def rounded(self, digits: int = 11) -> "Scaler":
        """Return a copy rounded to ``digits`` significant digits, so that summation order does not affect it."""

        def round_stats(stats: dict[str, float | None]) -> dict[str, float | None]:
            return {
                name: value and float(f"{value:.{digits}g}")
                for name, value in stats.items()
            }

        return Scaler(round_stats(self.means), round_stats(self.scales))

    def standardize(self, column: str) -> Column:
        """Scale the column to zero mean and unit variance. Missing values stay missing."""
        value = expr(f"nanvl(double({quoted(column)}), double(NULL))")
        return (value - lit(self.means[column])) / lit(self.scales[column])

    def standardize_all(self, columns: Sequence[str]) -> list[Column]:
        """Standardise the columns, imputing missing values with the mean."""
        return [coalesce(self.standardize(name), lit(0.0)) for name in columns]

    def restore(self, column: str, standardized: ColumnLike) -> Column:
        """Convert a standardised value of ``column`` back to its original units."""
        return as_column(standardized) * lit(self.scales[column]) + lit(
            self.means[column]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardise all the fitted columns in place."""
        return df.withColumns({name: self.standardize(name) for name in self.means})

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Undo ``transform``."""
        return df.withColumns({name: self.restore(name, name) for name in self.means})


@dataclass(frozen=True)
class OneHotEncoder(PersistableParameters):
    """Assigns consecutive zero-based indices to the categories of all columns, ordered by column, then string value.

    The indices are stored in a table, so cardinality is unlimited. Only each column's mode is collected to the driver.
    """

    categories: CategoryTable

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHotEncoder":
        """Fit in one scan. Every distinct value is a category, however rare; case and whitespace are significant."""
        category_exprs = ", ".join(category_sql(df, name) for name in columns)
        exploded_df = df.selectExpr(
            f"posexplode(CAST(array({category_exprs}) AS array<string>)) AS (place, category)"
        ).dropna()
        counts_df = exploded_df.groupBy("place", "category").agg(
            F.count("*").alias("rows")
        )
        indexed_df = OrderedGroups(
            counts_df, ["place", "category"], store=materialize
        ).with_position("value")
        return cls(CategoryTable.store(indexed_df, columns)[0])

    @property
    def n_features(self) -> int:
        """The number of categories, which is the length of the one-hot vector."""
        return sum(self.categories.sizes)

    def transform(self, df: DataFrame, name: str = "positions") -> DataFrame:
        """Add the non-zero indices of each row's one-hot vector, in ascending order.

        Missing values are imputed with the column's mode (the first category on a tie). Unseen values add no index.
        """
        encoded_df, index_cols = self.categories.look_up(df)
        return encoded_df.withColumn(
            name, array_compact(array(*index_cols).cast("array<bigint>"))
        ).drop(*index_cols)

    def feature_names(self) -> DataFrame:
        """Return the feature ``name`` for each vector ``position``, such as ``sex=male``."""
        column = get(array_literal(self.categories.columns, "string"), "place")
        return self.categories.table.select(
            "value", concat_ws("=", column, "category")
        ).toDF("position", "name")


@dataclass(frozen=True)
class Preprocessor(PersistableParameters):
    """Builds sparse feature vectors: mean-imputed, scaled numeric features followed by one-hot encoded categories."""

    scaler: Scaler
    encoder: OneHotEncoder

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> "Preprocessor":
        """Fit the scaler and encoder on ``df``, which should contain only training rows."""
        scaler, encoder = run_concurrently(
            df.sparkSession,
            lambda: Scaler.fit(df, numeric_cols, gaps_filled=True),
            lambda: OneHotEncoder.fit(df, categorical_cols),
        )
        return cls(scaler, encoder)

    def transform(self, df: DataFrame, name: str = "features") -> DataFrame:
        """Add a sparse feature vector with no nulls. Use ``functions.vectors`` to convert it to dense or MLlib format."""
        numeric_features = self.scaler.standardize_all(list(self.scaler.means))
        one_hot_col = unique_column_name("_ones", [*df.columns, name])
        category_indices = F.transform(
            one_hot_col, lambda position: position + len(numeric_features)
        )
        indices = concat(
            array_literal(range(len(numeric_features)), "bigint"), category_indices
        )
        values = concat(
            array(*numeric_features).cast("array<double>"),
            array_repeat(lit(1.0), array_size(one_hot_col)),
        )
        vector = sparse_vector(
            len(numeric_features) + self.encoder.n_features, indices, values
        )
        return (
            self.encoder.transform(df, one_hot_col)
            .withColumn(name, vector)
            .drop(one_hot_col)
        )

    def feature_names(self) -> DataFrame:
        """Return the feature ``name`` for each vector ``position``."""
        numeric_rows = [
            {"position": position, "name": name}
            for position, name in enumerate(self.scaler.means)
        ]
        one_hot_df = self.encoder.feature_names().withColumn(
            "position", col("position") + len(numeric_rows)
        )
        return create_local_dataframe(
            one_hot_df.sparkSession, numeric_rows, "position bigint, name string"
        ).union(one_hot_df)
