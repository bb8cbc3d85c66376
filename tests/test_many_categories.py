"""Tests for encoding and regression on categorical columns whose cardinality exceeds driver memory."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col

from tallyglass.functions.vectors import sparse_vector, to_dense, to_mllib
from tallyglass.models.linear import LinearModel
from tallyglass.models.preprocessing import OneHotEncoder, Preprocessor
from tallyglass.settings import BROADCAST_BYTE_LIMIT, configured
from tests.support import assert_rows, get_physical_plan, table


@pytest.fixture
def fetched_sizes(spark, monkeypatch) -> list[int]:
    """Record the row count of each result collected to the driver."""
    row_counts, df_class = [0], type(spark.range(1))
    for name in ("collect", "toArrow"):

        def fetch_and_count(df, fetch=getattr(df_class, name)):
            row_counts.append(len(rows := fetch(df)))
            return rows

        monkeypatch.setattr(df_class, name, fetch_and_count)
    return row_counts


def fit_predict_with_numpy(
    pdf: pd.DataFrame, categorical_cols: list[str]
) -> np.ndarray:
    imputed_pdf = pdf.fillna(
        {"x": pdf.x.mean()} | {name: pdf[name].mode()[0] for name in categorical_cols}
    )
    design_matrix = pd.get_dummies(
        imputed_pdf[["x", *categorical_cols]].assign(one=1), dtype=float
    ).to_numpy()
    return design_matrix @ np.linalg.lstsq(design_matrix, pdf.y, rcond=1e-10)[0]


def test_encoder_does_not_collect_or_inline_a_million_categories(
    spark, fetched_sizes, tmp_path
):
    df = spark.range(1_500_000).selectExpr(
        "id",
        "if(id < 1000000, lpad(id, 7, '0'), NULL) AS ticket",
        "if(id % 2 = 0, 'f', 'm') AS sex",
    )
    OneHotEncoder.fit(df, ["ticket", "sex"]).save(spark, str(tmp_path))
    encoder = OneHotEncoder.load(spark, str(tmp_path))
    encoded_df = encoder.transform(df)
    assert (
        encoder.n_features == 1_000_002 and len(get_physical_plan(encoded_df)) < 10_000
    )
    is_correct = "positions = array(if(id < 1000000, id, 0), 1000000 + id % 2)"
    assert encoded_df.selectExpr("count(*)", f"count_if({is_correct})").first() == (
        1_500_000,
        1_500_000,
    )
    assert (
        max(fetched_sizes) < 3_000
        and next(tmp_path.glob("*/parameters.json")).stat().st_size < 500
    )


def test_encoder_fitted_on_nulls_returns_empty_vectors_and_preserves_columns(
    spark, either_route
):
    df = table(
        spark, "kind string, _category int, _value_0 int", [("a", 1, 2), (None, 3, 4)]
    )
    encoder = OneHotEncoder.fit(df.filter("kind IS NULL"), ["kind"])
    assert encoder.n_features == 0
    assert_rows(encoder.transform(df), [("a", 1, 2, []), (None, 3, 4, [])])


def test_to_dense_fills_missing_indices_with_zeros(spark):
    df = table(
        spark,
        "at array<int>, x array<int>",
        [([], []), ([0, 3], [5, 6]), ([1, 2], [7, 0])],
    )
    dense_rows = df.select(to_dense(sparse_vector(4, col("at"), col("x")))).collect()
    assert [row[0] for row in dense_rows] == [[0, 0, 0, 0], [5, 0, 0, 6], [0, 7, 0, 0]]


def test_mllib_trains_on_sparse_features(spark):
    df = spark.range(300).selectExpr(
        "sin(id) AS x", "string(id % 30) AS shop", "2 * x + id % 30 AS label"
    )
    train_df = (
        Preprocessor.fit(df, ["x"], ["shop"])
        .transform(df)
        .withColumn("features", to_mllib("features"))
    )
    assert (
        train_df.first().features.size == 31
        and len(train_df.first().features.indices) == 2
    )
    assert LinearRegression(regParam=1e-9).fit(train_df).summary.r2 == pytest.approx(1)


@pytest.mark.parametrize("limit", [10**8, 60_000], ids=["in one task", "in tables"])
def test_fits_two_high_cardinality_columns_without_collecting_categories(
    spark, fetched_sizes, limit
):
    df = spark.range(6_000).selectExpr(
        "if(id % 50 = 0, NULL, string(if(id % 3 = 0, 0, pmod(hash(id), 200)))) AS shop",
        "string(pmod(hash(id, 1), 150)) AS item",
        "if(id % 11 = 0, NULL, 1e9 + round(64 * sin(id)) / 64) AS x",
        "1e6 + 100 * (ifnull(x - 1e9, 0) + sqrt(ifnull(double(shop), 0)) * cos(item) + cos(id * id)) AS y",
    )
    with configured(spark, {BROADCAST_BYTE_LIMIT: limit}):
        model = LinearModel.fit(df, "y", ["x"], ["shop", "item"])
    assert max(fetched_sizes) == 0
    actual = model.transform(df).toPandas()
    assert (
        np.abs(
            actual.predicted
            - fit_predict_with_numpy(actual.assign(x=actual.x - 1e9), ["shop", "item"])
        ).max()
        < 1e-4
    )


def test_fits_nested_and_skewed_categories_without_broadcast(spark, as_if_huge):
    df = spark.range(400).selectExpr(
        "string(greatest(id % 12, 4)) AS town",
        "string(int(town) div 4) AS county",
        "sin(id) AS x",
        "cos(id * id) AS y",
    )
    actual = (
        LinearModel.fit(df, "y", ["x"], ["town", "county"]).transform(df).toPandas()
    )
    assert (
        np.abs(
            actual.predicted - fit_predict_with_numpy(actual, ["town", "county"])
        ).max()
        < 1e-8
    )


def test_fit_converges_when_category_graph_is_a_long_chain(spark):
    df = spark.range(900).selectExpr(
        "string(id div 6) a", "string((id + 3) div 6) b", "sin(id) x", "cos(id * id) y"
    )
    actual = LinearModel.fit(df, "y", ["x"], ["a", "b"]).transform(df).toPandas()
    assert (
        np.abs(actual.predicted - fit_predict_with_numpy(actual, ["a", "b"])).max()
        < 1e-6
    )


def test_coefficients_use_target_units_and_unseen_category_gets_mean_effect(spark):
    df = spark.range(8).selectExpr(
        "id % 2 * 2D - 1 x", "if(id < 2, 'a', 'b') kind", "3 * x + if(id < 2, 8, 4) y"
    )
    model = LinearModel.fit(df, "y", ["x"], ["kind"])
    assert_rows(
        model.coefficients(),
        [("intercept", 5.0), ("x", 3.0), ("kind=a", 3.0), ("kind=b", -1.0)],
    )
    test_df = table(spark, "x double, kind string", [(None, "new"), (1.0, None)])
    assert_rows(model.transform(test_df).select("predicted"), [(5.0,), (7.0,)])
