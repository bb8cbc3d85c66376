"""Tests for preprocessing and linear and logistic regression against NumPy reference implementations."""

import math
import shutil
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tallyglass.functions.vectors import to_dense
from tallyglass.models import ols, significance
from tallyglass.models.linear import LinearModel
from tallyglass.models.logistic import LogisticModel
from tallyglass.models.metrics import regression_metrics
from tallyglass.models.preprocessing import Preprocessor, Scaler
from tallyglass.plans.admissions import admission_model, entrance_model
from tallyglass.plans.admissions.table import ADMISSIONS
from tallyglass.plans.cigarettes.nicotine import nicotine_ols_coefficients
from tallyglass.sources.versions import read_published
from tallyglass.workspace import CHECKPOINT_DIR, get_shared_folder
from tests.support import assert_rows, read_records, table


@pytest.fixture(scope="module")
def candidates(odd_tables) -> pd.DataFrame:
    return (
        pd.DataFrame(read_records(odd_tables, "admissions"))
        .set_index("stt")
        .sort_index()
    )


def _build_feature_matrix(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
    numeric_cols = ["t1", "t2", "t3"]
    means = train_pdf[numeric_cols].mean()
    features = [
        (pdf[numeric_cols].fillna(means) - means)
        / train_pdf[numeric_cols].fillna(means).std(ddof=0)
    ]
    for name in ("gt", "kv"):
        imputed = pdf[name].fillna(train_pdf[name].mode()[0])
        features += [
            imputed == level for level in sorted(train_pdf[name].dropna().unique())
        ]
    return np.column_stack(features).astype(float)


def _fit_reference_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    ridge = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    coefs = np.zeros(x.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-x @ coefs))
        coefs -= np.linalg.solve(
            x.T * (probs * (1 - probs)) @ x + ridge, x.T @ (probs - y) + ridge @ coefs
        )
    return coefs


def test_preprocessor_is_fitted_on_training_rows_only(
    spark, odd_tables, candidates, tmp_path
):
    actual_df = entrance_model.preprocess_features(spark, odd_tables, str(tmp_path))
    expected = _build_feature_matrix(candidates, candidates[candidates.dh1.notna()])
    assert_rows(
        actual_df,
        zip(
            candidates.index.tolist(),
            candidates.dh1.notna().tolist(),
            expected.tolist(),
        ),
    )
    preprocessor = Preprocessor.load(spark, f"{tmp_path}/preprocessor")
    recomputed_df = preprocessor.transform(ADMISSIONS.read(spark, odd_tables)).select(
        "stt", to_dense("features")
    )
    assert_rows(recomputed_df, actual_df.drop("is_training").collect())


def test_preprocessor_handles_constant_columns_null_columns_and_unseen_categories(
    spark,
):
    schema = "same double, empty double, kind string, unknown string"
    train_df = table(
        spark,
        schema,
        [(0.1, None, "b", None), (0.1, None, "a", None), (0.1, None, None, None)],
    )
    preprocessor = Preprocessor.fit(train_df, ["same", "empty"], ["kind", "unknown"])
    assert_rows(
        preprocessor.feature_names(), enumerate(["same", "empty", "kind=a", "kind=b"])
    )
    actual_df = preprocessor.transform(
        table(spark, schema, [(2.1, 5.0, "c", "x"), (None, None, None, None)])
    )
    assert [row[0] for row in actual_df.select(to_dense("features")).collect()] == [
        [2, 0, 0, 0],
        [0, 0, 1, 0],
    ]


def test_loaded_scaler_supports_transform_and_inverse_transform(spark, tmp_path):
    Scaler.fit(table(spark, "x int", [(1,), (5,), (None,)]), ["x"]).save(
        spark, str(tmp_path)
    )
    scaler = Scaler.load(spark, str(tmp_path))
    test_df = table(spark, "x int", [(9,)])
    assert_rows(scaler.transform(test_df), [(3.0,)])
    assert_rows(scaler.inverse_transform(scaler.transform(test_df)), [(9.0,)])


def test_entrance_regression_matches_least_squares_on_training_rows(
    spark, odd_tables, candidates, tmp_path
):
    result_df = entrance_model.entrance_score_regression(
        spark, odd_tables, str(tmp_path)
    )
    actual = result_df.toPandas().set_index("stt").sort_index()
    valid_pdf = candidates.dropna(subset=["dh1", "t1", "gt", "kv"])
    assert list(actual.index) == list(
        valid_pdf.index
    ) and actual.is_test.sum() == math.ceil(len(valid_pdf) / 5)
    design_matrix = np.column_stack(
        [
            np.ones(len(valid_pdf)),
            _build_feature_matrix(valid_pdf, valid_pdf[~actual.is_test]),
        ]
    )
    expected_predictions = (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix[~actual.is_test], valid_pdf.dh1[~actual.is_test]
        )[0]
    )
    assert list(actual.predicted) == pytest.approx(expected_predictions)
    test_pdf = actual[actual.is_test]
    mse = ((test_pdf.dh1 - test_pdf.predicted) ** 2).mean()
    axis_values = [*test_pdf.dh1, *test_pdf.predicted]
    expected_metrics = [
        mse,
        1 - mse / test_pdf.dh1.var(ddof=0),
        min(axis_values),
        max(axis_values),
    ]
    assert list(actual[["mse", "r2", "axis_min", "axis_max"]].iloc[0]) == pytest.approx(
        expected_metrics
    )

    rescored_df = LinearModel.load(spark, f"{tmp_path}/model").transform(
        ADMISSIONS.read(spark, odd_tables)
    )
    assert list(
        rescored_df.toPandas().set_index("stt").predicted[actual.index]
    ) == list(actual.predicted)
    for chart in ("t1_histogram", "t1_boxes_by_gt", "counts_by_kv"):
        assert sum(
            row.n
            for row in read_published(spark, f"{tmp_path}/charts/{chart}").collect()
        ) == len(valid_pdf)


def test_r2_is_undefined_for_a_constant_target(spark):
    df = table(
        spark, "y double, predicted double", [(0.1, 1.1), (0.1, -0.9), (0.1, 1.1)]
    )
    assert_rows(regression_metrics(df, "y"), [(1.0, None, -0.9, 1.1)])


def test_ols_coefficients_match_closed_form_solution(spark, odd_tables):
    pdf = pd.DataFrame(read_records(odd_tables, "cigarette_tests"))[
        ["kg_nic", "kg_tar", "kg_co"]
    ].dropna()
    x = np.column_stack([np.ones(len(pdf)), pdf.kg_tar, pdf.kg_co])
    n = len(pdf)
    estimates, (rss,), *_ = np.linalg.lstsq(x, pdf.kg_nic)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (n - 3))
    expected = [
        ("mn", term, 40, *[None] * 7) for term in ("intercept", "mn_tar", "mn_co")
    ]
    for term, coef, std_error in zip(
        ["intercept", "kg_tar", "kg_co"], estimates.tolist(), std_errors.tolist()
    ):
        p = significance.t_two_sided(coef / std_error, n - 3)
        margin = std_error * significance.t_critical(0.95, n - 3)
        expected.append(
            (
                "kg",
                term,
                n,
                coef,
                std_error,
                coef / std_error,
                p,
                coef - margin,
                coef + margin,
                p < 0.05,
            )
        )
    assert_rows(nicotine_ols_coefficients(spark, odd_tables), expected)


def test_degenerate_regressions_return_null_for_undefined_statistics(spark):
    df = spark.range(20).selectExpr(
        "id / 10 AS a",
        "0.3D * a + 0.7D AS exact",
        "0.1D AS flat",
        "if(id < 2, id, NULL) AS few",
    )
    formulas = {
        "perfect": "exact ~ a",
        "constant": "a ~ flat",
        "short": "few ~ a",
        "still": "flat ~ a",
    }
    models = ols.fit_formulas(df, formulas)
    assert (
        ols.build_coefficient_table(spark, models)
        .filter("estimate IS NOT NULL")
        .isEmpty()
    )
    expected = [
        ("perfect", 20, 0.0, 1.0),
        ("constant", 20, None, None),
        ("short", 2, None, None),
        ("still", 20, 0.0, None),
    ]
    assert_rows(
        ols.build_fit_summary(spark, models)
        .filter("f_value IS NULL")
        .select("model", "n", "rss", "r2"),
        expected,
    )
    with pytest.raises(ValueError):
        ols.fit_formulas(df, {"typo": "exact ~ b"})


@pytest.mark.parametrize("t", [0.0, 1e-4, 0.3, 1.0, 1.75, 2.5, 6.0])
def test_tail_probabilities_match_closed_forms(t):
    assert significance.t_two_sided(t, 1) == pytest.approx(
        1 - 2 * math.atan(t) / math.pi, rel=1e-10
    )
    assert significance.t_two_sided(-t, 2) == pytest.approx(
        1 - t / math.sqrt(2 + t * t), rel=1e-10
    )
    assert significance.t_two_sided(t, 1e15) == pytest.approx(
        math.erfc(t / math.sqrt(2)), rel=1e-10
    )
    for dof in (1, 22, 19_997, 5e6, 1e14):
        expected = math.exp(-dof / 2 * math.log1p(2 * t / dof))
        assert significance.f_upper_tail(t, 2, dof) == pytest.approx(expected, rel=1e-8)


def test_critical_values_match_t_table():
    actual = [significance.t_critical(0.95, dof) for dof in (1, 10, 22, 1e9)]
    assert actual == pytest.approx([12.706205, 2.228139, 2.073873, 1.959964], abs=1e-6)


def test_admission_coefficients_minimise_regularised_loss(
    spark, odd_tables, candidates
):
    pdf = candidates.assign(t1=candidates.t1.fillna(candidates.t1.mean())).dropna(
        subset=["l1", "h1"]
    )
    terms = ["intercept", "t1", "l1", "h1"]
    x = pdf.assign(intercept=1)[terms].to_numpy()
    y = ((pdf.dh1 + pdf.dh2 + pdf.dh3) / 3 >= 5).to_numpy()
    coefs = _fit_reference_logistic(x, y)
    objective = (np.logaddexp(0, x @ coefs) - y * (x @ coefs)).sum() + coefs[
        1:
    ] @ coefs[1:] / 2
    expected = [
        (term, coef, objective, len(y), int(y.sum()))
        for term, coef in zip(terms, coefs)
    ]
    assert_rows(
        admission_model.admission_model_coefficients(spark, odd_tables), expected
    )


def test_logistic_fit_matches_mllib_on_separable_classes(spark):
    df = spark.range(300).selectExpr(
        "double(id) AS a", "double(id % 7) AS b", "int(id > 280) AS label"
    )
    estimator = LogisticRegression(
        regParam=1 / 300, standardization=False, tol=1e-14, maxIter=500
    )
    mllib_model = estimator.fit(
        VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    )
    model = LogisticModel.fit(df, ["a", "b"], "label")
    assert model.coefficients == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], rel=1e-3
    )


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_it(spark, label):
    df = spark.range(5).selectExpr("id", f"{label} AS label")
    scored_df = LogisticModel.fit(df, ["id"], "label").transform(df)
    assert_rows(scored_df.drop("id").distinct(), [(label, float(label), label)])


def test_evaluation_uses_saved_training_artifacts(spark, odd_tables, tmp_path):
    scored_pdf = (
        admission_model.admission_model_train(spark, odd_tables, str(tmp_path))
        .toPandas()
        .sort_values("stt")
    )
    x = scored_pdf.assign(one=1)[["one", "t1", "l1", "h1"]].to_numpy()
    train_mask = ~scored_pdf.is_test.to_numpy()
    expected_probs = 1 / (
        1
        + np.exp(
            -x
            @ _fit_reference_logistic(
                x[train_mask], scored_pdf.kqxt.to_numpy()[train_mask]
            )
        )
    )
    assert scored_pdf.is_test.sum() == math.ceil(len(scored_pdf) / 5)
    assert list(scored_pdf.probability) == pytest.approx(expected_probs)
    assert set(scored_pdf.train_accuracy) == {
        (scored_pdf.predicted == scored_pdf.kqxt)[train_mask].mean()
    }

    test_pdf = scored_pdf[scored_pdf.is_test]
    test_accuracy = (test_pdf.predicted == test_pdf.kqxt).mean()
    expected = [
        (
            index,
            len(test_pdf),
            row.stt,
            row.kqxt,
            row.probability,
            row.predicted,
            test_accuracy,
        )
        for index, row in enumerate(test_pdf.itertuples())
    ]
    assert_rows(
        admission_model.admission_model_evaluate(
            spark, "no raw input is needed", str(tmp_path)
        ),
        expected,
    )
    assert_rows(
        admission_model.admission_model_evaluate(
            spark, odd_tables, f"{tmp_path}/nothing stored"
        ),
        expected,
    )


def test_default_store_is_reused_until_input_changes(spark, odd_tables, tmp_path):
    input_dir = tmp_path / "admissions.parquet"
    source_dir = ADMISSIONS.path(odd_tables)
    input_dir.mkdir()
    shutil.copy(f"{source_dir}/part-0.parquet", input_dir)
    initial_df = admission_model.admissions_prepare_once(spark, str(tmp_path))
    assert (
        admission_model.admissions_prepare_once(spark, str(tmp_path)).inputFiles()
        == initial_df.inputFiles()
    )
    shutil.copy(f"{source_dir}/part-1.parquet", input_dir)
    assert (
        admission_model.admissions_prepare_once(spark, str(tmp_path)).count()
        == 2 * initial_df.count()
    )


def test_new_process_loads_dataset_and_model_after_input_is_deleted(
    spark, odd_tables, tmp_path
):
    raw_path = Path(
        shutil.copy(
            f"{ADMISSIONS.path(odd_tables)}/part-0.parquet",
            ADMISSIONS.path(str(tmp_path)),
        )
    )
    prepared_df = admission_model.admissions_prepare_once(spark, str(tmp_path))
    test_count = (
        admission_model.admission_model_train(spark, str(tmp_path))
        .filter("is_test")
        .count()
    )
    raw_path.touch()
    assert (
        admission_model.admissions_prepare_once(spark, str(tmp_path)).inputFiles()
        == prepared_df.inputFiles()
    )
    raw_path.unlink()
    script = f"""
from tallyglass.plans.admissions.admission_model import admission_model_evaluate, admissions_prepare_once
from tallyglass.session import build_session
spark = build_session(local_cores=2, **{ {CHECKPOINT_DIR: get_shared_folder(spark)} })
print(*[job(spark, "{tmp_path}").count() for job in (admissions_prepare_once, admission_model_evaluate)])
"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], timeout=300
    )
    assert list(map(int, stdout.split()[-2:])) == [prepared_df.count(), test_count]


def test_preprocessing_and_regression_handle_high_cardinality_columns(spark):
    df = spark.range(30_003).selectExpr(
        "id",
        "string(id % 10001) AS shop",
        "string(id % 7) AS day",
        "sin(id) AS x",
        "cos(id * id) + id % 7 + x AS y",
    )
    model = LinearModel.fit(df, "y", ["x"], ["day", "shop"])
    actual = model.transform(df).toPandas()
    # Demeaning by shop reduces the fit to a small dense problem with the same residuals.
    demeaned = pd.get_dummies(actual[["y", "x", "day"]], dtype=float).pipe(
        lambda pdf: pdf - pdf.groupby(actual.shop).transform("mean")
    )
    residuals = (
        demeaned.y
        - demeaned.iloc[:, 1:]
        @ np.linalg.lstsq(demeaned.iloc[:, 1:], demeaned.y, rcond=1e-9)[0]
    )
    assert np.abs(actual.y - actual.predicted - residuals).max() < 1e-6

    preprocessor = Preprocessor.fit(df, ["x"], ["day", "shop"])
    names = [name for _, name in sorted(preprocessor.feature_names().collect())]
    sample_df = df.filter("id IN (0, 9999, 10000)")
    for shop, vector in (
        preprocessor.transform(sample_df).select("shop", to_dense("features")).collect()
    ):
        assert [
            name
            for name, value in zip(names, vector, strict=True)
            if value and "shop" in name
        ] == [f"shop={shop}"]
    assert preprocessor.encoder.transform(
        df.selectExpr("'0' AS day", "'unseen' AS shop")
    ).first().positions == [0]


def test_regression_fits_collinear_numeric_features_without_categoricals(spark):
    df = spark.range(50).selectExpr("double(id) AS a", "2 * a AS b", "3 * a + 1 AS y")
    assert (
        LinearModel.fit(df, "y", ["a", "b"])
        .transform(df)
        .filter("abs(y - predicted) > 1e-8")
        .isEmpty()
    )
