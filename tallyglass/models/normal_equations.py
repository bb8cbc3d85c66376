"""Conjugate gradient least squares on grouped sums, for a few numeric features and any number of categories.

One aggregation reduces the rows to the entries of the normal equations: a small dense block for the intercept and
numeric features, a row per category, and a count for each pair of co-occurring categories. Only the dense block is
collected to the driver. The remaining entries and the solution stay in DataFrames.

If the measured size of the entries is small, a single task solves the system in memory. Otherwise the solver vectors
are also a DataFrame, and each iteration is a join and an aggregation. Both paths run the same algorithm, which needs
one reduction per iteration (Chronopoulos and Gear, 1989) and converges even though indicator variables are collinear.
"""

from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyglass import settings
from tallyglass.models.categories import CategoryTable
from tallyglass.models.grouped_sums import KEY, OTHER_KEY, normal_equations
from tallyglass.models.preprocessing import Scaler
from tallyglass.operators.joins import estimate_broadcast_bytes, join_sized_lookup
from tallyglass.workspace import create_rolling_store, materialize_with_metrics

# Convergence threshold for the root mean square of the per-category mean residuals.
_TOLERANCE = 1e-10
# Linear combinations of numeric features are treated as constant if their variance is this small relative to the max.
_SINGULARITY_THRESHOLD = 1e-11

# Solver vectors keyed by name: either in-memory arrays or DataFrame columns.
_Vectors = dict[str, Any]


class Solution(NamedTuple):
    """The fitted scaler, ``dense`` coefficients (intercept first), category effects, and mean effect per column."""

    scaler: Scaler
    dense: list[float]
    effects: CategoryTable
    mean_effects: list[float]


class _InnerProducts(NamedTuple):
    """Inner products, over all categories, of the preconditioned residual ``z`` (residual / row count) with the
    residual (``energy``), with ``A @ z`` (``curvature``), and with each dense feature's sums (``coupling``).
    """

    energy: float
    curvature: float
    coupling: np.ndarray


class _DenseBlock(NamedTuple):
    """The dense block in its eigenbasis, with eigenvectors in ``axes`` and eigenvalues in ``diagonal``."""

    axes: np.ndarray
    diagonal: np.ndarray
    right: np.ndarray
    rows: float

    @classmethod
    def of(cls, gram: np.ndarray) -> "_DenseBlock":
        """Build the block from the features' Gram matrix, augmented with the right-hand side as its last column."""
        eigvals, eigvecs = np.linalg.eigh(gram[:, :-1])
        is_nonzero = eigvals > _SINGULARITY_THRESHOLD * eigvals.max()
        return cls(
            eigvecs[:, is_nonzero],
            eigvals[is_nonzero],
            gram[:, -1] @ eigvecs[:, is_nonzero],
            gram[0, 0],
        )

    def given(self, coupling: np.ndarray) -> np.ndarray:
        """Solve for the dense coefficients given the coupling term from the category effects."""
        return self.axes @ ((self.right - coupling @ self.axes) / self.diagonal)


def fit_least_squares(
    df: DataFrame, target: str, numeric: Sequence[str], categorical: Sequence[str]
) -> Solution:
    """Regress the standardised ``target`` on an intercept, imputed and scaled numeric features, and categories."""
    scaler, gram, entries, size_bytes = normal_equations(
        df, [*numeric, target], categorical
    )
    sum_cols = [f"sum{i}" for i in range(1 + len(numeric))]
    dense = _DenseBlock.of(gram[:-1])
    entries = entries.withColumnRenamed(f"sum{len(sum_cols)}", "target")

    def solve_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            yield _solve_conjugate_gradient(
                dense, _InMemory(pa.concat_batches(all_batches), sum_cols)
            )

    if size_bytes <= settings.broadcast_byte_limit(df.sparkSession) or not categorical:
        schema = ", ".join(
            [
                "place int, category string",
                *[f"{name} double" for name in [*sum_cols, "value"]],
            ]
        )
        solution_df = entries.coalesce(1).mapInArrow(solve_in_memory, schema)
    else:
        solution_df = _solve_conjugate_gradient(
            dense, _DistributedVectors(entries, sum_cols)
        )
    effect_sum_exprs = [
        f"sum(if(place = {i}, sum0 * value, 0))" for i in range(len(categorical))
    ]
    effects, metrics = CategoryTable.store(
        solution_df.selectExpr("*", "bigint(sum0) AS rows"),
        categorical,
        coupling=_build_sums_array([f"sum({name} * value)" for name in sum_cols]),
        shares=_build_sums_array(effect_sum_exprs),
    )
    mean_effects = [
        effect_sum / max(float(dense.rows), 1) for effect_sum in metrics["shares"]
    ]
    return Solution(
        scaler,
        dense.given(np.array(metrics["coupling"])).tolist(),
        effects,
        mean_effects,
    )


def _build_sums_array(sum_exprs: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'ifnull({expr}, 0D)' for expr in sum_exprs)})")


def _solve_conjugate_gradient(
    dense: _DenseBlock, categories: "_InMemory | _InTables"
) -> pa.RecordBatch | DataFrame:
    """Solve with Jacobi (diagonal) preconditioning and return each category with its effect as ``value``."""
    dense_state, alpha, gamma = _initialize_vectors(dense.right, 0.0), np.inf, np.inf
    for _ in range(100 + 10 * (categories.count + len(dense.right))):
        preconditioned = dense_state["guess"] = dense_state["residual"] / dense.diagonal
        inner_products = categories.multiply(dense.axes @ preconditioned)
        dense_state["image"] = (
            dense_state["residual"] + inner_products.coupling @ dense.axes
        )
        prev_gamma = gamma
        gamma = inner_products.energy + preconditioned @ dense_state["residual"]
        beta = gamma / prev_gamma
        curvature = (
            inner_products.curvature
            + preconditioned @ dense_state["image"]
            - beta * gamma / alpha
        )
        if gamma <= _TOLERANCE**2 * dense.rows or curvature <= 0:
            return categories.solution()
        alpha = gamma / curvature
        dense_state, categories.vectors = (
            _update_vectors(state, float(alpha), float(beta))
            for state in (dense_state, categories.vectors)
        )
    raise ArithmeticError("The least-squares fit did not converge.")


def _initialize_vectors(rhs: Any, zero: Any) -> _Vectors:
    return {"value": zero, "residual": rhs, "direction": zero, "direction_image": zero}


def _update_vectors(vectors: _Vectors, alpha: float, beta: float) -> _Vectors:
    direction = vectors["guess"] + beta * vectors["direction"]
    direction_matvec = vectors["image"] + beta * vectors["direction_image"]
    return {
        "value": vectors["value"] + alpha * direction,
        "residual": vectors["residual"] - alpha * direction_matvec,
        "direction": direction,
        "direction_image": direction_matvec,
    }


class _InMemory:
    """The categorical part of the normal equations and solver vectors, held as in-memory arrays."""

    def __init__(self, entries: pa.RecordBatch, sum_cols: list[str]):
        def concat_keys(batch: pa.RecordBatch, key_cols: list[str]) -> pa.Array:
            return pc.binary_join_element_wise(
                *[batch[name].cast(pa.string()) for name in key_cols], ":"
            )

        marginals, pairs = (
            entries.filter(predicate(entries["other_place"]))
            for predicate in (pc.is_null, pc.is_valid)
        )
        encoded = concat_keys(marginals, KEY).dictionary_encode()
        self._keys = marginals.select(KEY).take(
            np.unique(encoded.indices, return_index=True)[1]
        )
        self._sums = {
            name: np.bincount(encoded.indices, marginals[name]) for name in sum_cols
        }
        src, dst = (
            pc.index_in(concat_keys(pairs, key), encoded.dictionary).to_numpy()
            for key in (KEY, OTHER_KEY)
        )
        self._ends = (np.append(src, dst), np.append(dst, src))
        self._shared = np.tile(pairs["sum0"], 2)
        self.count = len(self._keys)
        self.vectors = _initialize_vectors(
            np.bincount(encoded.indices, marginals["target"]), np.zeros(self.count)
        )

    def multiply(self, dense_preconditioned: np.ndarray) -> _InnerProducts:
        """Store the preconditioned residual (``guess``) and its product with the full system matrix (``image``)."""
        residual = self.vectors["residual"]
        feature_sums = np.array(list(self._sums.values()))
        preconditioned = residual / feature_sums[0]
        off_diagonal = np.bincount(
            self._ends[0], self._shared * preconditioned[self._ends[1]], self.count
        )
        matvec = residual + off_diagonal + dense_preconditioned @ feature_sums
        self.vectors |= {"guess": preconditioned, "image": matvec}
        return _InnerProducts(
            preconditioned @ residual,
            preconditioned @ matvec,
            feature_sums @ preconditioned,
        )

    def solution(self) -> pa.RecordBatch:
        """Return each category with its feature sums and fitted effect (``value``)."""
        keys = {name: self._keys[name] for name in KEY}
        return pa.record_batch(keys | self._sums | {"value": self.vectors["value"]})


class _DistributedVectors:
    """Distributed counterpart of ``_InMemory``: a DataFrame with one row per category, materialized each iteration."""

    def __init__(self, entries: DataFrame, sum_cols: list[str]):
        pairs = entries.filter("other_place IS NOT NULL").selectExpr(
            *KEY, *OTHER_KEY, "sum0 AS shared"
        )
        self._links = pairs.union(pairs.select(*OTHER_KEY, *KEY, "shared"))
        self._sums = sum_cols
        self._store = create_rolling_store(entries.sparkSession)
        marginals = entries.filter("other_place IS NULL").groupBy(KEY)
        totals_df = marginals.agg(
            *[F.sum(name).alias(name) for name in [*sum_cols, "target"]]
        )
        size_bytes = F.sum(estimate_broadcast_bytes(totals_df.select(*KEY, "target")))
        self._table, metrics = materialize_with_metrics(
            totals_df, self._store, count=count("*"), size=size_bytes
        )
        self.count = metrics["count"]
        self._guess_bytes = metrics["size"] or 0
        self.vectors = _initialize_vectors(col("target"), lit(0.0))

    def multiply(self, dense_preconditioned: np.ndarray) -> _InnerProducts:
        """Store the preconditioned residual (``guess``) and its product with the full system matrix (``image``)."""
        updated_df = self._table.withColumns(self.vectors).withColumn(
            "guess", F.expr("residual / sum0")
        )
        preconditioned_df = updated_df.select(*KEY, "guess").toDF(*OTHER_KEY, "guess")
        joined_df = join_sized_lookup(
            self._links, preconditioned_df, OTHER_KEY, self._guess_bytes
        )
        off_diagonal_df = joined_df.groupBy(KEY).agg(
            F.expr("sum(shared * guess) AS pull")
        )
        dense_terms = [
            col(name) * factor
            for name, factor in zip(self._sums, dense_preconditioned.tolist())
        ]
        matvec = sum(dense_terms, F.expr("residual + ifnull(pull, 0)"))
        self._table, metrics = materialize_with_metrics(
            updated_df.join(off_diagonal_df, KEY, "left")
            .withColumn("image", matvec)
            .drop("pull"),
            self._store,
            products=_build_sums_array(
                [f"sum(guess * {name})" for name in ["residual", "image", *self._sums]]
            ),
        )
        self.vectors = {name: col(name) for name in [*self.vectors, "guess", "image"]}
        return _InnerProducts(
            *metrics["products"][:2], np.array(metrics["products"][2:])
        )

    def solution(self) -> DataFrame:
        """Return each category with its feature sums and fitted effect (``value``)."""
        return self._table.select(*KEY, *self._sums, "value")
