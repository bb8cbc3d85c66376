"""Tests for distributed matrix multiplication, using NumPy as the reference."""

import numpy as np
import pytest

from tallyglass.operators.products import RowMatrix
from tests.support import assert_rows, get_physical_plan, count_shuffled_rows, table


def matrix(spark, values: np.ndarray, labels=None) -> RowMatrix:
    element_type = "double" if values.dtype == float else "int"
    rows = zip(range(len(values)) if labels is None else labels, values.tolist())
    return RowMatrix.of(
        table(spark, f"label bigint, x array<{element_type}>", rows).repartition(3),
        "label",
        "x",
    )


def entries(values: np.ndarray, labels) -> list[tuple]:
    return [
        (label, j, entry)
        for label, row in zip(labels, values.tolist())
        for j, entry in enumerate(row)
    ]


@pytest.mark.parametrize(
    ("shape", "side"),
    [
        ((37, 23, 19), 5),
        ((37, 23, 19), 19),
        ((6, 4, 3), 1),
        ((9, 8, 7), 1024),
        ((3, 200, 2), 8),
    ],
)
def test_product_matches_numpy_for_any_block_size(spark, as_if_huge, shape, side):
    rng, (num_rows, inner_dim, num_cols) = np.random.default_rng(0), shape
    left = rng.integers(-9, 9, (num_rows, inner_dim))
    right = rng.normal(size=(inner_dim, num_cols))
    labels = [(-3) ** i for i in range(num_rows)]
    product_df = matrix(spark, left, labels).times(matrix(spark, right), side)
    assert not any(
        operator in get_physical_plan(product_df)
        for operator in ("Join", "Cartesian", "Broadcast")
    )
    assert_rows(product_df, entries(left @ right, labels))


def test_small_right_matrix_avoids_shuffling_left_matrix(spark):
    right = np.random.default_rng(1).normal(size=(3, 5))
    left = RowMatrix.of(
        spark.range(100).selectExpr("id", "array(id, 1, -id) AS x"), "id", "x"
    )
    product_df = left.times(matrix(spark, right), block_side=6)
    assert "Exchange" not in get_physical_plan(product_df)
    assert_rows(
        product_df,
        entries(np.array([[i, 1, -i] for i in range(100)]) @ right, range(100)),
    )


def test_block_multiplication_shuffles_fewer_rows_than_cartesian_product(
    spark, as_if_huge
):
    square_matrix = RowMatrix.of(
        spark.range(120).selectExpr("id", "array_repeat(1, 120) AS x"), "id", "x"
    )
    assert (
        count_shuffled_rows(square_matrix.times(square_matrix, block_side=40))
        == 2 * 120 * 3 * 3
    )


def test_products_can_be_chained_with_from_entries(spark, either_route):
    entries_df = table(
        spark, "i int, j int, entry int", [(0, 2, 1), (0, 2, 2), (2, 0, -1), (2, 1, 4)]
    )
    mat = RowMatrix.from_entries(entries_df, 3, 3)
    dense = np.array([[0.0, 0, 3], [0, 0, 0], [-1, 4, 0]])
    assert_rows(
        RowMatrix.from_entries(mat.times(mat), 3, 3).times(mat),
        entries(dense @ dense @ dense, range(3)),
    )


def test_rejects_incompatible_or_malformed_matrices(spark, either_route):
    left = matrix(spark, np.ones((2, 3)))
    with pytest.raises(ValueError, match="3 columns .* 2 rows"):
        left.times(left)
    for labels in ([0, 1, 1], [1, 2, 3]):
        with pytest.raises(ValueError, match="labelled 0, 1"):
            left.times(matrix(spark, np.ones((3, 1)), labels))
    for rows in ([(0, [1]), (1, [1, 2])], [(0, None)], [(None, [1])]):
        with pytest.raises(ValueError, match="as many cells"):
            RowMatrix.of(table(spark, "i int, x array<int>", rows), "i", "x")
