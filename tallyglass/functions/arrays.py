"""Vector and matrix operations on array columns. A matrix is stored as an array of rows.

Indices are 0-based, negative indices count from the end, and a null operand produces a null element.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    greatest,
    lit,
    sequence,
    sqrt,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType

from tallyglass.functions.columns import ColumnLike, as_column, array_literal, let

Operand = ColumnLike | float
BinaryOperation = Callable[[Column, Column], Column]


def _array_size_or_zero(array: Column) -> Column:
    return coalesce(array_size(array), lit(0))


def indices_where(array: ColumnLike, predicate: Callable[[Column], Column]) -> Column:
    """Return the indices of the elements that satisfy ``predicate``, in ascending order."""
    return array_compact(
        transform(
            as_column(array), lambda element, index: when(predicate(element), index)
        )
    )


def rank_and_element_type(data_type: DataType) -> tuple[int, DataType]:
    """Return an array type's number of dimensions and its innermost element type."""
    rank = 0
    while isinstance(data_type, ArrayType):
        rank, data_type = rank + 1, data_type.elementType
    return rank, data_type


def matrix_shape(matrix: ColumnLike) -> dict[str, Column]:
    """Return the ``height``, ``width`` (longest row) and ``n_elements`` of a possibly ragged matrix."""
    matrix = as_column(matrix)
    row_lengths = transform(matrix, _array_size_or_zero)
    return {
        "height": array_size(matrix),
        "width": array_max(array_append(row_lengths, 0)),
        "n_elements": total(row_lengths, "int"),
    }


def has_shape(matrix: ColumnLike, height: int, width: int) -> Column:
    """Check that a matrix has exactly this shape and contains no nulls. Never returns null."""
    matrix = as_column(matrix)
    # For an absent value, array_contains returns null instead of false if and only if the array contains a
    # null. This detects nulls in compiled code, whereas a lambda would be interpreted per element.
    has_no_nulls = array_contains(array_remove(flatten(matrix), 0), 0).isNotNull()
    return (
        (_array_size_or_zero(matrix) == height)
        & forall(matrix, lambda row: _array_size_or_zero(row) == width)
        & has_no_nulls
    )


def elementwise(left: ColumnLike, operation: BinaryOperation, right: Operand) -> Column:
    """Combine an array element-wise with a scalar or another array, e.g. ``elementwise("a", operator.add, 2)``."""
    if isinstance(right, (int, float)):
        return transform(
            as_column(left), lambda element: operation(element, lit(right))
        )
    return zip_with(as_column(left), as_column(right), lambda x, y: operation(x, y))


def square_root(array: ColumnLike) -> Column:
    """Compute the element-wise square root. Negative elements become null."""
    return transform(
        as_column(array), lambda element: when(element >= 0, sqrt(element))
    )


def compare(left: ColumnLike, comparison: BinaryOperation, right: Operand) -> Column:
    """Return an element-wise boolean mask, e.g. ``compare("a", operator.gt, "b")``. Null elements compare as false."""
    return elementwise(left, lambda x, y: coalesce(comparison(x, y), lit(False)), right)


def select_by_mask(
    mask: ColumnLike, if_true: ColumnLike, if_false: ColumnLike
) -> Column:
    """Select elements from ``if_true`` where the mask is true, and from ``if_false`` otherwise."""
    pairs = zip_with(
        as_column(if_true), as_column(if_false), lambda x, y: F.array(x, y)
    )
    return zip_with(
        as_column(mask),
        pairs,
        lambda condition, pair: when(condition, pair[0]).otherwise(pair[1]),
    )


def update_where(
    array: ColumnLike, predicate: BinaryOperation, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the elements that satisfy ``predicate(element, index)``."""
    return transform(
        as_column(array),
        lambda element, index: when(predicate(element, index), func(element)).otherwise(
            element
        ),
    )


def take_slice(array: ColumnLike, start: int = 0, stop: int | None = None) -> Column:
    """Return ``array[start:stop]`` with Python slice semantics."""
    array = as_column(array)
    length = array_size(array)

    def resolve_index(index: int) -> Column:
        return lit(index) if index >= 0 else greatest(length + index, lit(0))

    end = length if stop is None else resolve_index(stop)
    return F.slice(
        array, resolve_index(start) + 1, greatest(end - resolve_index(start), lit(0))
    )


def take_element(array: ColumnLike, index: int) -> Column:
    """Return the vector element or matrix row at ``index``, or null if it is out of bounds."""
    return try_element_at(as_column(array), lit(index + 1 if index >= 0 else index))


def take_column(matrix: ColumnLike, index: int) -> Column:
    """Return the matrix column at ``index``."""
    return transform(as_column(matrix), lambda row: take_element(row, index))


def take_block(
    matrix: ColumnLike, rows: tuple[int, int | None], columns: tuple[int, int | None]
) -> Column:
    """Return the submatrix selected by ``(start, stop)`` row and column slices."""
    return transform(take_slice(matrix, *rows), lambda row: take_slice(row, *columns))


def reshape(vector: ColumnLike, shape: Sequence[int]) -> Column:
    """Reshape a flat array in row-major order. Returns null if its length doesn't match ``shape``."""

    def split_into_chunks(array: Column, num_chunks: int, chunk_size: int) -> Column:
        starts = sequence(lit(1), lit(num_chunks * chunk_size), lit(chunk_size))
        return let(
            array,
            lambda values: transform(
                starts, lambda start: F.slice(values, start, chunk_size)
            ),
        )

    cumulative_sizes = [1]
    for size in shape:
        cumulative_sizes.append(cumulative_sizes[-1] * size)
    vector = result = as_column(vector)
    for axis in range(len(shape) - 1, 0, -1):
        result = split_into_chunks(result, cumulative_sizes[axis], shape[axis])
    return when(array_size(vector) == cumulative_sizes[-1], result)


def transpose(matrix: ColumnLike) -> Column:
    """Transpose a matrix. The input width is taken from its first row."""

    def swap_axes(rows: Column) -> Column:
        return transform(
            get(rows, 0), lambda _, index: transform(rows, lambda row: get(row, index))
        )

    return let(matrix, swap_axes)


def concat_arrays(*arrays: ColumnLike) -> Column:
    """Concatenate arrays in order."""
    return concat(*map(as_column, arrays))


def stack_rows(*vectors: ColumnLike) -> Column:
    """Stack vectors as the rows of a matrix. Returns null if any vector is null."""
    stacked = F.array(*map(as_column, vectors))
    return when(forall(stacked, lambda row: row.isNotNull()), stacked)


def total(array: ColumnLike, sum_type: str = "double") -> Column:
    """Sum the elements left to right as ``sum_type``. Returns null if any element is null."""
    return aggregate(
        as_column(array), lit(0).cast(sum_type), lambda acc, element: acc + element
    )


def row_sums(matrix: ColumnLike, sum_type: str = "double") -> Column:
    """Sum each row of a matrix."""
    return transform(as_column(matrix), lambda row: total(row, sum_type))


def column_sums(matrix: ColumnLike, sum_type: str = "double") -> Column:
    """Sum each column of a matrix."""
    matrix = as_column(matrix)
    zeros = array_repeat(lit(0).cast(sum_type), _array_size_or_zero(get(matrix, 0)))
    return aggregate(
        matrix, zeros, lambda acc, row: zip_with(acc, row, lambda x, y: x + y)
    )


def dot(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the dot product of two vectors in double precision."""
    return total(
        zip_with(as_column(left), as_column(right), lambda x, y: x.cast("double") * y)
    )


def argmax(array: ColumnLike) -> Column:
    """Return the index of the first occurrence of the maximum."""
    array = as_column(array)
    return (array_position(array, array_max(array)) - 1).cast("int")


def nonzero(array: ColumnLike) -> Column:
    """Return the indices of the nonzero elements, in ascending order."""
    return indices_where(array, lambda element: element != 0)


def one_hot(index: ColumnLike, width: int, element_type: str = "float") -> Column:
    """One-hot encode ``index`` as ``width`` elements. It must be less than ``width``; -1 returns all zeros."""
    template = array_literal([0] * (width - 1) + [1] + [0] * width, element_type)
    return F.slice(template, width - as_column(index).cast("int"), width)


def one_hot_label(label: ColumnLike, num_classes: int) -> Column:
    """One-hot encode a class label. Returns null for labels outside ``[0, num_classes - 1]``."""
    return when(
        as_column(label).between(0, num_classes - 1), one_hot(label, num_classes)
    )


def nested_shape(array: ColumnLike, rank: int) -> dict[str, Column]:
    """Return ``shape`` (e.g. ``28x28``), ``is_ragged`` and ``n_elements`` for an array of any rank.

    Each dimension is sized by its longest subarray; null subarrays count as empty. All three are null for a null array.
    """
    array = level = as_column(array)
    dims = [array_size(array)]
    is_ragged = lit(False)
    for _ in range(rank - 1):
        lengths = transform(level, _array_size_or_zero)
        dims.append(coalesce(array_max(lengths), lit(0)))
        is_ragged |= array_size(array_distinct(lengths)) > 1
        level = flatten(array_compact(level))
    stats = {
        "shape": concat_ws("x", *dims),
        "is_ragged": is_ragged,
        "n_elements": array_size(level),
    }
    return {name: when(array.isNotNull(), stat) for name, stat in stats.items()}
