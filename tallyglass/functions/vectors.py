"""Sparse vectors, stored as a struct of ``size``, ascending ``indices`` and the corresponding ``values``."""

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    arrow_udf,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    struct,
    transform,
)

from tallyglass.functions.columns import ColumnLike, as_column, let


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector of length ``size`` from ascending ``indices`` and their ``values``."""
    return struct(
        lit(size).cast("long").alias("size"),
        indices.cast("array<bigint>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def to_dense(vector: ColumnLike) -> Column:
    """Convert a sparse vector to a dense array. Do this as late as possible, since it stores every zero."""

    def densify(sparse: Column) -> Column:
        indices = sparse["indices"]

        def prepend_zeros(index: Column, pos: Column) -> Column:
            num_zeros = index - coalesce(get(indices, pos - 1), lit(-1)) - 1
            return concat(
                array_repeat(lit(0.0), num_zeros.cast("int")),
                F.slice(sparse["values"], pos + 1, 1),
            )

        return flatten(transform(array_append(indices, sparse["size"]), prepend_zeros))

    return let(vector, densify)


def to_mllib(vector: ColumnLike) -> Column:
    """Convert a sparse vector struct to an MLlib sparse vector for use with estimators."""

    # No built-in function constructs a VectorUDT from its fields, so use an identity Arrow UDF to change the type.
    @arrow_udf(VectorUDT())
    def to_vector_udt(fields: pa.Array) -> pa.Array:
        return fields

    field_columns = [as_column(vector)[name] for name in ("size", "indices", "values")]
    return to_vector_udt(
        struct(lit(0), *field_columns).cast(VectorUDT.sqlType().toNullable())
    )
