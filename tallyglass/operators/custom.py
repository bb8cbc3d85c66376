"""Apply user-defined Python functions (UDFs) to each row of a DataFrame.

UDFs are much slower than built-in expressions, so use them only for logic that built-ins cannot express.
Values are transferred in Arrow batches, and missing values are passed as ``None``.
"""

from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyglass.functions.missing import nan_to_null


def _make_row_udf(
    function: Callable[..., Any], result_type: DataType
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``function`` on each row, with one argument per input column."""
    arrow_type = to_arrow_type(result_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *[column.to_pylist() for column in columns])),
            arrow_type,
            from_pandas=True,
        )

    return arrow_udf(apply_to_batch, result_type)


def apply_scalar(
    df: DataFrame,
    column: str,
    function: Callable[[Any], Any],
    name: str,
    result_type: str,
) -> DataFrame:
    """Add a column by applying ``function`` to each value of ``column``."""
    return df.withColumn(
        name,
        _make_row_udf(function, DataType.fromDDL(result_type))(nan_to_null(df, column)),
    )


def apply_row(
    df: DataFrame,
    columns: Sequence[str],
    function: Callable[[dict[str, Any]], Any],
    name: str,
    result_type: str,
) -> DataFrame:
    """Add a column by applying ``function`` to a dictionary of each row's values in ``columns``."""
    names = list(columns)
    row_udf = _make_row_udf(
        lambda *values: function(dict(zip(names, values))),
        DataType.fromDDL(result_type),
    )
    return df.withColumn(name, row_udf(*[nan_to_null(df, column) for column in names]))


def apply_expand(
    df: DataFrame, column: str, function: Callable[[Any], tuple | None], schema: str
) -> DataFrame:
    """Apply ``function`` to ``column`` and expand each tuple into ``schema``'s columns. ``None`` gives all nulls."""
    expanded = df.withColumn(
        "_expanded",
        _make_row_udf(function, DataType.fromDDL(schema))(nan_to_null(df, column)),
    )
    return expanded.select("*", "_expanded.*").drop("_expanded")
