"""Test helpers for building small DataFrames and comparing results with expected rows or reference SQL."""

import math
import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tallyglass import settings
from tallyglass.session import create_local_dataframe

# Low thresholds force small tables onto the large-scale code paths: split groups, salted joins and no broadcast.
LARGE_SCALE_CONFIG = {
    settings.GROUP_ROW_LIMIT: "3",
    settings.BROADCAST_BYTE_LIMIT: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


def get_sample_data_dir(scale: str = "sf0.001") -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    column_names = DataType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a small Parquet table as dictionaries, converting NaN to ``None``."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [
        {column: None if value != value else value for column, value in row.items()}
        for row in rows
    ]


def run_selected(request, check: Callable[[str], None]) -> dict[str, Future]:
    """Run ``check`` concurrently on the ``name`` parameter of each selected test that uses the requesting fixture.

    Queries on small tables are dominated by planning time and leave most cores idle. Each test reports
    its own result from its completed future.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in dict.fromkeys(names)}


def _is_close(one, other) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot misalign the compared rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _spark_type(sql_type) -> str:
    name = str(sql_type).lower()
    if name.endswith("[]"):
        return f"array<{_spark_type(name[:-2])}>"
    return {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}.get(
        name, name
    )


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match DuckDB's result for ``query`` over the same tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = conn.sql(query)
        assert (
            list(zip(expected.columns, map(_spark_type, expected.types)))
            == actual_df.dtypes
        )
        assert_rows(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    row_count = 0
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == "ShuffleExchangeExec":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
    return row_count
