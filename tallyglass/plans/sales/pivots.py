"""Sales pivot tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, get, lit, posexplode, when

from tallyglass.functions.columns import as_column, array_literal
from tallyglass.functions.strings import map_values
from tallyglass.operators.reshaping import pivot, pivot_levels
from tallyglass.session import run_concurrently
from tallyglass.sources.tables import Table
from tallyglass.sources.versions import publish
from tallyglass.workspace import new_scratch_path

TAKINGS = Table(
    "takings",
    "sold_on date, sales_region string, product string, category string, "
    "amount bigint, quantity bigint, discount bigint",
)
REGION_COLUMNS = {"North": "north", "South": "south", "East": "east", "West": "west"}
PRODUCT_COLUMNS = {"A": "a", "B": "b"}


def _bucket_categories(column: str, mapping: Mapping[str, str], default: str) -> Column:
    """Map values to pivot levels, using ``default`` for unmapped non-null values to keep the pivot schema fixed."""
    return when(
        col(column).isNotNull(), coalesce(map_values(column, mapping), lit(default))
    )


def _pivot_by_region(sales: DataFrame, index: Sequence[str]) -> DataFrame:
    bucketed_df = sales.withColumn(
        "level", _bucket_categories("sales_region", REGION_COLUMNS, "other_regions")
    )
    return pivot(
        bucketed_df,
        index,
        "level",
        ["amount"],
        ["sum"],
        [*REGION_COLUMNS.values(), "other_regions"],
    )


def _write_pivot_and_read_cells(
    sales: DataFrame, folder: str, name: str, index: str, column: str, with_mean: bool
) -> DataFrame:
    """Pivot on every distinct value of ``column``, write the wide table, and read it back in long format."""
    labels = pivot_levels(sales, [index], column)
    aggregates = ["sum", "mean"] if with_mean else ["sum"]
    wide_df = publish(
        pivot(sales, [index], column, ["amount"], aggregates, labels),
        f"{folder}/{name}",
    )
    index_column, *value_columns = map(as_column, wide_df.columns)
    totals = array(*value_columns[: len(labels)])
    means = array(*value_columns[len(labels) :])
    long_df = wide_df.select(
        index_column.cast("string").alias("row_label"),
        means.cast("array<double>").alias("means"),
        posexplode(totals.cast("array<bigint>")).alias("place", "total"),
    )
    return long_df.select(
        lit(name).alias("pivot_name"),
        "row_label",
        get(array_literal(labels, "string"), "place").alias("column_label"),
        expr("place + 1 AS column_no"),
        "total",
        get("means", "place").alias("mean"),
    )


def sales_pivot_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the region-by-product (sum) and day-by-region (sum and mean) pivots, and return them in long format."""
    write_pivot = partial(
        _write_pivot_and_read_cells,
        TAKINGS.read(spark, data_dir),
        out_dir or new_scratch_path(spark, "sales-pivots"),
    )
    by_product, by_region = run_concurrently(
        spark,
        lambda: write_pivot(
            "region_by_product", "sales_region", "product", with_mean=False
        ),
        lambda: write_pivot("day_by_region", "sold_on", "sales_region", with_mean=True),
    )
    return by_product.union(by_region)


def pivot_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales with one row per day and one column per region."""
    return _pivot_by_region(TAKINGS.read(spark, data_dir), ["sold_on"])


def pivot_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales across all dates as a single row, with one column per region."""
    return _pivot_by_region(TAKINGS.read(spark, data_dir), [])


def pivot_category_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean sales by category, pivoted on every distinct product, filling empty cells with 0."""
    return pivot(
        TAKINGS.read(spark, data_dir),
        ["category"],
        "product",
        ["amount"],
        ["sum", "mean"],
        fill=0,
    )


def pivot_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and mean of three measures by day and region, pivoted on product, filling empty cells with 0."""
    sales = TAKINGS.read(spark, data_dir).withColumn(
        "level", _bucket_categories("product", PRODUCT_COLUMNS, "rest")
    )
    measures = ["amount", "quantity", "discount"]
    levels = [*PRODUCT_COLUMNS.values(), "rest"]
    return pivot(
        sales,
        ["sold_on", "sales_region"],
        "level",
        measures,
        ["sum", "mean"],
        levels,
        fill=0,
    )
