"""Tests for selection, cleaning, reshaping and apply operators, checked against pandas where it has an equivalent."""

import math
import operator

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyglass.operators import (
    custom,
    filling,
    grouping,
    reductions,
    reshaping,
    selection,
)
from tallyglass.operators.combining import merge_on_key
from tallyglass.operators.frequencies import crosstab_shares
from tallyglass.operators.matrices import array_profile
from tallyglass.operators.positions import top_rows
from tallyglass.plans.epidemic.reports import parse_report_timestamps
from tallyglass.plans.sales.pivots import pivot_category_by_product, sales_pivot_tables
from tallyglass.settings import configured
from tallyglass.sources.versions import read_published
from tests.support import assert_rows, read_records, get_sample_data_dir, table

NAN = math.nan
ROWS_WITH_MISSING_VALUES = [
    (1.0, NAN, 1, None),
    (2.0, 2.0, 2, None),
    (None, None, 3, None),
    (4.0, 4.0, 4, "x"),
    (5.0, 5.0, 5, ""),
]


@pytest.fixture
def gaps(spark):
    return table(
        spark, "a double, b double, c int, `d.e` string", ROWS_WITH_MISSING_VALUES
    )


@pytest.fixture
def sales(spark):
    rows = [
        ("n", "A", 1),
        ("n", "A", 3),
        ("n", "a", None),
        ("s", "B", 5),
        (None, "A", 7),
        ("s", None, 9),
    ]
    return table(spark, "region string, product string, amount int", rows)


def test_unknown_column_raises_key_error(gaps):
    with pytest.raises(KeyError):
        selection.drop_columns(gaps, ["z"])
    with pytest.raises(KeyError):
        selection.rename_columns(gaps, {"z": "y"})


def test_fill_mean_rounds_half_to_even_only_when_requested(spark):
    df = table(
        spark, "x int, y int, z int", [(2, 2, None), (3, 3, None), (None, None, None)]
    )
    assert_rows(
        filling.fill_mean(df, ["x", "y", "z"], rounded=["y"]).filter("x = 2.5"),
        [(2.5, 2.0, None)],
    )


def test_fill_mode_breaks_ties_by_smallest_value(spark):
    df = table(
        spark,
        "x string, y bigint",
        [("b", 2**60 + 1), ("a", 2**60 + 1), ("c", 2**60), (None, None)],
    )
    assert filling.fill_mode(df, ["x", "y"]).collect()[-1] == ("a", 2**60 + 1)


def test_fill_series_gaps_applies_each_imputation_fallback(spark, either_route):
    series = {("a", "x"): [None, 2, 4, None, 8, 10, None, None]}
    series |= {("b", "x"): [None], ("c", None): [None], ("d", "y"): [1]}
    rows = [
        (*keys, day, value)
        for keys, values in series.items()
        for day, value in enumerate(values)
    ]
    readings_df = table(spark, "site string, land string, day int, x int", rows)
    filled_df = filling.fill_series_gaps(
        readings_df, "x", ["site"], ["day"], ["land"]
    ).filter("x IS NULL")
    expected = [
        ("after", 3.0, 6.0),
        ("around", 6.0, 6.0),
        ("before", 9.0, 6.0),
        ("series", 6.0, 6.0),
        ("peers", 6.0, None),
        ("overall", 5.0, None),
    ]
    assert_rows(filled_df.select("source", "cascade_fill", "simple_fill"), expected)
    constant_filled_df = filling.fill_series_gaps(
        readings_df.filter("site = 'b'"), "x", ["site"], ["day"], ["land"], constant=70
    )
    assert_rows(
        constant_filled_df.select("source", "cascade_fill"), [("constant", 70.0)]
    )


def test_pivot_infers_values_case_sensitively(sales):
    wide_df = reshaping.pivot(sales, ["region"], "product", ["amount"], ["sum"])
    assert wide_df.columns == ["region", "A", "B", "a (2)"]
    assert_rows(wide_df, [("n", 4, None, 0), ("s", None, 5, None)])
    assert_rows(reshaping.pivot(sales, [], "region", ["amount"]), [(2.0, 7.0)])
    assert_rows(
        reshaping.crosstab(sales, "region", "product"), [("n", 2, 0, 1), ("s", 0, 1, 0)]
    )


def test_melt_casts_mixed_types_to_string(sales):
    long_df = reshaping.melt(
        sales.filter("amount = 9"), ["region"], ["product", "amount"]
    )
    assert_rows(long_df, [("s", 0, "product", None), ("s", 1, "amount", "9")])


def test_dedupe_takes_all_values_from_one_row(sales):
    keep_first_df = grouping.dedupe(sales, ["region"], ["amount"], count_name="n")
    assert_rows(keep_first_df, [("n", "A", 1, 3), ("s", "B", 5, 2), (None, "A", 7, 1)])
    keep_last_df = grouping.dedupe(sales, ["region"], ["amount"], keep_last=True)
    assert_rows(keep_last_df, [("n", "a", None), ("s", None, 9), (None, "A", 7)])


RANGE_REDUCTION = reductions.Reduction(
    summarise=lambda values: (values.min(), values.max()),
    merge=lambda left, right: (min(left[0], right[0]), max(left[1], right[1])),
    finish=lambda bounds: int(bounds[1] - bounds[0]),
)


@pytest.mark.parametrize(
    "spread",
    [RANGE_REDUCTION, lambda x: F.max(x) - F.min(x)],
    ids=["in Python", "as an expression"],
)
def test_custom_reduction_with_explicit_return_type(as_if_huge, sales, spread):
    assert_rows(
        reductions.apply_column(sales, ["amount"], spread, "bigint"), [("amount", 5, 8)]
    )
    per_product_df = reductions.apply_column(
        sales, ["amount"], spread, "bigint", by=["product"]
    )
    assert_rows(
        per_product_df,
        [("A", "amount", 3, 6), ("B", "amount", 1, 0), ("a", "amount", 0, None)],
    )


def test_reduction_supports_in_place_merge(spark, as_if_huge):
    count_distinct = reductions.Reduction(summarise=set, merge=operator.ior, finish=len)
    df = spark.range(400).selectExpr("id % 2 AS kind", "id % 50 AS x")
    result_df = reductions.apply_column(
        df, ["x"], count_distinct, "int", by=["kind"], overall=True
    )
    assert_rows(result_df, [(0, "x", 200, 25), (1, "x", 200, 25), (None, "x", 400, 50)])


def test_udfs_receive_none_for_missing_values(gaps):
    transformed_df = (
        gaps.transform(custom.apply_scalar, "b", repr, "shown", "string")
        .transform(
            custom.apply_row,
            ["a", "c"],
            lambda row: [row["c"]] * (row["a"] is None),
            "listed",
            "array<int>",
        )
        .transform(
            custom.apply_expand,
            "c",
            lambda c: divmod(c, 2) if c > 1 else None,
            "half int, rest int",
        )
    )
    result_df = transformed_df.filter("c IN (1, 3)").select(
        "shown", "listed", "half", "rest"
    )
    assert_rows(result_df, [("None", [], None, None), ("None", [3], 1, 1)])


def test_sales_pivots_have_separate_columns_for_each_product(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.1")
    sales_pdf = pd.DataFrame(read_records(data_dir, "takings"))
    assert {"A", "a", "L"} < set(sales_pdf["product"])
    expected_by_category = sales_pdf.pivot_table(
        "amount", "category", "product", ["sum", "mean"], fill_value=0, dropna=False
    )
    expected_by_category = expected_by_category.loc[
        expected_by_category.index.notna(),
        expected_by_category.columns.get_level_values(1).notna(),
    ]
    result_pdf = (
        pivot_category_by_product(spark, data_dir)
        .toPandas()
        .set_index("category")
        .sort_index()
    )
    assert result_pdf.to_numpy() == pytest.approx(expected_by_category.to_numpy())

    sales_pivot_tables(spark, data_dir, str(tmp_path))
    published_pdf = (
        read_published(spark, f"{tmp_path}/region_by_product")
        .toPandas()
        .set_index("sales_region")
        .sort_index()
    )
    expected_by_region = sales_pdf.pivot_table(
        "amount", "sales_region", "product", "sum"
    )
    assert published_pdf.to_numpy() == pytest.approx(
        expected_by_region.to_numpy(), nan_ok=True
    )


def test_crosstab_supports_high_cardinality_columns(spark):
    df = spark.range(10_001).selectExpr("id % 2 AS side", "id AS level")
    cells = [
        (side, level, int(level % 2 == side))
        for side in (0, 1)
        for level in range(10_001)
    ]
    assert_rows(
        crosstab_shares(df, "side", "level"),
        [(side, level, n, n / (5001 - side), n / 1) for side, level, n in cells],
    )


def test_merge_adds_suffixes_to_overlapping_columns(spark):
    merged_df = merge_on_key(
        table(spark, "k int, v int", [(1, 2)]),
        table(spark, "k int, V int, w int", [(1, 3, 4)]),
        ["k"],
    )
    assert merged_df.first().asDict() == {"k": 1, "v_x": 2, "V_y": 3, "w": 4}


def test_top_rows_per_group_with_large_limit(spark, as_if_huge):
    ranked_df = top_rows(
        spark.range(4000).selectExpr("id", "id % 2 AS side"), ["id"], 1500, by=["side"]
    )
    assert_rows(ranked_df, [(i, i % 2, i // 2 + 1) for i in range(3000)])


def test_array_profile_supports_3d_arrays(spark):
    arrays = [[[[1, 2], [3, None]]], [[[1, 2], [3, 4]]], [[[1]], None], [], None]
    profile_df = array_profile(
        table(spark, "cube array<array<array<int>>>", zip(arrays)), "cube"
    )
    shapes = [
        ("1x2x2", False, 2, 8),
        ("2x1x1", True, 1, 1),
        ("0x0x0", False, 1, 0),
        (None, None, 1, 0),
    ]
    assert_rows(profile_df, [("cube", 3, "int", *shape) for shape in shapes])


def test_timestamp_parsing_preserves_local_time_in_dst_gap(spark):
    valid_timestamps = {
        "3/12/2023 2:30": "2023-03-12 02:30:00",
        "2023-03-12 23:59:59.000007": "2023-03-12 23:59:59.000007",
        "03/06/2023": "2023-03-06 00:00:00",
    }
    invalid_timestamps = [
        "2/30/2023",
        "3/6/2023 24:00",
        "3/6/2023 1:02:03",
        "3/6/2023  1:02",
        "3/6/2023 01:02:60",
        " 1:02",
    ]
    expected = [
        (text, timestamp, "parsed") for text, timestamp in valid_timestamps.items()
    ]
    expected += [(text, None, "unreadable") for text in invalid_timestamps] + [
        ("", None, "missing"),
        (None, None, "missing"),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        parsed_df = parse_report_timestamps(
            table(spark, "stamp_text string", [row[:1] for row in expected])
        )
        assert_rows(
            parsed_df.selectExpr("stamp_text", "string(parsed_at)", "status"), expected
        )
