"""Tests for column functions, covering edge cases and parity with Python and NumPy."""

import csv
import io
import math
import operator
import re
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, reverse, size, struct
from pyspark.sql.types import ArrayType, DoubleType

from tallyglass.functions import arrays, dates, missing, scoring, strings, tokens
from tests.support import table

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column, values, data_type="string") -> list:
    """Evaluate a column expression for each input value, supplied as column ``x``."""
    return [
        row[0]
        for row in table(spark, f"x {data_type}", [(value,) for value in values])
        .select(column)
        .collect()
    ]


def test_missing_split_part_or_regex_match_returns_null(spark):
    second_part = strings.split_to_columns("x", ["a", "b"], "|")["b"]
    assert evaluate(spark, second_part, ["p| q|r", "p|", "p", None]) == [
        " q",
        "",
        None,
        None,
    ]
    groups = strings.extract_groups("x", r"(\D)(\d\d)(\d\d)", ["sex", "from", "to"])
    assert evaluate(
        spark,
        strings.concat_strings([groups["from"], groups["to"]], "-"),
        ["m0612", "m"],
    ) == ["06-12", None]


def test_unknown_values_are_nulled_by_map_and_preserved_by_replace(spark):
    mapping = {"male": "M", "gone": None}
    assert evaluate(
        spark, strings.map_values("x", mapping), ["male", "Male", None]
    ) == ["M", None, None]
    assert evaluate(
        spark, strings.replace_values("x", mapping), ["male", "Male", "gone"]
    ) == ["M", "Male", None]
    assert evaluate(spark, missing.replace_sentinels("x", ["-"]), ["-", "-5"]) == [
        None,
        "-5",
    ]


def test_strip_non_ascii_replaces_runs_with_placeholder(spark):
    assert evaluate(spark, strings.strip_non_ascii("x", "$"), ["Miééky 🙂"]) == [
        "Mi$ky $"
    ]


def test_normalize_units_converts_pounds_to_truncated_kilograms(spark):
    kilograms = strings.normalize_units("x", "kgs", {"lbs": 2.205})
    assert evaluate(spark, kilograms, ["154.89lbs", "70.5kgs", "70 kgs", "lbs"]) == [
        70,
        70.5,
        None,
        None,
    ]


def test_format_decimal_avoids_scientific_notation(spark):
    numbers = [7.0, 17.5, 1e7, -1.2345678e7, 12345678.9, 7.5e-5, -1e-4, 1e21, 0.0]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate(spark, strings.format_decimal("x"), numbers, "double") == expected


def test_parse_dates_requires_exact_format_match(spark):
    texts = [
        "2/29/2024",
        "02/09/2023",
        "2023-02-09",
        "9 Feb 2023",
        "2/29/2023",
        "2023-2-9",
        "0000-01-01",
        "2/9/2023 ",
    ]
    parsed = evaluate(
        spark, dates.parse_dates("x", ["M/d/yyyy", "yyyy-MM-dd", "d MMM yyyy"]), texts
    )
    assert parsed == [
        date(2024, 2, 29),
        *[date(2023, 2, 9)] * 3,
        None,
        None,
        None,
        None,
    ]


def test_weighted_score_preserves_summation_order_at_boundary(spark):
    marks = [8.1, 7.9, 8.3, 7.7, 8.2, 7.6, 8.4, 7.5]
    weights = [2, 1, 1, 1, 2, 1, 1, 1]
    expected = 0.0
    for mark, weight in zip(marks, weights):
        expected += mark * weight
    score = scoring.weighted_score([col("x")[i] for i in range(8)], weights)
    assert evaluate(spark, score, [marks], "array<double>") == [expected / 10]


def test_binning_respects_closed_side(spark):
    values = [-1.0, 0.0, 3.0, 5.0, 6.0, None, math.nan]

    def assign_bins(**options):
        return evaluate(
            spark, scoring.bin_index("x", [0, 3, 5], **options), values, "double"
        )

    assert assign_bins() == [None, None, 0, 1, None, None, None]
    assert assign_bins(include_lowest=True) == [None, 0, 0, 1, None, None, None]
    assert assign_bins(closed="left") == [None, 0, 1, None, None, None, None]
    assert evaluate(spark, scoring.grade_band("x"), values, "double") == [
        "Y",
        "Y",
        "Y",
        "TB",
        "TB",
        None,
        None,
    ]
    assert evaluate(spark, scoring.threshold_decision("x", 5), values, "double") == [
        0,
        0,
        0,
        1,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize(
    "start, stop", [(0, None), (1, -1), (-2, None), (-9, 2), (3, 1), (7, 9)]
)
def test_take_slice_matches_python_slicing(spark, start, stop):
    lists = [[], [1], [1, 2, 3, 4, 5]]
    assert evaluate(
        spark, arrays.take_slice("x", start, stop), lists, "array<int>"
    ) == [x[start:stop] for x in lists]


def test_rank_and_element_type_are_derived_from_schema():
    assert arrays.rank_and_element_type(ArrayType(ArrayType(DoubleType()))) == (
        2,
        DoubleType(),
    )


def test_matrix_functions_match_numpy(spark):
    flat = np.array([3, 0, 9, -1, 9, 4, 0, 2, 5, 7, 1, 6])
    matrix = flat.reshape(3, 4)
    matrix_col = arrays.reshape("x", (3, 4))
    cases = [
        (arrays.reshape("x", (2, 3, 2)), flat.reshape(2, 3, 2)),
        (arrays.transpose(matrix_col), matrix.T),
        (arrays.take_column(matrix_col, -1), matrix[:, -1]),
        (arrays.take_block(matrix_col, (1, None), (0, -2)), matrix[1:, :-2]),
        (arrays.row_sums(matrix_col), matrix.sum(axis=1)),
        (arrays.column_sums(matrix_col), matrix.sum(axis=0)),
        (arrays.elementwise("x", operator.sub, 2), flat - 2),
        (arrays.compare("x", operator.gt, 4), flat > 4),
        (arrays.dot("x", reverse("x")), flat @ flat[::-1]),
        (arrays.argmax("x"), flat.argmax()),
        (arrays.nonzero("x"), flat.nonzero()[0]),
    ]
    (actual,) = evaluate(
        spark, struct(*[column for column, _ in cases]), [flat.tolist()], "array<int>"
    )
    assert list(actual) == [expected.tolist() for _, expected in cases]


@few_examples
@given(
    st.lists(st.text("aZ9_é٣İ'.!?-— \t\n 🙂", max_size=30), min_size=25, max_size=40)
)
def test_tokens_and_sentences_match_python_reference(spark, texts):
    actual = evaluate(
        spark,
        struct(tokens.tokenize("x"), tokens.letter_tokens("x"), tokens.sentences("x")),
        texts,
    )
    for text, (all_tokens, letter_tokens, sentences) in zip(texts, actual):
        expected = [[]]
        for match in re.finditer(r"\w+|[^\w\s]+", text):
            expected[-1].append(match[0])
            if (
                set(match[0]) & set(".!?")
                and text[match.end() : match.end() + 1].isspace()
            ):
                expected.append([])
        assert all_tokens == sum(expected, [])
        assert letter_tokens == [token for token in all_tokens if token.isalpha()]
        assert [sentence.tokens for sentence in sentences] == [
            sentence for sentence in expected if sentence
        ]


def test_long_text_is_tokenized_in_linear_time(spark):
    long_text = "word and more. " * 60_000 + "." * 200_000 + "x"
    sizes = array(
        size(tokens.sentences("x")), size(tokens.ngrams(tokens.tokenize("x"), 3))
    )
    assert evaluate(spark, sizes, [long_text, "one two"]) == [[60_001, 240_000], [1, 0]]
