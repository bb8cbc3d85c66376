"""Tests for loading column-oriented JSON with schema inference, compared with pandas. All documents are synthetic."""

import json

import pandas as pd

from tallyglass.plans.exams.table import EXAM_RESULTS
from tallyglass.sources.column_json import load_column_json, write_column_json
from tests.support import assert_rows, get_physical_plan, table


def read_rows_with_pandas(paths) -> list[tuple]:
    pdfs = [
        pd.read_json(path, dtype=False, convert_axes=False, precise_float=True)
        for path in paths
    ]
    combined_pdf = pd.concat(pdfs).astype(object)
    return list(combined_pdf.where(combined_pdf.notna(), None).itertuples())


def test_loading_pandas_exports_preserves_columns_and_types(spark, tmp_path):
    columns = {
        "name": ['é "🙂"\n', None, "", "7"],
        "ok": [True, False, None, True],
        "n": [2**62, -1, 0, 5],
    }
    pdf = pd.DataFrame(
        columns | {"x": [0.1, None, 3.0, 1e300]}, index=["b", "a.b", "10", "9"]
    )
    pdf[:2].to_json(tmp_path / "first.json")
    pdf[2:].to_json(tmp_path / "second.json", indent=2)
    loaded_df, rejected_df = load_column_json(str(tmp_path))
    assert loaded_df.dtypes[2:] == [
        ("name", "string"),
        ("ok", "boolean"),
        ("n", "bigint"),
        ("x", "double"),
    ]
    assert_rows(loaded_df.drop("file_id"), read_rows_with_pandas(tmp_path.iterdir()))
    assert (
        rejected_df.isEmpty()
        and "Exchange" not in get_physical_plan(loaded_df)
        and "LocalTableScan" not in get_physical_plan(loaded_df)
    )


def test_loading_multi_document_export_matches_pandas(spark, odd_tables, tmp_path):
    results_df = EXAM_RESULTS.read(spark, odd_tables).selectExpr(
        "* EXCEPT (stt)", "score >= 10 AS passed"
    )
    write_column_json(results_df, str(tmp_path), "result_no", rows_per_document=20)
    loaded_df = load_column_json(str(tmp_path)).table
    assert (
        loaded_df.columns[1:3] == ["row_label", "row_label (2)"]
        and dict(loaded_df.dtypes)["passed"] == "boolean"
    )
    assert_rows(
        loaded_df.drop("file_id"), read_rows_with_pandas(tmp_path.glob("*/*.json"))
    )


def test_loads_documents_with_different_columns_labels_and_types(spark):
    first_doc = {
        "a": {"x": 1, "y": "two"},
        "A": {"z": [1, 2.5]},
        "none": {"x": None},
        "nested": {"y": {"k": True}},
    }
    second_doc = {"big": {"x": 2**70}, "a": {}}
    documents_df = table(
        spark,
        "file_id int, document string",
        enumerate(map(json.dumps, [first_doc, second_doc, {}])),
    )
    loaded_df = load_column_json(documents_df).table.select(
        "file_id", "row_label", "a", "A (2)", "none", "nested", "big"
    )
    assert [dtype for _, dtype in loaded_df.dtypes[2:]] == [
        "string",
        "array<double>",
        "double",
        "string",
        "double",
    ]
    expected = [
        (0, "x", "1", None, None, None, None),
        (0, "y", "two", None, None, '{"k":true}', None),
        (0, "z", None, [1.0, 2.5], None, None, None),
        (1, "x", None, None, None, None, 2.0**70),
    ]
    assert_rows(loaded_df, expected)


def test_invalid_documents_are_rejected_without_affecting_schema_or_rows(
    spark, tmp_path
):
    invalid_docs = [
        "",
        "null",
        "[1]",
        '{"b":1}',
        '{"b":null}',
        '{"b":{"0":1}',
        '{"b":{"0":1}} x',
        '{"b":{}},{"b":{}}',
    ]
    for file_index, text in enumerate(
        ['{"a":{"0":1}}', *invalid_docs, '{"b":{"0":1,"0":2}}']
    ):
        (tmp_path / f"{file_index}.json").write_text(text)
    loaded_df, rejected_df = load_column_json(str(tmp_path))
    assert_rows(loaded_df.drop("file_id"), [("0", 1)])
    assert_rows(
        rejected_df.selectExpr("substring_index(file_id, '/', -1)"),
        [(f"{i}.json",) for i in range(1, 10)],
    )
