"""Tests for readers and writers on the local filesystem, using synthetic valid and malformed files."""

import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tallyglass.plans.exams import storing
from tallyglass.plans.exams.table import EXAM_RESULTS
from tallyglass.plans.passengers.upkeep import csv_round_trip, drop_sparse_columns
from tallyglass.plans.raw_files import parsing
from tallyglass.settings import BROADCAST_BYTE_LIMIT, configured
from tallyglass.sources import column_json, delimited, versions
from tallyglass.sources.corpus_folder import list_corpus_categories, read_corpus
from tallyglass.sources.keyed_table import KeyedTable
from tallyglass.sources.lines import read_lines
from tests.support import (
    assert_rows,
    get_physical_plan,
    read_records,
    get_sample_data_dir,
    count_shuffled_rows,
    table,
)


def create_folder_with_files(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def test_read_lines_preserves_line_numbers_across_splits(spark, either_route, tmp_path):
    lines_by_file = {
        "long.txt": [str(i) * (i % 4) for i in range(700)],
        "a b/short.txt": ["x", "", "x"],
    }
    folder = create_folder_with_files(
        tmp_path,
        {name: "\r\n".join(lines) + "\n" for name, lines in lines_by_file.items()},
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        result_df = read_lines(spark, folder).selectExpr(
            "substring_index(file_id, '/', -1)", "line_no", "line_text"
        )
    assert_rows(
        result_df,
        [
            (Path(name).name, *line)
            for name, lines in lines_by_file.items()
            for line in enumerate(lines)
        ],
    )


def test_csv_supports_per_column_null_markers(spark, tmp_path):
    folder = create_folder_with_files(
        tmp_path, {"a.csv": "region,n\nNA,NA\n\n?,2\nEU,x\n", "b.csv": "region,n\n"}
    )
    df = delimited.read_csv_with_header(
        folder, "region string, n int", missing_by_column={"region": ["?"]}
    )
    expected = [
        (1, "NA", None, True, None),
        (3, None, 2, True, None),
        (4, None, None, False, "EU,x"),
    ]
    assert_rows(df.drop("file_id"), expected)
    type_counts_df = delimited.infer_csv_types(folder).select(
        "column_name", "n_integer", "n_text"
    )
    assert_rows(type_counts_df, [("region", 0, 2), ("n", 1, 1)])


def test_headerless_csv_defaults_to_positional_column_names(spark, tmp_path):
    df = delimited.read_headerless_csv(
        create_folder_with_files(tmp_path, {"a.csv": '\ufeff1,"a,b"\n\n,,\n'})
    ).drop("file_id")
    assert df.columns == ["line_no", "row_no", "c0", "c1", "c2", "is_valid"]
    assert_rows(df, [(0, 0, "1", "a,b", None, True), (2, 1, None, None, None, True)])


def test_reads_whitespace_and_regex_delimited_files(spark, tmp_path):
    folder = create_folder_with_files(tmp_path, {"a.txt": "a b\n 1.5\t NA\n"})
    assert_rows(
        delimited.read_whitespace_table(folder, "a double, b int").drop("file_id"),
        [(1, 1.5, None, True)],
    )
    tab_delimited_df = delimited.read_pattern_delimited(
        folder, "a string, b string", r"\t *"
    )
    assert_rows(
        tab_delimited_df.drop("file_id"), [(0, 1, "a b", None), (1, 2, " 1.5", "NA")]
    )


def test_reads_embedded_table_with_separator_and_row_limit(spark, tmp_path):
    folder = create_folder_with_files(
        tmp_path, {"a.log": "x|y\n1|a\nnote\n2|b\n3|c\n", "b.log": "\ny|x\nnote\nd|4"}
    )
    df = delimited.read_embedded_table(
        folder, "x int, y string", skip_lines=[2], separator="|", rows_per_file=2
    )
    assert_rows(
        df.select("line_no", "row_no", "x", "y"),
        [(1, 0, 1, "a"), (3, 1, 2, "b"), (3, 0, 4, "d")],
    )


def _expected_cells(file_id, text: str) -> list[tuple]:
    try:
        columns = json.loads(text, parse_constant=str)
        is_valid = all(
            type(cell) in (int, float, type(None))
            for cells in columns.values()
            for cell in cells.values()
        )
    except (ValueError, AttributeError):
        is_valid = False
    if not is_valid:
        return [(file_id, None, None, None, False)]
    labels = {label for cells in columns.values() for label in cells}
    parsed_cells = [
        (name, label, cells.get(label))
        for name, cells in columns.items()
        for label in labels
    ]
    return [
        (file_id, name, label, None if value is None else float(value), True)
        for name, label, value in parsed_cells
    ]


DOCUMENTS = [
    ' { "a" : { "0" : 1 , "\\u00e9\\n" : null } , "A":{"1":-2.5E1},"":{}}\n',
    '{"a":{"0":1,"1":2},"b":{"0":3,"0":null,"2":4,"2":1},"\\u0061":{"5":123456789012345678901234567890}}',
    *[
        "{}",
        '{"a":{}}',
        "",
        " ",
        "null",
        "[1]",
        '{"a":null}',
        '{"a":1}',
        '{"a":{"0":"1"}}',
        '{"a":{"0":true}}',
    ],
    *[
        '{"a":{"0":NaN}}',
        '{"a":{"0":01}}',
        '{"a":{"0":1,}}',
        "{'a':{'0':1}}",
        '{"a":{"0":1}} x',
        '{"a":{"0":1}',
    ],
]


def test_column_json_matches_a_strict_parser(spark, tmp_path):
    folder = create_folder_with_files(
        tmp_path, {f"file {i}.json": text for i, text in enumerate(DOCUMENTS)}
    )
    cells = column_json.read_column_json(folder).collect()
    actual = [
        (int(cell.file_id.removesuffix(".json").split("%20")[-1]), *cell[1:])
        for cell in cells
    ]
    assert_rows(
        actual,
        [cell for i, text in enumerate(DOCUMENTS) for cell in _expected_cells(i, text)],
    )


def test_column_json_keeps_last_duplicate_key_in_large_document(spark):
    members = ",".join(f'"{i % 40_000}":{i}' for i in range(60_000))
    documents_df = table(
        spark, "file_id int, document string", [(1, '{"a":{' + members + "}}")]
    )
    cells_df = column_json.read_column_json(documents_df)
    assert cells_df.selectExpr("count(*)", "min(cell_value)").first() == (
        40_000,
        20_000,
    )


def test_parses_column_json_from_raw_lines(spark):
    lines = [
        line
        for line in read_records(get_sample_data_dir("sf0.01"), "raw_lines")
        if line["layout"] == "frame"
    ]
    expected = [
        cell
        for line in lines
        for cell in _expected_cells(line["file_id"], line["line_text"])
    ]
    assert_rows(
        parsing.read_column_json(spark, get_sample_data_dir("sf0.01")), expected
    )


def test_each_shard_is_written_as_one_json_file(spark, odd_tables, tmp_path):
    exam_results = sorted(
        read_records(odd_tables, "exam_results"), key=lambda row: row["result_no"]
    )
    exported_df = column_json.write_column_json(
        EXAM_RESULTS.read(spark, odd_tables), str(tmp_path), "result_no", 50
    )
    shards = sorted(exported_df.collect())
    for shard_index, shard in enumerate(shards):
        rows = exam_results[50 * shard_index : 50 * shard_index + 50]
        assert shard[:4] == (
            shard_index,
            len(rows),
            rows[0]["result_no"],
            rows[-1]["result_no"],
        )
        value_columns = [name for name in rows[0] if name != "result_no"]
        expected = {
            name: {str(row["result_no"]): row[name] for row in rows}
            for name in value_columns
        }
        assert json.loads(shard.document) == expected
    written = [json.loads(path.read_bytes()) for path in tmp_path.glob("*/*.json")]
    assert len(shards) == len(written) == 3 and all(
        json.loads(shard.document) in written for shard in shards
    )


def test_load_csv_merges_schemas_across_different_headers(
    spark, either_route, tmp_path
):
    first_csv = 'n,x,code,none\n+1,"2",NA,\n\nNA,1e3\n1,2,3,4,5\n1,"open\n'
    folder = create_folder_with_files(
        tmp_path,
        {"a.csv": first_csv, "b.csv": 'code,N,n\n"a,""b",1234567890123456789,-7\n'},
    )
    loaded_df, rejected_df = delimited.load_csv_lines(
        folder, missing_by_column={"code": [""]}
    )
    assert loaded_df.dtypes[2:] == [
        ("code", "string"),
        ("n", "bigint"),
        ("N (2)", "double"),
        ("x", "double"),
        ("none", "double"),
    ]
    expected = [
        (1, "NA", 1, None, 2.0, None),
        (3, None, None, None, 1000.0, None),
        (1, 'a,"b', -7, 1.234567890123e18, None, None),
    ]
    assert_rows(loaded_df.drop("file_id"), expected)
    assert_rows(rejected_df.drop("file_id"), [(4, "1,2,3,4,5"), (5, '1,"open')])


def test_csv_values_populate_column_for_inferred_type(spark, tmp_path):
    lines = [
        (1, line_no, "clinic", text)
        for line_no, text in enumerate(["ca,cp,chol", "?,NA,1.5", "2,x,NA"])
    ]
    table(spark, parsing.RAW_LINES.schema, lines).write.parquet(
        parsing.RAW_LINES.path(str(tmp_path))
    )
    expected = [
        (1, "ca", "bigint", None, None, None),
        (1, "cp", "string", None, None, "NA"),
        (1, "chol", "double", None, 1.5, None),
        (2, "ca", "bigint", 2, None, None),
        (2, "cp", "string", None, None, "x"),
        (2, "chol", "double", None, None, None),
    ]
    assert_rows(
        parsing.load_csv_inferred(spark, str(tmp_path)).drop("file_id"), expected
    )


def test_read_corpus_with_and_without_category_filter(spark, tmp_path):
    files = {
        "pos/17.txt": "\ufeffGood 🙂\r\n\n ",
        "pos/-2.txt": "x",
        "neg/cv_3.txt": "x",
    }
    files |= {"neg/notes.md": "?", "a [b]/1.txt": "y"}
    folder = create_folder_with_files(tmp_path, files)
    assert list_corpus_categories(spark, folder) == ["a [b]", "neg", "pos"]
    positive_rows = [
        (17, "pos/17.txt", "pos", files["pos/17.txt"], 11),
        (-2, "pos/-2.txt", "pos", "x", 1),
    ]
    assert_rows(read_corpus(spark, folder, ["pos"]), positive_rows)
    other_rows = [
        (None, "neg/cv_3.txt", "neg", "x", 1),
        (1, "a [b]/1.txt", "a [b]", "y", 1),
    ]
    assert_rows(read_corpus(spark, folder), positive_rows + other_rows)


def test_materialize_reuses_published_table_and_ignores_partial_write(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(InterruptedError), versions.new_version(spark, folder) as path:
        spark.range(1).write.parquet(path)
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        versions.read_published(spark, folder)
    assert (
        versions.materialize_if_absent(spark, folder, lambda: spark.range(3)).count()
        == 3
    )
    assert (
        versions.materialize_if_absent(
            spark, folder, lambda: pytest.fail("built again")
        ).count()
        == 3
    )


def test_upserts_are_idempotent(spark, odd_tables, tmp_path):
    exam_results_df = EXAM_RESULTS.read(spark, odd_tables)
    score_table = storing.get_score_table(spark, str(tmp_path))
    assert score_table.read().isEmpty()
    for batch_filter in (
        "result_no < 90",
        "result_no >= 90",
        "result_no < 90",
        "false",
    ):
        storing.upsert_scores(score_table, exam_results_df.filter(batch_filter))
    baseline_rows = storing.exam_scores_upsert(spark, odd_tables).collect()
    assert_rows(score_table.read(), baseline_rows)

    storing.upsert_scores(
        score_table,
        table(spark, EXAM_RESULTS.schema, [(5, "a", 123_456, None, 9.5, None, None)]),
    )
    assert_rows(score_table.read(), [*baseline_rows, (123_456, 5, 9.5, None, None, 5)])

    reopened_table = storing.get_score_table(spark, str(tmp_path))
    storing.upsert_scores(reopened_table, exam_results_df)
    assert_rows(
        reopened_table.read(), [*baseline_rows, (123_456, 5, 9.5, None, None, 5)]
    )


def test_upsert_writes_incrementally_and_compaction_resizes_buckets(spark, tmp_path):
    score_table = storing.get_score_table(spark, str(tmp_path), rows_per_bucket=30_000)

    def upsert_batch(num_rows: int, batch_id: int) -> None:
        column_exprs = [
            f"{batch_id}L AS result_no",
            f"{batch_id}D AS score",
            "1L AS attempts",
            "'yes' AS qualified",
        ]
        storing.upsert_scores(
            score_table, spark.range(num_rows).selectExpr("id AS stt", *column_exprs)
        )

    def count_stored_rows() -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.glob("*/*.parquet")
        )

    upsert_batch(100_000, 0)
    upsert_batch(50, 1)
    assert count_stored_rows() == 100_050
    for batch_id in range(2, 9):
        upsert_batch(50, batch_id)
    assert [layer.rows for layer in score_table.layers()] == [100_000, 50]

    score_table.compact()
    assert len(
        score_table.read().inputFiles()
    ) == 4 and "Exchange" not in get_physical_plan(score_table.read())
    assert_rows(
        score_table.read().groupBy("score", "first_result_no").count(),
        [(0.0, 0, 99_950), (8.0, 0, 50)],
    )
    # The eight small layers have been deleted. The two just superseded are retained for in-flight readers.
    assert len(score_table.superseded()) == 2 and count_stored_rows() == 200_050


def test_read_after_small_upsert_shuffles_only_changed_keys(spark, tmp_path):
    score_table = storing.get_score_table(spark, str(tmp_path))
    column_exprs = ["1L AS attempts", "'yes' AS qualified"]
    for batch_id, candidates_df in enumerate(
        [spark.range(100_000), spark.range(60_000, 110_000, 1_000)]
    ):
        storing.upsert_scores(
            score_table,
            candidates_df.selectExpr(
                "id stt", f"{batch_id}L result_no", f"{batch_id}D score", *column_exprs
            ),
        )
    expected = [(0.0, 0, 99_960), (1.0, 0, 40), (1.0, 1, 10)]
    assert_rows(
        score_table.read().groupBy("score", "first_result_no").count(), expected
    )
    # The limit covers the key filter's 50 bitset words, the 50 upserted rows and the 40 existing rows they replace.
    assert count_shuffled_rows(score_table.read()) <= 2 * 50 + 50 + 40
    with configured(spark, {BROADCAST_BYTE_LIMIT: "200"}):
        assert_rows(
            score_table.read().groupBy("score", "first_result_no").count(), expected
        )


def test_merge_on_read_handles_null_keys(spark, tmp_path):
    schema = "a string, b double, n bigint"
    key_columns = ["a", "b"]
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        key_columns,
        lambda df: df.groupBy(key_columns).agg(F.max("n").alias("n")),
    )
    keys = [(a, b) for a in (None, "", "x") for b in (None, 0.0, 1.0, 2.0)]
    keyed_table.upsert(table(spark, schema, [(*key, 1) for key in keys]))
    keyed_table.upsert(
        table(spark, schema, [(None, None, 2), ("x", -0.0, 2), ("", None, 0)])
    )
    assert_rows(
        keyed_table.read(),
        [(*key, 1 + (key in [(None, None), ("x", 0.0)])) for key in keys],
    )


def test_drop_sparse_columns_publishes_retained_columns_with_all_rows(
    spark, odd_tables, tmp_path
):
    retained_columns = (
        drop_sparse_columns(spark, odd_tables, str(tmp_path))
        .filter("is_kept")
        .orderBy("kept_no")
        .collect()
    )
    for rule in ("any", "all", "threshold"):
        published_df = versions.read_published(spark, f"{tmp_path}/{rule}")
        assert published_df.columns == [
            row.column_name for row in retained_columns if row.rule == rule
        ]
        assert published_df.count() == retained_columns[0].n_rows
