"""Tests for CSV with multiline quoted fields, using Python's ``csv`` module as the reference. All data is synthetic."""

import csv
import gzip
import io
import random

import pytest

from tallyglass import cli
from tallyglass.plans.passengers.features import passenger_features
from tallyglass.settings import configured
from tallyglass.sources.delimited import load_csv, read_csv_with_header
from tallyglass.sources.versions import read_published
from tests.support import assert_rows, read_records, get_sample_data_dir


def configure_split_size(spark, max_bytes: int):
    return configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": max_bytes,
            "spark.sql.files.maxPartitionNum": 12,
        },
    )


def to_csv_text(rows, **dialect) -> str:
    csv.writer(buffer := io.StringIO(newline=""), **dialect).writerows(rows)
    return buffer.getvalue()


def parsed(text: str, separator: str = ",") -> list[list[str]]:
    return [
        row or [""]
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
    ]


def generate_fuzzed_csv(rng: random.Random, length: int) -> str:
    return "".join(
        rng.choices(
            ['"', '"', ",", "\n", "\n", "\r\n", "\r", "a", "é🙂", " ", "\\"], k=length
        )
    )


@pytest.fixture(scope="module")
def files() -> dict[str, str]:
    rng = random.Random(0)
    rows = [
        [generate_fuzzed_csv(rng, rng.randrange(9)) for _ in range(3)]
        for _ in range(150)
    ]
    return {
        "minimal.csv": to_csv_text(rows),
        "all quoted.csv": to_csv_text(
            rows, quoting=csv.QUOTE_ALL, lineterminator="\n"
        ).removesuffix("\n"),
        # The quote state cannot be inferred from any single line of this file.
        "ambiguous.csv": to_csv_text(
            [["\n" * rng.randrange(1, 4)] * 2 for _ in range(200)], lineterminator="\n"
        ),
        "nested.csv": to_csv_text(
            [["table", to_csv_text(rows)], ["plain", "no,quote\n" * 300], ["last", ""]]
        ),
        "stray quotes.csv": '5\'10",a"b\n\n' + generate_fuzzed_csv(rng, 3000) + 'x"x\n',
        "old mac.csv": to_csv_text(rows[:20], lineterminator="\r"),
    }


def test_load_csv_infers_schema_across_mixed_format_files(spark, tmp_path):
    header = ["id", "two\nlines", "big", "none"]
    rows = [
        [2**63 - 1, 'a\r\n"b"\r', 2**63, ""],
        [-(2**63), "NA", 1, "NA"],
        ["+" + "0" * 30 + "7", " \n", "1e3", None],
    ]
    (tmp_path / "a.csv").write_bytes(
        to_csv_text([header, *rows[:2]], quoting=csv.QUOTE_ALL).encode("utf-8-sig")
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(
            to_csv_text([header[::-1], rows[2][::-1]]).encode() + b'1,"cut\noff'
        )
    )
    (tmp_path / "c.csv").write_bytes(b"")
    with configure_split_size(spark, 20):
        loaded_df, rejected_df = load_csv(str(tmp_path))
    assert dict(loaded_df.dtypes[2:]) == {
        "id": "bigint",
        "two\nlines": "string",
        "big": "double",
        "none": "double",
    }
    expected = [
        (2**63 - 1, 'a\r\n"b"\r', 2.0**63, None),
        (-(2**63), None, 1.0, None),
        (7, " \n", 1000.0, None),
    ]
    assert_rows(loaded_df.select([loaded_df[name] for name in header]), expected)
    assert_rows(rejected_df.drop("file_id"), [(4, '1,"cut\noff')])


def test_load_csv_aligns_wide_files_by_column_name(spark, either_route, tmp_path):
    rng, expected = random.Random(1), []
    for file_index in range(3):
        record = {
            f"c'{i}": 1000 * file_index + i
            for i in rng.sample(range(40), 40 - 10 * file_index)
        }
        (tmp_path / f"{file_index}.csv").write_bytes(
            to_csv_text([record, record.values()]).encode()
        )
        expected.append([record.get(f"c'{i}") for i in range(40)])
    assert_rows(
        load_csv(str(tmp_path)).table.select([f"c'{i}" for i in range(40)]), expected
    )


def test_cli_reads_externally_written_passenger_csv(spark, tmp_path):
    passengers = read_records(get_sample_data_dir("sf0.01"), "passengers")
    assert any("\n" in (passenger["full_name"] or "") for passenger in passengers)
    rows = [list(passengers[0]), *[passenger.values() for passenger in passengers]]
    (tmp_path / "list.csv").write_bytes(
        to_csv_text(rows, quoting=csv.QUOTE_STRINGS).encode()
    )
    with configure_split_size(spark, 30_000):
        assert (
            cli.main(
                [
                    "passenger_features_from_csv",
                    "--data",
                    f"{tmp_path}/list.csv",
                    "--out",
                    str(tmp_path),
                ]
            )
            == 0
        )
    actual_df = read_published(spark, f"{tmp_path}/passenger_features_from_csv")
    assert_rows(
        actual_df, passenger_features(spark, get_sample_data_dir("sf0.01")).collect()
    )
