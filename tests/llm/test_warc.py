"""Tests for WARC round trips and recovery of intact records from corrupt files. Pages and corruption are synthetic."""

import gzip
import random
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyglass.llm.warc.reading import (
    MAX_RECORD_BYTES,
    get_quarantined_gaps,
    read_archives,
    resolve_revisits,
    get_valid_records,
)
from tallyglass.llm.warc.records import CorruptRecordError, format_record, parse_record
from tallyglass.llm.warc.salvage import salvage
from tallyglass.llm.warc.writing import write_archives
from tests.support import assert_rows, table

PAGE_SCHEMA = "page_id bigint, url string, html string, payload int"


def record(name: str, block: bytes = b"some text", **extra_fields: str) -> bytes:
    return format_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": name,
            "WARC-Date": "2024-01-01T00:00:00Z",
            **extra_fields,
        },
        block,
    )


def scan(data: bytes, max_record_bytes: int = 10**8) -> list:
    return list(
        salvage(lambda offset, size: data[offset : offset + size], max_record_bytes)
    )


def summarise_scan(data: bytes, **limits: int) -> list[str]:
    return [
        result.record.fields["warc-record-id"] if result.record else result.reason
        for result in scan(data, **limits)
    ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"\0\0 WARC/1.1\r\nfalse start \x1f\x8b\x08 and another", "no version line"),
        (record("x").replace(b"some", b"same"), "wrong block digest"),
        (record("x", **{"WARC-Payload-Digest": "sha1:AAAA"}), "wrong payload digest"),
        (record("x").replace(b"Length: 9", b"Length: 99"), "wrong length"),
        (
            record("x").replace(b"Length: 9", b"Length: 9" + b"0" * 12),
            "record too large",
        ),
        (record("x").replace(b"WARC-Date", b"WARC-Data"), "required field missing"),
        (record("x").replace(b"WARC-Date:", b"WARC Date"), "malformed field"),
        (record("x")[:-9], "wrong length"),
        (gzip.compress(record("x"))[:-8] + b"\0" * 8, "corrupt gzip member"),
    ],
)
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_validation_failure_quarantines_exact_corrupt_byte_range(damaged, reason, pack):
    before = pack(record("a"))
    after = pack(record("b"))
    assert summarise_scan(before + damaged + after) == ["a", reason, "b"]
    assert scan(before + damaged + after)[1][:2] == (
        len(before),
        len(before) + len(damaged),
    )


def test_scans_truncated_nested_and_whole_file_gzip_archives():
    assert summarise_scan(b"") == []
    assert summarise_scan(record("a", **{"WARC-Target-URI": "x" * 3_000_000})) == ["a"]
    assert summarise_scan(record("x")[:45] + record("a") + record("y")[:45]) == [
        "malformed field",
        "a",
        "header without end",
    ]
    assert summarise_scan(record("a") + gzip.compress(record("b"))[:-20]) == [
        "a",
        "gzip member cut short",
    ]
    assert summarise_scan(
        record("outer", record("inner") + gzip.compress(record("packed")))
    ) == ["outer"]
    large_archive = record("a", b"x" * 20_000_000) + b"junk" + record("b")
    assert summarise_scan(gzip.compress(large_archive, 1) + record("c")) == [
        "a",
        "no version line",
        "b",
        "c",
    ]
    assert summarise_scan(b"x" * 16_380 + record("a")) == ["no version line", "a"]


@given(st.booleans(), st.integers(0, 1500), st.integers(0, 300), st.binary(max_size=40))
def test_recovers_intact_records_and_accounts_for_every_byte(
    is_compressed, start, length, replacement
):
    blocks = [f"text {i} ".encode() * 9 for i in range(8)]
    records = [
        (gzip.compress if is_compressed else bytes)(record(str(i), block))
        for i, block in enumerate(blocks)
    ]
    archive = b"".join(records)
    offsets = [0, *accumulate(map(len, records))]
    results = scan(data := archive[:start] + replacement + archive[start + length :])
    intact_blocks = {
        block
        for block, record_start, record_stop in zip(blocks, offsets, offsets[1:])
        if record_stop <= start or record_start >= start + length
    }
    assert (
        intact_blocks
        <= {result.record.payload for result in results if result.record}
        <= set(blocks)
    )
    assert [0, *(result.stop for result in results)] == [
        *(result.start for result in results),
        len(data),
    ]


def test_pages_round_trip_with_duplicates_as_revisits(spark, either_route, tmp_path):
    htmls = [
        None,
        "",
        "WARC/1.1\r\n\r\n語\r\n\r\n",
        "long " * 400_000,
        "ab",
        "ab",
        *["common page"] * 30,
    ]
    urls = [
        None,
        "http://example.org/a b\r\nWARC-Type: é",
        *["http://example.org/"] * 34,
    ]
    rows = [
        (page_id, url, html, 0) for page_id, (url, html) in enumerate(zip(urls, htmls))
    ]
    pages_df = table(spark, PAGE_SCHEMA, [*rows, rows[4], (None, "x", "x", 0)])
    path = write_archives(
        pages_df,
        f"{tmp_path}/a b",
        datetime(2024, 5, 1, tzinfo=UTC),
        min_revisit_bytes=3,
        file_bytes=900,
    )
    scan_df = read_archives(spark, path)
    assert get_quarantined_gaps(scan_df).isEmpty()

    resolved_df = resolve_revisits(get_valid_records(scan_df), ["payload", "fields"])
    actual_df = resolved_df.selectExpr(
        "int(fields['page-id'])",
        "record_type",
        "int(original.fields['page-id'])",
        "string(original.payload)",
    )
    expected_metadata = [
        ("response", page_id) if page_id < 6 or page_id == 35 else ("revisit", 35)
        for page_id in range(36)
    ]
    assert_rows(
        actual_df,
        [
            (page_id, *expected_metadata[page_id], html or "")
            for page_id, html in enumerate(htmls)
        ],
    )
    expected_uris = {
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9",
        "http://example.org/",
    }
    assert {
        row.target_uri for row in scan_df.select("target_uri").collect()
    } == expected_uris


def test_recovers_corrupt_file_and_reports_gap(spark, tmp_path):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [
            (page_id, "http://example.org/", f"page {page_id}", 0)
            for page_id in range(9)
        ],
    )
    (file,) = Path(write_archives(pages_df.coalesce(1), str(tmp_path))).glob(
        "*.warc.gz"
    )
    data = bytearray(file.read_bytes())
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 9
    start, stop = scan(bytes(data))[4][:2]
    data[start + 50 : start + 60] = random.Random(0).randbytes(10)
    file.write_bytes(data)

    scan_df = read_archives(spark, str(tmp_path))
    assert_rows(
        get_valid_records(scan_df).selectExpr("string(payload)"),
        [(f"page {page_id}",) for page_id in range(9) if page_id != 4],
    )
    assert_rows(get_quarantined_gaps(scan_df).select("start", "stop"), [(start, stop)])


def test_default_limit_accepts_large_records_and_corrupt_length_avoids_large_reads():
    fields = [
        "WARC-Type: resource",
        "WARC-Record-ID: a",
        "WARC-Date: 2024-01-01",
        "Content-Length: 300000000",
    ]
    header = "\r\n".join(["WARC/1.1", *fields, "", ""]).encode()
    assert summarise_scan(
        b"".join([header, bytes(300_000_000), b"\r\n\r\n"]),
        max_record_bytes=MAX_RECORD_BYTES,
    ) == ["a"]
    corrupt_data = header + b"cut short" + record("b")
    read_sizes = []

    def read(offset: int, size: int) -> bytes:
        read_sizes.append(size)
        return corrupt_data[offset : offset + size]

    assert [result.reason for result in salvage(read, MAX_RECORD_BYTES)] == [
        "wrong length",
        None,
    ] and max(read_sizes) < 10**6


@given(
    st.lists(
        st.tuples(st.integers(0, 1_200), st.integers(0, 30), st.binary(max_size=9)),
        max_size=4,
    )
)
def test_salvage_matches_brute_force_parse_at_every_offset(splices):
    data = b"".join(record(str(i), record("inner") * (i % 2)) for i in range(5))
    for start, size, replacement in splices:
        data = data[:start] + replacement + data[start + size :]
    expected, offset = [], 0
    while offset < len(data):
        try:
            size = parse_record(
                lambda start, size: data[start : start + size], offset, 10**8
            ).size
            expected.append((offset, offset + size))
        except CorruptRecordError:
            size = 1
        offset += size
    assert [result[:2] for result in scan(data) if result.record] == expected
