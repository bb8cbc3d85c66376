"""Tests that reading a WARC archive in splits matches a full-file scan. All records and corruption are synthetic."""

import gzip
import random

from hypothesis import given
from hypothesis import strategies as st

from tallyglass.llm.warc.reading import MAX_RECORD_BYTES, read_archives
from tallyglass.llm.warc.records import format_record
from tallyglass.llm.warc.salvage import Span, pieces, salvage, find_valid_span


def resource(record_id: str, block: bytes) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return format_record(fields, block)


def build_mixed_archive(seed: int, count: int) -> tuple[bytes, list[str]]:
    """Return a test archive and the IDs of its valid top-level records.

    Plain and gzipped records, some containing nested archives, are interleaved with invalid bytes and truncated
    gzip members.
    """
    rng = random.Random(seed)
    parts = []
    record_ids = [f"<urn:outer:{i}>" for i in range(count)]
    inner = resource("<urn:inner>", b"inside")
    for record_id in record_ids:
        record = resource(
            record_id,
            rng.choice(
                [rng.randbytes(rng.randrange(600)), 4 * inner, 4 * gzip.compress(inner)]
            ),
        )
        parts.append(
            rng.choice([record, gzip.compress(record), gzip.compress(record, 0)])
        )
        parts.append(
            rng.choice(
                [
                    b"",
                    b"",
                    bytes(rng.randrange(900)),
                    gzip.compress(inner)[:40],
                    b"WARC/1.1\r\n\0",
                ]
            )
        )
    return b"".join(parts), record_ids


@given(
    st.integers(0, 10**6), st.integers(1, 8), st.integers(7, 2000), st.integers(0, 60)
)
def test_split_scan_matches_full_scan(seed, count, split_bytes, skipped_bytes):
    data = build_mixed_archive(seed, count)[0][skipped_bytes:]

    def read(offset: int, size: int) -> bytes:
        return data[offset : offset + size]

    splits = [
        Span(start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    ]
    scan_ranges = pieces(
        read,
        MAX_RECORD_BYTES,
        [(split, find_valid_span(read, MAX_RECORD_BYTES, split)) for split in splits],
    )
    actual = [
        result
        for scan_range in scan_ranges
        for result in salvage(read, MAX_RECORD_BYTES, *scan_range)
    ]
    assert actual == list(salvage(read, MAX_RECORD_BYTES))


def test_split_inside_long_gap_has_bounded_read_ahead():
    def read(offset: int, size: int) -> bytes:
        assert offset < 200_000
        return bytes(size)

    assert find_valid_span(read, MAX_RECORD_BYTES, Span(50_000, 100_000)) == (
        100_000,
        100_000,
    )


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    data, record_ids = build_mixed_archive(seed=3, count=120)
    (tmp_path / "large.warc.gz").write_bytes(data + bytes(50_000))
    (tmp_path / "small.warc").write_bytes(resource("<urn:small>", b""))
    full_scan_rows = (
        read_archives(spark, str(tmp_path)).orderBy("file", "start").collect()
    )
    split_scan_df = read_archives(spark, str(tmp_path), split_bytes=20_000)
    assert split_scan_df.orderBy("file", "start").collect() == full_scan_rows
    assert [row.record_id for row in full_scan_rows if row.gap_reason is None] == [
        *record_ids,
        "<urn:small>",
    ]
    assert split_scan_df.selectExpr("spark_partition_id()").distinct().count() > 3
