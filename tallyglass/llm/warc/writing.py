"""Write pages as gzipped WARC archives, with one response record per payload and revisit records for duplicates."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, struct, unhex

from tallyglass.llm.corpus import broadcast_or_salted_join, deduplicate_documents
from tallyglass.llm.warc.records import BLANK_LINE, format_record, sha1_label
from tallyglass.sources import filesystem
from tallyglass.sources.versions import new_version
from tallyglass.workspace import materialize, scratch

PAGE_ID_FIELD = "Page-ID"
FILE_BYTES = 1_000_000_000

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_COMPRESSION_LEVEL = 4


class Archives(NamedTuple):
    """The path of an archive directory and the uncompressed size of its largest record, in bytes."""

    path: str
    max_record_bytes: int


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> str:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new version of ``output_dir``; return its path.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the highest ID gets the response record and the rest get revisit records. A null or empty
    URL becomes ``about:blank``, and spaces, control characters and non-ASCII characters in URLs are percent-encoded.
    IDs are deduplicated by ``deduplicate_documents``, other columns are ignored, and empty input produces no files.
    Each record is a separate gzip member.

    Files are moved to their final names only when complete, and task retries are idempotent.
    """
    return write_archives_with_stats(
        pages, output_dir, captured_at, min_revisit_bytes, file_bytes
    ).path


def write_archives_with_stats(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> Archives:
    """Like ``write_archives``, but also return the ``max_record_bytes`` needed to read every record back."""
    spark, date = pages.sparkSession, (captured_at or datetime.now(UTC)).astimezone(
        UTC
    ).strftime("%Y-%m-%dT%H:%M:%SZ")
    df = deduplicate_documents(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    df = df.selectExpr(
        "page_id", "url", "binary(ifnull(html, '')) AS payload"
    ).withColumn("sha1", unhex(F.sha1("payload")))
    with new_version(spark, output_dir) as path, scratch(spark):
        by_payload = df.filter(length("payload") >= min_revisit_bytes).groupBy("sha1")
        responses = by_payload.agg(
            F.max(struct("page_id", "url")).alias("response"), count("*").alias("pages")
        )
        joined = broadcast_or_salted_join(
            df, materialize(responses.filter("pages > 1").drop("pages")), ["sha1"]
        )
        output_uri = filesystem.address(spark, path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            max_bytes = 0

            def compress_record(record: bytes) -> bytes:
                nonlocal max_bytes
                max_bytes = max(max_bytes, len(record))
                return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)

            records = (
                _build_record(date, **batch.slice(i, 1).to_pylist()[0])
                for batch in batches
                for i in range(len(batch))
            )
            _write_files(map(compress_record, records), output_uri, file_bytes)
            yield pa.record_batch({"largest": [max_bytes]})

        write_stats = joined.sortWithinPartitions("page_id").mapInArrow(
            write_partition, "largest bigint"
        )
        (max_record_bytes,) = write_stats.selectExpr("ifnull(max(largest), 0)").first()
    return Archives(path, max_record_bytes)


def _write_files(members: Iterator[bytes], output_uri: str, file_bytes: int) -> None:
    (output_fs, root), task = fs.FileSystem.from_uri(output_uri), TaskContext.get()
    file_index, member = 0, next(members, None)
    while member:
        name = f"part-{task.partitionId():06d}-{file_index:04d}.warc.gz"
        temp_path = f"{root}/.{name}.{task.taskAttemptId()}"
        output_fs.create_dir(root)
        with output_fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            while member and stream.tell() < max(file_bytes, 1):
                stream.write(member)
                member = next(members, None)
        output_fs.move(temp_path, f"{root}/{name}")
        file_index += 1


def _build_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    response: dict | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        PAGE_ID_FIELD: str(page_id),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": sha1_label(sha1),
    }
    http_header = _HTTP_HEADER % len(payload) + BLANK_LINE
    if response is None or response["page_id"] == page_id:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(date, response["page_id"], sha1),
        "WARC-Refers-To-Target-URI": _encode_uri(response["url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, http_header)


def _record_id(date: str, page_id: int, sha1: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{sha1.hex()}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)
