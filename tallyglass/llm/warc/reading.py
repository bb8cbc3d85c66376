"""Read directories of possibly corrupt WARC files into a table of records and a log of quarantined byte ranges."""

import io
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallyglass.llm.corpus import temp_column_name
from tallyglass.llm.warc.records import Reader
from tallyglass.llm.warc.salvage import Finding, Span, pieces, salvage, find_valid_span
from tallyglass.operators.joins import balanced_join
from tallyglass.workspace import materialize

FINDINGS_SCHEMA = """
    file string, start bigint, stop bigint, inner_start bigint, inner_stop bigint, gap_reason string,
    record_type string, record_id string, target_uri string, refers_to string, payload_digest string,
    fields map<string, string>, http_header binary, payload binary
"""
# Spark's maximum row size, so this default never rejects a record that could be read.
MAX_RECORD_BYTES = 2**31 - 1
SPLIT_BYTES = 128 * 1024 * 1024

_BUFFER_BYTES = 4 * 1024 * 1024
_ROW_BYTES = 1024


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a path, returning one row per valid record or corrupt gap.

    Gaps have a ``gap_reason`` and a byte range, and records populate the other columns of ``FINDINGS_SCHEMA``; see
    ``salvage``. Materialize the result before calling both ``get_valid_records`` and ``get_quarantined_gaps`` on it.
    Files are streamed, so memory is bounded by one record. Lower ``max_record_bytes`` to log larger records as gaps.
    Files larger than ``split_bytes`` are read by multiple tasks, with the same result. Empty files and directories
    return no rows.
    """
    file_reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = file_reader.load(path).selectExpr("_metadata.file_path AS file", "length")
    num_files, total_bytes, max_file_bytes = files.selectExpr(
        "count(*)", "ifnull(sum(length), 0)", "ifnull(max(length), 0)"
    ).first()
    num_tasks = max(
        1,
        math.ceil(total_bytes / split_bytes),
        min(num_files, spark.sparkContext.defaultParallelism),
    )
    splits = files.filter(col("length") <= split_bytes).selectExpr(
        "file", "0L AS start", "length AS stop"
    )
    if max_file_bytes > split_bytes:
        splits = splits.union(
            _compute_splits(
                files.filter(col("length") > split_bytes),
                max_record_bytes,
                split_bytes,
                num_tasks,
            )
        )
    schema = to_arrow_schema(DataType.fromDDL(FINDINGS_SCHEMA))

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            with _open_reader(split["file"]) as read:
                for finding in salvage(
                    read, max_record_bytes, split["start"], split["stop"]
                ):
                    rows.append(_row(split["file"], finding))
                    buffered_bytes += _ROW_BYTES + (
                        finding.record.size if finding.record else 0
                    )
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartitionByRange(num_tasks, "file", "start").mapInArrow(
        scan_splits, FINDINGS_SCHEMA
    )


def get_valid_records(findings: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return findings.filter("gap_reason IS NULL").drop("gap_reason")


def get_quarantined_gaps(findings: DataFrame) -> DataFrame:
    """Return the byte ranges that contain no valid record, each with the first check that failed."""
    return findings.filter("gap_reason IS NOT NULL").select(
        "file", "start", "stop", "inner_start", "inner_stop", "gap_reason"
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``: a struct of ``columns`` from the record a revisit refers to, or else from the record itself.

    It is null for a revisit whose original is missing. Only revisits and their originals are shuffled, and skewed
    join keys are salted. Scans ``records`` several times.
    """
    records = records.drop("original")
    record_struct = struct(*columns)
    join_key = temp_column_name(records, "target")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).withColumn(join_key, col("refers_to"))
    candidates = records.filter(~is_revisit).select(
        col("record_id").alias(join_key), record_struct.alias("original")
    )
    originals = candidates.join(
        revisits.select(join_key).distinct(), join_key, "left_semi"
    ).dropDuplicates([join_key])
    resolved = balanced_join(revisits, originals, [join_key], "left").drop(join_key)
    return (
        records.filter(~is_revisit)
        .withColumn("original", record_struct)
        .unionByName(resolved)
    )


def _compute_splits(
    files: DataFrame, max_record_bytes: int, split_bytes: int, num_tasks: int
) -> DataFrame:
    """Return the ``start`` and ``stop`` of each file split. Boundaries are searched in parallel, then reconciled."""

    def find_candidate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with _open_reader(row["file"]) as read:
                span = find_valid_span(read, max_record_bytes, Span(*row["split"]))
            yield pa.RecordBatch.from_pylist([row | {"span": list(span)}])

    def reconcile_spans(rows: pa.Table) -> pa.Table:
        uri = rows.column("file")[0].as_py()
        candidates = sorted(
            (Span(*row["split"]), Span(*row["span"])) for row in rows.to_pylist()
        )
        with _open_reader(uri) as read:
            aligned_splits = pieces(read, max_record_bytes, candidates)
            return pa.Table.from_pylist(
                [{"file": uri, **split._asdict()} for split in aligned_splits]
            )

    starts = files.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    splits = starts.selectExpr(
        "file", f"array(start, least(start + {split_bytes}L, length)) AS split"
    )
    candidate_spans = splits.repartitionByRange(num_tasks, "file", "split").mapInArrow(
        find_candidate_spans, "file string, split array<bigint>, span array<bigint>"
    )
    return materialize(
        candidate_spans.groupBy("file").applyInArrow(
            reconcile_spans, "file string, start bigint, stop bigint"
        )
    )


@contextmanager
def _open_reader(address: str) -> Iterator[Reader]:
    filesystem, path = fs.FileSystem.from_uri(address)
    with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as stream:

        def read(offset: int, size: int) -> bytes:
            stream.seek(offset)
            return stream.read(size)

        yield read


def _row(address: str, finding: Finding) -> dict:
    start, stop, record, reason, inner_start, inner_stop = finding
    location = {
        "file": address,
        "start": start,
        "stop": stop,
        "inner_start": inner_start,
        "inner_stop": inner_stop,
    }
    if record is None:
        return location | {"gap_reason": reason}
    return location | {
        "record_type": record.fields["warc-type"],
        "record_id": record.fields["warc-record-id"],
        "target_uri": record.fields.get("warc-target-uri"),
        "refers_to": record.fields.get("warc-refers-to"),
        "payload_digest": record.fields.get("warc-payload-digest"),
        "fields": record.fields,
        "http_header": record.http_header,
        "payload": record.payload,
    }
