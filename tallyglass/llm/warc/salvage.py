"""Scan a WARC archive to recover all valid records and report the corrupt byte ranges between them."""

import math
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from tallyglass.llm.warc.records import (
    VERSION_LINE,
    CorruptRecordError,
    Reader,
    Record,
    parse_record,
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_ANY_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
_LONGEST_START = len(b"WARC/1.1\r\n")
_CHUNK_BYTES = 16_384
# Members that decompress to more than this are not buffered but decompressed twice: to validate, then to parse.
_MAX_BUFFERED_BYTES = 16_000_000


class Finding(NamedTuple):
    """A scan result: either a valid record or a corrupt range (gap) with its first validation error.

    ``start`` and ``stop`` are file offsets. For a result inside a gzip member they cover the whole member, and
    ``inner_start`` and ``inner_stop`` are offsets into its decompressed bytes.
    """

    start: int
    stop: int
    record: Record | None = None
    reason: str | None = None
    inner_start: int | None = None
    inner_stop: int | None = None


class Span(NamedTuple):
    """A range of bytes in a file."""

    start: int
    stop: int


def salvage(
    read: Reader,
    max_record_bytes: int,
    start: int = 0,
    stop: float = math.inf,
    has_members: bool = True,
) -> Iterator[Finding]:
    """Yield records and gaps covering every byte of plain or gzipped data, or of one range from ``pieces``.

    Only one record is held in memory at a time. After a validation error, the search for a gzip member or version
    line resumes at the next byte, so records are recovered even within the range covered by a corrupt length
    field. False matches only extend the gap. A member with a bad checksum is reported as a single gap, because
    its headers cannot be trusted.
    """
    for _, findings in _scan_records(read, max_record_bytes, start, stop, has_members):
        yield from findings


def find_valid_span(read: Reader, max_record_bytes: int, split: Span) -> Span:
    """Return the span covering all valid records or gzip members that start in a split. It may end past the split.

    If there are none, return an empty span at the end of the split. Members are validated but not parsed.
    """
    first = last = None
    for span, _ in _scan_records(read, max_record_bytes, *split, has_members=True):
        first, last = first or span, span or last
    return Span(first.start, last.stop) if first else Span(split.stop, split.stop)


def pieces(
    read: Reader, max_record_bytes: int, candidates: Sequence[tuple[Span, Span]]
) -> Iterator[Span]:
    """Partition a file into ranges that can be scanned independently with the same results as a full scan.

    ``candidates`` pairs each split, in order, with its ``find_valid_span`` result. A split that starts mid-record
    may have matched an archive nested in that record's payload. Its span then overlaps the previous one, and only
    in that case is the split rescanned, from the end of the enclosing record.
    """
    offset, file_size = 0, candidates[-1][0].stop
    for split, span in candidates:
        if span.start < offset:
            span = find_valid_span(read, max_record_bytes, Span(offset, split.stop))
        if span.start < span.stop:
            yield Span(offset, span.stop)
            offset = span.stop
    if offset < file_size:
        yield Span(offset, file_size)


def _scan_records(
    read: Reader, max_record_bytes: int, offset: int, limit: float, has_members: bool
) -> Iterator[tuple[Span | None, Iterable[Finding]]]:
    """Yield the span and findings of each valid record or member starting before ``limit``. Gaps have no span."""
    gap = None
    while offset < limit and (prefix := read(offset, len(_GZIP_MAGIC))):
        try:
            if has_members and prefix == _GZIP_MAGIC:
                stop, findings = _open_member(read, offset, max_record_bytes)
            else:
                record = parse_record(
                    read, offset, max_record_bytes, can_seek=has_members
                )
                stop = offset + record.size
                findings = [Finding(offset, stop, record)]
        except CorruptRecordError as error:
            next_start = _find_next_start(
                read, offset + 1, limit, _ANY_START if has_members else VERSION_LINE
            )
            gap = (
                gap._replace(stop=next_start)
                if gap
                else Finding(offset, next_start, reason=str(error))
            )
            offset = next_start
            continue
        if gap:
            yield None, [gap]
        yield Span(offset, stop), findings
        offset, gap = stop, None
    if gap:
        yield None, [gap]


def _find_next_start(
    read: Reader, offset: int, limit: float, pattern: re.Pattern
) -> int:
    """Return the offset of the next match, or the end of the data. Stop searching once past ``limit``."""
    while offset < limit:
        chunk = read(offset, _CHUNK_BYTES)
        if match := pattern.search(chunk):
            return offset + match.start()
        if len(chunk) < _CHUNK_BYTES:
            return offset + len(chunk)
        offset += _CHUNK_BYTES - _LONGEST_START
    return offset


def _open_member(
    read: Reader, offset: int, max_record_bytes: int
) -> tuple[int, Iterator[Finding]]:
    """Validate the gzip member at ``offset`` and return its end offset and findings."""
    member = _GzipMember(read, offset)
    chunks = []
    size = 0
    for chunk in member:
        size += len(chunk)
        if size <= _MAX_BUFFERED_BYTES:
            chunks.append(chunk)
    reader = _ForwardReader(chunks if size <= _MAX_BUFFERED_BYTES else member)
    findings = salvage(reader, max_record_bytes, has_members=False)
    stop = member.stop
    return stop, (
        Finding(offset, stop, inner.record, inner.reason, inner.start, inner.stop)
        for inner in findings
    )


class _GzipMember:
    """An iterable over a gzip member's decompressed chunks. ``stop`` is valid only after it is fully consumed."""

    def __init__(self, read: Reader, start: int):
        self._read = read
        self._start = start
        self.stop = start

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        offset = self._start
        while not decompressor.eof:
            compressed = self._read(offset, _CHUNK_BYTES)
            if not compressed:
                raise CorruptRecordError("gzip member cut short")
            offset += len(compressed)
            try:
                yield decompressor.decompress(compressed)
            except zlib.error as error:
                raise CorruptRecordError("corrupt gzip member") from error
        self.stop = offset - len(decompressor.unused_data)


class _ForwardReader:
    """A forward-only ``Reader`` over byte chunks. Offsets must never decrease between calls."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._offset = 0
        self._held = bytearray()

    def __call__(self, offset: int, size: int) -> bytes:
        del self._held[: offset - self._offset]
        self._offset = offset
        while (
            len(self._held) < size and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return bytes(self._held[:size])
