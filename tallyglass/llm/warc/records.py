"""Serialization, parsing and validation of WARC records."""

import base64
import hashlib
import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
BLANK_LINE = b"\r\n\r\n"

_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\r\n]*)")
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
_LONG_BLOCK_BYTES = 16_000_000
_TYPICAL_HEADER_BYTES = 2_048
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# read(offset, size) returns the requested number of bytes, or fewer at the end of the input.
Reader = Callable[[int, int], bytes]


class CorruptRecordError(Exception):
    """Raised when validation fails. The message identifies the failed check."""


class Record(NamedTuple):
    """A parsed record: fields keyed by lowercase name, block split into HTTP header and payload, and size in bytes."""

    fields: dict[str, str]
    http_header: bytes
    payload: bytes
    size: int


def sha1_label(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC field value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to its fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(
    read: Reader, offset: int, max_bytes: int, can_seek: bool = False
) -> Record:
    """Parse the record at ``offset``. Raises ``CorruptRecordError`` if its syntax, length or digests are invalid.

    With ``can_seek``, a large block's terminator is checked first so that a corrupt length cannot exhaust memory.
    """
    if not VERSION_LINE.match(read(offset, 16)):
        raise CorruptRecordError("no version line")
    header = _read_header(read, offset, max_bytes)
    fields = _parse_fields(header)
    length = int(fields["content-length"])
    start = len(header) + len(BLANK_LINE)
    if length > max_bytes:
        raise CorruptRecordError("record too large")
    if (
        can_seek
        and length > _LONG_BLOCK_BYTES
        and read(offset + start + length, len(BLANK_LINE)) != BLANK_LINE
    ):
        raise CorruptRecordError("wrong length")
    raw_record = read(offset, start + length + len(BLANK_LINE))
    if raw_record[start + length :] != BLANK_LINE:
        raise CorruptRecordError("wrong length")

    block = raw_record[start : start + length]
    _check_digest(fields, "warc-block-digest", block)
    http_header, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    # In these cases the payload digest covers different bytes from those stored in the record.
    is_incomplete = (
        fields["warc-type"] == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    if not is_incomplete and b"transfer-encoding" not in http_header.lower():
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http_header, payload, len(raw_record))


def _read_header(read: Reader, offset: int, max_bytes: int) -> bytes:
    """Read progressively larger chunks until the blank line is found. A NUL byte indicates binary data instead."""
    size = _TYPICAL_HEADER_BYTES
    while True:
        header, separator, _ = read(offset, size).partition(BLANK_LINE)
        if separator:
            return header
        if len(header) < size or size > max_bytes or 0 in header:
            raise CorruptRecordError("header without end")
        size *= 4


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, joining repeated ones with commas.

    A repeated required field is rejected because it indicates two concatenated headers.
    """
    fields = {}
    for line in _LINE_CONTINUATION.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        field = _FIELD.fullmatch(line)
        if not field or field[1].lower() in fields.keys() & _REQUIRED_FIELDS:
            raise CorruptRecordError("malformed field")
        name, value = field[1].lower(), field[2].strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.keys() >= set(_REQUIRED_FIELDS) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("required field missing")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify a Base32, Base16 or Base64 digest. Skip the check if it is missing or uses an unknown algorithm."""
    algorithm, _, expected = fields.get(name, "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm in _ALGORITHMS:
        digest, expected = (
            hashlib.new(algorithm, content).digest(),
            expected.rstrip("=").upper().encode(),
        )
        encoders = (base64.b32encode, base64.b16encode, base64.b64encode)
        if not any(
            encode(digest).rstrip(b"=").upper() == expected for encode in encoders
        ):
            raise CorruptRecordError(
                f"wrong {name.removeprefix('warc-').replace('-', ' ')}"
            )
