"""Vectorised word tokenisation and hashing, operating directly on Arrow buffers."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyglass.llm.arrays import (
    mix64,
    combine_hashes,
    offsets,
    slice_by_weight,
    concat_ranges,
    row_numbers,
)

# About half a million words, which need roughly 100 MB of intermediate arrays.
TEXT_BATCH_BYTES = 3_000_000
_ROW_BYTES = 32
# Words longer than this are hashed individually.
_SHORT_WORD_BYTES = 64

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_SPACE = ord(" ")


def build_translation_table(
    separators: bytes, lower_case: bool = False, fold_digits: bool = False
) -> bytes:
    """Build a byte translation table that maps separators to spaces, and optionally A-Z to a-z and digits to 0."""
    table = bytes(range(256)).lower() if lower_case else bytes(range(256))
    if fold_digits:
        table = table.translate(bytes.maketrans(b"123456789", b"0" * 9))
    return table.translate(bytes.maketrans(separators, b" " * len(separators)))


def split_batches(
    batches: Iterable[pa.RecordBatch], capacity: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds at most about ``capacity`` bytes of ``text``."""
    for batch in batches:
        # Python workers are reused, so Arrow would otherwise retain memory from earlier jobs.
        pa.default_memory_pool().release_unused()
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes + _ROW_BYTES, capacity):
            yield batch[row_slice]


def text_bytes(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[bytes, np.ndarray]:
    """Add a prefix and suffix to each text and return the concatenated UTF-8 bytes and offsets. Nulls are empty."""
    joined = pc.binary_join_element_wise(
        before, texts.cast(pa.string()).fill_null(""), after, ""
    )
    bounds = offsets(pc.binary_length(joined).to_numpy())
    return joined.buffers()[2][: bounds[-1]].to_pybytes(), bounds


def to_string_array(
    lengths: np.ndarray, data: np.ndarray | bytes, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from consecutive byte ranges of the given lengths."""
    bounds = pa.array(offsets(lengths), pa.int32())
    return pa.Array.from_buffers(
        data_type, len(lengths), [None, bounds.buffers()[1], pa.py_buffer(data)]
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored as byte ranges into ``data`` with a word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Apply a table from ``build_translation_table`` and split the texts on spaces. A null text has no words."""
        joined, bounds = text_bytes(texts, before=" ")
        data = np.frombuffer(joined.translate(translation_table) + b" " * 8, np.uint8)
        is_space = data == _SPACE
        edges = np.flatnonzero(is_space[1:] != is_space[:-1])
        start_edges, end_edges = edges[0::2], edges[1::2]
        return cls(
            data,
            start_edges + 1,
            end_edges - start_edges,
            np.diff(np.searchsorted(start_edges, bounds)),
        )

    def as_strings(self) -> pa.Array:
        """Return all words in order as an Arrow string array."""
        return to_string_array(
            self.lengths, self.data[self.data != _SPACE], pa.string()
        )

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and their start offsets plus the end offset."""
        keep_mask = self.data != _SPACE
        keep_mask[self.starts + self.lengths] = True
        return self.data[keep_mask], offsets(self.lengths + 1)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, eight bytes at a time."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        hashes = mix64(
            blocks[self.starts] & masks[np.minimum(self.lengths, 8)]
        ) + self.lengths.view(np.uint64)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = combine_hashes(
                hashes[pending],
                blocks[self.starts[pending] + offset] & masks[np.minimum(remaining, 8)],
            )
            pending = pending[remaining > 8]
        for index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of ``width``-word n-grams in each text and the hash of every n-gram.

        With ``keep_short``, a text with at least one but fewer than ``width`` words counts as a single n-gram.
        """
        counts = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, int(keep_short))
        )
        # Zero-pad short texts to one full n-gram.
        padding = np.where(counts > 0, np.maximum(width - self.counts, 0), 0)
        text_offsets = offsets(self.counts + padding)
        hashes = np.zeros(text_offsets[-1] + width, np.uint64)
        hashes[concat_ranges(text_offsets[:-1], self.counts)] = self.hashes()
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = combine_hashes(hashes[:-step], hashes[step:])
            current_width = current_width + step
        return counts, hashes[concat_ranges(text_offsets[:-1], counts)]


def distinct_per_row(
    counts: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row of a ragged array. ``values`` is reordered in place."""
    bounds = offsets(counts).tolist()
    for start, stop in zip(bounds, bounds[1:]):
        values[start:stop].sort()
    row_indices = row_numbers(counts)
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (row_indices[1:] != row_indices[:-1])
    return np.bincount(row_indices[is_first], minlength=len(counts)), values[is_first]
