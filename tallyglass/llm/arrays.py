"""NumPy helpers for hashing and for ragged arrays, stored as a flat array plus per-row counts."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively, so every output bit depends on all input bits. The result is unsigned."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> np.uint64(30))
    bits *= _FIRST_FACTOR
    bits ^= bits >> np.uint64(27)
    bits *= _SECOND_FACTOR
    bits ^= bits >> np.uint64(31)
    return bits


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute an order-dependent hash of pairs of 64-bit integers. The first argument must already be hashed."""
    return mix64(hashes.view(np.uint64) * GOLDEN_GAMMA + values.view(np.uint64))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_numbers(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    row_offsets = offsets(counts)
    return np.arange(row_offsets[-1]) + np.repeat(starts - row_offsets[:-1], counts)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def slice_by_weight(weights: np.ndarray, capacity: int) -> list[slice]:
    """Split rows into contiguous slices whose total weight, excluding the last row, is within ``capacity``."""
    starts, lengths = find_runs(offsets(weights)[:-1] // capacity)
    return [
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column into per-row counts and values. Null lists are treated as empty."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    ), lists.flatten().to_numpy(zero_copy_only=False)


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays."""
    return [table.column(name).to_numpy(zero_copy_only=False) for name in names]
