"""Vectorised XXH64 over many short byte ranges of one buffer. One call per range would be ten times slower."""

import numpy as np
import xxhash

from tallyglass.llm import arrays

# The five primes of XXH64.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
# XXH64 processes inputs of at least this length in stripes. Such ranges are rare and are hashed individually.
_STRIPE_BYTES = 32


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte range of ``data`` given by ``starts`` and ``lengths``."""
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = np.minimum(lengths, _STRIPE_BYTES).astype(np.uint8)
    hashes = np.empty(len(starts), np.uint64)
    order = np.argsort(sizes, kind="stable")
    for run_start, run_length in zip(*arrays.find_runs(sizes[order])):
        indices = order[run_start : run_start + run_length]
        if (size := int(sizes[indices[0]])) < _STRIPE_BYTES:
            hashes[indices] = _hash_fixed_length(blocks, starts[indices], size, seed)
        else:
            buffer, bounds = data.tobytes(), zip(
                starts[indices].tolist(), (starts[indices] + lengths[indices]).tolist()
            )
            digests = (
                xxhash.xxh64_intdigest(buffer[start:stop], seed)
                for start, stop in bounds
            )
            hashes[indices] = np.fromiter(digests, np.uint64)
    return hashes


def _hash_fixed_length(
    blocks: np.ndarray, starts: np.ndarray, size: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), (seed + _P5 + size) % 2**64, np.uint64)
    for offset in range(0, size - 7, 8):
        state = (
            _rotate_left(
                state ^ _rotate_left(blocks[starts + offset] * _P2, 31) * _P1, 27
            )
            * _P1
            + _P4
        )
    tail = blocks[starts + size // 8 * 8]
    if size & 4:
        state = _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        tail = tail >> 32
    for _ in range(size & 3):
        state = _rotate_left(state ^ (tail & 0xFF) * _P5, 11) * _P1
        tail = tail >> 8
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
