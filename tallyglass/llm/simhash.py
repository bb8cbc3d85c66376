"""Vectorised line normalisation and SimHash fingerprinting (Charikar, 2002).

Each fingerprint bit is a majority vote over a line's distinct words. All words contribute to the first 128 bits, so
their Hamming distance estimates the angle between two lines. The remaining bits form 32-bit *blocks* that use sparse
hyperplanes (Achlioptas, 2003): each depends on a small subset of the words. An edit only affects blocks whose subset
it changes, so by the pigeonhole principle a few edits leave at least one block intact, regardless of line length.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyglass.llm import arrays
from tallyglass.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    WHITE_SPACE,
    Words,
    build_translation_table,
)

# Number of 64-bit fingerprint parts computed from all words. Each remaining part holds two blocks.
DENSE_PARTS = 2

_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"
# Minimum letters in a block's word subset; with fewer, unrelated lines often collide. A word counts for at most half.
_JURY_LETTERS, _MOST_LETTERS = 26, 13
# Each word is packed into one integer sort key: line index, truncated hash and letter count.
_HASH_BITS, _LETTER_BITS = 36, 4
_WORD_BITS = _HASH_BITS + _LETTER_BITS
# Votes are summed in parallel in the eight bytes of an integer (SWAR), which limits each chunk to 255 words.
_LOWEST_BITS = np.uint64(0x0101010101010101)
_VOTES_AT_ONCE = 255


def normalised_words(
    lines: pa.Array, fold_digits: bool = True, drop_symbols: bool = True
) -> Words:
    """Tokenise each line into lowercase words. ``fold_digits`` replaces every ASCII digit with 0.

    With ``drop_symbols``, a word is a run of letters, marks and digits; otherwise lines are split on whitespace.
    """
    lowered = pc.utf8_lower(lines)
    if drop_symbols:
        lowered = pc.replace_substring_regex(lowered, _OTHER_SEPARATORS, " ")
    return Words.split(
        lowered,
        build_translation_table(
            ASCII_NON_ALPHANUMERIC if drop_symbols else WHITE_SPACE, False, fold_digits
        ),
    )


def normalised_text(words: Words) -> pa.Array:
    """Join each line's words with single spaces."""
    return pc.binary_join(arrays.to_list_array(words.counts, words.as_strings()), " ")


def normalised_lengths(words: Words) -> np.ndarray:
    """Count the code points in each line's ``normalised_text`` without building the string."""
    word_offsets = arrays.offsets(words.counts)
    byte_lengths = np.diff(arrays.offsets(words.lengths)[word_offsets]) + np.maximum(
        words.counts - 1, 0
    )
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    line_starts = np.append(words.starts, len(words.data))[word_offsets]
    return (
        byte_lengths - np.diff(np.searchsorted(continuation_bytes, line_starts))
    ).astype(np.int32)


def sequence_hashes(counts: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    """Return an order-sensitive 128-bit hash of each line's words as two 64-bit halves. Lines must be non-empty."""
    positional_hashes = arrays.combine_hashes(hashes, arrays.concat_ranges(0, counts))
    return [
        np.add.reduceat(half, arrays.offsets(counts)[:-1]).view(np.int64)
        for half in (positional_hashes, arrays.mix64(positional_hashes))
    ]


def hamming_radius(similarity: float, num_bits: int) -> int:
    """Return a high-probability upper bound on the Hamming distance of two lines with the given edit similarity.

    The distance is measured over ``num_bits`` dense bits. Short words take few edits to change, so the fraction of
    differing words is assumed to be 1.5 times the fraction of differing letters.
    """
    flip_prob = math.acos(max(1 - 1.5 * (1 - similarity), 0)) / math.pi
    return math.floor(
        num_bits * flip_prob + 2 * math.sqrt(num_bits * flip_prob * (1 - flip_prob))
    )


def simhashes(
    counts: np.ndarray, hashes: np.ndarray, lengths: np.ndarray, blocks: int
) -> np.ndarray:
    """Compute each line's dense parts followed by its ``blocks`` sparse blocks, from word hashes and lengths.

    Lines must be non-empty. Words are deduplicated per line so that common words don't make all long lines similar.
    """
    keys = arrays.row_numbers(counts).view(np.uint64) << _HASH_BITS | hashes >> (
        64 - _HASH_BITS
    )
    keys = np.sort(
        keys << _LETTER_BITS | np.minimum(lengths, _MOST_LETTERS).view(np.uint64)
    )
    keys = keys[arrays.find_runs(keys)[0]]
    line_starts, word_counts = arrays.find_runs(keys >> _WORD_BITS)
    features = keys << (64 - _WORD_BITS)
    feature_hashes = [
        arrays.mix64(features + np.uint64(part + 1)) for part in range(DENSE_PARTS + 1)
    ]
    dense = [
        _majority_vote(part_hashes, line_starts, word_counts)
        for part_hashes in feature_hashes[1:]
    ]
    sparse = _block_majority_votes(
        feature_hashes[0],
        *_block_word_ranges(
            keys, line_starts[:, None], (line_starts + word_counts)[:, None], blocks
        )
    )
    return np.packbits(
        np.hstack([*dense, sparse.reshape(len(word_counts), 32 * blocks)]), axis=1
    ).view(np.int64)


def _majority_vote(
    feature_hashes: np.ndarray, line_starts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    chunk_counts = -(-words // _VOTES_AT_ONCE)
    chunk_starts = np.repeat(
        line_starts, chunk_counts
    ) + _VOTES_AT_ONCE * arrays.concat_ranges(0, chunk_counts)
    sums = [
        np.add.reduceat(feature_hashes >> bit & _LOWEST_BITS, chunk_starts)
        for bit in range(8)
    ]
    bit_counts = np.column_stack(sums).view(np.uint8)
    thresholds = words // 2
    first_chunks = arrays.offsets(chunk_counts)[:-1]
    is_set = bit_counts[first_chunks] > thresholds.astype(np.uint8)[:, None]
    for line in np.flatnonzero(chunk_counts > 1):
        is_set[line] = (
            bit_counts[first_chunks[line] :][: chunk_counts[line]].sum(axis=0)
            > thresholds[line]
        )
    return is_set


def _block_word_ranges(
    keys: np.ndarray, line_starts: np.ndarray, line_ends: np.ndarray, blocks: int
) -> tuple[np.ndarray, ...]:
    """Return the word subset for each block of each line, as the start and stop of two index ranges.

    Words are placed on a hash ring where each block has a fixed position. A block takes the words after its position
    until it has enough letters or covers the whole line. The second range handles wraparound at the end of the ring.
    """
    ring_positions = np.arange(blocks, dtype=np.uint64) * np.uint64(
        (1 << _WORD_BITS) // blocks
    )
    starts = np.searchsorted(
        keys,
        np.arange(len(line_starts), dtype=np.uint64)[:, None] << _WORD_BITS
        | ring_positions,
    )
    letter_offsets = arrays.offsets((keys & (1 << _LETTER_BITS) - 1).view(np.int64))
    target_offsets = letter_offsets[starts] + _JURY_LETTERS
    stops = np.minimum(np.searchsorted(letter_offsets, target_offsets), line_ends)
    remaining_letters = np.maximum(target_offsets - letter_offsets[line_ends], 0)
    return (
        starts,
        stops,
        line_starts,
        np.minimum(
            np.searchsorted(
                letter_offsets, letter_offsets[line_starts] + remaining_letters
            ),
            starts,
        ),
    )


def _block_majority_votes(
    feature_hashes: np.ndarray, *bounds: np.ndarray
) -> np.ndarray:
    def sum_ranges(prefix_sums: np.ndarray) -> np.ndarray:
        start, stop, wrap_start, wrap_stop = (prefix_sums[bound] for bound in bounds)
        return stop - start + wrap_stop - wrap_start

    # Byte counters overflow into each other in a prefix sum, but the difference of two prefix sums is still correct.
    padded = np.append(np.uint64(0), feature_hashes)
    bit_counts = np.stack(
        [sum_ranges(np.cumsum(padded >> bit & _LOWEST_BITS)) for bit in range(4)],
        axis=2,
    )
    return (
        bit_counts.view(np.uint8)
        > (sum_ranges(np.arange(len(padded))) // 2).astype(np.uint8)[..., None]
    )
