"""Check whether two strings are within a given Levenshtein distance."""

import math
from collections.abc import Sequence
from itertools import count

import numpy as np

_COLUMNS_PER_BATCH = 32
# Above the first length, a greedy edit script is cheaper than banded DP. Above the second, the band is too large.
_SCRIPTED_LENGTH, _BANDED_LENGTH = 1_000, 8_000
_LANE_BYTES_PER_BATCH = 512

# Two strings and the maximum edit distance allowed between them.
Pair = tuple[str, str, int]


def within_distance(one: str, other: str, limit: int) -> bool:
    """Return whether the strings differ by at most ``limit`` code point insertions, deletions and substitutions.

    A linear-time fast path accepts near-duplicates by finding any edit script within the limit. The exact
    distance, which takes quadratic time, is computed only if that fails.
    """
    if abs(len(one) - len(other)) > limit:
        return False
    return (
        _has_short_script(one, other, limit, try_greedy=True)
        or levenshtein(one, other, limit) <= limit
    )


def batch_within_distance(pairs: Sequence[Pair]) -> np.ndarray:
    """Evaluate ``within_distance`` for many pairs. Pairs with similar limits are batched, which is much faster."""
    results, pending = np.zeros(len(pairs), bool), {}
    for i, (one, other, limit) in enumerate(pairs):
        shorter, longer = sorted((one, other), key=len)
        if len(longer) > _BANDED_LENGTH or len(longer) - len(shorter) > limit:
            results[i] = within_distance(one, other, limit)
        elif len(longer) <= limit or _has_short_script(
            one, other, limit, try_greedy=len(longer) > _SCRIPTED_LENGTH
        ):
            results[i] = True
        else:
            pending[i] = shorter, longer, limit
    pending_indices = sorted(pending, key=lambda i: pending[i][2])
    while pending_indices:
        lane_bytes = (pending[pending_indices[-1]][2] + 1) // 8 + 1
        batch_indices = pending_indices[-(_LANE_BYTES_PER_BATCH // lane_bytes + 1) :]
        results[batch_indices] = _within_distance_banded(
            [pending[i] for i in batch_indices], lane_bytes
        )
        del pending_indices[-len(batch_indices) :]
    return results


def levenshtein(one: str, other: str, limit: float = math.inf) -> int:
    """Compute the edit distance with the bit-parallel algorithm of Myers (1999), storing DP columns as bit vectors.

    Values never decrease along a diagonal of the DP matrix, so once the final cell's diagonal exceeds ``limit``,
    that value is returned early.
    """
    shorter, longer = sorted(
        (np.frombuffer(text.encode("utf-32-le"), "<u4") for text in (one, other)),
        key=len,
    )
    for _ in ("start", "end"):
        prefix_length = np.append(shorter != longer[: len(shorter)], True).argmax()
        shorter, longer = shorter[prefix_length:][::-1], longer[prefix_length:][::-1]
    symbols, distance = shorter.tolist(), len(longer)
    match_masks = {
        code: int.from_bytes(np.packbits(longer == code, bitorder="little"), "little")
        for code in set(symbols)
    }
    mask = (1 << len(longer)) - 1
    vert_pos, vert_neg = mask, 0
    for start in range(0, len(symbols), _COLUMNS_PER_BATCH):
        stop = min(start + _COLUMNS_PER_BATCH, len(symbols))
        for symbol in symbols[start:stop]:
            eq = match_masks[symbol] | vert_neg
            diag_zero = (((eq & vert_pos) + vert_pos) ^ vert_pos) | eq
            horiz_pos = (vert_neg | mask ^ (diag_zero | vert_pos)) << 1 | 1
            horiz_neg = (vert_pos & diag_zero) << 1
            vert_pos = (horiz_neg | mask ^ (diag_zero | horiz_pos)) & mask
            vert_neg = horiz_pos & diag_zero & mask
        prefix_mask = mask >> len(symbols) - stop
        if (
            distance := stop
            + (vert_pos & prefix_mask).bit_count()
            - (vert_neg & prefix_mask).bit_count()
        ) > limit:
            break
    return distance


def _within_distance_banded(pairs: Sequence[Pair], lane_bytes: int) -> np.ndarray:
    """Run Myers' algorithm on only the diagonals reachable within each pair's edit limit (Hyyrö, 2003).

    Each pair must list its shorter string first. Pairs are packed into lanes of one large integer, so each step
    computes a column of every DP matrix. A lane has one bit for each of its ``limit`` + 1 diagonals, plus a high
    guard bit that stops carries from reaching the next lane.
    """
    short_lengths, long_lengths, limits = np.array(
        [(len(shorter), len(longer), limit) for shorter, longer, limit in pairs]
    ).T
    length_diffs = long_lengths - short_lengths
    upper_bandwidths = (limits - length_diffs) // 2
    match_masks = _band_match_masks(pairs, upper_bandwidths.tolist(), lane_bytes)
    mask = _low_bit_masks([8 * lane_bytes - 1] * len(pairs), lane_bytes)
    vert_neg = _low_bit_masks(upper_bandwidths.tolist(), lane_bytes)
    vert_pos, diag_zero_columns = mask ^ vert_neg, []
    for column in match_masks:
        eq = int.from_bytes(column.tobytes(), "little") | vert_neg
        diag_zero = ((((eq & vert_pos) + vert_pos) ^ vert_pos) | eq) & mask
        horiz_pos = vert_neg | mask ^ (diag_zero | vert_pos)
        diag_shifted = diag_zero >> 1 & mask
        vert_pos = vert_pos & diag_zero | mask ^ (diag_shifted | horiz_pos)
        vert_neg = diag_shifted & horiz_pos
        diag_zero_columns.append(diag_zero.to_bytes(len(column), "little"))
    # The final cell's diagonal starts at the length difference and increases by one at each unset diag_zero bit.
    byte, bit = np.divmod(
        8 * lane_bytes * np.arange(len(pairs)) + upper_bandwidths + length_diffs, 8
    )
    is_diag_zero = (
        np.frombuffer(b"".join(diag_zero_columns), np.uint8).reshape(match_masks.shape)[
            :, byte
        ]
        >> bit.astype(np.uint8)
        & 1
    )
    zero_cost_steps = (
        is_diag_zero & (np.arange(len(match_masks))[:, None] < short_lengths)
    ).sum(axis=0, dtype=np.int64)
    return long_lengths - zero_cost_steps <= limits


def _band_match_masks(
    pairs: Sequence[Pair], upper_bandwidths: list[int], lane_bytes: int
) -> np.ndarray:
    """Build symbol match bitmasks, with one row per DP column and one lane per pair.

    ``upper_bandwidths`` gives the number of diagonals above the main diagonal in each pair's band.
    """
    num_columns = max(len(shorter) for shorter, _, _ in pairs)
    padded_length = num_columns + 8 * lane_bytes
    # The padding character does not affect cells within a pair's own DP matrix.
    short_codes = _code_point_matrix(
        [shorter.ljust(num_columns) for shorter, _, _ in pairs]
    )
    long_codes = _code_point_matrix(
        [
            (" " * shift + longer).ljust(padded_length)
            for (_, longer, _), shift in zip(pairs, upper_bandwidths)
        ]
    )
    match_masks = np.zeros((lane_bytes, num_columns, len(pairs)), np.uint8)
    for diagonal in reversed(range(8 * lane_bytes)):
        bits = match_masks[diagonal // 8]
        bits += bits
        bits += (long_codes[diagonal : diagonal + num_columns] == short_codes).view(
            np.uint8
        )
    return match_masks.transpose(1, 2, 0).reshape(num_columns, -1)


def _code_point_matrix(texts: list[str]) -> np.ndarray:
    """Return the code points of equal-length strings, one column per string, in the smallest dtype that fits."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").reshape(
        len(texts), -1
    )
    return code_points.T.astype(np.min_scalar_type(code_points.max()), order="C")


def _low_bit_masks(counts: list[int], lane_bytes: int) -> int:
    """Return a packed integer in which lane ``i`` has its lowest ``counts[i]`` bits set."""
    return int.from_bytes(
        b"".join(
            ((1 << num_bits) - 1).to_bytes(lane_bytes, "little") for num_bits in counts
        ),
        "little",
    )


def _has_short_script(one: str, other: str, limit: int, try_greedy: bool) -> bool:
    """Return whether linear-time heuristics find an edit script within ``limit``. False negatives are possible."""
    if (
        one.count(" ") == other.count(" ")
        and _substitution_cost(one.split(" "), other.split(" ")) <= limit
    ):
        return True
    return try_greedy and _greedy_edit_cost(one.split(" "), other.split(" ")) <= limit


def _substitution_cost(one: list[str], other: list[str]) -> int:
    """Return the cost of an edit script that replaces each mismatched word in place."""
    return sum(
        max(len(word), len(other_word))
        for word, other_word in zip(one, other)
        if word != other_word
    )


def _greedy_edit_cost(one: list[str], other: list[str], match_length: int = 3) -> int:
    """Return the cost of greedily replacing whole words, including spaces, between runs of ``match_length`` matches."""
    cost = pos = other_pos = 0
    size, other_size = len(one), len(other)
    while pos < size or other_pos < other_size:
        while pos < size and other_pos < other_size and one[pos] == other[other_pos]:
            pos, other_pos = pos + 1, other_pos + 1
        match_pos, other_match_pos = _find_next_match(
            one, other, pos, other_pos, match_length
        )
        gaps = one[pos:match_pos], other[other_pos:other_match_pos]
        gap_cost = max(sum(map(len, words)) + len(words) for words in gaps)
        # Individual words may still match between two nearby edits.
        cost += (
            min(gap_cost, _greedy_edit_cost(*gaps, 1))
            if match_length > 1 and min(map(len, gaps)) > 1
            else gap_cost
        )
        pos, other_pos = match_pos, other_match_pos
    return cost


def _find_next_match(
    one: list[str], other: list[str], pos: int, other_pos: int, match_length: int
) -> tuple[int, int]:
    """Return the nearest positions where ``match_length`` words match, stopping at the end of both texts."""
    seen, other_seen = {}, {}
    for offset in count():
        ngram = tuple(one[pos + offset : pos + offset + match_length])
        other_ngram = tuple(
            other[other_pos + offset : other_pos + offset + match_length]
        )
        seen.setdefault(ngram, pos + offset)
        other_seen.setdefault(other_ngram, other_pos + offset)
        for candidate in (ngram, other_ngram):
            if candidate in seen and candidate in other_seen:
                return seen[candidate], other_seen[candidate]
