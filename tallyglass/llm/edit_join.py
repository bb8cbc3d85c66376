"""Exact edit similarity self-join that connects every pair of texts meeting a threshold.

The longer text of a pair is split into chunks. An edit changes at most one chunk, so after k edits all but k chunks
still occur in the other text, within k / 2 of their original position as measured from the midpoint. Matching chunks
are counted for thousands of pairs at once using one bit per pair, and only pairs that pass this count filter have
their edit distance verified.

Every pair with compatible lengths is counted, so the work is quadratic in the number of texts. It is partitioned into
tiles of bounded size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyglass.llm import arrays
from tallyglass.llm.edit_distance import within_distance
from tallyglass.session import create_local_dataframe
from tallyglass.workspace import materialize

TILE_CHARS = 24_000_000
_BITMAP_INDEX_CHARS = 2_000_000
# Sized so that the bitmaps for one batch of pairs fit in the CPU cache.
_PAIRS_PER_BATCH = 1_500_000
_CHUNKED_CHARS = 500_000
# Positions are bucketed into zones, sized so that edits shift a chunk by at most this many zones.
_DRIFT_ZONES = 2
# Chunk width grows by one character at each of these lengths, because longer texts have more chance matches.
_WIDTH_THRESHOLDS = (0, 6, 24, 90, 1200)
_HASH_FACTOR = np.uint32(0x9E3779B1)

_EDGES_SCHEMA = "one bigint, other bigint"


@dataclass(frozen=True)
class EditSimilarityJoin:
    """Links texts whose edit similarity, ``1 - edit_distance / max_length``, is at least ``similarity``.

    ``tile_chars`` limits the work per task and does not affect the result.
    """

    similarity: float
    tile_chars: int = TILE_CHARS

    def edit_limit(self, length: int | np.ndarray) -> np.ndarray:
        """Return the maximum edits allowed for a text length. The epsilon offsets floating-point rounding error."""
        return np.int64((1 - self.similarity) * length + 1e-9)

    def links(self, texts: DataFrame) -> DataFrame:
        """Return enough edges between components to connect all similar texts.

        ``texts`` needs ``component``, ``length`` and non-empty ``text`` values, and is read several times.
        Rows in the same component are treated as already connected.
        """
        spark = texts.sparkSession
        tiled_texts, length_ranges = self._tiled(texts)
        edge_dfs = [create_local_dataframe(spark, [], _EDGES_SCHEMA)]
        # Each step pairs every tile with one later tile, so a shuffle contains at most two copies of any text.
        for step in count():
            cell_assignments = [
                {
                    "cell": tile,
                    "tile": tile + offset,
                    "is_seeker": offset == step,
                    "is_target": offset == 0,
                }
                | {
                    "least": int(min_length - self.edit_limit(min_length)),
                    "most": int(max_length / self.similarity) + 1,
                }
                for tile, ((_, max_length), (min_length, _)) in enumerate(
                    zip(length_ranges, length_ranges[step:])
                )
                if min_length - self.edit_limit(min_length) <= max_length
                for offset in {0, step}
            ]
            if not cell_assignments:
                return reduce(lambda acc, df: acc.union(df), edge_dfs)
            schema = "cell int, tile int, is_seeker boolean, is_target boolean, least bigint, most bigint"
            cell_rows = tiled_texts.join(
                broadcast(create_local_dataframe(spark, cell_assignments, schema)),
                "tile",
            )
            cell_rows = cell_rows.filter("length BETWEEN least AND most").drop(
                "tile", "least", "most"
            )
            grouped = cell_rows.repartitionById(
                len(length_ranges) - step, "cell"
            ).groupBy("cell")
            edge_dfs.append(
                materialize(
                    grouped.applyInArrow(
                        lambda cell: self._cell_links(cell), _EDGES_SCHEMA
                    )
                )
            )

    def _tiled(self, texts: DataFrame) -> tuple[DataFrame, list[list[int]]]:
        """Assign each row a ``tile`` by length, and return the rows with each tile's minimum and maximum length."""
        spark = texts.sparkSession
        chars_by_length = sorted(texts.groupBy("length").agg(F.sum("length")).collect())
        chars_per_task = sum(chars for _, chars in chars_by_length) // (
            2 * spark.sparkContext.defaultParallelism
        )
        capacity = min(self.tile_chars, max(chars_per_task, _BITMAP_INDEX_CHARS))
        tile_assignments = []
        length_ranges = []
        remaining_capacity = 0
        for length, chars in chars_by_length:
            num_tiles = -(-chars // max(capacity, length))
            if chars > remaining_capacity:
                length_ranges += [[length, length] for _ in range(num_tiles)]
                remaining_capacity = capacity
            length_ranges[-1][1], remaining_capacity = (
                length,
                remaining_capacity - chars,
            )
            tile_assignments.append(
                {
                    "length": length,
                    "first": len(length_ranges) - num_tiles,
                    "tiles": num_tiles,
                }
            )
        assigned_texts = texts.join(
            broadcast(
                create_local_dataframe(
                    spark, tile_assignments, "length int, first int, tiles int"
                )
            ),
            "length",
        )
        return (
            assigned_texts.selectExpr(
                "component", "length", "text", "first + pmod(hash(text), tiles) AS tile"
            ),
            length_ranges,
        )

    def _cell_links(self, cell: pa.Table) -> pa.Table:
        """Return the edges for one tile pair, skipping the distance check for texts that are already connected."""
        cell = cell.sort_by([("is_seeker", "ascending"), ("length", "ascending")])
        texts = cell.column("text").combine_chunks()
        labels = cell.column("component").to_numpy().copy()
        edges = []
        lengths, is_probe, is_target = arrays.columns_to_numpy(
            cell, "length", "is_seeker", "is_target"
        )
        for probes, targets in self._candidates(
            texts, lengths.astype(np.int64), is_target.sum(), (~is_probe).sum()
        ):
            is_unconnected = labels[probes] != labels[targets]
            probes = probes[is_unconnected]
            targets = targets[is_unconnected]
            for start, size in zip(*arrays.find_runs(probes)):
                probe = probes[start]
                candidates = targets[start : start + size]
                text = texts[probe].as_py()
                limit = int(self.edit_limit(lengths[probe]))
                while len(
                    candidates := candidates[labels[candidates] != labels[probe]]
                ):
                    target, candidates = candidates[0], candidates[1:]
                    if within_distance(text, texts[target].as_py(), limit):
                        edges.append((labels[probe], labels[target]))
                        labels[labels == labels[probe]] = labels[target]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    def _candidates(
        self, texts: pa.Array, lengths: np.ndarray, num_targets: int, first_probe: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (probe, target) indices where the target comes first. Texts must be sorted by length."""
        limits = self.edit_limit(lengths)
        min_lengths = lengths - limits
        for start, stop in _bucket_by_length(lengths[:num_targets]):
            probe_start = max(first_probe, start + 1)
            probe_stop = np.searchsorted(min_lengths, lengths[stop - 1], "right")
            if probe_start >= probe_stop:
                continue
            index = _ChunkBitmapIndex(
                texts[start:stop],
                lengths[start:stop],
                self._width(lengths[start]),
                int(limits[probe_stop - 1]),
            )
            batch_size = max(
                1,
                min(
                    _PAIRS_PER_BATCH // (stop - start),
                    _CHUNKED_CHARS // lengths[probe_stop - 1],
                ),
            )
            for batch_start in range(probe_start, probe_stop, batch_size):
                batch = slice(batch_start, min(batch_start + batch_size, probe_stop))
                probes, targets = index.holders(
                    texts[batch], lengths[batch], limits[batch]
                )
                probes = probes + batch_start
                targets = targets + start
                is_candidate = (targets < probes) & (
                    lengths[targets] >= min_lengths[probes]
                )
                yield probes[is_candidate], targets[is_candidate]

    def _width(self, length: int) -> int:
        """Return a chunk width, in characters, small enough that a useful fraction of chunks remains unedited."""
        width = sum(length >= threshold for threshold in _WIDTH_THRESHOLDS)
        while width > 1 and width * (1 - self.similarity) > 0.8:
            width -= 1
        return width


class _ChunkBitmapIndex:
    """Maps each (zone, chunk hash) key to a bitmap of the texts that contain such a chunk in or near that zone."""

    def __init__(
        self, texts: pa.Array, lengths: np.ndarray, width: int, max_edits: int
    ):
        self._count = len(texts)
        self._width = width
        self._row_bytes = -(-len(texts) // 8)
        self._zone_chars = (max_edits + 1) // (2 * _DRIFT_ZONES) + 1
        self._hash_bits = min(max((20 * max_edits).bit_length(), 9), 19)
        self._middle = (lengths[-1] + max_edits) // 2 + 1
        num_zones = 2 * self._middle // self._zone_chars + 1
        exact_bitmaps = np.zeros(
            (num_zones, self._row_bytes << self._hash_bits), np.uint8
        )
        for bit, start in enumerate(range(0, len(texts), self._row_bytes)):
            batch = slice(start, start + self._row_bytes)
            counts, keys = self._keys(texts[batch], lengths[batch], stride=1)
            exact_bitmaps.ravel()[
                keys * self._row_bytes + arrays.row_numbers(counts)
            ] |= (1 << bit)
        # An extra empty zone serves as padding for shorter texts, which have fewer chunks.
        nearby_bitmaps = np.pad(exact_bitmaps, ((0, 1), (0, 0)))
        for shift in range(1, _DRIFT_ZONES + 1):
            nearby_bitmaps[shift:-1] |= exact_bitmaps[:-shift]
            nearby_bitmaps[: -1 - shift] |= exact_bitmaps[shift:]
        self._bits = nearby_bitmaps.reshape(-1, self._row_bytes)

    def holders(
        self, texts: pa.Array, lengths: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe, indexed text) index pairs where the number of unmatched probe chunks is within the limit."""
        counts, keys = self._keys(texts, lengths, stride=self._width)
        keys_by_chunk = np.full((counts.max(), len(texts)), -1)
        keys_by_chunk[arrays.concat_ranges(0, counts), arrays.row_numbers(counts)] = (
            keys
        )
        min_matches = np.maximum(counts - limits, 0)[:, None]
        meets_threshold = np.full((len(texts), self._row_bytes), 255, np.uint8)
        for bit_pos, bit_plane in enumerate(
            _bitwise_sums(
                self._bits.take(chunk_keys, axis=0) for chunk_keys in keys_by_chunk
            )
        ):
            threshold_bit_unset = np.where(min_matches >> bit_pos & 1, 0, 255).astype(
                np.uint8
            )
            meets_threshold = (
                bit_plane & meets_threshold
                | (bit_plane | meets_threshold) & threshold_bit_unset
            )
        nonzero_indices = np.flatnonzero(meets_threshold != 0)
        hits, bits = np.unpackbits(
            meets_threshold.ravel()[nonzero_indices, None], axis=1, bitorder="little"
        ).nonzero()
        probes, byte = np.divmod(nonzero_indices[hits], self._row_bytes)
        targets = bits * self._row_bytes + byte
        return probes[targets < self._count], targets[targets < self._count]

    def _keys(
        self, texts: pa.Array, lengths: np.ndarray, stride: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text chunk counts and packed (zone, hash) keys for chunks starting every ``stride`` characters."""
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
        )
        counts = np.maximum((lengths - self._width) // stride + 1, 0)
        positions = arrays.concat_ranges(0, counts) * stride
        starts = positions + np.repeat(arrays.offsets(lengths)[:-1], counts)
        hashes = np.zeros(len(positions), np.uint32)
        for offset in range(self._width):
            hashes = (hashes + code_points[offset:].take(starts)) * _HASH_FACTOR
        zones = (
            positions + np.repeat(self._middle - lengths // 2, counts)
        ) // self._zone_chars
        return counts, zones << self._hash_bits | hashes >> (32 - self._hash_bits)


def _bucket_by_length(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split ascending lengths into index ranges of bounded size, within which lengths differ by at most 25%."""
    for start, size in zip(*arrays.find_runs(np.log(lengths) // np.log(1.25))):
        for bucket in arrays.slice_by_weight(
            lengths[start : start + size] + 32, _BITMAP_INDEX_CHARS
        ):
            yield start + bucket.start, start + bucket.stop


def _bitwise_sums(addends: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Count the set bits at each position with carry-save adders, yielding bit planes least significant first.

    The input arrays are modified in place.
    """
    pending: list[list[np.ndarray]] = []

    def add(bits: np.ndarray, bit_pos: int) -> None:
        while bit_pos < len(pending) and len(pending[bit_pos]) == 2:
            carry, (total,) = pending[bit_pos].pop(), pending[bit_pos]
            carry ^= total
            total ^= bits
            np.bitwise_or(carry, total, out=total)
            bits ^= carry
            total ^= bits
            pending[bit_pos], bits, bit_pos = [bits], total, bit_pos + 1
        if bit_pos == len(pending):
            pending.append([])
        pending[bit_pos].append(bits)

    for addend in addends:
        add(addend, 0)
    for bit_pos, operands in enumerate(pending):
        if len(operands) == 2:
            add(np.zeros_like(operands[0]), bit_pos)
        yield pending[bit_pos][0]
