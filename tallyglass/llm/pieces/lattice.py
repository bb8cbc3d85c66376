"""Build the segmentation lattice for a batch of texts and sample paths through it.

A text's lattice splits into independent *chunks* wherever no piece can span two adjacent bytes, which includes
every word boundary. Each distinct chunk is built once, and all chunks are processed together as flat arrays.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyglass.llm import arrays
from tallyglass.llm.pieces.vocabulary import Vocabulary
from tallyglass.llm.words import to_string_array

# Sentinel target for an edge that ends its chunk.
END = -1


class SampledPaths(NamedTuple):
    """One sampled path per text, stored as a flat array of edges and the start offset of each chunk."""

    edges: np.ndarray
    chunk_starts: np.ndarray


class Lattice:
    """A segmentation lattice whose nodes are byte positions and whose edges are pieces, ordered longest first.

    Byte fallback is used only for characters that aren't pieces themselves. The outgoing edges of node ``n`` are
    ``first_edge[n]:first_edge[n + 1]``. ``log_chance`` is the log probability of an edge given its source node, where
    a segmentation's probability is proportional to the product of its piece weights raised to the power ``alpha``.
    """

    def __init__(
        self,
        data: bytes,
        text_offsets: np.ndarray,
        vocabulary: Vocabulary,
        transitions: np.ndarray,
        alpha: float,
    ):
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~vocabulary.can_join[
            np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
        ]
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        encoded = to_string_array(
            np.diff(starts), np.frombuffer(data, np.uint8), pa.binary()
        ).dictionary_encode()
        lengths = pc.binary_length(encoded.dictionary).to_numpy().astype(np.int64)
        chunk_bytes = np.frombuffer(
            encoded.dictionary.buffers()[2] or b"", np.uint8, lengths.sum()
        )

        # Order nodes by distance from the end of their chunk, so nodes at the same distance form a contiguous slice.
        remaining = np.repeat(lengths, lengths) - arrays.concat_ranges(0, lengths)
        node_to_pos = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        pos_to_node = np.empty(len(remaining) + 1, np.intp)
        pos_to_node[node_to_pos] = np.arange(len(remaining))
        remaining = remaining[node_to_pos]
        self._add_edges(
            _match_pieces(chunk_bytes, node_to_pos, remaining, vocabulary, transitions),
            node_to_pos,
            remaining,
            pos_to_node,
        )
        self._add_chances(
            (alpha * vocabulary.log_weights)[self.piece],
            arrays.offsets(np.bincount(remaining)[1:]),
        )
        self.first_chunks = np.searchsorted(starts, text_offsets)
        self.entry_nodes = pos_to_node[arrays.offsets(lengths)[:-1]][
            encoded.indices.to_numpy()
        ]

    def _add_edges(
        self,
        matches: list,
        node_to_pos: np.ndarray,
        remaining: np.ndarray,
        pos_to_node: np.ndarray,
    ) -> None:
        out_degrees = np.zeros(len(remaining), np.int64)
        for _, nodes, _ in matches:
            out_degrees[nodes] += 1
        self.first_edge = arrays.offsets(out_degrees)
        self.piece, self.target = np.empty((2, self.first_edge[-1]), np.int32)
        next_slot = self.first_edge[1:] - 1
        for length, nodes, pieces in matches:
            slots = next_slot[nodes]
            next_slot[nodes] = slots - 1
            self.piece[slots] = pieces
            self.target[slots] = np.where(
                remaining[nodes] == length,
                END,
                pos_to_node[node_to_pos[nodes] + length],
            )

    def _add_chances(self, scores: np.ndarray, level_offsets: np.ndarray) -> None:
        """Compute edge probabilities with the backward algorithm. The last element of ``log_beta`` is for ``END``."""
        log_beta = np.zeros(len(self.first_edge))
        first_edge = self.first_edge
        bounds = level_offsets.tolist()
        for start, stop in zip(bounds, bounds[1:]):
            edges = slice(first_edge[start], first_edge[stop])
            scores[edges] += log_beta[self.target[edges]]
            log_beta[start:stop] = np.logaddexp.reduceat(
                scores[edges], first_edge[start:stop] - edges.start
            )
        scores -= np.repeat(log_beta[:-1], np.diff(first_edge))
        self.log_chance = scores
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._share = np.exp(self.log_chance)
        self._share[first_edge[1:] - 1] = np.inf

    def draw(self, seeds: np.ndarray) -> SampledPaths:
        """Draw an exact sample of each text's segmentation, determined only by the text and its seed."""
        chunk_counts = np.diff(self.first_chunks)
        rng_states = arrays.combine_hashes(
            np.repeat(seeds, chunk_counts), arrays.concat_ranges(0, chunk_counts)
        )
        active = np.arange(len(rng_states))
        nodes = self.entry_nodes
        steps = []
        edge_counts = np.zeros(len(rng_states), np.int64)
        while len(active):
            edges = self._choose(nodes, (rng_states >> np.uint64(11)) * 2.0**-53)
            steps.append((active, edges))
            edge_counts[active] = len(steps)
            nodes = self.target[edges]
            unfinished = np.flatnonzero(nodes != END)
            active = active[unfinished]
            nodes = nodes[unfinished]
            rng_states = arrays.mix64(rng_states[unfinished] + arrays.GOLDEN_GAMMA)
        starts = arrays.offsets(edge_counts)
        path = np.empty(starts[-1], np.intp)
        for step, (active, edges) in enumerate(steps):
            path[starts[active] + step] = edges
        return SampledPaths(path, starts)

    def _choose(self, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        edges = self.first_edge[nodes]
        uniform -= self._share[edges]
        pending = np.flatnonzero(uniform >= 0)
        while len(pending):
            edges[pending] += 1
            uniform[pending] -= self._share[edges[pending]]
            pending = pending[uniform[pending] >= 0]
        return edges


def _match_pieces(
    data: np.ndarray,
    positions: np.ndarray,
    remaining: np.ndarray,
    vocabulary: Vocabulary,
    transitions: np.ndarray,
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Traverse the trie from all nodes at once and return ``(length, nodes, pieces)`` tuples by ascending length."""
    lead_bytes = data[positions]
    character_lengths = (
        np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right").astype(np.uint8)[
            lead_bytes
        ]
        + 1
    )
    needs_fallback = np.ones(len(positions), bool)
    matches = []
    nodes = np.arange(len(positions))
    states = np.ones(len(positions), np.intp)
    length = 0
    while len(nodes):
        states = transitions[states << 8 | data[positions[nodes] + length]].astype(
            np.intp
        )
        length += 1
        pieces = vocabulary.piece_at[states]
        match_indices = np.flatnonzero(pieces >= 0)
        matched_nodes = nodes[match_indices]
        matches.append((length, matched_nodes, pieces[match_indices]))
        needs_fallback[matched_nodes[character_lengths[matched_nodes] == length]] = (
            False
        )
        unfinished = np.flatnonzero((states != 0) & (remaining[nodes] > length))
        nodes = nodes[unfinished]
        states = states[unfinished]
    return [
        (
            1,
            np.flatnonzero(needs_fallback),
            vocabulary.byte_ids[lead_bytes[needs_fallback]],
        ),
        *matches,
    ]
