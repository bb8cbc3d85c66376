"""An exact self-join of 64-bit fingerprints by Hamming distance, using vantage-point trees (Yianilos, 1993).

Each node partitions its fingerprints by their distance to one of them, the vantage point. By the triangle inequality,
two fingerprints within ``r`` bits of each other differ by at most ``r`` in that distance. A search therefore visits
both branches only if the query is within ``r`` of the node's boundary.

The top of the tree is built from a bounded sample, and its leaves are the shards. Each fingerprint is assigned to one
shard and replicated as a query to any higher-numbered shards that its search radius overlaps. Each shard builds a
local tree and streams its queries through it. The sample only affects how balanced the shards are.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyglass import settings
from tallyglass.functions.randomness import random_uniform
from tallyglass.llm import arrays
from tallyglass.llm.components import batches_to_tables, find_local_roots
from tallyglass.operators.batches import iter_sorted_groups

_BITS = 64
_LEAF_POINTS = 16
# Caps the sample at roughly two million fingerprints. Once the shard limit is reached, shards get larger instead.
_SAMPLED_PER_SHARD, _MAX_SHARD_LEVELS = 32, 16
_MIN_SHARD_POINTS = 4_096
_STEPS_PER_BATCH = 100_000

Pairs = tuple[np.ndarray, np.ndarray]


def hamming_distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of 64-bit integers."""
    return np.bitwise_count((one ^ other).view(np.uint64)).view(np.int8)


class VantageTree(NamedTuple):
    """A complete binary tree rooted at index 1. Points whose distance to a node's vantage point is within its bound
    go to child ``2 * node``, and all others to ``2 * node + 1``. Leaves are numbered from 0.
    """

    vantages: np.ndarray
    bounds: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, levels: int) -> "VantageTree":
        """Build a tree, giving each node a random vantage point and the bound that splits its points most evenly.

        The result does not depend on input order.
        """
        tree = cls(
            np.zeros(1 << levels, np.int64), np.full(1 << levels, _BITS, np.int8)
        )
        nodes = np.ones(len(points), np.int64)
        for level in range(levels):
            width = 1 << level
            priorities = arrays.mix64(arrays.mix64(points) + np.uint64(level))
            max_priorities = np.zeros(2 * width, np.uint64)
            np.maximum.at(max_priorities, nodes, priorities)
            is_vantage = priorities == max_priorities[nodes]
            tree.vantages[nodes[is_vantage]] = points[is_vantage]
            bins = (nodes - width) * (_BITS + 1) + hamming_distance(
                points, tree.vantages[nodes]
            )
            cumulative_counts = (
                np.bincount(bins, minlength=width * (_BITS + 1))
                .reshape(width, -1)
                .cumsum(axis=1)
            )
            tree.bounds[width : 2 * width] = np.abs(
                2 * cumulative_counts - cumulative_counts[:, -1:]
            ).argmin(axis=1)
            nodes = 2 * nodes + (tree._beyond(points, nodes) > 0)
        return tree

    @property
    def levels(self) -> int:
        """The depth of the tree, in edges from the root to a leaf."""
        return len(self.vantages).bit_length() - 1

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point belongs to."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.levels):
            nodes = 2 * nodes + (self._beyond(points, nodes) > 0)
        return nodes - len(self.vantages)

    def reach(
        self, points: np.ndarray, radius: int, first_leaves: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield bounded batches of (point index, leaf) for the leaves that may contain a neighbor of each point.

        Leaves before the point's entry in ``first_leaves`` are skipped.
        """
        first_nodes = first_leaves + len(self.vantages)
        stack = [(np.arange(len(points)), np.ones(len(points), np.int64), self.levels)]
        while stack:
            rows, nodes, height = stack.pop()
            if len(rows) > _STEPS_PER_BATCH:
                stack += [(rows[half::2], nodes[half::2], height) for half in (0, 1)]
                continue
            in_range = nodes >= first_nodes[rows] >> height
            rows, nodes = rows[in_range], nodes[in_range]
            if not height:
                yield rows, nodes - len(self.vantages)
                continue
            margins = self._beyond(points[rows], nodes)
            visit_inner = margins <= radius
            visit_outer = margins > -radius
            children = np.concatenate(
                [2 * nodes[visit_inner], 2 * nodes[visit_outer] + 1]
            )
            stack.append(
                (
                    np.concatenate([rows[visit_inner], rows[visit_outer]]),
                    children,
                    height - 1,
                )
            )

    def _beyond(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return hamming_distance(points, self.vantages[nodes]) - self.bounds[nodes]


class _Shard:
    """Distinct fingerprints, indexed by a local vantage-point tree and sorted by leaf."""

    def __init__(self, points: np.ndarray, radius: int):
        self._tree = VantageTree.grow(
            points, (len(points) // _LEAF_POINTS).bit_length()
        )
        self._radius = radius
        leaves = self._tree.homes(points)
        order = np.argsort(leaves)
        self._points = points[order]
        self._leaves = leaves[order]
        self._starts = arrays.offsets(
            np.bincount(leaves, minlength=len(self._tree.vantages))
        )

    def own_pairs(self) -> Iterator[Pairs]:
        """Yield each matching pair within the shard exactly once."""
        return self._search(
            self._points, self._leaves, np.arange(len(self._points)) + 1
        )

    def pairs_with(self, queries: np.ndarray) -> Iterator[Pairs]:
        """Yield every matching pair of a query and a point in the shard."""
        return self._search(queries, *np.zeros((2, len(queries)), np.int64))

    def _search(
        self, queries: np.ndarray, first_leaves: np.ndarray, first_points: np.ndarray
    ) -> Iterator[Pairs]:
        for rows, leaves in self._tree.reach(queries, self._radius, first_leaves):
            starts = np.maximum(self._starts[leaves], first_points[rows])
            sizes = self._starts[leaves + 1] - starts
            for chunk in arrays.slice_by_weight(sizes, _STEPS_PER_BATCH):
                left = np.repeat(queries[rows[chunk]], sizes[chunk])
                right = self._points[arrays.concat_ranges(starts[chunk], sizes[chunk])]
                if (is_match := hamming_distance(left, right) <= self._radius).any():
                    yield left[is_match], right[is_match]


@dataclass(frozen=True)
class HammingJoin:
    """Joins the distinct, non-null values of a bigint column ``fingerprint`` that differ in at most ``radius`` bits.

    Each task holds one shard of about ``shard_points`` fingerprints at a time; shard size does not affect the result.
    The input is scanned three times, so it should be materialized.
    """

    radius: int = 2
    shard_points: int = 500_000

    def __post_init__(self):
        if not 0 <= self.radius <= _BITS:
            raise ValueError(f"The radius must be from 0 to {_BITS} bits.")

    def pairs(self, fingerprints: DataFrame) -> DataFrame:
        """Return each matching pair exactly once, as columns ``one`` and ``other``."""
        return self._join(fingerprints, lambda one, other: (one, other))

    def spanning_pairs(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges with the same connected components as ``pairs``, but far fewer of them in dense clusters."""
        return self._join(fingerprints, _to_star_edges)

    def _join(
        self,
        fingerprints: DataFrame,
        reduce_edges: Callable[[np.ndarray, np.ndarray], Pairs],
    ) -> DataFrame:
        top_tree = self._top_tree(fingerprints)

        def route_to_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = batch.column(0).to_numpy()
                assigned_shards = top_tree.homes(points)
                yield _build_shard_batch(assigned_shards, False, points)
                for rows, query_shards in top_tree.reach(
                    points, self.radius, assigned_shards + 1
                ):
                    yield _build_shard_batch(query_shards, True, points[rows])

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, shard_batches in iter_sorted_groups(batches, "shard"):
                for pairs in self._shard_pairs(shard_batches):
                    yield pa.record_batch(list(reduce_edges(*pairs)), ["one", "other"])

        routed = fingerprints.select("fingerprint").mapInArrow(
            route_to_shards, "shard int, is_query boolean, fingerprint bigint"
        )
        shards = routed.repartitionById(
            len(top_tree.vantages), "shard"
        ).sortWithinPartitions("shard", "is_query")
        return shards.mapInArrow(search_shards, "one bigint, other bigint")

    def _top_tree(self, fingerprints: DataFrame) -> VantageTree:
        count = fingerprints.count()
        num_partitions = settings.shuffle_partitions(fingerprints.sparkSession)
        num_shards = max(
            math.ceil(count / self.shard_points),
            min(num_partitions, count // _MIN_SHARD_POINTS),
            1,
        )
        levels = min((num_shards - 1).bit_length(), _MAX_SHARD_LEVELS)
        if not levels:
            return VantageTree.grow(np.empty(0, np.int64), 0)
        sample = fingerprints.filter(
            random_uniform(["fingerprint"], 0) < (_SAMPLED_PER_SHARD << levels) / count
        )
        return VantageTree.grow(
            sample.select("fingerprint").toArrow().column(0).to_numpy(), levels
        )

    def _shard_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Pairs]:
        """Yield the matching pairs for one shard. Its own fingerprints, if any, must precede its queries."""
        shard = None
        for (is_query,), group_batches in iter_sorted_groups(batches, "is_query"):
            if not is_query:
                shard = _Shard(
                    pa.Table.from_batches(group_batches)
                    .column("fingerprint")
                    .to_numpy(),
                    self.radius,
                )
                yield from shard.own_pairs()
            elif shard:
                for queries in batches_to_tables(group_batches, _STEPS_PER_BATCH):
                    yield from shard.pairs_with(
                        queries.column("fingerprint").to_numpy()
                    )


def _build_shard_batch(
    shards: np.ndarray, is_query: bool, points: np.ndarray
) -> pa.RecordBatch:
    query_flags = np.full(len(points), is_query)
    return pa.record_batch(
        {
            "shard": shards.astype(np.int32),
            "is_query": query_flags,
            "fingerprint": points,
        }
    )


def _to_star_edges(one: np.ndarray, other: np.ndarray) -> Pairs:
    nodes, node_indices = np.unique(np.concatenate([one, other]), return_inverse=True)
    return nodes, nodes[find_local_roots(len(nodes), *np.split(node_indices, 2))]
