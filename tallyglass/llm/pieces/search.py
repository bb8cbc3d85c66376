"""Sample segmentations without replacement using A* search on Gumbel-perturbed scores.

If independent Gumbel noise is added to every segmentation's log probability, the top ``k`` are a sample without
replacement. The noise is drawn top-down (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and Welling, 2019):
a hypothesis is a set of segmentations, and its priority is the exact maximum of their perturbed scores.

The best path with a given prefix is simply a random completion, so the search reaches it in one step. The remaining
paths, which all deviate from it at some step, stay in the priority queue as one hypothesis that is split only
when it has the highest priority. The number of steps is therefore nearly independent of the text length.
"""

import heapq
import math
import random
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from tallyglass.llm.pieces.lattice import END, SampledPaths, Lattice


class Sample(NamedTuple):
    """A path through the lattice, with its log probability and log inclusion probability."""

    edges: np.ndarray
    log_prob: float
    log_inclusion: float


class _DeviationSet(NamedTuple):
    """The paths that first deviate from the path at index ``found`` at a step in ``[first, stop)``."""

    found: int
    first: int
    stop: int


class _Prefix(NamedTuple):
    """The paths that share their first ``steps`` edges with the path at index ``found`` and then take ``edge``."""

    found: int
    steps: int
    edge: int


class PerturbedSearch:
    """A* search over one text in a lattice. ``draws`` supplies an independent random completion for each sample."""

    def __init__(
        self, lattice: Lattice, draws: Sequence[SampledPaths], text: int, seed: int
    ):
        self._lattice = lattice
        self._draws = draws
        self._random = random.Random(seed)
        self._first_chunk, self._last_chunk = lattice.first_chunks[
            text : text + 2
        ].tolist()
        self._paths = []
        self._log_prefixes = []
        self._agenda = []
        self._serial = count()

    def run(self) -> list[Sample]:
        """Return one distinct sample per draw, by descending perturbed score, or all paths if there are fewer."""
        self._emit(self._drawn(0), 0, self._gumbel())
        while self._agenda and len(self._paths) < len(self._draws):
            neg_score, _, best = heapq.heappop(self._agenda)
            if isinstance(best, _Prefix):
                self._emit(self._complete(best), best.steps + 1, -neg_score)
            else:
                self._push_parts(self._split(best), -neg_score)
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        log_probs = [prefixes.item(-1) for prefixes in self._log_prefixes]
        return [
            Sample(path, log_prob, _gumbel_log_survival(log_prob, threshold))
            for path, log_prob in zip(self._paths, log_probs)
        ]

    def _emit(self, path: np.ndarray, prefix_length: int, score: float) -> None:
        """Record the best path of a hypothesis and enqueue its remaining paths with a lower score."""
        log_prefixes = np.zeros(len(path) + 1)
        self._lattice.log_chance[path].cumsum(out=log_prefixes[1:])
        self._paths.append(path)
        self._log_prefixes.append(log_prefixes)
        for log_mass, remainder in self._weighed(
            _DeviationSet(len(self._paths) - 1, prefix_length, len(path))
        ):
            heapq.heappush(
                self._agenda,
                (
                    _log_add_exp(-score, -log_mass - self._gumbel()),
                    next(self._serial),
                    remainder,
                ),
            )

    def _split(
        self, parent: _DeviationSet
    ) -> list[tuple[float, _DeviationSet | _Prefix]]:
        """Return subsets with their log probabilities, splitting near the start, where most of the mass lies."""
        path_index, start, stop = parent
        if stop - start > 1:
            pivot = min((start + stop) // 2, 2 * start + 16)
            return self._weighed(
                _DeviationSet(path_index, start, pivot)
            ) + self._weighed(_DeviationSet(path_index, pivot, stop))
        path_edge = self._paths[path_index].item(start)
        log_prefix = self._log_prefixes[path_index].item(start)
        node = self._lattice.first_edge.searchsorted(path_edge, "right") - 1
        return [
            (log_prefix + log_prob, _Prefix(path_index, start, edge))
            for edge, log_prob in self._edges(node)
            if edge != path_edge
        ]

    def _weighed(self, subset: _DeviationSet) -> list[tuple[float, _DeviationSet]]:
        """Return ``[(log_probability, subset)]``, or an empty list if the subset is empty."""
        before = self._log_prefixes[subset.found].item(subset.first)
        after = self._log_prefixes[subset.found].item(subset.stop)
        return (
            [(before + math.log(-math.expm1(after - before)), subset)]
            if after < before
            else []
        )

    def _push_parts(
        self, subsets: list[tuple[float, _DeviationSet | _Prefix]], score: float
    ) -> None:
        """Perturb and enqueue the subsets, conditioned on their maximum being the parent's ``score``."""
        gumbels = [log_mass + self._gumbel() for log_mass, _ in subsets]
        max_gumbel = max(gumbels)
        for gumbel, (_, subset) in zip(gumbels, subsets):
            neg_score = (
                -score
                if gumbel == max_gumbel
                else _log_add_exp(
                    -score, math.log(-math.expm1(gumbel - max_gumbel)) - gumbel
                )
            )
            heapq.heappush(self._agenda, (neg_score, next(self._serial), subset))

    def _complete(self, prefix: _Prefix) -> np.ndarray:
        """Sample the rest of the chunk in which the prefix ends, and take the later chunks from the next draw."""
        target = self._lattice.target
        shared = self._paths[prefix.found][: prefix.steps]
        edges = [prefix.edge]
        while (node := target.item(edges[-1])) != END:
            edges.append(
                max(self._edges(node), key=lambda choice: choice[1] + self._gumbel())[0]
            )
        return np.concatenate(
            [shared, edges, self._drawn(np.count_nonzero(target[shared] == END) + 1)]
        )

    def _drawn(self, skip_chunks: int) -> np.ndarray:
        """Return the edges of the next unused draw, skipping the first ``skip_chunks`` chunks."""
        edges, starts = self._draws[len(self._paths)]
        return edges[
            starts.item(self._first_chunk + skip_chunks) : starts.item(self._last_chunk)
        ]

    def _edges(self, node: int) -> enumerate:
        start, stop = self._lattice.first_edge[node : node + 2].tolist()
        return enumerate(self._lattice.log_chance[start:stop].tolist(), start)

    def _gumbel(self) -> float:
        return -math.log(-math.log(self._random.random() or 0.5))


def _log_add_exp(x: float, y: float) -> float:
    return max(x, y) + math.log1p(math.exp(-abs(x - y)))


def _gumbel_log_survival(location: float, threshold: float) -> float:
    """Return the log probability that a Gumbel variate with the given ``location`` exceeds ``threshold``."""
    margin = location - threshold
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 40))))
