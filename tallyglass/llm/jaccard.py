"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

If ``A`` is the document-by-shingle incidence matrix, ``A @ A.T`` holds the overlap of every pair. For a
threshold ``t``, bounds derived from the set sizes prune nearly all of the computation:

* A column with a single entry contributes nothing off the diagonal, and a row left with fewer than ``t * size``
  entries cannot meet the threshold. Both are dropped.
* A pair is pruned if its overlap is less than ``t / (1 + t)`` times the sum of its set sizes.
* Two similar rows must therefore share one of their rarest columns, with enough entries remaining in both to reach
  that overlap (prefix and positional filtering, Xiao et al., 2008). A row probes only the tiles where this can hold.

Documents with identical sets are deduplicated into one row, and each block holds at most two tiles of rows. When only
components are needed, the diagonal blocks connect large clusters of near-duplicates first. Only rows left outside a
cluster then probe other tiles, so its cost is linear in its size. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, lit, posexplode

from tallyglass.llm import arrays
from tallyglass.llm.components import connected_components, find_local_roots
from tallyglass.llm.corpus import (
    broadcast_or_salted_join,
    deduplicate_documents,
    select_id_and_text,
    exclude_documents,
)
from tallyglass.llm.recurrence import RecurringFingerprints, map_recurring
from tallyglass.llm.words import (
    WHITE_SPACE,
    Words,
    distinct_per_row,
    split_batches,
    build_translation_table,
)
from tallyglass.operators.joins import balanced_join
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.workspace import materialize, scratch, materialize_with_metrics

_WORD_TRANSLATION = build_translation_table(WHITE_SPACE, lower_case=True)
# Rows with more entries than this reduce the number of rows in a tile.
_ROW_ENTRIES = 512
# Columns contributing to more than this fraction of a block's cells use dense multiplication, in panels of this width.
_DENSE_SHARE, _PANEL_COLUMNS = 1 / 64, 1024
_PRODUCTS_PER_BATCH = 2_000_000
# A MinHash value is a hot key if its rows would fill at least this fraction of a tile.
_CROWD_SHARE = 1 / 16
# Which operand of a block's matrix product a row belongs to.
_LEFT, _RIGHT, _BOTH = range(3)
_FOREST_SCHEMA = "set_id bigint, root bigint, n_near bigint"


class _SimilarPairs(NamedTuple):
    """Similar pairs within one block, stored as row indices."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words is one shingle.
    Null, empty or blank texts have no shingles and match nothing, not even their duplicates. Texts are never truncated.
    IDs are deduplicated by ``deduplicate_documents``, other columns are ignored, and an empty corpus returns no rows.
    ``tile_rows`` limits the memory per task and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.75
    tile_rows: int = 1024

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )

    def components(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's smallest ID) per document.

        ``count_links`` adds ``n_links``, the number of directly linked documents, including duplicates. Computing it
        is quadratic in the size of a near-duplicate cluster. In both modes, blocks emit counts and spanning trees
        rather than individual pairs.
        """
        with scratch(docs.sparkSession) as persist_result:
            members, tiles = self._incidence(
                select_id_and_text(deduplicate_documents(docs))
            )
            output_cols = [
                "doc_id",
                "size AS n_shingles",
                "ifnull(component_id, set_id) AS component_id",
            ]
            if not count_links:
                return persist_result(
                    broadcast_or_salted_join(
                        members, self._connected(tiles), ["set_id"]
                    ).selectExpr(output_cols)
                )
            forests = materialize(
                self._multiply(self._all_blocks(tiles), _build_forest, _FOREST_SCHEMA)
            )
            neighbor_counts = (
                forests.groupBy("set_id")
                .agg(F.sum("n_near").alias("n_near"))
                .join(_label_components(forests), "set_id")
            )
            link_count_expr = "ifnull(n_near, 0) + copies - 1 AS n_links"
            return persist_result(
                broadcast_or_salted_join(
                    members, materialize(neighbor_counts), ["set_id"]
                ).selectExpr(*output_cols, link_count_expr)
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links between distinct shingle sets and the document-to-set mapping.

        A set is identified by its smallest ``doc_id``. The links have ``set_id``, a greater ``other_set_id``,
        ``overlap`` and ``jaccard``; the mapping has ``doc_id`` and ``set_id``.
        """
        with scratch(docs.sparkSession) as persist_result:
            members, tiles = self._incidence(
                select_id_and_text(deduplicate_documents(docs))
            )
            schema = (
                "set_id bigint, other_set_id bigint, overlap bigint, jaccard double"
            )
            links = self._multiply(self._all_blocks(tiles), _build_pair_table, schema)
            return persist_result(links), persist_result(
                members.select("doc_id", "set_id")
            )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return distinct_per_row(
            *Words.split(texts, _WORD_TRANSLATION).windows(self.width, keep_short=True)
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _reaches(
        self, overlap: Column | np.ndarray, total: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether ``overlap / total`` is at least the threshold, using integer arithmetic."""
        return overlap * self._ratio.denominator >= total * self._ratio.numerator

    def _incidence(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the document-to-set mapping and the tiled incidence matrix, pruned to rows that could match."""
        members, num_entries = self._members(texts)
        deduplicated_texts = exclude_documents(
            texts, members.filter("doc_id != set_id")
        )
        shared_shingles = map_recurring(
            deduplicated_texts,
            self._shingles,
            num_entries,
            _find_shared_shingles,
            "set_id bigint, columns array<bigint>",
        )
        sets = members.filter("doc_id = set_id").select("set_id", "size", "copies")
        candidate_rows = broadcast_or_salted_join(
            shared_shingles, sets, ["set_id"], "inner"
        ).filter(self._reaches(F.size("columns").cast("long"), col("size")))
        # A row's minimum column ID is a MinHash, so sorting by it puts most similar rows in the same tile.
        weighted_rows = candidate_rows.selectExpr(
            "*",
            "array_min(columns) least",
            f"greatest(size(columns), {_ROW_ENTRIES}) weight",
        )
        ordered = OrderedGroups(
            weighted_rows, ["least", "size", "set_id"], store=materialize
        )
        with_running_weight = ordered.with_windows(running={"filled": col("weight")})
        partition_exprs = [
            f"(filled - 1) div {self.tile_rows * _ROW_ENTRIES} AS tile",
            "array_max(columns) AS greatest",
        ]
        return members, materialize(
            with_running_weight.selectExpr(
                "set_id", "size", "copies", "columns", "weight", *partition_exprs
            )
        )

    def _members(self, texts: DataFrame) -> tuple[DataFrame, int]:
        """Return ``doc_id``, ``size``, ``set_id`` and ``copies`` for each document, and the total shingle count."""

        def hash_shingle_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sizes, shingles = self._shingles(batch.column("text"))
                digests = [
                    xxhash.xxh3_128_digest(row)
                    for row in np.split(shingles, np.cumsum(sizes[:-1]))
                ]
                yield pa.record_batch(
                    {"doc_id": batch.column("doc_id"), "size": sizes, "digest": digests}
                )

        hashed_docs = texts.mapInArrow(
            hash_shingle_sets, "doc_id bigint, size bigint, digest binary"
        )
        sets, metrics = materialize_with_metrics(
            hashed_docs, materialize, entries=F.sum("size")
        )
        digest_groups = (
            sets.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
        )
        joined = broadcast_or_salted_join(
            sets, materialize(digest_groups.filter("n > 1")), ["digest"]
        )
        members = joined.selectExpr(
            "doc_id",
            "size",
            "ifnull(first, doc_id) AS set_id",
            "ifnull(n, 1) AS copies",
        )
        return materialize(members), metrics["entries"] or 0

    def _connected(self, tiles: DataFrame) -> DataFrame:
        """Return the ``component_id`` of each linked ``set_id``."""
        # Regroup large clusters by a second MinHash to connect the parts that fell into different tiles.
        rekeyed_rows = tiles.withColumn("host", col("greatest"))
        hot_key_blocks = _hash_to_lanes(
            rekeyed_rows,
            materialize(self._lanes(rekeyed_rows).filter(col("load") >= _CROWD_SHARE)),
            _BOTH,
        )
        initial_components = _label_components(
            self._multiply(
                _diagonal_block_rows(tiles).union(hot_key_blocks),
                _build_forest,
                _FOREST_SCHEMA,
            )
        )

        labeled_rows = broadcast_or_salted_join(
            tiles, initial_components, ["set_id"]
        ).withColumn("label", coalesce("component_id", "set_id"))
        # If two rows are not yet connected, at least one is outside the main component of their first shared column.
        probes = self._visits(
            labeled_rows, is_seeker="label != main", is_open="host != tile"
        )
        cross_tile_forests = self._multiply(
            self._visited(tiles, probes), _build_forest, _FOREST_SCHEMA
        )
        return _label_components(
            cross_tile_forests.select("set_id", "root").union(initial_components)
        )

    def _all_blocks(self, tiles: DataFrame) -> DataFrame:
        """Build blocks in which every similar pair is compared exactly once."""
        probes = self._visits(
            tiles.withColumn("label", lit(0)), is_seeker="true", is_open="host > tile"
        )
        return _diagonal_block_rows(tiles).union(self._visited(tiles, probes))

    def _visits(self, df: DataFrame, is_seeker: str, is_open: str) -> DataFrame:
        """For each probe row, find the ``host`` tiles where a row of compatible size may share a prefix column.

        ``is_seeker`` and ``is_open`` are SQL predicates that select the probe rows and the eligible tiles.
        An entry's ``reach`` is the largest set size that can match its row, assuming they share no rarer column.
        Columns that occur in the same tiles share a ``route``, so a row joins to a tile once instead of per column.
        """
        num_shared = F.size("columns").cast("long")
        size = col("size")
        ratio = self._ratio
        prefix = F.filter(
            "columns", lambda _, pos: self._reaches(num_shared - pos, size)
        )
        max_size_expr = f"(shared - pos) * {ratio.numerator + ratio.denominator} div {ratio.numerator} - size AS reach"
        base_cols = ["set_id", "tile", "size", "weight"]
        entries = df.select(
            *base_cols, "label", num_shared.alias("shared"), posexplode(prefix)
        )
        entries = materialize(
            entries.selectExpr(*base_cols, "label", "col AS column", max_size_expr)
        )

        size_bounds = F.min("smallest").alias("smallest"), F.max("farthest").alias(
            "farthest"
        )
        postings = entries.selectExpr(
            "column", "tile AS host", "label", "size AS smallest", "reach AS farthest"
        )
        posting_stats = materialize(
            postings.groupBy("column", "host", "label").agg(
                *size_bounds, count("*").alias("n")
            )
        )
        tile_stats = posting_stats.groupBy("column", "host").agg(
            *size_bounds, expr("max_by(label, n) label"), expr("max(n) n")
        )
        column_stats = tile_stats.groupBy("column").agg(
            *size_bounds,
            expr("max_by(label, n) main"),
            expr("bit_xor(xxhash64(host)) route"),
            expr("count(*) hosts"),
        )
        column_stats = materialize(column_stats.filter("hosts > 1"))
        size_filter = "smallest <= reach AND size <= farthest"

        routes = broadcast_or_salted_join(
            posting_stats, column_stats.select("column", "route"), ["column"], "inner"
        ).groupBy("route", "host")
        probe_entries = broadcast_or_salted_join(
            entries, column_stats, ["column"], "inner"
        ).filter(f"{is_seeker} AND {size_filter}")
        probe_routes = materialize(
            probe_entries.groupBy(*base_cols, "route").agg(
                F.max("reach").alias("reach")
            )
        )
        candidates = balanced_join(
            probe_routes, routes.agg(*size_bounds), ["route"]
        ).filter(f"{is_open} AND {size_filter}")
        return materialize(candidates.select("set_id", "weight", "host").distinct())

    def _visited(self, tiles: DataFrame, probes: DataFrame) -> DataFrame:
        """Build one block per tile and lane (hash bucket) of the rows that probe it."""
        lane_counts = materialize(self._lanes(probes))
        target_rows = broadcast_or_salted_join(
            tiles.withColumnRenamed("tile", "host"), lane_counts, ["host"], "inner"
        )
        probe_rows = _hash_to_lanes(
            tiles.join(probes.drop("weight"), "set_id"), lane_counts, _LEFT
        )
        return probe_rows.union(
            _select_block_rows(target_rows, "explode(sequence(0L, lanes - 1))", _RIGHT)
        )

    def _lanes(self, df: DataFrame) -> DataFrame:
        """Compute the number of tile-sized lanes (hash buckets) needed for the rows of each ``host``."""
        load = F.sum("weight") / (self.tile_rows * _ROW_ENTRIES)
        return df.groupBy("host").agg(load.alias("load"), ceil(load).alias("lanes"))

    def _multiply(
        self,
        blocks: DataFrame,
        summarise: Callable[[_SimilarPairs], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Compute each block of the matrix product and apply ``summarise`` to its similar pairs."""
        return blocks.groupBy("host", "lane").applyInArrow(
            lambda block: summarise(self._block_links(block)), schema
        )

    def _block_links(self, block: pa.Table) -> _SimilarPairs:
        sides, sizes = arrays.columns_to_numpy(block, "side", "size")
        left = np.flatnonzero(sides != _RIGHT)
        right = np.flatnonzero(sides != _LEFT)
        overlaps = sparse_product(
            *(
                arrays.flatten_lists(block.column("columns").take(side))
                for side in (left, right)
            )
        )
        is_similar = self._reaches(
            overlaps, sizes[left, None] + sizes[right] - overlaps
        )
        row_idx, col_idx = np.nonzero(
            np.triu(is_similar, 1) if sides[0] == _BOTH else is_similar
        )
        return _SimilarPairs(
            block, left[row_idx], right[col_idx], overlaps[row_idx, col_idx]
        )


def _select_block_rows(df: DataFrame, lane_expr: str, side: int) -> DataFrame:
    return df.selectExpr(
        "host",
        f"{lane_expr} AS lane",
        f"{side} AS side",
        "set_id",
        "size",
        "copies",
        "columns",
    )


def _hash_to_lanes(df: DataFrame, lane_counts: DataFrame, side: int) -> DataFrame:
    return _select_block_rows(
        broadcast_or_salted_join(df, lane_counts, ["host"], "inner"),
        "pmod(xxhash64(set_id), lanes)",
        side,
    )


def _diagonal_block_rows(tiles: DataFrame) -> DataFrame:
    return _select_block_rows(tiles.withColumnRenamed("tile", "host"), "-1L", _BOTH)


def _label_components(forest: DataFrame) -> DataFrame:
    return connected_components(forest.select("set_id", "root")).toDF(
        "set_id", "component_id"
    )


def sparse_product(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute ``L @ R.T`` for two binary matrices, each given as (entries per row, column IDs)."""
    column_ids, column_indices = np.unique(
        np.concatenate([left[1], right[1]]), return_inverse=True
    )
    left_csc = _ByColumn.of(left[0], column_indices[: len(left[1])], len(column_ids))
    right_csc = _ByColumn.of(right[0], column_indices[len(left[1]) :], len(column_ids))
    product = np.zeros((left_csc.height, right_csc.height), np.int64)
    pair_counts = left_csc.counts * right_csc.counts
    is_dense = pair_counts > _DENSE_SHARE * product.size

    dense_cols = np.flatnonzero(is_dense)
    for start in range(0, len(dense_cols), _PANEL_COLUMNS):
        panel_cols = dense_cols[start : start + _PANEL_COLUMNS]
        product += (left_csc.panel(panel_cols) @ right_csc.panel(panel_cols).T).astype(
            np.int64
        )

    sparse_cols = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for batch in arrays.slice_by_weight(pair_counts[sparse_cols], _PRODUCTS_PER_BATCH):
        columns = np.repeat(sparse_cols[batch], left_csc.counts[sparse_cols[batch]])
        row_offsets = np.repeat(
            left_csc.rows_of(sparse_cols[batch]) * right_csc.height,
            right_csc.counts[columns],
        )
        product += np.bincount(
            row_offsets + right_csc.rows_of(columns), minlength=product.size
        ).reshape(product.shape)
    return product


class _ByColumn(NamedTuple):
    """A binary matrix in compressed sparse column (CSC) format."""

    height: int
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, row_sizes: np.ndarray, columns: np.ndarray, num_columns: int
    ) -> "_ByColumn":
        counts = np.bincount(columns, minlength=num_columns)
        rows = np.sort(columns * len(row_sizes) + arrays.row_numbers(row_sizes)) % max(
            len(row_sizes), 1
        )
        return cls(len(row_sizes), rows, arrays.offsets(counts), counts)

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[
            arrays.concat_ranges(self.starts[columns], self.counts[columns])
        ]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((self.height, len(columns)), np.float32)
        dense[self.rows_of(columns), arrays.row_numbers(self.counts[columns])] = 1
        return dense


def _find_shared_shingles(found: RecurringFingerprints) -> pa.Table:
    """Return the shingles each row shares with other rows, rarest first. IDs are hashed from the first occurrence."""
    starts, counts = arrays.find_runs(found.doc_id)
    shingle_ids = arrays.combine_hashes(
        arrays.mix64(found.first_doc_id), found.first_place
    ).view(np.int64)
    order = np.lexsort(
        (shingle_ids, arrays.row_numbers(counts) << 40 | found.occurrences)
    )
    return pa.table(
        {
            "set_id": found.doc_id[starts],
            "columns": arrays.to_list_array(counts, shingle_ids[order]),
        }
    )


def _build_forest(links: _SimilarPairs) -> pa.Table:
    ids, doc_counts = arrays.columns_to_numpy(links.rows, "set_id", "copies")
    neighbor_counts = np.bincount(
        links.left, doc_counts[links.right], len(ids)
    ) + np.bincount(links.right, doc_counts[links.left], len(ids))
    linked = np.flatnonzero(neighbor_counts)
    roots = find_local_roots(len(ids), links.left, links.right)
    return pa.table(
        {
            "set_id": ids[linked],
            "root": ids[roots[linked]],
            "n_near": neighbor_counts[linked].astype(np.int64),
        }
    )


def _build_pair_table(links: _SimilarPairs) -> pa.Table:
    ids, sizes = arrays.columns_to_numpy(links.rows, "set_id", "size")
    endpoints = np.sort([ids[links.left], ids[links.right]], axis=0)
    jaccard = links.overlap / (sizes[links.left] + sizes[links.right] - links.overlap)
    return pa.table(
        {
            "set_id": endpoints[0],
            "other_set_id": endpoints[1],
            "overlap": links.overlap,
            "jaccard": jaccard,
        }
    )
