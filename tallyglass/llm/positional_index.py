"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document: each *segment* covers about a million words and has one row per term holding
that term's positions. Posting list size is therefore independent of corpus size, even for very frequent terms. The
row with the empty term stores the segment's document metadata. The index is query-independent, so a stored index
can be reused for any future benchmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    floor,
    inline,
    lit,
    octet_length,
    xxhash64,
)

from tallyglass.llm import arrays
from tallyglass.llm.corpus import deduplicate_documents, select_id_and_text
from tallyglass.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    split_batches,
    to_string_array,
    build_translation_table,
)
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.sources.versions import publish, read_published
from tallyglass.workspace import materialize

SEGMENT_BYTES = 6_000_000
QUERY_BLOCK_BYTES = 2_000_000

_WORD_TRANSLATION = build_translation_table(ASCII_NON_ALPHANUMERIC, lower_case=True)
_POSTINGS_SCHEMA = "segment bigint, term string, positions binary, doc_ids array<bigint>, word_counts array<bigint>"
_POSITION_DTYPE = np.dtype("<u4")
_CANDIDATES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class PositionalIndex:
    """Postings for a corpus. Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index every word of every document without a shuffle, writing to ``path`` or, by default, scratch space.

        Documents with null or empty text are recorded with zero words. IDs are resolved by ``deduplicate_documents``,
        other columns are ignored, and an empty corpus produces an empty index.
        """

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, SEGMENT_BYTES):
                yield from _build_segment(batch)

        postings = select_id_and_text(deduplicate_documents(docs)).mapInArrow(
            build_postings, _POSTINGS_SCHEMA
        )
        return cls(publish(postings, path) if path else materialize(postings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load the index that ``build`` wrote to ``path``."""
        return cls(read_published(spark, path))

    def documents(self) -> DataFrame:
        """Return the ``doc_id`` and ``n_words`` of every indexed document."""
        return self.postings.select(inline(arrays_zip("doc_ids", "word_counts"))).toDF(
            "doc_id", "n_words"
        )

    def search(
        self,
        items: DataFrame,
        width: int = 13,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find occurrences of every sliding window of ``width`` words from each item (``item_id``, ``text``).

        A shorter item forms a single window, and an item with no words matches nothing. A proximity match has the
        window's words in order with up to ``slop`` other words between them. Overlapping matches with the same item
        and match type are merged into one row of ``doc_id``, ``item_id``, ``is_exact`` and the half-open word range
        [``start``, ``stop``). Items are broadcast in blocks of about ``block_bytes``, one block at a time.
        """
        spark = items.sparkSession
        items = items.selectExpr("item_id", "string(text) AS text").distinct()
        schema = f"doc_id bigint, item_id {dict(items.dtypes)['item_id']}, is_exact boolean, start bigint, stop bigint"

        def search_block(block: pa.Table) -> DataFrame:
            queries = _Queries.of(block, width)
            # Broadcast a plain tuple, since this package may not be installed on the executors.
            broadcast_queries = spark.sparkContext.broadcast(tuple(queries))

            def search_segment(rows: pa.Table) -> pa.Table:
                return _Segment(rows, _Queries(*broadcast_queries.value)).matches(slop)

            terms = spark.createDataFrame(pa.table({"term": queries.terms}))
            query_postings = self.postings.join(broadcast(terms), "term", "left_semi")
            matches = materialize(
                query_postings.groupBy("segment").applyInArrow(search_segment, schema)
            )
            broadcast_queries.destroy()
            return matches

        return reduce(DataFrame.union, map(search_block, _blocks(items, block_bytes)))


def _build_segment(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the rows of one segment, keyed by its smallest ``doc_id``. Positions continue across documents."""
    words = Words.split(batch.column("text"), _WORD_TRANSLATION)
    doc_ids = batch.column("doc_id")
    encoded = words.as_strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
        _POSITION_DTYPE
    )
    postings = to_string_array(
        np.bincount(term_ids) * _POSITION_DTYPE.itemsize, positions, pa.binary()
    )
    segment_id = pc.min(doc_ids)
    columns = ["segment", "term", "positions", "doc_ids", "word_counts"]
    doc_metadata = [
        arrays.to_list_array(np.array([len(batch)]), column)
        for column in (doc_ids, words.counts)
    ]
    yield pa.record_batch(
        [pa.repeat(segment_id, 1), pa.array([""]), pa.array([b""]), *doc_metadata],
        columns,
    )
    nulls = pa.nulls(len(postings), pa.list_(pa.int64()))
    yield pa.record_batch(
        [
            pa.repeat(segment_id, len(postings)),
            encoded.dictionary,
            postings,
            nulls,
            nulls,
        ],
        columns,
    )


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items as one or more tables, each with at most ``block_bytes`` of text excluding its last item."""
    item_bytes = coalesce(octet_length("text"), lit(0)) + 8
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    cumulative_df = OrderedGroups(
        items, [xxhash64("item_id", "text")], store=materialize
    ).with_windows(running={"filled": item_bytes})
    blocks_df = materialize(
        cumulative_df.withColumn(
            "block", floor((col("filled") - item_bytes) / block_bytes)
        )
    )
    for block_id in range(-(-total_bytes // block_bytes)):
        yield blocks_df.filter(col("block") == block_id).toArrow()


class _Queries(NamedTuple):
    """Each item's distinct windows as rows of term IDs, padded with 0, the ID of the empty term."""

    terms: pa.Array
    item_ids: pa.Array
    items: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "_Queries":
        words = Words.split(block.column("text").combine_chunks(), _WORD_TRANSLATION)
        encoded = pa.concat_arrays(
            [pa.array([""]), words.as_strings()]
        ).dictionary_encode()
        window_counts = np.maximum(
            words.counts - width + 1, np.minimum(words.counts, 1)
        )
        item_indices = arrays.row_numbers(window_counts)
        item_offsets = arrays.offsets(words.counts) + 1
        positions = arrays.concat_ranges(item_offsets[:-1], window_counts)[
            :, None
        ] + np.arange(width)
        windows = encoded.indices.to_numpy()[
            np.where(positions < item_offsets[item_indices + 1, None], positions, 0)
        ]
        distinct = np.unique(
            np.column_stack([item_indices.astype(np.int32), windows]), axis=0
        )
        return cls(
            encoded.dictionary,
            block.column("item_id").combine_chunks(),
            distinct[:, 0],
            distinct[:, 1:],
        )


class _Segment:
    """One segment's posting lists for the query terms, as a sorted array of packed (term ID, position) keys."""

    def __init__(self, rows: pa.Table, queries: _Queries):
        term_ids = pc.index_in(rows.column("term"), queries.terms).to_numpy()
        postings = rows.column("positions").take(np.argsort(term_ids))
        self._queries = queries
        self._counts = np.zeros(len(queries.terms), np.int64)
        self._counts[np.sort(term_ids)] = (
            pc.binary_length(postings).to_numpy() // _POSITION_DTYPE.itemsize
        )
        self._positions = np.frombuffer(
            b"".join(postings.to_pylist()), _POSITION_DTYPE
        ).astype(np.int64)
        self._keys = np.append(
            arrays.row_numbers(self._counts) << 33 | self._positions,
            np.iinfo(np.int64).max,
        )
        self._doc_ids = arrays.flatten_lists(rows.column("doc_ids"))[1]
        self._doc_starts = arrays.offsets(
            arrays.flatten_lists(rows.column("word_counts"))[1]
        )

    def matches(self, slop: int) -> pa.Table:
        """Return the merged matches for all query windows."""
        windows = self._queries.windows
        frequencies = np.where(
            windows > 0, self._counts[windows], np.iinfo(np.int64).max
        )
        candidates = np.flatnonzero(frequencies.min(axis=1))
        term_order = np.argsort(frequencies[candidates], axis=1)
        spans = np.zeros((4, 0), np.int64)
        for batch in arrays.slice_by_weight(
            frequencies[candidates].min(axis=1) * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            window_ids, starts = self._intersect(
                windows[candidates[batch]], term_order[batch], slop
            )
            spans = self._merged(
                np.hstack(
                    [spans, self._confirm(candidates[batch][window_ids], starts, slop)]
                )
            )
        item_indices, is_exact, starts, stops = spans
        doc_indices = self._document_at(starts)
        return pa.table(
            {
                "doc_id": self._doc_ids[doc_indices],
                "item_id": self._queries.item_ids.take(item_indices),
                "is_exact": is_exact.astype(bool),
                "start": starts - self._doc_starts[doc_indices],
                "stop": stops - self._doc_starts[doc_indices],
            }
        )

    def _intersect(
        self, windows: np.ndarray, term_order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate starts by intersecting each window's offset-adjusted posting lists, rarest term first."""
        rarest = windows[np.arange(len(windows)), term_order[:, 0]]
        window_ids = arrays.row_numbers(self._counts[rarest])
        anchors = self._positions[
            arrays.concat_ranges(
                arrays.offsets(self._counts)[rarest], self._counts[rarest]
            )
        ]
        starts = (
            (anchors - term_order[window_ids, 0])[:, None] - np.arange(slop + 1)
        ).ravel()
        window_ids = np.repeat(window_ids, slop + 1)[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in term_order.T[1:]:
            term_ids = windows[window_ids, offsets[window_ids]]
            is_match = (term_ids == 0) | (
                self._distance_to_next(term_ids, starts + offsets[window_ids]) <= slop
            )
            window_ids = window_ids[is_match]
            starts = starts[is_match]
        return window_ids, starts

    def _confirm(
        self, window_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> np.ndarray:
        """Verify each candidate's words in order. Return each match's item index, exact-match flag, start and stop."""
        stops = starts
        total_gaps = np.zeros(len(starts), np.int64)
        for offset, column in enumerate(self._queries.windows.T):
            term_ids = column[window_ids]
            gaps = np.where(term_ids > 0, self._distance_to_next(term_ids, stops), 0)
            is_match = gaps <= (slop - total_gaps if offset else 0)
            window_ids = window_ids[is_match]
            starts = starts[is_match]
            gaps = gaps[is_match]
            stops = stops[is_match] + gaps + (term_ids[is_match] > 0)
            total_gaps = total_gaps[is_match] + gaps
        in_same_doc = self._document_at(starts) == self._document_at(stops - 1)
        return np.stack(
            [self._queries.items[window_ids], total_gaps == 0, starts, stops]
        )[:, in_same_doc]

    def _merged(self, spans: np.ndarray) -> np.ndarray:
        group_keys = (2 * spans[0] + spans[1]) << 33
        order = np.argsort(group_keys + spans[2])
        spans = spans[:, order]
        group_keys = group_keys[order]
        running_max_stop = np.maximum.accumulate(group_keys + spans[3])
        first_indices = np.flatnonzero(
            group_keys + spans[2] >= np.append(0, running_max_stop)[:-1]
        )
        return np.vstack(
            [spans[:3, first_indices], np.maximum.reduceat(spans[3], first_indices)]
        )

    def _distance_to_next(
        self, term_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the distance from each position to its term's next occurrence, or a value above any slop if none."""
        search_keys = term_ids.astype(np.int64) << 33 | positions
        return self._keys[np.searchsorted(self._keys, search_keys)] - search_keys

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_starts, positions, "right") - 1
