"""Rank a corpus against many queries at once, without indexing the corpus.

This is a reverse search: the inverted index is built over the queries, or *items*, and broadcast to every task.
A single scan reduces each document to its length and its term frequencies for the query terms. These counts are
used to compute document frequencies and then streamed through the index, with each task keeping a top-k heap of
documents per item. Only the heaps are shuffled for merging; texts and postings never are.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from tallyglass.llm import arrays
from tallyglass.llm.corpus import (
    deduplicate_documents,
    select_id_and_text,
    ensure_parallelism,
)
from tallyglass.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    split_batches,
    build_translation_table,
)
from tallyglass.operators.matrices import collect_cell_totals, sum_over_partitions
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.operators.positions import top_rows
from tallyglass.workspace import materialize, new_scratch_path, scratch

_TERM_TRANSLATION = build_translation_table(ASCII_NON_ALPHANUMERIC, lower_case=True)
# Bytes per heap entry, added to an item's text size when sizing blocks.
_HEAP_ENTRY_BYTES = 16
# The terms shared by the most items are scored with a dense matrix product, and the rest via their posting lists.
_DENSE_TERMS = 128
_CELLS_PER_BATCH = 2_000_000


class _ItemIndex(NamedTuple):
    """Inverted index from each term in a block to the indices of the items that contain it."""

    terms: pa.Array
    sizes: np.ndarray
    postings: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table) -> "_ItemIndex":
        words = Words.split(block.column("text").combine_chunks(), _TERM_TRANSLATION)
        encoded = words.as_strings().dictionary_encode()
        entries = np.unique(
            encoded.indices.to_numpy().astype(np.int64) << 32
            | arrays.row_numbers(words.counts)
        )
        item_ids = block.column("item_id").combine_chunks()
        return cls(
            encoded.dictionary,
            np.bincount(entries >> 32),
            entries & 0xFFFFFFFF,
            item_ids,
        )


class _CorpusStatistics(NamedTuple):
    """The number of documents with at least one term, their total term count, and each indexed term's IDF weight."""

    documents: int
    length: int
    weights: np.ndarray


@dataclass(frozen=True)
class LexicalSearch:
    """Find each item's ``top`` documents by BM25, using integer scores so ranks don't depend on summation order.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Given ``N`` documents with
    at least one term and ``L`` terms in total, a term with document frequency ``df`` has the weight
    ``⌊1000 ln((2N + 2) / (2df + 1))⌋``. A document of ``n`` terms has the length norm
    ``m = 100 - b + ⌊b n N / L⌋``, with ``b`` in percent. Each distinct item term that occurs ``tf`` times in the
    document contributes ``weight · ⌊10⁹ tf / (1000 tf + k₁ m)⌋``, with ``k₁`` in tenths.

    Items are broadcast in blocks of about ``block_bytes``. Each block costs one corpus scan, and the block size does
    not affect results.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 90
    block_bytes: int = 8_000_000

    def __post_init__(self):
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "Keep at least one document, with a k1 of 0 or more and a b from 0 to 100 percent."
            )

    def rank(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the ``rank``, ``doc_id`` and ``score`` of the top documents for each item (``item_id``, ``text``).

        Ranks start at 1, with ties broken by ascending ``doc_id``. Only positive scores are returned, so an item may
        have fewer than ``top`` rows, or none. Null and empty texts have no terms, and long texts are not truncated.
        IDs in both inputs are deduplicated by ``deduplicate_documents``, and other columns are ignored. If either
        input is empty, the result is empty.
        """
        with scratch(docs.sparkSession) as persist_result:
            texts = ensure_parallelism(select_id_and_text(deduplicate_documents(docs)))
            queries = deduplicate_documents(
                items.selectExpr("item_id", "string(text) AS text"), "item_id"
            )
            schema = f"item_id {dict(queries.dtypes)['item_id']}, doc_id bigint, score bigint"
            candidates = reduce(
                DataFrame.union,
                [self._search(texts, block, schema) for block in self._blocks(queries)],
            )
            ranked = top_rows(
                candidates,
                [-col("score"), "doc_id"],
                self.top,
                by=["item_id"],
                name="rank",
            )
            return persist_result(
                ranked.selectExpr("item_id", "int(rank) AS rank", "doc_id", "score")
            )

    def _blocks(self, items: DataFrame) -> Iterator[pa.Table]:
        """Lazily collect the items as one or more Arrow tables, each within ``block_bytes`` excluding its last item."""
        item_bytes = expr(
            f"ifnull(octet_length(text), 0) + {self.top * _HEAP_ENTRY_BYTES}L"
        )
        total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
        if total_bytes <= self.block_bytes:
            yield items.toArrow()
            return
        cumulative = OrderedGroups(items, ["item_id"], store=materialize).with_windows(
            running={"filled": item_bytes}
        )
        assigned = cumulative.select(
            "item_id",
            "text",
            floor((col("filled") - item_bytes) / self.block_bytes).alias("block"),
        )
        path = new_scratch_path(items.sparkSession, "item-blocks")
        assigned.write.partitionBy("block").parquet(path)
        stored = items.sparkSession.read.schema(assigned.schema).parquet(path)
        blocks = (
            stored.filter(col("block") == block_id).toArrow()
            for block_id in range(-(-total_bytes // self.block_bytes))
        )
        yield from filter(len, blocks)

    def _search(self, texts: DataFrame, block: pa.Table, schema: str) -> DataFrame:
        """Return each task's top-k documents for one block of items."""
        spark = texts.sparkSession
        index = _ItemIndex.of(block)
        # Broadcast a plain tuple, since this package may not be installed on the executors.
        broadcast_index = spark.sparkContext.broadcast(tuple(index))

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield _count_terms(batch, _ItemIndex(*broadcast_index.value).terms)

        def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local_index = _ItemIndex(*broadcast_index.value)
            scorer = _Scorer(local_index)
            heaps = _TopKHeaps(len(local_index.item_ids), self.top)
            for batch in batches:
                sizes, terms = arrays.flatten_lists(batch.column("terms"))
                for rows, scores in scorer.scores(
                    sizes, terms, self._impacts(batch, statistics)
                ):
                    heaps.offer(batch.column("doc_id").to_numpy()[rows], scores)
            yield heaps.as_rows(local_index.item_ids)

        with scratch(spark) as persist_result:
            term_counts = materialize(
                texts.mapInArrow(
                    count_terms,
                    "doc_id bigint, length bigint, terms array<int>, counts array<int>",
                )
            )
            statistics = _compute_corpus_statistics(term_counts, len(index.terms))
            candidates = persist_result(term_counts.mapInArrow(select_top_k, schema))
        broadcast_index.destroy()
        return candidates

    def _impacts(
        self, batch: pa.RecordBatch, statistics: _CorpusStatistics
    ) -> np.ndarray:
        """Compute the BM25 score contribution of each (document, term) pair."""
        (sizes, terms), (_, term_freqs) = (
            arrays.flatten_lists(batch.column(name)) for name in ("terms", "counts")
        )
        # Use Python integers, since this product can overflow 64 bits on a large corpus.
        scaled_lengths = batch.column("length").to_numpy().astype(object) * (
            self.b_percent * statistics.documents
        )
        norms = (
            100
            - self.b_percent
            + (scaled_lengths // statistics.length).astype(np.int64)
        )
        term_freqs = term_freqs.astype(np.int64)
        saturated_freqs = (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * np.repeat(norms, sizes))
        )
        return statistics.weights[terms] * saturated_freqs


def _count_terms(batch: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Return each document's length and its term frequencies for the vocabulary, dropping documents with no terms."""
    words = Words.split(batch.column("text"), _TERM_TRANSLATION)
    term_ids = pc.index_in(words.as_strings(), vocabulary).fill_null(-1).to_numpy()
    hits = np.sort((arrays.row_numbers(words.counts) << 32 | term_ids)[term_ids >= 0])
    starts, counts = arrays.find_runs(hits)
    sizes = np.bincount(hits[starts] >> 32, minlength=len(batch))
    columns = {
        "doc_id": batch.column("doc_id"),
        "length": words.counts,
        "terms": arrays.to_list_array(sizes, hits[starts].astype(np.int32)),
        "counts": arrays.to_list_array(sizes, counts.astype(np.int32)),
    }
    return pa.record_batch(columns).filter(words.counts > 0)


def _compute_corpus_statistics(
    term_counts: DataFrame, vocabulary_size: int
) -> _CorpusStatistics:
    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(2 + vocabulary_size, np.int64)
        for batch in batches:
            sums[:2] += len(batch), batch.column("length").to_numpy().sum()
            sums[2:] += np.bincount(
                arrays.flatten_lists(batch.column("terms"))[1],
                minlength=vocabulary_size,
            )
        return sums

    totals = sum_over_partitions(
        term_counts.select("length", "terms"), aggregate_partition, "bigint"
    )
    num_docs, total_length, *doc_freqs = map(
        int, collect_cell_totals(totals, 2 + vocabulary_size)
    )
    idf_weights = [
        math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs
    ]
    return _CorpusStatistics(num_docs, total_length, np.array(idf_weights, np.int64))


class _Scorer:
    """Score documents against all items by summing the impacts of their shared terms."""

    def __init__(self, index: _ItemIndex):
        self._postings = index.postings
        self._starts = arrays.offsets(index.sizes)
        self._items = len(index.item_ids)
        dense_terms = np.argsort(-index.sizes, kind="stable")[:_DENSE_TERMS]
        self._dense_place = np.full(len(index.sizes), -1)
        self._dense_place[dense_terms] = np.arange(len(dense_terms))
        self._sparse_sizes = np.where(self._dense_place < 0, index.sizes, 0)
        self._incidence = np.zeros((len(dense_terms), self._items))
        item_indices = index.postings[
            arrays.concat_ranges(self._starts[dense_terms], index.sizes[dense_terms])
        ]
        self._incidence[arrays.row_numbers(index.sizes[dense_terms]), item_indices] = 1

    def scores(
        self, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield size-bounded slices of the documents, each with its document-by-item score matrix."""
        doc_offsets = arrays.offsets(sizes)
        rows = arrays.row_numbers(sizes)
        posting_counts = np.diff(arrays.offsets(self._sparse_sizes[terms])[doc_offsets])
        for doc_slice in arrays.slice_by_weight(
            posting_counts + self._items + _DENSE_TERMS, _CELLS_PER_BATCH
        ):
            term_slice = slice(
                doc_offsets[doc_slice.start], doc_offsets[doc_slice.stop]
            )
            yield doc_slice, self._sums(
                doc_slice.stop - doc_slice.start,
                rows[term_slice] - doc_slice.start,
                terms[term_slice],
                impacts[term_slice],
            )

    def _sums(
        self, num_docs: int, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray
    ) -> np.ndarray:
        dense_indices = self._dense_place[terms]
        dense = np.zeros((num_docs, len(self._incidence)))
        is_dense = dense_indices >= 0
        dense[rows[is_dense], dense_indices[is_dense]] = impacts[is_dense]
        # Each impact is below 2³⁶, so summing the few dense terms is exact in float64.
        sums = (dense @ self._incidence).astype(np.int64)
        posting_counts = self._sparse_sizes[terms]
        flat_indices = (
            np.repeat(rows * self._items, posting_counts)
            + self._postings[arrays.concat_ranges(self._starts[terms], posting_counts)]
        )
        np.add.at(sums.ravel(), flat_indices, np.repeat(impacts, posting_counts))
        return sums


class _TopKHeaps:
    """Per-item min-heaps of the top ``(score, ~doc_id)`` entries so far, each with a minimum score for admission."""

    def __init__(self, items: int, capacity: int):
        self._heaps = [[] for _ in range(items)]
        self._capacity = capacity
        self._floors = np.ones(items, np.int64)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update each item's top-k heap from a document-by-item score matrix."""
        rows, items = np.nonzero(scores >= self._floors)
        candidate_scores = scores[rows, items]
        tie_breakers = ~doc_ids[rows]
        order = np.lexsort((tie_breakers, candidate_scores, items))[::-1]
        # Cap each item's candidates at the heap capacity, however many duplicate documents tie.
        top_indices = order[
            arrays.concat_ranges(0, arrays.find_runs(items[order])[1]) < self._capacity
        ]
        for item, entry in zip(
            items[top_indices].tolist(),
            zip(
                candidate_scores[top_indices].tolist(),
                tie_breakers[top_indices].tolist(),
            ),
        ):
            heap = self._heaps[item]
            (heapq.heappush if len(heap) < self._capacity else heapq.heappushpop)(
                heap, entry
            )
            if len(heap) == self._capacity:
                self._floors[item] = heap[0][0]

    def as_rows(self, item_ids: pa.Array) -> pa.RecordBatch:
        """Return all heap entries as rows of ``item_id``, ``doc_id`` and ``score``."""
        entries = np.array(
            [entry for heap in self._heaps for entry in heap], np.int64
        ).reshape(-1, 2)
        item_indices = arrays.row_numbers(
            np.array(list(map(len, self._heaps)), np.int64)
        )
        return pa.record_batch(
            {
                "item_id": item_ids.take(item_indices),
                "doc_id": ~entries[:, 1],
                "score": entries[:, 0],
            }
        )
