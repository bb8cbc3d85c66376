"""Find fingerprints that occur more than once in a corpus, at a scale of one fingerprint per word.

One Spark row per fingerprint would take several times the size of the text, so entries are packed with ``parcels``
for the shuffle. Each batch of documents pre-aggregates its fingerprint counts and hash-partitions them into
buckets. Each bucket sums the counts and returns the recurring fingerprints to their source batches. This avoids
skew: a fingerprint reaches its bucket once per batch, even if a third of all documents contain it.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyglass.llm.arrays import (
    mix64,
    combine_hashes,
    concat_ranges,
    row_numbers,
    find_runs,
)
from tallyglass.llm.parcels import Entries, Parcels
from tallyglass.llm.words import split_batches

# Columns of the packed entries, in field order.
_POSITION_COLUMNS = {
    "slab": pa.int64(),
    "doc_id": pa.int64(),
    "place": pa.int32(),
    "tag": pa.int32(),
}
_REQUEST_COLUMNS = _POSITION_COLUMNS | {"count": pa.int32(), "fingerprint": pa.int64()}
_RESPONSE_COLUMNS = _POSITION_COLUMNS | {
    "count": pa.int64(),
    "first_doc_id": pa.int64(),
    "first_place": pa.int32(),
}
_NUM_FIELDS = 7
# Field indices of a request entry. A fingerprint's first entry in a batch holds the count. Its later duplicates
# have a count of zero and are linked to it by a shared tag.
_SLAB, _DOC, _PLACE, _TAG, _COUNT, _FINGERPRINT = range(6)
# In a response entry, the fingerprint is replaced by the location of its first occurrence.
_FIRST_DOC, _FIRST_PLACE = 5, 6


class RecurringFingerprints(NamedTuple):
    """The recurring fingerprints of a set of complete documents, sorted by document and position."""

    doc_id: np.ndarray
    place: np.ndarray
    occurrences: np.ndarray
    first_doc_id: np.ndarray
    first_place: np.ndarray


Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def map_recurring(
    texts: DataFrame,
    fingerprint_fn: Fingerprinter,
    estimated_count: int,
    map_fn: Callable[[RecurringFingerprints], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to the recurring fingerprints of a DataFrame with a unique ``doc_id`` and a ``text`` column.

    ``fingerprint_fn`` returns a count per text and the flattened values; a value's ``place`` is its index within its
    text. ``estimated_count`` is the approximate total number of fingerprints. It affects task size, never the result.
    """
    request_shuffle = Parcels.sized(
        texts.sparkSession,
        _REQUEST_COLUMNS,
        _fingerprint_partition_keys,
        estimated_count,
    )
    # Most fingerprints are unique and produce no response.
    response_shuffle = Parcels.sized(
        texts.sparkSession,
        _RESPONSE_COLUMNS,
        lambda entries: mix64(entries["slab"]),
        estimated_count // 2,
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_entries = (
            _build_batch_entries(
                batch["doc_id"].to_numpy(), *fingerprint_fn(batch["text"])
            )
            for batch in split_batches(batches)
        )
        return request_shuffle.pack(
            _matrix_to_entries(entries, _REQUEST_COLUMNS) for entries in batch_entries
        )

    def build_responses(groups: Iterator[Entries]) -> Iterator[pa.RecordBatch]:
        return response_shuffle.pack(
            _matrix_to_entries(_count(_entries_to_matrix(entries)), _RESPONSE_COLUMNS)
            for entries in groups
        )

    def process_responses(groups: Iterator[Entries]) -> Iterator[pa.RecordBatch]:
        for entries in groups:
            yield from map_fn(
                _merge_responses(_entries_to_matrix(entries))
            ).to_batches()

    responses = request_shuffle.map_groups(
        texts.mapInArrow(build_requests, request_shuffle.schema),
        build_responses,
        response_shuffle.schema,
    )
    return response_shuffle.map_groups(responses, process_responses, schema)


def _matrix_to_entries(entries: np.ndarray, columns: dict[str, pa.DataType]) -> Entries:
    return {
        name: field.astype(data_type.to_pandas_dtype())
        for (name, data_type), field in zip(columns.items(), entries)
    }


def _entries_to_matrix(entries: Entries) -> np.ndarray:
    matrix = np.zeros((_NUM_FIELDS, len(entries["slab"])), np.int64)
    for field, column in zip(matrix, entries.values()):
        field[:] = column
    return matrix


def _fingerprint_partition_keys(entries: Entries) -> np.ndarray:
    """Key entries by fingerprint. In-batch duplicates aren't needed for counting, so they are keyed by position."""
    partition_keys = entries["fingerprint"].astype(np.uint64)
    duplicates = np.flatnonzero(entries["count"] == 0)
    position_bins = entries["place"][duplicates].astype(np.int64) >> 6
    partition_keys[duplicates] = combine_hashes(
        mix64(entries["doc_id"][duplicates]), position_bins
    )
    return partition_keys


def _build_batch_entries(
    doc_ids: np.ndarray, counts: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    entries = np.zeros((_NUM_FIELDS, len(fingerprints)), np.int64)
    entries[_SLAB], entries[_DOC], entries[_PLACE] = (
        doc_ids.min(),
        np.repeat(doc_ids, counts),
        concat_ranges(0, counts),
    )
    entries[_COUNT], entries[_FINGERPRINT] = 1, fingerprints.view(np.int64)
    candidates, starts, sizes = _groups(
        entries, _find_duplicate_candidates(entries[_FINGERPRINT])
    )
    entries[_TAG, candidates] = row_numbers(sizes) + 1
    entries[_COUNT, candidates] = 0
    entries[_COUNT, candidates[starts]] = sizes
    entries[_FINGERPRINT, np.delete(candidates, starts)] = 0
    return entries


def _count(entries: np.ndarray) -> np.ndarray:
    """Return recurring entries with their total count and first occurrence, passing in-batch duplicates through."""
    counted = np.flatnonzero(entries[_COUNT])
    is_candidate = entries[_COUNT] > 1
    is_candidate[
        counted[_find_duplicate_candidates(entries[_FINGERPRINT, counted])]
    ] = True
    candidates, starts, sizes = _groups(entries, np.flatnonzero(is_candidate))
    first_indices = np.repeat(candidates[starts], sizes)
    entries[_COUNT, candidates] = np.repeat(
        np.add.reduceat(entries[_COUNT, candidates], starts), sizes
    )
    entries[_FIRST_DOC, candidates], entries[_FIRST_PLACE, candidates] = (
        entries[_DOC, first_indices],
        entries[_PLACE, first_indices],
    )
    return entries.take(np.flatnonzero(entries[_COUNT] != 1), axis=1)


def _merge_responses(entries: np.ndarray) -> RecurringFingerprints:
    """Propagate each response to its in-batch duplicates, then sort by document and position."""
    tagged = np.flatnonzero(entries[_TAG])
    tagged = tagged[
        np.lexsort(
            (-entries[_COUNT, tagged], entries[_TAG, tagged], entries[_SLAB, tagged])
        )
    ]
    starts, sizes = find_runs(entries[_SLAB, tagged], entries[_TAG, tagged])
    entries[_COUNT:, tagged] = entries[_COUNT:, np.repeat(tagged[starts], sizes)]
    doc_indices = np.searchsorted(np.unique(entries[_DOC]), entries[_DOC])
    order = np.argsort(doc_indices << 32 | entries[_PLACE], kind="stable")
    return RecurringFingerprints(
        *(
            entries[field, order]
            for field in (_DOC, _PLACE, _COUNT, _FIRST_DOC, _FIRST_PLACE)
        )
    )


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicated values, plus a few false positives whose high bits collide.

    Sorting the values with their index packed into the low bits is several times faster than an argsort.
    """
    index_mask = (1 << len(values).bit_length()) - 1
    packed = np.sort(values & ~index_mask | np.arange(len(values)))
    is_equal = (packed[1:] ^ packed[:-1]) & ~index_mask == 0
    is_candidate = np.zeros(len(values), bool)
    is_candidate[1:] = is_equal
    is_candidate[:-1] |= is_equal
    return packed[is_candidate] & index_mask


def _groups(
    entries: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``indices`` sorted by fingerprint and position, with the start and size of each fingerprint group."""
    indices = indices[
        np.lexsort(
            (
                entries[_PLACE, indices],
                entries[_DOC, indices],
                entries[_FINGERPRINT, indices],
            )
        )
    ]
    return indices, *find_runs(entries[_FINGERPRINT, indices])
