"""Iterate over the groups in a task's sorted Arrow batches, holding at most one batch in memory."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield ``(key, batches)`` for each run of consecutive rows with equal ``keys``. The keys must be non-null.

    As with ``itertools.groupby``, advancing to the next group invalidates the previous group's iterator.
    """
    keyed_slices = (
        keyed_slice
        for batch in filter(len, batches)
        for keyed_slice in _split_batch_by_keys(batch, keys)
    )
    for key, group in groupby(keyed_slices, itemgetter(0)):
        yield key, map(itemgetter(1), group)


def _split_batch_by_keys(
    batch: pa.RecordBatch, keys: Iterable[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
    boundaries = (
        np.flatnonzero(
            np.any([column[1:] != column[:-1] for column in columns], axis=0)
        )
        + 1
    )
    for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
        yield tuple(column.item(start) for column in columns), batch[start:stop]
