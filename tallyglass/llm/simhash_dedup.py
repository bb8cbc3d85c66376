"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints (Manku, Jain and Das Sarma, 2007).

Texts are read once and never shuffled. Documents with the same fingerprint are merged by a partial aggregate, so
any number of duplicates becomes a single point in the vantage-point join that finds similar fingerprints.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyglass.llm import arrays
from tallyglass.llm.components import connected_components
from tallyglass.llm.corpus import (
    broadcast_or_salted_join,
    deduplicate_documents,
    select_id_and_text,
    ensure_parallelism,
    exclude_documents,
)
from tallyglass.llm.vantage import HammingJoin
from tallyglass.llm.words import (
    WHITE_SPACE,
    Words,
    split_batches,
    build_translation_table,
)
from tallyglass.llm.xxh64 import hash_byte_ranges
from tallyglass.workspace import materialize, scratch

_WORD_TRANSLATION = build_translation_table(WHITE_SPACE, lower_case=True)
# Each uint64 packs eight one-byte vote counters, so sum at most 255 shingles at a time to avoid overflow.
_LOWEST_BITS = np.uint64(0x0101010101010101)
_VOTES_AT_ONCE = 255


@dataclass(frozen=True)
class SimHashDedup:
    """Matches documents whose fingerprints differ in at most ``radius`` bits. Every such pair is found.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``width`` words, including repeats, is
    joined with spaces and hashed using XXH64 with ``seed``; a shorter text is a single shingle. A fingerprint bit is
    set if it is set in more than half of the hashes, so ties give 0. Null, empty and blank texts have fingerprint 0,
    which is matched like any other. Texts are never truncated. IDs are resolved by ``deduplicate_documents``,
    other columns are ignored, and an empty corpus returns no rows. ``shard_points`` does not affect the result.
    """

    width: int = 3
    radius: int = 2
    seed: int = 42
    shard_points: int = HammingJoin.shard_points

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("Shingles need at least one word.")

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and its 64-bit ``fingerprint`` as a bigint."""

        def compute_fingerprints(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                bits = _majority_bits(
                    *self._shingle_hashes(
                        Words.split(batch.column("text"), _WORD_TRANSLATION)
                    )
                )
                yield pa.record_batch(
                    {"doc_id": batch.column("doc_id"), "fingerprint": bits}
                )

        texts = ensure_parallelism(select_id_and_text(deduplicate_documents(docs)))
        return texts.mapInArrow(
            compute_fingerprints, "doc_id bigint, fingerprint bigint"
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's smallest ID)."""
        with scratch(docs.sparkSession) as keep:
            members, classes = self._classes(docs)
            edges = HammingJoin(self.radius, self.shard_points).spanning_pairs(classes)
            linked = materialize(
                connected_components(edges)
                .toDF("fingerprint", "group")
                .join(classes, "fingerprint")
            )
            component_ids = materialize(
                linked.groupBy("group").agg(F.min("class_id").alias("name"))
            )
            # Only fingerprints that are duplicated or linked to another need to be joined back to the documents.
            duplicates = classes.filter("copies > 1").select(
                "fingerprint", col("class_id").alias("name")
            )
            labels = (
                broadcast_or_salted_join(linked, component_ids, ["group"])
                .select("fingerprint", "name")
                .union(duplicates)
            )
            min_labels = materialize(
                labels.groupBy("fingerprint").agg(F.min("name").alias("name"))
            )
            labeled = broadcast_or_salted_join(members, min_labels, ["fingerprint"])
            return keep(
                labeled.selectExpr(
                    "doc_id", "fingerprint", "ifnull(name, doc_id) AS component_id"
                )
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the edges between distinct fingerprints and each document's class membership.

        Documents with the same fingerprint form a class, identified by its smallest ``doc_id``. Edges have
        ``class_id``, a greater ``other_class_id`` and their ``distance`` in bits; membership has ``doc_id`` and
        ``class_id``.
        """
        with scratch(docs.sparkSession) as keep:
            members, classes = self._classes(docs)
            edges = materialize(
                HammingJoin(self.radius, self.shard_points).pairs(classes)
            )
            for side in ("one", "other"):
                edges = broadcast_or_salted_join(
                    edges,
                    classes.selectExpr(
                        f"fingerprint AS {side}", f"class_id AS {side}_id"
                    ),
                    [side],
                )
            class_pairs = edges.selectExpr(
                "least(one_id, other_id) AS class_id",
                "greatest(one_id, other_id) AS other_class_id",
                "bit_count(one ^ other) AS distance",
            )
            return keep(class_pairs), keep(
                broadcast_or_salted_join(members, classes, ["fingerprint"]).select(
                    "doc_id", "class_id"
                )
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Keep only the document with the smallest ID in each component, preserving all columns."""
        docs = deduplicate_documents(docs)
        return exclude_documents(
            docs, self.components(docs).filter("doc_id != component_id")
        )

    def _classes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the fingerprint per document, and the smallest ID and document count per fingerprint."""
        members = materialize(self.fingerprints(docs))
        classes = members.groupBy("fingerprint").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("copies")
        )
        return members, materialize(classes)

    def _shingle_hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle count per text and the hash of each shingle."""
        counts = np.maximum(words.counts - self.width + 1, np.minimum(words.counts, 1))
        first_words = arrays.concat_ranges(arrays.offsets(words.counts)[:-1], counts)
        normalized, offsets = words.single_spaced()
        stops = (
            offsets[
                first_words + np.repeat(np.minimum(words.counts, self.width), counts)
            ]
            - 1
        )
        return counts, hash_byte_ranges(
            normalized, offsets[first_words], stops - offsets[first_words], self.seed
        )


def _majority_bits(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each row of a ragged array, return the bits that are set in more than half of its hashes."""
    chunk_counts = -(-counts // _VOTES_AT_ONCE)
    starts = np.repeat(
        arrays.offsets(counts)[:-1], chunk_counts
    ) + _VOTES_AT_ONCE * arrays.concat_ranges(0, chunk_counts)
    votes = np.zeros((len(starts) + 1, 8, 8), np.int64)
    for bit in range(8):
        votes[1:, :, bit] = (
            np.add.reduceat(hashes >> bit & _LOWEST_BITS, starts)
            .view(np.uint8)
            .reshape(-1, 8)
        )
    row_votes = np.diff(
        votes.reshape(-1, 64).cumsum(axis=0)[arrays.offsets(chunk_counts)], axis=0
    )
    return (
        np.packbits(2 * row_votes > counts[:, None], axis=1, bitorder="little")
        .view(np.int64)
        .ravel()
    )
