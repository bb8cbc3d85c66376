"""Corpus-wide deduplication of exact and near-duplicate lines, keeping the first occurrence.

Exact duplicates are merged first. The distinct lines are then joined on the 32-bit blocks of their SimHash, one of
which is expected to survive a few edits; see ``simhash``. Lines that share a block are filtered by length and by a
Hamming radius derived from the similarity threshold. Only the remaining candidates have their text fetched and their
edit distance verified.

A skewed bucket with many near duplicates is split into overlapping tiles. After matching within tiles, only the lines
outside the bucket's largest component are compared with the rest, which preserves connectivity without comparing
all pairs.

Similar lines may have no word in common, in which case they share no block. Optionally, ``EditSimilarityJoin`` finds
all remaining edges between components, in time quadratic in the number of distinct lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyglass import settings
from tallyglass.functions.columns import as_column, let
from tallyglass.llm import arrays, simhash
from tallyglass.llm.components import (
    connected_components,
    batches_to_tables,
    find_local_roots,
)
from tallyglass.llm.corpus import (
    broadcast_or_salted_join,
    deduplicate_documents,
    select_id_and_text,
    temp_column_name,
)
from tallyglass.llm.edit_distance import batch_within_distance
from tallyglass.llm.edit_join import EditSimilarityJoin
from tallyglass.llm.words import split_batches
from tallyglass.workspace import materialize, scratch, materialize_with_metrics

_FINGERPRINT_BATCH_BYTES = 500_000
_SCREENED_AT_ONCE = 500_000
_PAIRS_AT_ONCE = 100_000
# The block index, its 32 bits and the line length are packed into one integer so that Spark can use radix sort.
_LENGTH_BITS = 26

_OCCURRENCES_SCHEMA = "doc_id bigint, line_no int, high bigint, low bigint, length int, fingerprint array<bigint>"


@dataclass(frozen=True)
class LineDedup:
    """Keeps the first occurrence, by ``doc_id`` and line number, in each connected component of similar lines.

    Lines are split on ``\\n`` and normalised with ``simhash.normalised_words``. Two normalised lines match if they
    are equal, or if they share one of their ``blocks`` and ``1 - edit_distance / max_length`` is at least
    ``similarity``. Recall is high for lines that differ in a few words, but low for lines under about eight words or
    with typos in most words. With ``exact``, every similar pair matches, whether or not it shares a block.

    Lines with no words, or shorter than ``min_length`` after normalisation, are never removed. Disable
    ``fold_digits`` and ``drop_symbols`` for tables and code. Equality is determined by a 128-bit hash.
    ``tile_lines`` does not affect the result.
    """

    similarity: float = 0.85
    blocks: int = 12
    min_length: int = 1
    tile_lines: int = 64
    fold_digits: bool = True
    drop_symbols: bool = True
    exact: bool = False

    def __post_init__(self):
        if self.blocks not in range(4, 33, 2) or not 0 < self.similarity <= 1:
            raise ValueError(
                "Use an even number of 4 to 32 blocks, and a similarity above 0 and at most 1."
            )

    def remove(self, docs: DataFrame, count_name: str = "n_removed_lines") -> DataFrame:
        """Remove duplicate lines from ``text`` and store the number removed in the ``count_name`` column.

        Null text stays null, and text with every line removed becomes empty. Long lines are never truncated.
        Document ids are resolved by ``deduplicate_documents``, other columns are preserved, and an empty corpus
        returns no rows.
        """
        docs = deduplicate_documents(docs)
        dropped_col = temp_column_name(docs, "dropped")
        with scratch(docs.sparkSession) as persist_result:
            duplicates = self._repeats(select_id_and_text(docs))
            dropped_by_doc = persist_result(
                duplicates.groupBy("doc_id").agg(
                    collect_list("line_no").alias(dropped_col)
                )
            )

        def rebuild_text(lines):
            retained_line_nos = array_except(
                sequence(lit(0), size(lines) - 1), dropped_col
            )
            return array_join(
                transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        joined = broadcast_or_salted_join(docs, dropped_by_doc).select(
            *map(as_column, docs.columns), dropped_col
        )
        text = when(isnull(dropped_col), col("text")).otherwise(
            let(split("text", "\n"), rebuild_text)
        )
        removed_count = coalesce(array_size(dropped_col), lit(0)).cast("long")
        return joined.withColumns({"text": text, count_name: removed_count}).drop(
            dropped_col
        )

    def _repeats(self, texts: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``line_no`` of every occurrence except the first in each component."""
        occurrences = materialize(
            texts.mapInArrow(self._fingerprint, _OCCURRENCES_SCHEMA)
        )
        earliest = F.min(struct("doc_id", "line_no", "length", "fingerprint")).alias(
            "first"
        )
        deduplicated = occurrences.groupBy("high", "low").agg(
            earliest, expr("count(*) > 1 AS is_repeated")
        )
        # The generated line ids are unique, but only stable once materialized.
        lines = materialize(
            deduplicated.selectExpr(
                "monotonically_increasing_id() AS line", "*", "first.*"
            ).drop("first")
        )
        candidates = materialize(self._suspects(lines))
        locations = lines.select("line", "doc_id", "line_no")
        line_texts = self._fetch(
            texts,
            (
                locations
                if self.exact
                else locations.join(candidates, "line", "left_semi")
            ),
        )
        components = self._groups(candidates.join(line_texts, "line"), candidates)

        labelled = locations.join(
            self._completed(components, line_texts) if self.exact else components,
            "line",
        )
        canonical = labelled.groupBy("component").agg(
            min_by("line", struct("doc_id", "line_no")).alias("line")
        )
        near_duplicates = labelled.join(canonical, "line", "left_anti").select(
            "doc_id", "line_no"
        )
        first_seen = lines.filter("is_repeated").selectExpr(
            "high", "low", "(doc_id, line_no) AS first"
        )
        exact_duplicates = broadcast_or_salted_join(
            occurrences, first_seen, ["high", "low"], "inner"
        ).filter("(doc_id, line_no) != first")
        return exact_duplicates.select("doc_id", "line_no").union(near_duplicates)

    def _describe(
        self, lines: pa.Array, with_text: bool = True
    ) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return the indices of lines with words, and their hash, length, fingerprint and optional normalised text."""
        words = simhash.normalised_words(lines, self.fold_digits, self.drop_symbols)
        nonempty = np.flatnonzero(words.counts)
        hashes = words.hashes()
        counts = words.counts[nonempty]
        fingerprints = simhash.simhashes(counts, hashes, words.lengths, self.blocks)
        return nonempty, {
            **dict(zip(("high", "low"), simhash.sequence_hashes(counts, hashes))),
            "length": pa.array(simhash.normalised_lengths(words)[nonempty]),
            "fingerprint": arrays.to_list_array(
                np.full(len(counts), fingerprints.shape[1]), fingerprints.ravel()
            ),
            **(
                {"text": simhash.normalised_text(words).take(nonempty)}
                if with_text
                else {}
            ),
        }

    def _fingerprint(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for doc_batch in split_batches(batches, _FINGERPRINT_BATCH_BYTES):
            lines = pc.split_pattern(doc_batch.column("text").fill_null(""), "\n")
            counts = lines.value_lengths().to_numpy()
            locations = {
                "doc_id": np.repeat(doc_batch.column("doc_id"), counts),
                "line_no": arrays.concat_ranges(0, counts).astype(np.int32),
            }
            for line_batch in split_batches(
                [pa.record_batch({**locations, "text": lines.flatten()})],
                2 * _FINGERPRINT_BATCH_BYTES,
            ):
                nonempty, features = self._describe(
                    line_batch.column("text"), with_text=False
                )
                occurrences = pa.record_batch(
                    {name: line_batch.column(name).take(nonempty) for name in locations}
                    | features
                )
                yield occurrences.filter(
                    pc.greater_equal(features["length"], self.min_length)
                )

    def _suspects(self, lines: DataFrame) -> DataFrame:
        """Return a ``bucket`` and ``line`` row for every block in which a line may have a match."""
        fingerprint = col("fingerprint")
        length = least("length", lit(2**_LENGTH_BITS - 1))
        blocks = []
        for block in range(self.blocks):
            bits = shiftright(
                fingerprint[simhash.DENSE_PARTS + block // 2], block % 2 * 32
            ).bitwiseAND(2**32 - 1)
            key = shiftleft(bits + (block << 32), _LENGTH_BITS) + length
            blocks.append(struct(key.alias("key"), fingerprint[0].alias("dense_bits")))
        keyed = lines.select("line", inline(array(*blocks)))
        # Range partitioning splits a hot bucket across partitions, which hash partitioning would not.
        partitioned = keyed.repartitionByRange(
            settings.shuffle_partitions(lines.sparkSession), "key", "line"
        )
        return partitioned.sortWithinPartitions("key").mapInArrow(
            self._screen, "bucket bigint, line bigint"
        )

    def _screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan in both directions from each row until a candidate is found or the lengths differ too much."""
        for table in batches_to_tables(batches, _SCREENED_AT_ONCE):
            line, key, bits = arrays.columns_to_numpy(
                table, "line", "key", "dense_bits"
            )
            bucket = key >> _LENGTH_BITS
            length = key & (2**_LENGTH_BITS - 1)
            # Keep the first and last buckets in full, as they may continue in another batch or partition.
            is_candidate = (bucket == bucket[0]) | (bucket == bucket[-1])
            for direction in (1, -1):
                rows = neighbours = np.flatnonzero(~is_candidate)
                while len(rows):
                    neighbours = neighbours + direction
                    in_window = (
                        bucket[rows] == bucket[neighbours]
                    ) & self._lengths_fit(length[rows], length[neighbours])
                    is_close = in_window & self._within_radius(
                        bits[rows, None], bits[neighbours, None]
                    )
                    is_candidate[rows[is_close]] = True
                    rows = rows[in_window & ~is_close]
                    neighbours = neighbours[in_window & ~is_close]
            yield pa.record_batch(
                {"bucket": bucket[is_candidate], "line": line[is_candidate]}
            )

    def _fetch(self, texts: DataFrame, locations: DataFrame) -> DataFrame:
        """Fetch the normalised text of the given lines from the documents where they first occur."""

        def extract_lines(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                lines = pc.split_pattern(batch.column("text"), "\n")
                counts, (line_nos, line_ids) = (
                    batch["numbers"].value_lengths(),
                    batch["numbers"].flatten().flatten(),
                )
                doc_offsets = arrays.offsets(lines.value_lengths().to_numpy())[:-1]
                _, features = self._describe(
                    lines.flatten().take(np.repeat(doc_offsets, counts) + line_nos)
                )
                yield pa.record_batch({"line": line_ids} | features).drop_columns(
                    ["high", "low"]
                )

        lines_by_doc = materialize(
            locations.groupBy("doc_id").agg(
                expr("collect_list((line_no, line)) AS numbers")
            )
        )
        schema = "line bigint, length int, fingerprint array<bigint>, text string"
        return materialize(
            broadcast_or_salted_join(texts, lines_by_doc, how="inner").mapInArrow(
                extract_lines, schema
            )
        )

    def _groups(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each ``line`` that matches another line."""
        tile_counts = candidates.groupBy("bucket").agg(
            ceil(count("*") / self.tile_lines).alias("tiles")
        )
        hot_buckets, metrics = materialize_with_metrics(
            tile_counts.filter("tiles > 1"), materialize, count=count("*")
        )
        cell_ids_sql = "array_distinct(transform(array(1, 2), deal -> pmod(xxhash64(bucket, line, deal), ifnull(tiles, 1))))"
        cells = broadcast_or_salted_join(members, hot_buckets, ["bucket"]).selectExpr(
            "*",
            f"explode({cell_ids_sql}) AS cell",
            "line AS component",
            "true AS is_seeker",
        )
        components = connected_components(self._links(cells)).toDF("line", "component")
        if metrics["count"]:
            hot_members = broadcast_or_salted_join(
                members, hot_buckets, ["bucket"], "inner"
            ).join(components, "line", "left")
            missed_edges = self._missed_links(
                materialize(
                    hot_members.withColumn("component", coalesce("component", "line"))
                )
            )
            components = connected_components(components.union(missed_edges)).toDF(
                "line", "component"
            )
        return components

    def _completed(self, components: DataFrame, lines: DataFrame) -> DataFrame:
        """Merge components containing similar lines that fingerprint blocking missed."""
        labelled = broadcast_or_salted_join(lines, components, ["line"]).selectExpr(
            "ifnull(component, line) AS component", "length", "text"
        )
        return connected_components(
            components.union(EditSimilarityJoin(self.similarity).links(labelled))
        ).toDF("line", "component")

    def _missed_links(self, hot_members: DataFrame) -> DataFrame:
        """Compare the lines outside a hot bucket's largest component with all lines in the bucket, tile by tile."""
        sizes = hot_members.groupBy("bucket", "component").count()
        largest = sizes.groupBy("bucket").agg(
            max_by("component", struct("count", "component")).alias("main"),
            ceil((F.sum("count") - F.max("count")) / self.tile_lines).alias(
                "stray_tiles"
            ),
        )
        joined = broadcast_or_salted_join(
            hot_members,
            materialize(largest.filter("stray_tiles > 0")),
            ["bucket"],
            "inner",
        )
        first_cell = "pmod(xxhash64(line), stray_tiles) * tiles"
        target_tile = "pmod(hash(line), tiles)"
        probes = joined.filter("component != main").selectExpr(
            "*",
            f"explode(sequence({first_cell}, {first_cell} + tiles - 1)) AS cell",
            "true AS is_seeker",
        )
        targets = joined.selectExpr(
            "*",
            f"explode(sequence({target_tile}, stray_tiles * tiles - 1, tiles)) AS cell",
            "false AS is_seeker",
        )
        return self._links(probes.union(targets))

    def _links(self, cells: DataFrame) -> DataFrame:
        """Return enough component edges to connect each probe row (``is_seeker``) to all its matches in the cell."""

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_by_cell(batches):
                yield pa.record_batch(self._cell_links(batch), ["one", "other"])

        projected = cells.select(
            "bucket", "cell", "component", "is_seeker", "length", "fingerprint", "text"
        )
        partitioned = projected.repartition("bucket", "cell").sortWithinPartitions(
            "bucket", "cell"
        )
        return partitioned.mapInArrow(find_edges, "one bigint, other bigint")

    def _cell_links(self, cells: pa.RecordBatch) -> list[np.ndarray]:
        """Return edges between components, checking edit distance only for pairs that aren't yet connected.

        Each line starts with one candidate and the limit doubles every round, so near duplicates need one check each.
        """
        components, nodes = np.unique(
            cells.column("component").to_numpy(), return_inverse=True
        )
        roots = np.arange(len(components))
        for pairs in self._candidates(cells):
            max_checks = 1
            while (pairs := pairs[:, np.not_equal(*roots[nodes[pairs]])]).size:
                is_selected = (
                    arrays.concat_ranges(0, arrays.find_runs(pairs[0])[1]) < max_checks
                )
                selected = pairs[:, is_selected]
                pairs = pairs[:, ~is_selected]
                max_checks = 2 * max_checks
                edges = selected[:, self._are_similar(cells.column("text"), selected)]
                roots = find_local_roots(len(roots), *roots[nodes[edges]])[roots]
        is_merged = roots != np.arange(len(roots))
        return [components[is_merged], components[roots[is_merged]]]

    def _candidates(self, cells: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the row pairs in each cell that pass all filters. A pair is emitted only for its first shared block."""
        bucket, cell, is_probe, lengths = arrays.columns_to_numpy(
            cells, "bucket", "cell", "is_seeker", "length"
        )
        bits = arrays.flatten_lists(cells.column("fingerprint"))[1].reshape(
            len(cells), -1
        )
        blocks = bits.view("<u4")[:, 2 * simhash.DENSE_PARTS :]
        rows = np.arange(len(cells))
        num_preceding = arrays.concat_ranges(0, arrays.find_runs(bucket, cell)[1])
        for chunk in arrays.slice_by_weight(num_preceding, _PAIRS_AT_ONCE):
            left = np.repeat(rows[chunk], num_preceding[chunk])
            right = arrays.concat_ranges(
                (rows - num_preceding)[chunk], num_preceding[chunk]
            )
            is_first_shared = (blocks[left] == blocks[right]).argmax(axis=1) == bucket[
                left
            ] >> 32
            left = left[is_first_shared]
            right = right[is_first_shared]
            is_candidate = (is_probe[left] | is_probe[right]) & self._lengths_fit(
                lengths[left], lengths[right]
            )
            for num_parts in (1, simhash.DENSE_PARTS):
                is_candidate &= self._within_radius(
                    bits[left, :num_parts], bits[right, :num_parts]
                )
            yield np.stack([left[is_candidate], right[is_candidate]])

    def _are_similar(self, texts: pa.Array, pairs: np.ndarray) -> np.ndarray:
        rows, inverse = np.unique(pairs.ravel(), return_inverse=True)
        selected = texts.take(rows)
        inverse = inverse.reshape(pairs.shape)
        lines = selected.to_pylist()
        limits = self._edit_limit(
            pc.utf8_length(selected).to_numpy()[inverse].max(axis=0)
        )
        checks = zip(*inverse.tolist(), limits.tolist())
        return batch_within_distance(
            [(lines[left], lines[right], limit) for left, right, limit in checks]
        )

    def _edit_limit(self, length: int | np.ndarray) -> np.ndarray:
        return EditSimilarityJoin(self.similarity).edit_limit(length)

    def _lengths_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.abs(left - right) <= self._edit_limit(np.maximum(left, right))

    def _within_radius(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the dense fingerprint parts, stored along the last axis, are within the Hamming radius."""
        distance = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)
        return distance <= simhash.hamming_radius(self.similarity, 64 * left.shape[-1])


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no cell spans multiple batches."""
    buffer = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        last_start = arrays.find_runs(
            *arrays.columns_to_numpy(combined, "bucket", "cell")
        )[0][-1]
        if last_start:
            yield combined[:last_start]
        buffer = [combined[last_start:]]
    yield from buffer
