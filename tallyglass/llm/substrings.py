"""Exact substring deduplication using sharded Aho-Corasick automata.

1. Fingerprint and count every window in the corpus to identify recurring passages.
2. Tile those passages with phrases of one window each. Assign the phrases to shards by the location of their
   first occurrence, which bounds the size of each shard's automaton.
3. Stream every document through the automata. Each passage is routed only to the shard whose phrases it can
   contain, so the work scales with corpus size rather than corpus size times shard count.
4. Remove all but the first occurrence of each phrase.

Fingerprints are only used to select phrases. Text is removed only where an automaton finds an exact word match.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    when,
)

from tallyglass.functions.columns import as_column
from tallyglass.llm import arrays
from tallyglass.llm.corpus import (
    broadcast_or_salted_join,
    deduplicate_documents,
    select_id_and_text,
    temp_column_name,
)
from tallyglass.llm.recurrence import RecurringFingerprints, map_recurring
from tallyglass.llm.words import (
    WHITE_SPACE,
    Words,
    split_batches,
    to_string_array,
    build_translation_table,
)
from tallyglass.workspace import materialize, scratch, materialize_with_metrics

_WORD_TRANSLATION = build_translation_table(WHITE_SPACE)
_SPACED_WORD = re.compile(rb"\S+\s*")
_BYTES_PER_WORD = 6
# Phrases that first occur in the same block of this many words in a document share a shard.
_ORIGIN_WORDS = 4096
# Encoding each word as this many symbols keeps both the automaton's depth and its branching factor low.
_SYMBOLS_PER_WORD = 3

# A run of recurring windows. A document's runs are joined back to it as one packed value.
_RUN_DTYPE = np.dtype(
    [("start", "<i4"), ("windows", "<i4"), ("origin", "<i4"), ("is_later", "?")]
)
_PASSAGES_SCHEMA = (
    "doc_id bigint, start int, windows int, origin int, is_later boolean, text string"
)


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every word in a window of ``width`` words if the same sequence starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Words are split on ASCII whitespace and
    compared exactly. IDs are resolved by ``deduplicate_documents``, and an empty corpus returns no rows.
    ``shard_words`` bounds the number of words per automaton and per task's stream, and does not affect the result.
    """

    width: int = 20
    shard_words: int = 250_000

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("A window needs at least one word.")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages from ``text`` and add ``n_words`` (the original word count) and ``n_removed``.

        Each word is removed along with its trailing whitespace; the rest of the text is unchanged. A null text
        stays null and has zero words, and a text shorter than one window is never changed. Existing ``n_words``
        and ``n_removed`` columns are replaced, and all other columns are preserved.
        """
        docs = deduplicate_documents(docs)
        spans_col = temp_column_name(docs, "cuts")
        result_col = temp_column_name(docs, "outcome")
        with scratch(docs.sparkSession) as keep:
            spans = keep(
                self._later_spans(self._occurrences(select_id_and_text(docs))).toDF(
                    "doc_id", spans_col
                )
            )

        @arrow_udf("text string, n_words bigint, n_removed bigint")
        def remove_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
            rows = (
                _remove_word_ranges(text.as_py(), doc_bounds.as_py())
                for text, doc_bounds in zip(texts.cast(pa.binary()), bounds)
            )
            row_type = pa.struct(
                {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
            )
            return pa.concat_arrays(
                [
                    pa.array(chunk, row_type)
                    for chunk in iter(lambda: list(islice(rows, 256)), [])
                ]
            )

        cleaned = broadcast_or_salted_join(docs, spans).select(
            *map(as_column, docs.columns),
            remove_spans("text", spans_col).alias(result_col),
        )
        output_cols = {
            name: col(result_col)[name] for name in ("text", "n_words", "n_removed")
        }
        return cleaned.withColumns(output_cols).drop(result_col)

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Return every occurrence of the phrases that tile the repeated passages.

        The columns are ``phrase_id``, ``doc_id``, ``start`` (a 0-based word index) and ``is_first``.
        """
        with scratch(docs.sparkSession) as keep:
            matches = self._occurrences(select_id_and_text(deduplicate_documents(docs)))
            return keep(
                matches.join(
                    _first_occurrences(matches), ["doc_id", "start"], "left"
                ).fillna({"is_first": False})
            )

    def _later_spans(self, found: DataFrame) -> DataFrame:
        """Return each document's word ranges covered by duplicate occurrences, as alternating starts and stops."""
        flagged = found.selectExpr("doc_id", "start", "false AS is_first").union(
            _first_occurrences(found)
        )
        duplicate_starts = "sort_array(array_except(collect_list(start), collect_list(start) FILTER (WHERE is_first))) AS starts"
        first_windows = f"filter(starts, (start, at) -> ifnull(start - get(starts, at - 1) > {self.width}, true))"
        last_windows = f"filter(starts, (start, at) -> ifnull(get(starts, at + 1) - start > {self.width}, true))"
        bounds = f"sort_array(concat({first_windows}, transform({last_windows}, start -> start + {self.width})))"
        return (
            flagged.groupBy("doc_id")
            .agg(expr(duplicate_starts))
            .filter("size(starts) > 0")
            .selectExpr("doc_id", bounds)
        )

    def _occurrences(self, texts: DataFrame) -> DataFrame:
        word_count = col("windows") + (self.width - 1)
        passages, metrics = materialize_with_metrics(
            self._recurring_passages(texts),
            materialize,
            words=F.sum(when(col("is_later"), word_count)),
        )
        num_shards = max(
            math.ceil((metrics["words"] or 0) / self.shard_words),
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        passages = passages.withColumn("shard", pmod("origin", lit(num_shards)))
        # Salt shards skewed by a very common passage: each part builds the same automaton and scans part of the stream.
        part_counts = materialize(
            passages.groupBy("shard").agg(
                ceil(F.sum(word_count) / (2 * self.shard_words)).alias("parts")
            )
        )
        streams = broadcast_or_salted_join(passages, part_counts, ["shard"]).selectExpr(
            "shard",
            "pmod(xxhash64(doc_id, start), parts) AS part",
            "doc_id",
            "start",
            "text",
        )
        repeated = materialize(
            passages.filter("is_later").select("shard", "text").distinct()
        )
        patterns = broadcast_or_salted_join(
            repeated, part_counts, ["shard"]
        ).selectExpr("shard", "explode(sequence(0, parts - 1)) AS part", "text")
        cogrouped = patterns.groupBy("shard", "part").cogroup(
            streams.groupBy("shard", "part")
        )
        schema = "phrase_id binary, doc_id bigint, start bigint"
        return materialize(
            cogrouped.applyInArrow(
                lambda shard_patterns, stream: self._locate(shard_patterns, stream),
                schema,
            )
        )

    def _recurring_passages(self, texts: DataFrame) -> DataFrame:
        """Return each run of recurring windows that share an origin, along with its text."""
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0

        def fingerprint_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            return Words.split(column, _WORD_TRANSLATION).windows(self.width)

        def extract_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                words, packed = Words.split(
                    batch.column("text"), _WORD_TRANSLATION
                ), batch.column("stretches")
                runs = np.frombuffer(b"".join(packed.to_pylist()), _RUN_DTYPE)
                rows = arrays.row_numbers(
                    pc.binary_length(packed).to_numpy() // _RUN_DTYPE.itemsize
                )
                fields = pa.record_batch(
                    {name: runs[name].copy() for name in _RUN_DTYPE.names}
                )
                first = arrays.offsets(words.counts)[rows] + runs["start"]
                last = first + runs["windows"] + self.width - 2
                bounds = zip(
                    words.starts[first].tolist(),
                    (words.starts[last] + words.lengths[last]).tolist(),
                )
                passages = pa.array(
                    [words.data[begin:end].tobytes() for begin, end in bounds],
                    pa.string(),
                )
                yield fields.add_column(
                    0, "doc_id", batch.column("doc_id").take(rows)
                ).append_column("text", passages)

        schema = "doc_id bigint, stretches binary"
        doc_runs = materialize(
            map_recurring(
                texts,
                fingerprint_windows,
                total_bytes // _BYTES_PER_WORD,
                _find_recurring_runs,
                schema,
            )
        )
        return broadcast_or_salted_join(texts, doc_runs, how="inner").mapInArrow(
            extract_passages, _PASSAGES_SCHEMA
        )

    def _locate(self, patterns: pa.Table, stream: pa.Table) -> pa.Table:
        """Build an automaton from the phrases that tile ``patterns``, and find all their occurrences in ``stream``."""
        passages = Words.split(
            patterns.column("text").combine_chunks(), _WORD_TRANSLATION
        )
        stream_words = Words.split(
            stream.column("text").combine_chunks(), _WORD_TRANSLATION
        )
        words = passages.as_strings()
        vocabulary = words.unique()
        phrase_length = _SYMBOLS_PER_WORD * self.width

        encoded = _encode_words(words, vocabulary)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        phrase_starts = []
        for start in self._tiles(passages.counts).tolist():
            phrase = encoded[
                _SYMBOLS_PER_WORD * start : _SYMBOLS_PER_WORD * start + phrase_length
            ]
            if phrase not in automaton:
                automaton.add_word(phrase, len(phrase_starts))
                phrase_starts.append(start)
        automaton.make_automaton()
        matches = (
            automaton.iter(_encode_words(stream_words.as_strings(), vocabulary))
            if phrase_starts
            else []
        )

        ends, phrase_indices = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        first_words = (ends + 1 - phrase_length) // _SYMBOLS_PER_WORD
        offsets = arrays.offsets(stream_words.counts)
        rows = np.searchsorted(offsets, first_words, "right") - 1
        doc_ids, starts = arrays.columns_to_numpy(stream, "doc_id", "start")
        columns = {
            "phrase_id": self._phrase_ids(
                words, np.array(phrase_starts, np.int64)
            ).take(phrase_indices),
            "doc_id": doc_ids[rows],
            "start": starts[rows] + first_words - offsets[rows],
        }
        return pa.table(columns).filter(first_words + self.width <= offsets[rows + 1])

    def _tiles(self, lengths: np.ndarray) -> np.ndarray:
        """Return the start indices of the fewest windows that cover each passage; its last window may overlap."""
        counts = -(-lengths // self.width)
        offsets = arrays.offsets(lengths)
        rows = arrays.row_numbers(counts)
        return np.minimum(
            offsets[rows] + self.width * arrays.concat_ranges(0, counts),
            offsets[rows + 1] - self.width,
        )

    def _phrase_ids(self, words: pa.Array, starts: np.ndarray) -> pa.Array:
        widths = np.full(len(starts), self.width)
        phrases = pc.binary_join(
            arrays.to_list_array(
                widths, words.take(arrays.concat_ranges(starts, widths))
            ),
            " ",
        )
        return pa.array(
            map(xxhash.xxh3_128_digest, phrases.cast(pa.binary()).to_pylist()),
            pa.binary(),
        )


def _first_occurrences(found: DataFrame) -> DataFrame:
    earliest = found.groupBy("phrase_id").agg(
        F.min(struct("doc_id", "start")).alias("first")
    )
    return earliest.selectExpr("first.*", "true AS is_first")


def _remove_word_ranges(
    text: bytes | None, bounds: list[int] | None
) -> tuple[bytes | None, int, int]:
    if not bounds:
        return text, len(text.split()) if text else 0, 0
    words = _SPACED_WORD.findall(text)
    keep_bounds = [0, *bounds, None]
    remaining = [
        word
        for start, stop in zip(keep_bounds[0::2], keep_bounds[1::2])
        for word in words[start:stop]
    ]
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    return (
        leading_whitespace + b"".join(remaining),
        len(words),
        len(words) - len(remaining),
    )


def _find_recurring_runs(found: RecurringFingerprints) -> pa.Table:
    """Return each document's runs of consecutive recurring windows that first occur in the same block of words."""
    origins = arrays.combine_hashes(
        arrays.mix64(found.first_doc_id), found.first_place // _ORIGIN_WORDS
    ).view(np.int64)
    is_duplicate = (found.doc_id != found.first_doc_id) | (
        found.place != found.first_place
    )
    run_keys = found.place - np.arange(len(origins))
    starts, run_lengths = arrays.find_runs(
        found.doc_id, run_keys, found.place // _ORIGIN_WORDS, origins, is_duplicate
    )
    fields = [
        found.place[starts],
        run_lengths,
        origins[starts].astype(np.int32),
        is_duplicate[starts],
    ]
    doc_starts, counts = arrays.find_runs(found.doc_id[starts])
    packed_runs = to_string_array(
        counts * _RUN_DTYPE.itemsize,
        np.rec.fromarrays(fields, _RUN_DTYPE).tobytes(),
        pa.binary(),
    )
    return pa.table(
        {"doc_id": found.doc_id[starts[doc_starts]], "stretches": packed_runs}
    )


def _encode_words(words: pa.Array, vocabulary: pa.Array) -> str:
    """Encode each word as the digits of its vocabulary index; out-of-vocabulary words share one reserved index.

    Each digit position uses its own range of symbols, so a match can only start at a word boundary.
    """
    word_ids = pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()
    base = int(len(vocabulary) ** (1 / _SYMBOLS_PER_WORD)) + 2
    digits = [
        word_ids // base**position % base + position * base + 1
        for position in range(_SYMBOLS_PER_WORD)
    ]
    return np.stack(digits, axis=1).astype("<u2").tobytes().decode("utf-16-le")
