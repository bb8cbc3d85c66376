"""Encode texts as several distinct sampled segmentations, and decode token ids back to text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from tallyglass.functions.columns import ColumnLike, as_column
from tallyglass.functions.randomness import random_bits
from tallyglass.llm import arrays
from tallyglass.llm.pieces.lattice import Lattice
from tallyglass.llm.pieces.search import PerturbedSearch
from tallyglass.llm.pieces.vocabulary import Vocabulary
from tallyglass.llm.words import split_batches, text_bytes

_SAMPLES_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
# Per-batch limit on text bytes times sample count. At this size the lattice and sampled paths use about 150 MB.
_SAMPLED_BYTES = 5_000_000
_DECODE_BATCH_SIZE = 200_000


class PieceCodec:
    """Encodes and decodes with a lossless SentencePiece model, which is loaded once and broadcast."""

    def __init__(self, spark: SparkSession, model_path: str):
        # Broadcast only plain values, as this package may not be installed on the executors.
        self._vocabulary = spark.sparkContext.broadcast(
            vars(Vocabulary.load(model_path))
        )

    def sample(
        self,
        docs: DataFrame,
        samples: int = 2,
        alpha: float = 1.0,
        seed: int = 0,
        key: str = "doc_id",
    ) -> DataFrame:
        """Sample ``samples`` distinct segmentations of each full ``text`` without replacement, one per output row.

        ``text`` is replaced by the zero-based ``sample`` index, its ``ids``, its ``log_prob`` under the model with
        inverse temperature ``alpha``, and ``log_inclusion``, its log inclusion probability given the next best
        perturbed score. Weighting by ``exp(log_prob - log_inclusion)`` gives unbiased estimates over all
        segmentations. Each sample is also decoded, and ``round_trip`` indicates whether the result equals the input.

        Samples depend only on the seed and the row's key and text, so duplicate rows get identical samples, and null
        is a valid key. A text with fewer segmentations than requested returns all of them. Empty text has one
        segmentation with no ids, and null text produces one row with null ids. Existing columns named like the five
        output columns are overwritten, all others are preserved, and empty input returns no rows.
        """
        if samples < 1 or alpha < 0:
            raise ValueError("Ask for at least one sample, with an alpha of 0 or more.")
        sample_schema = StructType.fromDDL(_SAMPLES_SCHEMA)
        broadcast_vocab = self._vocabulary
        original_names = docs.drop("text", *sample_schema.names).columns
        aliased = [
            as_column(name).alias(f"column{index}")
            for index, name in enumerate(original_names)
        ]
        seeded = docs.select(
            *aliased, "text", random_bits([key], seed, "pieces").alias("seed")
        )
        passthrough_schema = seeded.drop("text", "seed").schema

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary = Vocabulary(**broadcast_vocab.value)
            transitions = vocabulary.transitions()
            for batch in split_batches(batches, _SAMPLED_BYTES // max(samples, 2)):
                texts = batch.column("text")
                prefixed = pc.if_else(
                    pc.equal(texts, ""),
                    texts,
                    pc.binary_join_element_wise("", texts, " "),
                )
                lattice = Lattice(*text_bytes(prefixed), vocabulary, transitions, alpha)
                rows, columns = _search(
                    lattice, batch.column("seed").to_numpy(), samples, texts.is_null()
                )
                del lattice
                columns.append(
                    pc.equal(
                        _decode(vocabulary, columns[1]), texts.take(rows)
                    ).fill_null(True)
                )
                passthrough = batch.select(passthrough_schema.names).columns
                yield pa.record_batch(
                    [*(column.take(rows) for column in passthrough), *columns],
                    passthrough_schema.names + sample_schema.names,
                )

        return seeded.mapInArrow(
            encode, StructType(passthrough_schema.fields + sample_schema.fields)
        ).toDF(*original_names, *sample_schema.names)

    def decode(self, ids: ColumnLike) -> Column:
        """Decode an array of token ids. Every sample decodes to exactly the text that was encoded.

        Null input returns null. Control ids, null elements and out-of-range ids are skipped, and invalid UTF-8
        bytes are replaced with U+FFFD.
        """
        broadcast_vocab = self._vocabulary

        @arrow_udf("string")
        def decode_pieces(column: pa.Array) -> pa.Array:
            return _decode(Vocabulary(**broadcast_vocab.value), column)

        return decode_pieces(as_column(ids))


def _decode(vocabulary: Vocabulary, column: pa.Array) -> pa.Array:
    texts = []
    for rows in arrays.slice_by_weight(
        column.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_SIZE
    ):
        byte_strings = vocabulary.spell(*arrays.flatten_lists(column[rows]))
        texts += [
            text.removeprefix(b" ").decode(errors="replace") for text in byte_strings
        ]
    return pa.array(
        texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False)
    )


def _search(
    lattice: Lattice, seeds: np.ndarray, samples: int, is_null: pa.Array
) -> tuple[np.ndarray, list[pa.Array]]:
    """Sample segmentations and return each sample's input row index, along with the sample columns."""
    draws = [
        lattice.draw(arrays.combine_hashes(seeds, np.full(len(seeds), index)))
        for index in range(samples)
    ]
    results = [
        PerturbedSearch(lattice, draws, row, seed).run()
        for row, seed in enumerate(seeds.view(np.uint64).tolist())
    ]
    counts = np.array(list(map(len, results)))
    rows, (paths, log_probs, log_inclusions) = arrays.row_numbers(counts), zip(
        *(sample for row in results for sample in row)
    )
    offsets = pa.array(arrays.offsets(np.array(list(map(len, paths)))), pa.int32())
    ids = pa.ListArray.from_arrays(
        offsets, lattice.piece[np.concatenate(paths)], mask=is_null.take(rows)
    )
    return rows, [
        pa.array(arrays.concat_ranges(0, counts), pa.int32()),
        ids,
        pa.array(log_probs),
        pa.array(log_inclusions),
    ]
