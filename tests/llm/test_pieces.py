"""Tests for segmentation sampling against exhaustive enumeration, and for round trips through both decoders."""

import math
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tallyglass.llm import arrays
from tallyglass.llm.pieces.encoding import PieceCodec
from tallyglass.llm.pieces.lattice import Lattice
from tallyglass.llm.pieces.search import PerturbedSearch
from tallyglass.llm.pieces.vocabulary import Vocabulary
from tallyglass.llm.queries.tables import piece_model_path
from tallyglass.llm.words import text_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus,
    assign_random_ids,
    generate_words,
)
from tests.support import assert_rows, table


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=piece_model_path())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(piece_model_path())


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, piece_model_path())


def all_segmentations(model, vocabulary, text: str, alpha: float) -> dict[tuple, float]:
    def enumerate_segmentations(remaining: str) -> list[tuple]:
        splits = [
            (model.piece_to_id(remaining[:size]), remaining[size:])
            for size in range(1, len(remaining) + 1)
        ]
        return (
            [
                (piece_id, *suffix_ids)
                for piece_id, suffix in splits
                if piece_id != model.unk_id()
                for suffix_ids in enumerate_segmentations(suffix)
            ]
            if remaining
            else [()]
        )

    weights = {
        ids: math.exp(alpha * vocabulary.log_weights[list(ids)].sum())
        for ids in enumerate_segmentations(f" {text}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def run_segmentation_searches(
    vocabulary, text: str, alpha: float, samples: int, runs: int
) -> list[list[tuple]]:
    lattice = Lattice(
        *text_bytes(pa.array([text] * runs), before=" "),
        vocabulary,
        vocabulary.transitions(),
        alpha,
    )
    draws = [
        lattice.draw(arrays.mix64(np.arange(runs) * samples + sample_index + 1))
        for sample_index in range(samples)
    ]
    results = (PerturbedSearch(lattice, draws, run, run).run() for run in range(runs))
    return [
        [(tuple(lattice.piece[edges].tolist()), *scores) for edges, *scores in run]
        for run in results
    ]


def test_requesting_excess_samples_returns_each_segmentation_once(model, vocabulary):
    expected = all_segmentations(model, vocabulary, "then  a", alpha=0.3)
    for run in run_segmentation_searches(
        vocabulary, "then  a", 0.3, len(expected) + 5, runs=20
    ):
        assert_rows(run, [(ids, math.log(prob), 0.0) for ids, prob in expected.items()])


def test_sample_distribution_matches_sampling_without_replacement(model, vocabulary):
    probs = all_segmentations(model, vocabulary, "in a", alpha=0.1)
    runs = 20_000
    results = run_segmentation_searches(vocabulary, "in a", 0.1, 3, runs)
    observed = Counter(tuple(ids for ids, _, _ in run) for run in results)
    expected = {
        (a, b, c): runs
        * probs[a]
        * probs[b]
        / (1 - probs[a])
        * probs[c]
        / (1 - probs[a] - probs[b])
        for a, b, c in permutations(probs, 3)
    }
    assert observed.keys() <= expected.keys()
    chi_square = sum(
        (observed[ordering] - count) ** 2 / count
        for ordering, count in expected.items()
    )
    assert chi_square < len(expected) + 4 * math.sqrt(2 * len(expected))

    # Weighting by inverse inclusion probability gives an unbiased estimate of the mean over all segmentations.
    estimate = (
        sum(
            len(ids) * math.exp(log_prob - log_inclusion)
            for run in results
            for ids, log_prob, log_inclusion in run
        )
        / runs
    )
    assert estimate == pytest.approx(
        sum(len(ids) * prob for ids, prob in probs.items()), rel=0.02
    )


def test_samples_are_distinct_and_decode_to_original_text(spark, codec, model):
    tokenizer_edge_cases = [
        " leading,  double and trailing ",
        "a▁b <s> <0x41>",
        "ﬁ １２ \r\n",
        " ".join(generate_words(random.Random(4), 30_000)),
    ]
    texts = assign_random_ids([*EDGE_CASE_TEXTS, *tokenizer_edge_cases])
    docs_df = create_corpus(spark, texts, False)
    sampled_df = codec.sample(docs_df, samples=3)
    assert sampled_df.columns == [
        *docs_df.drop("text").columns,
        "sample",
        "ids",
        "log_prob",
        "log_inclusion",
        "round_trip",
    ]

    rows = sampled_df.withColumn("decoded", codec.decode("ids")).collect()
    assert all(row.decoded == texts[row.doc_id] and row.round_trip for row in rows)
    assert all(
        model.decode(row.ids) == row.decoded for row in rows if row.ids is not None
    )
    assert all(row.log_prob <= 0 and -math.inf < row.log_inclusion <= 0 for row in rows)
    assert len({(row.doc_id, tuple(row.ids or ())) for row in rows}) == len(rows)
    counts = Counter(texts[row.doc_id] for row in rows)
    assert [counts[text] for text in (None, "", "one", tokenizer_edge_cases[-1])] == [
        1,
        1,
        3,
        3,
    ]


def test_samples_depend_only_on_seed_key_and_text(spark, codec):
    text = " ".join(generate_words(random.Random(5), 200))
    docs_df = table(
        spark,
        "doc_id bigint, text string, ids int",
        [(key, text, 0) for key in (1, 1, 2, None)],
    )

    def collect_samples(df, seed=0) -> set:
        return {
            (row.doc_id, row.sample, tuple(row.ids), row.log_inclusion)
            for row in codec.sample(df, seed=seed).collect()
        }

    single_partition_samples = collect_samples(docs_df.coalesce(1))
    assert (
        len(single_partition_samples)
        == len({ids for _, _, ids, _ in single_partition_samples})
        == 6
    )
    assert single_partition_samples == collect_samples(
        docs_df
    ) and not single_partition_samples & collect_samples(docs_df, seed=1)


def test_decode_skips_control_tokens_and_invalid_ids(spark, codec, model):
    ids = [
        model.bos_id(),
        *model.encode("Hello world"),
        None,
        -1,
        10**6,
        model.piece_to_id("<0xFF>"),
        model.eos_id(),
    ]
    ids_df = table(spark, "ids array<int>", [(ids,), ([],), (None,)])
    assert_rows(ids_df.select(codec.decode("ids")), [("Hello world�",), ("",), (None,)])
