"""Tests for the edit similarity join against an all-pairs reference. Texts and typos are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyglass.llm.edit_join import EditSimilarityJoin
from tests.llm.corpora import (
    are_similar,
    apply_character_edits,
    generate_words,
    reference_connected_components,
)
from tests.support import table


@pytest.mark.parametrize("similarity", [0.3, 0.7, 0.85, 0.95, 1])
def test_finds_candidate_pair_regardless_of_edit_positions(similarity):
    rng = random.Random(1)
    join = EditSimilarityJoin(similarity)
    for length in [*range(1, 110), 400, 1199, 1500]:
        text, max_edits = "".join(rng.choices("abcdefghij 語🙂", k=length)), int(
            join.edit_limit(length)
        )
        shift, edit_positions = max_edits // 2, {
            edit * length // max_edits for edit in range(max_edits)
        }
        for variant in (
            text[max_edits:],
            text[: length - max_edits],
            text[shift:] + "x" * shift,
            "x" * shift + text[: length - shift],
            "".join(
                "x" if pos in edit_positions else char for pos, char in enumerate(text)
            ),
            "".join(char for pos, char in enumerate(text) if pos not in edit_positions),
            apply_character_edits(rng, text, max_edits),
        ):
            pair = sorted([variant, text], key=len)
            candidates = join._candidates(
                pa.array(pair), np.array(list(map(len, pair))), 2, 0
            )
            assert [(*left, *right) for left, right in candidates if len(left)] == [
                (1, 0)
            ]


def test_small_tiles_preserve_connected_components(spark):
    rng = random.Random(2)
    originals = [
        " ".join(generate_words(rng, 30))[:length]
        for length in [*[40] * 12, *range(7, 100, 5)]
    ]
    texts = [
        apply_character_edits(rng, text, edit_percent * len(text) // 100)
        for text in originals
        for edit_percent in (0, 15, 20)
    ]
    rows = [(index, len(text), text) for index, text in enumerate(texts)]
    edges_df = EditSimilarityJoin(0.85, tile_chars=600).links(
        table(spark, "component bigint, length int, text string", rows)
    )
    nodes = range(len(texts))
    expected = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if are_similar(texts[a], texts[b], 0.85)
    ]
    assert reference_connected_components(
        nodes, edges_df.collect()
    ) == reference_connected_components(nodes, expected)
