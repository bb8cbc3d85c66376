"""Helpers for building small synthetic corpora with edge-case rows."""

import random
import re
from collections.abc import Iterable, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallyglass.llm.edit_distance import levenshtein
from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size set_id line cuts dropped outcome counts step stratum row_seed digest is_unwanted words id row".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "...",
    "Ünï cödé 語 🙂 \x00 İ",
    "w" * 70_000,
]


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random alphabetic words."""
    return [
        "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocabulary))) + "o"
        for _ in range(num_words)
    ]


def apply_word_edits(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return words


def apply_character_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random character substitutions, deletions or insertions to ``text``."""
    for _ in range(num_edits):
        position, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(1, "é"), (1, ""), (0, "q")]
        )
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def are_similar(left: str, right: str, threshold: float) -> bool:
    """Check whether two texts meet an edit similarity threshold, using exact arithmetic."""
    max_distance = (1 - Fraction(str(threshold))) * max(len(left), len(right))
    return (
        abs(len(left) - len(right)) <= max_distance
        and levenshtein(left, right) <= max_distance
    )


def create_corpus(
    spark: SparkSession,
    texts: Mapping[int, str | None],
    include_edge_cases: bool = True,
) -> DataFrame:
    """Create a corpus DataFrame from texts keyed by ID, with extra columns to test for name collisions.

    ``include_edge_cases`` adds rows with duplicate and null IDs, which should not affect any result.
    """
    rows = list(texts.items())
    if include_edge_cases and rows:
        rows += [
            rows[0],
            rows[-1],
            (rows[len(rows) // 2][0], None),
            (None, "a row without an id"),
        ]
    docs = table(spark, "doc_id bigint, text string", rows)
    return docs.selectExpr(
        "*",
        *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS],
        "map(1, 2) AS `a.b`",
    )


def assign_random_ids(
    texts: Iterable[str | None], seed: int = 0
) -> dict[int, str | None]:
    """Assign each text a unique random ID, from a range that includes negative and 64-bit values."""
    texts = list(texts)
    return dict(
        zip(
            (
                number * 2**31 + 7
                for number in random.Random(seed).sample(range(-9, 9999), len(texts))
            ),
            texts,
        )
    )


def spaced_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
