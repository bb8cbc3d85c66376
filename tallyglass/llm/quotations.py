"""Reconstruct conversation threads from quoted text in messages, such as mailing list and forum posts.

A *passage* is a sentence normalised to its lowercase words. Quotes are matched by passage, so they can be
rewrapped, trimmed to a few sentences, nested, or interleaved with the reply. A quote truncated mid-sentence
contains no complete passage, so matching falls back to sliding windows of a few words.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyglass.functions.columns import as_column, evaluate_once
from tallyglass.llm.corpus import broadcast_or_salted_join, deduplicate_documents
from tallyglass.llm.words import ASCII_NON_ALPHANUMERIC, build_translation_table
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.workspace import materialize, scratch, materialize_with_metrics

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION = re.compile(
    r"\b(wrote|writes|said|a écrit|escribió|schrieb\b.{0,80}) ?:\Z", re.IGNORECASE
)
_SENTENCE_END = re.compile(r"[.!?。！？](?:\s|(?<![.!?]))")
_OTHER_SEPARATOR = re.compile(r"[^\x00-\x7F\w]")
# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and CJK ideographs.
_UNSPACED_SCRIPT = re.compile(
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\uFF66-\uFF9F\U00020000-\U0003FFFF]"
)
_WORD_TRANSLATION = build_translation_table(
    ASCII_NON_ALPHANUMERIC.translate(None, b"_\n")
)

# Indexing every third window of a source is enough, since any seven consecutive quoted words contain one.
_WINDOW_WORDS, _WINDOW_STRIDE = 5, 3
# Approximate fraction of a quote's words that must appear in a single source for a window match.
_WINDOW_COVERAGE = 0.5

_PARSED_SCHEMA = (
    "content string, passages array<struct<passage: bigint, level: int, words: int>>"
)


class ParsedMessage(NamedTuple):
    """A message's unquoted text, plus the hash, quote level and word count of each distinct passage in the message."""

    content: str | None
    passages: list[tuple[int, int, int]]


def parse_message(text: str | None) -> ParsedMessage:
    """Parse a message into its unquoted content and its passages.

    A line's quote level is its number of leading ``>`` markers, so level 0 is the author's own text. Attribution
    lines such as "X wrote:" that introduce a deeper level are dropped. The content keeps its line breaks, with one
    blank line in place of each removed quote and no leading or trailing blank lines.
    """
    if text is None:
        return ParsedMessage(None, [])
    unquoted_blocks, passages = [], {}
    for level, lines in _blocks(text):
        if level == 0 and (block := "\n".join(lines).rstrip().lstrip("\n")):
            unquoted_blocks.append(block)
        for words in _split_block_sentences(lines):
            passages[_passage_hash(words), level] = _word_count(words)
    return ParsedMessage(
        "\n\n".join(unquoted_blocks),
        [(*key, word_count) for key, word_count in passages.items()],
    )


def _blocks(text: str) -> Iterator[tuple[int, list[str]]]:
    """Yield each run of lines at the same quote level, with quote prefixes and attribution lines removed."""
    lines, next_level = [], 0
    for line in reversed(text.replace("\r\n", "\n").split("\n")):
        prefix = _QUOTE_PREFIX.match(line)[0]
        level, body = prefix.count(">"), line[len(prefix) :]
        if level >= next_level or not _ATTRIBUTION.search(body.rstrip()):
            lines.append((level, body))
        next_level = level if body.strip() else next_level
    for level, group in groupby(reversed(lines), lambda line: line[0]):
        yield level, [body for _, body in group]


def _split_block_sentences(lines: list[str]) -> Iterator[list[bytes]]:
    for _, paragraph in groupby(lines, lambda line: bool(line.strip())):
        yield from _split_sentences(" ".join(paragraph))


def _passage_hash(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63


def _window_hashes(text: str | None, level: int) -> list[int]:
    """Return the distinct window hashes of the sentences at ``level``: all for quotes, strided for unquoted text."""
    sentences = (
        words
        for block_level, lines in _blocks(text or "")
        if block_level == level
        for words in _split_block_sentences(lines)
    )
    hashes = {
        _passage_hash(words[stop - _WINDOW_WORDS : stop])
        for words in sentences
        for stop in range(_WINDOW_WORDS, len(words) + 1)
        if level or stop == len(words) or (stop - _WINDOW_WORDS) % _WINDOW_STRIDE == 0
    }
    return sorted(hashes)


def _split_sentences(paragraph: str) -> Iterator[list[bytes]]:
    """Tokenise each sentence of a single-line paragraph, skipping sentences with no tokens.

    Tokens are case-folded runs of letters, digits and underscores.
    """
    lines = _SENTENCE_END.sub("\n", paragraph.casefold())
    if not lines.isascii():
        lines = _OTHER_SEPARATOR.sub(" ", lines)
    return filter(
        None, map(bytes.split, lines.encode().translate(_WORD_TRANSLATION).split(b"\n"))
    )


def _word_count(words: list[bytes]) -> int:
    """Count words, treating each character of an unspaced script as one word."""
    passage = b" ".join(words)
    return (
        len(words)
        if passage.isascii()
        else len(_UNSPACED_SCRIPT.sub(" _ ", passage.decode()).split())
    )


def link_replies(
    messages: DataFrame, scope: str | None = None, min_words: int = 3
) -> DataFrame:
    """Link each message (``message_id``, ``sent``, ``role``, ``text``) to its parent and order each thread.

    A quoted passage is matched to its source: the latest earlier message that contains it as unquoted text. If
    ``scope`` names a column, only messages with the same value in it are considered. The parent is the source
    quoted at the shallowest level, with ties broken by most quoted words and then by recency. If the directly quoted
    message is missing, the reply is therefore linked to the source of a nested quote.

    A quote shorter than ``min_words`` words only counts if one of its passages has exactly one earlier source,
    since a "Thanks" written by several people is ambiguous. Unspaced scripts are counted by character. If the
    shallowest quote matches no complete passage, it is matched to a source containing most of its five-word windows.

    Returns ``message_id``, ``sent``, ``role``, ``content`` (quotes removed), ``parent_id``, the parent's
    ``quote_level``, ``conversation_id`` (the thread's root message), ``depth`` and ``turn``. Turns are numbered from
    0 by depth and then time, so every reply follows its parent.

    Ties in ``sent`` are broken by ID, and nulls sort last. A message with null text or no matched quote starts a
    new thread. IDs are deduplicated by ``deduplicate_documents``, other columns are ignored, and empty input returns
    no rows. There is no size limit on a passage, a message's replies or a thread.
    """
    messages = deduplicate_documents(messages, "message_id")
    passage_type = pa.struct(
        {"passage": pa.int64(), "level": pa.int32(), "words": pa.int32()}
    )

    @arrow_udf(_PARSED_SCHEMA)
    def parse(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"content": pa.string(), "passages": pa.list_(passage_type)}
        )
        return pa.array(
            [tuple(parse_message(text.as_py())) for text in texts], result_type
        )

    with scratch(messages.sparkSession) as persist_result:
        scope_key = xxhash64(as_column(scope) if scope else lit(0)).alias("scope")
        texts = messages.select("message_id", "sent", "role", scope_key, "text")
        parsed = materialize(
            texts.withColumn("parsed", parse("text"))
            .select("*", "parsed.*")
            .drop("parsed", "text")
        )
        ids = parsed.select("message_id", "sent")
        threads = _resolve_threads(
            _join_messages(ids, _find_parents(parsed, texts, min_words), "left")
        )
        turns = OrderedGroups(
            threads, ["depth", "sent", "message_id"], by=["conversation_id"]
        ).with_position("turn")
        linked = _join_messages(
            turns, parsed.select("message_id", "role", "content"), "inner"
        )
        return persist_result(
            linked.select(
                "message_id",
                "sent",
                "role",
                "content",
                "parent_id",
                "quote_level",
                "conversation_id",
                "depth",
                "turn",
            )
        )


def to_conversations(linked: DataFrame, turns_per_row: int = 256) -> DataFrame:
    """Convert ``link_replies`` output to chat format: ``conversation_id``, ``part`` and a ``messages`` array.

    Each message has ``role``, ``content``, ``message_id`` and ``parent_id``. Threads longer than ``turns_per_row``
    are split into multiple parts.
    """
    turns = sort_array(
        collect_list(struct("turn", "role", "content", "message_id", "parent_id"))
    )
    parts = linked.groupBy("conversation_id", expr(f"turn div {turns_per_row} AS part"))
    return parts.agg(
        transform(turns, lambda message: message.dropFields("turn")).alias("messages")
    )


def _join_messages(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two DataFrames that each have one row per message.

    Spark estimates their size from compressed files, so without the hint it could broadcast a table that takes many
    times as much memory on the driver.
    """
    return left.join(right.hint("merge"), "message_id", how)


def _find_parents(parsed: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """Find each message's parent from its shallowest quotes, falling back to their windows and then to deeper quotes.

    This way, emails that quote their entire thread shuffle no more data than those that quote a single message.
    """
    levels = parsed.selectExpr(
        "*", "array_min(array_remove(passages.level, 0)) AS shallowest"
    )
    passages = levels.select(
        "message_id", "sent", "scope", "shallowest", inline("passages")
    )
    passages = passages.withColumn("passage", xxhash64("scope", "passage")).drop(
        "scope"
    )
    parents = materialize(
        _select_best_sources(passages.filter("level IN (0, shallowest)"), min_words)
    )

    quote_levels = levels.selectExpr(
        "message_id",
        "shallowest AS level",
        "array_max(passages.level) > shallowest AS nested",
    )
    unmatched = materialize(_join_messages(quote_levels.dropna(), parents, "left_anti"))
    if unmatched.isEmpty():
        return parents
    parents = parents.union(materialize(_match_partial_quotes(texts, unmatched)))
    unmatched_nested = materialize(
        _join_messages(
            unmatched.filter("nested").select("message_id"), parents, "left_anti"
        )
    )
    if unmatched_nested.isEmpty():
        return parents
    nested_quotes = materialize(
        broadcast_or_salted_join(
            passages.filter("level > shallowest"),
            unmatched_nested,
            ["message_id"],
            "left_semi",
        )
    )
    sources = broadcast_or_salted_join(
        passages.filter("level = 0"),
        materialize(nested_quotes.select("passage").distinct()),
        ["passage"],
        "inner",
    )
    return parents.union(
        _select_best_sources(materialize(nested_quotes.unionByName(sources)), min_words)
    )


def _match_partial_quotes(texts: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Match the quotes at each unmatched message's ``level`` by their word windows.

    Windows are weighted so that their sum reaches 1 at the required coverage.
    """

    @arrow_udf("array<bigint>")
    def hash_windows(bodies: pa.Array, levels: pa.Array) -> pa.Array:
        return pa.array(
            map(_window_hashes, bodies.to_pylist(), levels.to_pylist()),
            pa.list_(pa.int64()),
        )

    def explode_windows(df: DataFrame, weight_expr: str) -> DataFrame:
        hashed = df.select(
            "message_id",
            "sent",
            "scope",
            "level",
            evaluate_once(hash_windows("text", "level")).alias("windows"),
        )
        exploded = hashed.selectExpr("*", f"{weight_expr} AS words").withColumn(
            "window", explode("windows")
        )
        return exploded.selectExpr(
            "message_id", "sent", "level", "words", "xxhash64(scope, window) AS passage"
        )

    unmatched_texts = broadcast_or_salted_join(
        texts, unmatched, ["message_id"], "inner"
    )
    quote_windows = materialize(
        explode_windows(
            unmatched_texts,
            f"{_WINDOW_STRIDE / _WINDOW_COVERAGE}D / greatest(size(windows), 1)",
        )
    )
    quote_keys = materialize(quote_windows.select("passage").distinct())
    source_windows = broadcast_or_salted_join(
        explode_windows(texts.withColumn("level", lit(0)), "1D"),
        quote_keys,
        ["passage"],
        "inner",
    )
    return _select_best_sources(
        materialize(quote_windows.unionByName(source_windows)), min_words=1
    )


def _select_best_sources(passages: DataFrame, min_words: int) -> DataFrame:
    """Match each quoted passage to its latest earlier source, then pick parents by level, quoted words and recency."""
    by_passage = OrderedGroups(
        passages, ["sent", "message_id", -col("level")], by=["passage"]
    )
    source = expr(
        "if(level = 0, struct(message_id AS parent_id, sent AS parent_sent), NULL)"
    )
    matched = (
        by_passage.with_latest("original", source)
        .filter("level > 0 AND original IS NOT NULL")
        .select("*", "original.*")
    )
    # A passage has exactly one earlier source if its latest earlier source is also its first.
    first_id = min_by("message_id", struct(isnull("sent"), "sent", "message_id")).alias(
        "first_id"
    )
    short_passages = passages.filter((col("level") == 0) & (col("words") < min_words))
    matched = broadcast_or_salted_join(
        matched,
        materialize(short_passages.groupBy("passage").agg(first_id)),
        ["passage"],
    )
    candidates = matched.groupBy("message_id", "parent_id", "parent_sent", "level").agg(
        F.sum("words").alias("words"),
        expr("bool_or(parent_id <=> first_id) AS is_sole_original"),
    )
    rank_key = struct(
        -col("level"),
        "words",
        isnull("parent_sent"),
        "parent_sent",
        "parent_id",
        "level",
    )
    eligible = candidates.filter((col("words") >= min_words) | col("is_sole_original"))
    best = eligible.groupBy("message_id").agg(F.max(rank_key).alias("best"))
    return best.selectExpr("message_id", "best.parent_id", "best.level AS quote_level")


def _resolve_threads(replies: DataFrame) -> DataFrame:
    """Add each message's root and depth using pointer jumping, which doubles the distance covered per iteration."""
    nodes = replies.selectExpr(
        "*",
        "ifnull(parent_id, message_id) AS ancestor",
        "bigint(parent_id IS NOT NULL) AS depth",
        "parent_id IS NULL AS is_done",
    )
    while True:
        nodes, metrics = materialize_with_metrics(
            nodes, materialize, open=expr("count_if(NOT is_done)")
        )
        if not metrics["open"]:
            return nodes.drop("is_done").withColumnRenamed(
                "ancestor", "conversation_id"
            )
        ancestors = nodes.selectExpr(
            "message_id AS ancestor",
            "ancestor AS higher",
            "depth AS rise",
            "is_done AS has_arrived",
        )
        updated = broadcast_or_salted_join(
            nodes.filter("NOT is_done"), ancestors, ["ancestor"], "inner"
        ).withColumns(
            {
                "ancestor": col("higher"),
                "depth": expr("depth + rise"),
                "is_done": col("has_arrived"),
            }
        )
        nodes = nodes.filter("is_done").unionByName(updated.select(nodes.columns))
