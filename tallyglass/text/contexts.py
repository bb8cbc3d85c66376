"""Word context analysis: concordances, common contexts and distributional similarity.

Adjacent tokens are read from each document's token array, so finding them requires no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    lower,
    right,
    struct,
    transform,
    when,
)

from tallyglass.functions import tokens
from tallyglass.functions.arrays import indices_where
from tallyglass.functions.columns import all_of, any_of
from tallyglass.functions.strings import map_values
from tallyglass.operators.joins import join_lookup
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.operators.positions import top_rows
from tallyglass.operators.selection import explode_by_conditions
from tallyglass.workspace import materialize

# Padding tokens for contexts at document boundaries.
START_MARK, END_MARK = "*START*", "*END*"
CONTEXT_COLUMNS = ["left_token", "right_token"]


def _prefilter_documents(documents: DataFrame, words: Sequence[str]) -> DataFrame:
    """Filter out documents that contain none of the lowercase ``words``, without tokenizing.

    The filter is skipped if any word is non-ASCII, because lowercasing some letters is context-sensitive.
    """
    if not all(word.isascii() for word in words):
        return documents
    return documents.filter(
        any_of(lower("body").contains(word) for word in sorted(set(words)))
    )


def _find_phrase_matches(phrase: str, line_width: int) -> Column:
    """Return the matches of ``phrase`` in a document's ``tokens`` array, with surrounding context."""
    words = phrase.lower().split()
    token_array = col("tokens")
    context_width = max((line_width - len(phrase) - 2) // 2, 0)
    max_context_tokens = context_width // 2 + 1

    def get_index_if_match(_: Column, index: Column) -> Column:
        return when(
            all_of(
                lower(get(token_array, index + offset)) == word
                for offset, word in enumerate(words)
            ),
            index,
        )

    def join_tokens(start: Column, count: Column | int) -> Column:
        return array_join(F.slice(token_array, start + 1, count), " ")

    def build_concordance_line(index: Column) -> Column:
        context_start = greatest(index - max_context_tokens, lit(0))
        return struct(
            lit(phrase).alias("phrase"),
            index.alias("token_no"),
            right(
                join_tokens(context_start, index - context_start), lit(context_width)
            ).alias("left_text"),
            join_tokens(index, len(words)).alias("hit_text"),
            left(
                join_tokens(index + len(words), max_context_tokens), lit(context_width)
            ).alias("right_text"),
        )

    return transform(
        array_compact(transform(token_array, get_index_if_match)),
        build_concordance_line,
    )


def concordance(
    documents: DataFrame, phrases: Sequence[str], line_width: int = 79, shown: int = 25
) -> DataFrame:
    """Return all case-insensitive matches of each phrase, with context truncated to fit ``line_width``.

    ``hit_no`` numbers each phrase's matches across the corpus from 1. ``is_shown`` flags the first ``shown``.
    """
    longest_words = [max(phrase.lower().split(), key=len) for phrase in phrases]
    tokenized_df = _prefilter_documents(documents, longest_words).select(
        "doc_id", tokens.tokenize("body").alias("tokens")
    )
    matches = tokenized_df.select(
        "doc_id",
        inline(
            concat(*[_find_phrase_matches(phrase, line_width) for phrase in phrases])
        ),
    )
    return (
        OrderedGroups(matches, ["doc_id", "token_no"], by=["phrase"], store=materialize)
        .with_position("hit_no", start=1)
        .select(
            "phrase",
            "doc_id",
            "token_no",
            "hit_no",
            "left_text",
            "hit_text",
            "right_text",
        )
        .withColumn("is_shown", col("hit_no") <= shown)
    )


def _occurrences(
    documents: DataFrame, terms: Column, target_words: Sequence[str] | None = None
) -> DataFrame:
    """Return each ``word`` occurrence with its left and right tokens, optionally limited to ``target_words``."""
    term_array = col("terms")

    def build_context(index: Column) -> Column:
        return struct(
            term_array[index].alias("word"),
            coalesce(get(term_array, index - 1), lit(START_MARK)).alias("left_token"),
            coalesce(get(term_array, index + 1), lit(END_MARK)).alias("right_token"),
        )

    if target_words is None:
        occurrences = transform(term_array, lambda _, index: build_context(index))
    else:
        documents = _prefilter_documents(documents, target_words)
        occurrences = transform(
            indices_where(term_array, lambda term: term.isin(list(target_words))),
            build_context,
        )
    return documents.select(terms.alias("terms")).select(inline(occurrences))


def common_contexts(documents: DataFrame, query_limits: Mapping[str, int]) -> DataFrame:
    """Return the most frequent (left, right) contexts shared by all words in each query, ignoring case.

    ``query_limits`` maps each query, a string of space-separated words, to the number of contexts to return.
    """
    query_words = {query: sorted(set(query.lower().split())) for query in query_limits}
    all_words = sorted({word for words in query_words.values() for word in words})
    terms = tokens.lower_case(tokens.tokenize("body"))
    context_counts = (
        _occurrences(documents, terms, all_words)
        .groupBy("word", *CONTEXT_COLUMNS)
        .count()
    )
    shared_contexts = (
        explode_by_conditions(
            context_counts,
            {query: col("word").isin(words) for query, words in query_words.items()},
            "words",
        )
        .groupBy("words", *CONTEXT_COLUMNS)
        .agg(F.sum("count").alias("n"), expr("count(*) AS words_seen"))
        .filter(
            col("words_seen")
            == map_values(
                "words", {query: len(words) for query, words in query_words.items()}
            )
        )
    )
    top_contexts = top_rows(
        shared_contexts,
        [-col("n"), *CONTEXT_COLUMNS],
        max(query_limits.values()),
        by=["words"],
    )
    return top_contexts.filter(
        col("place") <= map_values("words", query_limits)
    ).select("words", "place", *CONTEXT_COLUMNS, "n")


def similar_words(documents: DataFrame, word: str, top: int = 20) -> DataFrame:
    """Return the words that share the most distinct contexts with ``word``, using only alphabetic tokens.

    The target word's contexts are computed first, so unrelated occurrences are dropped before any shuffle.
    """
    word = word.lower()
    terms = tokens.lower_case(tokens.letter_tokens("body"))
    target_contexts = (
        _occurrences(documents, terms, [word]).select(*CONTEXT_COLUMNS).distinct()
    )
    candidates = _occurrences(documents, terms).filter(col("word") != word)
    shared_contexts = join_lookup(
        candidates, target_contexts, CONTEXT_COLUMNS, "left_semi"
    ).distinct()
    counts = shared_contexts.groupBy("word").agg(expr("count(*) AS shared_contexts"))
    return top_rows(counts, [-col("shared_contexts"), "word"], top).select(
        "place", "word", "shared_contexts"
    )
