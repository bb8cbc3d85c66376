"""Tokenization and sentence splitting into array columns. All functions are linear in the text length."""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    array_union,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
)

from tallyglass.functions.arrays import indices_where
from tallyglass.functions.columns import ColumnLike, as_column, let

_WORD = r"[\p{L}\p{N}_]"
_PUNCTUATION = r"[^\p{L}\p{N}_\p{IsWhite_Space}]"
_NON_TERMINAL_PUNCTUATION = r"[^.!?\p{L}\p{N}_\p{IsWhite_Space}]"
_TOKEN = f"{_WORD}+|{_PUNCTUATION}+"
# Matches the same tokens as _TOKEN, and captures those that end a sentence.
_SENTENCE_END_TOKEN = rf"{_WORD}+|({_NON_TERMINAL_PUNCTUATION}*+[.!?]{_PUNCTUATION}*+(?=\p{{IsWhite_Space}}))|{_PUNCTUATION}+"


def _extract_matches(text: ColumnLike, pattern: str, group: int) -> Column:
    return regexp_extract_all(coalesce(as_column(text), lit("")), lit(pattern), group)


def tokenize(text: ColumnLike) -> Column:
    """Split text into runs of Unicode letters, digits and underscores, and runs of other non-whitespace characters.

    ``don't--stop`` yields ``don``, ``'``, ``t``, ``--`` and ``stop``. Null text returns an empty array.
    """
    return _extract_matches(text, _TOKEN, 0)


def letter_tokens(text: ColumnLike) -> Column:
    """Extract the tokens that consist only of letters."""
    return array_remove(
        _extract_matches(text, rf"(\p{{L}}++)(?!{_WORD})|{_WORD}+", 1), ""
    )


def lower_case(tokens: ColumnLike) -> Column:
    """Lowercase each token. Lowercasing before tokenization could change token boundaries."""
    return transform(as_column(tokens), lambda token: lower(token))


def distinct_terms(text: ColumnLike) -> Column:
    """Return the distinct lowercased tokens in ``text``."""
    return array_distinct(lower_case(tokenize(text)))


def is_stop_word(token: ColumnLike, stop_words: Collection[str]) -> Column:
    """Check whether the lowercased token is a stop word."""
    return lower(as_column(token)).isin(sorted(stop_words))


def is_punctuation_mark(token: ColumnLike) -> Column:
    """Check whether the token is a single ASCII punctuation character. Runs such as ``--`` don't match."""
    token = as_column(token)
    return (octet_length(token) == 1) & lit(string.punctuation).contains(token)


def remove_stop_words(tokens: ColumnLike, stop_words: Collection[str]) -> Column:
    """Remove stop words regardless of token case, preserving the case of the remaining tokens."""
    return F.filter(as_column(tokens), lambda token: ~is_stop_word(token, stop_words))


def clean_tokens(tokens: ColumnLike, stop_words: Collection[str] = ()) -> Column:
    """Lowercase the tokens, and remove stop words and single punctuation marks."""
    return F.filter(
        lower_case(tokens),
        lambda term: ~is_punctuation_mark(term) & ~term.isin(sorted(stop_words)),
    )


def ngrams(tokens: ColumnLike, n: int) -> Column:
    """Return all n-grams of ``n`` consecutive tokens as space-separated strings."""

    def build_ngrams(token_array: Column) -> Column:
        start_tokens = F.slice(
            token_array, 1, greatest(array_size(token_array) - (n - 1), lit(0))
        )
        return transform(
            start_tokens,
            lambda _, i: concat_ws(" ", *[get(token_array, i + j) for j in range(n)]),
        )

    return let(tokens, build_ngrams)


def sentences(text: ColumnLike) -> Column:
    """Split text into sentences, each a struct of ``first_token_no`` and ``tokens``.

    A sentence ends at a token that contains ``.``, ``!`` or ``?`` and is followed by whitespace, or at the
    end of the text. So ``3.5`` is not a sentence boundary, and abbreviations get no special handling.
    """

    def slice_sentences(tokens: Column, end_indices: Column) -> Column:
        def build_sentence(end: Column, index: Column) -> Column:
            start = coalesce(get(end_indices, index - 1) + 1, lit(0))
            return struct(
                start.alias("first_token_no"),
                F.slice(tokens, start + 1, end - start + 1).alias("tokens"),
            )

        return transform(end_indices, build_sentence)

    def split_sentences(tokens: Column) -> Column:
        terminator_indices = indices_where(
            _extract_matches(text, _SENTENCE_END_TOKEN, 1), lambda token: token != ""
        )
        end_indices = array_remove(
            array_union(terminator_indices, array(array_size(tokens) - 1)), -1
        )
        return let(end_indices, lambda indices: slice_sentences(tokens, indices))

    return let(tokenize(text), split_sentences)
