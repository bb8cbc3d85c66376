"""Corpus vocabulary statistics: term, n-gram and collocation counts."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    sort_array,
    struct,
    transform,
    when,
)

from tallyglass.functions import tokens
from tallyglass.functions.columns import ColumnLike, any_of, as_column, let
from tallyglass.functions.strings import map_values
from tallyglass.operators.joins import LookupTable, collect_levels
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.operators.positions import top_rows
from tallyglass.operators.selection import explode_by_conditions
from tallyglass.workspace import checkpoint

TokenPredicate = Callable[[Column], Column]


def collect_word_set(words: DataFrame) -> frozenset[str]:
    """Collect a small single-column DataFrame, such as stop words, into a set for use in expressions."""
    return frozenset(
        word
        for (word,) in collect_levels(words, "words in the list")
        if word is not None
    )


def term_frequency(documents: DataFrame, terms: ColumnLike) -> DataFrame:
    """Return each distinct ``term`` in the documents' term arrays with its occurrence count ``n``."""
    return (
        documents.select(explode(as_column(terms)).alias("term"))
        .groupBy("term")
        .agg(expr("count(*) AS n"))
    )


def word_report(
    documents: DataFrame, stop_words: Collection[str], top: int = 10
) -> DataFrame:
    """Return the most frequent terms and the corpus size at three stages: ``raw``, ``no_stop`` and ``clean``.

    The text is tokenized and counted once. Cleaning is then applied to the distinct tokens only.
    """
    term = col("term")
    is_content = ~tokens.is_stop_word(term, stop_words)
    stage_filters = {
        "raw": lit(True),
        "no_stop": is_content,
        "clean": is_content & ~tokens.is_punctuation_mark(term),
    }
    counts = checkpoint(
        explode_by_conditions(
            term_frequency(documents, tokens.tokenize("body")), stage_filters, "stage"
        )
        .groupBy("stage", expr("if(stage = 'clean', lower(term), term) AS term"))
        .agg(F.sum("n").alias("n"))
    )
    stage_sizes = counts.groupBy("stage").agg(
        F.sum("n").alias("stage_tokens"), expr("count(*) AS stage_terms")
    )
    top_terms = top_rows(counts, [-col("n"), "term"], top, by=["stage"])
    return top_terms.join(stage_sizes, "stage").select(
        "stage", "place", "term", "n", "stage_tokens", "stage_terms"
    )


def search_vocabulary(
    documents: DataFrame, predicates: Mapping[str, TokenPredicate]
) -> DataFrame:
    """Return the distinct tokens matching each named predicate, ranked in sort order, with ``n`` and ``n_docs``."""

    def matches_any_predicate(token: Column) -> Column:
        return any_of(predicate(token) for predicate in predicates.values())

    def flag_first_occurrences(sorted_tokens: Column) -> Column:
        # Flag each token's first occurrence in a document to avoid a distinct count and its shuffle.
        def flag_token(token: Column, index: Column) -> Column:
            return struct(
                token.alias("token"),
                (~token.eqNullSafe(get(sorted_tokens, index - 1))).alias("is_first"),
            )

        return transform(sorted_tokens, flag_token)

    matching_tokens = sort_array(
        F.filter(tokens.tokenize("body"), matches_any_predicate)
    )
    counts = (
        documents.select(inline(let(matching_tokens, flag_first_occurrences)))
        .groupBy("token")
        .agg(expr("count(*) AS n"), expr("count_if(is_first) AS n_docs"))
    )
    matches = explode_by_conditions(
        counts,
        {name: predicate(col("token")) for name, predicate in predicates.items()},
        "search_name",
    )
    return OrderedGroups(
        matches, ["token"], by=["search_name"], store=checkpoint
    ).with_position("place", start=1)


def ngram_frequency(
    documents: DataFrame, terms: ColumnLike, top: Mapping[int, int]
) -> DataFrame:
    """Return the most frequent n-grams. ``top`` maps each ``gram_size`` to the number of results."""
    ngram_structs = [
        struct(
            lit(size).alias("gram_size"), tokens.ngrams("terms", size).alias("grams")
        )
        for size in top
    ]
    counts = (
        documents.select(as_column(terms).alias("terms"))
        .select(inline(array(*ngram_structs)))
        .select("gram_size", explode("grams").alias("gram"))
        .groupBy("gram_size", "gram")
        .agg(expr("count(*) AS n"))
    )
    top_ngrams = top_rows(
        counts, [-col("n"), "gram"], max(top.values()), by=["gram_size"]
    )
    return top_ngrams.filter(col("place") <= map_values("gram_size", top)).select(
        "gram_size", "place", "gram", "n"
    )


def _log_likelihood_ratio(
    bigram_count: Column, first_count: Column, second_count: Column, total: Column
) -> Column:
    """Compute Dunning's (1993) G-squared statistic from a bigram's 2x2 contingency table."""
    cells = [
        (bigram_count, first_count * second_count),
        (first_count - bigram_count, first_count * (total - second_count)),
        (second_count - bigram_count, (total - first_count) * second_count),
        (
            total - first_count - second_count + bigram_count,
            (total - first_count) * (total - second_count),
        ),
    ]
    terms = [
        when(
            (observed > 0) & (marginal_product > 0),
            observed * log(observed / (marginal_product / total)),
        ).otherwise(0.0)
        for observed, marginal_product in cells
    ]
    return 2 * sum(terms[1:], terms[0])


def collocations(
    documents: DataFrame,
    stop_words: Collection[str],
    top: int = 10,
    min_count: int = 2,
    min_length: int = 3,
) -> DataFrame:
    """Return the top bigram collocations by log-likelihood ratio. Matching is case-sensitive.

    Stop words and short words are excluded from collocations but count toward the corpus size. Bigrams
    are counted in a single pass, and unigram counts are derived by summing them.
    """

    def mask_excluded_token(token: Column) -> Column:
        return when(
            (length(token) >= min_length) & ~tokens.is_stop_word(token, stop_words),
            token,
        )

    words = documents.select(
        transform(tokens.tokenize("body"), mask_excluded_token).alias("first_word")
    )
    next_words = F.slice("first_word", 2, array_size("first_word")).alias("second_word")
    bigram_counts = checkpoint(
        words.select(inline(arrays_zip("first_word", next_words)))
        .groupBy("first_word", "second_word")
        .agg(expr("count(*) AS n"))
    )
    unigram_counts = bigram_counts.groupBy(col("first_word").alias("word")).agg(
        expr("double(sum(n)) AS uses")
    )
    unigram_lookup = LookupTable(unigram_counts, size=expr("ifnull(sum(uses), 0)"))
    candidates = bigram_counts.dropna().filter(col("n") >= min_count)
    for side in ("first", "second"):
        joined_df = unigram_lookup.attach_to(
            candidates.withColumn("word", col(f"{side}_word")), ["word"], "inner"
        )
        candidates = joined_df.drop("word").withColumnRenamed("uses", f"{side}_uses")
    corpus_size = lit(unigram_lookup.figures["size"])
    score = _log_likelihood_ratio(
        col("n"), col("first_uses"), col("second_uses"), corpus_size
    )
    scored_df = candidates.select(
        "first_word", "second_word", "n", score.alias("score")
    )
    top_bigrams = top_rows(
        scored_df, [-F.round("score", 6), "first_word", "second_word"], top
    )
    return top_bigrams.select("place", *scored_df.columns)


def build_vocabulary_index(documents: DataFrame) -> DataFrame:
    """Return each lowercased ``term`` with its count ``n`` and zero-based ``term_no``, by descending frequency."""
    token_counts = term_frequency(documents, tokens.tokenize("body"))
    term_counts = token_counts.groupBy(lower("term").alias("term")).agg(
        F.sum("n").alias("n")
    )
    ordered_terms = OrderedGroups(term_counts, [-col("n"), "term"], store=checkpoint)
    return ordered_terms.with_position("term_no").select("term", "term_no", "n")


def presence_features(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode each document as a sparse binary vector, with ascending term indices in ``term_numbers``.

    ``vocabulary`` is a stored result of ``build_vocabulary_index``. All columns except ``body`` are preserved.
    """
    passthrough_cols = [name for name in documents.columns if name != "body"]
    terms = documents.select(
        *passthrough_cols, explode_outer(tokens.distinct_terms("body")).alias("term")
    )
    term_lookup = LookupTable(
        vocabulary, is_stored=True, frequency=col("n"), size=expr("count(*)")
    )
    return (
        term_lookup.attach_to(terms, ["term"])
        .groupBy(*passthrough_cols)
        .agg(sort_array(collect_list("term_no")).alias("term_numbers"))
        .selectExpr(
            "*",
            "array_size(term_numbers) AS n_terms",
            f"{term_lookup.figures['size']}L AS vocabulary_size",
        )
    )
