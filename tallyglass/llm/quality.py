"""Quality rules with cutoffs calibrated to bound the false rejection rate, using only DataFrame operations.

Each rule has a nominal limit, and one *leniency* factor per stratum scales the deviation allowed by all rules.
Every leniency in a fixed grid is tested on a labelled holdout with an exact binomial test, under the null hypothesis
that it rejects too many good documents. Tests within a stratum are nested and so form a fixed sequence, and a
Bonferroni correction is applied across strata ("Learn then Test", Angelopoulos et al., 2021). The guarantee holds
simultaneously for all passing leniencies, so selecting the one with the fewest errors needs no further correction.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyglass.functions.columns import as_column, let, names_where, evaluate_once
from tallyglass.llm.corpus import broadcast_or_salted_join, temp_column_name
from tallyglass.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"
# The leniency grid is 2 ** (step / 8), from 0.25 to 64 times the nominal limits.
_STEPS_PER_DOUBLING = 8
_FIRST_STEP = -16
_LAST_STEP = 48


@dataclass(frozen=True)
class Rule:
    """A quality signal (SQL over the ``with_counts`` columns), its typical value in prose, and its nominal limit."""

    name: str
    signal: str
    usual: float
    limit: float

    def excess(self) -> Column:
        """Return the signal's normalized deviation: 0 at ``usual`` and 1 at ``limit``."""
        return (expr(self.signal) - self.usual) / (self.limit - self.usual)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", usual=0.0, limit=0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", usual=0.03, limit=0.3),
    Rule("non_letters", "try_divide(n_non_letters, word_chars)", usual=0.05, limit=0.3),
    Rule("long_words", "try_divide(word_chars, n_words)", usual=5.0, limit=10.0),
    Rule("short_words", "try_divide(word_chars, n_words)", usual=5.0, limit=3.0),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", usual=0.0, limit=0.5),
    Rule(
        "small_vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        usual=0.95,
        limit=0.75,
    ),
)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add counts computed over the full ``text``, and a ``base_failed`` flag if it is too short or too repetitive.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``n_distinct_words``, ``word_chars``,
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, ``n_non_letters``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in 8-grams that occur more than
    once). Null text is treated as empty. Rows are processed independently, so ids may be null or duplicated.
    """
    text = coalesce(col("text"), lit(""))
    counts_col = temp_column_name(docs, "counts")

    def compute_counts(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[metric.cast("long").alias(name) for name, metric in metrics.items()]
        )

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    nested = docs.withColumn(
        counts_col,
        evaluate_once(
            let(
                all_words,
                lambda words: let(
                    all_lines, lambda lines: compute_counts(words, lines)
                ),
            )
        ),
    )
    flattened = nested.withColumns(
        {
            name: col(counts_col)[name]
            for name in nested.schema[counts_col].dataType.names
        }
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return flattened.drop(counts_col).withColumn("base_failed", expr(base_failed_sql))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Most texts have no duplicate hashes and skip the exact sort and comparison."""
    n_ngrams = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_ngrams)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        lengths = transform(
            dup_starts,
            lambda start, i: least(get(dup_starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    exact_count = let(
        let(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(exact_count)
    )


@dataclass(frozen=True)
class RiskControlledRules:
    """Rules rejecting at most ``max_false_rejection`` of good documents in all strata, with probability ``confidence``.

    The guarantee applies to documents that pass the base rule, and assumes the labelled documents are a random
    sample of their stratum. Null is a separate stratum. If a stratum has too few labels for a guarantee, only the
    base rule applies. Both methods take the output of ``with_counts``; the ``text`` column is not required.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[Rule] = RULES

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 <= self.confidence < 1
            and self.rules
        ):
            raise ValueError(
                "Give a rule, a rejection rate between 0 and 1, and a confidence from 0.5 to under 1."
            )

    def calibrate(self, counts_df: DataFrame, labels: DataFrame) -> DataFrame:
        """Calibrate the cutoffs and materialize one row for each stratum where the guarantee can be met.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Each document is counted once, using its
        worst row, and is good if any of its labels is 1; null labels and ids are ignored. The output contains the
        ``stratum`` as JSON, its ``leniency``, per-rule ``cutoffs``, holdout counts, ``p_value`` and ``risk_bound``,
        the exact upper confidence bound on the false rejection rate. Ties are broken by taking the median leniency.
        """
        doc_labels = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("quality").alias("quality"))
        )
        base_passed = counts_df.filter("NOT base_failed").groupBy(
            col("doc_id"), self._key().alias("stratum")
        )
        holdout = base_passed.agg(F.max(self._least_step()).alias("needs")).join(
            doc_labels, "doc_id"
        )
        histogram = materialize(
            holdout.groupBy("stratum", "needs").agg(
                expr("count_if(quality = 1) AS good"),
                expr("count_if(quality = 0) AS bad"),
            )
        )
        alpha = (1 - self.confidence) / max(
            histogram.select("stratum").distinct().count(), 1
        )

        grid = histogram.withColumn(
            "step", explode(sequence(lit(_FIRST_STEP), lit(_LAST_STEP)))
        )
        step_counts = grid.groupBy("stratum", "step").agg(
            expr("sum(good) AS n_good"),
            expr("sum(if(needs > step, good, 0)) AS n_good_rejected"),
            expr("sum(bad) AS n_bad"),
            expr("sum(if(needs > step, bad, 0)) AS n_bad_rejected"),
        )
        n_good_rejected = col("n_good_rejected")
        n_good = col("n_good")
        # At or above the mean, the CDF exceeds 0.5 and the test cannot pass, so skip computing it.
        p_value = when(
            n_good_rejected < n_good * self.max_false_rejection,
            binomial_cdf(n_good_rejected, n_good, lit(self.max_false_rejection)),
        )
        valid_steps = step_counts.withColumn("p_value", evaluate_once(p_value)).filter(
            col("p_value") <= alpha
        )

        window = Window.partitionBy("stratum")
        gain = col("n_bad_rejected") - n_good_rejected
        best_steps = valid_steps.withColumn(
            "is_best", gain == F.max(gain).over(window)
        ).filter("is_best")
        is_median = (
            row_number().over(window.orderBy("step"))
            == floor(count("*").over(window) / 2) + 1
        )
        leniency = F.pow(2.0, col("step") / _STEPS_PER_DOUBLING)
        cutoffs = [
            (leniency * (rule.limit - rule.usual) + rule.usual).alias(rule.name)
            for rule in self.rules
        ]
        calibration = (
            best_steps.withColumn("is_middle", is_median)
            .filter("is_middle")
            .withColumns(
                {
                    "leniency": leniency,
                    "cutoffs": struct(*cutoffs),
                    "risk_bound": binomial_upper_limit(n_good_rejected, n_good, alpha),
                }
            )
        )
        return materialize(calibration.drop("is_best", "is_middle"))

    def judge(self, counts_df: DataFrame, calibration: DataFrame) -> DataFrame:
        """Apply each stratum's cutoffs, adding ``failed_rules`` (rule names) and ``kept``. No rows are dropped."""
        key_col = temp_column_name(counts_df, "stratum_key")
        step_col = temp_column_name(counts_df, "step")
        joined = broadcast_or_salted_join(
            counts_df.withColumn(key_col, self._key()),
            calibration.select("stratum", "step").toDF(key_col, step_col),
            [key_col],
        )
        failed_rules = names_where(
            {
                rule.name: _excess_to_step(rule.excess()) > col(step_col)
                for rule in self.rules
            }
        )
        evaluated = joined.withColumn("failed_rules", failed_rules).withColumn(
            "kept", expr("NOT base_failed AND size(failed_rules) = 0")
        )
        return evaluated.drop(key_col, step_col)

    def _key(self) -> Column:
        return to_json(array(as_column(self.stratum)))

    def _least_step(self) -> Column:
        """Return the lowest grid step at which a document passes all rules."""
        return greatest(
            lit(_FIRST_STEP), *[_excess_to_step(rule.excess()) for rule in self.rules]
        )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    rule_set: RiskControlledRules = RiskControlledRules(),
) -> DataFrame:
    """Compute counts, calibrate the rules and apply them, scanning the text once. Return one row per input row.

    ``text`` is dropped. Columns added by ``with_counts`` and ``judge`` overwrite input columns of the same name, and
    all others are preserved. Without labels, only the base rule applies. Empty input produces empty output.
    """
    counts_df = materialize(with_counts(docs).drop("text"))
    return rule_set.judge(counts_df, rule_set.calibrate(counts_df, labels))


def _excess_to_step(excess: Column) -> Column:
    return ceil(log2(excess) * _STEPS_PER_DOUBLING)


def binomial_cdf(successes: Column, trials: Column, probability: Column) -> Column:
    """Return the exact binomial probability P(X <= successes), summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log(
            (trials - k + 1) / k * probability / (1 - probability)
        )
        log_cdf = greatest(log_pmf, acc["total"]) + log1p(
            exp(-F.abs(log_pmf - acc["total"]))
        )
        return when(k == 0, acc).otherwise(
            struct(log_pmf.alias("term"), log_cdf.alias("total"))
        )

    log_pmf_zero = trials * log1p(-probability)
    success_counts = sequence(lit(0).cast("long"), successes)
    return aggregate(
        success_counts,
        struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total")),
        add_term,
        lambda acc: exp(acc["total"]),
    )


def binomial_upper_limit(
    successes: Column, trials: Column, alpha: float, precision: float = 1e-7
) -> Column:
    """Return the Clopper-Pearson upper bound: the smallest success probability with P(X <= successes) <= ``alpha``."""

    def bisect_step(upper_bound: Column, iteration: Column) -> Column:
        midpoint = upper_bound - F.pow(0.5, iteration)
        return when(
            binomial_cdf(successes, trials, midpoint) <= alpha, midpoint
        ).otherwise(upper_bound)

    return aggregate(
        sequence(lit(1), lit(math.ceil(-math.log2(precision)))), lit(1.0), bisect_step
    )
