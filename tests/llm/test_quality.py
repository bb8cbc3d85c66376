"""Tests for quality metrics against pure Python, and calibration against exact binomial sums and held-out documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tallyglass.llm.quality import (
    RiskControlledRules,
    Rule,
    binomial_cdf,
    binomial_upper_limit,
    evaluate_quality,
    with_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus,
    assign_random_ids,
    generate_words,
    spaced_words,
)
from tests.support import assert_rows, get_physical_plan, table

LABEL_SCHEMA = "doc_id bigint, quality int"
SCORED_SCHEMA = "doc_id bigint, lang string, score double, base_failed boolean"
SCORE_RULES = RiskControlledRules(rules=[Rule("score", "score", usual=0.0, limit=1.0)])


def expected_base_metrics(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = list(filter(spaced_words, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated_words,
        len(words) < 20 or 100 * num_repeated_words > 30 * len(words),
    )


def exact_binomial_cdf(successes: int, trials: int, prob: float) -> float:
    return sum(
        math.comb(trials, count) * prob**count * (1 - prob) ** (trials - count)
        for count in range(successes + 1)
    )


def test_document_metrics_match_python_reference(spark):
    rng = random.Random(6)
    repeated_phrase = generate_words(rng, 15)
    documents = [
        generate_words(rng, size, vocab_size)
        for size in (7, 8, 9, 19, 20, 60, 30_000)
        for vocab_size in (1, 2, 5000)
    ]
    documents += [
        repeated_phrase + generate_words(rng, gap) + repeated_phrase for gap in (69, 70)
    ]
    texts = assign_random_ids(
        [
            *map(" ".join, documents),
            "a|b\n\n \n \na|b\na|b \n<#>\r\n<#>\r\n",
            *EDGE_CASE_TEXTS,
        ]
    )
    metrics_df = with_counts(create_corpus(spark, texts, False))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_rows(
        metrics_df.select("doc_id", *metric_columns),
        [(doc_id, *expected_base_metrics(text)) for doc_id, text in texts.items()],
    )
    assert "Python" not in get_physical_plan(metrics_df)


def test_binomial_cdf_and_upper_limit_are_exact(spark):
    cases = [(0, 10, 0.05), (3, 100, 0.05), (40, 1000, 0.05), (7, 7, 0.5)]
    cases_df = table(
        spark, "k bigint, n bigint, p double", [*cases, (49_500, 1_000_000, 0.05)]
    )
    k, n = col("k"), col("n")
    *results, large_n_result = cases_df.select(
        binomial_cdf(k, n, col("p")), when(n <= 1000, binomial_upper_limit(k, n, 0.01))
    ).collect()
    assert [cdf for cdf, _ in results] == pytest.approx(
        [exact_binomial_cdf(*case) for case in cases]
    )
    assert [
        exact_binomial_cdf(*case[:2], upper_limit)
        for case, (_, upper_limit) in zip(cases[:3], results)
    ] == pytest.approx([0.01] * 3, rel=1e-3)
    assert large_n_result[0] == pytest.approx(0.0109, abs=1e-4)


def test_false_rejection_rate_is_bounded_in_every_stratum(spark, either_route):
    # Bad documents outnumber good ones and their scores overlap, so minimising errors alone would reject too many good ones.
    rng = random.Random(0)
    scales = {"narrow": 1.0, "wide": 6.0, None: 2.0}
    rows = []
    labels = []
    for stratum, scale in scales.items():
        for is_good in [True] * 600 + [False] * 1200:
            rows.append(
                (len(rows), stratum, scale * (rng.expovariate() + (not is_good)), False)
            )
            labels.append((len(labels), int(is_good)))
    rows += [
        (-1, "unlabelled", 99.0, False),
        (-2, "scarce", 0.1, False),
        (-3, "scarce", 99.0, False),
        (None, "wide", 0.1, True),
    ]
    labels += [(-2, 1), (-3, 0), (-1, None), (None, 1), labels[0]]
    scored_df = table(spark, SCORED_SCHEMA, [*rows, rows[0]])
    calibration_df = SCORE_RULES.calibrate(
        scored_df, table(spark, LABEL_SCHEMA, labels)
    )

    calibration_by_stratum = {row.stratum: row for row in calibration_df.collect()}
    assert calibration_by_stratum.keys() == {'["narrow"]', '["wide"]', "[null]"}
    for row, scale in zip(
        map(calibration_by_stratum.get, ['["narrow"]', '["wide"]', "[null]"]),
        scales.values(),
    ):
        assert (row.n_good, row.n_bad) == (600, 1200)
        assert (
            row.p_value
            == pytest.approx(exact_binomial_cdf(row.n_good_rejected, 600, 0.05))
            and row.p_value <= 0.05 / 4
        )
        assert (
            0.01 < math.exp(-row.cutoffs.score / scale) <= 0.05
            and row.risk_bound <= 0.05
        )

    results = SCORE_RULES.judge(scored_df, calibration_df).collect()
    assert len(results) == len(rows) + 1
    assert {
        row.doc_id: row.kept for row in results if row.doc_id is None or row.doc_id < 0
    } == {-1: True, -2: True, -3: True, None: False}
    assert all(
        row.kept == (row.score <= calibration_by_stratum["[null]"].cutoffs.score)
        for row in results
        if row.lang is None
    )


def test_quality_filter_generalises_to_unlabelled_documents(spark):
    # Generate synthetic low-quality text by corrupting each word.
    corruptions = {
        "": str,
        "symbols": "{}#".format,
        "capitals": str.upper,
        "small_vocabulary": lambda word: f"{word} " * 6,
    }
    rng = random.Random(1)
    defects = [defect for _ in range(40) for defect in [*corruptions, *[""] * 6]]
    rows = [
        (doc_id, " ".join(map(corruptions[defect], generate_words(rng, 80))), "en")
        for doc_id, defect in enumerate(defects)
    ]
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(not defect)) for doc_id, defect in enumerate(defects[:200])],
    )
    for row in evaluate_quality(
        table(spark, "doc_id bigint, text string, lang string", rows), labels_df
    ).collect():
        assert row.kept == (not defects[row.doc_id])
        assert row.kept or defects[row.doc_id] in row.failed_rules


def test_cutoffs_match_exhaustive_grid_search(spark):
    rng, rows, expected = random.Random(2), [], []
    for stratum, (num_good, num_bad, gap) in {
        "apart": (150, 40, 30),
        "mixed": (300, 500, 1),
        "scarce": (30, 9, 5),
    }.items():
        scores = [
            (rng.expovariate() + gap * (not is_good), is_good)
            for is_good in [True] * num_good + [False] * num_bad
        ]
        rows += [(stratum, *score) for score in scores]
        gains = {}
        for step in range(-16, 49):
            rejected = Counter(
                is_good for score, is_good in scores if score > 2 ** (step / 8)
            )
            if exact_binomial_cdf(rejected[True], num_good, 0.05) <= 0.05 / 3:
                gains[step] = rejected[False] - rejected[True]
        best_steps = [
            step for step, gain in gains.items() if gain == max(gains.values())
        ]
        expected += [
            (f'["{stratum}"]', 2 ** (step / 8))
            for step in best_steps[len(best_steps) // 2 :][:1]
        ]
    scored_df = table(
        spark,
        SCORED_SCHEMA,
        [
            (doc_id, stratum, score, False)
            for doc_id, (stratum, score, _) in enumerate(rows)
        ],
    )
    calibration_df = SCORE_RULES.calibrate(
        scored_df,
        table(
            spark,
            LABEL_SCHEMA,
            [(doc_id, int(row[2])) for doc_id, row in enumerate(rows)],
        ),
    )
    assert len(expected) == 2
    assert_rows(calibration_df.select("stratum", "cutoffs.score"), expected)


def test_overwrites_conflicting_output_columns_and_preserves_others(spark):
    docs_df = create_corpus(spark, {1: "one two"}, False).selectExpr(
        "*", "'en' AS lang", "'mine' AS kept", "'mine' AS n_words"
    )
    result_df = evaluate_quality(docs_df, table(spark, LABEL_SCHEMA, []))
    assert_rows(
        result_df.select("kept", "n_words", "counts", "step"),
        [(False, 2, "extra", "extra")],
    )
