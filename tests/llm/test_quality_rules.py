"""Test quality signals against a pure-Python reference and check the cutoffs' risk guarantee."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import collect_multiset, collect_rows, table
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    random_edge_case_text,
    edge_case_rows,
    random_prose,
    split_on_whitespace,
)
from tradehouse.llm.quality_rules import (
    QualityPolicy,
    Rule,
    allowed_failures,
    compute_certified_cutoffs,
    drop_low_quality,
    linear_grid,
    evaluate_quality,
)
from tradehouse.llm.quality_signals import text_signals

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines),
        num_duplicate_lines,
        len(repeat_positions),
    )


def passes_base_rule(text: str | None) -> bool:
    num_words, *_, num_repeated_words = expected_counts(text)
    return num_words >= 10 and 100 * num_repeated_words <= 20 * num_words


def test_text_signals_match_python_reference(spark):
    rng = random.Random(12)
    texts = [random_edge_case_text(rng, rng.randint(0, 60)) for _ in range(300)]
    texts += [
        "".join(rng.choices(["a ", "a ", "b\n", " \n"], k=n % 60)) for n in range(600)
    ]
    signals = table(spark, text=texts).select(
        "text", text_signals(col("text")).alias("counts")
    )
    assert collect_multiset(signals, "text", "counts.*") == Counter(
        (text, *expected_counts(text)) for text in texts
    )


def test_allowed_failures_match_exact_binomial_tail(spark):
    def compute_exact_limit(trials: int) -> int:
        """Find the largest k with P(failures <= k) <= 0.005 over 50 ** trials equally likely outcomes."""
        total_outcomes = 50**trials
        outcomes_at_k = 49**trials
        tail = 0
        for k in range(trials + 1):
            tail += outcomes_at_k
            if 200 * tail > total_outcomes:
                return k - 1
            outcomes_at_k = outcomes_at_k * (trials - k) // (49 * (k + 1))

    sizes = [0, 1, 262, 263, 400, 1000, 5000, 40_000]
    allowed = allowed_failures(col("n"), lit(0.02), 0.005).alias("allowed")
    assert dict(collect_rows(table(spark, n=sizes).select("n", allowed))) == {
        n: compute_exact_limit(n) for n in sizes
    }


def test_base_rule_boundary_values(spark):
    rng = random.Random(13)
    repeated_phrase = "p q r s t | p q r s t"
    texts = [
        random_prose(rng, 9),
        random_prose(rng, 10),
        *(f"{repeated_phrase} {random_prose(rng, n)}" for n in (39, 38)),
    ]
    evaluated = evaluate_quality(
        make_documents_df(spark, enumerate(texts)), make_labels_df(spark, "quality", [])
    )
    assert sorted(collect_rows(evaluated, "doc_id", "base_failed", "kept")) == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


@pytest.fixture(scope="module")
def overlapping(spark):
    """Build strata where many bad texts resemble good ones, so only the risk bound limits cutoffs."""
    rng = random.Random(14)
    rows = []
    langs = []
    ground_truth = []
    for lang, mean_symbols, size in (
        ("plain", 10, 4000),
        (None, 30, 4000),
        ("rare", 10, 60),
    ):
        for _ in range(size):
            is_good = rng.random() < 0.5
            num_symbols = max(
                round(rng.gauss(mean_symbols + (0 if is_good else 8), 4)), 0
            )
            ground_truth.append((len(rows), int(is_good)))
            rows.append((len(rows), random_prose(rng, 50) + "#" * num_symbols))
            langs.append(lang)
    return make_documents_df(spark, rows, langs), ground_truth, langs


POLICY = QualityPolicy(
    rules=[Rule("symbols", "n_symbols", linear_grid(0, 60, 60), risk=0.05)]
)


def test_holdout_false_rejection_rate_is_within_risk_bound(
    spark, overlapping, either_lookup
):
    docs, ground_truth, langs = overlapping
    evaluated = evaluate_quality(
        docs, make_labels_df(spark, "quality", ground_truth[::2]), POLICY
    )
    is_kept = dict(collect_rows(evaluated, "doc_id", "kept"))

    def rejection_rate(lang: str | None, quality: int) -> float:
        holdout_rejected = [
            not is_kept[i]
            for i, label in ground_truth[1::2]
            if (langs[i], label) == (lang, quality)
        ]
        return sum(holdout_rejected) / len(holdout_rejected)

    for lang in ("plain", None):
        assert 0 < rejection_rate(lang, 1) <= 0.05 and rejection_rate(lang, 0) > 0.35
    assert rejection_rate("rare", 1) == rejection_rate("rare", 0) == 0


def test_calibration_splits_significance_level_across_strata_and_ignores_duplicates(
    spark, overlapping
):
    docs, ground_truth, _ = overlapping
    labels = make_labels_df(
        spark, "quality", [*ground_truth, *ground_truth, (None, 1), (0, None), (1, 7)]
    )
    cutoffs_df = compute_certified_cutoffs(docs.union(docs), labels, POLICY)
    cutoffs_df = cutoffs_df.withColumn(
        "expected", allowed_failures(col("n_good"), lit(0.05), 0.05 / 3)
    )
    cutoffs = {row.stratum: row for row in cutoffs_df.collect()}
    assert set(cutoffs) == {"plain", None}
    assert cutoffs["plain"].n_good == sum(is_good for _, is_good in ground_truth[:4000])
    assert cutoffs[None].cutoff - cutoffs["plain"].cutoff == pytest.approx(20, abs=1)
    assert all(
        row.good_rejected <= row.allowed == row.expected for row in cutoffs.values()
    )


def test_redundant_rule_gets_no_cutoff(spark, overlapping):
    docs, ground_truth, _ = overlapping
    redundant_policy = QualityPolicy(
        rules=[*POLICY.rules, replace(POLICY.rules[0], name="again")]
    )
    cutoffs = compute_certified_cutoffs(
        docs, make_labels_df(spark, "quality", ground_truth), redundant_policy
    )
    assert collect_multiset(cutoffs, "rule") == {("symbols",): 2}


def test_evaluates_and_filters_edge_case_rows(spark, odd):
    labels = make_labels_df(spark, "quality", [(7, 1), (7, 0), (None, 0), (8, None)])
    assert collect_multiset(
        evaluate_quality(odd, labels), "doc_id", *COUNT_COLUMNS, "kept"
    ) == Counter(
        (doc_id, *expected_counts(text), passes_base_rule(text))
        for doc_id, text in edge_case_rows()
    )
    filtered = drop_low_quality(odd, labels)
    assert filtered.columns == odd.columns
    assert collect_multiset(filtered, "doc_id", "text") == Counter(
        row for row in edge_case_rows() if passes_base_rule(row[1])
    )


def test_empty_input_returns_empty_result(spark, nothing):
    assert evaluate_quality(
        nothing, make_labels_df(spark, "quality", [(1, 1)])
    ).isEmpty()


def test_unstratified_input_is_calibrated_as_single_stratum(spark):
    rng = random.Random(9)
    texts = [random_prose(rng, 40) for _ in range(430)]
    texts[400:] = [text.replace(" ", " | ") for text in texts[400:]]
    docs = make_documents_df(spark, enumerate(texts)).drop("lang")
    labels = make_labels_df(
        spark, "quality", ((doc_id, int(doc_id < 400)) for doc_id in range(430))
    )
    filtered = drop_low_quality(docs, labels, QualityPolicy(stratum=None))
    assert sorted(collect_rows(filtered, "doc_id")) == [
        (doc_id,) for doc_id in range(400)
    ]
