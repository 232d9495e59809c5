"""Quality filtering with statistically certified cutoffs, using only DataFrame functions.

A fixed base rule rejects texts that are too short or too repetitive. Every other rule has a
predefined grid of cutoffs, tested per stratum on a holdout set of labelled documents. A cutoff is
certified if an exact binomial test shows that its false rejection rate is at most the rule's
``risk``. Each grid is tested from loose to strict until the first failure, and the significance
level is split across all strata and rules (Bonferroni correction). This is "Learn then Test"
(Angelopoulos et al., 2021).

At the configured confidence, the combined false rejection rate in every stratum is therefore at
most the sum of the rules' risks. The rate is over good documents that pass the base rule, and the
labelled ones must be a random sample of those. The bound holds for any choice of certified cutoffs,
so there is no need to exhaust the risk budget: calibration picks the cutoff with the fewest holdout
errors, and a rule gets no credit for bad documents that an earlier rule already rejects.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from tradehouse.llm.documents import row_key, anti_join_keys
from tradehouse.llm.quality_signals import text_signals
from tradehouse.operators.lookup import lookup_join
from tradehouse.runtime import drop_materialized, materialize


@dataclass(frozen=True)
class Rule:
    """Rejects a text when ``signal``, a SQL expression over ``text_signals``, exceeds a cutoff."""

    name: str
    signal: str
    cutoffs: Sequence[float]
    risk: float

    def __post_init__(self) -> None:
        if not self.cutoffs or not 0 < self.risk < 1:
            raise ValueError(
                f"rule {self.name} needs cutoffs and a risk between 0 and 1"
            )


def linear_grid(low: float, high: float, steps: int = 40) -> tuple[float, ...]:
    return tuple(
        round(low + (high - low) * step / steps, 9) for step in range(steps + 1)
    )


@dataclass(frozen=True)
class QualityPolicy:
    """Base rule thresholds, the rules to calibrate, and an optional column to stratify by."""

    min_words: int = 10
    max_repeat_percent: int = 20
    rules: Sequence[Rule] = (
        Rule("symbols", "n_symbols / n_words", linear_grid(0.0, 1.0), risk=0.02),
        Rule(
            "repeated_lines", "n_dup_lines / n_lines", linear_grid(0.0, 1.0), risk=0.01
        ),
        Rule("long_words", "word_chars / n_words", linear_grid(5.0, 25.0), risk=0.01),
        Rule("short_words", "n_words / word_chars", linear_grid(0.2, 1.0), risk=0.01),
    )
    stratum: str | None = "lang"
    confidence: float = 0.95


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each document's ``doc_id``, signals, ``base_failed``, ``failed_rules`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null ids and other quality
    values are ignored. Labelled texts are deduplicated within each stratum and count as good if any
    of their labels is good. Null is treated as a separate stratum. Where labels are missing or too
    few to certify a cutoff, only the base rule applies.

    A signal equal to its cutoff passes. Null and empty texts fail the base rule, long texts are not
    truncated, and duplicate rows each get a result. Other columns are not read, and empty input
    produces empty output.
    """
    verdicts_df = _compute_verdicts(docs, labels, policy)
    return verdicts_df.select("row_key.doc_id", "*").drop("row_key", "stratum")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with all columns unchanged.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    rejected_df = (
        _compute_verdicts(docs, labels, policy).where("NOT kept").select("row_key")
    )
    return anti_join_keys(docs, materialize(rejected_df, "rejected"))


def compute_certified_cutoffs(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the cutoffs that :func:`evaluate_quality` applies, with their holdout statistics.

    Columns: ``stratum``, ``rule``, ``cutoff``, ``n_good`` (texts labelled good), ``allowed``
    (maximum false rejections), and the ``good_rejected`` and ``bad_rejected`` counts at the cutoff.
    """
    rule_names = lit([rule.name for rule in policy.rules])
    return _calibrate(_compute_signals(docs, policy), labels, policy).withColumns(
        {"stratum": col("stratum.value"), "rule": get(rule_names, "rule")}
    )


def allowed_failures(trials: Column, risk: Column, level: float) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= level, or -1 if there is none.

    ``level`` must be below 0.5. With at most k failures, the Clopper-Pearson upper bound on the
    failure rate is at most ``risk``. The exact tail is summed in log space to avoid underflow.
    """

    def make_state(log_pmf: Column, log_cdf: Column, allowed: Column) -> Column:
        return struct(
            log_pmf.alias("term"), log_cdf.alias("total"), allowed.alias("allowed")
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log((trials - k) / (k + 1) * risk / (1 - risk))
        log_cdf = greatest(log_pmf, acc["total"]) + log1p(
            exp(-F.abs(log_pmf - acc["total"]))
        )
        is_significant = acc["total"] <= math.log(level)
        return make_state(
            log_pmf, log_cdf, when(is_significant, k).otherwise(acc["allowed"])
        )

    log_pmf_zero = trials * log1p(-risk)
    return aggregate(
        sequence(lit(0).cast("long"), floor(trials * risk)),
        make_state(log_pmf_zero, log_pmf_zero, lit(-1).cast("long")),
        add_term,
    )["allowed"]


def _compute_signals(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Compute quality signals and apply the base rule. This is the only pass over the texts.

    The stratum is wrapped in a struct to make it a null-safe join key.
    """
    stratum = col(policy.stratum) if policy.stratum else lit(None)
    signals_df = docs.select(
        row_key().alias("row_key"),
        struct(stratum.cast("string").alias("value")).alias("stratum"),
        inline(array(text_signals(col("text")))),
    )
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * n_words
    return materialize(signals_df, "signals").withColumn(
        "base_failed", (n_words < max(policy.min_words, 1)) | too_repetitive
    )


def _compute_verdicts(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    signals_df = _compute_signals(docs, policy)
    evaluated_df = _with_failed_rules(
        signals_df, _calibrate(signals_df, labels, policy), policy.rules
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _with_failed_rules(
    signals_df: DataFrame, cutoffs_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    cutoff_map = map_from_entries(collect_list(struct("rule", "cutoff")))
    lookup_df = materialize(
        cutoffs_df.groupBy("stratum").agg(cutoff_map.alias("cutoffs")), "cutoffs"
    )
    failures = [
        when(
            ~col("base_failed") & (expr(rule.signal) > col("cutoffs")[index]), rule.name
        )
        for index, rule in enumerate(rules)
    ]
    joined_df = lookup_join(signals_df, lookup_df, "stratum")
    return joined_df.withColumn("failed_rules", array_compact(array(*failures))).drop(
        "cutoffs"
    )


def _calibrate(
    signals_df: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Select cutoffs per rule, then reselect ignoring bad texts that an earlier rule rejects."""
    if not policy.rules or not 0.5 < policy.confidence < 1:
        raise ValueError("a policy needs a rule and a confidence between 0.5 and 1")
    holdout_df = materialize(_build_holdout(signals_df, labels), "holdout")
    n_families = max(holdout_df.select("stratum").distinct().count(), 1) * len(
        policy.rules
    )
    initial_cutoffs_df = _select_cutoffs(
        holdout_df.withColumn("caught_by", lit(None).cast("int")), policy, n_families
    )
    rule_names = lit([rule.name for rule in policy.rules])
    first_failed = array_position(rule_names, get("failed_rules", 0)) - 1
    evaluated_df = _with_failed_rules(holdout_df, initial_cutoffs_df, policy.rules)
    cutoffs_df = _select_cutoffs(
        evaluated_df.withColumn("caught_by", first_failed), policy, n_families
    )
    drop_materialized(holdout_df, initial_cutoffs_df)
    return cutoffs_df


def _select_cutoffs(
    holdout_df: DataFrame, policy: QualityPolicy, n_families: int
) -> DataFrame:
    risk = get(lit([rule.risk for rule in policy.rules]), "rule")
    allowed = allowed_failures(
        col("n_good"), risk, (1 - policy.confidence) / n_families
    )

    def count_rejected(label: str) -> Column:
        rejected_cells = F.filter("cells", lambda cell: cell["exceeded"] > col("step"))
        return aggregate(
            rejected_cells, lit(0).cast("long"), lambda acc, cell: acc + cell[label]
        )

    candidates_df = (
        _build_cutoff_histogram(holdout_df, policy.rules)
        .groupBy("stratum", "rule")
        .agg(
            F.sum("good").alias("n_good"),
            collect_list(struct("exceeded", "good", "bad")).alias("cells"),
        )
        .withColumn("allowed", allowed)
        .select(
            "*",
            posexplode(get(_build_cutoff_grids(policy.rules), "rule")).alias(
                "step", "cutoff"
            ),
        )
        .withColumns(
            {
                "good_rejected": count_rejected("good"),
                "bad_rejected": count_rejected("bad"),
            }
        )
    )
    eligible_df = candidates_df.where(
        "good_rejected <= allowed AND bad_rejected > good_rejected"
    )
    error_window = Window.partitionBy("stratum", "rule").orderBy(
        expr("good_rejected - bad_rejected"), desc("cutoff")
    )
    best_df = eligible_df.withColumn("rank", row_number().over(error_window)).where(
        "rank = 1"
    )
    return materialize(best_df.drop("rank", "cells", "step"), "certified")


def _build_holdout(signals_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled texts that pass the base rule.

    Texts are deduplicated within each stratum because duplicates are not independent trials.
    """
    valid_labels_df = (
        labels.where(col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("quality").cast("int")).alias("good"))
    )
    passed_df = (
        signals_df.where("NOT base_failed").select("row_key.*", "*").drop("row_key")
    )
    dedup_cols = [name for name in passed_df.columns if name != "doc_id"]
    return (
        passed_df.join(valid_labels_df, "doc_id")
        .groupBy(dedup_cols)
        .agg(F.max("good").alias("good"))
    )


def _build_cutoff_histogram(holdout_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count good and bad texts by the number of cutoffs they exceed.

    The grid size bounds the number of output rows per stratum and rule.
    """
    signals = array(*(expr(rule.signal).cast("double") for rule in rules))
    exceeded = F.filter(
        get(_build_cutoff_grids(rules), "rule"), lambda cutoff: col("signal") > cutoff
    )
    is_uncaught_bad = expr("good = 0 AND nvl(caught_by, rule) >= rule")
    return (
        holdout_df.select("*", posexplode(signals).alias("rule", "signal"))
        .groupBy("stratum", "rule", size(exceeded).alias("exceeded"))
        .agg(F.sum("good").alias("good"), count_if(is_uncaught_bad).alias("bad"))
    )


def _build_cutoff_grids(rules: Sequence[Rule]) -> Column:
    grid_literals = (
        ", ".join(f"{float(cutoff)!r}D" for cutoff in sorted(rule.cutoffs))
        for rule in rules
    )
    return array(*(expr(f"array({cutoffs})") for cutoffs in grid_literals))
