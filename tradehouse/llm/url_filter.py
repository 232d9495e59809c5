"""Allow or block pages by URL, propagating explicit rules over the link graph.

Rules classify the pages that they match and also seed the host link graph: a host's trust seed
weight is the fraction of its pages that rules allow, and its distrust seed weight is the fraction
that they block. Trust propagates along links, since good hosts seldom link to bad ones. Distrust
propagates in reverse, since a host that links to bad ones is suspect. Both are personalised
PageRanks (Gyöngyi et al., 2004; Krishnan and Raj, 2006), and a per-host threshold classifies
the remaining pages.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    startswith,
    substring_index,
    transform,
    translate,
    when,
)

from tradehouse.llm.page_rank import personalised_page_rank
from tradehouse.operators.lookup import lookup_join
from tradehouse.runtime import drop_materialized, materialize, run_concurrently

ALLOW, BLOCK = "allow", "block"

_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_RULE_SCHEMA = (
    "struct<length: int, depth: int, verdict: string, path: string, name: string>"
)


@dataclass(frozen=True)
class PropagationConfig:
    """PageRank settings and blocking thresholds.

    A host is blocked if its distrust reaches both ``min_distrust`` and ``ratio`` times its trust.
    Scores are in units of seed weight: a fully blocked host without links has a distrust of about 1.
    """

    min_distrust: float = 0.01
    ratio: float = 3.0
    damping: float = 0.85
    tolerance: float = 1e-3


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``pages_df`` has ``page_id``, ``url`` and ``html``; ``rules_df`` has ``verdict`` (allow or
    block), ``host`` and ``path``. A rule matches its host and all subdomains if its path is a
    prefix of the page's path. The longest match takes precedence; ties go to the longer host, then
    to a block. Rules with a null value or any other verdict are ignored.

    A null URL, or one without ``://``, has an empty host and path, is excluded from the graph and
    is allowed, like any host with no distrust. Links are extracted from the full HTML; null or
    empty HTML has none, and same-host links are ignored. Null ids and duplicate rows each get a
    result. Other columns are not read, and empty input produces an empty result.
    """
    linked_hosts = transform(
        regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1), _lower_ascii
    )
    parsed_df = materialize(
        pages_df.select(
            "page_id",
            url_host(col("url")).alias("host"),
            url_path(col("url")).alias("path"),
            array_distinct(linked_hosts).alias("linked"),
        ),
        "urls",
    )
    with_rule_df = _match_rules(parsed_df.drop("linked"), rules_df)
    scores_df = _compute_host_scores(parsed_df, with_rule_df, config)
    scored_df = lookup_join(
        with_rule_df, scores_df, "host", "page_id, path", keys_from=parsed_df
    )
    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    is_distrusted = distrust >= greatest(lit(config.min_distrust), config.ratio * trust)
    return scored_df.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def _match_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add the best matching ``rule``, with one lookup join per rule host depth (DNS label count)."""
    host_rules_df = materialize(
        rules_df.where(
            col("verdict").isin(ALLOW, BLOCK) & expr("host != '' AND path IS NOT NULL")
        )
        .select(_lower_ascii(col("host")).alias("suffix"), "path", "verdict")
        .selectExpr(
            "*", "suffix || path AS name", "size(split(suffix, '[.]')) AS depth"
        )
        .groupBy("suffix", "depth")
        .agg(
            expr(
                "collect_set(struct(length(name) AS length, depth, verdict, path, name))"
            )
        )
        .toDF("suffix", "depth", "rules"),
        "rules",
    )
    matching_rules = F.filter("rules", lambda rule: startswith("path", rule["path"]))
    with_rule_df = urls_df.withColumn("rule", lit(None).cast(_RULE_SCHEMA))
    for (depth,) in host_rules_df.select("depth").distinct().collect():
        suffix = substring_index("host", ".", -depth).alias("suffix")
        lookup_df = host_rules_df.where(col("depth") == depth).drop("depth")
        probe_df = with_rule_df.select("*", suffix)
        with_rule_df = (
            lookup_join(
                probe_df,
                lookup_df,
                "suffix",
                "page_id, path",
                keys_from=urls_df.select(suffix),
            )
            .withColumn("rule", greatest("rule", array_max(matching_rules)))
            .drop("suffix", "rules")
        )
    return with_rule_df


def _compute_host_scores(
    parsed_df: DataFrame, with_rule_df: DataFrame, config: PropagationConfig
) -> DataFrame:
    links_df = parsed_df.where("host != ''").select(
        "host", explode("linked").alias("other")
    )
    edges_df = materialize(links_df.where("host != other").distinct(), "host-links")
    seed_weights = (
        expr(f"avg(int(rule.verdict <=> '{v}')) AS {v}") for v in (ALLOW, BLOCK)
    )
    seeds_df = materialize(
        with_rule_df.where("host != ''").groupBy("host").agg(*seed_weights), "seeds"
    )

    def propagate_scores(verdict: str, source_col: str, target_col: str) -> DataFrame:
        return personalised_page_rank(
            edges_df.select(source_col, target_col).toDF("source", "target"),
            seeds_df.select("host", verdict).toDF("node", "weight"),
            damping=config.damping,
            tolerance=config.tolerance,
        )

    trust_df, distrust_df = run_concurrently(
        parsed_df.sparkSession,
        lambda: propagate_scores(ALLOW, "host", "other").toDF("host", "trust"),
        lambda: propagate_scores(BLOCK, "other", "host").toDF("host", "distrust"),
    )
    scores_df = materialize(trust_df.join(distrust_df, "host", "full"), "host-scores")
    drop_materialized(edges_df, seeds_df)
    return scores_df


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
