"""Tests for URL rules, link propagation and PageRank against a linear solve. Hosts are fictional."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_multiset, collect_rows, table
from tests.llm.corpus import with_conflicting_columns
from tradehouse.llm.page_rank import personalised_page_rank
from tradehouse.llm.recipe import URL_RULES
from tradehouse.llm.url_filter import PropagationConfig, classify_urls
from tradehouse.operators.tables import create_literal_df


def make_pages_df(spark, urls, htmls=None, ids=None):
    return table(
        spark,
        page_id=pa.array(ids or range(len(urls)), pa.int64()),
        url=pa.array(urls, pa.string()),
        html=pa.array(htmls or [None] * len(urls), pa.string()),
    )


def make_rules_df(spark, rules):
    return create_literal_df(spark, ["verdict", "host", "path"], rules)


def test_longest_matching_rule_takes_precedence(spark, either_lookup):
    expected = {
        "https://A.Example.ORG/es/x?q=/": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123#top": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://bare.org?next=/es/": ("bare.org", "", None, "allow"),
        "x://Ñ.com/de/://b.com/fr/": ("Ñ.com", "/de/://b.com/fr/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_pages_df(spark, list(expected)), make_rules_df(spark, URL_RULES)
    )
    assert [row[1:5] for row in sorted(collect_rows(classified_df))] == list(
        expected.values()
    )


def test_rule_ties_prefer_longer_host_then_block(spark):
    rules = [
        ("block", "test", "/ab"),
        ("allow", "a.test", "/"),
        ("allow", "b.test", "/"),
        ("block", "B.test", "/"),
        ("maybe", "a.test", "/abc"),
        ("block", None, "/"),
    ]
    pages_df = make_pages_df(spark, ["http://a.test/abc", "http://b.test/"])
    assert sorted(
        collect_rows(
            classify_urls(pages_df, make_rules_df(spark, rules)), "rule", "verdict"
        )
    ) == [
        ("a.test/", "allow"),
        ("b.test/", "block"),
    ]


def test_links_propagate_distrust_backward_and_trust_forward(spark):
    html_by_host = {
        "bad": '<a href="http://victim.test/">',
        "victim": "",
        "farm": "<A class=x HREF='//BAD.test'>",
        "outer": "<p>" * 50_000 + "<a href=https://farm.test?x>",
        "good": '<a href="http://news.test/">',
        "news": '<a href="http://bad.test/">',
        "quiet": 'http://bad.test/ <a data-href="http://bad.test/" href="/bad.test">',
    }
    html_by_host |= {f"crowd{i}": '<a href="http://bad.test/">' for i in range(5)}
    pages_df = make_pages_df(
        spark,
        [f"http://{name}.test/" for name in html_by_host],
        list(html_by_host.values()),
    )
    rules_df = make_rules_df(
        spark, [("block", "bad.test", "/"), ("allow", "good.test", "/")]
    )
    blocked_df = classify_urls(pages_df, rules_df).where("verdict = 'block'")
    assert {host.split(".")[0] for (host,) in collect_rows(blocked_df, "host")} == (
        set(html_by_host) - {"victim", "good", "news", "quiet"}
    )


def test_page_rank_matches_linear_system_solution(spark, either_lookup):
    rng = random.Random(6)
    num_nodes = 30
    damping = 0.5
    edges = {(rng.randrange(25), rng.randrange(num_nodes)) for _ in range(60)}
    edges |= {(0, target) for target in range(1, num_nodes)}
    restart = np.zeros(num_nodes)
    restart[[0, 3, 29]] = [1.0, 0.5, 0.25]
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target in edges:
        transitions[target, source] = 1
    transitions[:, transitions.sum(axis=0) == 0] = restart[:, None]
    expected = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions / transitions.sum(axis=0), restart / 2
    )

    sources, targets = zip(*edges)
    ranks_df = personalised_page_rank(
        table(spark, source=sources, target=targets),
        table(spark, node=range(num_nodes), weight=restart),
        damping=damping,
    )
    scores = dict(collect_rows(ranks_df))
    assert [scores.get(node, 0) for node in range(num_nodes)] == pytest.approx(
        expected, abs=1e-3
    )


def test_classifies_all_edge_case_pages(spark):
    urls = ["http://a.com/de/", "http://a.com/de/", "http://a.com/" + "x" * 100_000, ""]
    pages_df = make_pages_df(
        spark, urls, ["", "", "<a " * 50_000, None], ids=[1, 1, None, 2]
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df),
        make_rules_df(spark, URL_RULES),
        PropagationConfig(),
    )
    assert collect_multiset(classified_df, "page_id", "rule", "verdict") == Counter(
        [(1, "com/de/", "block")] * 2 + [(None, None, "block"), (2, None, "allow")]
    )


def test_handles_empty_pages_or_rules(spark):
    rules_df = make_rules_df(spark, URL_RULES)
    assert classify_urls(make_pages_df(spark, []), rules_df).isEmpty()
    unmatched_df = classify_urls(
        make_pages_df(spark, ["http://a.com/de/"]), rules_df.limit(0)
    )
    assert collect_rows(unmatched_df, "rule", "verdict") == [(None, "allow")]
