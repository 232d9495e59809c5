"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from tradehouse.analytics import analyses, summaries
from tradehouse.model.feed import ITEM, LEVELS
from tradehouse.model.star import FACTS, ITEM_FACT
from tradehouse.operators.cleaning import clean
from tradehouse.operators.facts import build_fact
from tradehouse.queries import analyses as ready_made
from tradehouse.queries import audits, ingest, star_schema, studies
from tradehouse.queries.workspace import build_feed_star, build_stored_star
from tradehouse.runtime import session_settings
from tradehouse.sources.landed import LandedTables
from tradehouse.sources.monthly_feed import MonthlyFeed

MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, folder):
    return build_stored_star(spark, folder, ITEM_FACT)


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode="formatted") -> str:
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_analyses_avoid_python_udfs_cross_joins_and_windows(spark, folder, explain):
    star = build_feed_star(spark, folder)
    for code, analysis in analyses.standard_analyses().items():
        assert not re.search(
            "Python|Cartesian|NestedLoop|Window", explain(analysis(star))
        ), code


def test_analysis_prunes_unused_columns(spark, folder, explain):
    (schema,) = re.findall(
        "ReadSchema: (.*)", explain(ready_made.monthly_imports(spark, folder))
    )
    assert (
        schema == "struct<operacion:string,oficializacion:string,imponible_usd:string>"
    )


@pytest.mark.parametrize(
    "job",
    [ready_made.top_sectors, ready_made.origin_shares, ready_made.top_origins_monthly],
)
def test_rankings_use_single_scan_and_top_k(spark, folder, explain, job):
    plan = explain(job(spark, folder))
    assert plan.count("ReadSchema") == 1
    assert "TakeOrderedAndProject" in plan


def test_filtered_column_is_cleaned_once(spark, folder, explain):
    assert (
        explain(studies.unit_price_bands(spark, folder)).count(
            "replace(precio_unitario"
        )
        == 1
    )


def test_brand_key_assignment_avoids_single_partition(spark, folder, explain):
    assert "SinglePartition" not in explain(star_schema.brands(spark, folder))


def test_item_fact_needs_no_join_or_shuffle(spark, folder, explain):
    plan = explain(build_fact(ITEM_FACT, LandedTables(spark, folder).cleaned(ITEM), {}))
    assert not re.search("Join|Exchange", plan)


def test_csv_scan_needs_no_shuffle(spark, folder, explain):
    assert not re.search(r"\bExchange", explain(ingest.scan_items(spark, folder)))


def test_year_filter_prunes_fact_partitions(stored, explain):
    assert re.search(
        r"PartitionFilters: \[.*2025", explain(analyses.monthly_imports(stored))
    )


def test_wide_view_eliminates_joins_to_unused_large_dimensions(
    stored, explain, no_broadcasts
):
    assert "Join" not in explain(
        summaries.item_detail(stored).select("anio_mes", "cif_usd")
    )


def test_wide_projections_stay_below_jit_method_size_limit(
    spark, folder, stored, explain
):
    landed = LandedTables(spark, folder)
    feed = MonthlyFeed.open(landed.csv_records())
    wide_dfs = [
        *(clean(feed.rows(level).drop("record_id"), level) for level in LEVELS),
        *(build_fact(fact, landed.cleaned(fact.level), {}) for fact in FACTS),
        ingest.cleaning_losses(spark, folder),
        audits.grain_duplicates(spark, folder),
        audits.implausible_items(spark, folder),
        summaries.item_detail(stored),
    ]
    for df in wide_dfs:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
