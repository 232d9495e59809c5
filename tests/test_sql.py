"""Tests for querying warehouse tables by name in SQL and for running user scripts."""

from __future__ import annotations

import json

import pytest

from tests.builders import collect_multiset, collect_rows, make_rows, raw_levels
from tradehouse.analytics.star import StoredStar
from tradehouse.analytics.summaries import VIEWS
from tradehouse.model.star import ITEM_FACT
from tradehouse.plans.reporting import publish_warehouse, update_aggregates
from tradehouse.plans.sql_schema import publish_schema
from tradehouse.plans.sql_scripts import (
    ScriptError,
    results_to_df,
    run_scripts,
    split_statements,
)
from tradehouse.plans.star_load import load_staged_star, load_star
from tradehouse.plans.year_append import append_year
from tradehouse.sources.landed import LandedTables


def test_qualified_names_resolve_to_latest_load_across_sessions(
    spark, samples, warehouse
):
    load_staged_star(
        warehouse, LandedTables(spark, str(samples / "sf0.001")).raw_levels()
    )
    update_aggregates(warehouse)
    publish_warehouse(warehouse)
    other_session = spark.newSession()
    snapshot_df = warehouse.read("fact_subitem")
    for name in (*VIEWS, "dim_pais", "agg_producto"):
        assert other_session.table(f"dw.{name}").dtypes == spark.table(name).dtypes
        assert collect_multiset(other_session.table(f"dw.{name}")) == collect_multiset(
            spark.table(name)
        )
    subitem_count = other_session.table("dw.fact_aduana_subitem").count()

    load_star(warehouse, raw_levels(spark, [{"aduana": "SUR"}]), [ITEM_FACT])
    publish_warehouse(warehouse)
    assert collect_rows(spark.sql("SELECT aduana, anio FROM dw.vw_item")) == [
        ("SUR", None)
    ]
    assert spark.table("dw.fact_aduana_item").count() == 1
    assert not spark.catalog.tableExists("dw.fact_aduana_subitem")
    assert snapshot_df.count() == subitem_count > 0


def test_views_match_facts_with_empty_stale_or_current_aggregates(spark, warehouse):
    def publish_and_compare() -> None:
        publish_schema(warehouse)
        for name in ("vw_evolucion_mensual", "vw_top_productos", "vw_aduana_volumen"):
            view_df = spark.table(f"dw.{name}")
            expected_df = VIEWS[name](StoredStar(warehouse))
            assert (view_df.dtypes, collect_multiset(view_df)) == (
                expected_df.dtypes,
                collect_multiset(expected_df),
            )

    load_star(warehouse, raw_levels(spark, []))
    update_aggregates(warehouse)
    publish_and_compare()

    items = make_rows(
        "oficializacion operacion aduana posicion imponible_usd kilo_bruto",
        *[("05/01/2025", "IMPORTACION", "SUR", "0101", "1,5", None)] * 2,
        ("05/02/2025", None, "SUR", "0101", None, None),
        (None, None, None, None, None, "2"),
    )
    append_year(warehouse, raw_levels(spark, items), "2025")
    publish_and_compare()
    update_aggregates(warehouse)
    publish_and_compare()
    office_totals = sorted(collect_rows(spark.table("dw.vw_aduana_volumen")))
    assert office_totals == [("NO DEFINIDO", 1, None, 2), ("SUR", 3, 3, None)]


@pytest.mark.parametrize(
    "expected",
    [
        ["-- don't; stop\nSELECT ';', `a;b` /* ; */", "SELECT '--'"],
        ["BEGIN SELECT 1; END", "SELECT /* a /* b */ ; c */ 1"],
        ["SELECT 1 -- no end; here\n + 2", r"SELECT 'it\'s;', r'\'"],
        ["SET spark.example=1", "SELECT 2 /* open; */ + 1"],
    ],
)
def test_statement_splitting_matches_spark_parser(spark, expected):
    script = "-- Notes.\nSET search_path TO dw; " + " ;; ".join(expected)
    for suffix in ("", ";", "; -- done;\n/* ; */"):
        assert list(split_statements(spark, script + suffix)) == expected


@pytest.mark.parametrize(
    "mistake", ["SELECT * FROM nowhere", "SELEKT 2", "SELECT 'open"]
)
def test_failing_statement_aborts_run_and_reports_location(
    warehouse, tmp_path, mistake
):
    script = tmp_path / "questions.sql"
    script.write_text(f"SELECT 1; {mistake}; SELECT 3")
    results = run_scripts(warehouse, [str(script)])
    assert collect_rows(next(results).rows) == [(1,)]
    with pytest.raises(ScriptError, match="questions.sql, statement 2"):
        next(results)


def test_results_include_statement_and_row_numbers(spark, warehouse, tmp_path):
    script = tmp_path / "own.sql"
    script.write_text(
        "BEGIN SELECT 7 AS id; END; SELECT id FROM range(500) ORDER BY id DESC"
    )
    rows = sorted(
        collect_rows(results_to_df(spark, run_scripts(warehouse, [str(script)])))
    )
    assert [
        (statement_num, row_num, json.loads(row)["id"])
        for _, statement_num, row_num, row in rows
    ] == [
        (1, 1, 7),
        *((2, row_num, 500 - row_num) for row_num in range(1, 501)),
    ]
