"""Tests for the analyses against hand-computed results, for every star schema implementation."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.builders import collect_multiset, collect_rows, make_rows, raw_levels
from tradehouse.analytics import analyses
from tradehouse.analytics.star import FeedStar, StoredStar, AggregateAwareStar
from tradehouse.model.star import FILING_MONTH, ITEM_FACT, SUBITEM_FACT
from tradehouse.plans.reporting import deliver_analyses, read_analysis, refresh_olap
from tradehouse.plans.star_load import load_star
from tradehouse.runtime import map_concurrently
from tradehouse.sources.landed import LandedTables
from tradehouse.sources.warehouse import Warehouse

FILINGS = make_rows(
    "operacion oficializacion cancelacion pais_origen posicion rubro destinacion regimen",
    (
        "IMPORTACION",
        "05/01/2025",
        "08/01/2025",
        "CHINA",
        "8471",
        "Z",
        "IC04",
        "GENERAL",
    ),
    ("IMPORTACION", "01/04/2025", None, "BRASIL", "2710", None, "IC04", "ESPECIAL"),
    ("Importacion", "20/01/2025", "18/01/2025", "CHINA", "8471", "M", "IC04", None),
    (
        "EXPORTACION",
        "02/04/2025",
        "05/04/2025",
        "CHILE",
        "1201",
        "S",
        "EC01",
        "GENERAL",
    ),
    ("IMPORTACION", None, None, None, None, "A", None, None),
)
VALUES = make_rows(
    "fob_usd flete_usd seguro_usd imponible_usd",
    ("900000", "100000", "5000", "1005000"),
    ("1800000", "200000", None, "2000000"),
    ("450000", "40000", "10000", "500000"),
    ("3000000", "0", "0", "3000000"),
    (None, None, None, None),
)
SUBITEMS = make_rows(
    "despacho_cifrado item posicion marca_subitem cantidad_subitem operacion",
    ("A", "1", "8471", "ACME", "2,5", "IMPORTACION"),
    ("A", "1", "9999", "NO DEFINIDO", "7", "importacion"),
    ("B", None, "2710", None, None, None),
)

EXPECTED_RESULTS = {
    "T1": [("2025-01", "1.01"), ("2025-04", "2.00")],
    "T2": [(1, "1.51"), (2, "2.00")],
    "T3": [("2025-04", "2.00", "MAXIMO"), ("2025-01", "1.01", "MINIMO")],
    "T5": [("1.3",)],
    "G1": [("NO DEFINIDO", None, 1), ("BRASIL", "2.00", 1), ("CHINA", "1.51", 2)],
    "G3": [("NO DEFINIDO", None), ("BRASIL", "57.06"), ("CHINA", "42.94")],
    "G4": [
        ("2025-04", "BRASIL", "2.00"),
        ("2025-01", "CHINA", "1.01"),
        (None, "NO DEFINIDO", None),
    ],
    "P2": [
        ("NO DEFINIDO", None, 1),
        ("S", "3.00", 1),
        (None, "2.00", 1),
        ("M", "1.51", 2),
    ],
    "O5": [
        ("2025-01", "1.35", "1.51", "0.16", "1.1148"),
        ("2025-04", "4.80", "5.00", "0.00", "1.0417"),
        (None, None, None, None, None),
    ],
    "S1": [("1.50",)],
    "S2": [
        ("2710", None, None, 1),
        ("ND", "NO DEFINIDO", "7", 1),
        ("8471", "M", "3", 1),
    ],
    "S4": [("ACME", 1)],
}


def collect_formatted_rows(df) -> list[tuple]:
    return [
        tuple(str(v) if isinstance(v, Decimal) else v for v in row)
        for row in collect_rows(df)
    ]


@pytest.fixture(scope="module")
def stars(spark, tmp_path_factory):
    raw = raw_levels(
        spark, [filing | values for filing, values in zip(FILINGS, VALUES)], SUBITEMS
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    stored_star = load_star(warehouse, raw)
    refresh_olap(warehouse)
    return {
        "feed": FeedStar(raw),
        "stored": stored_star,
        "summarized": AggregateAwareStar(warehouse),
    }


@pytest.mark.parametrize("kind", ["feed", "stored", "summarized"])
@pytest.mark.parametrize("code", EXPECTED_RESULTS)
def test_analyses_match_expected_results(stars, kind, code):
    assert (
        collect_formatted_rows(analyses.standard_analyses()[code](stars[kind]))
        == EXPECTED_RESULTS[code]
    )


@pytest.mark.parametrize(
    ("by", "fact"),
    [
        (["destinacion_desc"], ITEM_FACT),
        (["rubro", "destinacion_desc", "mes_nombre", "fecha_cancelacion"], ITEM_FACT),
        (["operacion", "es_importacion", "rubro", "marca_subitem"], SUBITEM_FACT),
        ([], ITEM_FACT),
    ],
)
def test_feed_and_warehouse_totals_match(stars, by, fact, either_lookup):
    feed_df, stored_df = (
        stars[kind].totals(by, ["items"], fact) for kind in ("feed", "stored")
    )
    assert feed_df.dtypes == stored_df.dtypes
    assert collect_multiset(feed_df) == collect_multiset(stored_df)


def test_falls_back_to_fact_table_when_aggregates_are_stale(stars):
    published = stars["stored"].warehouse
    warehouse = published.draft("more-facts")
    warehouse.commit(replace=published.tables, marks=published.marks)

    def get_fact_scan_flag_and_item_count():
        totals_df = AggregateAwareStar(warehouse).totals(["aduana"], ["items"])
        return (
            any("/fact_item/" in path for path in totals_df.inputFiles()),
            totals_df.first()["items"],
        )

    assert get_fact_scan_flag_and_item_count() == (False, 5)
    new_facts = warehouse.write(
        "fact_item", StoredStar(warehouse).facts(ITEM_FACT), FILING_MONTH
    )
    warehouse.commit(append={"fact_item": new_facts})
    assert get_fact_scan_flag_and_item_count() == (True, 10)


def test_rankings_follow_tie_breaking_and_rounding_rules(spark):
    items = [
        {
            "posicion": f"{n:02}",
            "rubro": f"{n:02}",
            "imponible_usd": f"1004999,{n + 88}",
        }
        for n in range(12)
    ]
    star = FeedStar(raw_levels(spark, items))
    lowest_codes = [f"{n:02}" for n in range(10)]
    assert [
        row[0] for row in collect_rows(analyses.frequent_products(star))
    ] == lowest_codes
    assert collect_formatted_rows(analyses.top_sectors(star)) == [
        (sector, "1.00", 1) for sector in lowest_codes
    ]
    assert collect_rows(analyses.top_tariff_codes(star, top=1), "posicion_ncm") == [
        ("11",)
    ]


def test_month_with_null_total_ranks_highest(spark):
    items = make_rows(
        "operacion oficializacion imponible_usd",
        ("IMPORTACION", "01/01/2025", "5"),
        ("IMPORTACION", "01/02/2025", "5"),
        ("IMPORTACION", "01/03/2025", None),
        ("IMPORTACION", "01/03/2024", None),
    )
    star = FeedStar(raw_levels(spark, items))

    def collect_extreme_months(year):
        return [row.anio_mes for row in analyses.extreme_months(star, year).collect()]

    assert collect_extreme_months(2025) == ["2025-03", "2025-01"]
    assert collect_extreme_months(2024) == ["2024-03", "2024-03"]
    assert collect_extreme_months(2023) == []


def test_delivered_results_match_standalone_analyses(spark, samples, warehouse):
    raw = LandedTables(spark, str(samples / "sf0.01")).raw_levels()
    load_star(warehouse, raw)
    refresh_olap(warehouse)

    def assert_results_match(code):
        standalone_df = analyses.standard_analyses()[code](FeedStar(raw))
        delivered_df = read_analysis(warehouse, code)
        assert (delivered_df.dtypes, collect_rows(delivered_df)) == (
            standalone_df.dtypes,
            collect_rows(standalone_df),
        ), code

    assert (
        len(map_concurrently(spark, assert_results_match, deliver_analyses(warehouse)))
        == 24
    )
