"""Hand-computed tests for rankings, comparisons and audits, covering nulls, ties and thresholds."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow as pa

from tests.builders import cleaned, collect_rows, make_rows, raw_levels, table
from tradehouse.analytics import (
    analyses,
    comparisons,
    cube,
    estimates,
    partners,
    plausibility,
)
from tradehouse.analytics.star import FeedStar
from tradehouse.model.feed import ITEM, SUBITEM

UNKNOWN = "NO DEFINIDO"


def build_star(spark, columns: str, *items: tuple) -> FeedStar:
    return FeedStar(raw_levels(spark, make_rows(columns, *items)))


def collect_formatted_rows(df, *columns: str) -> list[tuple]:
    """Collect rows with decimals formatted as strings so assertions also check their scale."""
    rows = collect_rows(df, *columns)
    return [
        tuple(f"{v:f}" if isinstance(v, Decimal) else v for v in row) for row in rows
    ]


def test_monthly_items_filters_by_year_and_groups_by_case_sensitive_operation(spark):
    star = build_star(
        spark,
        "oficializacion operacion",
        *[("31/01/2025", "IMPORTACION")] * 2,
        ("01/01/2025", "Importacion"),
        ("01/12/2025", None),
        ("31/12/2025", UNKNOWN),
        ("31/12/2024", "IMPORTACION"),
        (None, "IMPORTACION"),
    )
    assert collect_formatted_rows(analyses.monthly_items(star)) == [
        ("2025-01", "IMPORTACION", 2),
        ("2025-01", "Importacion", 1),
        ("2025-12", UNKNOWN, 2),
    ]


def test_top_destinations_ranks_by_rounded_value_with_nulls_first(spark):
    star = build_star(
        spark,
        "operacion pais_destino fob_usd",
        ("EXPORTACION", "PERU", "1014999"),
        ("exportacion", "CHILE", "1005000"),
        ("EXPORTACION", "CHILE", None),
        ("EXPORTACION", None, None),
        ("EXPORTACIÓN", "CUBA", "9000000"),
        ("EXPORTACION", "BELICE", "1004999,99"),
    )
    assert collect_formatted_rows(analyses.top_destinations(star, top=3)) == [
        (UNKNOWN, None, 1),
        ("CHILE", "1.01", 2),
        ("PERU", "1.01", 1),
    ]


def test_average_ticket_requires_1000_items_and_counts_null_values(spark):
    star = build_star(
        spark,
        "operacion pais_origen imponible_usd",
        *[("IMPORTACION", "CHINA", None)] * 999,
        ("importacion", "CHINA", "5"),
        *[("IMPORTACION", "BRASIL", "70")] * 999,
        ("EXPORTACION", "BRASIL", "70"),
        *[("IMPORTACION", None, None)] * 1001,
    )
    assert collect_formatted_rows(analyses.average_ticket(star)) == [
        (UNKNOWN, 1001, None),
        ("CHINA", 1000, "0.01"),
    ]


def test_heaviest_products_ranks_by_unrounded_weight(spark):
    star = build_star(
        spark,
        "posicion rubro kilo_neto",
        ("01", "Z", "100"),
        ("01", "B", "50"),
        ("02", None, "249,999"),
        ("03", "C", "150"),
        (None, "A", None),
        ("04", "D", "49,999"),
    )
    assert collect_formatted_rows(analyses.heaviest_products(star)) == [
        ("ND", UNKNOWN, None),
        ("02", None, "0.2"),
        ("01", "B", "0.2"),
        ("03", "C", "0.2"),
        ("04", "D", "0.0"),
    ]


def test_price_per_kilo_requires_over_one_tonne_and_sums_value_and_weight_independently(
    spark,
):
    star = build_star(
        spark,
        "posicion rubro imponible_usd kilo_neto",
        ("01", "A", "4010", None),
        ("01", "Z", None, "2000"),
        ("02", None, "4028", "2000"),
        ("03", "EXACT", "9999", "1000"),
        ("04", "BARE", None, "1000,001"),
    )
    assert collect_formatted_rows(analyses.price_per_kilo(star)) == [
        ("BARE", None),
        ("A", "2.01"),
        (None, "2.01"),
    ]


def test_totals_by_operation_office_channel_and_transport(spark):
    star = build_star(
        spark,
        "operacion aduana canal medio_transporte fob_usd imponible_usd kilo_bruto",
        (None, "SUR", None, None, "5000", "-5000", "50000"),
        (UNKNOWN, "SUR", "ND", UNKNOWN, None, None, None),
        (None, "NORTE", None, None, "1000000", "-1000000", "1000000"),
        ("IMPORTACION", "NORTE", UNKNOWN, "AVION", "4999,99", None, "49999,999"),
        ("IMPORTACION", None, UNKNOWN, "AVION", None, None, None),
        ("Importacion", "ESTE", "v", "Avión", None, "2000000", None),
    )
    assert collect_formatted_rows(analyses.operation_totals(star)) == [
        (UNKNOWN, 3, "1.01", "-1.01"),
        ("IMPORTACION", 2, "0.00", None),
        ("Importacion", 1, None, "2.00"),
    ]
    assert collect_formatted_rows(analyses.top_offices(star, top=3)) == [
        ("NORTE", 2, "-1.00"),
        ("SUR", 2, "-0.01"),
        ("ESTE", 1, "2.00"),
    ]
    assert collect_formatted_rows(analyses.channel_totals(star)) == [
        ("ND", 3, "-1.01"),
        (UNKNOWN, 2, None),
        ("v", 1, "2.00"),
    ]
    assert collect_formatted_rows(analyses.transport_totals(star)) == [
        (UNKNOWN, 3, "1.1"),
        ("AVION", 2, "0.0"),
        ("Avión", 1, None),
    ]


def test_top_unit_prices_keeps_duplicates_and_sorts_null_keys_last(spark):
    subitems = make_rows(
        "despacho_cifrado item numero_subitem desc_subitem precio_unitario",
        (None, "1", "1", "a", "7"),
        *[("B", "1", "1", "😀" * 49 + " cut", "7")] * 2,
        ("B", None, "1", None, "7,00005"),
        ("A", "1", "1", "no price", None),
        ("A", "1", "2", "cheap", "-1"),
    )
    result = analyses.top_unit_prices(FeedStar(raw_levels(spark, [], subitems)), top=4)
    assert collect_formatted_rows(result) == [
        ("B", None, 1, None, "7.0001"),
        *[("B", 1, 1, "😀" * 49 + " ", "7.0000")] * 2,
        (None, 1, 1, "a", "7.0000"),
    ]


def test_declaration_summary_avoids_subitem_join_fan_out(spark):
    items = make_rows(
        "despacho_cifrado posicion oficializacion cancelacion imponible_usd total",
        ("A", "01", "10/01/2025", None, "5", None),
        ("A", "01", "12/01/2025", "08/01/2025", "5", None),
        ("A", "ND", None, "03/01/2025", None, "1"),
        ("B", None, "10/01/2025", None, None, None),
        (None, "02", None, None, "9", "9"),
    )
    subitems = make_rows("despacho_cifrado", "A", "A", "C")
    summary = comparisons.summarize_declarations(
        cleaned(spark, ITEM, items), cleaned(spark, SUBITEM, subitems)
    )
    assert sorted(collect_formatted_rows(summary)) == [
        ("A", 3, 2, 1, date(2025, 1, 10), date(2025, 1, 8), -2, "10.00", "1.00"),
        ("B", 1, 0, 0, date(2025, 1, 10), None, None, None, None),
        ("C", 0, 1, 0, None, None, None, None, None),
    ]


def run_reconciliation(spark, items, subitems) -> list[tuple]:
    def build_cleaned_df(level, columns, values):
        keyed_rows = [
            {"despacho_cifrado": "A", **row} for row in make_rows(columns, *values)
        ]
        return cleaned(spark, level, keyed_rows)

    result = comparisons.reconcile_levels(
        build_cleaned_df(ITEM, "item fob_usd", items),
        build_cleaned_df(SUBITEM, "item cantidad_subitem precio_unitario", subitems),
    )
    return sorted(
        collect_formatted_rows(
            result, "item", "item_rows", "subitem_rows", "subitem_usd", "status"
        )
    )


def test_reconciliation_applies_one_percent_tolerance_after_rounding_once(spark):
    items = [
        ("1", "50"),
        ("1", "50"),
        ("2", "100"),
        ("3", None),
        ("4", "1"),
        ("6", "-1"),
        (None, "1"),
    ]
    subitems = [
        ("1", "1", "101,0049"),
        ("1", None, "9"),
        ("2", "1", "101,003"),
        ("2", "1", ",002"),
        ("3", "1", "1"),
        ("3", "-1", ",005"),
        ("5", "2", None),
        ("6", "-1", "1"),
        ("6", "1", ",005"),
    ]
    assert run_reconciliation(spark, items, subitems) == [
        (1, 2, 2, "101.00", "agrees"),
        (2, 1, 2, "101.01", "differs"),
        (3, 1, 2, "1.00", "no_value"),
        (4, 1, 0, None, "no_subitems"),
        (5, 0, 1, None, "no_item"),
        (6, 1, 2, "-1.00", "agrees"),
    ]


def test_reconciliation_sums_1000_max_value_subitems_without_overflow(spark):
    max_subitem = ("1", "999999999999999,999", "99999999999999,9999")
    cents = (1000 * (10**18 - 1) ** 2 + 50_000) // 100_000
    assert run_reconciliation(spark, [("1", "1")], [max_subitem] * 1000) == [
        (1, 1, 1000, f"{cents // 100}.{cents % 100:02}", "differs")
    ]


def test_cube_distinguishes_subtotals_from_null_values(spark):
    items = make_rows(
        "oficializacion operacion pais_origen posicion imponible_usd",
        ("05/01/2025", "IMPORTACION", "CHINA", "01", "1"),
        (None, "IMPORTACION", None, "02", "2"),
        (None, "IMPORTACION", UNKNOWN, "02", None),
    )
    products = table(spark, posicion_ncm=["01", "02"], rubro=["A", None])
    totals = cube.build_trade_cube(cleaned(spark, ITEM, items), products)
    cells = Counter(collect_formatted_rows(totals.drop("fob_usd", "tributos_total")))
    assert cells.total() == 14 * 2 + 2
    assert cells >= Counter(
        [
            (0, None, "IMPORTACION", UNKNOWN, None, 2, "2.00"),
            (7, None, None, None, None, 2, "2.00"),
            (7, "2025-01", None, None, None, 1, "1.00"),
            (11, None, "IMPORTACION", None, None, 3, "3.00"),
            (12, None, None, "CHINA", "A", 1, "1.00"),
            (15, None, None, None, None, 3, "3.00"),
        ]
    )


def test_year_comparison_handles_duplicate_and_missing_product_keys(spark):
    current_items = [("01", "800,04"), ("03", "5"), ("04", "1"), (None, None)]
    star = build_star(spark, "posicion imponible_usd", *current_items)
    prior_items = table(
        spark,
        producto_sk=[1, 1, 3, 9, None, 5],
        imponible_usd=pa.array(
            map(Decimal, [400, 400, 0, 2, 2, 7]), pa.decimal128(18, 2)
        ),
    )
    products = table(
        spark, producto_sk=[1, 1, 1, 3, 5], posicion_ncm="02 01 01 03 05".split()
    )
    assert sorted(
        collect_formatted_rows(
            comparisons.compare_tariff_years(star, prior_items, products)
        )
    ) == [
        ("01", 1, 2, "800.04", "800.00", "0.01"),
        ("03", 1, 1, "5.00", "0.00", None),
        ("04", 1, 0, "1.00", None, None),
        ("05", 0, 1, None, "7.00", None),
        ("ND", 1, 2, None, "4.00", None),
    ]


def test_clearance_percentiles_are_not_interpolated(spark):
    days = [9] * 40 + [12] * 45 + [20] * 12 + [30] * 3
    items = make_rows(
        "aduana canal oficializacion cancelacion",
        *(("SUR", "V", "10/01/2025", f"{day}/01/2025") for day in days),
        (None, None, "10/01/2025", "09/01/2025"),
        ("SUR", "R", "10/01/2025", None),
    )
    assert sorted(
        collect_rows(
            estimates.compute_clearance_percentiles(cleaned(spark, ITEM, items))
        )
    ) == [
        (UNKNOWN, "ND", 1, -1, -1, -1),
        ("SUR", "V", 100, 2, 10, 20),
    ]


def test_trade_balance_subtracts_imports_from_exports_per_country(spark):
    star = build_star(
        spark,
        "operacion pais_origen pais_destino fob_usd",
        ("IMPORTACION", "CHINA", "CHILE", "10"),
        ("exportacion", "CHILE", "CHINA", "2,5"),
        ("EXPORTACION", "CHINA", None, None),
        ("TRANSITO", "PERU", "PERU", "9"),
    )
    assert sorted(collect_formatted_rows(partners.compute_trade_balance(star))) == [
        ("CHINA", "2.50", "10.00", "-7.50"),
        (UNKNOWN, "0.00", "0.00", "0.00"),
    ]


def test_origin_dependence_counts_only_origins_with_positive_value(spark):
    origin_values = [("PERU", "3"), ("CHILE", "1"), ("CHILE", "2"), (None, "2")]
    origin_values += [("CUBA", "0"), ("MALI", None)]
    star = build_star(
        spark,
        "operacion posicion pais_origen imponible_usd",
        *(("IMPORTACION", "01", *origin_value) for origin_value in origin_values),
        ("EXPORTACION", "02", "PERU", "5"),
    )
    assert collect_formatted_rows(partners.compute_origin_dependence(star)) == [
        ("01", 3, "8.00", "CHILE", "3.00", "37.50")
    ]


def test_effective_tax_rate_excludes_items_with_null_tax_or_value(spark):
    star = build_star(
        spark,
        "operacion acuerdo pais_origen imponible_usd derecho total",
        ("IMPORTACION", None, "CHINA", "100", "10", "20"),
        ("importacion", None, "CHINA", "300", None, "31,02"),
        ("IMPORTACION", None, "CHINA", None, "500", "900"),
        ("IMPORTACION", "MERCOSUR", "BRASIL", "0", "1", None),
        ("EXPORTACION", None, "CHINA", "100", "100", "100"),
    )
    columns = ("acuerdo", "items", "duty_items", "duty_pct", "taxes_items", "taxes_pct")
    assert sorted(
        collect_formatted_rows(partners.compute_effective_tax_rates(star), *columns)
    ) == [
        ("MERCOSUR", 1, 1, None, 0, None),
        (UNKNOWN, 3, 1, "10.00", 2, "12.76"),
    ]


def test_plausibility_rules_allow_five_cent_tolerance_and_skip_nulls(spark):
    base_row = dict.fromkeys(
        ("fob_usd", "flete_usd", "seguro_usd", "ajuste_incluir"), "10"
    )
    base_row |= dict.fromkeys(
        ("derecho", "isc", "servicio", "renta", "iva", "otros"), "1"
    )
    base_row |= {
        "ajuste_deducir": "20",
        "cotizacion": "100",
        "oficializacion": "10/02/2025",
    }
    columns = (
        "imponible_usd total imponible_gs kilo_neto kilo_bruto cancelacion anio mes"
    )
    boundary_row, invalid_row = make_rows(
        columns,
        ("20,05", "5,95", "2010", "0", "0", "10/02/2025", "2025", "Febrero"),
        ("20,06", "5,94", "2011,01", "0", "-,001", "09/02/2025", "2024", "ENERO"),
    )
    items = cleaned(spark, ITEM, [base_row | boundary_row, base_row | invalid_row, {}])
    failures = plausibility.count_rule_failures(items)
    assert sorted(collect_rows(failures)) == [
        (1, rule, 2, 1) for rule in sorted(plausibility.RULES)
    ]


def test_sector_conflicts_flags_first_sorted_sector_that_is_not_most_frequent(spark):
    items = make_rows(
        "posicion rubro",
        ("01", "A"),
        ("01", "M"),
        ("01", "M"),
        ("02", "B"),
        ("02", "C"),
        ("03", "D"),
        ("03", None),
        ("ND", "A"),
        ("ND", "B"),
        (None, "A"),
        (None, "B"),
    )
    assert sorted(
        collect_rows(plausibility.find_sector_conflicts(cleaned(spark, ITEM, items)))
    ) == [
        ("01", 2, "A", 1, "M", 2, True),
        ("02", 2, "B", 1, "B", 1, False),
    ]
