"""The 24 standard trade analyses: by time, geography, product, operation and sub-item.

Rankings sort in descending order with nulls first, so groups with missing amounts are easy to
spot. Ties are broken by name, ascending. Each function documents whether it ranks by the rounded
or the unrounded value.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    desc_nulls_first,
    substring,
)

from tradehouse.analytics import summaries
from tradehouse.analytics.star import Star
from tradehouse.functions.amounts import (
    in_millions,
    in_thousands,
    percentage,
    ratio,
    round_amount,
)
from tradehouse.model.feed import DEFAULT_YEAR, ITEM, SUBITEM
from tradehouse.model.star import IMPORT, SUBITEM_FACT, UNKNOWN_NAME
from tradehouse.operators.totals import roll_up

TOP_N = 10

_PRODUCT_ATTRIBUTES = ("posicion_ncm", "rubro")
_CIF_MILLIONS = f"{in_millions('cif_usd')} AS cif_millones"
_FOB_MILLIONS = f"{in_millions('fob_usd')} AS fob_millones"


def monthly_imports(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return monthly CIF value for the IMPORTACION operation (case-sensitive)."""
    return (
        _get_monthly_imports(star, year)
        .selectExpr("anio_mes", _CIF_MILLIONS)
        .orderBy("anio_mes")
    )


def quarterly_imports(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return quarterly CIF value for import operations (case-insensitive)."""
    return (
        star.totals(["anio", "trimestre", "es_importacion"], ["cif_usd"])
        .where(col("es_importacion") & (col("anio") == year))
        .selectExpr("trimestre", _CIF_MILLIONS)
        .orderBy("trimestre")
    )


def extreme_months(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the months in :func:`monthly_imports` with the highest and lowest unrounded value."""
    month_struct = "struct(anio_mes, cif_usd)"
    extremes = _get_monthly_imports(star, year).selectExpr(
        f"min_by({month_struct}, (cif_usd IS NOT NULL, -cif_usd, anio_mes)) AS highest",
        f"min_by({month_struct}, (cif_usd IS NULL, cif_usd, anio_mes)) AS lowest",
    )
    return (
        extremes.where("highest IS NOT NULL")
        .selectExpr("stack(2, 'MAXIMO', highest, 'MINIMO', lowest) AS (tipo, extreme)")
        .select("extreme.*", "tipo")
        .selectExpr("anio_mes", _CIF_MILLIONS, "tipo")
    )


def monthly_items(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count item rows by month and operation."""
    return _get_monthly_totals(star, year, "items").orderBy("anio_mes", "operacion")


def mean_clearance_days(star: Star) -> DataFrame:
    """Return mean days from filing to close-out, skipping null dates but not negative durations."""
    return (
        star.totals(["fecha_oficializacion", "fecha_cancelacion"], ["items"])
        .selectExpr(
            "datediff(fecha_cancelacion, fecha_oficializacion) AS span", "items"
        )
        .selectExpr(
            "sum(decimal(span) * items) AS days", "sum(nvl2(span, items, 0)) AS items"
        )
        .selectExpr(f"{ratio(round_amount('days', 0), 'items', 1)} AS dias_promedio")
    )


def top_origins(star: Star, top: int = TOP_N) -> DataFrame:
    """Return the top origin countries by unrounded import CIF value."""
    top_countries = _get_top_n(
        _get_imports_by_origin(star), "cif_usd", ["pais_origen"], top
    )
    return top_countries.selectExpr("pais_origen", _CIF_MILLIONS, "items")


def top_destinations(star: Star, top: int = TOP_N) -> DataFrame:
    """Return the top destination countries by rounded export FOB value."""
    exports = (
        star.totals(["pais_destino", "es_exportacion"], ["fob_usd", "items"])
        .where("es_exportacion")
        .selectExpr("pais_destino", _FOB_MILLIONS, "items")
    )
    return _get_top_n(exports, "fob_millones", ["pais_destino"], top)


def origin_shares(star: Star, top: int = TOP_N) -> DataFrame:
    """Return the percentage of total import value for each country in :func:`top_origins`."""
    origins = _get_imports_by_origin(star).drop("items")
    shares = origins.withColumn(
        "all_usd", roll_up(origins, [], ["cif_usd"]).scalar()
    ).selectExpr(
        "pais_origen",
        "cif_usd",
        f"{percentage('cif_usd', 'all_usd')} AS participacion_pct",
    )
    return _get_top_n(shares, "cif_usd", ["pais_origen"], top).drop("cif_usd")


def top_origins_monthly(star: Star, top: int = 5) -> DataFrame:
    """Return monthly CIF value of IMPORTACION rows (case-sensitive) for :func:`top_origins`."""
    # Both uses of these totals read the same shuffle, so the rows are scanned once.
    monthly = star.totals(
        ["pais_origen", "anio_mes", "operacion", "es_importacion"], ["cif_usd"]
    )
    origins = roll_up(monthly.where("es_importacion"), ["pais_origen"], ["cif_usd"])
    top_countries = _get_top_n(origins, "cif_usd", ["pais_origen"], top)
    return (
        monthly.where(col("operacion") == IMPORT)
        .join(broadcast(top_countries), "pais_origen", "left_semi")
        .selectExpr("anio_mes", "pais_origen", _CIF_MILLIONS)
        .orderBy("pais_origen", asc_nulls_last("anio_mes"))
    )


def average_ticket(star: Star, min_items: int = 1000, top: int = TOP_N) -> DataFrame:
    """Return the top origins by rounded CIF value per import item, counting null-valued items."""
    averages = (
        _get_imports_by_origin(star)
        .where(col("items") >= min_items)
        .selectExpr(
            "pais_origen",
            "items",
            f"{ratio('cif_usd', 'items', 2)} AS cif_promedio_item",
        )
    )
    return _get_top_n(averages, "cif_promedio_item", ["pais_origen"], top)


def top_tariff_codes(star: Star, top: int = TOP_N) -> DataFrame:
    """Return the top tariff codes by unrounded CIF value."""
    return _get_top_products(star, "cif_usd", top).selectExpr(
        *_PRODUCT_ATTRIBUTES, _CIF_MILLIONS
    )


def top_sectors(star: Star, top: int = TOP_N) -> DataFrame:
    """Return the top product sectors by rounded CIF value."""
    sectors = _get_sector_totals(star, ["cif_usd", "items"]).selectExpr(
        "rubro", _CIF_MILLIONS, "items"
    )
    return _get_top_n(sectors, "cif_millones", ["rubro"], top)


def heaviest_products(star: Star, top: int = TOP_N) -> DataFrame:
    """Return the top tariff codes by unrounded net weight, reported in tonnes."""
    tonnes_expr = f"{in_thousands('kilo_neto', 1)} AS toneladas"
    return _get_top_products(star, "kilo_neto", top).selectExpr(
        *_PRODUCT_ATTRIBUTES, tonnes_expr
    )


def price_per_kilo(star: Star, threshold_kg: int = 1000, top: int = TOP_N) -> DataFrame:
    """Return the top sectors by rounded CIF value per net kilo, of those over ``threshold_kg``."""
    prices = (
        _get_sector_totals(star, ["cif_usd", "kilo_neto"])
        .where(col("kilo_neto") > threshold_kg)
        .selectExpr("rubro", f"{ratio('cif_usd', 'kilo_neto', 2)} AS usd_por_kilo")
    )
    return _get_top_n(prices, "usd_por_kilo", ["rubro"], top)


def frequent_products(star: Star, top: int = TOP_N) -> DataFrame:
    """Return the top tariff codes by item count."""
    return _get_top_products(star, "items", top)


def operation_totals(star: Star) -> DataFrame:
    """Return item count and value per operation, in descending order of item count."""
    totals = star.totals(["operacion"], ["items", "fob_usd", "cif_usd"])
    return _sort_by_item_count(
        totals.selectExpr("operacion", "items", _FOB_MILLIONS, _CIF_MILLIONS)
    )


def top_offices(star: Star, top: int = TOP_N) -> DataFrame:
    """Return the top customs offices by item count."""
    offices = summaries.by_office(star).selectExpr("aduana", "items", _CIF_MILLIONS)
    return _get_top_n(offices, "items", ["aduana"], top)


def channel_totals(star: Star) -> DataFrame:
    """Return item count and value per inspection channel, in descending order of item count."""
    totals = star.totals(["canal"], ["items", "cif_usd"])
    return _sort_by_item_count(totals.selectExpr("canal", "items", _CIF_MILLIONS))


def transport_totals(star: Star) -> DataFrame:
    """Return item count and gross weight per transport mode, in descending order of item count."""
    weight_expr = f"{in_millions('kilo_bruto', 1)} AS kilo_bruto_millones"
    totals = star.totals(["medio_transporte"], ["items", "kilo_bruto"])
    return _sort_by_item_count(
        totals.selectExpr("medio_transporte", "items", weight_expr)
    )


def logistics_cost(star: Star) -> DataFrame:
    """Return monthly freight and insurance cost with FOB and CIF value; null months sort last."""
    logistics_expr = f"{in_millions('logistica_usd')} AS logistica_millones"
    return (
        summaries.cif_vs_fob(star)
        .selectExpr(
            "anio_mes", _FOB_MILLIONS, _CIF_MILLIONS, logistics_expr, "ratio_cif_fob"
        )
        .orderBy(asc_nulls_last("anio_mes"))
    )


def subitems_per_item(star: Star) -> DataFrame:
    """Return the mean sub-item count of items that have sub-items, including null item keys."""
    per_item = star.rows(SUBITEM_FACT, ITEM.grain).groupBy(*ITEM.grain).count()
    totals = per_item.selectExpr("sum(count) AS subitems", "count(*) AS items")
    return totals.selectExpr(f"{ratio('subitems', 'items', 2)} AS subitems_por_item")


def top_quantities(star: Star, top: int = TOP_N) -> DataFrame:
    """Return the top tariff codes by rounded total sub-item quantity, regardless of unit."""
    quantities = star.totals(
        _PRODUCT_ATTRIBUTES, ["cantidad", "subitems"], SUBITEM_FACT
    ).selectExpr(
        *_PRODUCT_ATTRIBUTES,
        f"{round_amount('cantidad', 0)} AS cantidad_total",
        "subitems",
    )
    return _get_top_n(quantities, "cantidad_total", ["posicion_ncm"], top)


def top_unit_prices(
    star: Star, top: int = TOP_N, description_length: int = 50
) -> DataFrame:
    """Return the top sub-items by unit price, with descriptions truncated for reporting."""
    description = substring("desc_subitem", 1, description_length).alias("descripcion")
    priced_subitems = (
        star.rows(SUBITEM_FACT, [*SUBITEM.grain, "desc_subitem", "precio_unitario"])
        .where("precio_unitario IS NOT NULL")
        .select(*SUBITEM.grain, description, "precio_unitario")
    )
    return _get_top_n(
        priced_subitems, "precio_unitario", [*SUBITEM.grain, "descripcion"], top
    )


def top_brands(star: Star, top: int = TOP_N) -> DataFrame:
    """Return the top brands by sub-item count, excluding the unknown brand."""
    totals = star.totals(["marca_subitem"], ["subitems"], SUBITEM_FACT).toDF(
        "marca", "subitems"
    )
    return _get_top_n(
        totals.where(col("marca") != UNKNOWN_NAME), "subitems", ["marca"], top
    )


def standard_analyses(
    year: int = DEFAULT_YEAR,
) -> dict[str, Callable[[Star], DataFrame]]:
    """Return the annual report's analysis functions, keyed by report code."""
    return {
        "T1": partial(monthly_imports, year=year),
        "T2": partial(quarterly_imports, year=year),
        "T3": partial(extreme_months, year=year),
        "T4": partial(monthly_items, year=year),
        "T5": mean_clearance_days,
        "G1": top_origins,
        "G2": top_destinations,
        "G3": origin_shares,
        "G4": top_origins_monthly,
        "G5": average_ticket,
        "P1": top_tariff_codes,
        "P2": top_sectors,
        "P3": heaviest_products,
        "P4": price_per_kilo,
        "P5": frequent_products,
        "O1": operation_totals,
        "O2": top_offices,
        "O3": channel_totals,
        "O4": transport_totals,
        "O5": logistics_cost,
        "S1": subitems_per_item,
        "S2": top_quantities,
        "S3": top_unit_prices,
        "S4": top_brands,
    }


def _get_monthly_totals(star: Star, year: int, measure: str) -> DataFrame:
    totals = star.totals(["anio", "anio_mes", "operacion"], [measure])
    return totals.where(col("anio") == year).drop("anio")


def _get_monthly_imports(star: Star, year: int) -> DataFrame:
    return _get_monthly_totals(star, year, "cif_usd").where(col("operacion") == IMPORT)


def _get_imports_by_origin(star: Star) -> DataFrame:
    totals = star.totals(["pais_origen", "es_importacion"], ["items", "cif_usd"])
    return totals.where("es_importacion")


def _get_sector_totals(star: Star, measures: list[str]) -> DataFrame:
    return roll_up(star.totals(_PRODUCT_ATTRIBUTES, measures), ["rubro"], measures)


def _get_top_products(star: Star, measure: str, top: int) -> DataFrame:
    return _get_top_n(
        star.totals(_PRODUCT_ATTRIBUTES, [measure]), measure, ["posicion_ncm"], top
    )


def _get_top_n(
    df: DataFrame, measure: str, tiebreakers: list[str], top: int
) -> DataFrame:
    return df.orderBy(
        desc_nulls_first(measure), *map(asc_nulls_last, tiebreakers)
    ).limit(top)


def _sort_by_item_count(df: DataFrame) -> DataFrame:
    return df.orderBy(desc("items"), df.columns[0])
