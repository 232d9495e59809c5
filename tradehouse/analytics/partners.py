"""Trade policy analyses: trade balance by partner, origin dependence and effective tax rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tradehouse.analytics.star import Star
from tradehouse.functions.amounts import percentage, round_amount


def compute_trade_balance(star: Star) -> DataFrame:
    """Compute exports minus imports per country, both at FOB value so they are comparable."""
    flows = star.totals(
        ["pais_origen", "pais_destino", "es_importacion", "es_exportacion"], ["fob_usd"]
    )

    def sum_fob_where(flag: str) -> str:
        return round_amount(f"nvl(sum(fob_usd) FILTER (WHERE {flag}), 0)", 2)

    return (
        flows.where("es_importacion OR es_exportacion")
        .groupBy(expr("IF(es_importacion, pais_origen, pais_destino) AS pais"))
        .agg(
            expr(f"{sum_fob_where('es_exportacion')} AS exports_usd"),
            expr(f"{sum_fob_where('es_importacion')} AS imports_usd"),
        )
        .selectExpr(
            "*", f"{round_amount('exports_usd - imports_usd', 2)} AS balance_usd"
        )
    )


def compute_origin_dependence(star: Star) -> DataFrame:
    """Compute the number of origins and the top origin's share per imported tariff code.

    Only origins with a positive CIF value are included. Ties are broken by name, ascending.
    """
    origin_totals = star.totals(
        ["posicion_ncm", "pais_origen", "es_importacion"], ["cif_usd"]
    )
    return (
        origin_totals.where("es_importacion AND cif_usd > 0")
        .groupBy("posicion_ncm")
        .agg(
            expr("count(*) AS origins"),
            expr(f"{round_amount('sum(cif_usd)', 2)} AS cif_usd"),
            expr("min_by(pais_origen, (-cif_usd, pais_origen)) AS main_origin"),
            expr("max(cif_usd) AS main_cif_usd"),
        )
        .selectExpr("*", f"{percentage('main_cif_usd', 'cif_usd')} AS main_share_pct")
    )


def compute_effective_tax_rates(star: Star) -> DataFrame:
    """Compute import duty and total taxes as a percentage of CIF, by agreement and origin.

    Each rate covers only items where both the tax and the CIF value are non-null. ``duty_items``
    and ``taxes_items`` count those items, out of the total in ``items``.
    """
    tax_measures = [
        f"{tax}_{suffix}"
        for tax in ("duty", "taxes")
        for suffix in ("items", "usd", "cif_usd")
    ]
    return (
        star.totals(
            ["acuerdo", "pais_origen", "es_importacion"], ["items", *tax_measures]
        )
        .where("es_importacion")
        .selectExpr(
            "* EXCEPT (es_importacion)",
            f"{percentage('duty_usd', 'duty_cif_usd')} AS duty_pct",
            f"{percentage('taxes_usd', 'taxes_cif_usd')} AS taxes_pct",
        )
    )
