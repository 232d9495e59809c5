"""Item/sub-item reconciliation and year-over-year comparisons.

Both sides are compared as aggregates per shared key, so duplicates never cause join fan-out and
partial aggregation reduces even a very large declaration to one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, nullif

from tradehouse.analytics.star import Star
from tradehouse.functions.amounts import percentage, add_and_round_to_cents
from tradehouse.model.feed import ITEM
from tradehouse.model.star import UNKNOWN_CODE
from tradehouse.operators.totals import roll_up, aggregate_measures

# Maximum allowed difference between the sub-item total and item FOB value, as a fraction of FOB.
RECONCILIATION_TOLERANCE = "0.01"


def reconcile_levels(items: DataFrame, subitems: DataFrame) -> DataFrame:
    """Report whether each declaration item has sub-items that sum to its FOB value."""
    key_columns = list(ITEM.grain)
    item_values = items.selectExpr(*key_columns, "true AS is_item", "fob_usd")
    # A sum at scale 7 could overflow, so cents and sub-cent remainders are summed separately.
    value_expr = "cantidad_subitem * precio_unitario"
    subitem_values = subitems.selectExpr(
        *key_columns,
        "false AS is_item",
        f"CAST({value_expr} AS decimal(32,2)) AS in_cents",
        f"CAST({value_expr} - in_cents AS decimal(7,7)) AS fraction",
    )
    difference_expr = "abs(try_cast(subitem_usd AS decimal(30,2)) - fob_usd)"
    status_expr = f"""CASE
        WHEN item_rows = 0 THEN 'no_item'
        WHEN subitem_rows = 0 THEN 'no_subitems'
        WHEN fob_usd IS NULL OR subitem_usd IS NULL THEN 'no_value'
        WHEN {difference_expr} <= abs(fob_usd) * {RECONCILIATION_TOLERANCE} THEN 'agrees'
        ELSE 'differs'
    END"""
    return (
        item_values.unionByName(subitem_values, allowMissingColumns=True)
        .dropna(subset=key_columns)
        .groupBy(key_columns)
        .agg(
            expr("count_if(is_item) AS item_rows"),
            expr("count_if(NOT is_item) AS subitem_rows"),
            expr("sum(fob_usd) AS fob_usd"),
            expr(
                f"{add_and_round_to_cents('sum(in_cents)', 'sum(fraction)')} AS subitem_usd"
            ),
        )
        .selectExpr("*", f"{status_expr} AS status")
    )


def summarize_declarations(items: DataFrame, subitems: DataFrame) -> DataFrame:
    """Return one row per declaration with its counts, value, taxes and clearance time."""
    item_totals = items.groupBy("despacho_cifrado").agg(
        count("*").alias("items"),
        count_distinct(nullif("posicion", lit(UNKNOWN_CODE))).alias("tariff_codes"),
        F.min("oficializacion").alias("filed"),
        F.max("cancelacion").alias("closed"),
        F.sum("imponible_usd").alias("cif_usd"),
        F.sum("total").alias("tributos_total"),
    )
    subitem_counts = subitems.groupBy("despacho_cifrado").agg(
        count("*").alias("subitems")
    )
    return (
        item_totals.join(subitem_counts, "despacho_cifrado", "full")
        .where("despacho_cifrado IS NOT NULL")
        .fillna(0, ["items", "subitems", "tariff_codes"])
        .selectExpr(
            "despacho_cifrado",
            "items",
            "subitems",
            "tariff_codes",
            "filed",
            "closed",
            "datediff(closed, filed) AS clearance_days",
            "cif_usd",
            "tributos_total",
        )
    )


def compare_tariff_years(
    star: Star, prior_items: DataFrame, prior_products: DataFrame
) -> DataFrame:
    """Compare totals per tariff code in ``star`` with those in a prior-year item fact table.

    The prior warehouse may have integrity issues: a product key with multiple codes maps to the
    smallest, and a key with no code maps to the unknown code.
    """
    measures = ["items", "cif_usd"]
    code_lookup = prior_products.groupBy("producto_sk").agg(
        F.min("posicion_ncm").alias("posicion_ncm")
    )
    totals_by_key = aggregate_measures(prior_items, ["producto_sk"], measures)
    totals_with_codes = totals_by_key.join(code_lookup, "producto_sk", "left").fillna(
        UNKNOWN_CODE, "posicion_ncm"
    )
    prior_totals = roll_up(
        totals_with_codes, ["posicion_ncm"], measures
    ).withColumnsRenamed({measure: f"prior_{measure}" for measure in measures})
    return (
        star.totals(["posicion_ncm"], measures)
        .join(prior_totals, "posicion_ncm", "full")
        .fillna(0, ["items", "prior_items"])
        .selectExpr(
            "posicion_ncm",
            "items",
            "prior_items",
            "cif_usd",
            "prior_cif_usd",
            f"{percentage('cif_usd - prior_cif_usd', 'prior_cif_usd')} AS change_pct",
        )
    )
