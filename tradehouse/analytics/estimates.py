"""Single-pass distinct counts and percentiles using mergeable sketches and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tradehouse.functions.attributes import month_start, coalesce_to_unknown, year_month
from tradehouse.functions.literals import text
from tradehouse.model.star import ITEM_FACT, SUBITEM_FACT, UNKNOWN_CODE, UNKNOWN_NAME

# 2^16 HyperLogLog registers give a 0.4% standard error and are near-exact at low cardinality.
_HLL_PRECISION = 16
# The KLL sketch is exact up to this many values, with a rank error of about 0.15% beyond that.
_KLL_SIZE = 2000


def estimate_monthly_distinct_counts(subitems: DataFrame) -> DataFrame:
    """Estimate distinct declarations, items and known brands in sub-items per filing month."""
    distinct_exprs = {
        "declarations": "despacho_cifrado",
        "items": "xxhash64(despacho_cifrado, despacho_cifrado IS NULL, item)",
        "brands": f"nullif(marca_subitem, {text(UNKNOWN_NAME)})",
    }
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg({expr}, {_HLL_PRECISION})) AS {name}"
        )
        for name, expr in distinct_exprs.items()
    )
    return (
        subitems.groupBy(F.expr(f"{month_start('oficializacion')} AS month"))
        .agg(count("*").alias("subitems"), *estimates)
        .selectExpr(f"{year_month('month')} AS anio_mes", "subitems", *distinct_exprs)
    )


def compute_clearance_percentiles(items: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 clearance time in days per customs office and inspection channel.

    Durations are whole days, so each group's histogram stays small regardless of its item count.
    This makes exact percentiles cheaper than a sketch.
    """
    group_cols = ["aduana", "canal"]
    histogram = (
        items.selectExpr(
            *(
                f"{coalesce_to_unknown(ITEM_FACT.role(name))} AS {name}"
                for name in group_cols
            ),
            "datediff(cancelacion, oficializacion) AS span",
        )
        .groupBy(*group_cols, "span")
        .agg(count("span").alias("items"))
        .where("items > 0")
    )
    window = Window.partitionBy(*group_cols)
    cumulative_df = histogram.withColumns(
        {
            "up_to": F.sum("items").over(window.orderBy("span")),
            "of": F.sum("items").over(window),
        }
    )
    percentiles = (
        f"min(IF(up_to * 100 >= of * {p}, span, NULL)) AS p{p}_days"
        for p in (50, 90, 99)
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("items").alias("items"), *map(F.expr, percentiles)
    )


def estimate_unit_price_bands(subitems: DataFrame) -> DataFrame:
    """Return min, max and approximate quartiles of positive unit prices per tariff code and unit.

    Prices are scaled by 10,000 and sketched as integers, so each quartile exactly matches a
    declared price. A sketch of doubles cannot guarantee that.
    """
    priced_df = subitems.where(
        f"precio_unitario > 0 AND posicion != {text(UNKNOWN_CODE)}"
    ).selectExpr(
        "posicion",
        f"{coalesce_to_unknown(SUBITEM_FACT.role('unidad_medida'))} AS unidad_medida",
        "bigint(precio_unitario * 10000) AS price",
    )
    sketch = f"kll_sketch_agg_bigint(price, {_KLL_SIZE})"
    bands = priced_df.groupBy("posicion", "unidad_medida").agg(
        count("*").alias("subitems"),
        F.min("price").alias("lowest"),
        F.expr(
            f"kll_sketch_get_quantile_bigint({sketch}, array(0.25D, 0.5D, 0.75D)) AS quartiles"
        ),
        F.max("price").alias("highest"),
    )
    price_exprs = {
        "min_price": "lowest",
        "p25_price": "quartiles[0]",
        "p50_price": "quartiles[1]",
        "p75_price": "quartiles[2]",
        "max_price": "highest",
    }
    return bands.selectExpr(
        "posicion",
        "unidad_medida",
        "subitems",
        *(
            f"CAST({expr} * 0.0001 AS decimal(18,4)) AS {name}"
            for name, expr in price_exprs.items()
        ),
    )
