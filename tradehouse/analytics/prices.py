"""Outlier-robust import prices per kilo by tariff code, and detection of undervalued items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop

from tradehouse.functions.attributes import operation_flags
from tradehouse.functions.literals import text
from tradehouse.model.feed import ITEM
from tradehouse.model.star import UNKNOWN_CODE
from tradehouse.operators.lookup import lookup_join
from tradehouse.runtime import drop_materialized, materialize

ITEM_COLUMNS = ("operacion", "posicion", "imponible_usd", "kilo_neto")

_IS_PRICED_IMPORT = f"""{operation_flags("operacion")["es_importacion"]}
    AND imponible_usd > 0 AND kilo_neto > 0 AND posicion != {text(UNKNOWN_CODE)}"""

# Added to the outlier threshold so floating-point error never marks identical prices as outliers.
_EPSILON = 1e-6


def compute_trimmed_price_per_kilo(
    items: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each tariff code's geometric mean import price per kilo after sigma clipping.

    Each iteration drops items whose log price is more than ``num_stddevs`` standard deviations
    from the mean of the remaining items, until no outliers are left. ``rounds`` counts the
    iterations that dropped items.

    Only the remaining prices of codes that have not converged are carried forward, so each
    iteration reads less data than the previous one.
    """
    if num_stddevs < 1:
        raise ValueError(
            "below one standard deviation a pass could discard all items of a code"
        )
    threshold = col("deviation") * num_stddevs + _EPSILON
    lower_bound = col("mean") - threshold
    upper_bound = col("mean") + threshold
    has_outliers = (col("smallest") < lower_bound) | (col("largest") > upper_bound)

    log_prices = materialize(_compute_log_prices(items), "log-prices")
    initial_stats = _compute_price_stats(log_prices, ["posicion"]).selectExpr(
        "*", "kept AS items", "0 AS rounds"
    )
    stats = materialize(initial_stats, "price-state")
    while not stats.where(has_outliers).isEmpty():
        previous_dfs = log_prices, stats
        inliers = (
            lookup_join(
                log_prices.select("posicion", "log_price"),
                stats.where(has_outliers),
                "posicion",
            )
            .where(col("log_price").between(lower_bound, upper_bound))
            .selectExpr("posicion", "items", "rounds + 1 AS rounds", "log_price")
        )
        log_prices = materialize(inliers, "log-prices")
        updated_stats = _compute_price_stats(
            log_prices, ["posicion", "items", "rounds"]
        )
        stats = materialize(
            stats.where(~has_outliers).unionByName(updated_stats), "price-state"
        )
        drop_materialized(*previous_dfs)
    drop_materialized(log_prices)
    return stats.selectExpr(
        "posicion", "items", "kept", "rounds", "exp(mean) AS usd_por_kilo"
    )


def find_undervalued_imports(
    items: DataFrame, prices: DataFrame, threshold: float = 0.25
) -> DataFrame:
    """Find import items declared below ``threshold`` times the reference value for their weight.

    ``prices`` is the output of :func:`compute_trimmed_price_per_kilo`. ``taxes_at_risk_usd`` is the
    additional tax owed at the reference value, assuming taxes are proportional to value.
    """
    reference_prices = prices.selectExpr("posicion", "usd_por_kilo")
    return (
        lookup_join(
            items.where(_IS_PRICED_IMPORT), reference_prices, "posicion", how="inner"
        )
        .selectExpr("*", "kilo_neto * usd_por_kilo AS usual_cif_usd")
        .where(col("imponible_usd") < col("usual_cif_usd") * threshold)
        .selectExpr(
            *ITEM.grain,
            "posicion",
            "kilo_neto",
            "imponible_usd AS cif_usd",
            "usual_cif_usd",
            "total * (usual_cif_usd / imponible_usd - 1) AS taxes_at_risk_usd",
        )
    )


def _compute_log_prices(items: DataFrame) -> DataFrame:
    return items.where(_IS_PRICED_IMPORT).selectExpr(
        "posicion", "ln(double(imponible_usd) / double(kilo_neto)) AS log_price"
    )


def _compute_price_stats(log_prices: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute log price statistics. The min and max detect outliers without an extra pass."""
    return log_prices.groupBy(group_cols).agg(
        count("*").alias("kept"),
        avg("log_price").alias("mean"),
        stddev_pop("log_price").alias("deviation"),
        F.min("log_price").alias("smallest"),
        F.max("log_price").alias("largest"),
    )
