"""Analyses outside the standard report: reconciliation, estimates, brand clustering and ML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehouse.analytics import brands, comparisons, cube, estimates, partners, prices
from tradehouse.learning import clearance_days, red_channel, sectors
from tradehouse.model.feed import ITEM
from tradehouse.model.star import ITEM_FACT, PRODUCT
from tradehouse.queries.workspace import build_feed_star, items, read_subitems
from tradehouse.sources.landed import LandedTables


def level_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find items without sub-items, orphan sub-items and FOB mismatches between the two levels."""
    return comparisons.reconcile_levels(
        items(spark, folder, *ITEM.grain, "fob_usd"),
        read_subitems(
            spark, folder, *ITEM.grain, "cantidad_subitem", "precio_unitario"
        ),
    )


def declarations(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate items and sub-items to one row per customs declaration."""
    item_columns = (
        "posicion",
        "oficializacion",
        "cancelacion",
        "imponible_usd",
        "total",
    )
    return comparisons.summarize_declarations(
        items(spark, folder, "despacho_cifrado", *item_columns),
        read_subitems(spark, folder, "despacho_cifrado"),
    )


def trade_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube over month, operation, origin and sector for dashboard drill-down."""
    products_df = build_feed_star(spark, folder, ITEM).totals(
        ["posicion_ncm", "rubro"], ["items"]
    )
    return cube.build_trade_cube(items(spark, folder, *cube.ITEM_COLUMNS), products_df)


def tariff_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare trade by tariff code between the current-year feed and the prior-year warehouse."""
    landed = LandedTables(spark, folder)
    return comparisons.compare_tariff_years(
        build_feed_star(spark, folder, ITEM),
        landed.prior(ITEM_FACT.table),
        landed.prior(PRODUCT.table),
    )


def trade_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exports minus imports for each partner country."""
    return partners.compute_trade_balance(build_feed_star(spark, folder, ITEM))


def origin_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top origin country's share of imports for each tariff code."""
    return partners.compute_origin_dependence(build_feed_star(spark, folder, ITEM))


def effective_tax_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute effective import duty and tax rates by trade agreement and origin."""
    return partners.compute_effective_tax_rates(build_feed_star(spark, folder, ITEM))


def monthly_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly distinct counts of declarations, items and brands from sub-items."""
    subitems_df = read_subitems(
        spark, folder, *ITEM.grain, "oficializacion", "marca_subitem"
    )
    return estimates.estimate_monthly_distinct_counts(subitems_df)


def clearance_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median and tail clearance times by customs office and inspection channel."""
    items_df = items(spark, folder, "aduana", "canal", "oficializacion", "cancelacion")
    return estimates.compute_clearance_percentiles(items_df)


def unit_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate typical unit price ranges by tariff code and unit to benchmark declared values."""
    subitems_df = read_subitems(
        spark, folder, "posicion", "unidad_medida", "precio_unitario"
    )
    return estimates.estimate_unit_price_bands(subitems_df)


def brand_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster spelling variants of each free-text brand under a canonical name."""
    return brands.cluster_brand_spellings(
        items(spark, folder, "marca_item"),
        read_subitems(spark, folder, "marca_subitem"),
    )


def trimmed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the import price per kilogram for each tariff code, excluding outliers."""
    return prices.compute_trimmed_price_per_kilo(
        items(spark, folder, *prices.ITEM_COLUMNS)
    )


def undervalued_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Find import items far below their tariff code's trimmed price, with the tax at risk."""
    items_df = items(spark, folder, *ITEM.grain, *prices.ITEM_COLUMNS, "total")
    return prices.find_undervalued_imports(items_df, trimmed_prices(spark, folder))


def red_channel_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of a red-channel inspection for the last quarter's items."""
    return red_channel.score_red_channel(
        items(spark, folder, *red_channel.ITEM_COLUMNS)
    )


def clearance_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted days to close-out for the last quarter's items."""
    return clearance_days.predict_clearance_days(
        items(spark, folder, *clearance_days.ITEM_COLUMNS)
    )


def sector_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict sectors for the last quarter's items from their descriptions."""
    return sectors.predict_sectors(items(spark, folder, *sectors.ITEM_COLUMNS))
