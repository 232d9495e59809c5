"""Entry points that run each standard analysis directly on the landed tables.

No warehouse is built: each analysis reads and cleans only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehouse.analytics import analyses
from tradehouse.model.feed import ITEM, SUBITEM
from tradehouse.queries.workspace import build_feed_star


def monthly_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year's import CIF value by month."""
    return analyses.monthly_imports(build_feed_star(spark, folder, ITEM))


def quarterly_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year's import CIF value by quarter."""
    return analyses.quarterly_imports(build_feed_star(spark, folder, ITEM))


def extreme_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months of the year with the highest and lowest imports."""
    return analyses.extreme_months(build_feed_star(spark, folder, ITEM))


def monthly_items(spark: SparkSession, folder: str) -> DataFrame:
    """Count the year's item rows by month and operation."""
    return analyses.monthly_items(build_feed_star(spark, folder, ITEM))


def mean_clearance_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean number of days from filing to close-out."""
    return analyses.mean_clearance_days(build_feed_star(spark, folder, ITEM))


def top_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 origin countries by import CIF value."""
    return analyses.top_origins(build_feed_star(spark, folder, ITEM))


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 destination countries by export FOB value."""
    return analyses.top_destinations(build_feed_star(spark, folder, ITEM))


def origin_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of total import CIF value for each of the top 10 origin countries."""
    return analyses.origin_shares(build_feed_star(spark, folder, ITEM))


def top_origins_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return a monthly breakdown of the top 5 origin countries."""
    return analyses.top_origins_monthly(build_feed_star(spark, folder, ITEM))


def average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Rank origin countries with at least 1000 import items by average CIF value per item."""
    return analyses.average_ticket(build_feed_star(spark, folder, ITEM))


def top_tariff_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 tariff codes by CIF value."""
    return analyses.top_tariff_codes(build_feed_star(spark, folder, ITEM))


def top_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 product sectors by CIF value."""
    return analyses.top_sectors(build_feed_star(spark, folder, ITEM))


def heaviest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 tariff codes by net weight."""
    return analyses.heaviest_products(build_feed_star(spark, folder, ITEM))


def price_per_kilo(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 sectors by implied price per kilogram."""
    return analyses.price_per_kilo(build_feed_star(spark, folder, ITEM))


def frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most frequently declared tariff codes."""
    return analyses.frequent_products(build_feed_star(spark, folder, ITEM))


def operation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and total values for imports, exports and other operations."""
    return analyses.operation_totals(build_feed_star(spark, folder, ITEM))


def top_offices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 customs offices by item count."""
    return analyses.top_offices(build_feed_star(spark, folder, ITEM))


def channel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return item count and value by inspection channel."""
    return analyses.channel_totals(build_feed_star(spark, folder, ITEM))


def transport_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return item count and gross weight by transport mode."""
    return analyses.transport_totals(build_feed_star(spark, folder, ITEM))


def logistics_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return logistics cost and the CIF-to-FOB ratio by month."""
    return analyses.logistics_cost(build_feed_star(spark, folder, ITEM))


def subitems_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average number of sub-items per item."""
    return analyses.subitems_per_item(build_feed_star(spark, folder, SUBITEM))


def top_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 tariff codes by total sub-item quantity."""
    return analyses.top_quantities(build_feed_star(spark, folder, ITEM, SUBITEM))


def top_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 sub-items by unit price."""
    return analyses.top_unit_prices(build_feed_star(spark, folder, SUBITEM))


def top_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 brands by sub-item count."""
    return analyses.top_brands(build_feed_star(spark, folder, SUBITEM))
