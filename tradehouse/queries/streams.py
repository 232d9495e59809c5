"""Streaming jobs that process all available landed data and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehouse.analytics.star import StoredStar
from tradehouse.model.feed import ITEM, LEVELS, Level
from tradehouse.plans.star_load import validate_star
from tradehouse.queries.workspace import create_scratch_warehouse
from tradehouse.runtime import map_concurrently
from tradehouse.sources.landed import LandedTables
from tradehouse.streaming.office_totals import OFFICE_TOTALS, start_office_totals
from tradehouse.streaming.open_items import get_backlog, start_open_items
from tradehouse.streaming.staging import build_lateness_report, start_staging_load
from tradehouse.streaming.star import start_star_load


def streamed_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stream items and sub-items into staging and count undated and late rows per file."""
    landed = LandedTables(spark, folder)
    warehouse = create_scratch_warehouse(spark)

    def load_level(level: Level) -> None:
        start_staging_load(
            warehouse, landed.raw_stream(level), level
        ).awaitTermination()

    map_concurrently(spark, load_level, LEVELS)
    return build_lateness_report(warehouse)


def streamed_office_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Run a streaming aggregation of value and taxes by month, office and operation."""
    warehouse = create_scratch_warehouse(spark)
    start_office_totals(
        warehouse, LandedTables(spark, folder).raw_stream(ITEM)
    ).awaitTermination()
    return warehouse.read(OFFICE_TOTALS)


def streamed_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return items with no close-out record and their days open as of year end."""
    warehouse = create_scratch_warehouse(spark)
    start_open_items(
        warehouse, LandedTables(spark, folder).raw_stream(ITEM)
    ).awaitTermination()
    return get_backlog(warehouse)


def streamed_star(spark: SparkSession, folder: str) -> DataFrame:
    """Stream items into a star schema, validate its keys and aggregate by tariff code and brand."""
    warehouse = create_scratch_warehouse(spark)
    start_star_load(
        warehouse, LandedTables(spark, folder).raw_stream(ITEM)
    ).awaitTermination()
    validate_star(warehouse)
    return StoredStar(warehouse).totals(["posicion_ncm", "marca"], ["items", "cif_usd"])
