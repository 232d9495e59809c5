"""Jobs that each build a view or aggregate and register it in the session for SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehouse.model.feed import ITEM
from tradehouse.model.star import ITEM_FACT
from tradehouse.plans.reporting import publish_views, store_aggregates
from tradehouse.queries.workspace import (
    build_feed_star,
    create_scratch_warehouse,
    build_stored_star,
)


def item_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a denormalized view of item facts and their dimensions for reporting tools."""
    publish_views(build_stored_star(spark, folder, ITEM_FACT), ["vw_item"])
    return spark.table("vw_item")


def monthly_trend_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a non-materialized view of value, taxes and weight by month and operation."""
    return _build_view(spark, folder, "vw_evolucion_mensual")


def import_origins_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view of imports by origin country."""
    return _build_view(spark, folder, "vw_importaciones_pais")


def products_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a non-materialized view of value and weight by tariff code."""
    return _build_view(spark, folder, "vw_top_productos")


def office_volume_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view of trade volume by customs office."""
    return _build_view(spark, folder, "vw_aduana_volumen")


def cif_against_fob_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view of CIF value, FOB value, freight and insurance by month."""
    return _build_view(spark, folder, "vw_cif_vs_fob")


def operation_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly totals by operation, and publish the monthly trend view."""
    return _build_aggregate(
        spark, folder, "agg_mensual_operacion", "vw_evolucion_mensual"
    )


def origin_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Store totals by origin country, month and operation."""
    return _build_aggregate(spark, folder, "agg_pais_mensual")


def product_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Store totals by tariff code, and publish the product view."""
    return _build_aggregate(spark, folder, "agg_producto", "vw_top_productos")


def office_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Store totals by customs office and month."""
    return _build_aggregate(spark, folder, "agg_aduana_mensual")


def _build_view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    publish_views(build_feed_star(spark, folder, ITEM), [name])
    return spark.table(name)


def _build_aggregate(
    spark: SparkSession, folder: str, name: str, *view_names: str
) -> DataFrame:
    star = build_feed_star(spark, folder, ITEM)
    store_aggregates(create_scratch_warehouse(spark), star, [name])
    publish_views(star, view_names)
    return spark.table(name)
