"""Jobs that build dimension and fact tables from scratch or merge into prior-year tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehouse.model import star
from tradehouse.model.feed import ITEM, LEVELS
from tradehouse.model.star import Dimension, Fact
from tradehouse.operators.dimensions import build_dimension_table, extract_raw_members
from tradehouse.operators.facts import with_business_keys
from tradehouse.operators.keys import assign_keys
from tradehouse.plans.dimension_merge import (
    STACKED_CODES,
    merge_dimension,
    merge_stacked_codes,
)
from tradehouse.queries.workspace import create_scratch_warehouse, build_stored_star
from tradehouse.sources.landed import LandedTables


def dates(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from the filing and close-out dates of items and sub-items."""
    return _build_dimension(spark, folder, star.DATE)


def operations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the operation dimension with import and export flags."""
    return _build_dimension(spark, folder, star.OPERATION)


def procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customs procedure dimension, using the minimum regime value as the description."""
    return _build_dimension(spark, folder, star.PROCEDURE)


def countries(spark: SparkSession, folder: str) -> DataFrame:
    """Build the country dimension from the origins and destinations of items and sub-items."""
    return _build_dimension(spark, folder, star.COUNTRY)


def products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with one consistent sector and description per tariff code."""
    return _build_dimension(spark, folder, star.PRODUCT)


def brands(spark: SparkSession, folder: str) -> DataFrame:
    """Build the brand dimension from items and sub-items.

    Brands are free text, so cardinality grows with the data.
    """
    return _build_dimension(spark, folder, star.BRAND)


def code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Union the regime, office, transport mode, channel, unit and trade agreement dimensions."""
    members_df = _load_members(spark, folder, *star.CODE_LISTS)
    return assign_keys(members_df).selectExpr("dim_name", "sk", "clave")


def item_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dimensions and item fact table; return the facts with their business keys."""
    return _build_fact_with_business_keys(spark, folder, star.ITEM_FACT)


def subitem_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dimensions and sub-item fact table; return the facts with their business keys."""
    return _build_fact_with_business_keys(spark, folder, star.SUBITEM_FACT)


def merged_products(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new tariff codes into the prior-year product dimension."""
    return _build_merged_dimension(spark, folder, star.PRODUCT)


def merged_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new brands into the prior-year brand dimension."""
    return _build_merged_dimension(spark, folder, star.BRAND)


def merged_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new dates, countries and codes into the ten small prior-year dimensions."""
    warehouse = create_scratch_warehouse(spark)
    existing_df = warehouse.replace(
        STACKED_CODES, LandedTables(spark, folder).prior(STACKED_CODES)
    )
    new_df = merge_stacked_codes(
        warehouse, _load_members(spark, folder, *star.SMALL_DIMENSIONS)
    )
    return _union_existing_and_new(existing_df, new_df, "sk")


def _load_members(
    spark: SparkSession, folder: str, *dimensions: Dimension
) -> DataFrame:
    levels = (
        LEVELS if any(dimension.fed_by_subitems for dimension in dimensions) else [ITEM]
    )
    return extract_raw_members(
        LandedTables(spark, folder).raw_levels(*levels), dimensions
    )


def _build_dimension(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    return build_dimension_table(
        assign_keys(_load_members(spark, folder, dimension)), dimension
    )


def _build_fact_with_business_keys(
    spark: SparkSession, folder: str, fact: Fact
) -> DataFrame:
    stored_star = build_stored_star(spark, folder, fact)
    return with_business_keys(fact, stored_star.facts(fact), stored_star.dimensions())


def _build_merged_dimension(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    existing_df = warehouse.replace(
        dimension.table, LandedTables(spark, folder).prior(dimension.table)
    )
    new_df = merge_dimension(
        warehouse, dimension, _load_members(spark, folder, dimension)
    )
    return _union_existing_and_new(existing_df, new_df, dimension.key)


def _union_existing_and_new(
    stored: DataFrame, new_df: DataFrame, key: str
) -> DataFrame:
    """Union existing and new rows, adding ``is_new`` and the pre-merge key as ``stored_sk``."""
    return stored.selectExpr("*", "false AS is_new", f"{key} AS stored_sk").unionByName(
        new_df.selectExpr("*", "true AS is_new", "bigint(NULL) AS stored_sk")
    )
