"""Data quality checks for the prior-year warehouse and the current-year feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehouse.analytics import plausibility
from tradehouse.model.feed import ITEM
from tradehouse.operators import constraints, feed_audits
from tradehouse.queries.workspace import items
from tradehouse.sources.landed import LandedTables


def unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check uniqueness of the 14 primary keys and 11 business keys in the prior-year warehouse."""
    landed = LandedTables(spark, folder)
    return constraints.unique_keys(landed.prior_member_keys(), landed.prior_facts())


def foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity of the 25 foreign keys in the prior-year fact tables."""
    landed = LandedTables(spark, folder)
    return constraints.foreign_keys(landed.prior_member_keys(), landed.prior_facts())


def grain_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate items and sub-items, which inflate every total."""
    return feed_audits.find_grain_duplicates(LandedTables(spark, folder).raw_levels())


def unknown_members(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows that resolve to the unknown member, by foreign key and cause."""
    return feed_audits.count_unknown_references(
        LandedTables(spark, folder).raw_levels()
    )


def implausible_items(spark: SparkSession, folder: str) -> DataFrame:
    """Count items with inconsistent values, taxes, weights or dates in each monthly file."""
    return plausibility.count_rule_failures(LandedTables(spark, folder).cleaned(ITEM))


def sector_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find tariff codes with multiple sectors and flag where the dimension uses a minority one."""
    return plausibility.find_sector_conflicts(items(spark, folder, "posicion", "rubro"))
