"""Shared setup helpers for the job entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehouse.analytics.star import FeedStar, StoredStar
from tradehouse.model.feed import ITEM, SUBITEM, Level
from tradehouse.model.star import Fact
from tradehouse.plans.star_load import load_star
from tradehouse.runtime import scratch_folder
from tradehouse.sources.landed import LandedTables
from tradehouse.sources.warehouse import Warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def items(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read and clean the given columns of the landed items."""
    return LandedTables(spark, folder).cleaned(ITEM, columns)


def read_subitems(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read and clean the given columns of the landed sub-items."""
    return LandedTables(spark, folder).cleaned(SUBITEM, columns)


def build_feed_star(spark: SparkSession, folder: str, *levels: Level) -> FeedStar:
    """Expose the landed tables for the given levels as a star schema without writing any data."""
    return FeedStar(LandedTables(spark, folder).raw_levels(*levels))


def build_stored_star(spark: SparkSession, folder: str, *facts: Fact) -> StoredStar:
    """Load the item and sub-item dimensions and the given fact tables into a new warehouse."""
    return load_star(
        create_scratch_warehouse(spark), LandedTables(spark, folder).raw_levels(), facts
    )
