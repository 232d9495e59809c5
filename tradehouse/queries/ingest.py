"""Jobs that ingest and clean the raw feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from tradehouse.model.feed import ITEM, LEVELS, MONTHS, SUBITEM, Level
from tradehouse.operators.cleaning import clean, profile_cleaning_losses
from tradehouse.operators.tables import union_all
from tradehouse.plans.staging import log_rejected_records
from tradehouse.runtime import materialize
from tradehouse.sources.landed import LandedTables
from tradehouse.sources.monthly_feed import MonthlyFeed


def scan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the year's item files as strings, logging and skipping records with extra fields."""
    return _scan(spark, folder, ITEM)


def scan_subitems(spark: SparkSession, folder: str) -> DataFrame:
    """Read the year's sub-item files as strings, logging and skipping records with extra fields."""
    return _scan(spark, folder, SUBITEM)


def ragged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return records with too many or too few fields, so the data provider can correct them."""
    return _open_feed(spark, folder).ragged_records()


def month_files(
    spark: SparkSession,
    folder: str,
    months: Iterable[str] = ("enero", "Agosto", "NOVIEMBRE"),
) -> DataFrame:
    """Report missing files and per-file row counts for the given months."""
    feed = _open_feed(spark, folder, months)
    feed.warn_of_missing_files()
    return feed.kept_counts()


def first_rows(spark: SparkSession, folder: str, rows_per_file: int = 100) -> DataFrame:
    """Return the identifying columns of each file's first rows, as read by a trial load."""
    feed = _open_feed(spark, folder).head(rows_per_file)
    columns = ["despacho_cifrado", "item", "oficializacion", "posicion"]
    cleaned_df = union_all(
        clean(feed.rows(level).select("file_path", "record_id", *columns), level)
        for level in LEVELS
    )
    row_no = row_number().over(Window.partitionBy("file_path").orderBy("record_id"))
    return cleaned_df.select("file_path", row_no.alias("row_no"), *columns)


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns that a load silently drops or leaves null due to schema drift in headers."""
    return _open_feed(spark, folder).header_drift()


def clean_items(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw items and cast them to their declared types."""
    return LandedTables(spark, folder).cleaned(ITEM)


def clean_subitems(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw sub-items and cast them to their declared types."""
    return LandedTables(spark, folder).cleaned(SUBITEM)


def cleaning_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values and values that failed to parse during cleaning, per column."""
    landed = LandedTables(spark, folder)
    return profile_cleaning_losses({level: landed.raw(level) for level in LEVELS})


def _open_feed(
    spark: SparkSession, folder: str, months: Iterable[str] = MONTHS
) -> MonthlyFeed:
    return MonthlyFeed.open(LandedTables(spark, folder).csv_records(), months=months)


def _scan(spark: SparkSession, folder: str, level: Level) -> DataFrame:
    """Log rejected records and return valid ones, materializing first to avoid parsing twice."""
    feed = MonthlyFeed.open(LandedTables(spark, folder).csv_records(), levels=[level])
    parsed_df = feed.split(level).selectExpr("is_rejected", "file_path", *level.columns)
    bronze_df = materialize(parsed_df, f"bronze-{level.name}")
    log_rejected_records(bronze_df.where("is_rejected"))
    return bronze_df.where("NOT is_rejected").drop("is_rejected")
