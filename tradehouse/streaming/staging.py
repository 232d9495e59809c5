"""Clean raw rows as they arrive and append them to the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from tradehouse.functions.literals import text
from tradehouse.model.feed import DEFAULT_YEAR, LEVELS, Level
from tradehouse.operators.cleaning import clean
from tradehouse.operators.tables import union_all
from tradehouse.plans.staging import STAGING_SCHEMAS
from tradehouse.sources.warehouse import Warehouse
from tradehouse.streaming.sink import PendingCommit, start_sink


def start_staging_load(
    warehouse: Warehouse, raw_df: DataFrame, level: Level, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends a level's cleaned rows to staging, never dropping late data."""
    table = level.staging_table
    warehouse.create_missing({table: STAGING_SCHEMAS[table]})
    file_path_sql = (
        "file_path" if "file_path" in raw_df.columns else f"{text(None)} AS file_path"
    )
    cleaned_df = clean(
        raw_df.selectExpr(*level.columns, "file_month", file_path_sql), level
    )

    def write_batch(batch_df: DataFrame) -> PendingCommit:
        return PendingCommit(append={table: warehouse.write(table, batch_df)})

    return start_sink(cleaned_df, warehouse, table, write_batch, every=every)


def build_lateness_report(warehouse: Warehouse, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count total, undated and late staged rows and sum the amount per level and file month.

    A row is late if it was filed before its ``file_month`` in ``year``.
    """
    is_late = f"""year(oficializacion) < {year}
        OR (year(oficializacion) = {year} AND month(oficializacion) < file_month)"""

    def summarize_level(level: Level) -> DataFrame:
        return (
            warehouse.read(level.staging_table)
            .groupBy("file_month")
            .agg(
                count("*").alias("row_count"),
                expr("count_if(oficializacion IS NULL) AS undated_rows"),
                expr(f"count_if({is_late}) AS late_rows"),
                F.sum(level.amount).cast("decimal(28,3)").alias("amount"),
            )
            .selectExpr(f"{text(level.name)} AS nivel", "*")
        )

    return union_all(map(summarize_level, LEVELS))
