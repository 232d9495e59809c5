"""Load the monthly CSV files into the two typed staging tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tradehouse.functions.literals import text
from tradehouse.model.feed import LEVELS, Level
from tradehouse.operators.cleaning import clean
from tradehouse.operators.tables import union_all
from tradehouse.runtime import map_concurrently, run_concurrently
from tradehouse.sources.monthly_feed import MonthlyFeed
from tradehouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

REJECTED_RECORDS = "rejected_records"
# One row per file expected by a load, with status loaded, trial or missing.
DELIVERED_FILES = "delivered_files"

# Staging tables hold the cleaned columns plus the source file path.
STAGING_SCHEMAS = {
    lv.staging_table: f"{lv.clean_schema}, file_path string" for lv in LEVELS
}

_REJECTED_SCHEMA = (
    "file_path string, record_id bigint, header_fields int, record string"
)
_REJECTED_PARTITION = 0


class IncompleteLoad(Exception):
    """A full load was requested for files that a trial run partially loaded."""


def load_staging(
    warehouse: Warehouse, feed: MonthlyFeed, rows_per_file: int | None = None
) -> None:
    """Append valid records to staging, and records with too many fields to ``rejected_records``.

    Both are written in a single pass that parses each record once. If ``rows_per_file`` is set,
    only the first rows of each file are loaded, and the file is recorded as a trial.
    """
    status = "loaded" if rows_per_file is None else "trial"
    feed = feed if rows_per_file is None else feed.head(rows_per_file)

    def stage_level(level: Level) -> dict[int, Table]:
        id_if_rejected = expr("IF(is_rejected, record_id, NULL)")
        parsed = feed.split(level).withColumn("record_id", id_if_rejected)
        partition_expr = f"IF(is_rejected, {_REJECTED_PARTITION}, file_month)"
        return warehouse.write_parts(
            level.staging_table, clean(parsed, level), partition_expr
        )

    def write_file_statuses() -> Table:
        present = feed.catalog.selectExpr(
            "file_path", "nivel", f"{text(status)} AS status"
        )
        missing = feed.expected_files().where("NOT present")
        file_statuses = warehouse.write(
            DELIVERED_FILES,
            present.union(missing.selectExpr("file_path", "nivel", "'missing'")),
        )
        skipped = warehouse.scan(file_statuses).where("status = 'missing'")
        _warn("%d file(s) are missing and are skipped, such as %s", skipped)
        return file_statuses

    *parts_by_level, file_statuses = run_concurrently(
        warehouse.spark,
        *(partial(stage_level, level) for level in LEVELS),
        write_file_statuses,
    )
    rejected = [
        parts.pop(_REJECTED_PARTITION)
        for parts in parts_by_level
        if _REJECTED_PARTITION in parts
    ]
    written = {
        DELIVERED_FILES: file_statuses,
        REJECTED_RECORDS: Table.of_parts(_REJECTED_SCHEMA, rejected),
    }
    for (name, schema), parts in zip(STAGING_SCHEMAS.items(), parts_by_level):
        written[name] = Table.of_parts(schema, parts.values())
    log_rejected_records(warehouse.scan(written[REJECTED_RECORDS]))
    warehouse.commit(append=written)


def stage_raw(warehouse: Warehouse, raw: Mapping[Level, DataFrame]) -> None:
    """Clean pre-parsed rows, which have no source file path, and append them to staging."""

    def stage_level(level: Level) -> tuple[str, Table]:
        name = level.staging_table
        parts = warehouse.write_parts(name, clean(raw[level], level), "file_month")
        return name, Table.of_parts(STAGING_SCHEMAS[name], parts.values())

    warehouse.commit(append=dict(map_concurrently(warehouse.spark, stage_level, raw)))


def exclude_staged_files(warehouse: Warehouse, feed: MonthlyFeed) -> MonthlyFeed:
    """Return the feed without files that are already staged, matching on the full path.

    Raises :class:`IncompleteLoad` if a trial partially loaded one, since that cannot be resumed.
    """
    if DELIVERED_FILES not in warehouse.tables:
        return feed
    staged = warehouse.read(DELIVERED_FILES).where("status != 'missing'")
    trial_file = (
        staged.where("status = 'trial'")
        .join(feed.catalog, "file_path", "left_semi")
        .first()
    )
    if trial_file:
        raise IncompleteLoad(
            f"a trial loaded only the first rows of {trial_file.file_path}; rebuild"
        )
    return feed.without(staged)


def log_rejected_records(rejected: DataFrame) -> None:
    _warn(
        "skipped %d record(s) with more fields than their header, such as in %s",
        rejected,
    )


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Return each file's ``status`` and row counts, computed from the stored tables."""

    def select_report_columns(table: str, *exprs: str) -> DataFrame:
        column_names = ["file_path", "nivel", "status", "is_loaded", "is_undated"]
        return warehouse.read(table).selectExpr("file_path", *exprs).toDF(*column_names)

    report_inputs = [
        select_report_columns(
            DELIVERED_FILES, "nivel", "nullif(status, 'missing')", "NULL", "NULL"
        ),
        select_report_columns(REJECTED_RECORDS, "NULL", "NULL", "false", "false"),
    ]
    for table in STAGING_SCHEMAS:
        report_inputs.append(
            select_report_columns(
                table, "NULL", "NULL", "true", "oficializacion IS NULL"
            )
        )
    return (
        union_all(report_inputs)
        .groupBy("file_path")
        .agg(
            expr("'stg_' || get(collect_set(nivel), 0) AS table_name"),
            expr("nvl(get(collect_set(status), 0), 'missing') AS status"),
            expr("count_if(is_loaded) AS rows_loaded"),
            expr("count_if(NOT is_loaded) AS rows_rejected"),
            expr("count_if(is_undated) AS rows_undated"),
        )
        .where("file_path IS NOT NULL")
    )


def _warn(message: str, df: DataFrame) -> None:
    """Log a single warning with the row count and an example file path, unless ``df`` is empty."""
    row_count, example_path = df.selectExpr("count(*)", "min(file_path)").first()
    if row_count:
        log.warning(message, row_count, example_path)
