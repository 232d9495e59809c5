"""Maintain the backlog of items that have been filed but not closed out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from tradehouse.model.feed import DEFAULT_YEAR, ITEM
from tradehouse.operators.cleaning import clean
from tradehouse.runtime import session_settings
from tradehouse.sources.warehouse import Table, Warehouse, get_schema_ddl
from tradehouse.streaming.sink import PendingCommit, start_sink

OPEN_ITEMS = "open_items"
PENDING_CHANGES = "open_items_changes"
YEAR_END = date(DEFAULT_YEAR, 12, 31)

_CHANGES_UNTIL_COMPACTION = "changes until open_items is rewritten"

# The state has a row for every item ever seen, so store it on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_open_items(
    warehouse: Warehouse, raw_items_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks items with no close-out date in any row (see :func:`get_backlog`).

    Closed items stay in the state store so that late-arriving rows cannot reopen them. Each
    micro-batch writes the status of only the items it contains. These changes are compacted into
    ``open_items`` once they outnumber its rows, keeping write volume proportional to the input.
    """
    status_df = (
        clean(raw_items_df, ITEM)
        .dropna(subset=ITEM.grain)
        .selectExpr(
            *ITEM.grain,
            "oficializacion AS filed",
            "file_month AS last_file_month",
            "cancelacion IS NOT NULL AS is_closed",
        )
        .transform(_aggregate_item_status)
    )
    warehouse.create_missing(
        {
            OPEN_ITEMS: get_schema_ddl(status_df.drop("is_closed")),
            PENDING_CHANGES: get_schema_ddl(status_df),
        }
    )

    def write_batch(batch_df: DataFrame) -> PendingCommit:
        batch_changes = warehouse.write(PENDING_CHANGES, batch_df)
        until_compaction = (
            warehouse.marks.get(_CHANGES_UNTIL_COMPACTION, 0)
            - warehouse.scan(batch_changes).count()
        )
        if until_compaction >= 0:
            return PendingCommit(
                append={PENDING_CHANGES: batch_changes},
                marks={_CHANGES_UNTIL_COMPACTION: until_compaction},
            )
        pending_changes = warehouse.tables[PENDING_CHANGES] + batch_changes
        compacted_table = warehouse.write(
            OPEN_ITEMS, _merge_pending_changes(warehouse, pending_changes)
        )
        return PendingCommit(
            replace={
                OPEN_ITEMS: compacted_table,
                PENDING_CHANGES: Table(batch_changes.schema),
            },
            marks={_CHANGES_UNTIL_COMPACTION: warehouse.scan(compacted_table).count()},
        )

    with session_settings(warehouse.spark, _ROCKSDB_STATE_CONF):
        return start_sink(
            status_df, warehouse, OPEN_ITEMS, write_batch, mode="update", every=every
        )


def get_backlog(warehouse: Warehouse, as_of: date = YEAR_END) -> DataFrame:
    """Return the stored open items with the number of days from filing to ``as_of``."""
    days_open = datediff(lit(as_of.isoformat()).cast("date"), "filed")
    open_items_df = _merge_pending_changes(warehouse, warehouse.tables[PENDING_CHANGES])
    return open_items_df.withColumn("days_open", days_open)


def _merge_pending_changes(warehouse: Warehouse, pending_changes: Table) -> DataFrame:
    """Merge pending changes into the open items. Status is monotonic, so order does not matter."""
    compacted_df = warehouse.read(OPEN_ITEMS)
    if not pending_changes.folders:
        return compacted_df
    return (
        compacted_df.withColumn("is_closed", lit(False))
        .unionByName(warehouse.scan(pending_changes))
        .transform(_aggregate_item_status)
        .where("NOT is_closed")
        .drop("is_closed")
    )


def _aggregate_item_status(status_df: DataFrame) -> DataFrame:
    return status_df.groupBy(*ITEM.grain).agg(
        F.min("filed").alias("filed"),
        F.max("last_file_month").alias("last_file_month"),
        bool_or("is_closed").alias("is_closed"),
    )
