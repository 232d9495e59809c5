"""Maintain the latest version of each declaration item as later files resend and correct it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tradehouse.model.feed import ITEM
from tradehouse.runtime import map_concurrently
from tradehouse.sources.warehouse import Table, Warehouse

LATEST_ITEMS = "latest_items"
PENDING_VERSIONS = "latest_items_pending"
NULL_KEY_ITEMS = "items_without_key"

_MERGED_DELIVERIES = "deliveries in latest_items"
_SCHEMA = f"{ITEM.clean_schema}, first_file_month int"
_HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in ITEM.grain)


class LatestItems:
    """A merge-on-read table with one complete cleaned row per ``despacho_cifrado`` and ``item``.

    Versions are ranked by latest file, then latest closing date, then highest value.
    The result does not depend on the order in which months are applied.

    Rewriting the table for every delivery would have quadratic cost over a year. Each delivery is
    therefore appended as pending versions, which :meth:`read` already includes. They are compacted
    into the table once pending deliveries outnumber merged ones.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        warehouse.create_missing(
            {
                LATEST_ITEMS: _SCHEMA,
                PENDING_VERSIONS: _SCHEMA,
                NULL_KEY_ITEMS: ITEM.clean_schema,
            }
        )

    def upsert(self, items: DataFrame) -> None:
        """Upsert the cleaned ``items``, committing one ``file_month`` at a time.

        A month may arrive in any number of deliveries. Replaying one after an interruption is
        idempotent, since a version cannot supersede itself. Rows with an incomplete key go to
        ``items_without_key``, which keeps the most copies of a row seen in any single delivery.
        """
        warehouse = self._warehouse
        incoming_df = items.selectExpr(*ITEM.columns, "file_month")
        dfs_by_table = {
            PENDING_VERSIONS: incoming_df.where(_HAS_KEY).selectExpr(
                "*", "file_month AS first_file_month"
            ),
            NULL_KEY_ITEMS: incoming_df.where(f"NOT ({_HAS_KEY})").exceptAll(
                warehouse.read(NULL_KEY_ITEMS)
            ),
        }

        def write_by_month(name: str) -> tuple[str, dict[int, Table]]:
            return name, warehouse.write_parts(name, dfs_by_table[name], "file_month")

        written = dict(map_concurrently(warehouse.spark, write_by_month, dfs_by_table))
        for month in sorted(set().union(*written.values())):
            warehouse.commit(
                append={
                    name: partitions[month]
                    for name, partitions in written.items()
                    if month in partitions
                }
            )
        if self._pending_deliveries() > self._merged_deliveries():
            self.merge_pending()

    def merge_pending(self) -> None:
        """Compact the pending versions into the table, so that reading it is a plain scan."""
        if pending_count := self._pending_deliveries():
            merged_table = self._warehouse.write(LATEST_ITEMS, self.read())
            self._warehouse.commit(
                replace={LATEST_ITEMS: merged_table, PENDING_VERSIONS: Table(_SCHEMA)},
                marks={_MERGED_DELIVERIES: self._merged_deliveries() + pending_count},
            )

    def read(self) -> DataFrame:
        """Return the latest row per item, with the ``first_file_month`` the item appeared in."""
        merged_df = self._warehouse.read(LATEST_ITEMS)
        if not self._pending_deliveries():
            return merged_df
        return _select_latest_versions(
            merged_df.unionByName(self._warehouse.read(PENDING_VERSIONS))
        )

    def _pending_deliveries(self) -> int:
        return len(self._warehouse.tables[PENDING_VERSIONS].folders)

    def _merged_deliveries(self) -> int:
        return self._warehouse.marks.get(_MERGED_DELIVERIES, 0)


def _select_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each item. Partial aggregation avoids skew in the shuffle.

    The remaining columns break ties, which makes the result deterministic.
    """
    precedence = ["file_month", "cancelacion", "imponible_usd"]
    tiebreakers = [
        name for name in ITEM.columns if name not in (*precedence, *ITEM.grain)
    ]
    return (
        versions.groupBy(*ITEM.grain)
        .agg(
            expr(f"max(struct({', '.join(precedence + tiebreakers)})) AS winner"),
            F.min("first_file_month").alias("first_file_month"),
        )
        .selectExpr(*ITEM.grain, "winner.*", "first_file_month")
        .selectExpr(*versions.columns)
    )
