"""Streaming star schema load: insert new dimension members, then the facts that reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradehouse.model.feed import ITEM
from tradehouse.model.star import ITEM_FACT
from tradehouse.operators.cleaning import clean
from tradehouse.operators.dimensions import extract_raw_members
from tradehouse.plans.star_load import create_star_if_missing, write_additions
from tradehouse.sources.warehouse import Warehouse
from tradehouse.streaming.sink import PendingCommit, start_sink


def start_star_load(
    warehouse: Warehouse, raw_items_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends a fact row per item and inserts any new dimension members.

    Existing members keep their original key and attributes. In a new warehouse, each dimension
    starts with only its unknown member.
    """
    create_star_if_missing(warehouse, [ITEM_FACT])

    def write_batch(batch_df: DataFrame) -> PendingCommit:
        members = extract_raw_members({ITEM: batch_df})
        return PendingCommit(
            append=write_additions(
                warehouse, members, {ITEM_FACT: clean(batch_df, ITEM)}
            )
        )

    return start_sink(raw_items_df, warehouse, "star", write_batch, every=every)
