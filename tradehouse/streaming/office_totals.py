"""Streaming aggregation of monthly value and tax totals per office and operation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradehouse.functions.attributes import coalesce_to_unknown, year_month
from tradehouse.model.feed import ITEM
from tradehouse.model.star import ITEM_FACT
from tradehouse.operators.cleaning import clean
from tradehouse.operators.totals import aggregate_measures
from tradehouse.runtime import session_settings
from tradehouse.sources.warehouse import Warehouse, get_schema_ddl
from tradehouse.streaming.sink import PendingCommit, start_sink

OFFICE_TOTALS = "office_monthly_totals"

# Each state partition writes a file per micro-batch, so use few partitions for this small state.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}


def start_office_totals(
    warehouse: Warehouse, raw_items_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains running totals of all items in ``office_monthly_totals``.

    There is no watermark because arbitrarily late rows must still count toward their filing month.
    The state is one row per month, office and operation, so it does not grow with the item count.
    """
    group_exprs = [
        f"{year_month('oficializacion')} AS anio_mes",
        *(
            f"{coalesce_to_unknown(ITEM_FACT.role(name))} AS {name}"
            for name in ("aduana", "operacion")
        ),
    ]
    totals_df = aggregate_measures(
        clean(raw_items_df, ITEM), group_exprs, ["items", "cif_usd", "tributos_total"]
    )
    warehouse.create_missing({OFFICE_TOTALS: get_schema_ddl(totals_df)})

    def write_batch(batch_df: DataFrame) -> PendingCommit:
        return PendingCommit(
            replace={OFFICE_TOTALS: warehouse.write(OFFICE_TOTALS, batch_df)}
        )

    with session_settings(warehouse.spark, _SMALL_STATE_CONF):
        return start_sink(
            totals_df,
            warehouse,
            OFFICE_TOTALS,
            write_batch,
            mode="complete",
            every=every,
        )
