"""Incrementally maintain the country-by-month aggregate, one monthly file at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tradehouse.functions.attributes import month_start, coalesce_to_unknown, year_month
from tradehouse.model.measures import get_measure_columns
from tradehouse.model.star import ITEM_FACT
from tradehouse.operators.totals import summed, aggregate_measures
from tradehouse.sources.warehouse import Warehouse

RUNNING_TOTALS = "agg_pais_mensual_running"

_GROUP_COLUMNS = ("pais_origen", "anio_mes", "operacion")
_SUM_MEASURES = ("items", "cif_usd", "fob_usd")
_SCHEMA = (
    "pais_origen string, anio_mes string, operacion string, "
    "items bigint, cif_usd decimal(28,2), fob_usd decimal(28,2), last_file_month int"
)

ITEM_COLUMNS = (
    "pais_origen",
    "oficializacion",
    "operacion",
    "file_month",
    *get_measure_columns(_SUM_MEASURES),
)


def merge_months(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Merge each ``file_month`` of the cleaned ``items`` into the running totals and return them.

    Late-arriving rows update their filing month. Each file month is checkpointed in the same commit
    as its totals and skipped on later runs, so an interrupted job can safely be rerun.
    """
    warehouse.create_missing({RUNNING_TOTALS: _SCHEMA})
    merged_months = warehouse.marks.get(RUNNING_TOTALS, [])
    deltas = _aggregate_by_file(items.where(~col("file_month").isin(merged_months)))
    partitions = warehouse.write_parts(
        f"{RUNNING_TOTALS}_changes", deltas, by="last_file_month"
    )
    for month, delta in sorted(partitions.items()):
        totals = (
            warehouse.read(RUNNING_TOTALS)
            .unionByName(warehouse.scan(delta))
            .groupBy(*_GROUP_COLUMNS)
            .agg(
                *map(summed, _SUM_MEASURES),
                expr("max(last_file_month) AS last_file_month"),
            )
        )
        merged_months = [*merged_months, month]
        written = warehouse.write(RUNNING_TOTALS, totals)
        warehouse.commit(
            replace={RUNNING_TOTALS: written}, marks={RUNNING_TOTALS: merged_months}
        )
    return warehouse.read(RUNNING_TOTALS)


def _aggregate_by_file(items: DataFrame) -> DataFrame:
    """Compute the totals for every monthly file in a single scan of ``items``."""
    group_exprs = [
        f"{coalesce_to_unknown(ITEM_FACT.role('pais_origen'))} AS pais_origen",
        f"{month_start('oficializacion')} AS anio_mes",
        f"{coalesce_to_unknown(ITEM_FACT.role('operacion'))} AS operacion",
        "file_month AS last_file_month",
    ]
    return aggregate_measures(items, group_exprs, _SUM_MEASURES).withColumn(
        "anio_mes", expr(year_month("anio_mes"))
    )
