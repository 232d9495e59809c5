"""Post-load reporting: register SQL views, refresh aggregates and store analysis results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tradehouse.analytics.analyses import standard_analyses
from tradehouse.analytics.star import (
    PreaggregatedStar,
    Star,
    StoredStar,
    AggregateAwareStar,
    is_aggregate_current,
    item_fact_version,
)
from tradehouse.analytics.summaries import VIEWS
from tradehouse.model.feed import DEFAULT_YEAR
from tradehouse.model.measures import AGGREGATES
from tradehouse.model.star import ITEM_FACT
from tradehouse.plans.sql_schema import FACT_ALIASES, publish_schema
from tradehouse.runtime import map_concurrently, drop_materialized, run_concurrently
from tradehouse.sources.warehouse import Table, Warehouse

_ROW_ORDER = "row_order"


def publish(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def publish_views(star: Star, names: Iterable[str] = VIEWS) -> None:
    publish({name: VIEWS[name](star) for name in names})


def publish_warehouse(warehouse: Warehouse) -> None:
    """Publish the stored tables and, if the item fact table exists, the views.

    They are registered as temporary views in this session and as ``dw.<name>`` in its catalog.
    Stale stored aggregates are refreshed first.
    """
    update_aggregates(warehouse, warehouse.tables)
    tables = {name: warehouse.read(name) for name in warehouse.tables}
    publish(
        tables
        | {
            alias: tables[name]
            for name, alias in FACT_ALIASES.items()
            if name in tables
        }
    )
    if ITEM_FACT.table in tables:
        publish_views(StoredStar(warehouse))
    publish_schema(warehouse)


def update_aggregates(warehouse: Warehouse, names: Iterable[str] = AGGREGATES) -> None:
    """Recompute the aggregates in ``names`` that are missing or older than the item fact table.

    Monthly aggregates share one scan. The high-cardinality tariff codes are aggregated separately
    to keep their rows narrow.
    """
    stale = [
        name
        for name in names
        if name in AGGREGATES and not is_aggregate_current(warehouse, name)
    ]
    monthly = [AGGREGATES[name] for name in stale if "anio_mes" in AGGREGATES[name].by]
    if len(monthly) > 1:
        star = PreaggregatedStar(warehouse, monthly)
        store_aggregates(warehouse, star, stale)
        drop_materialized(star.by_keys)
    elif stale:
        store_aggregates(warehouse, StoredStar(warehouse), stale)


def store_aggregates(
    warehouse: Warehouse, star: Star, names: Iterable[str] = AGGREGATES
) -> None:
    """Recompute the named aggregates from ``star``, replace them in one commit and publish them."""
    names = list(names)

    def write_aggregate(name: str) -> Table:
        return warehouse.write(name, star.totals(*AGGREGATES[name]))

    versions = dict.fromkeys(names, item_fact_version(warehouse))
    written = map_concurrently(warehouse.spark, write_aggregate, names)
    warehouse.commit(replace=dict(zip(names, written)), marks=versions)
    publish({name: warehouse.read(name) for name in names})


def refresh_olap(warehouse: Warehouse) -> None:
    """Refresh the six views and four aggregates from the stored facts."""
    star = StoredStar(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: store_aggregates(warehouse, star),
        lambda: publish_views(star),
    )


def deliver_analyses(warehouse: Warehouse, year: int = DEFAULT_YEAR) -> list[str]:
    """Run the 24 analyses on the stored warehouse and store each as ``analysis_<code>``.

    Returns the analysis codes for use with :func:`read_analysis`.
    """
    star = AggregateAwareStar(warehouse)
    analyses = standard_analyses(year)

    def write_analysis(code: str) -> Table:
        result = analyses[code](star).withColumn(
            _ROW_ORDER, monotonically_increasing_id()
        )
        return warehouse.write(_analysis_table(code), result)

    written = map_concurrently(warehouse.spark, write_analysis, analyses)
    warehouse.commit(replace=dict(zip(map(_analysis_table, analyses), written)))
    return list(analyses)


def read_analysis(
    warehouse: Warehouse, code: str, *, ordered: bool = True
) -> DataFrame:
    """Read a stored analysis result, restoring its original row order by default."""
    df = warehouse.read(_analysis_table(code))
    return (df.orderBy(_ROW_ORDER) if ordered else df).drop(_ROW_ORDER)


def _analysis_table(code: str) -> str:
    return f"analysis_{code.lower()}"
