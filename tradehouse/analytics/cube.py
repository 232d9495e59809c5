"""OLAP cube over month, operation, origin and sector, for drill-down in dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tradehouse.functions.attributes import month_start, coalesce_to_unknown, year_month
from tradehouse.model.measures import get_measure_columns
from tradehouse.model.star import ITEM_FACT
from tradehouse.operators.lookup import lookup_join
from tradehouse.operators.tables import alias_exprs
from tradehouse.operators.totals import summed, aggregate_measures
from tradehouse.runtime import materialize

_CUBE_DIMENSIONS = ("anio_mes", "operacion", "pais_origen", "rubro")
_MEASURES = ("items", "cif_usd", "fob_usd", "tributos_total")
_CODE_COLUMNS = ("operacion", "pais_origen", "posicion")

ITEM_COLUMNS = ("oficializacion", *_CODE_COLUMNS, *get_measure_columns(_MEASURES))


def build_trade_cube(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate cleaned items over all 16 grouping sets; ``rolled_up`` is the grouping ID.

    ``products`` maps each ``posicion_ncm`` to its ``rubro``. The sector is joined before
    aggregation, which yields far fewer groups than grouping by tariff code. The cube's 16x row
    expansion is then applied to the pre-aggregated totals.
    """
    sector_lookup = materialize(
        products.selectExpr("posicion_ncm AS posicion", "rubro"), "sectors"
    )
    normalized_items = items.selectExpr(
        f"{month_start('oficializacion')} AS anio_mes",
        *alias_exprs(
            {name: coalesce_to_unknown(ITEM_FACT.role(name)) for name in _CODE_COLUMNS}
        ),
        *get_measure_columns(_MEASURES),
    )
    return (
        aggregate_measures(
            lookup_join(normalized_items, sector_lookup, "posicion"),
            _CUBE_DIMENSIONS,
            _MEASURES,
        )
        .withColumn("anio_mes", expr(year_month("anio_mes")))
        .cube(*_CUBE_DIMENSIONS)
        .agg(expr("int(grouping_id()) AS rolled_up"), *map(summed, _MEASURES))
        .selectExpr("rolled_up", *_CUBE_DIMENSIONS, *_MEASURES)
    )
