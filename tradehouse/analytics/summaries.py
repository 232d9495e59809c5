"""The six reporting views, as DataFrames and as SQL. Calendar columns use the filing date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradehouse.analytics.star import (
    MONTH_ATTRIBUTES,
    Star,
    StoredStar,
    group_attributes_by_role,
)
from tradehouse.functions.amounts import ratio
from tradehouse.model.measures import AGGREGATES, MEASURES, get_measure_columns
from tradehouse.model.star import ITEM_FACT
from tradehouse.operators.facts import with_attributes

# Columns of the denormalized item view, in the order exposed to reporting tools.
_ITEM_DETAIL_COLUMNS = (
    "item_sk",
    "despacho_cifrado",
    "item",
    "fecha_oficializacion",
    "anio",
    "mes_numero",
    "mes_nombre",
    "trimestre",
    "anio_mes",
    "operacion",
    "es_importacion",
    "es_exportacion",
    "cod_destinacion",
    "destinacion_desc",
    "regimen",
    "aduana",
    "pais_origen",
    "pais_destino",
    "posicion_ncm",
    "rubro",
    "medio_transporte",
    "canal",
    "unidad_medida",
    "acuerdo",
    "marca",
    "uso",
    "mercaderia",
    "cantidad_estadistica",
    "kilo_neto",
    "kilo_bruto",
    "fob_usd",
    "flete_usd",
    "seguro_usd",
    "cif_usd",
    "imponible_gs",
    "derecho",
    "isc",
    "servicio",
    "renta",
    "iva",
    "otros",
    "total",
)
_DERIVED_COLUMNS = MONTH_ATTRIBUTES | {"cif_usd": "imponible_usd"}


def item_detail(star: StoredStar) -> DataFrame:
    """Return every item fact row joined with its dimension attributes."""
    attributes_by_role = group_attributes_by_role(ITEM_FACT, _ITEM_DETAIL_COLUMNS)
    joined_df = with_attributes(
        ITEM_FACT, star.facts(ITEM_FACT), star.dimensions(), attributes_by_role
    )
    return joined_df.selectExpr(
        *(f"{_DERIVED_COLUMNS.get(n, n)} AS {n}" for n in _ITEM_DETAIL_COLUMNS)
    )


@dataclass(frozen=True)
class Summary:
    """Item totals grouped ``by`` attributes, filtered on all ``flags``, plus ``derived`` columns."""

    by: Sequence[str]
    measures: Sequence[str]
    flags: Sequence[str] = ()
    derived: Sequence[str] = ()

    def __call__(self, star: Star) -> DataFrame:
        totals = star.totals([*self.by, *self.flags], self.measures)
        for flag in self.flags:
            totals = totals.where(flag).drop(flag)
        return totals.selectExpr("*", *self.derived) if self.derived else totals

    def sql(self, schema: str, aggregates: Sequence[str] = ()) -> str:
        source, measure_exprs = self._source(schema, aggregates)
        agg_exprs = (
            f"CAST({measure_exprs[m]} AS {MEASURES[m].type}) AS {m}"
            for m in self.measures
        )
        totals_sql = f"""SELECT {", ".join([*self.by, *agg_exprs])} FROM {source}
            WHERE {" AND ".join(self.flags) or "true"} GROUP BY {", ".join(self.by)}"""
        return f"SELECT {', '.join(['*', *self.derived])} FROM ({totals_sql})"

    def _source(
        self, schema: str, aggregates: Sequence[str]
    ) -> tuple[str, dict[str, str]]:
        """Return the source (a covering aggregate, else the item fact) and each measure's SQL."""
        for name in aggregates:
            group_cols, measures = AGGREGATES[name]
            if {*self.by, *self.flags, *self.measures} <= {*group_cols, *measures}:
                return f"{schema}.{name}", {m: f"sum({m})" for m in self.measures}
        items_sql = _build_items_sql(
            [*self.by, *self.flags, *get_measure_columns(self.measures)], schema
        )
        return f"({items_sql})", {m: MEASURES[m].sql for m in self.measures}


monthly_trend = Summary(
    ("anio", "anio_mes", "operacion"),
    ("items", "fob_usd", "cif_usd", "tributos_total", "kilo_neto"),
)
# Imports are matched case-insensitively, with no date filter.
imports_by_origin = Summary(
    ("pais_origen",),
    ("items", "cif_usd", "fob_usd", "kilo_neto"),
    flags=("es_importacion",),
)
# Each tariff code is reported under its sector from the product dimension.
by_product = Summary(("posicion_ncm", "rubro"), ("items", "cif_usd", "kilo_neto"))
by_office = Summary(("aduana",), ("items", "cif_usd", "kilo_bruto"))
# Logistics cost includes only items where both freight and insurance are non-null.
cif_vs_fob = Summary(
    ("anio_mes",),
    ("fob_usd", "cif_usd", "logistica_usd"),
    derived=(f"{ratio('cif_usd', 'fob_usd', 4)} AS ratio_cif_fob",),
)

_SUMMARIES = {
    "vw_evolucion_mensual": monthly_trend,
    "vw_importaciones_pais": imports_by_origin,
    "vw_top_productos": by_product,
    "vw_aduana_volumen": by_office,
    "vw_cif_vs_fob": cif_vs_fob,
}

VIEWS: dict[str, Callable[..., DataFrame]] = {"vw_item": item_detail, **_SUMMARIES}


def build_view_definitions(
    schema: str, aggregates: Sequence[str] = ()
) -> dict[str, str]:
    """Build the SQL query for each view in ``VIEWS`` over the tables in ``schema``.

    ``aggregates`` lists the up-to-date aggregate tables that can be read instead of the item fact.
    """
    summaries = {
        name: summary.sql(schema, aggregates) for name, summary in _SUMMARIES.items()
    }
    return {"vw_item": _build_items_sql(_ITEM_DETAIL_COLUMNS, schema), **summaries}


def _build_items_sql(columns: Sequence[str], schema: str) -> str:
    """Build a query joining the item fact to only the dimensions needed for ``columns``."""
    column_exprs, joins = dict(_DERIVED_COLUMNS), []
    for role, attributes in group_attributes_by_role(ITEM_FACT, columns).items():
        alias, dimension = f"of_{role.source}", role.dimension
        column_exprs |= {
            name: f"{alias}.{column}" for name, column in attributes.items()
        }
        joins.append(
            f"JOIN (SELECT {', '.join([dimension.key, *attributes.values()])} "
            f"FROM {schema}.{dimension.table}) {alias} "
            f"ON {alias}.{dimension.key} = fact.{role.key}"
        )
    select_list = ", ".join(
        f"{column_exprs.get(name, name)} AS {name}" for name in columns
    )
    return (
        f"SELECT {select_list} FROM {schema}.{ITEM_FACT.table} fact {' '.join(joins)}"
    )
