"""Additive measures of the fact tables, and the four precomputed aggregates."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

_MONEY_TOTAL = "decimal(28,2)"
_QUANTITY_TOTAL = "decimal(28,3)"


class Measure(NamedTuple):
    """The sum of ``addends``, or the row count if there are none.

    A row is included only if every column in ``addends`` and ``given`` is non-null.
    """

    type: str
    addends: tuple[str, ...] = ()
    given: tuple[str, ...] = ()

    @property
    def sql(self) -> str:
        agg_sql = f"sum({' + '.join(self.addends)})" if self.addends else "count(*)"
        not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in self.given)
        return f"{agg_sql} FILTER (WHERE {not_null_sql})" if self.given else agg_sql

    def where(self, condition: str) -> Measure:
        """Return a copy of this measure restricted to rows that match a SQL condition."""
        return self._replace(given=(*self.given, f"IF({condition}, true, NULL)"))


MEASURES = {
    "items": Measure("bigint"),
    "subitems": Measure("bigint"),
    "fob_usd": Measure(_MONEY_TOTAL, ("fob_usd",)),
    "cif_usd": Measure(_MONEY_TOTAL, ("imponible_usd",)),
    "logistica_usd": Measure(_MONEY_TOTAL, ("flete_usd", "seguro_usd")),
    "iva": Measure(_MONEY_TOTAL, ("iva",)),
    "tributos_total": Measure(_MONEY_TOTAL, ("total",)),
    "kilo_neto": Measure(_QUANTITY_TOTAL, ("kilo_neto",)),
    "kilo_bruto": Measure(_QUANTITY_TOTAL, ("kilo_bruto",)),
    "cantidad": Measure(_QUANTITY_TOTAL, ("cantidad_subitem",)),
    # Numerator and denominator of each tax rate, computed over the same items.
    "duty_items": Measure("bigint", given=("derecho", "imponible_usd")),
    "duty_usd": Measure(_MONEY_TOTAL, ("derecho",), given=("imponible_usd",)),
    "duty_cif_usd": Measure(_MONEY_TOTAL, ("imponible_usd",), given=("derecho",)),
    "taxes_items": Measure("bigint", given=("total", "imponible_usd")),
    "taxes_usd": Measure(_MONEY_TOTAL, ("total",), given=("imponible_usd",)),
    "taxes_cif_usd": Measure(_MONEY_TOTAL, ("imponible_usd",), given=("total",)),
}


class Aggregate(NamedTuple):
    """An aggregate of the item fact: its grouping attributes (``by``) and its measures."""

    by: tuple[str, ...]
    measures: tuple[str, ...]


AGGREGATES = {
    "agg_mensual_operacion": Aggregate(
        ("anio", "mes_numero", "anio_mes", "operacion"),
        ("items", "fob_usd", "cif_usd", "iva", "tributos_total", "kilo_neto"),
    ),
    "agg_pais_mensual": Aggregate(
        ("pais_origen", "anio_mes", "operacion"), ("items", "cif_usd", "fob_usd")
    ),
    "agg_producto": Aggregate(
        ("posicion_ncm", "rubro"), ("items", "cif_usd", "kilo_neto")
    ),
    "agg_aduana_mensual": Aggregate(
        ("aduana", "anio_mes"), ("items", "cif_usd", "kilo_bruto")
    ),
}


def get_measure_columns(measures: Iterable[str]) -> list[str]:
    """Return the distinct fact columns that the named measures depend on."""
    input_columns = (MEASURES[name].addends + MEASURES[name].given for name in measures)
    return list(
        dict.fromkeys(column for columns in input_columns for column in columns)
    )
