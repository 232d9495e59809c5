"""Data quality checks for the internal consistency of cleaned items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tradehouse.functions.literals import text, string_literal_list
from tradehouse.model.feed import MONTHS
from tradehouse.model.star import UNKNOWN_CODE
from tradehouse.operators.tables import alias_exprs, stack

_TAXES = ("derecho", "isc", "servicio", "renta", "iva", "otros")
_CIF_COMPONENTS_SQL = (
    "fob_usd + flete_usd + seguro_usd + ajuste_incluir - ajuste_deducir"
)

# Rules every item should pass. Sums have a five-cent tolerance because their inputs are rounded.
RULES = {
    "cif_adds_up": f"abs(imponible_usd - ({_CIF_COMPONENTS_SQL})) <= 0.05",
    "taxes_add_up": f"abs(total - ({' + '.join(_TAXES)})) <= 0.05",
    "local_value_follows_rate": (
        "abs(imponible_gs - imponible_usd * cotizacion) <= abs(cotizacion) * 0.05"
    ),
    "net_within_gross": "kilo_neto <= kilo_bruto",
    "nothing_negative": "least(fob_usd, imponible_usd, total, kilo_neto, kilo_bruto) >= 0",
    "closed_after_filing": "cancelacion >= oficializacion",
    "year_is_filing_year": "anio = year(oficializacion)",
    "month_is_filing_month": f"upper(mes) = elt(month(oficializacion), {string_literal_list(MONTHS)})",
}


def count_rule_failures(items: DataFrame) -> DataFrame:
    """Count ``checked`` (non-null result) and ``failed`` items per monthly file and rule.

    Cleaning silently parses ``1.5`` as 15, so a file with a different number format loads without
    errors. The problem only shows up here, as a spike in failures.
    """
    counts = (
        items.selectExpr("file_month", *alias_exprs(RULES))
        .groupBy("file_month")
        .agg(
            *(expr(f"count({rule}) AS checked_{rule}") for rule in RULES),
            *(expr(f"count_if(NOT {rule}) AS failed_{rule}") for rule in RULES),
        )
    )
    rule_rows = [(text(rule), f"checked_{rule}", f"failed_{rule}") for rule in RULES]
    return counts.selectExpr(
        "file_month", stack(rule_rows, ["rule", "checked", "failed"])
    )


def find_sector_conflicts(items: DataFrame) -> DataFrame:
    """Find tariff codes that are declared under more than one sector.

    The product dimension assigns each code its minimum sector, ``rubro``, so one bad row can
    reclassify all of its trade. ``is_outvoted`` flags codes where ``rubro`` differs from the most
    frequent sector, ``usual_rubro``.
    """
    return (
        items.groupBy("posicion", "rubro")
        .agg(count("*").alias("uses"))
        .where(f"posicion != {text(UNKNOWN_CODE)} AND rubro IS NOT NULL")
        .groupBy(expr("posicion AS posicion_ncm"))
        .agg(
            expr("count(*) AS sectors"),
            expr("min(rubro) AS rubro"),
            expr("min_by(uses, rubro) AS rubro_items"),
            expr("min_by(rubro, (-uses, rubro)) AS usual_rubro"),
            expr("max(uses) AS usual_items"),
        )
        .where("sectors > 1")
        .selectExpr("*", "rubro != usual_rubro AS is_outvoted")
    )
