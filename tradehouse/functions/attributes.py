"""Dimension attributes derived solely from a member's business key."""

from __future__ import annotations

from tradehouse.functions.literals import text, string_literal_list
from tradehouse.model.star import EXPORT, IMPORT, UNKNOWN_KEY, Role

# Spanish month and weekday names, hardcoded to be independent of the cluster's locale.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
WEEKDAY_NAMES = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)


def date_key(date: str) -> str:
    """Return the date dimension's surrogate key: YYYYMMDD, or the unknown member's key for null."""
    return f"coalesce(year({date}) * 10000 + month({date}) * 100 + day({date}), {UNKNOWN_KEY})"


def month_start(date: str) -> str:
    return f"trunc({date}, 'MONTH')"


def month_start_from_key(key: str) -> str:
    """Return the :func:`month_start` for a date key, or null for the unknown member's key."""
    return f"IF({key} = {UNKNOWN_KEY}, NULL, make_date({key} div 10000, {key} div 100 % 100, 1))"


def year_month(date: str) -> str:
    """Format a date as YYYY-MM."""
    return f"substr(CAST({date} AS string), 1, 7)"


def month_attributes(date: str) -> dict[str, str]:
    """Return expressions for the month-level calendar columns."""
    return {
        "anio": f"smallint(year({date}))",
        "mes_numero": f"smallint(month({date}))",
        "mes_nombre": f"elt(month({date}), {string_literal_list(MONTH_NAMES)})",
        "trimestre": f"smallint(quarter({date}))",
        "semestre": f"smallint((month({date}) + 5) div 6)",
        "anio_mes": year_month(date),
    }


def day_attributes(date: str) -> dict[str, str]:
    """Return expressions for the day-level calendar columns. Weekdays start at Monday = 1."""
    return {
        "dia": f"smallint(day({date}))",
        "dia_semana": f"smallint(weekday({date}) + 1)",
        "nombre_dia": f"elt(weekday({date}) + 1, {string_literal_list(WEEKDAY_NAMES)})",
    }


def operation_flags(operation: str) -> dict[str, str]:
    """Return the import and export flags. Matching is case-insensitive but accent-sensitive."""
    return {
        "es_importacion": f"upper({operation}) = {text(IMPORT)}",
        "es_exportacion": f"upper({operation}) = {text(EXPORT)}",
    }


def coalesce_to_unknown(role: Role) -> str:
    """Replace nulls in a role's cleaned source column with the unknown member's business key."""
    return f"coalesce({role.source}, {text(role.dimension.unknown)})"
