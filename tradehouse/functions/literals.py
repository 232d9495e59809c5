"""Render Python values as Spark SQL literals and identifiers."""

from __future__ import annotations

from collections.abc import Iterable


def text(value: str | None) -> str:
    """Return an escaped SQL string literal, or a string-typed null for ``None``."""
    if value is None:
        return "CAST(NULL AS string)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literal_list(values: Iterable[str | None]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(text, values))


def string_literal_at(index: str, values: Iterable[str | None]) -> str:
    """Look up a value by zero-based ``index``, so rows can stay integer-encoded until reduced."""
    return f"elt({index} + 1, {string_literal_list(values)})"


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
