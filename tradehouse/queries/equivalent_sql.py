"""Reference DuckDB SQL for cross-checking job results.

Each query is in ``sql/<job>.sql`` next to the job's module, named after the job function. Queries
in ``sql/partial/`` omit implementation-dependent output, such as surrogate keys and estimates.
In addition to the landed tables, a query can reference relations in ``sql/shared/``, another job's
result as ``result_of_<job>``, and the cleaned form of any raw relation as ``cleaned_<relation>``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

_FOLDER = Path(__file__).with_name("sql")


class EquivalentSql(NamedTuple):
    text: str
    states_whole_result: bool


def get_equivalent_sql(job: Callable) -> EquivalentSql | None:
    """Return a self-contained query for ``job``, or None if it has no SQL equivalent."""
    folder = Path(inspect.getfile(job)).with_name("sql")
    query = _job_sql(job.__name__, folder)
    if query is None:
        return None
    ctes: dict[str, str] = {}
    _add_sql_dependencies(query, ctes)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return EquivalentSql(
        f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if ctes else query,
        _read_sql(job.__name__, folder) is not None,
    )


def _add_sql_dependencies(sql: str, ctes: dict[str, str]) -> None:
    """Recursively add the relations referenced by ``sql`` to ``ctes`` in dependency order."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        definition = None if name in ctes else _relation_sql(name)
        if definition:
            _add_sql_dependencies(definition, ctes)
            ctes[name] = definition


def _relation_sql(name: str) -> str | None:
    if name.startswith("result_of_"):
        return _job_sql(name.removeprefix("result_of_"))
    if name.startswith("cleaned_"):
        return _read_sql("shared/cleaned").replace(
            "raw_rows", name.removeprefix("cleaned_")
        )
    return _read_sql(f"shared/{name}")


def _job_sql(job_name: str, folder: Path = _FOLDER) -> str | None:
    return _read_sql(job_name, folder) or _read_sql(f"partial/{job_name}", folder)


def _read_sql(name: str, folder: Path = _FOLDER) -> str | None:
    path = folder / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
