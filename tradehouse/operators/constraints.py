"""Key constraints of the star schema. Parquet enforces none, so they are checked by jobs.

``members`` is the stacked table of ``dim_name``, ``sk`` and ``clave`` of all twelve dimensions.
Each audit scans a table once and aggregates all its checks together. There is no join, so a skewed
key adds no cost, even if it covers a third of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tradehouse.functions.literals import text, string_literal_at
from tradehouse.model.star import DATE, DIMENSIONS, Dimension, Fact
from tradehouse.operators.tables import union_all
from tradehouse.runtime import run_concurrently


class ConstraintViolation(Exception):
    """Raised when a primary, business or foreign key constraint is violated."""


def require_valid_keys(members: DataFrame, facts: Mapping[Fact, DataFrame]) -> None:
    """Validate all keys and raise :class:`ConstraintViolation` listing any failed checks."""

    def run_audit(audit: Callable[..., DataFrame], *facts_to_check: Fact) -> list[str]:
        report = audit(members, {fact: facts[fact] for fact in facts_to_check})
        return [str(check) for check in report.collect() if not check.passed]

    def check_primary_key(fact: Fact) -> list[str]:
        invalid_ranges = aggregate_by_key_range(facts[fact], fact.key).where(
            "distinct_keys < row_count"
        )
        return run_audit(unique_keys, fact) if invalid_ranges.count() else []

    audits = [
        partial(run_audit, unique_keys),
        *(partial(check_primary_key, fact) for fact in facts),
    ]
    if facts:
        audits.append(partial(run_audit, foreign_keys, *facts))
    reports = run_concurrently(members.sparkSession, *audits)
    failed_checks = dict.fromkeys(check for report in reports for check in report)
    if failed_checks:
        raise ConstraintViolation("\n".join(["key checks failed:", *failed_checks]))


def aggregate_by_key_range(
    df: DataFrame, key: str, group_by: Sequence[str] = (), agg_exprs: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``distinct_keys`` and ``agg_exprs`` per range of 64 consecutive keys.

    Each range's keys form a 64-bit bitmap. Fact keys are dense, so this gives an exact count while
    shuffling 1/64 of the data that ``count(DISTINCT ...)`` would.
    """
    bitmap = f"bit_or(shiftleft(1L, int({key} & 63)))"
    count_exprs = [
        "count(*) AS row_count",
        f"nvl(bit_count({bitmap}), 0) AS distinct_keys",
    ]
    grouped = df.groupBy(*group_by, expr(f"shiftright({key}, 6) AS run"))
    return grouped.agg(*map(expr, [*count_exprs, *agg_exprs]))


def unique_keys(members: DataFrame, facts: Mapping[Fact, DataFrame]) -> DataFrame:
    """Return duplicate and null counts, one row per primary or business key constraint."""
    pk_tables = [*facts, *DIMENSIONS]
    tables = [
        *pk_tables,
        *(dimension for dimension in DIMENSIONS if dimension is not DATE),
    ]
    is_primary = f"check_id < {len(pk_tables)}"
    member_keys = _with_check_ids(members, tables).selectExpr(
        "check_id",
        f"IF({is_primary}, sk, NULL) AS sk",
        f"IF({is_primary}, NULL, clave) AS clave",
        "1 AS held",
    )
    fact_keys = (
        df.selectExpr(str(tables.index(fact)), fact.key, "NULL", "1")
        for fact, df in facts.items()
    )
    placeholder_df = _build_check_ids(members, tables).selectExpr(
        "*", "NULL", "NULL", "0"
    )
    is_null = "(sk IS NULL AND clave IS NULL)"
    return (
        union_all([member_keys, *fact_keys, placeholder_df])
        .groupBy("check_id", "sk", "clave")
        .agg(expr("sum(held) AS held"))
        .groupBy("check_id")
        .agg(
            expr(f"count_if(held > 1 AND NOT {is_null}) AS repeated_values"),
            expr(f"sum(IF({is_null}, 0, held - 1)) AS surplus_rows"),
            expr(f"sum(IF({is_null}, held, 0)) AS null_rows"),
        )
        .selectExpr(
            f"{string_literal_at('check_id', (table.table for table in tables))} AS table_name",
            f"IF({is_primary}, 'primary', 'business') AS key_kind",
            "* EXCEPT (check_id)",
            f"repeated_values = 0 AND NOT ({is_primary} AND null_rows > 0) AS passed",
        )
    )


def foreign_keys(members: DataFrame, facts: Mapping[Fact, DataFrame]) -> DataFrame:
    """Return orphan and null counts, one row per foreign key constraint."""
    checks = [(fact, role) for fact in facts for role in fact.roles]

    def unpivot_foreign_keys(fact: Fact) -> DataFrame:
        keys = ", ".join(role.key for role in fact.roles)
        first_check_id = checks.index((fact, fact.roles[0]))
        return (
            facts[fact]
            .selectExpr(f"posexplode(array({keys})) AS (place, sk)")
            .selectExpr(f"{first_check_id} + place", "sk", "1", "false")
        )

    member_keys = _with_check_ids(
        members, [role.dimension for _, role in checks]
    ).selectExpr("check_id", "sk", "0 AS uses", "true AS resolves")
    placeholder_df = _build_check_ids(members, checks).selectExpr(
        "*", "NULL", "0", "false"
    )
    is_orphan = "sk IS NOT NULL AND NOT resolves"
    return (
        union_all([member_keys, *map(unpivot_foreign_keys, facts), placeholder_df])
        .groupBy("check_id", "sk")
        .agg(expr("sum(uses) AS uses"), expr("any(resolves) AS resolves"))
        .groupBy("check_id")
        .agg(
            expr(f"sum(IF({is_orphan}, uses, 0)) AS orphan_rows"),
            expr(f"count_if({is_orphan}) AS orphan_keys"),
            expr("sum(IF(sk IS NULL, uses, 0)) AS null_rows"),
        )
        .selectExpr(
            f"{string_literal_at('check_id', (fact.table for fact, _ in checks))} AS fact_name",
            f"{string_literal_at('check_id', (role.key for _, role in checks))} AS key_column",
            "* EXCEPT (check_id)",
            "orphan_rows = 0 AS passed",
        )
    )


def _with_check_ids(
    members: DataFrame, tables: Sequence[Fact | Dimension]
) -> DataFrame:
    """Emit each member once per index of its dimension in ``tables``, added as ``check_id``."""
    check_ids: dict[str, list[str]] = {}
    for index, table in enumerate(tables):
        if isinstance(table, Dimension):
            check_ids.setdefault(table.name, []).append(str(index))
    cases = (
        f"WHEN {text(name)} THEN array({', '.join(ids)})"
        for name, ids in check_ids.items()
    )
    return members.selectExpr(
        "*", f"explode(CASE dim_name {' '.join(cases)} END) AS check_id"
    )


def _build_check_ids(members: DataFrame, checks: Sequence[object]) -> DataFrame:
    return members.sparkSession.range(len(checks), numPartitions=1).selectExpr(
        "int(id)"
    )
