"""Repair key constraint violations in a warehouse while preserving its trade data.

Each stored surrogate key resolves to the smallest business key among the dimension rows sharing it.
Valid dimension and fact keys are preserved. The original version of every removed or modified row
is written to a quarantine table along with the reason.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from tradehouse.functions.attributes import month_start_from_key
from tradehouse.functions.literals import text
from tradehouse.model.star import BRAND, DATE, FILING_MONTH, UNKNOWN_KEY, Fact
from tradehouse.operators.dimensions import deduplicate_members
from tradehouse.operators.keys import assign_incremental_keys
from tradehouse.operators.lookup import lookup_join
from tradehouse.operators.tables import create_empty_df
from tradehouse.plans.star_load import publish_star, write_members
from tradehouse.runtime import (
    map_concurrently,
    drop_materialized,
    materialize,
    run_concurrently,
)
from tradehouse.sources.warehouse import Warehouse

QUARANTINED_MEMBERS = "quarantine_members"

_MEMBER_KEY_COLUMNS = ["dim_name", "clave"]
_IS_DATE = f"dim_name = {text(DATE.name)}"
_ISO_DATE = text(r"^(?!0000)\d{4}-\d\d-\d\d\z")
# An unparseable date yields a null business key.
_BUSINESS_KEY = f"""CASE
    WHEN NOT {_IS_DATE} THEN clave
    WHEN clave RLIKE {_ISO_DATE} THEN string(try_cast(clave AS date))
END"""


def quarantine_of(fact: Fact) -> str:
    return f"quarantine_{fact.table}"


def repair(
    warehouse: Warehouse, members: DataFrame, facts: Mapping[Fact, DataFrame]
) -> None:
    """Replace the star schema with a repaired copy of the stacked ``members`` and ``facts``.

    Members are deduplicated by business key, and each dimension gets its unknown member. Fact rows
    are dropped only if they are exact duplicates. Null or orphaned foreign keys are mapped to the
    unknown member. The input is not modified, and the result is published only if it passes key
    validation. The repair is idempotent.
    """
    spark = warehouse.spark
    draft = warehouse.draft(uuid.uuid4().hex)
    normalized = members.withColumn("clave", F.expr(_BUSINESS_KEY))
    by_key = normalized.where(f"sk != {UNKNOWN_KEY}").groupBy("dim_name", "sk")
    resolved_keys = materialize(by_key.agg(F.min("clave").alias("clave")), "meanings")
    repaired = materialize(_repair_members(normalized, resolved_keys), "members")
    key_map = resolved_keys.join(
        repaired.selectExpr(*_MEMBER_KEY_COLUMNS, "sk AS new_sk"), _MEMBER_KEY_COLUMNS
    )
    is_brand = col("dim_name") == BRAND.name
    brand_key_map, other_key_map, *_ = run_concurrently(
        spark,
        lambda: materialize(key_map.where(is_brand).drop("clave"), "moves"),
        lambda: materialize(key_map.where(~is_brand).drop("clave"), "moves"),
        lambda: draft.commit(replace=write_members(draft, repaired)),
        lambda: draft.replace(
            QUARANTINED_MEMBERS, _find_removed_members(members, repaired)
        ),
    )

    def store_fact(fact: Fact) -> None:
        _store_repaired_fact(draft, fact, facts[fact], brand_key_map, other_key_map)

    map_concurrently(spark, store_fact, facts)
    publish_star(warehouse, draft)
    drop_materialized(resolved_keys, repaired, brand_key_map, other_key_map)


def _repair_members(normalized: DataFrame, resolved_keys: DataFrame) -> DataFrame:
    """Assign each member the smallest key resolving to it, or a new key above all stored keys."""
    deduplicated = deduplicate_members(normalized.drop("sk"))
    reusable_keys = resolved_keys.where(f"NOT {_IS_DATE}")
    min_keys = reusable_keys.groupBy(_MEMBER_KEY_COLUMNS).agg(F.min("sk").alias("sk"))
    keyed_members = (
        deduplicated.where("NOT is_unknown")
        .join(min_keys, _MEMBER_KEY_COLUMNS)
        .drop("is_unknown")
    )
    reserved_keys = keyed_members.select(reusable_keys.columns).union(
        reusable_keys.withColumn("clave", lit(None))
    )
    return assign_incremental_keys(deduplicated, reserved_keys).unionByName(
        keyed_members
    )


def _find_removed_members(members: DataFrame, repaired: DataFrame) -> DataFrame:
    successors = repaired.selectExpr(*_MEMBER_KEY_COLUMNS, "sk AS successor_sk")
    reason = """CASE
        WHEN successor_sk IS NULL THEN 'no business key'
        WHEN sk = successor_sk THEN 'repeat or variant of a member'
        ELSE 'null, shared or second key'
    END"""
    removed = members.exceptAll(repaired.select(members.columns))
    row_counts = removed.groupBy(members.columns).agg(count("*").alias("copies"))
    return row_counts.join(successors, _MEMBER_KEY_COLUMNS, "left").selectExpr(
        "*", f"{reason} AS reason"
    )


def _store_repaired_fact(
    draft: Warehouse,
    fact: Fact,
    source: DataFrame,
    brand_key_map: DataFrame,
    other_key_map: DataFrame,
) -> None:
    row_counts = source.groupBy(source.columns).agg(count("*").alias("copies"))
    deduplicated = materialize(
        row_counts.withColumn("serial", monotonically_increasing_id()), "facts"
    )
    rows = _reassign_duplicate_keys(deduplicated, fact.key)
    key_exprs = {fact.key: "own_key"}
    for role in fact.roles:
        key_map = brand_key_map if role.dimension is BRAND else other_key_map
        dimension_key_map = key_map.where(f"dim_name = {text(role.dimension.name)}")
        lookup = dimension_key_map.selectExpr(
            f"sk AS {role.key}", f"new_sk AS new_{role.key}"
        )
        rows = lookup_join(rows, lookup, role.key, "serial", keys_from=deduplicated)
        key_exprs[role.key] = f"nvl(new_{role.key}, {UNKNOWN_KEY})"

    column_exprs = {name: name for name in source.columns} | key_exprs
    column_exprs[FILING_MONTH] = month_start_from_key(
        key_exprs[fact.role("oficializacion").key]
    )
    target_dtypes = create_empty_df(draft.spark, fact.schema).dtypes
    repaired = rows.selectExpr(
        *(
            f"CAST({column_exprs.get(n, 'NULL')} AS {t}) AS {n}"
            for n, t in target_dtypes
        )
    )
    reasons = [
        "IF(copies > 1, 'repeated', NULL)",
        *(
            f"IF({key} <=> {expr}, NULL, 'changed {key}')"
            for key, expr in key_exprs.items()
        ),
    ]
    reason = f"concat_ws(', ', {', '.join(reasons)}) AS reason"
    originals = rows.selectExpr(*source.columns, "copies", reason)
    written = run_concurrently(
        draft.spark,
        lambda: draft.write(
            fact.table, repaired.hint("rebalance", FILING_MONTH), FILING_MONTH
        ),
        lambda: draft.write(quarantine_of(fact), originals.where("reason != ''")),
    )
    draft.commit(replace=dict(zip([fact.table, quarantine_of(fact)], written)))
    drop_materialized(deduplicated)


def _reassign_duplicate_keys(deduplicated: DataFrame, key: str) -> DataFrame:
    """Add a unique ``own_key`` column.

    One row per key keeps it; the other rows and those with null keys get keys above the maximum.
    """
    key_counts = deduplicated.groupBy(key).agg(
        count("*").alias("holders"), F.min("serial").alias("keeper")
    )
    duplicate_keys, max_key = run_concurrently(
        deduplicated.sparkSession,
        lambda: materialize(
            key_counts.where("holders > 1").drop("holders"), "shared-keys"
        ),
        lambda: deduplicated.selectExpr(f"greatest(max({key}), 0)").first()[0],
    )
    retains_key = f"{key} IS NOT NULL AND nvl(keeper, serial) = serial"
    return lookup_join(deduplicated, duplicate_keys, key, "serial").selectExpr(
        "*", f"IF({retains_key}, {key}, {max_key}L + 1 + serial) AS own_key"
    )
