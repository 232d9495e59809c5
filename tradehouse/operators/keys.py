"""Assign surrogate keys to dimension members without a global counter.

Each business key is hashed into one of a fixed number of slots. The first member in a slot gets
the slot number as its key, and collisions are resolved by adding successive multiples of the slot
count. Keys are therefore unique despite collisions, and deterministic across runs and retries.

Collisions are rare, so nearly every member gets its hash key (:func:`hash_key_expr`). Facts can
then compute their foreign keys without a shuffle join against a dimension of billions of brands.

``stored`` is a table of ``dim_name``, ``sk`` and ``clave``, which may contain duplicates and nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tradehouse.functions.attributes import date_key
from tradehouse.functions.literals import text, string_literal_list
from tradehouse.model.star import DATE, DIMENSIONS, UNKNOWN_KEY
from tradehouse.operators.lookup import lookup_join

# Keys of this size stay exact in reporting tools that store numbers as doubles.
HOME_SLOTS = 2**50
# Incremental keys must increase with each merge, so they use few slots to limit their growth.
_INCREMENTAL_KEY_SLOTS = 2**14

_IS_DATE = f"dim_name = {text(DATE.name)}"
_DATE_KEY = date_key("date(clave)")


def hash_key_expr(business_key: str, unknown: str) -> str:
    """Return SQL for a value's default, hash-based key. Nulls and ``unknown`` map to -1."""
    return f"IF({business_key} != {unknown}, {_slot(business_key, HOME_SLOTS)}, {UNKNOWN_KEY})"


def displaced(stored: DataFrame) -> DataFrame:
    """Return non-date members whose key differs from their hash key and so requires a lookup."""
    unknown_cases = " ".join(
        f"WHEN {text(d.name)} THEN {text(d.unknown)}" for d in DIMENSIONS
    )
    has_hash_key = (
        f"sk = {hash_key_expr('clave', f'CASE dim_name {unknown_cases} END')}"
    )
    return stored.where(f"NOT ({_IS_DATE} OR {has_hash_key})")


def assign_keys(members: DataFrame) -> DataFrame:
    """Assign surrogate keys (``sk``) to the stacked members of new dimensions.

    Dates get YYYYMMDD and unknown members -1. All other keys are positive and unique within their
    dimension.
    """
    return _with_surrogate_keys(
        _with_hash_slots(members, HOME_SLOTS),
        members.columns,
        HOME_SLOTS,
        first_free="slot",
    )


def find_conflicting_members(stored: DataFrame, members: DataFrame) -> DataFrame:
    """Return the stored rows that match one of ``members`` or share a hash slot with one.

    ``members`` must be materialized. If small, it is broadcast and ``stored`` is not shuffled.
    """
    slots_expr = (
        f"array_distinct(array({_slot('clave', HOME_SLOTS)}, {_occupied_slot_expr()}))"
    )
    member_slots = _with_hash_slots(members, HOME_SLOTS).select("slot")
    stored_slots = stored.selectExpr("*", f"explode({slots_expr}) AS slot")
    return (
        lookup_join(stored_slots, member_slots, "slot", "sk", how="left_semi")
        .drop("slot")
        .distinct()
    )


def assign_available_keys(members: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``members`` missing from ``stored``, assigning their hash keys where available."""
    occupied_slots = (
        stored.where("sk > 0")
        .groupBy("dim_name", expr(f"{_occupied_slot_expr()} AS slot"))
        .agg(F.max("sk").alias("last_key"))
    )
    new_members = _with_hash_slots(_find_new_members(members, stored), HOME_SLOTS).join(
        occupied_slots, ["dim_name", "slot"], "left"
    )
    first_free = f"nvl(last_key + {HOME_SLOTS}L, slot)"
    return _with_surrogate_keys(new_members, members.columns, HOME_SLOTS, first_free)


def assign_incremental_keys(members: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``members`` missing from ``stored``, assigning keys above their dimension's maximum.

    Use this for a dimension with sequential keys, whose consumers expect new keys to be higher.
    """
    max_keys = (
        stored.where(f"dim_name IN ({string_literal_list(d.name for d in DIMENSIONS)})")
        .groupBy("dim_name")
        .agg(F.max("sk").alias("last_key"))
    )
    new_members = _find_new_members(members, stored).join(
        broadcast(max_keys), "dim_name", "left"
    )
    first_free = "greatest(last_key, 0) + slot"
    return _with_surrogate_keys(
        _with_hash_slots(new_members, _INCREMENTAL_KEY_SLOTS),
        members.columns,
        _INCREMENTAL_KEY_SLOTS,
        first_free,
    )


def _find_new_members(members: DataFrame, stored: DataFrame) -> DataFrame:
    """Anti-join against ``stored``, matching dates by surrogate key and others by business key."""
    existing_df = stored.selectExpr(
        "dim_name", f"IF({_IS_DATE}, string(sk), clave) AS identity"
    )
    incoming_df = members.selectExpr(
        "*", f"IF({_IS_DATE}, string({_DATE_KEY}), clave) AS identity"
    )
    return incoming_df.join(
        existing_df.distinct(), ["dim_name", "identity"], "left_anti"
    )


def _slot(business_key: str, num_slots: int) -> str:
    return f"pmod(xxhash64({business_key}), {num_slots}L) + 1"


def _occupied_slot_expr() -> str:
    return f"pmod(pmod(sk, {HOME_SLOTS}L) - 1, {HOME_SLOTS}L) + 1"


def _with_hash_slots(members: DataFrame, num_slots: int) -> DataFrame:
    return members.selectExpr("*", f"{_slot('clave', num_slots)} AS slot")


def _with_surrogate_keys(
    members: DataFrame, columns: list[str], num_slots: int, first_free: str
) -> DataFrame:
    collision_rank = (
        "row_number() OVER (PARTITION BY dim_name, slot ORDER BY is_unknown, clave) - 1"
    )
    key_expr = f"""CASE
        WHEN {_IS_DATE} THEN {_DATE_KEY}
        WHEN is_unknown THEN {UNKNOWN_KEY}
        ELSE {first_free} + ({collision_rank}) * {num_slots}L
    END"""
    return members.selectExpr(
        f"{key_expr} AS sk", *(name for name in columns if name != "is_unknown")
    )
