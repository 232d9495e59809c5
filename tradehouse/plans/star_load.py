"""Full and incremental loads of dimension and fact tables, with key validation."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradehouse.analytics.star import StoredStar
from tradehouse.functions.attributes import month_start_from_key
from tradehouse.functions.literals import text, string_literal_list
from tradehouse.model.feed import Level
from tradehouse.model.measures import AGGREGATES
from tradehouse.model.star import (
    DIMENSIONS,
    FACTS,
    FILING_MONTH,
    UNKNOWN_KEY,
    Dimension,
    Fact,
)
from tradehouse.operators.cleaning import clean
from tradehouse.operators.constraints import require_valid_keys
from tradehouse.operators.dimensions import (
    dimension_column_exprs,
    union_member_keys,
    extract_raw_members,
    extract_members,
    build_unknown_members,
)
from tradehouse.operators.facts import build_fact
from tradehouse.operators.keys import (
    assign_keys,
    displaced,
    assign_available_keys,
    find_conflicting_members,
)
from tradehouse.operators.lookup import fits_broadcast
from tradehouse.operators.tables import alias_exprs, repartition_if_small
from tradehouse.plans.staging import (
    DELIVERED_FILES,
    REJECTED_RECORDS,
    STAGING_SCHEMAS,
    stage_raw,
)
from tradehouse.runtime import (
    map_concurrently,
    drop_materialized,
    materialize,
    run_concurrently,
    unsorted_writes,
)
from tradehouse.sources.filesystem import FileSystem
from tradehouse.sources.warehouse import Table, Warehouse

# The warehouse mark listing the feeds appended since the star schema was last replaced.
ADDED_FEEDS = "added feeds"

# Temporary partition for late-arriving fact rows. Not a month start, so it cannot match a real one.
_DEFERRED_PARTITION = "2000-01-02"


def load_star(
    warehouse: Warehouse, raw: Mapping[Level, DataFrame], facts: Sequence[Fact] = FACTS
) -> StoredStar:
    """Rebuild the dimensions and facts from ``raw``, publishing them only if all keys are valid."""
    draft = warehouse.draft(uuid.uuid4().hex)
    by_month = {
        fact: repartition_if_small(raw[fact.level], "file_month") for fact in facts
    }
    cleaned = {fact: clean(df, fact.level) for fact, df in by_month.items()}
    store_star(draft, extract_raw_members(raw), cleaned)
    publish_star(warehouse, draft)
    return StoredStar(warehouse)


def load_staged_star(warehouse: Warehouse, raw: Mapping[Level, DataFrame]) -> None:
    """Load both levels like :func:`load_star`, and also store the cleaned rows in staging."""
    draft = warehouse.draft(uuid.uuid4().hex)
    stage_raw(draft, raw)
    staged = {level: draft.read(level.staging_table) for level in raw}
    store_star(
        draft, extract_members(staged), {fact: staged[fact.level] for fact in FACTS}
    )
    publish_star(warehouse, draft)


def create_star_if_missing(warehouse: Warehouse, facts: Sequence[Fact] = FACTS) -> None:
    """Create any missing tables: dimensions seeded with their unknown member, and empty facts."""
    missing = [
        dimension.name
        for dimension in DIMENSIONS
        if dimension.table not in warehouse.tables
    ]
    if missing:
        unknown_members = build_unknown_members(warehouse.spark).selectExpr(
            f"{UNKNOWN_KEY}L AS sk", "*"
        )
        seed_members = unknown_members.where(
            f"dim_name IN ({string_literal_list(missing)})"
        )
        warehouse.commit(replace=write_members(warehouse, seed_members))
    warehouse.create_missing({fact.table: fact.schema for fact in facts})


def store_dimensions(warehouse: Warehouse, members: DataFrame) -> None:
    """Assign surrogate keys to the stacked ``members`` and overwrite the twelve dimensions."""
    warehouse.commit(replace=write_members(warehouse, assign_keys(members)))


def store_star(
    warehouse: Warehouse, members: DataFrame, cleaned: Mapping[Fact, DataFrame]
) -> None:
    """Assign surrogate keys, then overwrite the dimension and fact tables concurrently."""
    keyed_members = materialize(assign_keys(members), "members")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.commit(replace=write_members(warehouse, keyed_members)),
        lambda: store_facts(warehouse, cleaned, keyed_members),
    )
    drop_materialized(keyed_members)


def store_facts(
    warehouse: Warehouse, cleaned: Mapping[Fact, DataFrame], keyed_members: DataFrame
) -> None:
    """Overwrite facts using the keys in ``keyed_members``, committing each once fully written."""
    key_overrides = _find_displaced_members(keyed_members)
    lookup_dimensions = [
        dimension for fact in cleaned for dimension in fact.missable_dimensions
    ]
    if lookup_dimensions and not fits_broadcast(keyed_members):
        # With the brands filtered out, these members are small enough to broadcast.
        lookup_members = keyed_members.where(
            f"dim_name IN ({string_literal_list(d.name for d in lookup_dimensions)})"
        )
        keyed_members = materialize(
            lookup_members.select("dim_name", "sk", "clave").hint("rebalance"),
            "members",
        )

    def store_fact(fact: Fact) -> None:
        full_lookups = {
            d: _select_dimension_keys(d, keyed_members)
            for d in fact.missable_dimensions
        }
        rows = build_fact(fact, cleaned[fact], key_overrides | full_lookups)
        warehouse.commit(replace={fact.table: _write_fact(warehouse, fact, rows)})

    map_concurrently(warehouse.spark, store_fact, cleaned)


def write_additions(
    warehouse: Warehouse,
    members: DataFrame,
    cleaned: Mapping[Fact, DataFrame],
    last_keys: Mapping[Fact, int] | None = None,
) -> dict[str, Table]:
    """Write new fact rows and any of their ``members`` not yet in the dimensions.

    The caller appends everything in one commit, so referential integrity always holds. Existing
    members keep their keys and attributes, and existing facts are not reprocessed. Stored members
    are scanned once for the few relevant to this batch; only those are shuffled or validated.
    Pass ``last_keys`` to avoid recomputing each fact's :func:`last_key`.
    """
    incoming = materialize(members, "members")
    existing = materialize(
        find_conflicting_members(read_stored_members(warehouse), incoming), "members"
    )
    new_members = materialize(assign_available_keys(incoming, existing), "members")
    relevant_members = existing.union(new_members.select(existing.columns))
    key_overrides = _find_displaced_members(relevant_members)
    additions = write_members(warehouse, new_members)
    updated_tables = warehouse.tables | {
        name: warehouse.tables[name] + additions[name] for name in additions
    }

    def read_full_lookups(*facts: Fact) -> dict[Dimension, DataFrame]:
        return {
            d: warehouse.scan(updated_tables[d.table])
            for f in facts
            for d in f.missable_dimensions
        }

    def write_fact_rows(fact: Fact) -> Table:
        lookups = key_overrides | read_full_lookups(fact)
        key_offset = last_keys[fact] if last_keys else last_key(warehouse, fact)
        rows = build_fact(fact, cleaned[fact], lookups, key_offset)
        return _write_fact(warehouse, fact, rows)

    written = dict(
        zip(cleaned, map_concurrently(warehouse.spark, write_fact_rows, cleaned))
    )
    if full_lookups := read_full_lookups(*cleaned):
        other_members = relevant_members.where(
            f"dim_name NOT IN ({string_literal_list(d.name for d in full_lookups)})"
        )
        relevant_members = other_members.union(union_member_keys(full_lookups))
    require_valid_keys(
        relevant_members, {fact: warehouse.scan(written[fact]) for fact in written}
    )
    drop_materialized(incoming, existing, new_members, *key_overrides.values())
    return additions | {fact.table: table for fact, table in written.items()}


def write_members(warehouse: Warehouse, keyed_members: DataFrame) -> dict[str, Table]:
    """Write stacked members in one pass, producing one table per non-empty dimension."""
    columns = {dimension: dimension_column_exprs(dimension) for dimension in DIMENSIONS}
    wide_exprs = {
        name: f"IF(dim_name = {text(dimension.name)}, {expr}, NULL)"
        for dimension, column_exprs in columns.items()
        for name, expr in column_exprs.items()
    }
    wide = keyed_members.selectExpr(
        *alias_exprs(wide_exprs),
        f"array_position(array({string_literal_list(d.name for d in DIMENSIONS)}), dim_name) - 1 AS place",
    )
    dtypes = dict(wide.dtypes)
    partitions = warehouse.write_parts("dimensions", wide, "place")
    return {
        d.table: Table(
            ", ".join(f"{c} {dtypes[c]}" for c in columns[d]), partitions[index].folders
        )
        for index, d in enumerate(DIMENSIONS)
        if index in partitions
    }


def read_stored_members(warehouse: Warehouse) -> DataFrame:
    """Return ``dim_name``, ``sk`` and ``clave`` for every row of the twelve dimensions."""
    when_clauses = " ".join(
        f"WHEN {d.key} IS NOT NULL OR {d.business_key} IS NOT NULL THEN {text(d.name)}"
        for d in DIMENSIONS
    )
    return warehouse.read_together(
        [dimension.table for dimension in DIMENSIONS]
    ).selectExpr(
        f"CASE {when_clauses} END AS dim_name",
        f"coalesce({', '.join(d.key for d in DIMENSIONS)}) AS sk",
        f"coalesce({', '.join(f'string({d.business_key})' for d in DIMENSIONS)}) AS clave",
    )


def validate_star(warehouse: Warehouse) -> None:
    """Raise ``ConstraintViolation`` if any primary, business or foreign key is invalid."""
    facts = {
        fact: warehouse.read(fact.table)
        for fact in FACTS
        if fact.table in warehouse.tables
    }
    require_valid_keys(read_stored_members(warehouse), facts)


def publish_star(
    warehouse: Warehouse, draft: Warehouse, marks: Mapping[str, object] | None = None
) -> None:
    """Validate a draft and commit its tables to the warehouse.

    Staging tables, facts and aggregates from earlier loads are dropped in the same commit.
    """
    validate_star(draft)
    superseded_tables = [
        *STAGING_SCHEMAS,
        REJECTED_RECORDS,
        DELIVERED_FILES,
        *(fact.table for fact in FACTS),
    ]
    marks = {ADDED_FEEDS: [], **(marks or {})}
    warehouse.commit(
        replace=draft.tables, drop=[*superseded_tables, *AGGREGATES], marks=marks
    )


def last_key(warehouse: Warehouse, fact: Fact) -> int:
    """Return the highest surrogate key assigned in the fact table, with a minimum of 0.

    Keys increase across loads, so only the latest non-empty load is read. Any operation that breaks
    this ordering records a high-water mark under the key column's name.
    """
    high_water_mark = warehouse.marks.get(fact.key, 0)
    for load in reversed(warehouse.tables[fact.table].loads()):
        max_key = warehouse.scan(load).selectExpr(f"max({fact.key})").first()[0]
        if max_key is not None:
            return max(max_key, high_water_mark)
    return high_water_mark


def _write_fact(warehouse: Warehouse, fact: Fact, rows: DataFrame) -> Table:
    """Write rows partitioned by filing month, avoiding small files from late-arriving rows.

    Rows whose filing month matches their file month are written without a shuffle. The few others
    go to a temporary partition, one file per task, and only they are shuffled by filing month.
    """
    partition_expr = f"IF(month({FILING_MONTH}) = file_month, {FILING_MONTH}, DATE '{_DEFERRED_PARTITION}')"
    table = warehouse.write(
        fact.table, rows.withColumn(FILING_MONTH, F.expr(partition_expr)), FILING_MONTH
    )
    folder = f"{warehouse.root}/{table.folders[0]}"
    deferred_folder = f"{FILING_MONTH}={_DEFERRED_PARTITION}"
    fs = FileSystem(warehouse.spark, folder)
    if deferred_folder in fs.names_in(folder):
        late_rows = warehouse.spark.read.schema(table.schema).parquet(
            f"{folder}/{deferred_folder}"
        )
        dated_rows = late_rows.withColumn(
            FILING_MONTH, F.expr(month_start_from_key(fact.role("oficializacion").key))
        )
        with unsorted_writes(warehouse.spark):
            dated_rows.hint("rebalance", FILING_MONTH).write.parquet(
                folder, "append", FILING_MONTH
            )
        fs.remove(f"{folder}/{deferred_folder}")
    return table


def _find_displaced_members(members: DataFrame) -> dict[Dimension, DataFrame]:
    """Return the members whose keys require a lookup join, by dimension. Usually there are none."""
    displaced_members = displaced(members)
    dim_names = displaced_members.selectExpr("collect_set(dim_name)").first()[0]

    def build_lookup(dimension: Dimension) -> tuple[Dimension, DataFrame]:
        return dimension, materialize(
            _select_dimension_keys(dimension, displaced_members), "displaced"
        )

    return dict(
        map_concurrently(
            members.sparkSession,
            build_lookup,
            (d for d in DIMENSIONS if d.name in dim_names),
        )
    )


def _select_dimension_keys(dimension: Dimension, members: DataFrame) -> DataFrame:
    dimension_members = members.where(f"dim_name = {text(dimension.name)}")
    return dimension_members.selectExpr(
        f"sk AS {dimension.key}", f"clave AS {dimension.business_key}"
    )
