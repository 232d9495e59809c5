"""Tests for star schema repair, year appends and month replacement, using synthetic bad data."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    collect_multiset,
    build_csv_records,
    collect_rows,
    make_rows,
    raw_levels,
    records,
)
from tradehouse.model.feed import ITEM
from tradehouse.model.star import FACTS, ITEM_FACT
from tradehouse.plans.repair import QUARANTINED_MEMBERS, quarantine_of, repair
from tradehouse.plans.star_load import read_stored_members, validate_star
from tradehouse.plans.year_append import append_year
from tradehouse.sources.landed import LandedTables
from tradehouse.sources.warehouse import Warehouse

INVALID_TABLES = {
    "dim_marca": make_rows(
        "marca_sk marca",
        (1, "ACME"),
        (1, "ACME"),
        (2, "ACME"),
        (3, "BETA"),
        (3, "ZETA"),
        (None, "NUEVA"),
        (4, None),
        (-1, "INTRUSA"),
        (5, "NO DEFINIDO"),
    ),
    "dim_codes": make_rows(
        "dim_name sk clave",
        ("fecha", 20240105, "2024-01-05"),
        ("fecha", 7, "2024-02-01"),
    ),
    "dim_producto": [],
    "fact_item": make_rows(
        "item_sk item marca_sk fecha_oficializacion_sk",
        (10, 1, 1, 20240105),
        (10, 1, 1, 20240105),
        (11, 2, 2, 7),
        (11, 3, 3, 99),
        (None, 4, 4, None),
        (12, 5, -1, -1),
        (13, 6, 5, -1),
    ),
    "fact_subitem": [],
}


@pytest.fixture(scope="module")
def broken(spark, samples, tmp_path_factory) -> LandedTables:
    data_dir = tmp_path_factory.mktemp("broken")
    unknown_keys = {role.key: -1 for role in ITEM_FACT.roles}
    for table, rows in INVALID_TABLES.items():
        filename = f"prior_{table}.parquet"
        schema = pq.read_schema(samples / "sf0.001" / filename)
        pq.write_table(
            pa.Table.from_pylist([unknown_keys | row for row in rows], schema),
            data_dir / filename,
        )
    return LandedTables(spark, str(data_dir))


def collect_items(warehouse: Warehouse, *columns: str) -> list[tuple]:
    items_with_brand_df = warehouse.read("fact_item").join(
        warehouse.read("dim_marca"), "marca_sk"
    )
    return sorted(collect_rows(items_with_brand_df, "item", *columns))


def test_repair_preserves_valid_keys_and_quarantines_invalid_rows(
    spark, warehouse, broken, tmp_path
):
    repair(warehouse, broken.prior_members(), broken.prior_facts())
    brand_keys = {
        brand: key for key, brand in collect_rows(warehouse.read("dim_marca"))
    }
    assert [brand_keys.pop(brand) for brand in ("ACME", "BETA", "NO DEFINIDO")] == [
        1,
        3,
        -1,
    ]
    assert (
        brand_keys.keys() == {"ZETA", "NUEVA", "INTRUSA"}
        and min(brand_keys.values()) > 5
    )
    assert collect_items(warehouse, "marca", "fecha_oficializacion_sk") == [
        (1, "ACME", 20240105),
        (2, "ACME", 20240201),
        (3, "BETA", -1),
        *((item, "NO DEFINIDO", -1) for item in (4, 5, 6)),
    ]
    item_keys = dict(collect_items(warehouse, "item_sk"))
    assert (
        item_keys[1],
        min(item_keys[2], item_keys[3]),
        item_keys[5],
        item_keys[6],
    ) == (10, 11, 12, 13)
    reasons = dict(
        collect_rows(warehouse.read(quarantine_of(ITEM_FACT)), "item", "reason")
    )
    assert reasons.keys() == {1, 2, 3, 4, 6}
    assert (reasons[1], reasons[6]) == ("repeated", "changed marca_sk")
    assert collect_multiset(warehouse.read(QUARANTINED_MEMBERS), "sk") == Counter(
        (key,) for key in (1, 2, 3, None, 4, -1, 5, 7)
    )

    rerun_warehouse = Warehouse(spark, str(tmp_path / "again"))
    members_df = read_stored_members(warehouse).unionByName(
        broken.prior_members().limit(0), True
    )
    repair(
        rerun_warehouse,
        members_df,
        {fact: warehouse.read(fact.table) for fact in FACTS},
    )
    assert collect_multiset(read_stored_members(rerun_warehouse)) == collect_multiset(
        read_stored_members(warehouse)
    )
    assert collect_multiset(rerun_warehouse.read("fact_item")) == collect_multiset(
        warehouse.read("fact_item")
    )
    assert rerun_warehouse.read(quarantine_of(ITEM_FACT)).isEmpty()


def test_append_year_reuses_existing_members_and_is_idempotent(
    spark, warehouse, broken
):
    repair(warehouse, broken.prior_members(), broken.prior_facts())
    facts_before = collect_multiset(warehouse.read("fact_item"))
    members_before = collect_multiset(read_stored_members(warehouse))
    raw = raw_levels(spark, make_rows("item marca_item", ("7", "ACME"), ("8", "OTRA")))
    for _ in range(2):
        append_year(warehouse, raw, "2025")
    validate_star(warehouse)
    assert facts_before < collect_multiset(
        warehouse.read("fact_item")
    ) and members_before < collect_multiset(read_stored_members(warehouse))
    new_items = collect_items(warehouse, "marca", "marca_sk = 1")[6:]
    assert new_items == [(7, "ACME", True), (8, "OTRA", False)]


def build_item_csv(*rows: tuple) -> list[bytes]:
    return build_csv_records(
        ITEM, make_rows("item oficializacion aduana imponible_usd", *rows)
    )
