"""Tests for warehouse commits, drafts, CSV exports and incremental monthly updates."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import collect_multiset, cleaned, collect_rows, make_rows, table
from tradehouse.model.feed import ITEM
from tradehouse.plans.latest_items import NULL_KEY_ITEMS, LatestItems
from tradehouse.plans.monthly_totals import merge_months
from tradehouse.sources.warehouse import Warehouse

# Synthetic strings that CSV writers and readers tend to corrupt.
EDGE_CASE_STRINGS = [
    'a,"b"',
    '"',
    '""',
    '"""x',
    "C:\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "a\n\nb",
    "#1",
    "NA",
    "null",
    "ñ😀\u2028x",
    "\ufeffx",
    "a\0b",
    "\0b",
    "\uffff",
    "x" * 70_000,
    None,
]


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


def test_only_committed_rows_are_visible(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    uncommitted = warehouse.write("numbers", spark.range(9))
    warehouse.draft("trial").replace("others", spark.range(1))
    reopened = reopen_warehouse(warehouse)
    assert list(reopened.tables) == ["numbers"]
    assert reopened.read("numbers").count() == 2
    assert reopened.scan(uncommitted).count() == 9


def test_table_can_be_replaced_by_query_over_itself(spark, warehouse):
    before_df = warehouse.replace("numbers", spark.range(4))
    after_df = warehouse.replace("numbers", before_df.where("id > 2"))
    assert (before_df.count(), after_df.count()) == (4, 1)


def test_rejects_conflicting_commit(warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.commit(marks={"winner": "first"})
    with pytest.raises(FileExistsError):
        stale_writer.commit(marks={"winner": "second"})
    assert reopen_warehouse(warehouse).marks == {"winner": "first"}


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.create_missing({"numbers": "id int"})
    with pytest.raises(ValueError, match="cannot append"):
        warehouse.append("numbers", spark.range(1))
    assert warehouse.read("numbers").isEmpty()


ITEM_VERSIONS = make_rows(
    "despacho_cifrado item file_month cancelacion imponible_usd uso oficializacion",
    ("A", "1", 1, "09/01/2025", "9", "first", "01/01/2025"),
    ("A", "1", 3, None, None, "corrected", "01/01/2025"),
    ("B", "1", 2, None, "9", "open", "01/02/2025"),
    ("B", "1", 2, "01/02/2025", "1", "cheap", "01/02/2025"),
    ("B", "1", 2, "01/02/2025", "2", "dear", "01/02/2025"),
    ("C", None, 4, None, None, "keyless", None),
)
MONTH_ORDERS = pytest.mark.parametrize(
    "offers",
    [["1, 2, 3, 4"], ["3", "2, 3", "4", "1", "2"]],
    ids=["at once", "shuffled, repeated"],
)


@MONTH_ORDERS
def test_upsert_takes_entire_row_from_latest_version(spark, warehouse, offers):
    items_df = cleaned(spark, ITEM, ITEM_VERSIONS)
    for months in offers:
        LatestItems(reopen_warehouse(warehouse)).upsert(
            items_df.where(f"file_month IN ({months})")
        )
    latest_df = LatestItems(reopen_warehouse(warehouse)).read()
    assert sorted(
        collect_rows(latest_df, "uso", "file_month", "first_file_month", "cancelacion")
    ) == [
        ("corrected", 3, 1, None),
        ("dear", 2, 2, date(2025, 2, 1)),
    ]
    assert collect_rows(reopen_warehouse(warehouse).read(NULL_KEY_ITEMS), "uso") == [
        ("keyless",)
    ]


def test_upsert_applies_second_batch_for_same_month(spark, warehouse):
    first_df = cleaned(
        spark, ITEM, [ITEM_VERSIONS[2], ITEM_VERSIONS[5], ITEM_VERSIONS[5]]
    )
    second_df = cleaned(
        spark, ITEM, [ITEM_VERSIONS[4], ITEM_VERSIONS[5] | {"uso": "also keyless"}]
    )
    for batch_df in (first_df, second_df, second_df, first_df):
        LatestItems(warehouse).upsert(batch_df)
    assert collect_rows(LatestItems(warehouse).read(), "uso") == [("dear",)]
    assert collect_multiset(warehouse.read(NULL_KEY_ITEMS), "uso") == {
        ("keyless",): 2,
        ("also keyless",): 1,
    }


@MONTH_ORDERS
def test_monthly_merge_is_idempotent_and_assigns_late_rows_to_filing_month(
    spark, warehouse, offers
):
    items_df = cleaned(spark, ITEM, ITEM_VERSIONS)
    for months in offers:
        totals_df = merge_months(
            reopen_warehouse(warehouse), items_df.where(f"file_month IN ({months})")
        )
    assert collect_multiset(
        totals_df, "anio_mes", "items", "cif_usd", "last_file_month"
    ) == {
        ("2025-01", 2, Decimal(9), 3): 1,
        ("2025-02", 3, Decimal(12), 2): 1,
        (None, 1, None, 4): 1,
    }
