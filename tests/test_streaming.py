"""Tests for streaming queries across multiple micro-batches, restarts and batch replays."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import collect_multiset, write_landing_file, collect_rows, make_rows
from tradehouse.analytics.star import StoredStar
from tradehouse.model.feed import ITEM
from tradehouse.plans.star_load import read_stored_members, validate_star
from tradehouse.sources.landed import LandedTables
from tradehouse.sources.warehouse import Warehouse
from tradehouse.streaming.office_totals import OFFICE_TOTALS, start_office_totals
from tradehouse.streaming.open_items import get_backlog, start_open_items
from tradehouse.streaming.staging import start_staging_load
from tradehouse.streaming.star import start_star_load

COLUMNS = "despacho_cifrado item oficializacion cancelacion posicion rubro imponible_usd file_month"
EARLY_ROWS = make_rows(
    COLUMNS,
    ("A", "1", "10/01/2025", "12/01/2025", "0101", "Z", "1", 1),
    ("B", "1", "11/01/2025", None, "0101", "Z", "2", 1),
    ("C", "1", "30/12/2025", None, None, None, None, 12),
)
LATE_ROWS = make_rows(
    COLUMNS,
    ("A", "1", "10/01/2025", None, "0101", "A", "4", 6),
    ("B", "1", "11/01/2025", "01/06/2025", "0202", "B", "8", 6),
    ("C", "1", "21/12/2025", None, "0202", "B", None, 6),
    (None, "1", None, None, "0202", "B", "16", 6),
)


class CrashingWarehouse(Warehouse):
    """Warehouse that fails the stream after a batch is committed but before Spark checkpoints it."""

    def commit(self, **changes) -> None:
        super().commit(**changes)
        if changes.get("marks"):
            raise ConnectionError("made-up crash")


@pytest.fixture
def run_with_crash(spark, warehouse, tmp_path):
    def run(start_query) -> Warehouse:
        read_stream = partial(
            LandedTables(spark, str(tmp_path)).raw_stream, ITEM, files_per_batch=1
        )
        write_landing_file(tmp_path, ITEM, "early", EARLY_ROWS)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query(
                CrashingWarehouse(spark, warehouse.root), read_stream()
            ).awaitTermination()
        write_landing_file(tmp_path, ITEM, "empty", [])
        write_landing_file(tmp_path, ITEM, "late", LATE_ROWS)
        start_query(Warehouse(spark, warehouse.root), read_stream()).awaitTermination()
        return Warehouse(spark, warehouse.root)

    return run


def test_staging_loads_each_row_exactly_once(run_with_crash):
    staged_df = run_with_crash(partial(start_staging_load, level=ITEM)).read("stg_item")
    assert collect_rows(staged_df, "count(*)", "sum(imponible_usd)") == [(7, 31)]


def test_late_rows_update_filing_month_totals(run_with_crash):
    totals_df = run_with_crash(start_office_totals).read(OFFICE_TOTALS)
    assert collect_multiset(totals_df, "anio_mes", "items", "cif_usd") == {
        ("2025-01", 4, Decimal(15)): 1,
        ("2025-12", 2, None): 1,
        (None, 1, Decimal(16)): 1,
    }


def test_closed_items_never_reopen(run_with_crash):
    open_items_df = get_backlog(run_with_crash(start_open_items))
    assert collect_rows(open_items_df) == [("C", 1, date(2025, 12, 21), 12, 10)]


def test_dimension_members_retain_original_attributes(run_with_crash):
    warehouse = run_with_crash(start_star_load)
    validate_star(warehouse)
    totals_df = StoredStar(warehouse).totals(
        ["posicion_ncm", "rubro"], ["items", "cif_usd"]
    )
    assert sorted(collect_rows(totals_df)) == [
        ("0101", "Z", 3, 7),
        ("0202", "B", 3, 24),
        ("ND", "NO DEFINIDO", 1, None),
    ]


def test_star_load_seeds_unknown_members_on_empty_stream(spark, warehouse, tmp_path):
    (tmp_path / "bronze_item.parquet").mkdir()
    empty_stream = LandedTables(spark, str(tmp_path)).raw_stream(ITEM)
    start_star_load(warehouse, empty_stream).awaitTermination()
    assert collect_multiset(read_stored_members(warehouse), "sk") == {(-1,): 12}
