"""Tests that job read, shuffle and write volumes are proportional to the input."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from tests.builders import (
    collect_multiset,
    cleaned,
    build_csv_records,
    write_landing_file,
    collect_rows,
    make_rows,
    raw_levels,
    records,
)
from tradehouse.analytics.prices import compute_trimmed_price_per_kilo
from tradehouse.analytics.star import FeedStar
from tradehouse.model.feed import ITEM, SUBITEM
from tradehouse.model.measures import AGGREGATES
from tradehouse.model.star import FILING_MONTH, ITEM_FACT
from tradehouse.plans import monthly_totals
from tradehouse.plans.month_replace import replace_month
from tradehouse.plans.reporting import update_aggregates
from tradehouse.plans.sql_schema import publish_schema
from tradehouse.plans.star_load import last_key, load_star, validate_star
from tradehouse.queries import ingest, jobs
from tradehouse.sources.landed import LandedTables
from tradehouse.sources.warehouse import Warehouse
from tradehouse.streaming.open_items import get_backlog, start_open_items
from tradehouse.streaming.star import start_star_load

ROW_COUNT = 3000


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory) -> str:
    """Write three CSV files to bronze separately, padded with blank lines that are never staged."""
    data_dir = tmp_path_factory.mktemp("delivered")
    for level, month in ((ITEM, 1), (SUBITEM, 1), (SUBITEM, 2)):
        content = {
            level.file_name(2025, month): build_csv_records(level, [{"item": "1"}])
            + [b"\n"] * ROW_COUNT
        }
        bronze_df = records(spark, content).coalesce(1)
        bronze_df.write.parquet(str(data_dir / "bronze_csv.parquet"), "append")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "files"),
    [(jobs.staging_load, 3), (ingest.scan_items, 1), (ingest.scan_subitems, 2)],
)
def test_load_scans_its_input_files_once_to_list_and_once_to_parse(
    spark, delivered, work_done, job, files
):
    with work_done() as metrics:
        job(spark, delivered).collect()
    assert metrics["read"] // ROW_COUNT == 2 * files


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> str:
    """Publish a SQL schema with many items, small dimensions and up-to-date aggregates."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("published")))
    load_star(
        warehouse,
        raw_levels(spark, [{"operacion": "IMPORTACION"}] * ROW_COUNT),
        [ITEM_FACT],
    )
    update_aggregates(warehouse)
    publish_schema(warehouse, "imports")
    return "imports"


@pytest.mark.parametrize(
    "view", ["vw_evolucion_mensual", "vw_top_productos", "vw_aduana_volumen"]
)
def test_aggregate_backed_view_does_not_scan_facts(spark, published, work_done, view):
    with work_done() as metrics:
        assert collect_rows(spark.table(f"{published}.{view}"), "items") == [
            (ROW_COUNT,)
        ]
    assert metrics["read"] == 1


@pytest.mark.parametrize("view", ["vw_item", "vw_importaciones_pais"])
def test_view_joins_small_dimensions_without_shuffling_facts(
    spark, published, work_done, view
):
    with work_done() as metrics:
        assert spark.table(f"{published}.{view}").collect()
    assert metrics["shuffled"] < 10


def test_monthly_aggregates_share_scan_and_include_edge_case_rows(
    spark, warehouse, work_done
):
    items = make_rows(
        "oficializacion operacion pais_origen aduana imponible_usd fob_usd iva kilo_bruto",
        *[("05/01/2025", "IMPORTACION", "CHINA", "SUR", "1,5", "1", "0,1", None)]
        * ROW_COUNT,
        ("06/01/2025", "IMPORTACION", None, "NORTE", None, "-2", None, "3"),
        ("05/01/2024", None, "CHINA", "SUR", "0", None, None, None),
        (None,) * 8,
    )
    raw = raw_levels(spark, items)
    load_star(warehouse, raw, [ITEM_FACT])
    with work_done() as metrics:
        update_aggregates(warehouse)
    for name, aggregate in AGGREGATES.items():
        actual = warehouse.read(name)
        expected = FeedStar(raw).totals(*aggregate)
        assert (actual.dtypes, collect_multiset(actual)) == (
            expected.dtypes,
            collect_multiset(expected),
        )
    assert metrics["read"] // ROW_COUNT == 2


def test_deleting_month_avoids_extra_scans_and_preserves_null_rows(
    spark, warehouse, work_done
):
    items = make_rows(
        "item oficializacion file_month",
        *[("1", "05/01/2025", 1), ("3", "05/03/2025", 3)] * ROW_COUNT,
        *[("3", None, 3), (None, None, None)] * 2,
    )
    load_star(warehouse, raw_levels(spark, items), [ITEM_FACT])
    expected = collect_multiset(
        warehouse.read(ITEM_FACT.table).where("item IS DISTINCT FROM 3")
    )
    max_key = last_key(warehouse, ITEM_FACT)
    header_only = records(spark, {ITEM.file_name(2025, 3): build_csv_records(ITEM, [])})
    with work_done() as metrics:
        replace_month(warehouse, header_only, "marzo", silver=False)
    assert (
        collect_multiset(warehouse.read(ITEM_FACT.table)) == expected
        and expected.total() == ROW_COUNT + 2
    )
    assert last_key(warehouse, ITEM_FACT) == max_key
    # Scans: both months for the max key, March to find its partitions, January twice to aggregate.
    assert metrics["read"] // ROW_COUNT == 2 + 1 + 2


def test_single_row_batch_does_not_shuffle_brand_dimension(
    spark, warehouse, tmp_path, work_done
):
    brands = [{"marca_item": f"brand {number}"} for number in range(ROW_COUNT)]
    load_star(warehouse, raw_levels(spark, brands), [ITEM_FACT])
    write_landing_file(
        tmp_path, ITEM, "one", [{"marca_item": "brand 7", "aduana": "SUR"}]
    )
    stream = LandedTables(spark, str(tmp_path)).raw_stream(ITEM)
    with work_done() as metrics:
        start_star_load(warehouse, stream).awaitTermination()
    assert metrics["shuffled"] < ROW_COUNT / 5 and metrics["written"] < 50
    assert warehouse.read("dim_marca").count() == ROW_COUNT + 1
    validate_star(warehouse)


def test_small_batch_does_not_rewrite_backlog(spark, warehouse, tmp_path, work_done):
    def ingest_batch(name: str, rows: list[dict]) -> None:
        write_landing_file(
            tmp_path, ITEM, name, [{"despacho_cifrado": "A", **row} for row in rows]
        )
        stream = LandedTables(spark, str(tmp_path)).raw_stream(ITEM)
        start_open_items(warehouse, stream).awaitTermination()

    ingest_batch("many", [{"item": str(number)} for number in range(ROW_COUNT)])
    with work_done() as metrics:
        ingest_batch(
            "few", [{"item": "0", "cancelacion": "01/02/2025"}, {"item": "-1"}]
        )
    assert metrics["written"] == 2
    assert collect_multiset(get_backlog(warehouse), "item") == Counter(
        (n,) for n in (-1, *range(1, ROW_COUNT))
    )


def test_late_arriving_rows_produce_one_file_per_month_partition(
    spark, warehouse, tmp_path
):
    for month in range(1, 7):
        dates = [f"05/{month}/2025", "05/12/2024", "31/10/0001", None]
        rows = [{"oficializacion": day, "file_month": month} for day in dates]
        write_landing_file(tmp_path, ITEM, str(month), rows)
    load_star(
        warehouse, LandedTables(spark, str(tmp_path)).raw_levels(ITEM), [ITEM_FACT]
    )
    facts = warehouse.read(ITEM_FACT.table)
    assert set(Counter(Path(path).parent for path in facts.inputFiles()).values()) == {
        1
    }
    assert collect_multiset(facts, f"string({FILING_MONTH})") == Counter(
        [("2024-12-01",), ("0001-10-01",), (None,)] * 6
        + [(f"2025-0{m}-01",) for m in range(1, 7)]
    )


def test_filter_excluding_merged_months_is_pushed_down(spark, samples, capsys):
    items = LandedTables(spark, str(samples / "sf0.001")).cleaned(
        ITEM, monthly_totals.ITEM_COLUMNS
    )
    items.where("file_month NOT IN (1, 2)").explain("formatted")
    assert "PushedFilters: [Not(In(file_month, [1,2]))]" in capsys.readouterr().out


def test_later_trimming_iterations_read_only_unconverged_codes(spark, work_done):
    prices = [("steady", 5)] * ROW_COUNT + [
        ("wild", cif) for cif in [1] * 40 + [2, 50, 10**9]
    ]
    rows = make_rows(
        "operacion posicion imponible_usd kilo_neto",
        *(("IMPORTACION", code, str(cif), "1") for code, cif in prices),
    )
    with work_done() as metrics:
        trimmed = compute_trimmed_price_per_kilo(cleaned(spark, ITEM, rows))
    assert sorted(collect_rows(trimmed, "posicion", "rounds")) == [
        ("steady", 0),
        ("wild", 3),
    ]
    assert metrics["read"] // ROW_COUNT == 2
