"""Compare each built-in job with its equivalent SQL on dirty, skewed data and on empty tables."""

from __future__ import annotations

import inspect
import json
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import collect_rows
from tests.second_opinion import assert_matches_sql
from tradehouse.queries import (
    analyses,
    audits,
    ingest,
    jobs,
    star_schema,
    streams,
    studies,
    summaries,
)
from tradehouse.queries.equivalent_sql import get_equivalent_sql

JOBS = [
    job
    for module in (
        ingest,
        star_schema,
        audits,
        summaries,
        analyses,
        studies,
        jobs,
        streams,
    )
    for _, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and get_equivalent_sql(job)
]

# Synthetic edge-case values injected into the sample data.
EDGE_CASE_STRINGS = [
    None,
    None,
    "ND",
    "NO DEFINIDO",
    " NA ",
    "0",
    "-7,5",
    "1/1/1900",
    "😀",
    "￮",
    'a"\n',
]


def read_landing_tables(folder: Path) -> dict[str, pa.Table]:
    paths = [*folder.glob("bronze_*.parquet"), *folder.glob("prior_*.parquet")]
    return {path.name: pq.read_table(path) for path in paths}


def add_dirty_and_skewed_rows(table: pa.Table) -> pa.Table:
    """Append row copies with edge-case values, then repeat one row to form a third of the result."""
    rng = random.Random(table.num_columns)
    rows = table.to_pylist()

    def maybe_corrupt(row: dict, field: pa.Field) -> object:
        if field.name in ("file_month", "dim_name") or rng.random() > 0.2:
            return row[field.name]
        return rng.choice(EDGE_CASE_STRINGS) if field.type == pa.string() else None

    rows += [
        {f.name: maybe_corrupt(row, f) for f in table.schema}
        for row in rng.choices(rows, k=1500)
    ]
    return pa.Table.from_pylist(
        rows + [rng.choice(rows)] * (len(rows) // 2), table.schema
    )


@pytest.fixture(scope="module")
def rough(samples, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("rough")
    for name, table in read_landing_tables(samples / "sf0.001").items():
        pq.write_table(
            table if name == "bronze_csv.parquet" else add_dirty_and_skewed_rows(table),
            folder / name,
        )
    return folder


@pytest.fixture(scope="module")
def empty(samples, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("empty")
    for name, table in read_landing_tables(samples / "sf0.001").items():
        pq.write_table(table.slice(0, 0), folder / name)
    return folder


@pytest.fixture(scope="module")
def comparisons(spark, request, rough, empty):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    folders = {"rough": rough, "empty": empty}

    def compare(job, landing: str) -> None:
        result_df = job(spark.newSession(), str(folders[landing]))
        assert_matches_sql(job, result_df, folders[landing])

    selected_cases = [
        (test.callspec.params["job"], test.callspec.params["landing"])
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def test_scripts_can_query_views_from_earlier_scripts(spark, rough):
    results_df = jobs.script_results(spark, str(rough))
    rows = [(number, json.loads(row)) for _, number, _, row in collect_rows(results_df)]
    assert {number for number, _ in rows} == {1, 2, 3}
    subitem_count = pq.read_metadata(rough / "bronze_subitem.parquet").num_rows
    assert sum(row["subitems"] for number, row in rows if number == 3) == subitem_count
