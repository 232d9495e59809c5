"""Helpers for validating a built-in job against its equivalent SQL, run in DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tradehouse.queries import analyses
from tradehouse.queries.equivalent_sql import get_equivalent_sql


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in data_dir.glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def assert_matches_sql(job: Callable, result_df: DataFrame, data_dir: Path) -> None:
    """Assert that the result matches the job's equivalent SQL, including row order for analyses."""
    sql = get_equivalent_sql(job)
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql.text)
        columns = relation.columns
        expected = relation.fetchall()
    if sql.states_whole_result:
        assert result_df.columns == columns
    actual = [tuple(row) for row in result_df.select(columns).collect()]
    missing = Counter(expected) - Counter(actual)
    surplus = Counter(actual) - Counter(expected)
    assert (
        not missing and not surplus
    ), f"missing {list(missing)[:3]}, surplus {list(surplus)[:3]}"
    if job.__module__ == analyses.__name__:
        assert actual == expected
