"""Builders for small test tables. Columns omitted from a row default to null."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tradehouse.model.feed import ITEM, SUBITEM, Level
from tradehouse.operators.cleaning import clean

Fields = Mapping[str, object]

_RECORD_SCHEMA = pa.schema(
    {"record_id": pa.int64(), "file_path": pa.string(), "raw_bytes": pa.binary()}
)


def table(spark: SparkSession, **columns: Sequence | pa.Array) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def build_raw_table(level: Level, rows: Iterable[Fields]) -> pa.Table:
    """Build an Arrow table of raw rows. ``file_month`` defaults to 1 (January)."""
    schema = pa.schema(
        dict.fromkeys(level.columns, pa.string()) | {"file_month": pa.int32()}
    )
    return pa.Table.from_pylist([{"file_month": 1, **row} for row in rows], schema)


def raw(spark: SparkSession, level: Level, rows: Iterable[Fields]) -> DataFrame:
    return spark.createDataFrame(build_raw_table(level, rows)).coalesce(2)


def raw_levels(
    spark: SparkSession, items: Iterable[Fields], subitems: Iterable[Fields] = ()
) -> dict[Level, DataFrame]:
    return {ITEM: raw(spark, ITEM, items), SUBITEM: raw(spark, SUBITEM, subitems)}


def cleaned(spark: SparkSession, level: Level, rows: Iterable[Fields]) -> DataFrame:
    return clean(raw(spark, level, rows), level)


def write_landing_file(
    landing_dir: Path, level: Level, name: str, rows: Iterable[Fields]
) -> None:
    """Write raw rows to a Parquet file in the landing directory."""
    table_dir = landing_dir / f"bronze_{level.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_raw_table(level, rows), table_dir / f"{name}.parquet")


def make_rows(columns: str, *rows: Sequence[object]) -> list[dict[str, object]]:
    """Convert tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def build_csv_record(
    fields: Sequence[str | None], line_terminator: str = "\r\n", **dialect
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerow(fields)
    return (buffer.getvalue().removesuffix("\r\n") + line_terminator).encode()


def build_csv_records(level: Level, rows: Iterable[Fields]) -> list[bytes]:
    """Build the header and data records of a well-formed monthly CSV file."""
    data = ([row.get(name) for name in level.columns] for row in rows)
    return [build_csv_record(fields) for fields in (level.headers, *data)]


def build_records_table(
    files: Mapping[str, Sequence[bytes]], first: int = 1, step: int = 1
) -> pa.Table:
    """Flatten files into a table of records, reversed to expose any dependence on row order."""
    file_records = [
        (path, record) for path, content in files.items() for record in content
    ]
    rows = [(first + index * step, *entry) for index, entry in enumerate(file_records)]
    return pa.Table.from_pylist(
        make_rows(" ".join(_RECORD_SCHEMA.names), *reversed(rows)), _RECORD_SCHEMA
    )


def records(
    spark: SparkSession, files: Mapping[str, Sequence[bytes]], **ids: int
) -> DataFrame:
    return spark.createDataFrame(build_records_table(files, **ids)).coalesce(2)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.selectExpr(*columns or "*").collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Like :func:`collect_rows`, but return a multiset for order-independent comparison."""
    return Counter(collect_rows(df, *columns))
