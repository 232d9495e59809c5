"""Helpers for building, combining and profiling DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehouse.functions.literals import text

_MIN_REPARTITION_BYTES = 2**20
_ROW_GROUP_BYTES = 2**27


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns in the same order."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame, partition_by: str) -> DataFrame:
    """Repartition across all cores if the input may be a single row group, read by only one task.

    Shuffling a small input costs less than cleaning it on one core. Larger inputs are unchanged.
    """
    if not _MIN_REPARTITION_BYTES <= estimate_size_bytes(df) <= _ROW_GROUP_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, partition_by)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build ``selectExpr`` arguments from a mapping of column names to SQL expressions."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def stack(rows: Sequence[Sequence[str]], columns: Sequence[str]) -> str:
    """Build a ``stack`` call that expands each input row into the given rows of SQL expressions."""
    args = ", ".join(expr for row in rows for expr in row)
    return f"stack({len(rows)}, {args}) AS ({', '.join(columns)})"


def create_literal_df(
    spark: SparkSession,
    columns: Sequence[str],
    rows: Iterable[Sequence[str | int | None]],
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike ``createDataFrame``, starts no Python worker."""

    def to_sql_literal(value: str | int | None) -> str:
        return str(value) if isinstance(value, int) else text(value)

    values = ", ".join(f"({', '.join(map(to_sql_literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS constants({', '.join(columns)})"
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def null_count_expr(columns: Iterable[str]) -> str:
    """Return SQL that counts how many of ``columns`` are null in each row."""
    return " + ".join(f"int({name} IS NULL)" for name in columns)


def count_and_sum(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``name``, ``row_count`` and ``total`` of each single-column DataFrame in one pass."""
    combined_df = union_all(
        df.selectExpr(
            f"{text(name)} AS name", "1 AS counts", f"`{df.columns[0]}` AS value"
        )
        for name, df in dfs.items()
    )
    placeholder_df = create_literal_df(
        combined_df.sparkSession, ["name"], ([name] for name in dfs)
    )
    return (
        combined_df.union(placeholder_df.selectExpr("name", "0", "NULL"))
        .groupBy("name")
        .agg(F.sum("counts").alias("row_count"), F.sum("value").alias("total"))
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``name``, ``row_count``, ``column_count`` and ``null_cells`` for each table."""
    null_counts = {
        name: df.selectExpr(f"{null_count_expr(df.columns)} AS cells")
        for name, df in tables.items()
    }
    column_counts = ", ".join(
        f"{text(name)}, {len(df.columns)}" for name, df in tables.items()
    )
    return count_and_sum(null_counts).selectExpr(
        "name",
        "row_count",
        f"map({column_counts})[name] AS column_count",
        "nvl(total, 0) AS null_cells",
    )
