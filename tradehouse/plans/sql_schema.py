"""Register the warehouse as a catalog schema, so that ``dw.vw_item`` resolves in any session.

With a persistent catalog, such as a Hive metastore, other applications can query it too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehouse.analytics.star import is_aggregate_current
from tradehouse.analytics.summaries import VIEWS, build_view_definitions
from tradehouse.functions.literals import text
from tradehouse.model.measures import AGGREGATES
from tradehouse.model.star import DIMENSIONS, FILING_MONTH, ITEM_FACT
from tradehouse.operators.tables import stack, union_all
from tradehouse.plans.staging import STAGING_SCHEMAS
from tradehouse.runtime import materialize
from tradehouse.sources.filesystem import FileSystem
from tradehouse.sources.warehouse import Warehouse

SQL_SCHEMA = "dw"

# SQL aliases for the fact tables.
FACT_ALIASES = {"fact_item": "fact_aduana_item", "fact_subitem": "fact_aduana_subitem"}

_TABLES = (*STAGING_SCHEMAS, *(d.table for d in DIMENSIONS), *FACT_ALIASES, *AGGREGATES)
_LINEAGE = ("file_month", "file_path")


def publish_schema(warehouse: Warehouse, schema: str = SQL_SCHEMA) -> None:
    """Sync the schema with the current staging tables, dimensions, facts, aggregates and views.

    No data is copied. Each table is a view over an external table in ``<schema>_files``, whose
    partitions point to the table's current folders. Objects missing from the warehouse are dropped.
    The folders are fixed until the next publish, so the views can safely read an up-to-date
    aggregate instead of the item fact table.
    """
    sql = warehouse.spark.sql
    root = FileSystem(warehouse.spark, warehouse.root).qualified(warehouse.root)
    for name in (schema, f"{schema}_files"):
        sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {text(f'{root}/_schemas/{name}')}"
        )

    definitions = {}
    for name in _TABLES:
        external_table = f"{schema}_files.{name}"
        sql(f"DROP TABLE IF EXISTS {external_table}")
        if name in warehouse.tables:
            _create_external_table(warehouse, root, name, external_table)
            columns = [
                column
                for column in warehouse.read(name).columns
                if column not in _LINEAGE
            ]
            view_names = [name, FACT_ALIASES.get(name, name)]
            definitions |= dict.fromkeys(
                view_names, f"SELECT {', '.join(columns)} FROM {external_table}"
            )
    if ITEM_FACT.table in definitions:
        current_aggregates = [
            name for name in AGGREGATES if is_aggregate_current(warehouse, name)
        ]
        definitions |= build_view_definitions(schema, current_aggregates)

    for name in (*_TABLES, *FACT_ALIASES.values(), *VIEWS):
        if name in definitions:
            sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {definitions[name]}")
        else:
            sql(f"DROP VIEW IF EXISTS {schema}.{name}")


def profile_schema(spark: SparkSession, schema: str = SQL_SCHEMA) -> DataFrame:
    """Return a snapshot of row and null counts for every column of a fully published schema."""

    def profile_table(name: str) -> DataFrame:
        df = spark.table(name)
        count_exprs = (f"count({column}) AS {column}" for column in df.columns)
        column_stats = [
            (text(column), "row_count", f"row_count - {column}")
            for column in df.columns
        ]
        return df.selectExpr("count(*) AS row_count", *count_exprs).selectExpr(
            f"{text(name)} AS object_name",
            stack(column_stats, ["column_name", "row_count", "null_rows"]),
        )

    names = (FACT_ALIASES.get(name, name) for name in (*_TABLES, *VIEWS))
    return materialize(
        union_all(profile_table(f"{schema}.{name}") for name in names), "profile"
    )


def _create_external_table(
    warehouse: Warehouse, root: str, name: str, external_table: str
) -> None:
    table = warehouse.tables[name]
    partition_columns = [FILING_MONTH, "folder"] if table.partitioned else ["folder"]
    warehouse.spark.sql(
        f"CREATE TABLE {external_table} ({table.schema}, folder int) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {text(f'{root}/{name}')}"
    )

    def build_partition_clause(index: int, folder: str) -> str:
        values = {"folder": index, FILING_MONTH: text(folder.rpartition("=")[2])}
        partition_spec = ", ".join(
            f"{column} = {values[column]}" for column in partition_columns
        )
        return f"PARTITION ({partition_spec}) LOCATION {text(f'{root}/{folder}')}"

    if folders := warehouse.data_folders(table):
        partitions = " ".join(
            build_partition_clause(index, folder)
            for index, folder in enumerate(folders)
        )
        warehouse.spark.sql(f"ALTER TABLE {external_table} ADD {partitions}")
    # Without size statistics, Spark treats even small lookup tables as huge and uses shuffle joins.
    warehouse.spark.sql(f"ANALYZE TABLE {external_table} COMPUTE STATISTICS NOSCAN")
