"""Named Parquet tables with atomic multi-table commits.

Overwriting Parquet in place leaves the warehouse incomplete if a job is interrupted. Instead, jobs
write to new folders and commit by adding a small JSON manifest that lists each table's folders.
Readers use the latest manifest. Nothing is overwritten or deleted, so a job can read a table while
replacing it, and uncommitted writes from an interrupted job stay invisible.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tradehouse.operators.tables import create_empty_df
from tradehouse.runtime import unsorted_writes
from tradehouse.sources.filesystem import FileSystem

_PUBLISHED = "published"
# Written folders are immutable, so their file listings can be cached.
_SCAN_CACHE_SIZE = 64


class TableNotFoundError(LookupError):
    """Raised when the requested table does not exist in the warehouse."""


@dataclass(frozen=True)
class Table:
    """Metadata for written data: its schema and its folders relative to the warehouse root."""

    schema: str
    folders: tuple[str, ...] = ()
    partitioned: bool = False

    def __add__(self, other: Table) -> Table:
        if other.schema != self.schema:
            raise ValueError(
                f"cannot append rows of ({other.schema}) to ({self.schema})"
            )
        return Table(
            self.schema,
            self.folders + other.folders,
            self.partitioned or other.partitioned,
        )

    @classmethod
    def of_parts(cls, schema: str, parts: Iterable[Table]) -> Table:
        """Combine unpartitioned parts into one table with the columns in ``schema``."""
        return cls(schema, tuple(folder for part in parts for folder in part.folders))

    def loads(self) -> list[Table]:
        """Split the table into one ``Table`` per write, oldest first."""
        return [
            Table(self.schema, (folder,), self.partitioned) for folder in self.folders
        ]


class Warehouse:
    """The tables under ``root`` as of the latest commit. Only one application may write at a time.

    Each commit also stores ``marks``: progress markers such as the last micro-batch ID or the
    months already merged. Tables and markers are updated atomically, so a restarted job knows
    exactly what has been loaded.
    """

    def __init__(
        self, spark: SparkSession, root: str, branch: str = _PUBLISHED
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.tables: dict[str, Table] = {}
        self.marks: dict[str, object] = {}
        self._files = FileSystem(spark, self.root)
        self._commit_folder = f"{self.root}/_commits/{branch}"
        self._version = 0
        self._lock = threading.Lock()
        self._scan = lru_cache(_SCAN_CACHE_SIZE)(self._open)
        self._read_last_commit()

    def draft(self, name: str) -> Warehouse:
        """Open a draft branch, initially empty, that is hidden from readers of the warehouse.

        It shares the warehouse root, so publishing its tables is a metadata-only commit.
        """
        draft = Warehouse(self.spark, self.root, f"draft-{name}")
        draft._scan = self._scan
        return draft

    def read(self, name: str) -> DataFrame:
        return self.scan(self._table(name))

    def read_together(self, names: Sequence[str]) -> DataFrame:
        """Read unpartitioned tables in one scan. Each row is null in the other tables' columns."""
        tables = [self._table(name) for name in names]
        return self.scan(
            Table.of_parts(", ".join(table.schema for table in tables), tables)
        )

    def scan(self, table: Table) -> DataFrame:
        """Read written data, whether or not it has been committed."""
        return self._scan(table)

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> Table:
        """Write ``df`` to a new folder. It is not part of table ``name`` until :meth:`commit`."""
        folder = _new_load_path(name)
        with unsorted_writes(df.sparkSession):
            df.write.parquet(f"{self.root}/{folder}", partitionBy=partition_by)
        return Table(
            get_schema_ddl(df), (folder,), partitioned=partition_by is not None
        )

    def write_parts(self, name: str, df: DataFrame, by: str) -> dict[int, Table]:
        """Write ``df`` partitioned on ``by`` in one pass and return a ``Table`` per partition.

        ``by`` is a SQL expression that must evaluate to a non-null integer.
        """
        folder = _new_load_path(name)
        path = f"{self.root}/{folder}"
        with unsorted_writes(df.sparkSession):
            df.selectExpr("*", f"{by} AS part").write.parquet(path, partitionBy="part")
        return {
            int(part.removeprefix("part=")): Table(
                get_schema_ddl(df), (f"{folder}/{part}",)
            )
            for part in self._files.names_in(path)
            if part.startswith("part=")
        }

    def commit(
        self,
        *,
        replace: Mapping[str, Table] | None = None,
        append: Mapping[str, Table] | None = None,
        drop: Iterable[str] = (),
        marks: Mapping[str, object] | None = None,
    ) -> None:
        """Commit all the given changes atomically.

        Raises ``FileExistsError`` if another writer has committed since this instance last did.
        """
        with self._lock:
            tables = {
                name: self.tables[name] for name in self.tables.keys() - set(drop)
            }
            tables.update(replace or {})
            for name, appended_table in (append or {}).items():
                tables[name] = (
                    tables[name] + appended_table if name in tables else appended_table
                )
            merged_marks = {**self.marks, **(marks or {})}
            manifest = {"tables": tables, "marks": merged_marks}
            self._files.create_text(
                self._commit_folder,
                f"{self._version + 1:010}.json",
                json.dumps(manifest, default=asdict, indent=1, sort_keys=True),
            )
            self.tables, self.marks, self._version = (
                tables,
                merged_marks,
                self._version + 1,
            )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a single table and return its stored rows."""
        self.commit(replace={name: self.write(name, df)})
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a single table and return the appended rows."""
        written_table = self.write(name, df)
        self.commit(append={name: written_table})
        return self.scan(written_table)

    def create_missing(self, schemas: Mapping[str, str]) -> None:
        """Create empty tables if they do not exist, leaving existing tables unchanged."""
        missing_tables = {
            name: Table(ddl) for name, ddl in schemas.items() if name not in self.tables
        }
        if missing_tables:
            self.commit(append=missing_tables)

    def data_folders(self, table: Table) -> list[str]:
        """List the folders holding the table's data files, expanding loads into their partitions."""
        folders = []
        for folder in table.folders:
            names = (
                self._files.names_in(f"{self.root}/{folder}")
                if table.partitioned
                else []
            )
            folders += [f"{folder}/{name}" for name in names if "=" in name]
            if not table.partitioned or any(
                name.endswith(".parquet") for name in names
            ):
                folders.append(folder)
        return folders

    def _table(self, name: str) -> Table:
        if name not in self.tables:
            raise TableNotFoundError(
                f"the warehouse at {self.root} has no table {name}"
            )
        return self.tables[name]

    def _open(self, table: Table) -> DataFrame:
        if not table.folders:
            return create_empty_df(self.spark, table.schema)
        paths = [f"{self.root}/{folder}" for folder in table.folders]
        reader = self.spark.read.schema(table.schema)
        if not table.partitioned:
            return reader.parquet(*paths)
        base_path = f"{self.root}/{table.folders[0].partition('/')[0]}"
        return reader.option("basePath", base_path).parquet(*paths).drop("load")

    def _read_last_commit(self) -> None:
        commits = [
            n for n in self._files.names_in(self._commit_folder) if n.endswith(".json")
        ]
        if not commits:
            return
        manifest = json.loads(
            self._files.read_text(f"{self._commit_folder}/{commits[-1]}")
        )
        self._version = int(commits[-1].removesuffix(".json"))
        self.marks = manifest["marks"]
        self.tables = {
            name: Table(entry["schema"], tuple(entry["folders"]), entry["partitioned"])
            for name, entry in manifest["tables"].items()
        }


def _new_load_path(name: str) -> str:
    """Return a unique partition-style path, so Spark can read partitioned loads as one table."""
    return f"{name}/load=x{uuid.uuid4().hex}"


def get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in df.dtypes)
