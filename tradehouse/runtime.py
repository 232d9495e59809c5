"""Spark runtime utilities: session setup, shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import cache
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tradehouse.sources.filesystem import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 12
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Per session: the active write count and an ExitStack that restores the config when it hits zero.
_active_writes: dict[SparkSession, tuple[int, ExitStack]] = {}
_writes_lock = threading.Lock()

# Scratch path of each DataFrame returned by ``materialize`` in this process.
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(app_name: str = "tradehouse") -> SparkSession:
    """Get or create the CLI's Spark session. Master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).getOrCreate()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = _local_session_folder()
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_session_folder() -> str:
    return tempfile.mkdtemp(prefix="tradehouse-")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics for deciding whether to broadcast the data.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, prefix)
    df.write.parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _scratch_tables[materialized_df] = folder
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by :func:`materialize`.

    They must not be read afterwards. Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _scratch_tables.pop(df, None):
            FileSystem(df.sparkSession, folder).remove(folder)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs share the cluster.

    The actions inherit the caller's job group and scheduler pool. Once all have finished, the
    first failure in input order is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the given actions concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers to avoid the sort in partitioned writes.

    The setting must not change between planning and executing a write, so it is reference-counted
    across threads and restored when the last write finishes.
    """
    with _writes_lock:
        ref_count, exit_stack = _active_writes.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(session_settings(spark, _CONCURRENT_WRITERS_CONF))
        _active_writes[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _writes_lock:
            ref_count, exit_stack = _active_writes.pop(spark)
            if ref_count > 1:
                _active_writes[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()
