from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tradehouse.operators.lookup import BROADCAST_LIMIT, ROWS_PER_SALT
from tradehouse.runtime import session_settings
from tradehouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample landing folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcasts(spark):
    """Force lookups to use the salted shuffle join normally reserved for large tables."""
    with session_settings(spark, {BROADCAST_LIMIT: "-1", ROWS_PER_SALT: "3"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_lookup(request):
    """Run a test once per lookup join strategy: broadcast and shuffle."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture
def work_done(spark):
    """Return a context manager that counts records read from files, shuffled and written."""
    jvm_context = spark._jsc.sc()

    def iter_stages() -> Iterator:
        """Yield stage data from Spark's status store, newest first."""
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iterator = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    @contextmanager
    def capture_metrics() -> Iterator[Counter]:
        metrics = Counter()
        latest_stage = next(iter_stages(), None)
        baseline_stage_id = latest_stage.stageId() if latest_stage else -1
        yield metrics
        for stage in takewhile(
            lambda stage: stage.stageId() > baseline_stage_id, iter_stages()
        ):
            metrics["read"] += stage.inputRecords()
            metrics["shuffled"] += stage.shuffleWriteRecords()
            metrics["written"] += stage.outputRecords()

    return capture_metrics
