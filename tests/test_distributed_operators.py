"""Tests for the operators that avoid task skew from hot keys and large groups."""

from __future__ import annotations

import random
from collections import Counter
from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.builders import collect_multiset, table
from tradehouse.operators.components import connected_components
from tradehouse.operators.lookup import lookup_join
from tradehouse.runtime import (
    map_concurrently,
    drop_materialized,
    materialize,
    session_settings,
    unsorted_writes,
)

SKEWED_KEYS = ["hot"] * 400 + [None] * 50 + ["cold", "absent"]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_builtin_join(spark, either_lookup, how):
    df = table(spark, key=SKEWED_KEYS, id=range(len(SKEWED_KEYS)))
    lookup_df = table(spark, key=["hot", "cold", "unused", None], name=list("hcun"))
    assert collect_multiset(
        lookup_join(df, lookup_df, "key", how=how)
    ) == collect_multiset(df.join(lookup_df, "key", how))


def test_shuffled_lookup_distributes_hot_key_across_partitions(spark, no_broadcasts):
    df = table(spark, key=SKEWED_KEYS)
    lookup_df = table(spark, key=["hot"], name=["h"])
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_partition = collect_multiset(
            lookup_join(df, lookup_df, "key", how="inner"),
            "spark_partition_id()",
            "name",
        )
    assert rows_per_partition.total() == 400
    assert max(rows_per_partition.values()) < 100


def test_partitioning_is_deterministic_after_shuffle_output_loss(spark, no_broadcasts):
    df = materialize(table(spark, key=SKEWED_KEYS, id=range(len(SKEWED_KEYS))), "rows")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, table(spark, key=["hot"], name=["h"]), "key")
        with_partition_id_df = joined_df.selectExpr("*", "spark_partition_id()")
        before = Counter(with_partition_id_df.collect())
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert Counter(with_partition_id_df.collect()) == before


def test_connected_components_of_long_chain_and_star_graphs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1000), 300)
    chain = nodes[:200]
    star = nodes[200:298]
    pair = nodes[298:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    left, right = zip(*edges)
    expected = [
        (n, min(component))
        for component in (chain, star, pair)
        for n in component
        if n != min(component)
    ]
    assert collect_multiset(
        connected_components(table(spark, a=left, b=right))
    ) == Counter(expected)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_drop_materialized_deletes_only_intermediate_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    dfs = [
        materialize(spark.range(3), "numbers"),
        spark.read.parquet(str(tmp_path / "given")),
    ]
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in dfs]
    drop_materialized(*dfs)
    assert [file.exists() for file in files] == [False, True]


def test_unsorted_writes_restores_config_after_last_context_exits(spark):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first_context:
        first_context.enter_context(unsorted_writes(session))
        with unsorted_writes(session):
            first_context.close()
            assert session.conf.get(conf_key) != "0"
    assert session.conf.get(conf_key) == "0"


def test_map_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
