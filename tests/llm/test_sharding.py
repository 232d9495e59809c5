"""Tests that shards are complete, balanced, sorted by key and have contiguous slot numbers."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.builders import collect_multiset, collect_rows
from tests.llm.corpus import make_documents_df, edge_case_rows, random_prose
from tradehouse.llm.sharding import assign_shards, shard_documents, write_shards


def collect_by_shard(sharded_df, *columns) -> dict[int, list[tuple]]:
    shards = defaultdict(list)
    rows = collect_rows(sharded_df, "shard", "slot", *columns)
    for shard, slot, *row in sorted(rows, key=lambda row: row[:2]):
        assert slot == len(shards[shard])
        shards[shard].append(tuple(row))
    return shards


def test_shards_are_balanced_key_ranges_despite_key_skew(spark):
    df = spark.range(30_000).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', 'k\"ñ' || id * 7919 % 5000) AS name",
        "1 + id * id % 97 AS size",
    )
    sharded_df = assign_shards(
        df, 7, key=col("name"), tiebreak=col("id"), size=col("size")
    )
    shards = collect_by_shard(sharded_df, "name", "id", "size")
    assert [row for shard_id in range(7) for row in shards[shard_id]] == sorted(
        collect_rows(df, "name", "id", "size")
    )
    sizes = [sum(size for *_, size in rows) for rows in shards.values()]
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.02)


def test_balances_bytes_and_colocates_small_duplicate_groups(spark):
    rng = random.Random(2)
    texts = [random_prose(rng, rng.choice([2, 2, 60])) for _ in range(3000)]
    docs_df = make_documents_df(spark, enumerate(texts * 2))
    shards = collect_by_shard(shard_documents(docs_df, 4), "text")
    sizes = [
        sum(len(text.encode()) + 1 for (text,) in rows) for rows in shards.values()
    ]
    assert sizes == pytest.approx([sum(sizes) / 4] * 4, rel=0.02)
    assert sum(len(set(rows)) for rows in shards.values()) == len(set(texts))
    assert (
        collect_by_shard(shard_documents(docs_df.repartition(5), 4), "text") == shards
    )


def test_shards_and_writes_all_edge_case_rows(spark, odd, tmp_path):
    sharded_df = shard_documents(odd, 8)
    assert sharded_df.columns == [*odd.columns, "slot"]
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(collect_by_shard(written_df)) <= set(range(8))
    assert collect_multiset(written_df, "doc_id", "text", "range") == Counter(
        (*row, "range") for row in edge_case_rows()
    )


def test_identical_rows_are_distributed_evenly_across_shards(spark):
    shards = collect_by_shard(
        shard_documents(make_documents_df(spark, [(1, "x")] * 50), 3)
    )
    assert sorted(map(len, shards.values())) == [16, 17, 17]


def test_shards_are_balanced_with_many_null_ids_and_texts(spark, either_lookup):
    rows = [
        (None, None) if doc_id % 3 == 0 else (doc_id, "x") for doc_id in range(6000)
    ]
    shards = collect_by_shard(
        shard_documents(make_documents_df(spark, rows), 8), "doc_id", "text"
    )
    assert Counter(
        row for shard_rows in shards.values() for row in shard_rows
    ) == Counter(rows)
    sizes = [
        sum(len(text or "") + 1 for _, text in shard_rows)
        for shard_rows in shards.values()
    ]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.02)


def test_empty_input_returns_no_rows(nothing):
    assert shard_documents(nothing, 8).isEmpty()
