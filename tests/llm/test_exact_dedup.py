"""Test exact deduplication and its Bloom filters against a pure-Python group-by."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from tests.builders import collect_multiset, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    split_on_whitespace,
)
from tradehouse.llm.bloom import MAX_WORDS_CONF, BloomFilter
from tradehouse.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tradehouse.runtime import session_settings


def group_by_digest(rows) -> dict[str, list]:
    """Group rows by whitespace-insensitive text digest, with the row to keep first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[
            hashlib.sha256("".join(split_on_whitespace(row[1])).encode()).hexdigest()
        ].append(row)
    return groups


def expected_duplicate_marks(rows) -> Counter:
    return Counter(
        (doc_id, group[0][0], len(group), rank == 0, digest)
        for digest, group in group_by_digest(rows).items()
        for rank, (doc_id, _) in enumerate(group)
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    texts = ["a b", " ab\n", "a\x0b\rb", "a\xa0b", "A b", "😀", "😀 "]
    marked = mark_exact_duplicates(
        make_documents_df(spark, reversed(list(enumerate(texts, start=1))))
    )
    assert sorted(collect_rows(marked, "doc_id", "keep_id", "group_size")) == [
        (1, 2, 3),
        (2, 2, 3),
        (3, 2, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 7, 2),
        (7, 7, 2),
    ]


@pytest.mark.parametrize(
    "max_words", [1, 2**21], ids=["saturated filter", "roomy filter"]
)
def test_marks_duplicates_in_skewed_data(spark, either_lookup, max_words):
    rng = random.Random(1)
    texts = [random_prose(rng, 3) for _ in range(500)]
    rows = list(enumerate(rng.choices(texts, k=600) + ["the same"] * 300))
    with session_settings(spark, {MAX_WORDS_CONF: str(max_words)}):
        assert collect_multiset(
            mark_exact_duplicates(make_documents_df(spark, rows))
        ) == expected_duplicate_marks(rows)


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    values = spark.range(21_000).selectExpr("id % 20000 AS value")
    value_hash = xxhash64("value")
    candidates, unique = BloomFilter.of_repeats(values, value_hash).split(
        values, value_hash
    )
    [(true_positives, false_positives)] = collect_rows(
        candidates, "count_if(value < 1000)", "count_if(value >= 1000)"
    )
    assert true_positives == 2000 and false_positives < 190
    assert unique.count() == 19_000 - false_positives


def test_bloom_build_shuffles_one_word_per_hash_and_probe_does_not_shuffle(
    spark, work_done
):
    values = spark.range(0, 30_000, 1, 4).selectExpr("IF(id % 3 = 0, 0, id) AS value")
    value_hash = xxhash64("value")
    with work_done() as build_metrics:
        bloom_filter = BloomFilter.of_repeats(values, value_hash)
    with work_done() as probe_metrics:
        bloom_filter.split(values, value_hash)[1].write.format("noop").mode(
            "append"
        ).save()
    assert build_metrics["shuffled"] < 20_200 and probe_metrics["shuffled"] == 0


def test_marks_duplicates_in_edge_case_rows(odd):
    assert collect_multiset(mark_exact_duplicates(odd)) == expected_duplicate_marks(
        edge_case_rows()
    )


def test_keeps_one_unmodified_row_per_group(odd, either_lookup):
    deduplicated = drop_exact_duplicates(odd)
    assert deduplicated.columns == odd.columns
    assert collect_multiset(deduplicated, "doc_id", "text") == Counter(
        g[0] for g in group_by_digest(edge_case_rows()).values()
    )
    assert not collect_multiset(deduplicated) - collect_multiset(odd)


def test_empty_input_returns_empty_results(nothing):
    assert (
        mark_exact_duplicates(nothing).isEmpty()
        and drop_exact_duplicates(nothing).isEmpty()
    )
