"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_multiset, collect_rows, table
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    split_on_whitespace,
)
from tradehouse.llm.crowds import HotBuckets
from tradehouse.llm.jaccard_join import JaccardJoin, SimilarityConfig
from tradehouse.llm.lsh_forest import LshForest
from tradehouse.llm.shingles import ShingleConfig, count_shared_shingles
from tradehouse.llm.tiles import assign_blocks, explode_to_tiles, find_candidate_groups
from tradehouse.runtime import materialize, session_settings


def shingles_of(text: str | None) -> frozenset:
    words = split_on_whitespace((text or "").lower())
    starts = range(max(len(words) - 4, 1) if words else 0)
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def expected_similar_pairs(rows) -> dict[tuple[int, int], float]:
    """Return Jaccard similarities of at least 0.8, keyed by pairs of indices into ``rows``."""
    shingle_sets = [
        (index, shingles)
        for index, (_, text) in enumerate(rows)
        if (shingles := shingles_of(text))
    ]
    overlaps = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    )
    return {
        (i, j): overlap / (total - overlap)
        for i, j, overlap, total in overlaps
        if 5 * overlap >= 4 * (total - overlap)
    }


def expected_clusters(rows) -> Counter:
    edges = expected_similar_pairs(rows)
    components = [{node} for node in range(len(rows))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            for node in (merged := components[src] | components[dst]):
                components[node] = merged
    degrees = Counter(node for edge in edges for node in edge)
    doc_ids = [
        {rows[node][0] for node in component} - {None} for component in components
    ]
    return Counter(
        (row[0], min(doc_ids[node], default=None), degrees[node])
        for node, row in enumerate(rows)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_prose(rng, 1)
    return " ".join(words)


def build_corpus() -> list[tuple[int, str]]:
    """Build small clusters, a long chain, a large cluster, exact duplicates and a shared passage."""
    rng = random.Random(7)
    originals = [random_prose(rng, rng.randint(40, 200)) for _ in range(60)]
    texts = list(originals)
    texts += [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(150)
    ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    hot_text = random_prose(rng, 120)
    passage = random_prose(rng, 60)
    texts += [apply_random_edits(rng, hot_text, rng.randint(1, 3)) for _ in range(200)]
    texts += [hot_text, hot_text.upper(), hot_text.replace(" ", "\n ")] * 20
    texts += [f"{random_prose(rng, rng.randint(3, 60))} {passage}" for _ in range(120)]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.fixture(scope="module")
def joined(spark) -> JaccardJoin:
    return JaccardJoin(make_documents_df(spark, build_corpus()))


def test_clusters_and_degrees_match_brute_force(joined):
    assert collect_multiset(joined.classes()) == expected_clusters(build_corpus())


def test_pairs_and_representatives_cover_all_edges(joined):
    rows = build_corpus()
    representative_by_id = dict(collect_rows(joined.representatives()))
    expected = {
        frozenset(
            (representative_by_id[rows[i][0]], representative_by_id[rows[j][0]])
        ): jaccard
        for (i, j), jaccard in expected_similar_pairs(rows).items()
        if jaccard < 1
    }
    pairs = collect_rows(joined.pairs())
    assert len(pairs) == len(expected)
    assert {frozenset(ids): jaccard for *ids, jaccard in pairs} == expected


def test_keeps_smallest_id_per_cluster(joined):
    cluster_ids = {cluster_id for _, cluster_id, _ in expected_clusters(build_corpus())}
    assert sorted(collect_rows(joined.survivors(), "doc_id")) == [
        (doc_id,) for doc_id in sorted(cluster_ids)
    ]


def test_clusters_are_unchanged_by_small_blocks_small_batches_and_shuffle_joins(
    spark, no_broadcasts
):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        clusters = JaccardJoin(
            make_documents_df(spark, build_corpus()), SimilarityConfig(block_sets=16)
        ).classes()
        assert collect_multiset(clusters) == expected_clusters(build_corpus())


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i",
        "a b c d e f g h",
        "a b c d e f g",
        "x y",
        "X  y",
        "x y z",
    ]
    clusters = JaccardJoin(make_documents_df(spark, enumerate(texts))).classes()
    assert sorted(collect_rows(clusters)) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 0),
        (3, 3, 1),
        (4, 3, 1),
        (5, 5, 0),
    ]


def test_clusters_and_deduplicates_edge_case_rows(odd):
    join = JaccardJoin(odd)
    assert collect_multiset(join.classes()) == expected_clusters(edge_case_rows())
    deduplicated = join.survivors()
    assert deduplicated.columns == odd.columns
    dropped = Counter(edge_case_rows()) - collect_multiset(
        deduplicated, "doc_id", "text"
    )
    assert Counter(doc_id for doc_id, _ in dropped.elements()) == {7: 1, None: 1}


def test_empty_input_returns_empty_results(nothing):
    join = JaccardJoin(nothing)
    assert (
        join.classes().isEmpty()
        and join.pairs().isEmpty()
        and join.survivors().isEmpty()
    )


def test_overlap_counts_are_exact_for_rare_and_common_shingles():
    texts = [text for _, text in build_corpus()]
    left, right = texts[::2], texts[1::2]
    overlaps = count_shared_shingles(
        *(ShingleConfig().sets(pa.array(side)) for side in (left, right))
    )
    right_sets = list(map(shingles_of, right))
    assert overlaps.tolist() == [
        [len(a & b) for b in right_sets] for a in map(shingles_of, left)
    ]


@pytest.mark.parametrize(
    ("sparse_leaves", "target", "low", "high"),
    [(0, 0.5, 0.5, 0.58), (0, 0.9, 0.9, 0.97), (4, 0.5, 0.84, 0.92)],
    ids=["whole paths", "shortened to the target", "shortened where sparse"],
)
def test_shorter_lsh_prefixes_increase_recall(spark, sparse_leaves, target, low, high):
    rng = random.Random(8)
    forest = LshForest(trees=4, sparse_leaves=sparse_leaves)
    texts = [random_prose(rng, 54) for _ in range(4000)]
    texts += [" ".join(text.split()[:44]) for text in texts]
    signatures = [
        row.tobytes()
        for row in forest.signatures(ShingleConfig().sets(pa.array(texts)))
    ]
    buckets_by_node = defaultdict(set)
    signatures_df = table(spark, node=range(len(texts)), signature=signatures)
    for bucket, node in collect_rows(forest.buckets(signatures_df, 0.8, target)):
        buckets_by_node[node].add(bucket)
    shares_bucket = [
        bool(buckets_by_node[node] & buckets_by_node[node + 4000])
        for node in range(4000)
    ]
    assert low < np.mean(shares_bucket) < high


def build_hot_bucket(spark, texts: list[str]) -> HotBuckets:
    nodes = table(spark, node=range(len(texts)), text=texts)
    members = materialize(nodes.selectExpr("0L AS bucket", "node"), "members")
    return HotBuckets.find(
        members, 50, lambda df: df.join(nodes, "node"), ShingleConfig()
    )


def test_hot_bucket_core_contains_only_closest_near_duplicates(spark):
    rng = random.Random(11)
    original = random_prose(rng, 120)
    texts = [
        apply_random_edits(rng, original, 1 if node < 150 else 6) for node in range(170)
    ]
    home_assignments = table(spark, node=range(170), home=[5] * 170)
    assert sorted(
        collect_rows(build_hot_bucket(spark, texts).cores(home_assignments, 0.8))
    ) == [(n,) for n in range(150)]
    assert set(combinations(range(150), 2)) <= set(
        expected_similar_pairs(list(enumerate(texts)))
    )


def test_splitting_shared_passage_hot_bucket_prunes_pairs_but_keeps_near_duplicates(
    spark,
):
    rng = random.Random(10)
    passage = random_prose(rng, 44)
    texts = [f"{random_prose(rng, 30)} {passage}" for _ in range(200)]
    texts += [f"{texts[0]} too", passage, f"{passage} {random_prose(rng, 10)}"]
    rebucketed = build_hot_bucket(spark, texts).dispersed(0.8)
    nodes_by_bucket = defaultdict(list)
    for bucket, node in sorted(collect_rows(rebucketed, "bucket", "node")):
        nodes_by_bucket[bucket].append(node)
    candidate_pairs = {
        pair for nodes in nodes_by_bucket.values() for pair in combinations(nodes, 2)
    }
    assert (
        set(expected_similar_pairs(list(enumerate(texts))))
        == {(0, 200), (201, 202)}
        <= candidate_pairs
    )
    assert len(candidate_pairs) < len(texts)


def test_each_pair_in_a_bucket_shares_exactly_one_tile(spark):
    rng = random.Random(9)
    buckets = [
        rng.sample(range(400), rng.choice([2, 2, 2, 3, 3, 12])) for _ in range(150)
    ]
    bucket_ids, node_ids = zip(
        *(
            (bucket_id, node)
            for bucket_id, nodes in enumerate(buckets)
            for node in nodes
        )
    )
    candidate_groups = find_candidate_groups(
        materialize(table(spark, bucket=bucket_ids, node=node_ids), "members")
    )
    tiled = explode_to_tiles(
        assign_blocks(candidate_groups.selectExpr("*", "1 AS bytes"), 10, 100)
    )
    tiles = defaultdict(lambda: ([], []))
    for row in tiled.collect():
        for side, is_member in zip(
            tiles[row.left, row.right], (row.is_left, row.is_right)
        ):
            side += [row.node] * is_member
    pair_counts = Counter()
    for left, right in tiles.values():
        pair_counts.update({frozenset((a, b)) for a in left for b in right if a != b})
    assert set(pair_counts.values()) == {1}
    assert {
        frozenset(pair) for nodes in buckets for pair in combinations(nodes, 2)
    } <= set(pair_counts)
    assert max(len(side) for tile in tiles.values() for side in tile) < 25
