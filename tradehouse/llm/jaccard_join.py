"""Near-duplicate detection on word shingles, using an LSH forest and exact Jaccard verification.

1. Documents are deduplicated by shingle set, so exact duplicates add no further work.
2. The LSH forest (:mod:`~tradehouse.llm.lsh_forest`) generates candidate sets. In hot buckets,
   exact similarity bounds resolve most pairs (:mod:`~tradehouse.llm.crowds`).
3. Only candidate texts are fetched and shuffled into :mod:`~tradehouse.llm.tiles` of bounded size.
   Each tile computes exact Jaccard similarities, so there are no false positives.
4. Each tile emits one row per matched set, with its link count and local component root. The
   connected components of these rows are the clusters, however many pairs a cluster contains.

Null, empty and blank texts have no shingles and never match. Long texts are not truncated. The
threshold is inclusive. Repeated rows count as exact duplicates, and null ids sort last. Other
columns are not read, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from tradehouse.llm.batches import RaggedArray, iter_text_slices
from tradehouse.llm.crowds import HotBuckets
from tradehouse.llm.documents import (
    semi_join_keys,
    row_key,
    filter_by_verdicts,
    valid_utf8_text,
)
from tradehouse.llm.lsh_forest import LshForest
from tradehouse.llm.shingles import ShingleConfig, count_shared_shingles
from tradehouse.llm.tiles import assign_blocks, explode_to_tiles, find_candidate_groups
from tradehouse.operators.components import connected_components
from tradehouse.operators.lookup import lookup_join
from tradehouse.operators.tables import union_all
from tradehouse.runtime import drop_materialized, materialize

_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents with a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability at least ``target_recall``, and recall
    increases with similarity. Each task compares two blocks of about ``block_sets`` texts or
    ``block_bytes`` at a time; larger groups are split into more tiles without dropping any pairs.
    """

    threshold: float = 0.8
    target_recall: float = 0.9999
    shingling: ShingleConfig = ShingleConfig()
    forest: LshForest = LshForest()
    block_sets: int = 1024
    block_bytes: int = 4 * 2**20


class JaccardJoin:
    """Similarity self-join of ``docs``. The constructor runs candidate generation eagerly."""

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
    ) -> None:
        self._docs, self._similarity = docs, config
        self._sketches = materialize(_sketches(docs, config), "sketches")
        self._sets = materialize(_deduplicate_shingle_sets(self._sketches), "sets")
        buckets = config.forest.buckets(
            self._sets, config.threshold, config.target_recall
        )
        members = materialize(buckets, "members")
        # For buckets of only a few blocks, direct comparison is cheaper than counting shingles.
        hot_size = 2 * config.block_sets
        self._crowds = HotBuckets.find(
            members, hot_size, self._texts_of, config.shingling
        )
        refined_members = (
            self._crowds.dispersed(config.threshold) if self._crowds else members
        )
        candidates = find_candidate_groups(refined_members)
        self._visits = self._described(candidates)
        drop_materialized(members, refined_members, candidates)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each document.

        ``class_id`` is the smallest ``doc_id`` in the document's cluster (connected component).
        ``n_links`` counts the other documents it matches directly, including exact duplicates.
        """
        return self._classified.select("row_key.doc_id", "class_id", "n_links")

    def survivors(self) -> DataFrame:
        """Return the document with the smallest id in each cluster, with all columns unchanged."""
        return filter_by_verdicts(self._docs, self._classified.where("n_links > 0"))

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` per matching pair of representatives."""
        config = self._similarity
        return self._tiles(self._visits).applyInArrow(
            lambda tile: _list_edges(tile, config),
            "left_id long, right_id long, jaccard double",
        )

    def representatives(self) -> DataFrame:
        """Map ``doc_id`` to ``representative_id``, the smallest id with the same shingle set."""
        dupes = self._sets.where("copies > 1").selectExpr(
            "digest", "first.row_key.doc_id AS id"
        )
        return lookup_join(self._sketches, dupes, "digest", "serial").selectExpr(
            "row_key.doc_id", "nvl(id, row_key.doc_id) AS representative_id"
        )

    def _described(self, nodes: DataFrame) -> DataFrame:
        metadata = self._sets.select("node", "copies", "first.row_key", "first.bytes")
        return materialize(nodes.join(metadata, "node"), "candidates")

    def _texts_of(self, nodes: DataFrame) -> DataFrame:
        enriched_nodes = self._described(nodes)
        return enriched_nodes.join(self._texts(enriched_nodes), "row_key")

    def _texts(self, keys: DataFrame) -> DataFrame:
        return (
            semi_join_keys(self._docs.select("doc_id", "text"), keys)
            .select(row_key().alias("row_key"), valid_utf8_text().alias("text"))
            .dropDuplicates(["row_key"])
        )

    def _tiles(self, candidates: DataFrame) -> GroupedData:
        blocks = assign_blocks(
            candidates, self._similarity.block_sets, self._similarity.block_bytes
        )
        return explode_to_tiles(
            blocks.join(self._texts(candidates), "row_key")
        ).groupBy("left", "right")

    def _link_reports(self) -> DataFrame:
        """Return rows of ``node``, a ``root`` connected to it, and a partial ``links`` count."""
        config = self._similarity
        candidates = self._visits
        core_links = []
        if self._crowds:
            home_groups = candidates.where("home = other").select("node", "home")
            cores = self._crowds.cores(home_groups, config.threshold)
            candidates, *core_links = _resolve_cores(candidates, cores)
        verified_links = self._tiles(candidates).applyInArrow(
            lambda tile: _count_edges(tile, config), "node long, root long, links long"
        )
        return materialize(union_all([verified_links, *core_links]), "links")

    @cached_property
    def _classified(self) -> DataFrame:
        link_counts = self._link_reports()
        components = connected_components(link_counts.select("node", "root"))
        degrees = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
        matched = materialize(
            self._sets.join(degrees, "node", "left")
            .selectExpr(
                "digest", "node", "first", "nvl(links, 0) + copies - 1 AS n_links"
            )
            .where("n_links > 0")
            .join(components, "node", "left")
            .withColumn("root", coalesce("root", "node")),
            "linked",
        )
        canonical = materialize(
            matched.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
        )
        set_clusters = materialize(
            lookup_join(matched, canonical, "root", "node").selectExpr(
                "digest",
                "n_links",
                "leader.row_key.doc_id AS class_id",
                "leader.serial AS keeper",
            ),
            "classes",
        )
        drop_materialized(link_counts, components, matched, canonical)
        return lookup_join(self._sketches, set_clusters, "digest", "serial").selectExpr(
            "row_key",
            "nvl(class_id, row_key.doc_id) AS class_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(keeper, serial) = serial AS kept",
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per near-duplicate cluster. See :meth:`JaccardJoin.survivors`."""
    return JaccardJoin(docs, config).survivors()


def _sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's 128-bit ``digest`` and MinHash ``signature`` (null without shingles)."""
    texts = docs.select(
        row_key().alias("row_key"),
        monotonically_increasing_id().alias("serial"),
        octet_length("text").alias("bytes"),
        valid_utf8_text().alias("text"),
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield _compute_sketches(batch[rows], config)

    schema = StructType([*texts.drop("text").schema])
    return texts.mapInArrow(
        sketch_batches, schema.add("digest", "binary").add("signature", "binary")
    )


def _compute_sketches(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    sets = config.shingling.sets(batch["text"])
    nonempty_rows = np.flatnonzero(sets.lengths)
    offsets = np.append(sets.offsets[nonempty_rows], len(sets.values))
    minhashes = config.forest.signatures(RaggedArray(offsets, sets.values))
    digests = [None] * len(batch)
    signatures = [None] * len(batch)
    for row, start, stop, signature in zip(
        nonempty_rows, offsets, offsets[1:], minhashes
    ):
        digests[row] = xxhash.xxh3_128_digest(sets.values[start:stop])
        signatures[row] = signature.tobytes()
    return (
        batch.drop_columns(["text"])
        .append_column("digest", pa.array(digests, pa.binary()))
        .append_column("signature", pa.array(signatures, pa.binary()))
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct set's ``copies`` and ``first`` document, whose serial is ``node``."""
    is_null_id = isnull("row_key.doc_id").alias("nameless")
    sort_key = struct(is_null_id, "row_key", "serial", "bytes")
    return (
        sketches.where("digest IS NOT NULL")
        .groupBy("digest", "signature")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
        .withColumn("node", col("first.serial"))
    )


def _resolve_cores(
    candidates: DataFrame, cores: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates that still need verification, and the link counts within each core.

    All sets in a core are known to match each other. Each core therefore becomes a separate group,
    which is compared only with the rest of its original group.
    """
    flagged = lookup_join(
        candidates, cores.withColumn("in_core", lit(True)), "node", "other"
    )
    pairs_sql = """inline(CASE
        WHEN home != other THEN array(struct(home AS own, other AS met))
        WHEN in_core THEN array(struct(~home AS own, home AS met))
        ELSE array(struct(home AS own, home AS met), struct(home AS own, ~home AS met))
    END) AS (home, other)"""
    remaining = materialize(
        flagged.selectExpr("* EXCEPT (home, other, in_core)", pairs_sql), "visits"
    )
    core = flagged.where("in_core AND home = other")
    totals = core.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    links = lookup_join(core, materialize(totals, "cores"), "home", "node")
    return remaining, links.selectExpr("node", "root", "total - copies AS links")


def _verify_candidate_pairs(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the Jaccard similarity of each distinct match in the tile."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    texts = tile["text"].combine_chunks()
    is_self_join = len(left) == len(right) == len(tile)
    left_sets = config.shingling.sets(texts.take(left))
    right_sets = left_sets if is_self_join else config.shingling.sets(texts.take(right))
    intersection = count_shared_shingles(left_sets, right_sets)
    jaccard = intersection / (
        left_sets.lengths[:, None] + right_sets.lengths - intersection
    )
    is_match = jaccard >= config.threshold
    left_idx, right_idx = np.nonzero(np.triu(is_match, 1) if is_self_join else is_match)
    return left[left_idx], right[right_idx], jaccard[left_idx, right_idx]


def _list_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    left, right, jaccard = _verify_candidate_pairs(tile, config)
    ids = tile["row_key"].combine_chunks().field("doc_id").cast(pa.int64())
    return pa.table(
        {"left_id": ids.take(left), "right_id": ids.take(right), "jaccard": jaccard}
    )


def _count_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    left, right, _ = _verify_candidate_pairs(tile, config)
    sources = np.append(left, right)
    targets = np.append(right, left)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.bincount(sources, copies[targets], len(tile)).astype(np.int64)
    roots = np.arange(len(tile))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, roots[sources], roots[targets])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    matched = np.flatnonzero(links)
    return pa.table(
        {"node": nodes[matched], "root": nodes[roots[matched]], "links": links[matched]}
    )
