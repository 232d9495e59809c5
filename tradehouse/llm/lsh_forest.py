"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as a single sorted table.

Each set is a leaf in every tree, addressed by a path of MinHash labels. Two sets with similarity
``s`` share a prefix of ``d`` labels with probability ``s ** d``. The sorted paths represent the
tries implicitly: leaves under the same node are contiguous, and internal nodes correspond to the
common prefixes of adjacent rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tradehouse.llm.batches import RaggedArray, to_ragged_bytes, mix64, iter_row_slices

_LABEL_DTYPE = np.dtype(">u2")
_SHINGLE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries, each ``depth`` labels deep.

    Each leaf's prefix starts as its full path and is shortened until the target recall is met.
    Extra recall is cheap in sparse regions, so the prefix is shortened further, down to
    ``min_depth``, while the parent node has at most ``sparse_leaves`` leaves. Large nodes are
    never truncated.
    """

    trees: int = 32
    depth: int = 8
    min_depth: int = 4
    sparse_leaves: int = 4
    seed: int = 0

    def recall(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two sets share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one row of MinHash labels per set, ordered by tree. Sets must be non-empty."""
        hash_ids = np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        multipliers = mix64(hash_ids + mix64(self.seed % 2**64)).astype(np.uint32) | 1
        minhashes = np.empty((len(multipliers), len(sets.lengths)), np.uint32)
        for rows in iter_row_slices(sets.offsets, _SHINGLE_BATCH_SIZE):
            base_offset = sets.offsets[rows.start]
            shingles = (
                sets.values[base_offset : sets.offsets[rows.stop]].astype(np.uint32) | 1
            )
            starts = sets.offsets[rows] - base_offset
            permuted = np.empty_like(shingles)
            for multiplier, out in zip(multipliers, minhashes[:, rows]):
                np.minimum.reduceat(
                    np.multiply(shingles, multiplier, permuted), starts, out=out
                )
        return np.ascontiguousarray(
            (minhashes.T * np.uint32(0x9E3779B1)) >> 16, _LABEL_DTYPE
        )

    def buckets(
        self, sets: DataFrame, threshold: float, target_recall: float
    ) -> DataFrame:
        """Return ``bucket`` and ``node`` for each leaf that may share its prefix with another.

        ``sets`` must have a unique ``node`` and its ``signature``. Two sets with similarity at
        least ``threshold`` share a bucket with probability at least ``target_recall``. The tries
        are range-partitioned, so even a heavily skewed prefix is spread across tasks.
        """
        if self.recall(threshold, 1) < target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {target_recall}"
            )
        width = self.depth * _LABEL_DTYPE.itemsize
        leaves = sets.selectExpr(
            "node", "signature", f"explode(sequence(0, {self.trees - 1})) AS tree"
        ).selectExpr(
            "tree", f"substring(signature, tree * {width} + 1, {width}) AS path", "node"
        )
        sort_keys = [expr("substring(path, 1, 2)"), "tree", "path", "node"]

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield self._ascend(batch, threshold, target_recall)

        sorted_leaves = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return sorted_leaves.mapInArrow(assign_buckets, "bucket long, node long")

    def _ascend(
        self, leaves: pa.RecordBatch, threshold: float, target_recall: float
    ) -> pa.RecordBatch:
        """Shorten the prefixes in a batch of sorted leaves and hash them to bucket ids.

        A node at either batch boundary may continue in the adjacent batch, so it is treated as
        dense. Both batches then stop at the same prefix and assign it the same bucket.
        """
        trees = leaves["tree"].to_numpy()
        paths = (
            to_ragged_bytes(leaves["path"])
            .values.view(_LABEL_DTYPE)
            .reshape(-1, self.depth)
        )
        match_lengths = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
            axis=1
        )
        common_prefix_lengths = np.append(
            0, np.where(trees[1:] == trees[:-1], match_lengths, 0)
        )

        def count_leaves(length: int) -> np.ndarray:
            node = np.cumsum(common_prefix_lengths < length) - 1
            sizes = np.bincount(node).astype(float)
            sizes[[0, -1]] = np.inf
            return sizes[node]

        prefix_lengths = np.full(len(trees), self.depth)
        bucket_sizes = count_leaves(self.depth)
        for length in range(self.depth - 1, 0, -1):
            below_target = self.recall(threshold, length + 1) < target_recall
            if not below_target and length < self.min_depth:
                break
            parent_sizes = count_leaves(length)
            to_shorten = below_target | (parent_sizes <= self.sparse_leaves)
            prefix_lengths[to_shorten], bucket_sizes[to_shorten] = (
                length,
                parent_sizes[to_shorten],
            )

        candidates = np.flatnonzero(bucket_sizes > 1)
        bucket = mix64(trees[candidates].astype(np.uint64) + 1)
        for level, labels in enumerate(paths[candidates].T):
            bucket = np.where(
                level < prefix_lengths[candidates], mix64(bucket + labels), bucket
            )
        return pa.record_batch(
            {"bucket": bucket.view(np.int64), "node": leaves["node"].take(candidates)}
        )
