"""Two exact techniques for avoiding all-pairs comparisons in hot buckets.

Prefix filtering: texts can share buckets just because they have a long passage in common. With
the shingles of a hot bucket ranked by rarity, two sets with similarity ``t`` must share a shingle
in the rarest ``1 - t`` fraction of each (Chaudhuri, Ganti and Kaushik, 2006). These prefix shingles
become the new bucket keys. They exclude the common passage, so only true near-duplicates collide.

Consensus cores: near-duplicates of a text are usually close to their consensus, the shingles
present in more than half of them. Jaccard distance satisfies the triangle inequality, so all sets
within ``(1 - t) / 2`` of the consensus match each other. This core only needs to be compared with
the sets outside it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, row_number, struct

from tradehouse.llm.batches import iter_text_slices
from tradehouse.llm.shingles import ShingleConfig
from tradehouse.operators.lookup import lookup_join
from tradehouse.runtime import drop_materialized, materialize

_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class HotBuckets:
    """Materialized memberships (``bucket``, ``node``), hot buckets and their nodes' shingles."""

    members: DataFrame
    crowded: DataFrame
    shingles: DataFrame

    @classmethod
    def find(
        cls,
        members_df: DataFrame,
        max_bucket_size: int,
        lookup_texts: Callable[[DataFrame], DataFrame],
        shingle_config: ShingleConfig,
    ) -> HotBuckets | None:
        """Find buckets above ``max_bucket_size``, if any. ``lookup_texts`` adds ``text`` to nodes."""
        bucket_sizes_df = members_df.groupBy("bucket").count()
        hot_buckets_df = materialize(
            bucket_sizes_df.where(col("count") > max_bucket_size), "crowded"
        )
        if hot_buckets_df.isEmpty():
            drop_materialized(hot_buckets_df)
            return None
        hot_members_df = lookup_join(
            members_df, hot_buckets_df, "bucket", "node", how="left_semi"
        )
        texts_df = lookup_texts(hot_members_df.select("node").distinct())
        return cls(
            members_df,
            hot_buckets_df,
            materialize(_explode_shingles(texts_df, shingle_config), "shingles"),
        )

    def dispersed(self, threshold: float) -> DataFrame:
        """Split hot buckets by prefix filtering. Matching nodes that shared a bucket still do."""
        shingle_counts_df = self.shingles.groupBy("shingle").count()
        shared_shingles_df = materialize(
            shingle_counts_df.where("count > 1"), "shared-shingles"
        )
        # Shingles unique to one set are the rarest and never match, so rank most frequent first.
        rank = row_number().over(
            Window.partitionBy("node").orderBy(desc("count"), "shingle")
        )
        prefix_members_df = (
            lookup_join(
                self.shingles, shared_shingles_df, "shingle", "node", how="inner"
            )
            .withColumn("rank", rank)
            .where(col("rank") / col("size") >= threshold)
            .selectExpr("shingle AS bucket", "node")
        )
        unchanged_members_df = lookup_join(
            self.members, self.crowded, "bucket", "node", how="left_anti"
        )
        members_df = materialize(
            unchanged_members_df.unionByName(prefix_members_df), "members"
        )
        drop_materialized(shared_shingles_df)
        return members_df

    def cores(self, assignments_df: DataFrame, threshold: float) -> DataFrame:
        """Return a core of mutually matching nodes per ``home``, given materialized assignments."""
        shingles_df = materialize(
            lookup_join(self.shingles, assignments_df, "node", "shingle", how="inner"),
            "uses",
        )
        keyed_df = shingles_df.withColumn("use", struct("home", "shingle"))
        group_sizes_df = materialize(
            assignments_df.groupBy("home").agg(count("*").alias("nodes")), "homes"
        )
        counts_df = keyed_df.groupBy("home", "use").count()
        majority_df = lookup_join(
            counts_df, group_sizes_df, "home", "use", keys_from=keyed_df
        ).where("2 * count > nodes")
        consensus_df = materialize(majority_df.select("home", "use"), "consensus")
        consensus_sizes_df = materialize(
            consensus_df.groupBy("home").agg(count("*").alias("length")), "homes"
        )
        overlap_df = (
            lookup_join(
                keyed_df, consensus_df.select("use"), "use", "node", how="left_semi"
            )
            .groupBy("node", "home", "size")
            .agg(count("*").alias("shared"))
        )
        is_close = expr("shared / (size + length - shared)") > (1 + threshold) / 2
        close_df = lookup_join(
            overlap_df, consensus_sizes_df, "home", "node", keys_from=assignments_df
        ).where(is_close)
        core_df = materialize(close_df.select("node"), "cores")
        drop_materialized(shingles_df, group_sizes_df, consensus_df, consensus_sizes_df)
        return core_df


def _explode_shingles(texts_df: DataFrame, shingle_config: ShingleConfig) -> DataFrame:
    """Return one row per ``node`` and ``shingle``, with the ``size`` of the node's shingle set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                shingle_sets = shingle_config.sets(batch["text"][row_slice])
                row_indices = shingle_sets.row_of_values()
                yield pa.record_batch(
                    {
                        "node": batch["node"][row_slice].take(row_indices),
                        "size": shingle_sets.lengths[row_indices],
                        "shingle": shingle_sets.values.view("int64"),
                    }
                )

    return texts_df.select("node", "text").mapInArrow(
        shingle_batches, "node long, size long, shingle long"
    )
