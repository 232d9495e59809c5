"""Co-locate all sets that share a bucket without enumerating candidate pairs.

Near-duplicates share buckets in most trees, so comparing bucket by bucket would repeat the work for
every tree. Instead, label propagation assigns each set to a group (``home``), usually the same one
as its near-duplicates. All sets within a group are compared. Across two groups, only sets that
share a bucket with the other group are compared. Each side of a group pair is split into blocks of
bounded size, and a tile pairs one block from each side.

Every pair of sets that share a bucket appears in exactly one tile. Most sets are in only one tile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tradehouse.operators.lookup import lookup_join
from tradehouse.runtime import drop_materialized, materialize

_PROPAGATION_STEPS = 2


def find_candidate_groups(members_df: DataFrame) -> DataFrame:
    """Return each node's group (``home``) and the groups to compare it with (``other``).

    ``members_df`` must be a materialized DataFrame with ``bucket`` and ``node`` columns.
    """
    labelled_df = members_df.withColumn("home", xxhash64("node"))
    intermediate_dfs = []
    for _ in range(_PROPAGATION_STEPS):
        bucket_labels_df = labelled_df.groupBy("bucket").agg(
            F.min("home").alias("home"), count("*").alias("n")
        )
        shared_buckets_df = materialize(
            bucket_labels_df.where("n > 1").drop("n"), "buckets"
        )
        propagated_df = lookup_join(
            members_df, shared_buckets_df, "bucket", "node", how="inner"
        )
        node_labels_df = materialize(
            propagated_df.groupBy("node").agg(F.min("home").alias("home")), "homes"
        )
        labelled_df = lookup_join(
            members_df, node_labels_df, "node", "bucket", how="inner"
        )
        intermediate_dfs += [shared_buckets_df, node_labels_df]
    bucket_groups_df = materialize(
        labelled_df.selectExpr("bucket", "home AS other").distinct(), "present"
    )
    joined_df = lookup_join(
        labelled_df,
        bucket_groups_df,
        "bucket",
        "node",
        how="inner",
        keys_from=members_df,
        unique=False,
    )
    candidates_df = materialize(
        joined_df.select("node", "home", "other").distinct(), "visits"
    )
    drop_materialized(bucket_groups_df, *intermediate_dfs)
    return candidates_df


def assign_blocks(
    candidates_df: DataFrame, sets_per_block: int, bytes_per_block: int
) -> DataFrame:
    """Add each row's ``block`` and ``other_blocks``, the number of blocks on the opposite side.

    ``candidates_df`` must have a ``bytes`` column with the size of each set.
    """
    n_blocks = ceil(
        greatest(count("*") / sets_per_block, F.sum("bytes") / bytes_per_block)
    )
    sides_df = candidates_df.groupBy("home", "other").agg(
        least(n_blocks, count("*")).alias("blocks")
    )
    group_pairs_df = sides_df.join(
        sides_df.toDF("other", "home", "other_blocks"), ["home", "other"]
    )
    side_key = struct("home", "other").alias("side")
    block_counts_df = materialize(
        group_pairs_df.select(side_key, "blocks", "other_blocks"), "sides"
    )
    return (
        lookup_join(
            candidates_df.select("*", side_key),
            block_counts_df,
            "side",
            "node",
            how="inner",
        )
        .withColumn("block", pmod(xxhash64("node", "other"), "blocks"))
        .drop("side", "blocks")
    )


def explode_to_tiles(blocked_df: DataFrame) -> DataFrame:
    """Return one row per set and tile. Tiles are keyed by their ``left`` and ``right`` block ids.

    ``is_left`` and ``is_right`` mark the set's side. Both are true for a block paired with itself.
    """
    other_block = explode(sequence(lit(0), col("other_blocks") - 1))
    block_id = xxhash64("home", "block")
    other_block_id = xxhash64("other", "other_block")
    return (
        blocked_df.withColumn("other_block", other_block)
        .withColumns(
            {
                "left": least(block_id, other_block_id),
                "right": greatest(block_id, other_block_id),
            }
        )
        .withColumns(
            {
                "is_left": block_id <= other_block_id,
                "is_right": block_id >= other_block_id,
            }
        )
        .drop("home", "other", "block", "other_block", "other_blocks")
    )
