"""Personalised PageRank using iterative joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tradehouse.operators.lookup import lookup_join
from tradehouse.runtime import drop_materialized, materialize


def personalised_page_rank(
    edges: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return the ``score`` of each ``node`` reachable from a seed.

    ``edges`` holds distinct ``source`` and ``target`` pairs, and ``seeds`` holds one ``weight`` per
    node. The random walk follows an edge with probability ``damping``; otherwise, or at a dangling
    node, it restarts at a seed. Scores sum to the total seed weight, so a score of 1 equals one
    unit of seed weight regardless of graph size.

    Each iteration propagates only the residual mass from the previous one, until it falls to
    ``tolerance`` times the total weight. Every iteration is materialized to shared storage, so
    losing an executor costs only one iteration. Edges of high-degree nodes are salted, and
    contributions to hot nodes are partially aggregated before the shuffle.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and under 1, and tolerance positive"
        )
    initial_state = seeds.where("weight > 0").selectExpr(
        "node", "double(weight) AS visits", "double(weight) AS arrived"
    )
    degrees = materialize(
        edges.groupBy("source").agg(count("*").alias("degree")), "degrees"
    )
    transitions = materialize(lookup_join(edges, degrees, "source", "target"), "arcs")
    state = materialize(initial_state, "rank")
    seed_weight = total_mass = residual = _sum_incoming_mass(state)
    while residual > tolerance * seed_weight:
        state, prev_state = (
            materialize(_propagate_scores(state, transitions, damping), "rank"),
            state,
        )
        drop_materialized(prev_state)
        residual = _sum_incoming_mass(state)
        total_mass += residual
    drop_materialized(degrees, transitions)
    return state.select(
        "node", (col("visits") * (seed_weight / (total_mass or 1))).alias("score")
    )


def _propagate_scores(
    state: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    sources = state.where("arrived > 0").select(col("node").alias("source"), "arrived")
    mass = col("arrived") * damping / col("degree")
    contributions = lookup_join(
        transitions, sources, "source", "target", how="inner"
    ).select("target", mass, mass)
    return (
        state.withColumn("arrived", lit(0.0))
        .union(contributions)
        .groupBy("node")
        .agg(F.sum("visits").alias("visits"), F.sum("arrived").alias("arrived"))
    )


def _sum_incoming_mass(state: DataFrame) -> float:
    return state.agg(F.sum("arrived")).first()[0] or 0.0
