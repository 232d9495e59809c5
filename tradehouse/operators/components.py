"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the longest path, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tradehouse.operators.lookup import lookup_join
from tradehouse.runtime import drop_materialized, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to the ``root`` of its component, which is its smallest node.

    ``input_edges`` holds undirected edges as two non-null columns of one type. Roots get no row.
    """
    src, dst = input_edges.columns
    edges = _materialize_edges(
        input_edges.selectExpr(
            f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
        ).where("node != root")
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            lowest = materialize(
                edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest"
            )
            edges, previous_edges = _materialize_edges(step(edges, lowest)), edges
            drop_materialized(previous_edges, lowest)
    return edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate and materialize edges, each directed from a ``node`` to a smaller ``root``."""
    return materialize(edges.distinct(), "edges")


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    lowest_by_root = lowest.withColumnRenamed("node", "root")
    return lookup_join(edges, lowest_by_root, "root", "node").selectExpr(
        "node", "nvl(lowest, root) AS root"
    )


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return lookup_join(edges, lowest, "node", "root").selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, points_down)"
    )
    degrees = endpoints.groupBy("vertex").agg(
        expr("count(*) > 1 AND any(points_down) AS unsettled")
    )
    return degrees.where("unsettled").isEmpty()
