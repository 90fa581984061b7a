"""Linked chain traversal by pointer jumping, in O(log n) iterations where n is the length of the longest chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.session import materialize


def traverse_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every node in each chain, given `start_nodes` (chain, node) and `edges` (node, unique successor).

    The result has one row per `chain` and `node`, with the zero-based `position` of the first visit. A chain ends
    when an edge closes a cycle, in which case `returns_to` holds the previously visited node it points to.

    Each iteration doubles both the traversed length of every chain and the jump distance.
    """
    edges = jumps = materialize(edges.toDF("node", "target"))
    visited = materialize(
        start_nodes.toDF("chain", "node").withColumn("position", F.lit(0))
    )
    distance = 1
    while True:
        reached = visited.join(jumps, "node").selectExpr(
            "chain", "target AS node", f"position + {distance} AS position"
        )
        unvisited = reached.join(visited, ["chain", "node"], "left_anti")
        unvisited = materialize(
            unvisited.groupBy("chain", "node").agg(F.min("position").alias("position"))
        )
        if unvisited.isEmpty():
            break
        next_jumps = (
            jumps.toDF("node", "halfway")
            .join(jumps.toDF("halfway", "target"), "halfway")
            .drop("halfway")
        )
        visited = visited.union(unvisited)
        jumps = materialize(next_jumps)
        distance = 2 * distance
    targets = visited.toDF("chain", "target", "target_position")
    return (
        visited.join(edges, "node", "left")
        .join(targets, ["chain", "target"], "left")
        .selectExpr(
            "chain",
            "node",
            "position",
            "IF(target_position <= position, target, NULL) AS returns_to",
        )
    )
