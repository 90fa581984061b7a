"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration first runs union-find
within each partition, which resolves short chains immediately.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.session import materialize

# A task flushes and resets its union-find state once it holds this many nodes.
MAX_NODES_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given undirected edges in two columns.

    Roots have no row of their own. Runs to convergence with no iteration limit, so long chains are fully resolved.
    """
    links = (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while True:
        links = materialize(
            links.distinct().mapInArrow(_merge_within_partition, links.schema)
        )
        if _has_converged(links):
            return links.distinct()
        links = _small_star(materialize(_large_star(links)))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node to the smallest neighbour of its root."""
    min_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    return links.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all of its roots to the smallest of those roots."""
    joined = links.join(_min_root_per_node(links), "node")
    return joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")


def _min_root_per_node(links: DataFrame) -> DataFrame:
    # Spark splits a skewed join partition only if the other side is a plain table, so materialize the aggregation.
    return materialize(links.groupBy("node").agg(F.min("root").alias("lowest")))


def _has_converged(links: DataFrame) -> bool:
    """Check whether every node has exactly one root, treating each root as its own root."""
    pointers = links.union(links.selectExpr("root AS node", "root"))
    return (
        pointers.groupBy("node")
        .agg(F.expr("min(root) < max(root) AS torn"))
        .where("torn")
        .isEmpty()
    )


def _merge_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, linking each node directly to the smallest node in its local component."""
    parents = {}

    def find(node):
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def flush(schema: pa.Schema) -> pa.RecordBatch:
        merged = pa.record_batch(
            [list(parents), [find(node) for node in parents]], schema=schema
        )
        parents.clear()
        return merged

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            low, high = sorted(map(find, edge))
            if low != high:
                parents[high] = low
        if len(parents) >= MAX_NODES_IN_MEMORY:
            yield flush(batch.schema)
    if parents:
        yield flush(batch.schema)
