"""Cluster similar documents within MinHash buckets of any size.

Candidate pairs are never materialized as rows. Documents are assigned to comparison groups of bounded size (the
`meeting` column), and each group emits only the edges that merge separate components. There are two passes:

1. Each document is compared with the hubs (most representative members) of its largest buckets. This connects almost
   all of a near-duplicate cluster at a cost linear in its size.
2. If a bucket still spans several components, documents outside the largest are outliers (the `stray` column). They
   are compared with every member of the bucket, block by block, so that every candidate is verified.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import returning_memory
from gaugehouse.llm.frames import store
from gaugehouse.llm.weighted_minhash import required_overlap, find_verified_edges
from gaugehouse.operators.components import connected_components

# Approximate shingles per block, counting a fixed overhead per document. A comparison group has two blocks.
BLOCK_SHINGLES = 500_000
DOCUMENT_OVERHEAD = 250
HUBS_PER_DOCUMENT = 2


def cluster_similar_documents(
    sets: DataFrame, known_edges: DataFrame, threshold: float
) -> DataFrame:
    """Return `doc_id` and `component` (the lowest connected id) for each document connected to a lower id.

    The id pairs in `known_edges` are combined with the edges found among `sets`, the MinHashed shingle sets.
    """
    members = _bucket_members(sets, threshold)
    hub_window = Window.partitionBy("doc_id").orderBy(F.desc("reach"), "hub")
    hubs = members.groupBy("doc_id", "hub").agg(
        F.sum("members").alias("reach"), F.max("load").alias("load")
    )
    hubs = store(
        hubs.withColumn("choice", F.row_number().over(hub_window)).where(
            f"choice <= {HUBS_PER_DOCUMENT}"
        )
    )

    components = _compute_components(_meet(_assign_hub_blocks(hubs), sets, threshold))
    unresolved = _unresolved_bucket_members(members, components)
    edges = components.union(known_edges)
    if not unresolved.isEmpty():
        edges = edges.union(
            _meet(_assign_outlier_block_pairs(unresolved, hubs), sets, threshold)
        )
    return _compute_components(edges)


def _bucket_members(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per shared bucket and document, with the bucket's `hub` and size (`members`).

    A document is pruned if its shared weight is too low to match even the bucket's lowest-weight document.
    """
    entries = sets.selectExpr(
        "explode(buckets) AS bucket",
        "doc_id",
        "rarity",
        "total",
        "private",
        f"size + {DOCUMENT_OVERHEAD} AS load",
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min(F.struct("rarity", "doc_id"))["doc_id"].alias("hub"),
        F.min("total").alias("lightest"),
    )
    members = entries.join(store(buckets.where("members > 1")), "bucket")
    members = members.where(
        F.expr("total - private")
        >= required_overlap(threshold) * F.expr("total + lightest")
    )
    return store(members.select("bucket", "doc_id", "load", "hub", "members"))


def _assign_hub_blocks(hubs: DataFrame) -> DataFrame:
    """Split each hub's candidates into blocks and add the hub itself to every block."""
    candidates = _assign_blocks(hubs, "hub")
    assignments = candidates.selectExpr(
        "explode(array(doc_id, hub)) AS doc_id", "block AS meeting"
    ).distinct()
    return assignments.withColumn("component", F.col("doc_id"))


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, flagging each bucket's outliers as `stray`."""
    labelled = members.join(components, "doc_id", "left").selectExpr(
        "bucket", "doc_id", "coalesce(component, doc_id) AS component"
    )
    component_sizes = labelled.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.max(F.struct("count", "component"))["component"].alias("largest"),
    )
    unresolved = labelled.join(store(buckets.where("components > 1")), "bucket")
    return store(
        unresolved.selectExpr(
            "bucket", "doc_id", "component", "component <> largest AS stray"
        )
    )


def _assign_outlier_block_pairs(unresolved: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pair blocks where an outlier in one shares a bucket with a member of the other. Assign only those documents."""
    documents = unresolved.groupBy("doc_id").agg(F.max("stray").alias("ever_stray"))
    blocks = _assign_blocks(
        documents.join(hubs.where("choice = 1"), "doc_id"), "hub", "ever_stray"
    )
    block_members = store(unresolved.join(blocks.select("doc_id", "block"), "doc_id"))
    partner_blocks = store(
        block_members.selectExpr(
            "bucket", "block AS partner", "stray AS has_stray"
        ).distinct()
    )
    outlier_pairs = block_members.join(partner_blocks.where("has_stray"), "bucket")
    other_pairs = block_members.where("stray").join(
        partner_blocks.where("NOT has_stray"), "bucket"
    )
    group_id = F.xxhash64(F.least("block", "partner"), F.greatest("block", "partner"))
    return (
        outlier_pairs.union(other_pairs)
        .select("doc_id", "component", group_id.alias("meeting"))
        .distinct()
    )


def _assign_blocks(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Add a `block` column, hash-partitioning each group into as many blocks as its total `load` requires."""
    block_counts = documents.groupBy(*group_cols).agg(
        F.ceil(F.sum("load") / BLOCK_SHINGLES).alias("blocks")
    )
    block_id = F.xxhash64(*group_cols, F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    return documents.join(store(block_counts), list(group_cols)).withColumn(
        "block", block_id
    )


def _meet(visits: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    def find_group_edges(group: pa.Table) -> pa.Table:
        sort_keys = [("rarity", "ascending"), ("doc_id", "ascending")]
        with returning_memory():
            edges = np.array(
                list(find_verified_edges(group.sort_by(sort_keys), threshold)), np.int64
            ).reshape(-1, 2)
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    return (
        visits.join(sets, "doc_id")
        .groupBy("meeting")
        .applyInArrow(find_group_edges, "one long, other long")
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return store(connected_components(store(edges)).toDF("doc_id", "component"))
