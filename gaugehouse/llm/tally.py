"""Corpus-wide fingerprint aggregation, used to find the fingerprints each document shares with others.

A corpus has about one fingerprint per word, and most occur once. One Spark row per fingerprint would make the shuffle
many times larger than the texts, so they are packed into binary blocks, at about ten bytes per fingerprint:

1. Each task splits its documents into shards of a few megabytes. It pre-aggregates each shard and assigns every
   distinct fingerprint to a bucket using a second hash of the same words.
2. Each bucket merges the partial aggregates, and sends a shard only the results that differ from its partial ones.
3. These updates are grouped by shard and mapped back to the individual occurrences.

A bucket receives a fingerprint once per shard, however many documents contain it, and a shard receives only its own
fingerprints, so frequent passages cause no skew. The bucket count grows with the corpus, and two fingerprints
collide only if both their bucket and their 64-bit key match: about one in 10**13, at any corpus size.

Blocks shrink as the bucket count grows, down to one fingerprint each at a few terabytes. Block size is quadratic in
`spark.gaugehouse.tally.bucketBytes`, so set that as high as task memory allows; a task needs about 20 times its value.
A shard never spans Arrow batches, so raise Spark's Arrow batch limits along with it.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugehouse.llm import varints
from gaugehouse.llm.arrays import (
    binary_column,
    flatten_binary_column,
    parent_indices,
    chunk_slices,
    returning_memory,
    run_offsets,
)
from gaugehouse.llm.frames import sort_deterministically, store
from gaugehouse.session import shuffle_partitions

# Session config key and default for the bytes of input text per bucket. A shard is half that size.
BUCKET_BYTES_SETTING = "spark.gaugehouse.tally.bucketBytes"
DEFAULT_BUCKET_BYTES = 8 << 20
MIN_BUCKETS_PER_PARTITION = 4

# `places` holds occurrence indices within a shard. Each shard also emits one pass-through row under a negative
# bucket id, with its document metadata (`roster`) and all occurrences of fingerprints repeated within the shard.
SHUFFLE_BLOCK_SCHEMA = (
    "bucket long, shard long, keys binary, places binary, tallies binary, roster binary"
)


class FingerprintAggregate(NamedTuple):
    """An aggregate over the documents containing a fingerprint. `own` maps document ids to their input values."""

    own: Callable[[np.ndarray], np.ndarray]
    combine: np.ufunc
    neutral: int

    def by_code(self, codes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Aggregate `values` by zero-based group code and return an array indexed by code."""
        results = np.full(codes.max(initial=-1) + 1, self.neutral)
        self.combine.at(results, codes, values)
        return results


LOWEST_DOC_ID = FingerprintAggregate(np.asarray, np.minimum, np.iinfo(np.int64).max)
DOCUMENT_COUNT = FingerprintAggregate(np.ones_like, np.add, 0)


class Fingerprints(NamedTuple):
    """Two independent hashes of every occurrence in a batch of texts, with per-text offsets."""

    keys: np.ndarray
    routes: np.ndarray
    bounds: np.ndarray


class SharedOccurrences(NamedTuple):
    """A shard's documents and, in text order, the occurrences whose aggregate differs from their document's value."""

    doc_ids: np.ndarray
    text_hashes: np.ndarray
    fingerprint_counts: np.ndarray
    documents: np.ndarray
    positions: np.ndarray
    keys: np.ndarray
    tallies: np.ndarray


def aggregate_fingerprints(
    docs: DataFrame,
    fingerprint_fn: Callable[[pa.Array], Fingerprints],
    aggregate: FingerprintAggregate,
    finalize_fn: Callable[[SharedOccurrences], pa.Table],
    schema: str,
) -> DataFrame:
    """Aggregate fingerprints across the corpus, then apply `finalize_fn` to each shard to produce rows of `schema`.

    Documents with a null id are excluded.
    """
    docs = docs.where("doc_id IS NOT NULL")
    text_bytes = docs.selectExpr("zeroifnull(sum(octet_length(text)))").first()[0]
    bucket_bytes = int(
        docs.sparkSession.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
    )
    num_buckets = max(
        MIN_BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession),
        text_bytes // bucket_bytes,
    )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], bucket_bytes // 2):
                yield from _aggregate_shard(
                    batch[chunk],
                    fingerprint_fn(batch["text"][chunk]),
                    aggregate,
                    num_buckets,
                )

    def merge_partials(blocks: pa.Table) -> pa.Table:
        return (
            blocks
            if blocks["roster"][0].is_valid
            else _aggregate_bucket(blocks, aggregate)
        )

    def finalize_shard(blocks: pa.Table) -> pa.Table:
        with returning_memory():
            return finalize_fn(_shared_occurrences(blocks, aggregate))

    partials_df = sort_deterministically(docs).mapInArrow(
        pre_aggregate, SHUFFLE_BLOCK_SCHEMA
    )
    merged_df = store(
        partials_df.groupBy("bucket").applyInArrow(merge_partials, SHUFFLE_BLOCK_SCHEMA)
    )
    return merged_df.groupBy("shard").applyInArrow(finalize_shard, schema)


def _aggregate_shard(
    docs: pa.RecordBatch,
    fingerprints: Fingerprints,
    aggregate: FingerprintAggregate,
    num_buckets: int,
) -> Iterator[pa.RecordBatch]:
    shard_id = docs["row_id"][0].as_py()
    doc_ids = docs["doc_id"].to_numpy()
    codes = pd.factorize(fingerprints.keys)[0]
    doc_indices = parent_indices(fingerprints.bounds)
    repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
    is_first_in_doc = np.ones(len(codes), bool)
    is_first_in_doc[repeated] = ~pd.Index(
        codes[repeated] * len(docs) + doc_indices[repeated]
    ).duplicated()
    partial_values = aggregate.by_code(
        codes[is_first_in_doc], aggregate.own(doc_ids)[doc_indices[is_first_in_doc]]
    )[codes]

    doc_metadata = np.concatenate(
        [doc_ids, docs["text_hash"].to_numpy(), np.diff(fingerprints.bounds)]
    ).tobytes()
    single_block_offsets = np.array([0, len(repeated)])
    yield _build_shuffle_blocks(
        -1 - shard_id,
        shard_id,
        single_block_offsets,
        fingerprints.keys[repeated],
        repeated,
        partial_values[repeated],
        doc_metadata,
    )

    # Codes are assigned in order of first appearance, so a first occurrence is one that raises the running maximum.
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    bucket_ids = (fingerprints.routes[first_indices] % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    occurrence_indices = first_indices[order]
    bucket_ids = bucket_ids[order]
    offsets = run_offsets(bucket_ids)
    yield _build_shuffle_blocks(
        bucket_ids[offsets[:-1]],
        shard_id,
        offsets,
        fingerprints.keys[occurrence_indices],
        occurrence_indices,
        partial_values[occurrence_indices],
    )


def _aggregate_bucket(blocks: pa.Table, aggregate: FingerprintAggregate) -> pa.Table:
    keys, offsets = flatten_binary_column(blocks["keys"], np.uint64)
    codes = pd.factorize(keys)[0]
    partial_values = varints.decode(blocks["tallies"])
    final_values = aggregate.by_code(codes, partial_values)[codes]
    changed = np.flatnonzero(final_values != partial_values)
    shard_ids = blocks["shard"].to_numpy()[parent_indices(offsets)[changed]]
    occurrence_indices = varints.decode(blocks["places"])[changed]
    offsets = run_offsets(shard_ids)
    return pa.table(
        _build_shuffle_blocks(
            0,
            shard_ids[offsets[:-1]],
            offsets,
            keys[changed],
            occurrence_indices,
            final_values[changed],
        )
    )


def _shared_occurrences(
    blocks: pa.Table, aggregate: FingerprintAggregate
) -> SharedOccurrences:
    is_passthrough = pc.field("roster").is_valid()
    passthrough = blocks.filter(is_passthrough)
    updates = blocks.filter(~is_passthrough)
    doc_ids, text_hashes, fingerprint_counts = flatten_binary_column(
        passthrough["roster"], np.int64
    )[0].reshape(3, -1)

    # Put the updates first so that each fingerprint's first entry holds its final aggregate.
    entries = pa.concat_tables([updates, passthrough])
    keys = flatten_binary_column(entries["keys"], np.uint64)[0]
    _, first_entries, codes = np.unique(keys, return_index=True, return_inverse=True)
    occurrence_indices, unique_entries = np.unique(
        varints.decode(entries["places"]), return_index=True
    )
    keys = keys[unique_entries]
    final_values = varints.decode(entries["tallies"])[
        first_entries[codes[unique_entries]]
    ]

    doc_ends = np.cumsum(fingerprint_counts)
    doc_indices = np.searchsorted(doc_ends, occurrence_indices, side="right")
    positions = occurrence_indices - (doc_ends - fingerprint_counts)[doc_indices]
    is_shared = final_values != aggregate.own(doc_ids)[doc_indices]
    return SharedOccurrences(
        doc_ids,
        text_hashes,
        fingerprint_counts,
        doc_indices[is_shared],
        positions[is_shared],
        keys[is_shared],
        final_values[is_shared],
    )


def _build_shuffle_blocks(
    bucket_id: int | np.ndarray,
    shard_id: int | np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    occurrence_indices: np.ndarray,
    values: np.ndarray,
    doc_metadata: bytes | None = None,
) -> pa.RecordBatch:
    num_blocks = len(offsets) - 1
    return pa.record_batch(
        {
            "bucket": np.full(num_blocks, bucket_id, np.int64),
            "shard": np.full(num_blocks, shard_id, np.int64),
            "keys": binary_column(keys, offsets),
            "places": varints.encode(occurrence_indices, offsets),
            "tallies": varints.encode(values, offsets),
            "roster": pa.repeat(pa.scalar(doc_metadata, pa.binary()), num_blocks),
        }
    )
