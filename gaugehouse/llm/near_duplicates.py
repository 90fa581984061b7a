"""Near-duplicate detection by weighted MinHash over TF-IDF weighted word shingles."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    ranges,
    run_offsets,
    segment_sums,
)
from gaugehouse.llm.candidate_links import cluster_similar_documents
from gaugehouse.llm.frames import (
    select_id_and_text,
    keeps_only_its_result,
    store,
    exclude_documents,
)
from gaugehouse.llm.tally import (
    DOCUMENT_COUNT,
    Fingerprints,
    SharedOccurrences,
    aggregate_fingerprints,
)
from gaugehouse.llm.weighted_minhash import TOLERANCE, WeightedMinHashSampler
from gaugehouse.llm.words import rabin_karp, split_words

# `size` is the number of keys, `total` is the total weight, and `rarity` is the mean weight per shingle in the text.
SET_COLUMNS = {
    "keys": "binary",
    "weights": "binary",
    "size": "long",
    "private": "double",
    "total": "double",
    "rarity": "double",
}
WEIGHTED_SET_SCHEMA = "doc_id long, " + ", ".join(
    f"{name} {sql_type}" for name, sql_type in SET_COLUMNS.items()
)


class SimilarityConfig(NamedTuple):
    """Near-duplicate detection settings. The default LSH bands miss three pairs per million at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    samples_per_band: int = 5
    # Weight of a shingle that appears in every document. At 0, heavily duplicated text would have negligible weight
    # relative to the small edits in its copies, which would fragment the largest clusters.
    idf_floor: float = 0.5

    def idf(self, doc_frequencies: np.ndarray, num_docs: int) -> np.ndarray:
        """Return the log inverse document frequency, scaled between `idf_floor` and 1 (for a unique shingle)."""
        return 1 - (1 - self.idf_floor) * np.log(doc_frequencies) / np.log(
            max(num_docs, 2)
        )


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the lowest id in the cluster) and `is_duplicate` for each row.

    Text is lowercased and split on ASCII whitespace. Each shingle is weighted by its count in the text times its
    inverse document frequency. Two documents are linked if they match in an LSH band and their exact weighted
    Jaccard similarity meets the threshold. Clusters are the connected components of the resulting graph.

    A text shorter than one shingle is treated as a single shingle, so null and empty texts are duplicates of each
    other. Rows sharing an id are treated as one document, linked through any of its texts. Rows with a null id have
    no cluster and are never duplicates. Other columns are ignored, and empty input gives an empty result.
    """
    texts = select_id_and_text(docs)
    return texts.join(_find_duplicates(texts, likeness), "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "class_id IS NOT NULL AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the lowest id in each cluster from `cluster_near_duplicates`, preserving all columns."""
    return exclude_documents(docs, _find_duplicates(select_id_and_text(docs), likeness))


@keeps_only_its_result
def _find_duplicates(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return `doc_id` and `class_id` for documents that do not have the lowest id in their cluster."""
    if not 0 < likeness.threshold <= 1 or not 0 < likeness.idf_floor <= 1:
        raise ValueError(
            "The threshold and the floor must lie above 0, and at 1 at most."
        )
    sets = _build_weighted_sets(texts, likeness)
    # Deduplicate identical sets so that only one representative is sampled and compared.
    unique_sets = sets.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in SET_COLUMNS)
    )
    bucketed = store(
        unique_sets.mapInArrow(
            partial(_add_lsh_buckets, likeness),
            f"digest binary, {WEIGHTED_SET_SCHEMA}, buckets array<long>",
        )
    )
    # Materialize this join separately; otherwise Spark cannot split the skewed partition of a heavily duplicated text.
    duplicates = sets.join(
        bucketed.selectExpr("digest", "doc_id AS original"), "digest"
    ).where("doc_id <> original")
    duplicates = store(duplicates.select("doc_id", "original"))
    return cluster_similar_documents(
        bucketed.drop("digest"), duplicates, likeness.threshold
    ).toDF("doc_id", "class_id")


@keeps_only_its_result
def _build_weighted_sets(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build the weighted shingle sets that may have a near duplicate. Identical sets share a `digest`."""
    weight_fn = partial(
        _compute_shingle_weights, likeness, texts.where("doc_id IS NOT NULL").count()
    )
    sets = aggregate_fingerprints(
        texts,
        partial(_hash_shingles, likeness.shingle_words),
        DOCUMENT_COUNT,
        weight_fn,
        WEIGHTED_SET_SCHEMA,
    )
    salt_expr = "binary(IF(private > 0, concat(' ', doc_id, ' ', private), ''))"
    return sets.withColumn(
        "digest", F.expr(f"unhex(sha2(concat(keys, weights, {salt_expr}), 256))")
    )


def _hash_shingles(width: int, texts: pa.Array) -> Fingerprints:
    words, offsets = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    starts = ranges(offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
    return Fingerprints(
        *rabin_karp(words, starts, ends), sizes_to_offsets(shingle_counts)
    )


def _compute_shingle_weights(
    likeness: SimilarityConfig, corpus_size: int, found: SharedOccurrences
) -> pa.Table:
    """Compute a shard's weighted sets, pruning those that cannot reach the similarity threshold.

    The shared fraction of a set's weight is an upper bound on its similarity, which eliminates most sets.
    """
    order = np.lexsort((found.keys, found.documents))
    doc_indices = found.documents[order]
    keys = found.keys[order]
    run_bounds = np.union1d(run_offsets(doc_indices), run_offsets(keys))
    run_starts = run_bounds[:-1]
    weights = (
        np.diff(run_bounds)
        * likeness.idf(found.tallies[order[run_starts]], corpus_size)
    ).astype(np.float32)
    offsets = np.searchsorted(
        doc_indices[run_starts], np.arange(len(found.doc_ids) + 1)
    )
    unshared_weights = (
        found.fingerprint_counts
        - np.bincount(doc_indices, minlength=len(found.doc_ids))
    ).astype(np.float64)
    total_weights = unshared_weights + segment_sums(weights, offsets)
    sets = pa.table(
        {
            "doc_id": found.doc_ids,
            "keys": binary_column(keys[run_starts], offsets),
            "weights": binary_column(weights, offsets),
            "size": np.diff(offsets),
            "private": unshared_weights,
            "total": total_weights,
            "rarity": total_weights / found.fingerprint_counts,
        }
    )
    return sets.filter(
        total_weights - unshared_weights
        >= (likeness.threshold - TOLERANCE) * total_weights
    )


def _add_lsh_buckets(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sampler = None
    for batch in batches:
        sampler = sampler or WeightedMinHashSampler(
            likeness.bands, likeness.samples_per_band
        )
        yield batch.append_column("buckets", sampler.buckets(batch))
