"""Banded MinHash signatures and exact weighted Jaccard similarity for weighted shingle sets.

A set is stored as the `keys` and `weights` of the shingles shared with other documents, plus the total weight of
the rest as `private`. Private shingles never match, so collapsing them into one element of that weight changes
neither the similarity nor the probability that two samples collide.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from gaugehouse.llm.arrays import (
    sizes_to_offsets,
    flatten_binary_column,
    ranges,
    segment_sums,
)
from gaugehouse.llm.words import mix64

# Allowance for rounding error when a similarity falls just below the threshold.
TOLERANCE = 1e-9

TABLE_BITS = 12
SHINGLE_BATCH_SIZE = 256
SEED = 20_100_101


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, 2010): collision probability equals weighted Jaccard similarity.

    A shingle's random variates are rows of precomputed tables, indexed by different bits of its key.
    """

    def __init__(self, bands: int, samples_per_band: int):
        self.bands = bands
        shape = (1 << TABLE_BITS, bands * samples_per_band)
        rng = np.random.RandomState(SEED)
        self._steps = rng.gamma(2, size=shape).astype(np.float32)
        self._phases = rng.uniform(size=shape).astype(np.float32)
        self._halves = rng.exponential(size=(2, *shape)).astype(np.float32)
        self._salts = mix64(np.arange(1, shape[1] + 1, dtype=np.uint64))

    def sample(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute one set's signature. Each sample is a hash of the selected shingle and its quantized weight."""
        columns = np.arange(len(self._salts))
        min_rank = np.full(len(columns), np.inf)
        signature = np.zeros(len(columns), np.uint64)
        for start in range(0, len(keys), SHINGLE_BATCH_SIZE):
            chunk = slice(start, start + SHINGLE_BATCH_SIZE)
            table_rows = [
                (keys[chunk] >> TABLE_BITS * n).astype(np.uint16) % len(self._steps)
                for n in range(4)
            ]
            step = self._steps[table_rows[0]]
            phase = self._phases[table_rows[1]]
            level = np.floor(
                np.log(weights[chunk], dtype=np.float32)[:, None] / step + phase
            )
            rank = np.log(
                self._halves[0][table_rows[2]] + self._halves[1][table_rows[3]]
            ) - step * (level - phase + 1)
            min_indices = rank.argmin(axis=0)
            samples = keys[chunk][min_indices] + level[min_indices, columns].astype(
                np.int64
            ).view(np.uint64)
            signature = np.where(
                rank[min_indices, columns] < min_rank, samples, signature
            )
            min_rank = np.minimum(rank[min_indices, columns], min_rank)
        return mix64(signature ^ self._salts)

    def buckets(self, sets: pa.RecordBatch) -> pa.Array:
        """Compute each set's LSH buckets by hashing every band of its signature."""
        (keys, offsets), weights = (
            flatten_binary_column(sets["keys"], np.uint64),
            flatten_binary_column(sets["weights"], np.float32)[0],
        )
        private_keys = mix64(~sets["doc_id"].to_numpy().view(np.uint64))
        buckets = np.empty((len(sets), self.bands), np.uint64)
        for row, private_weight in enumerate(sets["private"].to_numpy()):
            row_keys = keys[offsets[row] : offsets[row + 1]]
            row_weights = weights[offsets[row] : offsets[row + 1]]
            if private_weight:
                row_keys = np.append(row_keys, private_keys[row])
                row_weights = np.append(row_weights, private_weight)
            buckets[row] = (
                self.sample(row_keys, row_weights).reshape(self.bands, -1).sum(axis=1)
            )
        return pa.FixedSizeListArray.from_arrays(
            buckets.view(np.int64).ravel(), self.bands
        ).cast(pa.list_(pa.int64()))


def required_overlap(threshold: float) -> float:
    """Return the overlap two sets need to reach the similarity threshold, as a fraction of their combined weight."""
    return threshold / (1 + threshold) - TOLERANCE


def find_verified_edges(sets: pa.Table, threshold: float) -> Iterator[tuple[int, int]]:
    """Yield edges between `component` ids that connect all sets sharing a bucket and meeting the threshold.

    Sets already in the same connected component are not compared, so there are fewer edges than sets.
    """
    (keys, offsets), weights = (
        flatten_binary_column(sets["keys"], np.uint64),
        flatten_binary_column(sets["weights"], np.float32)[0],
    )
    shingle_codes, distinct_keys = pd.factorize(keys)
    sizes = np.diff(offsets)
    total_weights = sets["total"].to_numpy()
    shared_weights = total_weights - sets["private"].to_numpy()
    buckets = (
        sets["buckets"].combine_chunks().flatten().to_numpy().reshape(len(sets), -1)
    )
    components = sets["component"].to_numpy().copy()
    dense_weights = np.zeros(len(distinct_keys), np.float32)
    for row in range(len(sets)):
        min_overlaps = required_overlap(threshold) * (
            total_weights + total_weights[row]
        )
        is_candidate = (components != components[row]) & (
            np.minimum(shared_weights, shared_weights[row]) >= min_overlaps
        )
        candidates = row + np.flatnonzero(is_candidate[row:])
        candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
        if not len(candidates):
            continue
        row_entries = slice(offsets[row], offsets[row + 1])
        candidate_entries = ranges(offsets[candidates], sizes[candidates])
        dense_weights[shingle_codes[row_entries]] = weights[row_entries]
        overlaps = segment_sums(
            np.minimum(
                dense_weights[shingle_codes[candidate_entries]],
                weights[candidate_entries],
            ),
            sizes_to_offsets(sizes[candidates]),
        )
        dense_weights[shingle_codes[row_entries]] = 0
        matched_components = np.unique(
            components[candidates[overlaps >= min_overlaps[candidates]]]
        )
        yield from (
            (int(components[row]), component)
            for component in matched_components.tolist()
        )
        components[np.isin(components, matched_components)] = components[row]
