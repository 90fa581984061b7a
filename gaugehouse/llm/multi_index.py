"""Quantiser for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with a separate codebook, and a cell is a pair of centroids. Two small codebooks
of sizes m and n therefore partition the space as finely as a single codebook of size m * n.
"""

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

KMEANS_ITERATIONS = 15


class Codebooks(NamedTuple):
    """Centroids for the first and second vector halves. Cell `i * len(second) + j` pairs centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> "Codebooks":
        """Run k-means on each half. The first rows seed the centroids, so `sample` must be in random order."""
        return cls(*(_kmeans(half, centroids) for half in _halves(sample)))

    @property
    def dimensions(self) -> int:
        """The dimensionality of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_ids, second_ids = map(_nearest_centroids, _halves(vectors), self)
        return first_ids * len(self.second) + second_ids

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids in order of increasing distance from the query, without sorting every cell.

        The distance is the negative inner product of centroid and query, which is additive over the two halves.
        """
        row_dists, column_dists = (
            -(centroids @ half) for half, centroids in zip(_halves(query), self)
        )
        rows = np.argsort(row_dists, kind="stable")
        columns = np.argsort(column_dists, kind="stable")
        row_dists = row_dists[rows].tolist()
        column_dists = column_dists[columns].tolist()
        rows = (rows * len(columns)).tolist()
        columns = columns.tolist()
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heappop(frontier)
            yield rows[row] + columns[column]
            if column + 1 < len(columns):
                heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(rows):
                heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def _halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, 1 + len(points) // 2048)
    return np.concatenate(
        [(half_squared_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    unique_indices = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[unique_indices[:num_clusters]]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
