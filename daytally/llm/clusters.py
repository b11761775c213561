"""Overlapping clustering of unit vectors, using compact codebooks so the cluster count can scale with the data.

Each half of a vector has its own k-means centroids, and a cluster is a pair of centroids. Two codebooks of size k
therefore define k * k clusters (Babenko and Lempitsky, "The Inverted Multi-Index", CVPR 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 8
_MAX_CLIQUES = 256
_ROUNDING_MARGIN = 1e-5
_VECTORS_PER_STEP = 1_024


@dataclass(frozen=True)
class Clusters:
    """Inverted multi-index codebooks. `centres` holds the centroid matrices for the even and odd dimensions."""

    centres: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, centroids_per_half: int) -> Clusters:
        return cls(
            (
                _k_means(sample[:, ::2], centroids_per_half),
                _k_means(sample[:, 1::2], centroids_per_half),
            )
        )

    def nearest(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        """Return the `top_k` nearest clusters for each vector, or all clusters if there are fewer."""
        rows = np.arange(len(vectors))[:, None]
        even, odd = (
            _centroid_scores(vectors[:, half::2], centroids)
            for half, centroids in enumerate(self.centres)
        )
        top_even = np.argsort(-even)[:, :top_k]
        top_odd = np.argsort(-odd)[:, :top_k]
        scores = even[rows, top_even][:, :, None] + odd[rows, top_odd][:, None, :]
        cluster_ids = top_even[:, :, None] * odd.shape[1] + top_odd[:, None, :]
        return cluster_ids.reshape(len(rows), -1)[
            rows, np.argsort(-scores.reshape(len(rows), -1))[:, :top_k]
        ]


@dataclass(frozen=True)
class Cliques:
    """Balls whose radius is half the threshold angle, so every pair in a ball matches by the triangle inequality."""

    centres: np.ndarray
    min_cosine_to_centre: float

    @classmethod
    def find(cls, sample: np.ndarray, min_cosine: float, min_members: float) -> Cliques:
        """Centre a ball on each dense region that contains at least `min_members` sample vectors."""
        seeds = np.random.default_rng(0).permutation(sample)[:_MAX_CLIQUES]
        centroids = []
        is_unassigned = np.ones(len(sample), bool)
        for is_neighbour in seeds @ sample.T >= min_cosine:
            if np.count_nonzero(is_neighbour & is_unassigned) >= min_members:
                centroid = sample[is_neighbour & is_unassigned].sum(0, np.float64)
                centroids.append(centroid / np.linalg.norm(centroid))
                is_unassigned &= ~is_neighbour
        return cls(
            np.reshape(centroids, (-1, sample.shape[1])),
            np.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN,
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based index of the last ball containing each vector, or 0 if there is none."""
        is_inside = vectors @ self.centres.T >= self.min_cosine_to_centre
        return (is_inside * np.arange(1, len(self.centres) + 1)).max(1, initial=0)


def _centroid_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score centroids by negative half squared distance, up to a per-vector constant. Higher means closer."""
    return (
        np.ascontiguousarray(vectors) @ centroids.T
        - np.vecdot(centroids, centroids) / 2
    )


def _k_means(vectors: np.ndarray, max_centroids: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(vectors)[:max_centroids]
    # Multiple centroids in one group of near-duplicates would split it across clusters, so keep only the first.
    squared_norms = np.vecdot(centroids, centroids)
    is_near_duplicate = np.tril(
        centroids @ centroids.T >= 0.45 * (squared_norms[:, None] + squared_norms), -1
    ).any(1)
    centroids = centroids[~is_near_duplicate]
    chunks = np.split(
        vectors, range(_VECTORS_PER_STEP, len(vectors), _VECTORS_PER_STEP)
    )
    for _ in range(_ITERATIONS):
        assignments = np.concatenate(
            [_centroid_scores(chunk, centroids).argmax(1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, vectors)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
