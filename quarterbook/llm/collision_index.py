"""Approximate nearest neighbour search within one shard of vectors, using LSH collision counting.

Follows Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search" (2015). Under a Gaussian random projection, two vectors at distance ``r`` or less project
within ``r`` of each other with a known probability. A vector within ``r`` of the query therefore
very likely falls in a known number of buckets of that half-width, while a distant one rarely does.
"""

import math
from itertools import accumulate

import numpy as np

COLLISION_PROBABILITY = math.erf(1 / math.sqrt(2))
RADIUS_GROWTH = 1.25

# Rounding can make projections of identical vectors differ by this fraction of their norm.
_ROUNDING_TOLERANCE = 1e-12


def collision_threshold(num_projections: int, recall: float) -> int:
    """Return the highest collision count a vector at the radius reaches with probability ``recall``."""
    pmf = (
        math.exp(
            math.log(math.comb(num_projections, hits))
            + hits * math.log(COLLISION_PROBABILITY)
            + (num_projections - hits) * math.log1p(-COLLISION_PROBABILITY)
        )
        for hits in range(num_projections)
    )
    return sum(cdf <= 1 - recall for cdf in accumulate(pmf))


class CollisionIndex:
    """LSH index with one sorted array per random projection.

    Vectors must have the same dimension and unique ids.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        num_projections: int,
        recall: float,
        seed: int,
    ):
        self._ids, self._vectors = ids, vectors
        self._threshold = collision_threshold(num_projections, recall)
        self._directions = np.random.default_rng(seed).normal(
            size=(num_projections, vectors.shape[1])
        )
        values = self._directions @ vectors.T
        order = np.argsort(values, axis=1)
        values = np.take_along_axis(values, order, axis=1)
        self._members = order.ravel().astype(np.min_scalar_type(len(ids)))
        # Complex numbers sort by real part first, so one searchsorted call covers every array.
        self._arrays = np.arange(num_projections)
        self._keys = (self._arrays[:, None] + 1j * values).ravel()
        self._spacing = np.median(np.diff(values[0])) if len(ids) > 1 else 0.0

    def search(
        self, query: np.ndarray, k: int, skip_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``k`` nearest vectors found; smaller ids win ties.

        Uses virtual rehashing: buckets widen with the radius, and only newly covered entries are
        counted. The search stops once ``k`` verified candidates are within the radius.
        """
        centres = self._directions @ query
        tolerance = _ROUNDING_TOLERANCE * np.abs(centres).max() + np.finfo(float).tiny
        low = high = self._places(centres)
        collisions = np.zeros(len(self._ids), np.int64)
        unverified = self._ids != skip_id
        ids, distances = self._ids[:0], np.empty(0)
        radius = max(k * self._spacing, tolerance)
        kth_distance = math.inf
        while unverified.any():
            half_width = radius + tolerance
            new_low = self._places(centres - half_width)
            new_high = self._places(centres + half_width)
            collisions += self._count(
                np.append(new_low, high), np.append(low, new_high)
            )
            low, high = new_low, new_high
            candidates = np.flatnonzero(unverified & (collisions >= self._threshold))
            unverified[candidates] = False
            exact_distances = self._distances(candidates, query)
            ids = np.append(ids, self._ids[candidates[exact_distances <= kth_distance]])
            distances = np.append(
                distances, exact_distances[exact_distances <= kth_distance]
            )
            nearest = np.lexsort([ids, distances])[:k]
            ids, distances = ids[nearest], distances[nearest]
            kth_distance = distances[-1] if len(ids) == k else math.inf
            if kth_distance <= radius:
                break
            radius = min(radius * self._growth(collisions[unverified]), kth_distance)
        return ids, distances

    def _growth(self, collisions: np.ndarray) -> float:
        """Return the growth factor for the search radius.

        Collision counts grow no faster than the radius, so this factor skips no useful radius.
        """
        return max(RADIUS_GROWTH, self._threshold / collisions.max(initial=1))

    def _distances(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        diffs = self._vectors[indices]
        diffs -= query
        return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))

    def _places(self, values: np.ndarray) -> np.ndarray:
        return self._keys.searchsorted(self._arrays + 1j * values)

    def _count(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slices = [
            self._members[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.bincount(np.concatenate(slices), minlength=len(self._ids))
