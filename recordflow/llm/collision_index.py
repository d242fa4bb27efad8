"""Maximum inner product search within a shard using collision-counting LSH (Gan et al., 2012; Huang et al., 2015).

Vectors are augmented to lie on a unit sphere, where a larger inner product means a smaller distance. Each random
direction yields a sorted array of projections. At radius R, a vector collides with the query in an array if its
projection is within `_HALF_WIDTH` * R of the query's. Vectors that reach the collision threshold are verified by
exact scoring. The arrays are then reused with wider windows (virtual rehashing) until the top k lie within R.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from statistics import NormalDist

import numpy as np

# Small enough for a collision count to fit in one byte.
_NUM_PROJECTIONS = 192
_HALF_WIDTH = 1.6
_MARKS = 64
_RADIUS_GROWTH_FACTOR = 1.3
_MIN_RADIUS = 1e-3
_PROBES = 32
_QUERY_BATCH_SIZE = 128


class CollisionIndex:
    """LSH index over finite, non-zero `vectors` with unique, ascending `ids`.

    A vector at the same distance as the k-th neighbour is verified with probability `recall`; closer vectors are
    verified with higher probability.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, recall: float, seed: int):
        self._ids, self._vectors = ids, vectors
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._directions = _directions(augmented.shape[1], seed)
        self._sorted = self._directions @ augmented.T.astype(np.float32)

        # Windows cover most of an array, so count with prefix bitmaps: `_before[d, m]` flags the vectors before block
        # boundary `m` in array `d`. A window, rounded outward to block boundaries, is the XOR of two prefix bitmaps.
        self._step = -(-len(ids) // _MARKS)
        rank = np.arange(len(ids))
        num_words = -(-len(ids) // 64)
        self._before = np.zeros((_NUM_PROJECTIONS, _MARKS + 1, num_words), np.uint64)
        for projections, prefix_bitmaps in zip(self._sorted, self._before):
            order = np.argsort(projections)
            projections[:] = projections[order]
            word_indices = (rank // self._step + 1) * num_words + order // 64
            np.add.at(
                prefix_bitmaps.ravel(),
                word_indices,
                np.uint64(1) << (order % 64).astype(np.uint64),
            )
            np.bitwise_or.accumulate(prefix_bitmaps, out=prefix_bitmaps)

        p_collision = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
        count_dist = NormalDist(
            _NUM_PROJECTIONS * p_collision,
            math.sqrt(_NUM_PROJECTIONS * p_collision * (1 - p_collision)),
        )
        self._threshold = min(_NUM_PROJECTIONS, int(count_dist.inv_cdf(1 - recall)))
        self.verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's approximate top-`k` ids and inner products, excluding its own id. Break ties by id."""
        radius = self._first_radius(k)
        batches = (
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(queries), _QUERY_BATCH_SIZE)
        )
        return [
            top_k
            for batch in batches
            for top_k in self._expand(query_ids[batch], queries[batch], k, radius)
        ]

    def _distance(self, scores: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(
                0, 2 - 2 * scores / (self._scale * np.linalg.norm(queries, axis=-1))
            )
        )

    def _first_radius(self, k: int) -> float:
        """Estimate the initial radius as the lower quartile of k-th neighbour distances in a sample of the shard.

        A smaller radius would find few candidates.
        """
        sample = self._vectors[:: -(-len(self._ids) // _PROBES)]
        kth_scores = np.sort(sample @ self._vectors.T)[:, -min(k + 1, len(self._ids))]
        return max(_MIN_RADIUS, np.quantile(self._distance(kth_scores, sample), 0.25))

    def _expand(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, initial_radius: float
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        centres = (
            self._directions[:, :-1]
            @ (queries / np.linalg.norm(queries, axis=1, keepdims=True)).T
        )
        unseen = query_ids[:, None] != self._ids
        top_k = [(self._ids[:0], np.empty(0))] * len(queries)
        radii, active = np.full(len(queries), initial_radius), np.arange(len(queries))
        while len(active):
            is_candidate = (
                self._collisions(centres[:, active], radii) >= self._threshold
            ) & unseen[active]
            unseen[active] ^= is_candidate
            for i, candidates in zip(active, map(np.flatnonzero, is_candidate)):
                top_k[i] = self._verify(queries[i], candidates, *top_k[i], k)
            kth_scores = np.array(
                [top_k[i][1][-1] if len(top_k[i][1]) == k else -np.inf for i in active]
            )
            kth_distances = self._distance(kth_scores, queries[active])
            still_active = (kth_distances > radii) & unseen[active].any(axis=1)
            active, radii = (
                active[still_active],
                np.minimum(kth_distances, radii * _RADIUS_GROWTH_FACTOR)[still_active],
            )
        return top_k

    def _collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Count, for each query and vector, how many of the query's windows contain the vector."""
        lows, highs = (
            (centres + sign * _HALF_WIDTH * radii).astype(np.float32)
            for sign in (-1, 1)
        )
        windows = (
            prefix_bitmaps[-(-projections.searchsorted(high, "right") // self._step)]
            ^ prefix_bitmaps[projections.searchsorted(low) // self._step]
            for projections, prefix_bitmaps, low, high in zip(
                self._sorted, self._before, lows, highs
            )
        )
        return _count_bits(windows)[:, : len(self._ids)]

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        self.verified += len(candidates)
        # Unlike a matrix product, this sums every row in the same order, so equal vectors get identical scores.
        scores = np.append(scores, (self._vectors[candidates] * query).sum(axis=1))
        ids = np.append(ids, self._ids[candidates])
        top_with_ties = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if len(ids) > k
            else np.arange(len(ids))
        )
        top_indices = top_with_ties[
            np.lexsort((ids[top_with_ties], -scores[top_with_ties]))[:k]
        ]
        return ids[top_indices], scores[top_indices]


def _directions(dimensions: int, seed: int) -> np.ndarray:
    """Sample Gaussian projection directions, orthogonalized in blocks to reduce the variance of collision counts."""
    rng = np.random.default_rng(seed)
    block_size = min(dimensions, _NUM_PROJECTIONS)
    blocks = [
        np.linalg.qr(rng.normal(size=(dimensions, block_size)))[0].T
        for _ in range(0, _NUM_PROJECTIONS, block_size)
    ]
    norms = np.sqrt(rng.chisquare(dimensions, (_NUM_PROJECTIONS, 1)))
    return (np.concatenate(blocks)[:_NUM_PROJECTIONS] * norms).astype(np.float32)


def _count_bits(bitmaps: Iterable[np.ndarray]) -> np.ndarray:
    """Count set bits per position using carry-save addition: three equal-weight bitmaps reduce to a sum and a carry."""
    by_weight: list[list[np.ndarray]] = [[] for _ in range(8)]
    for bitmap in bitmaps:
        for pending in by_weight:
            if len(pending) < 2:
                pending.append(bitmap)
                break
            first, second = pending
            partial_sum = first ^ second
            pending[:], bitmap = [partial_sum ^ bitmap], (first & second) | (
                partial_sum & bitmap
            )
    counts = 0
    for pending in reversed(by_weight):
        counts = sum(
            (
                np.unpackbits(bits.view(np.uint8), axis=1, bitorder="little")
                for bits in pending
            ),
            2 * counts,
        )
    return counts
