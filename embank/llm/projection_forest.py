"""Random projection trees (Dasgupta and Freund, 2008): a global routing tree and a per-shard forest.

Each node splits its points at the median along a random direction, so trees are complete and use a heap layout: node
``i`` has children ``2i`` and ``2i + 1``, and each leaf is a contiguous slice of the tree's point ordering.
"""

import dataclasses
import heapq
import io
import itertools
import math
from collections.abc import Iterator
from typing import Self

import numpy as np

CALIBRATION_PROBES = 128
SAMPLES_PER_REGION = 16


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize each vector to unit length."""
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_tree(
    unit_vectors: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    n_points, n_dims = unit_vectors.shape
    planes = np.zeros((1 << depth, n_dims), np.float32)
    thresholds = np.zeros(1 << depth, np.float32)
    order = np.arange(n_points, dtype=np.int32)
    for node in range(1, 1 << depth):
        level = node.bit_length()
        start, mid, stop = (
            (2 * node - (1 << level) + i) * n_points >> level for i in range(3)
        )
        points = unit_vectors.take(order[start:stop], 0)
        # A direction through two sampled points adapts to the data; the noise keeps it nonzero if they coincide.
        point_a, point_b = points[rng.integers(len(points), size=2)]
        direction = point_a - point_b + 1e-6 * rng.standard_normal(n_dims)
        planes[node] = direction / np.linalg.norm(direction)
        projections = points @ planes[node]
        split_order = projections.argpartition(mid - start)
        order[start:stop], thresholds[node] = (
            order[start:stop][split_order],
            projections[split_order[mid - start]],
        )
    return planes, thresholds, order


def _iter_leaves_best_first(
    planes: np.ndarray, thresholds: np.ndarray, unit_query: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield ``(tree, leaf)`` pairs in best-first order.

    All trees share one priority queue. A branch's cost is the sum of squared distances to the hyperplanes crossed.
    """
    n_trees, n_leaves = thresholds.shape
    queue = [(0.0, tree, 1) for tree in range(n_trees)]
    while queue:
        cost, tree, node = heapq.heappop(queue)
        while node < n_leaves:
            margin = float(planes[tree, node].dot(unit_query) - thresholds[tree, node])
            node = 2 * node + (margin >= 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        yield tree, node - n_leaves


class _NpzSerializable:
    def to_bytes(self) -> bytes:
        """Serialize the fields to a NumPy ``.npz`` archive."""
        archive = io.BytesIO()
        np.savez(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> Self:
        """Deserialize an archive written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(archive)))


@dataclasses.dataclass(frozen=True)
class Router(_NpzSerializable):
    """Routing tree that forms the shared top levels of all trees.

    Its leaves are *regions*, with row counts in ``sizes``. A query probes ``region_budget`` regions.
    """

    planes: np.ndarray
    cuts: np.ndarray
    sizes: np.ndarray
    region_budget: int

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, n_regions: int, seed: int) -> Self:
        """Partition a sample of unit vectors into at least ``n_regions`` regions, if the sample is large enough.

        The initial budget probes every region.
        """
        depth = min(
            (n_regions - 1).bit_length(),
            max(1, len(unit_vectors) // SAMPLES_PER_REGION).bit_length() - 1,
        )
        planes, thresholds, _ = _build_tree(
            unit_vectors, depth, np.random.default_rng(seed)
        )
        return cls(
            planes, thresholds, np.zeros(len(thresholds), np.int64), len(thresholds)
        )

    def homes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the region that contains each unit vector."""
        nodes = np.ones(len(unit_vectors), np.int32)
        for _ in range(len(self.cuts).bit_length() - 1):
            nodes = 2 * nodes + (
                np.einsum("ij,ij->i", unit_vectors, self.planes[nodes])
                >= self.cuts[nodes]
            )
        return nodes - len(self.cuts)

    def route(self, unit_query: np.ndarray, min_rows: int = 0) -> list[int]:
        """Return the regions to probe, the query's own first. Exceeds the budget if needed to cover ``min_rows``."""
        regions = []
        for _, region in _iter_leaves_best_first(
            self.planes[None], self.cuts[None], unit_query
        ):
            regions.append(region)
            min_rows -= self.sizes[region]
            if len(regions) >= self.region_budget and min_rows <= 0:
                break
        return regions


@dataclasses.dataclass(frozen=True)
class Forest(_NpzSerializable):
    """Approximate nearest-neighbour index for one shard.

    Identical vectors are deduplicated into one *point*. ``ids[id_offsets[p]:id_offsets[p + 1]]`` holds the ids of
    ``points[p]`` in ascending order.
    """

    points: np.ndarray
    norms: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    planes: np.ndarray
    cuts: np.ndarray
    orders: np.ndarray
    leaf_budget: int = 0

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> Self:
        """Build a forest over all vectors. The result is independent of row order."""
        points, point_indices = np.unique(
            rescale_vectors(vectors), axis=0, return_inverse=True
        )
        point_indices, ids = np.unique(np.column_stack([point_indices, ids]), axis=0).T
        norms = np.linalg.norm(points, axis=1)
        unit_vectors = (points / norms[:, None]).astype(np.float32)
        rng = np.random.default_rng(seed)
        depth = max(0, math.ceil(math.log2(len(points) / max(2, leaf_size))))
        planes, thresholds, orders = map(
            np.stack,
            zip(*(_build_tree(unit_vectors, depth, rng) for _ in range(trees))),
        )
        return cls(
            points,
            norms,
            ids,
            np.searchsorted(point_indices, np.arange(len(points) + 1)),
            planes,
            thresholds,
            orders,
        )

    def calibrated(self, k: int, recall: float, seed: int) -> Self:
        """Return a copy with ``leaf_budget`` tuned to reach the target ``recall`` at ``k`` on sampled points."""
        leaves_needed = [len(self.orders)]
        for probe in np.random.default_rng(seed).permutation(len(self.points))[
            :CALIBRATION_PROBES
        ]:
            nearest = np.argsort(-(self.points @ self.points[probe]) / self.norms)[
                : k + 1
            ]
            is_missing = np.zeros(len(self.points), bool)
            is_missing[nearest[nearest != probe]] = True
            target_count = len(leaves_needed) + is_missing.sum()
            for n_visited, leaf in enumerate(self.leaves(self.points[probe]), 1):
                leaves_needed += [n_visited] * np.count_nonzero(is_missing[leaf])
                is_missing[leaf] = False
                if len(leaves_needed) == target_count:
                    break
        return dataclasses.replace(
            self,
            leaf_budget=max(
                len(self.orders), math.ceil(np.quantile(leaves_needed, recall))
            ),
        )

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the point indices of each leaf across all trees, in best-first order."""
        unit_query = (query / np.linalg.norm(query)).astype(np.float32)
        n_leaves = self.cuts.shape[1]
        n_points = len(self.points)
        for tree, leaf in _iter_leaves_best_first(self.planes, self.cuts, unit_query):
            yield self.orders[
                tree, leaf * n_points // n_leaves : (leaf + 1) * n_points // n_leaves
            ]

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None
    ) -> list[tuple[int, float]]:
        """Return the top ``k`` candidates as ``(id, exact cosine similarity)``, omitting ``exclude_id``.

        Ties are broken by ascending id.
        """
        leaves = self.leaves(query)
        is_candidate = np.zeros(len(self.points), bool)
        is_candidate[
            np.concatenate(list(itertools.islice(leaves, int(self.leaf_budget))))
        ] = True
        while np.count_nonzero(is_candidate) < min(k + 1, len(self.points)):
            is_candidate[next(leaves)] = True
        candidates = np.flatnonzero(is_candidate)
        dot_products = np.einsum("ij,j->i", self.points.take(candidates, 0), query)
        scores = dot_products / (self.norms[candidates] * np.linalg.norm(query))
        scores_by_id, last_score = {}, math.inf
        for idx in np.argsort(-scores):
            if len(scores_by_id) >= k and scores[idx] < last_score:
                break
            start, stop = self.id_offsets[candidates[idx] : candidates[idx] + 2]
            last_score = float(scores[idx])
            for vec_id in self.ids[start:stop][: k + 1].tolist():
                if vec_id != exclude_id:
                    scores_by_id.setdefault(vec_id, last_score)
        return sorted(scores_by_id.items(), key=lambda item: (-item[1], item[0]))[:k]
