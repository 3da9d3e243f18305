"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """Stores each node's centroid and children. Node 0 is the root, and leaves have no children."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> KMeansTree:
        """Recursively cluster the sample until each cluster fits in a leaf or cannot be split."""
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(sample.shape[1])]
        children = []
        queue = deque([np.unique(sample, axis=0)])
        while queue:
            points = queue.popleft()
            n_clusters = min(branching, -(-len(points) // leaf_size))
            clusters = _k_means(points, n_clusters, rng) if n_clusters > 1 else []
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(centroids), len(centroids) + len(clusters)))
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        return cls(np.array(centroids), children)

    @classmethod
    def from_counts(cls, centroids: np.ndarray, n_children: np.ndarray) -> KMeansTree:
        """Rebuild a fitted tree from centroids and child counts in breadth-first order."""
        child_offsets = accumulate(n_children.tolist(), initial=1)
        return cls(centroids, [range(*bounds) for bounds in pairwise(child_offsets)])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if (children := self.children[node]) and len(rows):
                nearest = self._distances_to(children, vectors[rows]).argmin(axis=1)
                stack += [
                    (child, rows[nearest == i]) for i, child in enumerate(children)
                ]
        return leaves

    def walk(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield all leaves in best-bin-first order, always expanding the nearest unexplored branch.

        Each item is ``(max_distance, leaf)``, with the maximum taken over all nodes visited so far.
        """
        heap, max_distance = [(-math.inf, 0)], -math.inf
        while heap:
            distance, node = heapq.heappop(heap)
            if distance > max_distance:
                max_distance = distance
            if not (children := self.children[node]):
                yield max_distance, node
                continue
            for branch in zip(self._distances_to(children, query).tolist(), children):
                heapq.heappush(heap, branch)

    @cached_property
    def _squares(self) -> np.ndarray:
        return (self.centres * self.centres).sum(axis=1)

    def _distances_to(self, nodes: range, points: np.ndarray) -> np.ndarray:
        """Return squared distances minus the point's squared norm, which does not affect order."""
        node_slice = slice(nodes.start, nodes.stop)
        return self._squares[node_slice] - 2 * (points @ self.centres[node_slice].T)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = (
            (centroids * centroids).sum(axis=1) - 2 * (points @ centroids.T)
        ).argmin(axis=1)
        cluster_masks = nearest == np.unique(nearest)[:, None]
        centroids = cluster_masks @ points / cluster_masks.sum(axis=1, keepdims=True)
    return [points[mask] for mask in cluster_masks]
