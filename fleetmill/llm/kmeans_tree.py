"""Hierarchical k-means tree with best-bin-first traversal for inner product search (after Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

_LLOYD_ITERATIONS = 10
# A subtree's priority is the inner product with its centroid plus this many standard deviations over its leaves.
_SPREAD_MULTIPLIER = 2.0


@dataclass(frozen=True)
class KMeansTree:
    """A tree rooted at node 0. Each node has a centroid and a range of ``children``, which is empty for a leaf.

    ``spreads`` holds the per-dimension root mean square distance between a node's centroid and those of its leaves.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: int, branching: int, seed: int
    ) -> KMeansTree:
        """Split ``sample`` by k-means until each leaf has at most ``leaf_size`` rows or can't be split further."""
        rng = np.random.default_rng(seed)
        queue = deque([np.arange(len(sample))])
        centroids = [sample.mean(axis=0)]
        children = []
        while queue:
            members = queue.popleft()
            num_clusters = min(branching, ceil(len(members) / leaf_size))
            labels = (
                _fit_kmeans(sample[members], num_clusters, rng)
                if num_clusters > 1
                else np.zeros(len(members))
            )
            clusters = [members[labels == label] for label in np.unique(labels)]
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(centroids), len(centroids) + len(clusters)))
            centroids += [sample[cluster].mean(axis=0) for cluster in clusters]
            queue += clusters
        return cls(
            np.array(centroids),
            _compute_spreads(np.array(centroids), children),
            children,
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, members = stack.pop()
            leaves[members] = node
            if children := self.children[node]:
                labels = _find_nearest_centroids(
                    vectors[members], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[label], members[labels == label])
                    for label in np.unique(labels)
                ]
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the highest-priority branch next."""
        priorities = (
            -(
                self.centres @ query
                + _SPREAD_MULTIPLIER * np.linalg.norm(query) * self.spreads
            )
        ).tolist()
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (priorities[child], child))


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _fit_kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm from a random partition, since randomly chosen seed rows could all be duplicates."""
    labels = rng.permutation(len(vectors)) % k
    for _ in range(_LLOYD_ITERATIONS):
        membership = labels == np.unique(labels)[:, None]
        labels = _find_nearest_centroids(
            vectors, membership @ vectors / membership.sum(axis=1, keepdims=True)
        )
    return labels


def _compute_spreads(centroids: np.ndarray, children: list[range]) -> np.ndarray:
    variances = np.zeros(len(centroids))
    for node in reversed(range(len(centroids))):
        if child_ids := children[node]:
            variances[node] = np.mean(
                (centroids[child_ids] - centroids[node]) ** 2
            ) + np.mean(variances[child_ids])
    return np.sqrt(variances)
