"""A forest of random-projection trees (Dasgupta and Freund 2008)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class RandomProjectionForest(NamedTuple):
    """A forest of complete binary trees, where node 1 is the root and n has children 2n and 2n + 1.

    All nodes at a level split along `directions[tree, level]`, each at its own
    `thresholds[tree, node]`, so one matrix product routes a vector through every tree. Leaf ids are
    consecutive across the forest, tree by tree, and `sampled` counts the sample rows in each leaf.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    sampled: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> RandomProjectionForest:
        """Fit trees with median splits until each leaf has about `leaf_size` rows of `sample`."""
        rng, (n_rows, n_dims) = np.random.default_rng(seed), sample.shape
        depth = max(n_rows // leaf_size, 2).bit_length() - 1
        directions = np.empty((trees, depth, n_dims))
        thresholds = np.zeros((trees, 2**depth))
        centred = sample - sample.mean(axis=0)
        leaf_counts = []
        for tree in range(trees):
            # Random linear combinations of rows favour high-variance directions.
            for level in range(0, depth, n_dims):
                raw_directions = centred.T @ rng.standard_normal(
                    (n_rows, min(n_dims, depth - level))
                )
                directions[tree, level : level + n_dims] = np.linalg.qr(raw_directions)[
                    0
                ].T
            node = np.ones(n_rows, dtype=np.int64)
            for projections in directions[tree] @ sample.T:
                sorted_projections = projections[np.lexsort([projections, node])]
                nodes, sizes = np.unique(node, return_counts=True)
                starts = np.cumsum(sizes) - sizes
                median_low = sorted_projections[starts + (sizes - 1) // 2]
                median_high = sorted_projections[starts + sizes // 2]
                thresholds[tree, nodes] = (median_low + median_high) / 2
                node = 2 * node + (projections > thresholds[tree, node])
            leaf_counts.append(np.bincount(node - 2**depth, minlength=2**depth))
        return cls(directions, thresholds, np.concatenate(leaf_counts))

    @property
    def n_leaves(self) -> int:
        return self.thresholds.size

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        n_trees, leaves_per_tree = self.thresholds.shape
        tree = np.arange(n_trees)
        node = np.ones((len(vectors), n_trees), dtype=np.int64)
        for projections in vectors @ self.directions.transpose(1, 2, 0):
            node = 2 * node + (projections > self.thresholds[tree, node])
        return (node + (tree - 1) * leaves_per_tree).astype(np.int32)

    def probe(self, query: np.ndarray, n_leaves: int, min_rows: int) -> list[int]:
        """Return the sorted ids of at least `n_leaves` leaves nearest to `query`.

        More leaves are added until they are guaranteed to contain `min_rows` distinct rows.
        """
        n_trees, leaves_per_tree = self.thresholds.shape
        leaves, rows_per_tree = [], [0] * n_trees
        for leaf in self.nearest_leaves(query):
            leaves.append(leaf)
            rows_per_tree[leaf // leaves_per_tree] += self.sampled.item(leaf)
            if len(leaves) >= n_leaves and max(rows_per_tree) >= min_rows:
                break
        return sorted(leaves)

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue shared by all trees.

        A branch's priority is the sum of the squared margins of the hyperplanes crossed to reach it.
        A tree's directions are orthogonal, so this is a lower bound on the squared distance.
        """
        n_trees, leaves_per_tree = self.thresholds.shape
        projections = (self.directions @ query).tolist()
        get_threshold = self.thresholds.item
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            lower_bound, tree, node = heapq.heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - get_threshold(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (lower_bound + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree
