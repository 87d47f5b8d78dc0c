"""A random projection forest for approximate nearest neighbor search over one shard of vectors.

Each tree level has a random direction, and each node splits its points at their median projection
onto it. A search keeps the unexplored branches of all trees in one priority queue, ordered by the
sum of the query's squared margins to the splits it must cross to reach them.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import cached_property
from itertools import islice

import numpy as np

_CALIBRATION_POINTS = 128


@dataclass(frozen=True)
class Forest:
    """A shard's rows and the trees that index their distinct unit vectors, called *points*.

    Nodes use heap numbering: the children of ``n`` are ``2n`` and ``2n + 1``. A search visits
    ``budget`` leaves.
    """

    ids: np.ndarray
    vectors: np.ndarray
    point_of_row: np.ndarray
    directions: np.ndarray
    medians: np.ndarray
    leaves: np.ndarray
    budget: int = 0

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_trees: int,
        leaf_size: int,
        seed: int,
    ) -> Forest:
        """Build the index. Duplicate vectors map to one point, so they are retrieved together."""
        points, point_of_row = np.unique(
            _l2_normalize(vectors), axis=0, return_inverse=True
        )
        depth = max(0, math.ceil(math.log2(len(points) / leaf_size)))
        shape = (n_trees, depth, points.shape[1])
        directions = _l2_normalize(np.random.default_rng(seed).standard_normal(shape))
        # Pad by repeating a few points so that all nodes on a level have the same size.
        padded_indices = np.arange(math.ceil(len(points) / 2**depth) << depth) % len(
            points
        )
        medians = np.zeros((n_trees, 2**depth))
        leaves = []
        for tree in range(n_trees):
            nodes = padded_indices[None, :]
            for projections in directions[tree] @ points.T:
                half = nodes.shape[1] // 2
                order = np.argpartition(projections[nodes], [half - 1, half], axis=1)
                nodes = np.take_along_axis(nodes, order, axis=1)
                level_medians = projections[nodes[:, half - 1 : half + 1]].mean(axis=1)
                medians[tree, len(nodes) : 2 * len(nodes)] = level_medians
                nodes = nodes.reshape(-1, half)
            leaves.append(nodes.astype(np.int32))
        return cls(
            ids,
            vectors,
            point_of_row.ravel(),
            directions,
            medians,
            np.concatenate(leaves),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        """Deserialize a forest written by `to_bytes`."""
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**{**arrays, "budget": int(arrays["budget"])})

    def to_bytes(self) -> bytes:
        """Serialize the forest as a NumPy ``.npz`` archive."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    def calibrated(self, k: int, target_recall: float) -> Forest:
        """Return a copy with ``budget`` tuned to the target recall@k on a sample of its points."""
        _, rows = np.unique(self.point_of_row, return_index=True)
        points = self._units[rows]
        leaves_needed = [len(self.medians)]
        for point in np.unique(
            np.linspace(0, len(points) - 1, _CALIBRATION_POINTS).astype(int)
        ):
            neighbors = np.argpartition(
                -(points @ points[point]), min(k, len(points) - 1)
            )[: k + 1]
            missing = set(neighbors.tolist()) - {point}
            for n_visited, leaf in enumerate(self._leaves_in_order(points[point]), 1):
                found = missing.intersection(self.leaves[leaf].tolist())
                leaves_needed += [n_visited] * len(found)
                if not (missing := missing - found):
                    break
        return replace(
            self,
            budget=max(
                leaves_needed[0], math.ceil(np.quantile(leaves_needed, target_recall))
            ),
        )

    def candidates(self, query: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return row indices from the closest leaves, visiting more to reach ``min_candidates``."""
        leaf_order = self._leaves_in_order(_l2_normalize(query))
        seen = np.zeros(len(self.ids), bool)
        while leaf_batch := list(islice(leaf_order, self.budget)):
            seen[self.leaves[leaf_batch]] = True
            if np.count_nonzero(seen[self.point_of_row]) >= min_candidates:
                break
        return np.flatnonzero(seen[self.point_of_row])

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k candidates' ids and exact cosine similarities, excluding ``query_id``."""
        rows = self.candidates(query, k + np.count_nonzero(self.ids == query_id))
        rows = rows[self.ids[rows] != query_id]
        similarities = np.einsum("ij,j->i", self._units[rows], _l2_normalize(query))
        if len(rows) > k:
            is_top_k = similarities >= np.partition(similarities, -k)[-k]
            rows = rows[is_top_k]
            similarities = similarities[is_top_k]
        order = np.lexsort((self.ids[rows], -similarities))[:k]
        return self.ids[rows[order]], similarities[order]

    @cached_property
    def _units(self) -> np.ndarray:
        return _l2_normalize(self.vectors)

    @cached_property
    def _median_lists(self) -> list[list[float]]:
        return self.medians.tolist()

    def _leaves_in_order(self, query: np.ndarray) -> Iterator[int]:
        projections = (self.directions @ query).tolist()
        n_leaves = self.medians.shape[1]
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            medians = self._median_lists[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - medians[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize to unit length. Prescaling by a power of two is exact and prevents overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
