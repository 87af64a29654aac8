"""K-d tree partitioning of feature space, so that distances are only computed to points in nearby boxes (leaf cells)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from acclaim.learning.storable import Storable

DISTANCE_DECIMALS = 9
LEAF_SIZE = 96
QUERY_CHUNK_SIZE = 4_096


@dataclass(frozen=True)
class KdTree(Storable):
    """A complete k-d tree of median splits. Node n has children 2n and 2n + 1; the leaves are boxes 0, 1, 2..."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> "KdTree":
        """Build a tree of the given `depth`, splitting each node on the axis with most spread around its median."""
        axes = np.zeros(2**depth, int)
        cuts = np.full(2**depth, np.inf)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points) > 1:
                median = np.partition(node_points, len(node_points) // 2, axis=0)[
                    len(node_points) // 2
                ]
                axes[node] = np.sqrt(np.abs(node_points - median)).mean(axis=0).argmax()
                cuts[node] = _find_balanced_split(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axes, cuts)

    def box_of(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the box that contains each point."""
        node = np.ones(len(points), int)
        for _ in range(len(self.cuts).bit_length() - 1):
            node = 2 * node + (
                points[np.arange(len(points)), self.axes[node]] > self.cuts[node]
            )
        return node - len(self.cuts)

    def boxes_near(
        self, points: np.ndarray, radii: np.ndarray, power: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (box ID, indices of the points whose search radius overlaps that box)."""
        radius_bounds = _powered_radius_bound(radii, power)
        stack = [(1, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, axis_distances = stack.pop()
            if node >= len(self.cuts):
                yield node - len(self.cuts), indices
                continue
            axis = self.axes[node]
            split_offset = points[indices, axis] - self.cuts[node]
            for child, offset in (
                (2 * node, split_offset),
                (2 * node + 1, -split_offset),
            ):
                child_distances = axis_distances.copy()
                child_distances[:, axis] = np.maximum(
                    axis_distances[:, axis], np.maximum(offset, 0) ** power
                )
                in_radius = child_distances.sum(axis=1) < radius_bounds[indices]
                if in_radius.any():
                    stack.append(
                        (child, indices[in_radius], child_distances[in_radius])
                    )


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the `count` nearest points by Manhattan (`power` 1) or Euclidean (`power` 2) distance.

    Distances are rounded to `DISTANCE_DECIMALS`. A `thoroughness` below 1 makes the search approximate by pruning
    boxes beyond that fraction of the current radius.
    """

    count: int
    power: int = 1
    thoroughness: float = 1.0

    def search(
        self,
        points: np.ndarray,
        point_masks: np.ndarray,
        queries: np.ndarray,
        query_bits: np.ndarray,
        radii: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query indices, point indices, distances) for each query's nearest points within its radius.

        A query only matches points whose bitmask in `point_masks` has the query's bit from `query_bits` set. Ties are
        broken by lowest point index.
        """
        tree = KdTree.build(points, (len(points) // LEAF_SIZE).bit_length())
        box_ids = tree.box_of(points)
        point_order = np.argsort(box_ids, kind="stable")
        leaf_indices = np.split(
            point_order, np.flatnonzero(np.diff(box_ids[point_order])) + 1
        )
        leaves = [(indices, points[indices].T.copy()) for indices in leaf_indices]
        query_order = np.argsort(tree.box_of(queries), kind="stable")
        results = []
        for chunk in np.split(
            query_order, range(QUERY_CHUNK_SIZE, len(queries), QUERY_CHUNK_SIZE)
        ):
            query_idx, point_idx, distances = self._scan(
                leaves, point_masks, queries[chunk], query_bits[chunk], radii[chunk]
            )
            results.append((chunk[query_idx], point_idx, distances))
        query_idx, point_idx, distances = map(np.concatenate, zip(*results))
        ranked = np.lexsort((point_idx, distances, query_idx))
        top_k = ranked[
            np.arange(len(ranked))
            - np.searchsorted(query_idx[ranked], query_idx[ranked])
            < self.count
        ]
        return query_idx[top_k], point_idx[top_k], distances[top_k]

    def _scan(
        self,
        leaves: list,
        point_masks: np.ndarray,
        queries: np.ndarray,
        query_bits: np.ndarray,
        radii: np.ndarray,
    ):
        """Scan each query's closest leaf first, then every other leaf still within its shrinking search radius."""
        mins, maxs = (
            np.array([reducer(coords, axis=1) for _, coords in leaves]).T
            for reducer in (np.min, np.max)
        )
        leaf_distances = np.zeros((len(leaves), len(queries)))
        for coords, low, high in zip(
            queries.T.copy(), mins[:, :, None], maxs[:, :, None]
        ):
            leaf_distances += self._raised(coords - np.clip(coords, low, high))
        top_k = np.repeat(radii[:, None], self.count, axis=1)
        closest_leaf = leaf_distances.argmin(axis=0)
        candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for is_first_pass in (True, False):
            for leaf, (indices, coords) in enumerate(leaves):
                in_radius = leaf_distances[leaf] < _powered_radius_bound(
                    top_k[:, -1] * self.thoroughness, self.power
                )
                if not len(
                    active := np.flatnonzero(
                        in_radius & ((closest_leaf == leaf) == is_first_pass)
                    )
                ):
                    continue
                distances = self._distances(queries[active], coords)
                distances[(query_bits[active, None] & point_masks[indices]) == 0] = (
                    np.nan
                )
                hits = distances <= top_k[active, -1:]
                query_idx, point_idx = np.nonzero(hits)
                candidates.append(
                    (
                        active[query_idx],
                        indices[point_idx],
                        distances[query_idx, point_idx],
                    )
                )
                improved = hits.any(axis=1)
                merged = np.hstack(
                    [
                        top_k[active[improved]],
                        np.where(hits[improved], distances[improved], np.inf),
                    ]
                )
                top_k[active[improved]] = np.partition(merged, self.count - 1, axis=1)[
                    :, : self.count
                ]
        query_idx, point_idx, candidate_distances = map(
            np.concatenate, zip(*candidates)
        )
        in_final_radius = candidate_distances <= top_k[query_idx, -1]
        return (
            query_idx[in_final_radius],
            point_idx[in_final_radius],
            candidate_distances[in_final_radius],
        )

    def _distances(self, queries: np.ndarray, points_by_axis: np.ndarray) -> np.ndarray:
        total = np.zeros((points_by_axis.shape[1], len(queries)))
        for query_coords, point_coords in zip(
            queries.T.copy(), points_by_axis[:, :, None]
        ):
            total += self._raised(query_coords - point_coords)
        return (total ** (1 / self.power)).round(DISTANCE_DECIMALS).T

    def _raised(self, differences: np.ndarray) -> np.ndarray:
        return (np.abs if self.power == 1 else np.square)(differences, out=differences)


def _powered_radius_bound(radii: np.ndarray, power: int) -> np.ndarray:
    """Return a strict upper bound on `distance ** power` for any distance that rounds to at most `radii`."""
    return (radii * (1 + 1e-12) + 10.0**-DISTANCE_DECIMALS) ** power


def _find_balanced_split(values: np.ndarray) -> float:
    """Return the midpoint between distinct values that splits them most evenly, or infinity if all are equal."""
    distinct_values, counts = np.unique(values, return_counts=True)
    if len(distinct_values) == 1:
        return np.inf
    split_idx = np.abs(np.cumsum(counts[:-1]) - len(values) / 2).argmin()
    return (distinct_values[split_idx] + distinct_values[split_idx + 1]) / 2
