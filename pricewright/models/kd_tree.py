"""A k-d tree that partitions feature space into cells to determine which rows need to be compared."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of (point, node) pairs processed in one traversal step.
PAIRS_PER_STEP = 1 << 13


class BoundingBoxes(NamedTuple):
    """The lower and upper corners of each tree node's minimum bounding box."""

    lowest: np.ndarray
    highest: np.ndarray

    def distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the distance from each point to its node's bounding box, or infinity for an empty node."""
        deltas = points - np.minimum(
            np.maximum(points, self.lowest[nodes]), self.highest[nodes]
        )
        return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


class KdTree(NamedTuple):
    """Array-backed k-d tree storing each node's split `axis`, split `threshold` and `lower` child index.

    The upper child is at `lower + 1`. A cell is a leaf node, marked by `lower == 0`. The root is node 0.
    """

    axis: np.ndarray
    threshold: np.ndarray
    lower: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, most: float, fewest: int) -> "KdTree":
        """Split nodes with over `most` points on their highest-variance axis, keeping at least `fewest` per child."""
        indexes_by_node = [np.arange(len(points))]
        nodes = []
        while len(nodes) < len(indexes_by_node):
            indexes, indexes_by_node[len(nodes)] = indexes_by_node[len(nodes)], None
            split = (
                _find_split(points[indexes], fewest) if len(indexes) > most else None
            )
            nodes.append((*split, len(indexes_by_node)) if split else (0, 0.0, 0))
            if split:
                is_upper = points[indexes, split[0]] > split[1]
                indexes_by_node += [indexes[~is_upper], indexes[is_upper]]
        return cls(*map(np.array, zip(*nodes)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell that contains each point."""
        nodes = np.zeros(len(points), int)
        while len(active := np.flatnonzero(self.lower[nodes])):
            parents = nodes[active]
            nodes[active] = self.lower[parents] + (
                points[active, self.axis[parents]] > self.threshold[parents]
            )
        return nodes

    def boxes(
        self, cells: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> BoundingBoxes:
        """Compute every node's bounding box from the bounds of the non-empty cells."""
        shape = len(self.lower), lower_bounds.shape[1]
        boxes = BoundingBoxes(
            np.full(shape, np.inf, np.float32), np.full(shape, -np.inf, np.float32)
        )
        # Pad the bounds so that every point stays inside after rounding to float32.
        boxes.lowest[cells] = lower_bounds - 2e-7 * np.abs(lower_bounds) - 1e-30
        boxes.highest[cells] = upper_bounds + 2e-7 * np.abs(upper_bounds) + 1e-30
        for node in np.flatnonzero(self.lower)[::-1]:
            children = slice(self.lower[node], self.lower[node] + 2)
            boxes.lowest[node], boxes.highest[node] = boxes.lowest[children].min(
                0
            ), boxes.highest[children].max(0)
        return boxes

    def within(
        self, points: np.ndarray, radii: np.ndarray, boxes: BoundingBoxes
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (point indexes, cells) where the cell's bounding box is closer than the point's radius."""
        stack = [(np.arange(len(points)), np.zeros(len(points), int))]
        while stack:
            indexes, nodes = stack.pop()
            if len(indexes) > PAIRS_PER_STEP:
                stack += zip(np.array_split(indexes, 2), np.array_split(nodes, 2))
                continue
            in_radius = boxes.distances(points[indexes], nodes) < radii[indexes]
            is_leaf = self.lower[nodes] == 0
            if (is_match := in_radius & is_leaf).any():
                yield indexes[is_match], nodes[is_match]
            indexes = indexes[in_radius & ~is_leaf]
            nodes = nodes[in_radius & ~is_leaf]
            if len(indexes):
                split_offsets = (
                    points[indexes, self.axis[nodes]] - self.threshold[nodes]
                )
                pair, side = np.nonzero(
                    np.column_stack([split_offsets, -split_offsets])
                    < radii[indexes, None]
                )
                stack.append((indexes[pair], self.lower[nodes[pair]] + side))


def _find_split(points: np.ndarray, fewest: int) -> tuple[int, float] | None:
    """Find a split between distinct values, so ties (common in integer and indicator features) stay in one child."""
    for axis in np.argsort(-points.var(axis=0), kind="stable"):
        values = np.sort(points[:, axis])
        candidates = np.flatnonzero(np.diff(values)) + 1
        candidates = candidates[
            (candidates >= fewest) & (candidates <= len(values) - fewest)
        ]
        if len(candidates):
            split_index = candidates[np.abs(candidates - len(values) / 2).argmin()]
            return int(axis), float(values[split_index - 1 : split_index + 1].mean())
    return None
