"""A kd-tree for incremental nearest neighbour search, yielding points lazily in distance order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class KDTree:
    """A kd-tree that splits each node at the median of its widest axis.

    Splitting stops when a node has at most `leaf_size` points or all its points are equal. The
    leaf bounding boxes, from `lows` to `highs`, partition the entire space.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves, self._boxes = [], []
        root_box = np.outer([-np.inf, np.inf], np.ones(points.shape[1]))
        self._root = self._build(np.arange(len(points)), points, root_box, leaf_size)
        self.lows, self.highs = np.stack(self._boxes, axis=1)

    def _build(
        self, indices: np.ndarray, points: np.ndarray, box: np.ndarray, leaf_size: int
    ) -> int | tuple:
        """Build a subtree and return a leaf index or (axis, split value, left child, right child)."""
        if len(indices) <= leaf_size or not (widths := np.ptp(points, axis=0)).any():
            self.leaves.append((indices, points))
            self._boxes.append(box)
            return len(self.leaves) - 1
        axis = int(widths.argmax())
        values = points[:, axis]
        split_value = max(np.median(values), values[values > values.min()].min())
        left_box = box.copy()
        right_box = box.copy()
        is_left = values < split_value
        left_box[1, axis] = right_box[0, axis] = split_value
        return (
            axis,
            split_value,
            self._build(indices[is_left], points[is_left], left_box, leaf_size),
            self._build(indices[~is_left], points[~is_left], right_box, leaf_size),
        )

    def leaf_of(self, point: np.ndarray) -> int:
        """Return the index of the leaf whose bounding box contains `point`."""
        node = self._root
        while isinstance(node, tuple):
            axis, split_value, left, right = node
            node = left if point[axis] < split_value else right
        return node

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from `point` to each leaf's bounding box."""
        return np.square(np.clip(point, self.lows, self.highs) - point).sum(axis=1)

    def nearest_first(
        self, point: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield batches of up to `batch_size` row indices in order of increasing distance.

        Each batch is paired with a lower bound on the squared distance of all remaining points.
        Leaves are visited nearest box first, twice as many each round. A point is buffered until
        no unvisited leaf could contain a closer one.
        """
        box_distances = self.gaps(point)
        leaf_order, num_visited = np.argsort(box_distances), 0
        indices = np.empty(0, np.int64)
        distances = np.empty(0)
        while num_visited < len(leaf_order):
            leaves = [
                self.leaves[leaf]
                for leaf in leaf_order[num_visited : 2 * num_visited + 1]
            ]
            new_indices, new_points = map(np.concatenate, zip(*leaves))
            num_visited += len(leaves)
            unvisited_bound = (
                box_distances[leaf_order[num_visited]]
                if num_visited < len(leaf_order)
                else np.inf
            )
            indices = np.append(indices, new_indices)
            distances = np.append(distances, np.square(new_points - point).sum(axis=1))
            ready = np.flatnonzero(distances <= unvisited_bound)
            ready = ready[np.argsort(distances[ready])]
            for start in range(0, max(len(ready), 1), batch_size):
                lower_bound = (
                    distances[ready[start + batch_size]]
                    if start + batch_size < len(ready)
                    else unvisited_bound
                )
                yield indices[ready[start : start + batch_size]], lower_bound
            indices = np.delete(indices, ready)
            distances = np.delete(distances, ready)
