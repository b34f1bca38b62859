"""Bulk-load and join the lower levels of count-vector R-trees within a single task.

Each point holds a set's token counts per group. Two sets cannot share more tokens of a group than
the smaller of their counts, so the sum of two points' element-wise minima is an upper bound on
their overlap. The upper corners of two bounding boxes give such a bound for all points inside them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 8
# Maximum number of node pairs expanded at once. Each yields FANOUT^2 pairs of count vectors.
FRONTIER = 128


class Boxes(NamedTuple):
    """The bounding boxes of one tree level. A point is represented as a degenerate box."""

    counts: np.ndarray
    size: np.ndarray
    # The largest set size that any point in the box shares enough tokens to match.
    reach: np.ndarray
    first_component: np.ndarray
    last_component: np.ndarray

    def enclose(self, starts: np.ndarray) -> "Boxes":
        """Return the bounding boxes of the contiguous runs that begin at `starts`."""
        reducers = np.maximum, np.minimum, np.maximum, np.minimum, np.maximum
        return Boxes(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )

    def survivors(
        self, a: np.ndarray, b: np.ndarray, percent: int
    ) -> tuple[np.ndarray, ...]:
        """Return the pairs that may contain a cross-component match, with their overlap bounds."""
        min_component = np.minimum(self.first_component[a], self.first_component[b])
        max_component = np.maximum(self.last_component[a], self.last_component[b])
        is_candidate = (
            (min_component < max_component)
            & (self.size[a] <= self.reach[b])
            & (self.size[b] <= self.reach[a])
        )
        a, b = a[is_candidate], b[is_candidate]
        overlap = np.minimum(self.counts[a], self.counts[b]).sum(axis=1, dtype=np.int64)
        may_match = (100 + percent) * overlap >= percent * (self.size[a] + self.size[b])
        return a[may_match], b[may_match], overlap[may_match]


class PackedRTrees:
    """R-trees bulk-loaded top-down, one for each run of points starting at an offset in `roots`.

    A node's points are sorted along its longest axis and split into up to FANOUT packed children.
    """

    def __init__(self, points: Boxes, roots: np.ndarray):
        n_points = len(points.size)
        coordinates = np.column_stack(
            [points.counts, points.size.astype(points.counts.dtype)]
        )
        self._order = np.arange(n_points)
        level_starts = [roots]
        capacity = 1
        while capacity < np.diff(roots, append=n_points).max():
            capacity *= FANOUT
        while capacity > 1:
            capacity //= FANOUT
            sorted_coords = coordinates[self._order]
            node_starts = level_starts[-1]
            extents = np.maximum.reduceat(
                sorted_coords, node_starts
            ) - np.minimum.reduceat(sorted_coords, node_starts)
            node_ids, offsets = _expand_run_lengths(
                np.diff(node_starts, append=n_points)
            )
            sort_keys = sorted_coords[
                np.arange(n_points), extents.argmax(axis=1)[node_ids]
            ]
            self._order = self._order[np.lexsort([sort_keys, node_ids])]
            level_starts.append(np.flatnonzero(offsets % capacity == 0))

        self._levels = [Boxes(*(field[self._order] for field in points))]
        self._children = []
        for child_starts, parent_starts in zip(
            level_starts[::-1], level_starts[-2::-1]
        ):
            self._children.insert(
                0, child_starts.searchsorted(np.append(parent_starts, n_points))
            )
            self._levels.insert(0, self._levels[0].enclose(self._children[0][:-1]))

    def join(
        self, a: np.ndarray, b: np.ndarray, percent: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse tree pairs (a <= b), yielding batches of (point, point, overlap bound)."""
        stack = [(0, a, b)]
        while stack:
            depth, a, b = stack.pop()
            if depth:
                a, b = self._child_pairs(depth - 1, a, b)
            a, b, overlap = self._levels[depth].survivors(a, b, percent)
            if depth == len(self._children):
                yield self._order[a], self._order[b], overlap
                continue
            for start in range(0, len(a), FRONTIER):
                stack.append((depth + 1, a[start:][:FRONTIER], b[start:][:FRONTIER]))

    def _child_pairs(
        self, depth: int, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        first_child = self._children[depth]
        n_a = first_child[a + 1] - first_child[a]
        n_b = first_child[b + 1] - first_child[b]
        pair_ids, offsets = _expand_run_lengths(n_a * n_b)
        a = first_child[a][pair_ids] + offsets // n_b[pair_ids]
        b = first_child[b][pair_ids] + offsets % n_b[pair_ids]
        return a[a <= b], b[a <= b]


def _expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive run lengths into each element's run index and offset within its run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(lengths) - lengths)[run_ids]
