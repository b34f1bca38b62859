"""Find the nearest codebook entry for many integer subvectors using a trie traversal.

The sorted, distinct subvectors are the leaves of a trie whose level d branches on dimension d. Each
node stores the squared distance from its prefix to every entry, and each child adds one dimension,
so distances for a shared prefix are computed only once.
"""

import numpy as np

# Number of adjacent nodes processed per batch. This bounds the distances held in memory per level.
NODES_AT_ONCE = 512


def find_nearest_centroids(
    leaves: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the nearest entry and its squared distance for each row of `leaves`.

    The rows must be sorted and distinct. Ties are broken by the lowest index.
    """
    n_leaves, n_dims = leaves.shape
    is_node_start = np.ones((n_leaves + 1, n_dims), bool)
    is_node_start[1:-1] = np.logical_or.accumulate(leaves[1:] != leaves[:-1], axis=1)
    # For each level from the root down: the first leaf index of every node, then the end offset.
    level_offsets = [np.array([0, n_leaves]), *map(np.flatnonzero, is_node_start.T)]
    nearest, min_distances = np.zeros((2, n_leaves), np.int64)

    # Each stack item holds a depth, a node range, and the parent batch's first node and distances.
    root_distances = np.zeros((1, len(entries)), np.int64)
    stack = [(1, 0, len(level_offsets[1]) - 1, 0, root_distances)]
    while stack:
        depth, first, end, first_parent, parent_distances = stack.pop()
        if end - first > NODES_AT_ONCE:
            stack.append(
                (depth, first + NODES_AT_ONCE, end, first_parent, parent_distances)
            )
            end = first + NODES_AT_ONCE
        starts = level_offsets[depth][first:end]
        parents = level_offsets[depth - 1].searchsorted(starts, "right") - 1
        distances = np.square(leaves[starts, depth - 1, None] - entries[:, depth - 1])
        distances += parent_distances[parents - first_parent]
        if depth == n_dims:
            nearest[starts], min_distances[starts] = distances.argmin(
                axis=1
            ), distances.min(axis=1)
        else:
            child_range = level_offsets[depth + 1].searchsorted(
                level_offsets[depth][[first, end]]
            )
            stack.append((depth + 1, *child_range, first, distances))
    return nearest, min_distances


def unique_rows_with_inverse(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct rows and the index of each input row among them."""
    order = np.lexsort(parts.T[::-1])
    sorted_rows = parts[order]
    is_first = np.ones(len(parts), bool)
    is_first[1:] = (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1)
    inverse = np.empty(len(parts), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_rows[is_first], inverse
