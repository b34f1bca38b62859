"""Hamming-distance similarity join on 64-bit fingerprints, using a binary trie self-join.

Node pairs are expanded level by level and pruned once the distance between their prefixes exceeds
a budget that grows with depth. Split a fingerprint into a ring of d + 1 blocks: if two fingerprints
differ in at most d bits, there is a starting block from which the first j blocks differ in fewer
than j bits, for every j (Qin and Xiao, "Pigeonring", 2018). Building one trie per starting block
therefore lets the budget grow by just 1 per block without missing any match.

Spark traverses the upper levels until nodes are small, so dense clusters of any size are split.
Each task traverses the remaining levels locally and emits a spanning forest instead of all pairs.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.plans.joins import LookupTable, lookup_join
from wordloom.plans.sizing import repartition_by_keys
from wordloom.sources.filesystem import as_table

KEY_BITS = 64
# Number of trie levels Spark traverses per iteration.
STRIDE_BITS = 4
# Maximum number of node pairs a task expands at once.
FRONTIER = 2**17


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, task_rows: int = 65_536
) -> DataFrame:
    """Return (src, dst) id edges for materialized (fingerprint, id) rows with distinct fingerprints.

    The edges form the same connected components as the set of all pairs within `max_distance`.
    """
    require_positive("task_rows", task_rows)
    if not 0 <= max_distance < KEY_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {KEY_BITS - 1}, not {max_distance!r}"
        )
    block_bits = KEY_BITS // (max_distance + 1)
    rotations = F.array(
        *(_rotate_fingerprint(trie * block_bits) for trie in range(max_distance + 1))
    )
    keys = fingerprints.select("id", F.posexplode(rotations).alias("trie", "key"))

    # The first block must match exactly, so up to that depth each node pairs only with itself.
    root_counts = _count_keys_per_node(keys, block_bits)
    skewed_nodes = LookupTable(
        root_counts.filter(F.col("size") > task_rows), ["trie", "node"]
    )
    keys_with_node = keys.withColumn("node", _key_prefix(block_bits))
    bucketed_dfs = [
        skewed_nodes.onto(keys_with_node, "anti").withColumnRenamed("node", "meeting")
    ]
    if skewed_nodes.n_bytes:
        bucketed_dfs += _split_skewed_nodes(
            keys, skewed_nodes.table, block_bits, max_distance, task_rows
        )

    def build_edges(rows: pa.Table) -> pa.Table:
        sorted_keys, first_indices = np.unique(
            rows["key"].to_numpy().view(np.uint64), return_index=True
        )
        ids = rows["id"].to_numpy()[first_indices]
        labels = find_key_components(sorted_keys, max_distance)
        min_ids = ids.copy()
        np.minimum.at(min_ids, labels, ids)
        has_edge = ids != min_ids[labels]
        return pa.table({"src": ids[has_edge], "dst": min_ids[labels][has_edge]})

    n_tasks = max(1, math.ceil(fingerprints.count() / task_rows))
    tasks = reduce(DataFrame.unionByName, bucketed_dfs).select(
        "trie", "key", "id", F.pmod(F.xxhash64("meeting"), F.lit(n_tasks)).alias("task")
    )
    task_groups = repartition_by_keys(tasks, "trie", "task").groupBy("trie", "task")
    return task_groups.applyInArrow(build_edges, "src bigint, dst bigint")


def find_key_components(keys: np.ndarray, max_distance: int) -> np.ndarray:
    """Self-join the trie of sorted, distinct keys and label each with its component's lowest index.

    A trie node is an index range of `keys`. Each column of `pairs` holds two ranges and the
    Hamming distance between their prefixes.
    """
    labels = np.arange(len(keys))
    stack = [(0, np.array([[0], [len(keys)], [0], [len(keys)], [0]], np.int32))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        a_first = pairs[0]
        a_last = pairs[1] - 1
        b_first = pairs[2]
        b_last = pairs[3] - 1
        is_match = np.bitwise_count(keys[a_first] ^ keys[b_last]) <= max_distance
        labels = union_groups(labels, a_first[is_match], b_last[is_match])

        # Prune leaf pairs, which are now resolved, and pairs whose keys all share one component.
        run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
        is_uniform = (run_ids[a_first] == run_ids[a_last]) & (
            run_ids[b_first] == run_ids[b_last]
        )
        is_leaf_pair = (a_first == a_last) & (b_first == b_last)
        pairs = pairs[
            :, ~(is_leaf_pair | (is_uniform & (labels[a_first] == labels[b_first])))
        ]
        if pairs.size:
            stack.append(
                (depth + 1, _child_pairs(keys, pairs, depth + 1, max_distance))
            )
    return labels


def _max_prefix_distance(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between prefixes of length `depth`."""
    return min((depth - 1) // (KEY_BITS // (max_distance + 1)), max_distance)


def _child_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> np.ndarray:
    a_start, a_end, b_start, b_end, distances = pairs
    suffix_bits = np.uint64(KEY_BITS - depth)
    a_split, b_split = keys.searchsorted(
        (keys[pairs[[0, 2]]] >> suffix_bits | 1) << suffix_bits
    ).astype(np.int32)
    children = np.concatenate(
        [
            [a_start, a_split, b_start, b_split, distances],
            [a_split, a_end, b_split, b_end, distances],
            [a_start, a_split, b_split, b_end, distances + 1],
            [a_split, a_end, b_start, b_split, distances + 1],
        ],
        axis=1,
    )
    a_start, a_end, b_start, b_end, distances = children
    is_valid = (a_start < a_end) & (b_start < b_end) & (a_start <= b_start)
    return children[
        :, is_valid & (distances <= _max_prefix_distance(depth, max_distance))
    ]


def union_groups(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components joined by each (left, right) edge, using vectorized union-find."""
    while (is_unmerged := labels[left] != labels[right]).any():
        roots = np.stack([labels[left[is_unmerged]], labels[right[is_unmerged]]])
        np.minimum.at(labels, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _split_skewed_nodes(
    keys: DataFrame,
    skewed_nodes: DataFrame,
    depth: int,
    max_distance: int,
    task_rows: int,
) -> Iterator[DataFrame]:
    """Split skewed nodes iteratively, yielding keys tagged with their join bucket (`meeting`)."""
    pairs = skewed_nodes.selectExpr(
        "trie", "node a", "size a_size", "node b", "size b_size"
    )
    is_small = F.greatest("a_size", "b_size") <= task_rows
    while not pairs.isEmpty():
        active_nodes = pairs.select(
            "trie", F.explode(F.array("a", "b")).alias("node")
        ).distinct()
        keys = lookup_join(
            keys.withColumn("node", _key_prefix(depth)), active_nodes, ["trie", "node"]
        )
        keys = as_table(keys.drop("node"), "trie-keys")

        stride = min(STRIDE_BITS, KEY_BITS - depth)
        depth += stride
        node_counts = _count_keys_per_node(keys, depth)
        for side in ("a", "b"):
            first_child = F.shiftleft(side, stride)
            children = F.explode(F.sequence(first_child, first_child + (2**stride - 1)))
            existing_nodes = node_counts.toDF("trie", side, f"{side}_size").hint(
                "merge"
            )
            pairs = pairs.drop(f"{side}_size").withColumn(side, children)
            pairs = pairs.join(existing_nodes, ["trie", side])
        distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
        pairs = pairs.filter(
            (F.col("a") <= F.col("b"))
            & (distance <= _max_prefix_distance(depth, max_distance))
        )
        pairs = as_table(pairs, "trie-pairs")

        bucket_assignments = _assign_join_buckets(
            pairs.filter(is_small), depth, task_rows
        )
        keys_with_node = keys.withColumn("node", _key_prefix(depth))
        yield lookup_join(keys_with_node, bucket_assignments, ["trie", "node"]).drop(
            "node"
        )
        pairs = pairs.filter(~is_small)


def _assign_join_buckets(pairs: DataFrame, depth: int, task_rows: int) -> DataFrame:
    """Assign node pairs to join buckets, returning (trie, node, meeting).

    The smaller node of each pair (`guest`) is co-located with the larger one (`host`) in a bucket
    (`meeting`) of bounded size.
    """
    a, b = (
        F.struct(F.col(f"{side}_size").alias("size"), F.col(side).alias("node"))
        for side in "ab"
    )
    oriented_pairs = pairs.select(
        "trie", F.greatest(a, b).alias("host"), F.least(a, b).alias("guest")
    )
    cumulative_size = F.sum("guest.size").over(
        Window.partitionBy("trie", "host").orderBy("guest")
    )
    bucket_id = F.xxhash64(
        F.lit(depth), "host.node", F.floor(cumulative_size / task_rows)
    )
    bucket_nodes = F.explode(F.array("host.node", "guest.node")).alias("node")
    return (
        oriented_pairs.withColumn("meeting", bucket_id)
        .select("trie", bucket_nodes, "meeting")
        .distinct()
    )


def _count_keys_per_node(keys: DataFrame, depth: int) -> DataFrame:
    return keys.groupBy("trie", _key_prefix(depth).alias("node")).agg(
        F.count("*").alias("size")
    )


def _key_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", KEY_BITS - depth)


def _rotate_fingerprint(places: int) -> Column:
    wrapped_bits = F.shiftrightunsigned("fingerprint", (KEY_BITS - places) % KEY_BITS)
    return F.shiftleft("fingerprint", places).bitwiseOR(wrapped_bits)
