"""Brute-force Python reference implementations for results that SQL cannot express."""

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from tests.support import corpora


def words(text: str | None) -> list[str]:
    return re.findall("[a-z]+", (text or "").lower())


def read_corpus_lines(corpus_dir: str) -> list[str | None]:
    return [row["line"] for row in corpora.read(corpus_dir, "text_lines")]


def word_counts(lines: Iterable[str | None]) -> Counter:
    return Counter(word for line in lines for word in words(line))


def pair_counts(lines: Iterable[str | None]) -> Counter:
    return Counter(pair for line in lines for pair in pairwise(words(line)))


def marginal(pairs: Counter, axis: int) -> Counter:
    totals = Counter()
    for pair, n in pairs.items():
        totals[pair[axis]] += n
    return totals


def pagerank(nodes: Iterable, edges: Counter) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    out_weights = marginal(edges, 0)
    src, dst = (
        np.array([node_index[edge[axis]] for edge in edges], int) for axis in (0, 1)
    )
    transition_probs = np.array(
        [0.85 * n / out_weights[a] for (a, _), n in edges.items()]
    )
    scores = np.full(len(node_index), 1 / len(node_index))
    for _ in range(200):
        contributions = np.bincount(
            dst, scores[src] * transition_probs, len(node_index)
        )
        scores = contributions + (1 - contributions.sum()) / len(node_index)
    return dict(zip(node_index, scores))


def shortest_distances(edge_costs: dict[tuple, float], source) -> dict:
    """Compute shortest-path distances from `source` using Dijkstra's algorithm."""
    adjacency = defaultdict(list)
    for (a, b), cost in edge_costs.items():
        adjacency[a].append((b, cost))
    distances, queue = {}, [(0, source)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for neighbour, cost in adjacency[node]:
                heapq.heappush(queue, (distance + cost, neighbour))
    return distances


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def tfidf_matrix(corpus_dir: str) -> tuple[list[int], np.ndarray]:
    """Return article IDs and their L2-normalised TF-IDF vectors, excluding zero vectors."""
    bags = {
        a["article_id"]: Counter(words(a["text"]))
        for a in corpora.read(corpus_dir, "articles")
    }
    bags = {article_id: bag for article_id, bag in bags.items() if bag}
    doc_freq = Counter(term for bag in bags.values() for term in bag)
    term_index = {term: i for i, term in enumerate(doc_freq)}
    matrix = np.zeros((len(bags), len(doc_freq)))
    for row, bag in enumerate(bags.values()):
        for term, tf in bag.items():
            matrix[row, term_index[term]] = tf * math.log(len(bags) / doc_freq[term])
    norms = np.linalg.norm(matrix, axis=1)
    nonzero = norms > 0
    return (
        np.array(list(bags))[nonzero].tolist(),
        matrix[nonzero] / norms[nonzero, None],
    )


def purity(assignments: dict[int, int], corpus_dir: str) -> float:
    """Return the fraction of labelled articles that have their cluster's most common topic."""
    topics = defaultdict(Counter)
    for article in corpora.read(corpus_dir, "articles"):
        if article["topic"] and article["article_id"] in assignments:
            topics[assignments[article["article_id"]]][article["topic"]] += 1
    return sum(max(t.values()) for t in topics.values()) / sum(
        t.total() for t in topics.values()
    )
