"""Single-source shortest paths."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.plans.joins import lookup_join, repeated_join
from wordloom.plans.lineage import materialize
from wordloom.plans.sizing import measure_bytes
from wordloom.sources.filesystem import as_table

# Word graphs have a small diameter. Needing more iterations than this indicates long chains.
STEPS_BEFORE_SHORTCUTS = 20


def shortest_paths(nodes: DataFrame, edges: DataFrame, source: str | int) -> DataFrame:
    """Return (node, min_steps, min_cost) for every node reachable from `source`.

    Edges must have a non-negative `cost`. The minimum hop count and minimum cost may come from
    different paths, and path length is unbounded.
    """
    zero_distances = nodes.selectExpr("node", "0 AS min_steps", "0D AS min_cost")
    n_bytes = measure_bytes(zero_distances)
    edges = edges.selectExpr("src", "dst", "1 AS steps", "cost")
    initial = zero_distances.filter(F.col("node") == source)
    distances, converged = _relax_edges(edges, initial, n_bytes, STEPS_BEFORE_SHORTCUTS)
    if not converged:
        distances, _ = _relax_edges(
            edges.unionByName(_build_shortcut_edges(edges, source)),
            distances,
            n_bytes,
            math.inf,
        )
    return distances


def _relax_edges(
    edges: DataFrame, distances: DataFrame, n_bytes: int, max_iter: float
) -> tuple[DataFrame, bool]:
    """Relax the frontier's edges up to `max_iter` times, and return (distances, converged)."""
    columns = ["node", "min_steps", "min_cost"]
    min_aggs = [
        F.min(name).alias(name) for name in (*columns[1:], "old_steps", "old_cost")
    ]
    is_improved = "old_steps IS NULL OR min_steps < old_steps OR min_cost < old_cost"
    frontier = distances
    with repeated_join(edges, ["src"], n_bytes) as join_edges:
        while not frontier.isEmpty():
            if max_iter == 0:
                return distances, False
            max_iter -= 1
            candidates = join_edges(
                frontier.withColumnRenamed("node", "src")
            ).selectExpr("dst", "min_steps + steps", "min_cost + cost", "NULL", "NULL")
            previous = distances.selectExpr(
                "*", "min_steps AS old_steps", "min_cost AS old_cost"
            )
            merged = materialize(
                previous.union(candidates).groupBy("node").agg(*min_aggs)
            )
            distances, frontier = merged.select(columns), merged.filter(
                is_improved
            ).select(columns)
    return distances, True


def _build_shortcut_edges(edges: DataFrame, source: str | int) -> DataFrame:
    """Build a shortcut edge to each node with in-degree 1 from the head of its chain.

    A list of rare words forms such a chain. Pointer jumping doubles each edge's span until it
    reaches the head, so a chain of a million words takes twenty iterations.
    """
    shortcuts = materialize(
        edges.filter((F.col("dst") != source) & (F.col("dst") != F.col("src")))
        .groupBy("dst")
        .agg(
            F.count("*").alias("n"),
            *[F.min(c).alias(c) for c in ("src", "steps", "cost")]
        )
        .filter("n = 1")
        .drop("n")
    )
    # A cycle has no head, so bound the loop: no chain is longer than the number of edges.
    for _ in range(shortcuts.count().bit_length()):
        predecessors = shortcuts.toDF("src", "head", "earlier_steps", "earlier_cost")
        joined = lookup_join(shortcuts, predecessors, ["src"], "left")
        if joined.filter("head IS NOT NULL").isEmpty():
            break
        doubled = joined.selectExpr(
            "dst",
            "coalesce(head, src) AS src",
            "steps + zeroifnull(earlier_steps) AS steps",
            "cost + zeroifnull(earlier_cost) AS cost",
        )
        shortcuts = as_table(doubled, "shortcuts")
    return shortcuts
