"""PageRank by power iteration with extrapolation."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.plans.joins import LookupTable, repeated_join
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.plans.matrices import gram
from wordloom.plans.sizing import measure_bytes

STEPS_PER_EXTRAPOLATION = 10
RIDGE = 1e-13


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return (node, score), the stationary distribution of a random walk on the graph.

    With probability `damping` the walk follows an edge, chosen in proportion to its `weight`.
    Otherwise, and always from a dangling node, it teleports to a random node. `tolerance` is the
    relative error allowed in each score. `edges` is read repeatedly, so materialize it first.

    Teleportation adds the same amount to every node, which only scales the solution. That amount
    is therefore held constant, so an iteration needs no global aggregation.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    node_ids, transitions = _encode_node_ids(nodes, edges, damping)
    # A score's relative error is bounded by its last change times the mean length of the walks
    # ending at that node. Longer walks than this carry less mass than one node's teleport term.
    max_walk_length = (1 + math.log(max(node_ids.count(), 1))) / (1 - damping)
    teleport = 1 - damping
    teleport_scores, scores = (
        node_ids.select("id", F.lit(value).alias("score")) for value in (teleport, 1.0)
    )
    score_sum = F.sum("score").alias("score")

    with repeated_join(transitions, ["id"], measure_bytes(scores)) as join_transitions:
        while True:
            iterates = [scores]
            for _ in range(STEPS_PER_EXTRAPOLATION):
                contribs = join_transitions(iterates[-1]).selectExpr(
                    "target", "score * chance"
                )
                iterates.append(
                    materialize(
                        teleport_scores.union(contribs).groupBy("id").agg(score_sum)
                    )
                )
            scores, total, max_residual = _extrapolate(iterates, teleport)
            if total is None or max_residual * max_walk_length <= tolerance:
                normalized = F.col("score") / F.lit(total)
                return node_ids.join(scores, "id").select(
                    "node", normalized.alias("score")
                )


def _encode_node_ids(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return (node, id) and (id, target, chance), using integer IDs as cheaper join keys."""
    outgoing = edges.select(F.col("src").alias("node"), "weight")
    totals = (
        nodes.unionByName(outgoing, allowMissingColumns=True)
        .groupBy("node")
        .sum("weight")
    )
    node_ids = totals.toDF("node", "total").withColumn(
        "id", F.monotonically_increasing_id()
    )
    id_lookup = LookupTable(node_ids, ["node"])
    with_dst_id = id_lookup.onto(edges.withColumnRenamed("dst", "node"))
    transitions = id_lookup.onto(
        with_dst_id.selectExpr("src AS node", "id AS target", "weight")
    ).select(
        "id", "target", (damping * F.col("weight") / F.col("total")).alias("chance")
    )
    return id_lookup.table.select("node", "id"), materialize(transitions)


def _extrapolate(
    iterates: Sequence[DataFrame], teleport: float
) -> tuple[DataFrame, float, float]:
    """Extrapolate from successive iterates; return the scores, their sum and max relative residual.

    Closed cycles limit power iteration to a convergence rate of `damping`. Reduced rank
    extrapolation picks the combination of iterates with the smallest residual, which roughly
    halves the iteration count. Including the zero vector lets it correct the overall scale.
    """
    indexed = [scores.withColumn("step", F.lit(i)) for i, scores in enumerate(iterates)]
    pivot_sql = ", ".join(
        f"max(if(step = {i}, score, NULL))" for i in range(len(iterates))
    )
    stacked = reduce(DataFrame.union, indexed).repartition("id")
    history = materialize(
        stacked.groupBy("id").agg(F.expr(f"array({pivot_sql})").alias("trail"))
    )
    before = F.array_prepend(F.slice("trail", 1, len(iterates) - 1), 0.0)
    after = F.array_prepend(F.slice("trail", 2, len(iterates)), teleport)
    scale = F.greatest(F.element_at("trail", -1), F.lit(teleport))
    residuals = F.zip_with(before, after, lambda old, new: (new - old) / scale)
    weights = _solve_extrapolation_weights(
        gram(history.select(residuals.alias("values")), len(iterates))
    )

    candidates = [
        (_weighted_sum(after, weights), F.abs(_weighted_sum(residuals, weights))),
        (F.element_at(after, -1), F.abs(F.element_at(residuals, -1))),
    ]
    metrics = [
        F.array(F.sum(residual * scale), F.sum(score), F.max(residual))
        for score, residual in candidates
    ]
    extrapolated, plain = collect_aggregates(
        history, blended=metrics[0], plain=metrics[1]
    )
    # Power iteration always shrinks the L1 residual, so keeping the better candidate guarantees
    # convergence.
    use_extrapolated = plain[0] is not None and extrapolated[0] < plain[0]
    score = candidates[0 if use_extrapolated else 1][0]
    _, total, max_residual = extrapolated if use_extrapolated else plain
    return history.select("id", score.alias("score")), total, max_residual


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, of the minimum-norm combination for a Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix)) + RIDGE
    scaled = gram_matrix / np.outer(norms, norms) + RIDGE * np.eye(len(norms))
    weights = np.linalg.solve(scaled, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _weighted_sum(values: Column, weights: list[float]) -> Column:
    terms = F.zip_with(values, F.lit(weights), lambda value, weight: value * weight)
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
