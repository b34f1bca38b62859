"""Held-out evaluation and weight fitting for interpolated bigram language models."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.bigrams import pair_counts, count_transitions
from wordloom.plans.joins import LookupTable
from wordloom.plans.lineage import materialize, collect_aggregates

# Newton steps retain this fraction of the previous weights, so that no weight gets stuck at 0.
MIN_RETAINED_FRACTION = 1e-3


class _LikelihoodStats(NamedTuple):
    """The mean log-likelihood at the given weights, with its gradient and negated Hessian."""

    weights: np.ndarray
    likelihood: float
    gradient: np.ndarray
    curvature: np.ndarray


def with_training_counts(
    training: DataFrame, held_out: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the held-out bigram counts (`by`, w1, w2, n) joined with the training counts.

    The added columns are n_pair, followed (bigrams starting with w1), n_word (occurrences of w2),
    and the totals n_words and n_terms. Words and bigrams unseen in training get a count of 0.
    """
    transitions = materialize(count_transitions(training))
    is_pair = F.col("w2").isNotNull()
    word_counts = transitions.groupBy(F.col("w1").alias("word")).agg(
        F.sum("n").alias("occurrences"),
        F.sum(F.when(is_pair, F.col("n"))).alias("pairs"),
    )
    vocabulary = LookupTable(word_counts, ["word"])
    totals = collect_aggregates(
        vocabulary.table, n_words=F.sum("occurrences"), n_terms=F.count("*")
    )

    training_pairs = transitions.filter(is_pair).withColumnRenamed("n", "n_pair")
    counts = materialize(
        pair_counts(held_out, by).join(
            training_pairs.hint("merge"), ["w1", "w2"], "left"
        )
    )
    for key_col, count_col, output_col in [
        ("w1", "pairs", "followed"),
        ("w2", "occurrences", "n_word"),
    ]:
        joined = vocabulary.onto(counts.withColumn("word", F.col(key_col)), "left")
        counts = joined.select(*counts.columns, F.col(count_col).alias(output_col))
    return counts.fillna(0, ["n_pair", "followed", "n_word"]).withColumns(
        {
            name: F.lit(total or 0).cast("long")
            for name, total in totals.asDict().items()
        }
    )


def perplexity(
    training: DataFrame, held_out: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return (`by`, n_pairs, n_unseen, perplexity) for an equal-weight bigram/unigram mixture.

    Unigram probabilities use add-one smoothing, and are used alone when w1 has no successors.
    """
    n = F.col("n")
    n_pair = F.col("n_pair")
    context_count = F.col("followed")
    unigram_prob = (F.col("n_word") + 1) / (F.col("n_words") + F.col("n_terms") + 1)
    probability = F.when(
        context_count > 0, 0.5 * n_pair / context_count + 0.5 * unigram_prob
    ).otherwise(unigram_prob)
    return (
        with_training_counts(training, held_out, by)
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n_pairs"),
            F.sum(F.when(n_pair == 0, n).otherwise(0)).alias("n_unseen"),
            F.exp(-F.sum(n * F.ln(probability)) / F.sum(n)).alias("perplexity"),
        )
    )


def fit_interpolation_weights(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return (component, weight) for the best bigram/unigram/uniform mixture on held-out data."""
    components = {
        "bigram": F.zeroifnull(F.try_divide("n_pair", "followed")),
        "unigram": F.zeroifnull(F.try_divide("n_word", "n_words")),
        "uniform": 1 / (F.col("n_terms") + 1),
    }
    # Most bigrams share their three probabilities with others, so grouping leaves far fewer rows.
    grouped = (
        with_training_counts(training, held_out)
        .withColumns(components)
        .groupBy(*components)
    )
    return fit_mixture_weights(
        materialize(grouped.agg(F.sum("n").alias("n"))), list(components)
    )


def fit_mixture_weights(
    samples: DataFrame, components: Sequence[str], tolerance: float = 1e-4
) -> DataFrame:
    """Return the maximum-likelihood (component, weight) for a mixture of a few probability columns.

    Rows are weighted by `n`. Each pass evaluates a Newton step (fast) and an EM step (stable), and
    keeps the better one. The mean log-likelihood is concave, so it is within
    ln(largest partial derivative) of its maximum; iteration stops when that is at most `tolerance`.
    """
    stats = _evaluate_likelihood(
        samples, components, [np.full(len(components), 1 / len(components))]
    )
    while stats and np.log(stats[0].gradient.max()) > tolerance:
        candidates = [stats[0].weights * stats[0].gradient, _newton_step(stats[0])]
        stats = sorted(
            _evaluate_likelihood(samples, components, candidates),
            key=lambda s: -s.likelihood,
        )

    # A final EM step, which can only improve the fit: each component's mean responsibility.
    weights = stats[0].weights if stats else np.ones(len(components))
    mixture_prob = _mixture_probability(components, weights)
    responsibilities = [
        F.struct(
            F.lit(name).alias("component"),
            (weight * F.col(name) / mixture_prob).alias("share"),
        )
        for name, weight in zip(components, weights.tolist())
    ]
    return (
        samples.select("n", F.inline(F.array(*responsibilities)))
        .groupBy("component")
        .agg(_weighted_mean(F.col("share")).alias("weight"))
    )


def _evaluate_likelihood(
    samples: DataFrame, components: Sequence[str], candidates: Sequence[np.ndarray]
) -> list[_LikelihoodStats]:
    """Evaluate all candidate weight vectors in one pass; return [] if there are no samples."""
    n_components = len(components)
    moments = []
    for weights in candidates:
        mixture_prob = _mixture_probability(components, weights)
        ratios = [F.col(name) / mixture_prob for name in components]
        products = [a * b for a, b in combinations_with_replacement(ratios, 2)]
        moments.append(
            F.array(*map(_weighted_mean, [F.ln(mixture_prob), *ratios, *products]))
        )
    stats = []
    for weights, values in zip(candidates, samples.agg(*moments).collect()[0]):
        if values[0] is not None:
            upper = np.zeros((n_components, n_components))
            upper[np.triu_indices(n_components)] = values[1 + n_components :]
            neg_hessian = upper + np.triu(upper, 1).T
            stats.append(
                _LikelihoodStats(
                    weights,
                    values[0],
                    np.array(values[1 : 1 + n_components]),
                    neg_hessian,
                )
            )
    return stats


def _newton_step(stats: _LikelihoodStats) -> np.ndarray:
    """Maximize the log-likelihood's quadratic approximation by searching each simplex face."""
    n_components = len(stats.weights)
    linear_term = stats.gradient + stats.curvature @ stats.weights
    feasible = []
    for face in (
        list(f)
        for n in range(n_components)
        for f in combinations(range(n_components), n + 1)
    ):
        kkt_matrix = np.ones((len(face) + 1, len(face) + 1))
        kkt_matrix[:-1, :-1], kkt_matrix[-1, -1] = (
            stats.curvature[np.ix_(face, face)],
            0,
        )
        point = np.zeros(n_components)
        point[face] = np.linalg.lstsq(kkt_matrix, [*linear_term[face], 1], rcond=None)[
            0
        ][:-1]
        if point.min() >= 0 and point.sum() > 0:
            feasible.append(point / point.sum())
    best = max(
        [stats.weights, *feasible],
        key=lambda w: linear_term @ w - w @ stats.curvature @ w / 2,
    )
    return (1 - MIN_RETAINED_FRACTION) * best + MIN_RETAINED_FRACTION * stats.weights


def _mixture_probability(components: Sequence[str], weights: np.ndarray) -> Column:
    return sum(
        weight * F.col(name) for name, weight in zip(components, weights.tolist())
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("n") * value) / F.sum("n")
