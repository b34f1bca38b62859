"""Ordinal regression with a cumulative logit link (McCullagh, 1980) on binary features.

An example's score is the sum of its features' weights, and
P(grade > j) = sigmoid(score - thresholds[j]). All grades share the weights, and the thresholds
are increasing, so these probabilities never cross.
"""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

TOLERANCE = 1e-4
LBFGS_HISTORY_SIZE = 10
# Estimated curvature per example. It affects the convergence speed, not the optimum.
TYPICAL_CURVATURE = 0.001
# Keeps the thresholds finite around a grade that has no examples.
THRESHOLD_PENALTY = 0.01
# Approximate number of features that pass feature selection by chance.
EXPECTED_FALSE_FEATURES = 2
# The loss is computed in batches of this many examples to bound its working memory.
EXAMPLES_PER_BATCH = 512


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > j) for each score and each threshold j."""
    return _sigmoid(scores[:, None] - thresholds)


def feature_effects(feature_counts: np.ndarray, grade_counts: np.ndarray) -> np.ndarray:
    """Return the absolute difference between each feature's mean grade and the overall mean.

    `feature_counts` counts examples by grade and feature, and `grade_counts` by grade alone. An
    effect is 0 unless the feature passes a G-test of association with the grade, which only a few
    pass by chance. Without this filter, the neutral words of a long text would add up to noise.
    """
    feature_totals = feature_counts.sum(axis=0)
    grades = np.arange(len(grade_counts))
    log_likelihood_ratio = np.zeros(len(feature_totals))
    for counts, n_examples in zip(feature_counts, grade_counts):
        expected_counts = feature_totals * n_examples / grade_counts.sum()
        for observed, expected in (
            (counts, expected_counts),
            (n_examples - counts, n_examples - expected_counts),
        ):
            log_likelihood_ratio += observed * np.log(
                np.maximum(observed, 1) / np.maximum(expected, 1e-300)
            )
    mean_shifts = (
        grades @ feature_counts / feature_totals
        - grades @ grade_counts / grade_counts.sum()
    )
    return np.abs(mean_shifts) * (
        log_likelihood_ratio > np.log1p(len(feature_totals) / EXPECTED_FALSE_FEATURES)
    )


def fit(
    examples: Sequence[np.ndarray],
    grades: np.ndarray,
    n_grades: int,
    ridge_penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by maximum likelihood with a per-feature ridge penalty."""
    n_weights = len(ridge_penalties)
    design = _DesignMatrix(examples, n_weights)
    penalties = np.append(ridge_penalties, [THRESHOLD_PENALTY] * (n_grades - 1))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = design.per_example(params)
        raw_thresholds = params[n_weights:]
        cutpoints = np.concatenate(
            [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
        )
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product to avoid catastrophic cancellation.
        gap_factor = np.maximum(-np.expm1(lower - upper), 1e-300)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = 1 - 1 / gap_factor - _sigmoid(-upper)
        grad_lower = 1 / gap_factor - 1 + _sigmoid(lower)
        grad_cutpoints = np.bincount(grades, grad_upper, n_grades)[:-1]
        grad_cutpoints += np.bincount(grades, grad_lower, n_grades)[1:]
        grad_raw_thresholds = np.cumsum(grad_cutpoints[::-1])[::-1] * np.append(
            1, _sigmoid(raw_thresholds[1:])
        )
        grad_weights = design.per_feature(-(grad_upper + grad_lower))
        return (
            loss + penalties @ params**2 / 2,
            np.append(grad_weights, grad_raw_thresholds) + penalties * params,
        )

    examples_per_param = np.append(
        design.per_feature(np.ones(len(grades))), [len(grades)] * (n_grades - 1)
    )
    solution = _minimise_lbfgs(
        loss_and_gradient, stiffness=penalties + TYPICAL_CURVATURE * examples_per_param
    )
    return solution[:n_weights], _to_ordered_thresholds(solution[n_weights:])


class _DesignMatrix:
    """Sparse binary matrix of examples by features, stored in batches."""

    def __init__(self, examples: Sequence[np.ndarray], n_features: int):
        self.n_examples = len(examples)
        self.n_features = n_features
        self.runs = []
        for start in range(0, len(examples), EXAMPLES_PER_BATCH):
            batch = examples[start : start + EXAMPLES_PER_BATCH]
            row_indices = np.arange(start, start + len(batch), dtype=np.int32).repeat(
                list(map(len, batch))
            )
            self.runs.append((row_indices, np.concatenate(batch)))

    def per_example(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each example's features (X @ weights)."""
        return sum(
            np.bincount(rows, weights[cols], self.n_examples)
            for rows, cols in self.runs
        )

    def per_feature(self, values: np.ndarray) -> np.ndarray:
        """Sum the values of the examples that have each feature (X.T @ values)."""
        return sum(
            np.bincount(cols, values[rows], self.n_features) for rows, cols in self.runs
        )


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to thresholds: the first as is, then softplus increments."""
    return np.cumsum(np.append(raw_thresholds[0], np.logaddexp(0, raw_thresholds[1:])))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], stiffness: np.ndarray
) -> np.ndarray:
    """Run L-BFGS from 0 with a backtracking line search until the loss stops decreasing.

    `stiffness` is an estimate of the Hessian diagonal, used as a preconditioner.
    """
    params = np.zeros(len(stiffness))
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    while True:
        step = -_apply_inverse_hessian(gradient, stiffness, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if not loss - trial[0] > TOLERANCE * max(loss, 1):
            return params + step
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial


def _apply_inverse_hessian(
    gradient: np.ndarray,
    stiffness: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    if not history:
        return gradient / stiffness / max(np.linalg.norm(gradient / stiffness), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ (grad_diff / stiffness)) / stiffness
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
