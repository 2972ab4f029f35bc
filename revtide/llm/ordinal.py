"""Cumulative-link (proportional odds) regression on a bounded number of examples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from revtide.llm.arrays import segment_sums

_MAX_ITERATIONS = 150
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-7
# Keeps the thresholds finite when a grade has no examples.
_THRESHOLD_PENALTY = 1e-3


class SparseMatrix(NamedTuple):
    """A CSR-style sparse matrix: the number of entries in each row, and their column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.columns] * self.values, self.lengths)


class OrdinalModel(NamedTuple):
    """``P(grade > g) = sigmoid(row . weights - thresholds[g])``, with increasing thresholds and shared weights."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return ``P(grade >= 1)``, ``P(grade >= 2)`` and so on for each row."""
        return _sigmoid(features.dot(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseMatrix,
    n_features: int,
    grades: np.ndarray,
    n_grades: int,
    sample_weight: np.ndarray,
    penalty: float,
) -> OrdinalModel:
    """Maximise the likelihood of ``grades``, weighted by ``sample_weight``, with an L2 ``penalty`` on the weights.

    With two grades this reduces to logistic regression. With no examples, all weights are 0.
    """
    sample_weight = (
        sample_weight / sample_weight.mean() if len(sample_weight) else sample_weight
    )
    n_thresholds = n_grades - 1
    penalties = np.repeat([_THRESHOLD_PENALTY, penalty], [n_thresholds, n_features])

    def build_model(parameters: np.ndarray) -> OrdinalModel:
        # Fit the gaps between thresholds in log space to keep the thresholds ordered.
        gaps = np.append(
            parameters[0], np.exp(np.clip(parameters[1:n_thresholds], -20, 20))
        )
        return OrdinalModel(parameters[n_thresholds:], np.cumsum(gaps))

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = build_model(parameters)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.dot(weights)
        lower_margin = scores - cutpoints[grades]
        upper_margin = cutpoints[grades + 1] - scores
        gap_factor = -np.expm1(-np.diff(cutpoints))[grades]
        losses = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )

        grad_lower = sample_weight * (_sigmoid(-lower_margin) + 1 / gap_factor - 1)
        grad_upper = sample_weight * (1 - 1 / gap_factor - _sigmoid(-upper_margin))
        grad_cutpoints = np.bincount(grades, grad_lower, n_grades + 1) + np.bincount(
            grades + 1, grad_upper, n_grades + 1
        )
        grad_gaps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        grad_weights = np.bincount(
            features.columns,
            features.values * np.repeat(-grad_lower - grad_upper, features.lengths),
            n_features,
        )
        grad_penalty = penalties * parameters
        return (
            sample_weight @ losses + grad_penalty @ parameters / 2,
            np.append(grad_gaps, grad_weights) + grad_penalty,
        )

    return build_model(
        _minimise_lbfgs(loss_and_gradient, np.zeros(n_thresholds + n_features))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise ``objective``, starting from ``x``, using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    loss, gradient = objective(x)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad, curvature in reversed(history):
            alphas.append(delta_x @ step / curvature)
            step = step - alphas[-1] * delta_grad
        step *= (
            history[-1][2] / (history[-1][1] @ history[-1][1])
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for delta_x, delta_grad, curvature in history:
            step += (alphas.pop() - delta_grad @ step / curvature) * delta_x

        while (trial := objective(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        loss_decrease = loss - trial[0]
        delta_grad = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if loss_decrease <= _TOLERANCE * loss:
            break
        if step @ delta_grad > 0:
            history.append((step, delta_grad, step @ delta_grad))
    return x
