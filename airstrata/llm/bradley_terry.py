"""Fit a linear Bradley-Terry model: P(a beats b) = sigmoid(weights . (a - b))."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

TOLERANCE = 1e-12


def fit_weights(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize the mean logistic loss on pairwise feature differences, plus a ridge penalty.

    ``winners`` and ``losers`` index the rows of ``features``. The loss is strictly convex, so
    Newton's method with a line search converges. Iteration stops when the predicted decrease in
    loss is at most ``TOLERANCE``.
    """

    def margins(weights: np.ndarray) -> np.ndarray:
        scores = features @ weights
        return scores[winners] - scores[losers]

    def mean_difference(pair_weights: np.ndarray) -> np.ndarray:
        winner_totals, loser_totals = (
            np.bincount(indices, pair_weights, len(features))
            for indices in (winners, losers)
        )
        return (winner_totals - loser_totals) @ features / len(winners)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -margins(weights)).mean() + penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        error_probs = np.exp(-np.logaddexp(0, margins(weights)))
        gradient = penalty * weights - mean_difference(error_probs)
        curvature = error_probs * (1 - error_probs)
        step = _solve_conjugate_gradient(
            lambda v: penalty * v + mean_difference(curvature * margins(v)), gradient
        )
        if gradient @ step <= TOLERANCE:
            return weights
        while loss(weights - step) > loss(weights) - 1e-4 * gradient @ step:
            step /= 2
        weights = weights - step


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, to a relative residual of 1%."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 1e-4 * rhs @ rhs:
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
