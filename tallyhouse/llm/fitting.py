"""Numerical optimisation routines shared by the classifiers: Newton's method and L-BFGS."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def logit(prob: np.ndarray) -> np.ndarray:
    return np.log(prob / (1 - prob))


def fit_logistic(
    design_matrix: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    penalty: float,
    offset: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit ridge logistic regression to a low-dimensional frequency table using Newton's method."""
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        prob = sigmoid(design_matrix @ coefficients + offset)
        gradient = (
            design_matrix.T @ (counts * (prob - targets)) + penalty * coefficients
        )
        hessian = design_matrix.T * (counts * prob * (1 - prob)) @ design_matrix
        step = np.linalg.solve(hessian + penalty * np.eye(len(gradient)), gradient)
        coefficients -= step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return coefficients


class LossEvaluation(NamedTuple):
    """The value and gradient (``slope``) of a convex loss at one point.

    ``precondition`` multiplies a vector by an approximation of the inverse Hessian.
    """

    loss: float
    slope: np.ndarray
    precondition: Callable[[np.ndarray], np.ndarray]


def minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], LossEvaluation],
    initial_point: np.ndarray,
    tolerance: float,
    history_size: int = 5,
    max_steps: int = 500,
) -> np.ndarray:
    """Minimise a loss with L-BFGS until the expected decrease falls below ``tolerance``.

    Each evaluation is a pass over the data, so the backtracking line search accepts the first step
    that satisfies the Armijo condition (Nocedal and Wright, "Numerical optimization", algorithms
    3.1 and 7.4).
    """
    point = initial_point
    current = loss_fn(initial_point)
    history = deque(maxlen=history_size)
    for _ in range(max_steps):
        step = _quasi_newton_step(current, history)
        if (expected_decrease := _dot(step, current.slope)) < tolerance:
            break
        while (
            trial := loss_fn(point - step)
        ).loss > current.loss - 1e-4 * expected_decrease:
            # Backtrack to the minimum of the quadratic that interpolates both losses.
            shrink_factor = max(
                float(
                    expected_decrease
                    / (2 * (trial.loss - current.loss + expected_decrease))
                ),
                0.05,
            )
            step = step * shrink_factor
            expected_decrease = expected_decrease * shrink_factor
            if expected_decrease < tolerance:
                return point
        gradient_diff = current.slope - trial.slope
        if (curvature := _dot(step, gradient_diff)) > 0:
            history.append((step, gradient_diff, curvature))
        point, current = point - step, trial
    return point


def _quasi_newton_step(current: LossEvaluation, history: deque) -> np.ndarray:
    step, alphas = current.slope.copy(), []
    for past_step, gradient_diff, curvature in reversed(history):
        alphas.append(_dot(past_step, step) / curvature)
        step -= alphas[-1] * gradient_diff
    step = current.precondition(step)
    if history:
        _, gradient_diff, curvature = history[-1]
        step *= curvature / _dot(gradient_diff, current.precondition(gradient_diff))
    for past_step, gradient_diff, curvature in history:
        step += (alphas.pop() - _dot(gradient_diff, step) / curvature) * past_step
    return step


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float((left * right).sum())
