"""Gradient descent for fitting small models to an in-memory sample."""

from collections.abc import Callable

import numpy as np

_STEPS, _RATE, _RIDGE = 400, 0.05, 1e-5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run full-batch Adam from the initial ``weights``, with a learning rate that decays linearly to zero."""
    avg_grad = np.zeros_like(weights)
    avg_sq_grad = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + _RIDGE * weights
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-4)
        )
        weights = weights - _RATE * (1 - step / _STEPS) * direction
    return weights
