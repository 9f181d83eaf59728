"""Gradient descent for small models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.95
_TINY = 1e-8


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    size: int,
    *,
    steps: int,
    rate: float,
    lowest=-np.inf,
) -> np.ndarray:
    """Run deterministic, zero-initialized Adam with linear learning rate decay and ``lowest`` as a lower bound."""
    parameters, first_moment, second_moment = np.zeros((3, size))
    for step in range(1, steps + 1):
        gradient = gradient_fn(parameters)
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MEAN_DECAY**step)
            / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + _TINY)
        )
        parameters = np.maximum(
            parameters - rate * (1 - (step - 1) / steps) * direction, lowest
        )
    return parameters
