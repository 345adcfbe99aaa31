"""Gradient-based optimizer for training the small models."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer that updates parameters in place.

    See Kingma and Ba, "Adam: a method for stochastic optimization" (2015).
    """

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._states = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step to each parameter using its gradient."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, exp_avg, exp_avg_sq), grad in zip(
            self._states, gradients, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
