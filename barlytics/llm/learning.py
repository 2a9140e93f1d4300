"""Numerical utilities shared by the classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser that updates parameter arrays in place. See Kingma and Ba (2015)."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray], lr_scale: float = 1.0) -> None:
        """Apply one update step, with the learning rate multiplied by ``lr_scale``."""
        self._steps += 1
        step_size = (
            lr_scale
            * self._rate
            * (1 - 0.99**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        state = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for param, grad, first_moment, second_moment in state:
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
