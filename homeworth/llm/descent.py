"""Gradient descent for the small models that are fitted on bounded samples."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam optimiser, using moving averages of the gradient and its square (Kingma and Ba, 2015)."""

    def __init__(
        self, learning_rate: float, beta1: float = 0.9, beta2: float = 0.99
    ) -> None:
        self._rate = learning_rate
        self._momentum = beta1
        self._memory = beta2
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the delta to add to the parameters."""
        self._steps += 1
        self._mean = self._momentum * self._mean + (1 - self._momentum) * gradient
        self._square = self._memory * self._square + (1 - self._memory) * gradient**2
        m_hat = self._mean / (1 - self._momentum**self._steps)
        v_hat = self._square / (1 - self._memory**self._steps)
        return -self._rate * m_hat / (np.sqrt(v_hat) + 1e-9)
