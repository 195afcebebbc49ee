"""Gradient descent utilities for small models trained on a bounded sample."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of the positive class, or 0 if `labels` is empty."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float) -> None:
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = 0
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step to all parameters."""
        self.steps += 1
        step_size = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        state = zip(self.parameters, gradients, self.means, self.squares, strict=True)
        for param, gradient, first_moment, second_moment in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
