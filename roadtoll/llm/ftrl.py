"""Logistic regression by FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013)."""

import math

import numpy as np


class FtrlProximal:
    """An online learner with per-coordinate learning rates and sparse weights from L1 regularization.

    Args:
        size: the number of features.
        alpha, beta: a feature's learning rate is `alpha / (beta + sqrt(sum of its squared gradients))`.
        l1, l2: the regularization strengths. The intercept is not regularized.
    """

    def __init__(self, size: int, alpha: float, beta: float, l1: float, l2: float):
        self.alpha = alpha
        self.beta = beta
        self.l1 = l1
        self.l2 = l2
        self._adjusted_gradients = np.zeros(size, np.float32)
        self._gradient_norms = np.zeros(size, np.float32)
        self.intercept = 0.0
        self._intercept_norm = 0.0

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the nonzero weights."""
        active = np.flatnonzero(np.abs(self._adjusted_gradients) > self.l1)
        return active, self._solve(
            self._adjusted_gradients[active], self._gradient_norms[active]
        )

    def learn(
        self,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
        sample_weight: float = 1.0,
    ) -> None:
        """Update the model with one sparse example, given as the indices and values of its nonzero features."""
        adjusted = self._adjusted_gradients[indices]
        norms = self._gradient_norms[indices]
        weights = self._solve(adjusted, norms)
        error = sample_weight * (
            float(sigmoid(self.intercept + weights @ values)) - label
        )
        gradients = error * values
        new_norms = np.sqrt(norms * norms + gradients * gradients)
        self._adjusted_gradients[indices] = (
            adjusted + gradients - (new_norms - norms) / self.alpha * weights
        )
        self._gradient_norms[indices] = new_norms
        self._intercept_norm = math.hypot(self._intercept_norm, error)
        self.intercept -= self.alpha * error / (self.beta + self._intercept_norm)

    def _solve(self, adjusted: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (adjusted.clip(-self.l1, self.l1) - adjusted) / (
            (self.beta + norms) / self.alpha + self.l2
        )


def sigmoid(logits):
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
