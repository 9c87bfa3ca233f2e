"""FTRL-proximal logistic regression on sparse rows, run by a single task on its training shard.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRow(NamedTuple):
    """Distinct feature indices and their values."""

    features: np.ndarray
    values: np.ndarray


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer with per-coordinate learning rates.

    Each weight's learning rate is `alpha / (beta + sqrt(sum of squared gradients))`, so rare
    features take large steps while frequent ones converge. A weight is exactly zero while the
    magnitude of its accumulated gradient is at most `l1`, which keeps the model sparse.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.0
    epochs: int = 8

    def fit(
        self, rows: Sequence[SparseRow], labels: Sequence[int], n_features: int
    ) -> SparseRow:
        """Train for `epochs` deterministically shuffled passes and return the nonzero weights."""
        grad_sums = np.zeros(n_features, np.float32)
        grad_norms = np.zeros(n_features, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row_idx in rng.permutation(len(rows)):
                features, values = rows[row_idx]
                features = features.astype(np.intp)
                grad_sum = grad_sums[features]
                grad_norm = grad_norms[features]
                weights = self._weights(grad_sum, grad_norm)
                gradient = (sigmoid(weights @ values) - labels[row_idx]) * values
                new_norm = np.sqrt(grad_norm * grad_norm + gradient * gradient)
                grad_sums[features] = (
                    grad_sum + gradient - (new_norm - grad_norm) / self.alpha * weights
                )
                grad_norms[features] = new_norm
        nonzero = np.flatnonzero(np.abs(grad_sums) > self.l1)
        return SparseRow(
            nonzero, self._weights(grad_sums[nonzero], grad_norms[nonzero])
        )

    def _weights(self, grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (grad_sum.clip(-self.l1, self.l1) - grad_sum) / (
            (self.beta + grad_norm) / self.alpha + self.l2
        )
