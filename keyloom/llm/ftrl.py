"""Logistic regression on binary features, trained with FTRL-Proximal (McMahan et al., "Ad click prediction", 2013)."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with a per-coordinate learning rate of ``alpha / (beta + sqrt(sum(gradient ** 2)))``.

    A weight stays exactly 0 until the magnitude of its accumulated gradient exceeds ``l1``. The intercept is exempt
    from the L1 penalty.
    """

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 0.01
    epochs: int = 8

    @property
    def fewest_rows(self) -> int:
        """Minimum number of rows a feature needs to get a nonzero weight, since per-row gradients are bounded by 1."""
        return math.floor(self.l1 / self.epochs) + 1

    def fit(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, size: int
    ) -> tuple[np.ndarray, float]:
        """Fit the model and return its ``size`` weights and the intercept.

        ``features[offsets[i]:offsets[i + 1]]`` holds the feature indices of row ``i``, which must be distinct.
        """
        z = np.zeros(size + 1)
        grad_sq_sums = np.zeros(size + 1)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(labels)):
                active = np.append(features[offsets[row] : offsets[row + 1]], size)
                active_z = z[active]
                active_sq_sums = grad_sq_sums[active]
                grad_norms = np.sqrt(active_sq_sums)
                weights = self._weights(active_z, grad_norms)
                gradient = sigmoid(weights.sum()) - labels[row]
                active_sq_sums += gradient**2
                z[active] = (
                    active_z
                    + gradient
                    - (np.sqrt(active_sq_sums) - grad_norms) / self.alpha * weights
                )
                grad_sq_sums[active] = active_sq_sums
        weights = self._weights(z, np.sqrt(grad_sq_sums))
        return weights[:-1], float(weights[-1])

    def _weights(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        """Compute the weights that minimize the cumulative regularized loss.

        ``z`` is the adjusted gradient sum, as named in the paper. The last coordinate is the intercept.
        """
        thresholded = np.clip(z, -self.l1, self.l1) - z
        thresholded[-1] = -z[-1]
        return thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflowing on large inputs."""
    return (1 + np.tanh(logits / 2)) / 2
