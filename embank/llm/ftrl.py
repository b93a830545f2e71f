"""Sparse multinomial logistic regression by FTRL-Proximal (McMahan et al., 2013), with temperature calibration."""

import dataclasses
from collections.abc import Sequence

import numpy as np

# A sparse vector as (unique feature indices, values).
SparseVector = tuple[np.ndarray, np.ndarray]

_TEMPERATURES = np.geomspace(1 / 32, 32, 201)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclasses.dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rates and elastic-net penalties ``l1`` and ``l2``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 3
    seed: int = 0

    def fit(
        self,
        examples: Sequence[SparseVector],
        labels: np.ndarray,
        n_features: int,
        n_classes: int,
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix. A weight is exactly zero if its FTRL accumulator has ``|z| <= l1``."""
        z, grad_sq_sum = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                features, values = examples[i]
                prev_z = z.take(features, 0)
                prev_sq_sum = grad_sq_sum.take(features, 0)
                weights = self._leader(prev_z, prev_sq_sum)
                error = np.exp(log_softmax(values @ weights))
                error[labels[i]] -= 1
                gradient = np.outer(values, error)
                grad_sq_sum[features] = new_sq_sum = prev_sq_sum + gradient**2
                z[features] = (
                    prev_z
                    + gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum))
                    / self.alpha
                    * weights
                )
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out logits (Guo et al., 2017), or 1 if there are none.

    As in Platt scaling, the targets are smoothed to allow for one more error than was observed. A sample without
    errors would otherwise push the temperature to zero and every score to one.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing
    return float(
        max(
            _TEMPERATURES,
            key=lambda temperature: (targets * log_softmax(logits / temperature)).sum(),
        )
    )
