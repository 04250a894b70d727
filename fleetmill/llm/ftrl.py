"""Online logistic regression with FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL-Proximal hyperparameters.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. A weight is exactly 0 until
    the magnitude of its accumulated gradient exceeds ``l1``. A learner tracks up to ``2**table_bits`` features.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    table_bits: int = 22


class FtrlLearner:
    """An online learner backed by a fixed-size hash table.

    Features are 64-bit hashes, and each slot stores a single feature. On a collision, the new feature evicts the
    existing one only if its first gradient is larger in magnitude than the slot's accumulated gradient (``z`` in the
    paper). The table therefore retains the most informative features, and an uninformative feature never inherits a
    predictive feature's weight, as it could if they shared a slot.
    """

    def __init__(self, settings: FtrlSettings) -> None:
        self._settings = settings
        self._owners = np.zeros(2**settings.table_bits, np.int64)
        self._evidence = np.zeros(2**settings.table_bits, np.float32)
        self._squares = np.zeros(2**settings.table_bits, np.float32)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with a single example. ``features`` must not contain duplicates."""
        slots = compute_slot_indices(features, self._settings.table_bits)
        is_tracked = self._owners[slots] == features
        z = self._evidence[slots] * is_tracked
        squared_grads = self._squares[slots] * is_tracked
        weights = self._weights(z, squared_grads)
        gradients = (sigmoid(weights @ values) - label) * values

        new_squared_grads = squared_grads + gradients**2
        new_z = (
            z
            + gradients
            - (np.sqrt(new_squared_grads) - np.sqrt(squared_grads))
            / self._settings.alpha
            * weights
        )
        update_mask = is_tracked | (np.abs(gradients) > np.abs(self._evidence[slots]))
        slots = slots[update_mask]
        self._owners[slots] = features[update_mask]
        self._evidence[slots] = new_z[update_mask]
        self._squares[slots] = new_squared_grads[update_mask]

    def nonzero_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the features with nonzero weights after L1 regularization, along with those weights."""
        slots = np.flatnonzero(np.abs(self._evidence) > self._settings.l1)
        return self._owners[slots], self._weights(
            self._evidence[slots], self._squares[slots]
        )

    def _weights(self, z: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        settings = self._settings
        denominator = (
            settings.beta + np.sqrt(squared_grads)
        ) / settings.alpha + settings.l2
        return (np.clip(z, -settings.l1, settings.l1) - z) / denominator


def compute_slot_indices(features: np.ndarray, bits: int) -> np.ndarray:
    return (features.view(np.uint64) >> np.uint64(64 - bits)).view(np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
