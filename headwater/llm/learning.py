"""Shared utilities for the small neural networks: flat weight storage, Adam and softmax."""

from collections.abc import Mapping
from math import prod
from typing import Self

import numpy as np


class Weights:
    """Named views into one ``flat`` vector, so all weights can be updated and averaged together."""

    def __init__(
        self, shapes: Mapping[str, tuple[int, ...]], flat: np.ndarray | None = None
    ):
        self._shapes = dict(shapes)
        self._parts = {}
        size = 0
        for name, shape in shapes.items():
            self._parts[name] = slice(size, size := size + prod(shape))
        self.flat = np.zeros(size, np.float32) if flat is None else flat

    def __getitem__(self, name: str) -> np.ndarray:
        return self.flat[self._parts[name]].reshape(self._shapes[name])

    def __setitem__(self, name: str, values: np.ndarray) -> None:
        self[name][...] = values

    def holding(self, flat: np.ndarray) -> Self:
        """Return weights with the same names and shapes, backed by ``flat``."""
        return type(self)(self._shapes, flat)

    def zeros(self) -> Self:
        """Return zero-filled weights with the same names and shapes."""
        return self.holding(np.zeros_like(self.flat))


class Adam:
    """Gradient descent with adaptive per-weight learning rates (Kingma and Ba, 2015)."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99

    def __init__(self, weights: Weights) -> None:
        self._flat = weights.flat
        self._mean = np.zeros_like(weights.flat)
        self._square = np.zeros_like(weights.flat)
        self.steps = 0

    def step(self, gradient: Weights, lr: float) -> None:
        """Update the weights in place using ``gradient`` and learning rate ``lr``."""
        self.steps += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient.flat - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient.flat**2 - self._square)
        gradient_rms = (
            np.sqrt(self._square / (1 - self._SQUARE_DECAY**self.steps)) + 1e-7
        )
        self._flat -= (
            lr / (1 - self._MEAN_DECAY**self.steps) * self._mean / gradient_rms
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each column of ``logits`` to probabilities, in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


def cross_entropy_gradient(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Overwrite ``probabilities`` with the cross-entropy gradient with respect to the logits."""
    probabilities[labels, np.arange(len(labels))] -= 1
    return probabilities
