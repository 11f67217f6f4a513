"""A convolutional classifier for byte windows: embedding, convolution, max pooling, softmax."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from headwater.llm import ragged
from headwater.llm.learning import Adam, Weights, softmax, cross_entropy_gradient

WINDOW_BYTES = 64
_FILTER_WIDTHS = np.repeat([2, 3, 5], 16)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_EMBEDDING_DIM = 8
_PADDING_BYTE = 0xFF  # This byte never occurs in valid UTF-8.
_WINDOWS_PER_STEP = 64
_LEARNING_RATE = 0.02


def split_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte windows of the lowercased texts, their unpadded lengths and per-text offsets.

    Windows overlap by just enough for every filter to be applied at every byte.
    """
    data, offsets = ragged.unpack(pc.utf8_lower(texts))
    width = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    counts = -(-np.diff(offsets) // WINDOW_BYTES)
    starts = (
        np.repeat(offsets[:-1], counts) + ragged.concat_ranges(0, counts) * WINDOW_BYTES
    )
    remaining = np.repeat(offsets[1:], counts) - starts
    windows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    partial = np.flatnonzero(remaining < width)
    windows[partial] = np.where(
        np.arange(width) < remaining[partial, None], windows[partial], _PADDING_BYTE
    )
    return (
        windows,
        np.minimum(remaining, WINDOW_BYTES),
        ragged.lengths_to_offsets(counts),
    )


class ByteNetwork:
    """A byte-level CNN that stores all filters in one matrix, zero-padding the narrower ones."""

    def __init__(self, classes: int, seed: int = 0) -> None:
        num_filters = len(_FILTER_WIDTHS)
        patch_size = _MAX_FILTER_WIDTH * _EMBEDDING_DIM
        self._random = np.random.default_rng(seed)
        self._reach = np.arange(patch_size)[:, None] < _FILTER_WIDTHS * _EMBEDDING_DIM
        self.weights = Weights(
            {
                "embedding": (256, _EMBEDDING_DIM),
                "filters": (patch_size, num_filters),
                "filter_bias": (num_filters,),
                "output": (classes, num_filters),
                "output_bias": (classes, 1),
            }
        )
        for name, std in (("embedding", 0.3), ("filters", 0.2), ("output", 0.1)):
            self.weights[name] = self._random.normal(0, std, self.weights[name].shape)
        self.weights["filters"] *= self._reach

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each class (rows) for each window (columns)."""
        pooled = np.empty((len(windows), len(_FILTER_WIDTHS)), self.weights.flat.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            pooled[batch] = self._convolve(windows[batch])[1].max(axis=0)
        return self._classify(pooled)[1]

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Train on random mini-batches, decaying the learning rate linearly to zero."""
        optimizer = Adam(self.weights)
        for step in range(steps):
            batch = self._random.integers(len(windows), size=_WINDOWS_PER_STEP)
            gradient = self.gradient(windows[batch], labels[batch])
            optimizer.step(gradient, _LEARNING_RATE * (1 - step / steps))

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss."""
        weights = self.weights
        gradient = self.weights.zeros()
        patches, feature_maps = self._convolve(windows)
        features, probabilities = self._classify(feature_maps.max(axis=0))
        logit_grad = cross_entropy_gradient(probabilities, labels) / len(labels)
        gradient["output"] = logit_grad @ features
        gradient["output_bias"] = logit_grad.sum(axis=1, keepdims=True)
        pooled_grad = (logit_grad.T @ weights["output"]) * (features > 0)
        gradient["filter_bias"] = pooled_grad.sum(axis=0)

        # Max pooling backpropagates only through each filter's argmax position.
        positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        filter_grad = np.einsum("wfp,wf->pf", patches[positions, rows], pooled_grad)
        gradient["filters"] = filter_grad * self._reach
        byte_ids = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            rows, positions
        ].ravel()
        byte_grad = (pooled_grad[:, :, None] * weights["filters"].T).reshape(
            -1, _EMBEDDING_DIM
        )
        gradient["embedding"] = np.stack(
            [np.bincount(byte_ids, grad, 256) for grad in byte_grad.T], 1
        )
        return gradient

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and feature maps, indexed by position and window."""
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        views = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, axis=1
        )[:, ::_EMBEDDING_DIM]
        patches = np.ascontiguousarray(views.transpose(1, 0, 2))
        feature_maps = patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]
        return patches, feature_maps.reshape(WINDOW_BYTES, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = self.weights["output"] @ features.T + self.weights["output_bias"]
        return features, softmax(logits)
