"""A small convolutional classifier over byte windows, implemented in NumPy.

The network consists of a byte embedding, 1D convolutions of several widths, global max pooling,
a ReLU and a softmax output layer.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 4)
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Sized so that a batch's activations fit in the CPU cache.
_WINDOW_BATCH_SIZE = 32


@dataclass(frozen=True)
class ByteConvNet:
    """A byte-level CNN. All filters share one weight matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> ByteConvNet:
        n_filters = filters_per_width * len(FILTER_WIDTHS)
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, 0.2, (_MAX_FILTER_WIDTH * EMBEDDING_SIZE, n_filters))
            * _build_filter_mask(n_filters),
            np.zeros(n_filters),
            rng.normal(0, 0.05, (n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*[weight.astype(np.float32) for weight in weights])

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities, with one row per byte window and one column per class."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            _, _, activations = self._convolve(
                windows[start : start + _WINDOW_BATCH_SIZE]
            )
            activations.max(axis=0, out=pooled[start : start + _WINDOW_BATCH_SIZE])
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean cross-entropy loss for each of :attr:`weights`."""
        ngrams, patches, activations = self._convolve(windows)
        features, logit_grads = self._classify(activations.max(axis=0))
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        feature_grads = (logit_grads @ self.output.T) * (features > 0)

        # Max pooling backpropagates only to the position of each filter's maximum activation.
        max_indices = activations.argmax(axis=0), np.arange(len(windows))[:, None]
        filter_grads = np.einsum("wfp,wf->pf", patches[max_indices], feature_grads)
        patch_grads = (feature_grads[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        argmax_bytes = ngrams[max_indices].ravel()
        return (
            np.stack(
                [np.bincount(argmax_bytes, column, 256) for column in patch_grads.T],
                axis=1,
            ),
            filter_grads * _build_filter_mask(len(self.filter_bias)),
            feature_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        )

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Train in place with Adam, linearly decaying the learning rate to zero over ``steps``."""
        first_moments = [np.zeros_like(weight) for weight in self.weights]
        second_moments = [np.zeros_like(weight) for weight in self.weights]
        for step, batch in zip(range(1, steps + 1), batches, strict=False):
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = self.gradients(*batch)
            for weight, grad, m, v in zip(
                self.weights, grads, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and activations, indexed by position and window."""
        ngrams = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        shape = (*ngrams.shape[:2], -1)
        return ngrams, patches.reshape(shape), (patches @ self.filters).reshape(shape)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_filter_mask(n_filters: int) -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS))
    return (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )
