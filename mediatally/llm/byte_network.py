"""A small CNN over byte windows: embedding, convolutions with multiple kernel widths, max pooling and softmax."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN classifier. All filters share one matrix, and ``reach`` masks weights beyond a filter's width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    reach: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> "ByteNetwork":
        """Initialize a network with small random weights."""
        fan_in = np.repeat(widths, filters_per_width) * embedding_dim
        mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = (
            rng.normal(size=(256, embedding_dim)) / 4,
            rng.normal(size=mask.shape) * mask / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(size=(len(fan_in), n_classes)) / np.sqrt(len(fan_in)),
            np.zeros(n_classes),
        )
        return cls(*(weight.astype(np.float32) for weight in weights), mask)

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """The trainable parameters."""
        return (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each byte window (one window per row)."""
        batches = np.split(windows, range(_BATCH_WINDOWS, len(windows), _BATCH_WINDOWS))
        return self._classify(
            np.concatenate(
                [self._respond(self._patches(batch)).max(axis=0) for batch in batches]
            )
        )[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients of the mean cross-entropy loss, in the same order as ``weights``."""
        patches = self._patches(windows)
        conv_out = self._respond(patches)
        max_idx = conv_out.argmax(axis=0)[None]
        hidden, d_logits = self._classify(
            np.take_along_axis(conv_out, max_idx, axis=0)[0]
        )
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)

        d_pooled = d_logits @ self.output.T * (hidden > 0)
        d_conv = np.zeros_like(conv_out)
        np.put_along_axis(d_conv, max_idx, d_pooled[None], axis=0)
        d_conv = d_conv.reshape(-1, d_pooled.shape[1])
        d_filters = (
            self.embedding.take(patches, axis=0).reshape(len(d_conv), -1).T
            @ d_conv
            * self.reach
        )
        d_inputs = (d_conv @ self.filters.T).reshape(patches.size, -1)
        d_embedding = np.column_stack(
            [np.bincount(patches.ravel(), values, 256) for values in d_inputs.T]
        )
        return (
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Update the weights in place using Adam, with a learning rate that decays linearly to zero."""
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self.weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(windows), size=_BATCH_WINDOWS)
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = self.gradients(windows[batch_idx], labels[batch_idx])
            for weight, m, v, gradient in zip(
                self.weights, first_moments, second_moments, gradients
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract byte patches of the maximum filter width, indexed by (position, window) to pool over whole rows."""
        max_width = len(self.filters) // self.embedding.shape[1]
        return np.ascontiguousarray(
            sliding_window_view(windows.T, max_width, axis=0), np.intp
        )

    def _respond(self, patches: np.ndarray) -> np.ndarray:
        n_inputs, n_filters = self.filters.shape
        conv_out = (
            self.embedding.take(patches, axis=0).reshape(-1, n_inputs) @ self.filters
        )
        return conv_out.reshape(*patches.shape[:2], n_filters)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = (pooled + self.filter_bias).clip(min=0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
