"""A small byte-level CNN: embedding, convolutions with multiple kernel widths, max pooling and softmax."""

from typing import NamedTuple

import numpy as np

WINDOW_BYTES = 64
PADDING_BYTE = 0xFF

_EMBEDDING_DIM = 8
_KERNEL_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
# Filters are zero-padded to the maximum kernel width so that one matrix multiplication applies them all.
_KERNEL_MASK = np.arange(max(_KERNEL_WIDTHS)).repeat(_EMBEDDING_DIM)[
    :, None
] < np.repeat(_KERNEL_WIDTHS, _FILTERS_PER_WIDTH)


class ByteNetwork(NamedTuple):
    """The network parameters. Input windows are byte arrays of shape ``(batch_size, WINDOW_BYTES)``."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        _, feature_maps = self._convolve(_patches(windows))
        return self._classify(feature_maps.max(axis=0))[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss. It flows only through each filter's argmax position."""
        patches = _patches(windows)
        batch_idx = np.arange(len(windows))
        inputs, feature_maps = self._convolve(patches)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[batch_idx, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        max_idx = feature_maps.argmax(axis=0), batch_idx[:, None]
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        grad_embedding = np.stack(
            [np.bincount(patches[max_idx].ravel(), col, 256) for col in grad_inputs.T],
            axis=1,
        )
        grad_filters = (
            np.einsum("wfi,wf->if", inputs[max_idx], grad_pooled) * _KERNEL_MASK
        )
        return ByteNetwork(
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, patches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return inputs.reshape(*patches.shape[:2], -1), (inputs @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _patches(windows: np.ndarray) -> np.ndarray:
    """Extract convolution patches, indexed by position, window and kernel offset.

    Position is the leading axis so that pooling reduces over whole rows.
    """
    padded = np.pad(
        windows.T, ((0, max(_KERNEL_WIDTHS) - 1), (0, 0)), constant_values=PADDING_BYTE
    )
    return np.stack(
        [
            padded[offset : offset + WINDOW_BYTES]
            for offset in range(max(_KERNEL_WIDTHS))
        ],
        axis=2,
    )


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    n_classes: int,
    steps: int,
    batch_size: int = 64,
    lr: float = 0.02,
) -> ByteNetwork:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero.

    The seed is fixed, so results are reproducible.
    """
    rng = np.random.default_rng(0)
    n_filters = _KERNEL_MASK.shape[1]
    initial_params = (
        rng.normal(0, 1, (256, _EMBEDDING_DIM)),
        rng.normal(0, 1, _KERNEL_MASK.shape)
        * _KERNEL_MASK
        / np.sqrt(_KERNEL_MASK.sum(axis=0)),
        np.zeros(n_filters),
        rng.normal(0, 0.01, (n_filters, n_classes)),
        np.zeros(n_classes),
    )
    network = ByteNetwork(*(param.astype(np.float32) for param in initial_params))
    moments = [np.zeros((2, *param.shape), np.float32) for param in network]
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(windows), size=batch_size)
        grads = network.gradient(windows[batch_idx], labels[batch_idx])
        step_lr = lr * (1 - (step - 1) / steps)
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            network, grads, moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            param -= (
                step_lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
    return network
