"""A small byte-level convolutional text classifier and its training loop, in NumPy.

Each text is split into overlapping chunks, which pass through a convolution, max pooling and a
hidden layer. The hidden activations are mean- and max-pooled across chunks to produce one
probability, so both document-wide and local defects affect the score.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stationml.llm.arrays import sizes_to_offsets, positions_within_runs

CHUNK_BYTES = 256
FILTER_BYTES = 4
N_FILTERS = 32
N_HIDDEN = 16

_OVERLAP = 16
_PADDING = 256  # Padding symbol for texts shorter than one chunk
_CHUNKS_PER_BATCH = 16  # Small enough for the activations to fit in the CPU cache


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks as rows and the count per text. A text's last chunk aligns with its end."""
    lengths = np.array([len(text) for text in texts])
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    stride = CHUNK_BYTES - _OVERLAP
    counts = -(-last_starts // stride) + 1
    starts = np.minimum(
        positions_within_runs(counts) * stride, np.repeat(last_starts, counts)
    )
    data = np.frombuffer(b"".join([*texts, bytes(CHUNK_BYTES)]), np.uint8)
    windows = sliding_window_view(data, CHUNK_BYTES)
    chunks = windows[starts + np.repeat(sizes_to_offsets(lengths)[:-1], counts)].astype(
        np.uint16
    )
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(lengths, counts)[:, None]] = _PADDING
    return chunks, counts


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[i, b]`` holds each filter's weight for byte b at offset i."""

    filters: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, prior: float) -> "ByteNetwork":
        """Initialise random filters and an output layer that predicts ``prior`` for every text."""
        weights = (
            rng.normal(0, 0.3, (FILTER_BYTES, _PADDING + 1, N_FILTERS)),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(2 * N_HIDDEN),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each full text."""
        chunks, counts = chunk_texts(texts)
        return self._combine(
            self.strongest_responses(chunks).astype(np.float64), counts
        )[-1]

    def strongest_responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the max-pooled convolution output, one value per chunk and filter."""
        batches = np.split(
            chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH)
        )
        return np.concatenate([self._responses(batch).max(axis=0) for batch in batches])

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        activations = self._responses(chunks)
        pooled = activations.max(axis=0)
        hidden, text_features, probabilities = self._combine(pooled, counts)

        d_logits = (probabilities - labels) / len(labels)
        d_mean, d_max = np.hsplit(
            np.repeat(np.outer(d_logits, self.output_weights), counts, 0), 2
        )
        is_max = hidden == np.repeat(text_features[:, N_HIDDEN:], counts, axis=0)
        d_max *= is_max / np.repeat(
            np.add.reduceat(is_max, sizes_to_offsets(counts)[:-1]), counts, 0
        )
        d_hidden = (d_mean / np.repeat(counts, counts)[:, None] + d_max) * (
            1 - hidden**2
        )
        d_pooled = d_hidden @ self.hidden_weights.T

        # Max pooling passes gradient only to the bytes in each filter's argmax window.
        d_filters = np.zeros_like(self.filters)
        max_positions = (activations == pooled).argmax(axis=0)
        for offset, d_offset_weights in enumerate(d_filters):
            symbols = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(d_offset_weights, (symbols, np.arange(N_FILTERS)), d_pooled)
        d_output = (d_logits @ text_features, d_logits.sum(keepdims=True))
        return ByteNetwork(
            d_filters, pooled.T @ d_hidden, d_hidden.sum(axis=0), *d_output
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution activations, indexed by position, chunk and filter."""
        symbols = chunks.T
        n_positions = CHUNK_BYTES - FILTER_BYTES + 1
        activations = self.filters[0].take(symbols[:n_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += self.filters[offset].take(
                symbols[offset : offset + n_positions], axis=0
            )
        return activations

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return hidden activations per chunk, their mean and max per text, and probabilities."""
        hidden = np.tanh(pooled @ self.hidden_weights + self.hidden_bias)
        text_starts = sizes_to_offsets(counts)[:-1]
        means = np.add.reduceat(hidden, text_starts) / counts[:, None]
        text_features = np.hstack([means, np.maximum.reduceat(hidden, text_starts)])
        logits = text_features @ self.output_weights + self.output_bias
        return hidden, text_features, (1 + np.tanh(logits / 2)) / 2


def train_network(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    seed: int,
    steps: int = 500,
    batch_size: int = 16,
    learning_rate: float = 0.02,
    weight_decay: float = 0.1,
) -> ByteNetwork:
    """Train a network on chunked texts with Adam. Training is skipped unless both labels occur."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng, (labels.sum() + 1) / (len(labels) + 2))
    if len(set(labels)) < 2:
        return network
    # Centre the initial pooled activations on zero, where the hidden units learn fastest.
    network.filters[0] -= network.strongest_responses(
        np.concatenate(examples[:64])
    ).mean(axis=0)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=batch_size)
        chunks = [examples[i] for i in batch_indices]
        counts = np.array([len(text_chunks) for text_chunks in chunks])
        grads = network.gradients(np.concatenate(chunks), counts, labels[batch_indices])
        step_size = learning_rate * (1 - (step - 1) / steps)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            denominator = np.sqrt(v / (1 - 0.999**step)) + 1e-4
            weights -= step_size * (
                m / (1 - 0.9**step) / denominator + weight_decay * weights
            )
    return network
