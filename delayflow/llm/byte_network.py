"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks that cover all of it. Each chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer to produce a logit. The text's probability is the sigmoid of the
mean logit of its chunks.

Bytes that repeat a recent sequence have a second learned vector added to their embedding. This lets the filters
detect repetition in general, without having to see every repeated word in training.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from delayflow.llm.arrays import enumerate_runs, flatten_bytes

CHUNK_BYTES = 120
FILTER_BYTES = 5
# Adjacent chunks overlap by more than the filter width, so no filter window is lost at a chunk boundary.
CHUNK_STRIDE = 112
EMBEDDING_SIZE = 8
NUM_FILTERS = 32
HIDDEN_UNITS = 24
# A byte counts as repeated if the 4-gram ending at it also occurs at most this many bytes earlier in its chunk.
REPEAT_WINDOW = 24

# Token IDs are laid out as the byte values, the padding token, then the byte values again for repeated bytes.
_PADDING_TOKEN = 256
REPEAT_TOKEN = _PADDING_TOKEN + 1
_CHUNKS_PER_BATCH = 256
_TEXTS_PER_STEP = 48
_CHUNKS_PER_TEXT_AND_STEP = 3
_LEARNING_RATE = 0.02


class Chunks:
    """Chunks of a text batch. Each text's last chunk is end-aligned; only texts shorter than a chunk are padded."""

    def __init__(self, texts: pa.Array):
        content, offsets = flatten_bytes(texts)
        self._windows = sliding_window_view(
            np.pad(content, (0, CHUNK_BYTES)), CHUNK_BYTES
        )
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._last_offsets = np.maximum(self._sizes - CHUNK_BYTES, 0)
        self.counts = -(-self._last_offsets // CHUNK_STRIDE) + 1

    def take(self, texts: np.ndarray, chunk_ids: np.ndarray) -> np.ndarray:
        """Return one row of token IDs for each (text index, chunk index) pair."""
        offsets = np.minimum(chunk_ids * CHUNK_STRIDE, self._last_offsets[texts])
        chunks = self._windows[self._starts[texts] + offsets]
        tokens = chunks + _find_repeats(chunks) * REPEAT_TOKEN
        tokens[np.arange(CHUNK_BYTES) >= self._sizes[texts, None]] = _PADDING_TOKEN
        return tokens


def _find_repeats(chunks: np.ndarray) -> np.ndarray:
    by_position = np.ascontiguousarray(chunks.T, np.uint32)
    ngrams = (
        by_position[:-3] << 24
        | by_position[1:-2] << 16
        | by_position[2:-1] << 8
        | by_position[3:]
    )
    is_repeat = np.zeros(by_position.shape, bool)
    for distance in range(1, REPEAT_WINDOW + 1):
        is_repeat[3 + distance :] |= ngrams[distance:] == ngrams[:-distance]
    return is_repeat.T


@dataclass(frozen=True, eq=False)
class ByteNetwork:
    embedding: np.ndarray
    repetition: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize a network with random weights and a zero output layer, so it predicts 0.5 for every text."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        params = (
            rng.normal(0, 0.5, (REPEAT_TOKEN, EMBEDDING_SIZE)),
            rng.normal(0, 1, EMBEDDING_SIZE),
            rng.normal(0, fan_in**-0.5, (fan_in, NUM_FILTERS)),
            np.full(NUM_FILTERS, -0.5),
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks = Chunks(texts)
        text_ids, chunk_ids = enumerate_runs(chunks.counts)
        logits = np.empty(len(text_ids))
        for start in range(0, len(text_ids), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            logits[batch] = self._head(
                self._responses(chunks.take(text_ids[batch], chunk_ids[batch])).max(
                    axis=0
                )
            )[-1]
        return _sigmoid(np.bincount(text_ids, logits, len(texts)) / chunks.counts)

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each parameter's mean log loss gradient. Requires the same number of consecutive chunks per label."""
        conv_output = self._responses(chunks)
        max_positions = conv_output.argmax(axis=0)
        pooled, hidden, logits = self._head(
            np.take_along_axis(conv_output, max_positions[None], axis=0)[0]
        )
        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        grad_logits = np.repeat(
            errors / len(chunks), len(chunks) // len(labels)
        ).astype(logits.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden**2)
        grad_max = (grad_hidden @ self.hidden.T) * (pooled > 0)

        # Max pooling backpropagates only through each filter's argmax window: sum by token, offset and filter.
        max_tokens = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            np.arange(len(chunks))[:, None], max_positions
        ]
        shape = (2 * REPEAT_TOKEN, FILTER_BYTES, NUM_FILTERS)
        indices = np.ravel_multi_index(
            (max_tokens, np.arange(FILTER_BYTES), np.arange(NUM_FILTERS)[:, None]),
            shape,
        )
        totals = np.bincount(
            indices.ravel(), np.repeat(grad_max.ravel(), FILTER_BYTES), np.prod(shape)
        ).reshape(shape)
        grad_tokens = np.tensordot(
            totals,
            self.filters.reshape(FILTER_BYTES, EMBEDDING_SIZE, NUM_FILTERS),
            ([1, 2], [0, 2]),
        )
        return (
            grad_tokens[:REPEAT_TOKEN] + grad_tokens[REPEAT_TOKEN:],
            grad_tokens[REPEAT_TOKEN:].sum(axis=0),
            (self._symbol_vectors().T @ totals.swapaxes(0, 1)).reshape(
                self.filters.shape
            ),
            grad_max.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _symbol_vectors(self) -> np.ndarray:
        return np.concatenate([self.embedding, self.embedding + self.repetition])

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (positions, chunks, filters)."""
        embedded = self._symbol_vectors().take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        return windows.swapaxes(0, 1) @ self.filters

    def _head(self, conv_max: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pooled = np.maximum(conv_max + self.filter_bias, 0)
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return pooled, hidden, hidden @ self.output + self.output_bias


def train_network(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam, using class-balanced sampling of texts and new random chunks from them at each step.

    The prior log odds are added to the output bias afterwards. With fewer than two classes, only the prior is learned.
    """
    rng = np.random.default_rng(seed)
    params = astuple(ByteNetwork.untrained(rng))
    network = ByteNetwork(*params)
    class_counts = np.bincount(labels, minlength=2)
    if class_counts.all():
        chunks = Chunks(texts)
        sample_probs = 0.5 / class_counts[labels]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.choice(len(labels), _TEXTS_PER_STEP, p=sample_probs)
            text_ids = np.repeat(batch, _CHUNKS_PER_TEXT_AND_STEP)
            gradients = network.gradients(
                chunks.take(text_ids, rng.integers(chunks.counts[text_ids])),
                labels[batch],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, gradient, first_moment, second_moment in zip(
                params, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    network.output_bias[0] += np.log((class_counts[1] + 1) / (class_counts[0] + 1))
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
