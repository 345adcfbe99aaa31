"""A small byte-level convolutional network for text classification.

The text is split into *blocks*, and a *chunk* is two adjacent blocks, so chunks overlap by half.
Convolution filters are applied at every byte and max-pooled per chunk. One hidden layer scores each
chunk, and the sigmoid of the mean chunk logit is the text's probability.
"""

import dataclasses

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.batches import Texts
from tallyhouse.llm.hashing import lengths_to_offsets, ranges
from tallyhouse.llm.optimizing import Adam

BLOCK_BYTES = 96
WIDTH = 4
CHUNK_BYTES = 2 * BLOCK_BYTES + WIDTH - 1
# Padding for positions past the end of a text. This byte never occurs in UTF-8.
_PADDING = 255
_CACHED_BLOCKS = 1_024


def chunk_counts(texts: Texts) -> np.ndarray:
    """Return the number of chunks per text. An empty text still has one."""
    return np.maximum(-(-texts.lengths() // BLOCK_BYTES) - 1, 1)


def extract_chunks(
    texts: Texts, counts: np.ndarray, block_indices: np.ndarray, size: int
) -> np.ndarray:
    """Extract ``counts`` padded rows of ``size`` bytes per text, starting at the given blocks."""
    starts = np.repeat(texts.offsets[:-1], counts) + block_indices * BLOCK_BYTES
    remaining = np.repeat(texts.offsets[1:] - 1, counts) - starts
    data = np.frombuffer(texts.data + bytes(BLOCK_BYTES + size), np.uint8)
    rows = sliding_window_view(data, size)[starts]
    short_rows = np.flatnonzero(remaining < size)
    rows[short_rows] = np.where(
        np.arange(size) < remaining[short_rows, None], rows[short_rows], _PADDING
    )
    return rows


@dataclasses.dataclass(frozen=True)
class ByteNetwork:
    """Weights of the convolution filters (by position and byte), hidden layer and output layer."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, filters: int, units: int
    ) -> "ByteNetwork":
        """Initialize random weights and a zeroed output layer that predicts 0.5 for every text."""
        weights = (
            rng.normal(-0.25, 0.3, (WIDTH, 256, filters)),
            rng.normal(0, filters**-0.5, (filters, units)),
            *map(np.zeros, (units, units, 1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict one probability per text, using all of its bytes."""
        counts = chunk_counts(texts)
        pooled = self._pool_blocks(
            extract_chunks(
                texts, counts + 1, ranges(0, counts + 1), BLOCK_BYTES + WIDTH - 1
            )
        )
        first_blocks = ranges(lengths_to_offsets(counts + 1)[:-1], counts)
        return self._judge(
            np.maximum(pooled[first_blocks], pooled[first_blocks + 1]), counts
        )[0]

    def fit(
        self,
        rng: np.random.Generator,
        chunks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        steps: int,
        texts_per_step: int = 48,
        chunks_per_text: int = 3,
    ) -> None:
        """Minimize cross-entropy with Adam. Text ``n`` spans ``counts[n]`` rows of ``chunks``."""
        optimizer = Adam(list(vars(self).values()))
        offsets = lengths_to_offsets(counts)
        for learning_rate in np.linspace(0.02, 0.001, steps):
            batch_indices = rng.integers(len(labels), size=texts_per_step)
            text_indices = np.repeat(batch_indices, chunks_per_text)
            batch_chunks = chunks[
                offsets[text_indices] + rng.integers(counts[text_indices])
            ]
            optimizer.step(
                self.gradients(batch_chunks, labels[batch_indices]), learning_rate
            )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy. All texts must have the same chunk count."""
        chunks_per_text = len(chunks) // len(labels)
        columns = chunks.T
        responses = self.filters[0].take(columns[: 2 * BLOCK_BYTES], axis=0)
        for offset in range(1, WIDTH):
            responses += self.filters[offset].take(
                columns[offset : offset + 2 * BLOCK_BYTES], axis=0
            )
        max_positions = responses.argmax(axis=0)
        pooled = np.take_along_axis(responses, max_positions[None], axis=0)[0]
        probabilities, activations = self._judge(
            pooled, np.full(len(labels), chunks_per_text)
        )

        grad_logits = np.repeat(probabilities - labels, chunks_per_text) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling routes the gradient only to the bytes in each filter's argmax window.
        grad_filters = np.zeros(self.filters.shape)
        filter_indices = np.arange(pooled.shape[1])
        for offset in range(WIDTH):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(grad_filters[offset], (input_bytes, filter_indices), grad_pooled)
        grad_output = [grad_logits @ activations, grad_logits.sum()]
        return [
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            *grad_output,
        ]

    def _pool_blocks(self, blocks: np.ndarray) -> np.ndarray:
        """Max-pool each filter over each block. Byte-pair tables halve the number of lookups."""
        tables = self.filters[0::2, :, None] + self.filters[1::2, None]
        tables = tables.reshape(WIDTH // 2, 2**16, -1)
        pooled = np.full((len(blocks), self.filters.shape[2]), -np.inf, np.float32)
        for start in range(0, len(blocks), _CACHED_BLOCKS):
            columns = blocks[start : start + _CACHED_BLOCKS].T.astype(
                np.intp, order="C"
            )
            pairs = columns[:-1] << 8 | columns[1:]
            maxima = pooled[start : start + _CACHED_BLOCKS]
            for position in range(BLOCK_BYTES):
                response = tables[0].take(pairs[position], axis=0)
                for table_index in range(1, len(tables)):
                    response += tables[table_index].take(
                        pairs[position + 2 * table_index], axis=0
                    )
                np.maximum(maxima, response, out=maxima)
        return pooled

    def _judge(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability from its ``counts`` chunks, and the hidden activations."""
        activations = np.maximum(
            pooled.astype(np.float64) @ self.hidden + self.hidden_bias, 0
        )
        mean_logits = (
            np.add.reduceat(activations @ self.output, lengths_to_offsets(counts)[:-1])
            / counts
        )
        return (1 + np.tanh((mean_logits + self.output_bias) / 2)) / 2, activations
