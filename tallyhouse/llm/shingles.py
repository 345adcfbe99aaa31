"""Shingle sets, prefix filtering under several global orderings, and block Jaccard comparison."""

import dataclasses
import itertools
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import Texts
from tallyhouse.llm.hashing import (
    GOLDEN_GAMMA,
    search_sorted,
    hash_word_ngrams,
    run_start_mask,
)

# Shingle frequencies are stored in a table of 2**FREQUENCY_BITS one-byte slots.
FREQUENCY_BITS = 24
_MATRIX_COLUMNS = 4_096

ShingleSets = Sequence[np.ndarray]


@dataclasses.dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and number of token orderings used for prefix filtering."""

    shingle_words: int
    threshold: Fraction
    orders: int

    @property
    def margin(self) -> Fraction:
        """Extra length of indexed prefixes beyond the minimum, as a fraction of set size.

        The extended prefixes of two matching sets overlap by more than this fraction of either set.
        """
        return min(self.threshold, 1 - self.threshold) / 2

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Texts.of(texts).lowered().words()
        hashes, width = words.hashes(), self.shingle_words
        ngrams, sets = hash_word_ngrams(hashes, width), []
        for low, high in itertools.pairwise(words.bounds.tolist()):
            if high - low >= width:
                sorted_ngrams = np.sort(ngrams[low : high - width + 1])
                sets.append(sorted_ngrams[run_start_mask(sorted_ngrams)])
            else:
                sets.append(hash_word_ngrams(hashes[low:high], max(high - low, 1)))
        return sets

    def ranks(self, shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return the shingles' ranks, as one sorted row per ordering.

        Every ordering ranks rarer shingles first and breaks frequency ties with its own
        permutation. Nearly all shingles are tied.
        """
        levels = frequencies[frequency_slots(shingles)].astype(np.uint64) << 56
        factors = GOLDEN_GAMMA ** np.arange(1, self.orders + 1, dtype=np.uint64)
        return np.sort(levels | (factors[:, None] * shingles) >> 8)

    def prefixes(self, shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return the rank prefix per ordering, which every matching set's prefix must overlap."""
        length = prefix_length(len(shingles), self.threshold)
        return self.ranks(shingles, frequencies)[:, :length]

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the largest set size that matches a set of ``size`` given this ``overlap``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) // numerator - size

    def compare(
        self, left: ShingleSets, right: ShingleSets, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of the left-right pairs that meet the Jaccard threshold."""
        left_prefixes = [self.prefixes(shingles, frequencies) for shingles in left]
        right_prefixes = (
            left_prefixes
            if right is left
            else [self.prefixes(shingles, frequencies) for shingles in right]
        )
        is_match = np.ones((len(left), len(right)), bool)
        for order in range(self.orders):
            is_match &= (
                intersection_sizes(
                    [p[order] for p in left_prefixes],
                    [p[order] for p in right_prefixes],
                )
                > 0
            )
        rows = np.flatnonzero(is_match.any(axis=1))
        columns = np.flatnonzero(is_match.any(axis=0))
        if len(rows):
            left, right = [left[i] for i in rows], [right[i] for i in columns]
            max_sizes = self.largest_partner(
                _set_sizes(left)[:, None], intersection_sizes(left, right)
            )
            is_match[np.ix_(rows, columns)] &= _set_sizes(right) <= max_sizes
        return is_match


def prefix_length(size: int, min_overlap: Fraction) -> int:
    """Return the prefix filter length, ``size - ceil(size * min_overlap) + 1``."""
    return size + 1 + (-size * min_overlap.numerator) // min_overlap.denominator


def frequency_slots(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's slot in the frequency table."""
    return (shingles >> (64 - FREQUENCY_BITS)).view(np.int64)


def intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared tokens."""
    tokens_by_side = [np.concatenate(side) for side in (left, right)]
    left_tokens, right_tokens = map(np.sort, tokens_by_side)
    shared = left_tokens[
        run_start_mask(left_tokens) & (search_sorted(right_tokens, left_tokens) >= 0)
    ]
    entries = [
        (
            len(sets),
            np.repeat(np.arange(len(sets)), _set_sizes(sets)),
            search_sorted(shared, tokens),
        )
        for sets, tokens in zip((left, right), tokens_by_side, strict=True)
    ]
    result = np.zeros((len(left), len(right)), np.int64)
    for offset in range(0, len(shared), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(shared) - offset)
        matrices = []
        for height, rows, columns in entries:
            in_chunk = (columns >= offset) & (columns < offset + width)
            matrices.append(np.zeros((height, width), np.float32))
            matrices[-1][rows[in_chunk], columns[in_chunk] - offset] = 1
        result += (matrices[0] @ matrices[1].T).astype(np.int64)
    return result


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component.

    ``src`` and ``dst`` hold the endpoints of the undirected edges.
    """
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _set_sizes(sets: ShingleSets) -> np.ndarray:
    return np.array([len(tokens) for tokens in sets])
