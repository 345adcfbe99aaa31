"""A linear-chain conditional random field (CRF), vectorized over a batch of sequences.

Based on Lafferty, McCallum and Pereira (2001). Emission scores have shape (n_labels, n_tokens).
Label 0 is the implicit start state of every sequence.
"""

import dataclasses
import itertools

import numpy as np

from tallyhouse.llm.hashing import lengths_to_offsets, ranges
from tallyhouse.llm.optimizing import Adam


@dataclasses.dataclass(frozen=True)
class Chains:
    """A packed sequence layout: tokens ordered by time step, then by descending sequence length.

    The sequences active at a step are a prefix of those at the previous step, which avoids padding.
    """

    tokens: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, lengths: np.ndarray) -> "Chains":
        """Build the packed layout for concatenated sequences of the given lengths."""
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        tokens = starts[ranges(0, n_active)] + np.repeat(
            np.arange(len(n_active)), n_active
        )
        offsets = lengths_to_offsets(n_active).tolist()
        return cls(tokens, list(itertools.starmap(slice, itertools.pairwise(offsets))))


def viterbi(chains: Chains, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the most likely labels for each sequence, in the original token order.

    ``scores`` must be in packed order and is modified in place.
    """
    if not chains.steps:
        return np.zeros(0, np.int8)
    scores[:, chains.steps[0]] += transitions[0][:, None]
    for prev_step, step in _adjacent_step_slices(chains):
        scores[:, step] += (scores[:, None, prev_step] + transitions[:, :, None]).max(
            axis=0
        )

    path = np.empty(scores.shape[1], np.int8)
    next_labels = path[:0]
    for step in reversed(chains.steps):
        step_scores = scores[:, step]
        step_scores[:, : len(next_labels)] += transitions[:, next_labels]
        next_labels = path[step] = step_scores.argmax(axis=0)
    labels = np.empty_like(path)
    labels[chains.tokens] = path
    return labels


def compute_marginals(
    chains: Chains, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with forward-backward."""
    emissions = np.exp(scores - scores.max(axis=0))
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    first_step = chains.steps[0]
    forward[:, first_step] *= exp_transitions[0][:, None]
    forward[:, first_step] /= forward[:, first_step].sum(axis=0)
    for prev_step, step in _adjacent_step_slices(chains):
        forward[:, step] *= exp_transitions.T @ forward[:, prev_step]
        scale = forward[:, step].sum(axis=0)
        forward[:, step] /= scale
        emissions[:, step] /= scale

    backward = np.ones_like(forward)
    expected_counts = np.zeros_like(exp_transitions)
    for prev_step, step in reversed(_adjacent_step_slices(chains)):
        message = emissions[:, step] * backward[:, step]
        backward[:, prev_step] = exp_transitions @ message
        expected_counts += forward[:, prev_step] @ message.T
    marginals = forward * backward
    expected_counts = expected_counts * exp_transitions
    expected_counts[0] += marginals[:, first_step].sum(axis=1)
    return marginals, expected_counts


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    iterations: int = 60,
    l2_penalty: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the CRF by maximizing the L2-regularized log-likelihood.

    ``features`` has one row of feature indices per token. Returns the emission weights, indexed by
    (label, feature), and the transition weights, indexed by (previous label, next label).
    """
    chains = Chains.of(lengths)
    n_labels = labels.max() + 1
    weights = np.zeros((n_labels, features.max() + 1))
    transitions = np.zeros((n_labels, n_labels))
    prev_labels = np.where(ranges(0, lengths) == 0, 0, np.roll(labels, 1))
    observed = np.bincount(
        prev_labels * n_labels + labels, minlength=n_labels**2
    ).reshape(n_labels, n_labels)
    # Most tokens share a feature row with others, so sum the weights once per unique row.
    rows, inverse = np.unique(features[chains.tokens], axis=0, return_inverse=True)
    target_indices = labels[chains.tokens], np.arange(len(labels))

    optimizer = Adam([weights, transitions])
    for _ in range(iterations):
        scores = weights[:, rows].sum(axis=2).take(inverse, axis=1)
        errors, expected = compute_marginals(chains, scores, transitions)
        errors[target_indices] -= 1
        gradients = [
            np.bincount(
                rows.ravel(), np.repeat(np.bincount(inverse, error), rows.shape[1])
            )
            for error in errors
        ]
        optimizer.step(
            [
                gradients + l2_penalty * weights,
                expected - observed + l2_penalty * transitions,
            ],
            0.2,
        )
    return weights.astype(np.float32), transitions.astype(np.float32)


def _adjacent_step_slices(chains: Chains) -> list[tuple[slice, slice]]:
    """Return (previous, current) step slices, limited to the sequences active in both steps."""
    return [
        (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
        for prev_step, step in itertools.pairwise(chains.steps)
    ]
