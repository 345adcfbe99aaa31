"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction for one shard.

SA-IS follows Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array
construction" (2011), and the PLCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted
longest-common-prefix array" (2009).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.hashing import lengths_to_offsets, run_start_mask

_EMPTY_SLOT = -1
# Below this many consecutive filled slots, a scalar loop is faster than vectorized operations.
_MIN_VECTORIZED_SLOTS = 48
_LOOK_AHEAD = 512


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of an unsigned integer array's suffixes in lexicographic order."""
    if len(symbols) < 2:
        return np.arange(len(symbols))
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    is_lms[0] = False
    lms_positions = np.flatnonzero(is_lms)

    initial_order = _induced_sort(
        symbols,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
    )
    if len(lms_positions) < 2:
        return initial_order
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    lms_ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    if int(lms_ranks.max()) + 1 < len(lms_ranks):
        lms_order = build_suffix_array(lms_ranks)
    return _induced_sort(symbols, is_s_type, lms_positions[lms_order])


def build_plcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its suffix array predecessor, in text order."""
    size = len(symbols)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    # If two adjacent suffixes stay adjacent after dropping a shared first symbol, their LCP just
    # decreases by one. Only the remaining (irreducible) positions need comparing.
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessors) == 1) & (
        symbols[:-1] == symbols.take(predecessors[:-1], mode="clip")
    )
    positions = np.flatnonzero(~is_reducible)
    prev_positions = predecessors[positions]
    ends = np.zeros(size, np.int64)
    ends[positions] = positions + _common_prefix_lengths(
        symbols, positions, prev_positions, size - np.maximum(positions, prev_positions)
    )
    return np.maximum.accumulate(ends) - np.arange(size)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). The end of the text sorts first."""
    run_starts = np.flatnonzero(run_start_mask(symbols))
    run_symbols = symbols[run_starts]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], False),
        np.diff(run_starts, append=len(symbols)),
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    starts = lms_positions[lms_order]
    # The last substring extends to the end of the text and is always unique.
    lengths = np.append(np.diff(lms_positions) + 1, 0)[lms_order]
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1])
    lcp = _common_prefix_lengths(
        symbols, starts[candidates], starts[candidates + 1], lengths[candidates]
    )
    is_new = np.ones(len(lms_order), bool)
    is_new[candidates + 1] = lcp < lengths[candidates]
    sorted_ranks = np.cumsum(is_new) - 1
    lms_ranks = np.empty(len(lms_order), np.min_scalar_type(sorted_ranks[-1]))
    lms_ranks[lms_order] = sorted_ranks
    return lms_ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the given order of LMS suffixes, in two sweeps."""
    bucket_sizes = np.bincount(symbols)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    s_type_counts = np.bincount(symbols[is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.stack(
        [bucket_sizes - s_type_counts, s_type_counts], axis=1
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    # Suffix 0 has no predecessor and induces nothing, so it doubles as an unused-slot marker.
    slots = is_s_slot.astype(np.int64) + _EMPTY_SLOT
    lms_buckets = symbols[lms_suffixes]
    cumulative_lms_counts = np.cumsum(
        np.bincount(lms_buckets, minlength=len(bucket_sizes))
    )
    slots[
        (bucket_offsets[1:] - cumulative_lms_counts)[lms_buckets]
        + np.arange(len(lms_suffixes))
    ] = lms_suffixes
    # The empty suffix sorts first, and induces the one before it.
    heads = bucket_offsets[:-1].copy()
    slots[heads[symbols[-1]]] = len(symbols) - 1
    heads[symbols[-1]] += 1
    _sweep(slots, symbols, np.append(False, ~is_s_type[:-1]), heads)

    reversed_slots = np.where(is_s_slot, _EMPTY_SLOT, slots)[::-1].copy()
    _sweep(
        reversed_slots,
        symbols,
        np.append(False, is_s_type[:-1]),
        len(symbols) - bucket_offsets[1:],
    )
    return reversed_slots[::-1].copy()


def _sweep(
    slots: np.ndarray, symbols: np.ndarray, induces: np.ndarray, heads: np.ndarray
) -> None:
    """Scan the slots in order, and write each inducing suffix's predecessor to its bucket's head.

    All slots before the next empty one are final, so they are processed as one vectorized batch.
    """
    views = [memoryview(array) for array in (slots, symbols, induces, heads)]
    indices = np.arange(len(slots))
    cursor, max_batch_size = 0, _LOOK_AHEAD
    while cursor < len(slots):
        batch = slots[cursor : cursor + max_batch_size]
        if batch[min_idx := batch.argmin()] == _EMPTY_SLOT:
            batch = batch[:min_idx]
        if len(batch) < _MIN_VECTORIZED_SLOTS:
            _sweep_scalar(*views, cursor, cursor + 2 * _MIN_VECTORIZED_SLOTS)
            cursor += 2 * _MIN_VECTORIZED_SLOTS
            continue
        cursor = cursor + len(batch)
        max_batch_size = min(2 * len(batch) + _LOOK_AHEAD, 2**15)
        induced = batch.compress(induces.take(batch)) - 1
        buckets = symbols.take(induced)
        order = buckets.argsort(kind="stable")
        buckets = buckets.take(order).astype(np.int64)
        positions = indices[: len(order)]
        targets = (
            heads.take(buckets)
            + positions
            - np.maximum.accumulate(positions * run_start_mask(buckets))
        )
        slots[targets] = induced.take(order)
        heads[buckets] = targets + 1


def _sweep_scalar(
    slots: memoryview,
    symbols: memoryview,
    induces: memoryview,
    heads: memoryview,
    *span: int,
) -> None:
    for suffix in slots[slice(*span)]:
        if induces[suffix]:
            bucket = symbols[suffix - 1]
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, capped at that pair's limit."""
    padded = np.pad(symbols, (0, len(symbols) + 8))
    lengths = np.zeros(len(left), np.int64)
    pending, offset = np.flatnonzero(limits), 0
    while len(pending):
        width = offset + 8
        windows = sliding_window_view(padded, width)[offset:]
        mismatches = windows[left[pending]] != windows[right[pending]]
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lengths[pending] = offset + np.where(has_mismatch, first_mismatch, width)
        offset += width
        pending = pending[~has_mismatch & (limits[pending] > offset)]
    return np.minimum(lengths, limits)
