"""64-bit hashes of words and word sequences, and other array helpers for the inside of a task."""

import numpy as np
import pyarrow as pa
import xxhash

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_SLICE = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each ``data[start:end]``, taken eight bytes at a time."""
    lanes = _uint64_windows(data)
    lengths = ends - starts
    hashes = lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA
    longer = np.flatnonzero(lengths >= 8)
    for done in range(8, _LONG_SLICE, 8):
        left = lengths[longer] - done
        lane = lanes[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        hashes[longer] = mix64(hashes[longer]) ^ lane
        longer = longer[left > 8]
    for at in longer:
        hashes[at] = xxhash.xxh3_64_intdigest(data[starts[at] : ends[at]])
    return mix64(hashes)


def hash_byte_ngrams(data: bytes, width: int) -> np.ndarray:
    """The hash of the ``width`` bytes at each position where that many are left."""
    lanes = mix64(_uint64_windows(data) & _LOW_BYTE_MASKS[min(width, 8)])
    return _combine_hashes(
        lanes, [*range(0, width - 8, 8), max(width - 8, 0)], len(data) - width + 1
    )


def hash_word_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive word hashes."""
    return mix64(_combine_hashes(words, list(range(width)), len(words) - width + 1))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    heads = run_start_mask(values)
    values = values[heads]
    return values, np.diff(np.flatnonzero(np.append(heads, True)))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and each value's place among them."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return distinct[order], places.take(encoded.indices.to_numpy())


def search_sorted(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's place in an ascending array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    places = np.searchsorted(ordered, values)
    return np.where(ordered.take(places, mode="clip") == values, places, -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def _uint64_windows(data: bytes) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def _combine_hashes(parts: np.ndarray, offsets: list[int], count: int) -> np.ndarray:
    hashes = np.zeros(max(count, 0), np.uint64)
    for offset in offsets:
        hashes *= GOLDEN_GAMMA
        hashes += parts[offset : offset + len(hashes)]
    return hashes
