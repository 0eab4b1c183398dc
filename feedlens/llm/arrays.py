"""NumPy helpers that operate on a batch's words as one flattened array."""

from collections.abc import Callable, Sequence
from itertools import repeat

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers with good bit dispersion: the golden ratio constant and a SplitMix64 constant.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def hash_words(words: Sequence[bytes], seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across machines."""
    return np.fromiter(
        map(xxh3_64_intdigest, words, repeat(seed)), np.uint64, len(words)
    )


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    combined = left * _GOLDEN_GAMMA + right
    return (combined ^ (combined >> np.uint64(32))) * _SPLITMIX_MULTIPLIER


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each window of ``width`` values in about log2(width) passes; operands may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges of ``counts[i]`` integers from ``starts[i]`` into (range indices, values)."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts + counts - np.cumsum(counts), counts
    )


def window_indices(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start of each ``width``-word window that fits within one text."""
    return expand_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of rows that are equal in all ``columns``."""
    n_rows = len(columns[0])
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    bounds = (
        np.r_[0, np.flatnonzero(is_boundary) + 1, n_rows]
        if n_rows
        else np.zeros(1, int)
    )
    return bounds[:-1], bounds[1:]
