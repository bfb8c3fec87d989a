"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one flat array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each row. Empty rows sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous chunks whose size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). ``roots`` maps each row to its set's smallest member."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def approximate_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers by as many leading bits as fit in 64 bits alongside an index.

    NumPy's sort is several times faster than argsort, so each index is packed into the low bits.
    """
    index_bits = len(values).bit_length()
    packed = values.astype(np.uint64)
    packed >>= max(0, int(packed.max(initial=0)).bit_length() + index_bits - 64)
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def argsort_with_run_starts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort of non-negative integers and the start of each equal-value run."""
    order = approximate_argsort(values)
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        permutation = np.argsort(sorted_values, kind="stable")
        order = order[permutation]
        sorted_values = sorted_values[permutation]
    is_start = np.ones(len(values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return order, np.flatnonzero(is_start)
