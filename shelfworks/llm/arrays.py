"""NumPy helpers for hashes and ragged arrays (variable-size groups stored contiguously)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on all input bits."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_bucket(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map each hash to a bucket by its high bits, preserving sort order."""
    return (hashes >> np.uint64(33)).view(np.int64) * num_buckets >> 31


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each group, or 0 for an empty group."""
    sums = np.zeros(len(sizes), dtype)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, group_offsets(sizes)[:-1][non_empty], dtype=dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, about twice as fast on uniformly distributed 64-bit values.

    A direct sort is cheaper than an argsort, so the indices are packed into the low bits. The
    result is nearly sorted, which makes the final exact sort cheap.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


class DistinctHashes(NamedTuple):
    """Sorted distinct hashes, their first-occurrence indices and the inverse indices."""

    values: np.ndarray
    first: np.ndarray
    codes: np.ndarray


def distinct(hashes: np.ndarray) -> DistinctHashes:
    order = argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    is_run_start = run_start_mask(sorted_hashes)
    codes = np.empty(len(hashes), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return DistinctHashes(sorted_hashes[is_run_start], order[is_run_start], codes)
