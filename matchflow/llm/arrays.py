"""NumPy utilities for vectorized processing of text batches."""

import sys
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_CACHED_POWERS = 2**18
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


class CodePointBatch:
    """A batch of texts as a flat code point array. Text ``n`` starts at ``offsets[n]`` and is followed by a newline."""

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be sorted ascending."""
        return offsets_to_segment_ids(np.searchsorted(positions, self.offsets))


@cache
def character_table(value_of: Callable[[str], int], dtype: type) -> np.ndarray:
    """Build a lookup table, indexed by code point, by applying ``value_of`` to every Unicode character."""
    return np.fromiter(
        map(value_of, map(chr, range(sys.maxunicode + 1))), dtype, sys.maxunicode + 1
    )


class RollingHash:
    """Constant-time Karp-Rabin hashes for any slice of ``values``. Equal slices have the same hash at any offset."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self._sums[1:])
        self._shifts = _powers(_INVERSE_BASE, len(values))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        )

    def windows(self, window_size: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``window_size`` values."""
        num_windows = max(len(self._sums) - window_size, 0)
        return mix_hashes(
            (self._sums[window_size:] - self._sums[:num_windows])
            * self._shifts[:num_windows]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return (
        _cached_powers(base)[:count]
        if count <= _CACHED_POWERS
        else np.full(count, base, np.uint64).cumprod()
    )


@cache
def _cached_powers(base: int) -> np.ndarray:
    return np.full(_CACHED_POWERS, base, np.uint64).cumprod()


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each 64-bit value so that every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array described by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``sorted_array``, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def count_bits(masks: np.ndarray, group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Count set bits in the byte rows of ``masks`` by group and bit position, least significant bit first."""
    bin_offsets = group_ids * 256
    histograms = (
        np.bincount(bin_offsets + column, minlength=256 * num_groups).reshape(-1, 256)
        for column in masks.T
    )
    return np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
