"""Sort one bucket of suffixes using a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only suffixes that start at a residue in the cover (7 of every 32) are ranked by prefix doubling. For any two other
suffixes, a small common shift moves both to sampled positions. If their first ``PERIOD`` bytes are equal, a single
comparison of two sample ranks therefore replaces a long scan of the remaining bytes.
"""

from typing import NamedTuple

import numpy as np

# Every residue modulo PERIOD is the difference of two members of COVER.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

MIN_DEPTH = 2 * PERIOD

_WORD_BYTES = 8


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the eight bytes starting at position ``i``, as a little-endian uint64."""
    return np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=(1,))


class SortedSuffixes(NamedTuple):
    """Suffix start positions in sorted order, with flags marking the start of each equivalence class."""

    positions: np.ndarray
    opens_class: np.ndarray

    def tied(self) -> np.ndarray:
        """Return the sort-order indices of suffixes that are tied with a neighbour."""
        return np.flatnonzero(~(self.opens_class & np.roll(self.opens_class, -1)))

    def refine(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the equivalence classes at ``indices`` by ``keys`` and return the indices in classes that split."""
        is_class_start = self.opens_class[indices]
        class_ids = np.cumsum(is_class_start)
        is_split = np.zeros(len(indices) + 1, bool)
        is_split[class_ids[(keys != np.roll(keys, 1)) & ~is_class_start]] = True
        needs_sort = is_split[class_ids]
        indices = indices[needs_sort]
        keys = keys[needs_sort]
        order = np.lexsort((keys, class_ids[needs_sort]))
        self.positions[indices] = self.positions[indices[order]]
        self.opens_class[indices] |= keys[order] != np.roll(keys[order], 1)
        return indices


def _sort_by_first_period(words: np.ndarray, positions: np.ndarray) -> SortedSuffixes:
    suffixes = SortedSuffixes(positions.copy(), np.arange(len(positions)) == 0)
    for offset in range(0, PERIOD, _WORD_BYTES):
        indices = suffixes.tied()
        suffixes.refine(indices, words[suffixes.positions[indices] + offset].byteswap())
    return suffixes


class _CoverSample:
    """Ranks of the sampled suffixes by their first ``depth`` bytes. ``depth`` must be a multiple of the period."""

    def __init__(self, words: np.ndarray, n_bytes: int, depth: int) -> None:
        residues = np.arange(PERIOD)
        self._slots = np.searchsorted(COVER, residues)
        is_sampled = np.isin((residues[:, None] + residues) % PERIOD, COVER)
        self._shifts = (is_sampled[:, None] & is_sampled).argmax(axis=2)

        positions = (np.arange(0, n_bytes, PERIOD)[:, None] + COVER).ravel()
        sample = _sort_by_first_period(words, positions[positions + PERIOD <= n_bytes])
        self._ranks = np.empty(len(sample.positions), np.int32)
        sorted_depth = PERIOD
        while True:
            self._ranks[self._index(sample.positions)] = np.cumsum(sample.opens_class)
            if sorted_depth == depth:
                break
            step = min(sorted_depth, depth - sorted_depth)
            indices = sample.tied()
            sample.refine(indices, self._rank(sample.positions[indices] + step))
            sorted_depth += step

    def _index(self, positions: np.ndarray) -> np.ndarray:
        return positions // PERIOD * len(COVER) + self._slots[positions & (PERIOD - 1)]

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        # Out-of-bounds samples get an arbitrary rank, which is never used for a full-depth suffix.
        return self._ranks.take(self._index(positions), mode="clip")

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 for suffixes with an equal first period; 0 means at least ``depth`` bytes match."""
        shift = self._shifts[left & (PERIOD - 1), right & (PERIOD - 1)]
        return np.sign(self._rank(left + shift) - self._rank(right + shift)).astype(
            np.int8
        )


def sort_suffixes(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> SortedSuffixes:
    """Sort the suffixes at ``positions`` by their first ``depth`` bytes, which must all lie within ``data``."""
    words = sliding_uint64_view(data)
    sampled_depth = (depth - PERIOD + 1) // PERIOD * PERIOD
    sample = _CoverSample(words, len(data), sampled_depth)

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        signs = sample.compare(left, right)
        for offset in (
            *range(sampled_depth, depth - _WORD_BYTES, _WORD_BYTES),
            depth - _WORD_BYTES,
        ):
            ties = np.flatnonzero((signs == 0) & (left != right))
            left_words = words[left[ties] + offset].byteswap()
            right_words = words[right[ties] + offset].byteswap()
            signs[ties] = (left_words > right_words).view(np.int8) - (
                left_words < right_words
            ).view(np.int8)
        return signs

    # Quicksort all tied classes at once, using the middle element of each as its pivot.
    suffixes = _sort_by_first_period(words, positions)
    indices = suffixes.tied()
    while len(indices):
        members = suffixes.positions[indices]
        starts = np.flatnonzero(suffixes.opens_class[indices])
        sizes = np.diff(starts, append=len(indices))
        indices = suffixes.refine(
            indices, compare(members, np.repeat(members[starts + sizes // 2], sizes))
        )
    return suffixes
