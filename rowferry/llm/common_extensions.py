"""Constant-time longest common extension (LCE) queries over a sampled suffix array.

Suffixes are sampled with a difference cover (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix
Array Construction and Checking", 2003): for any two positions, some shift smaller than the period
moves both to sampled positions. A query compares those few symbols directly, then uses a sparse
table for a range minimum query over the sample's longest common prefix (LCP) array.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_COVER_INDEX = np.array(
    [DIFFERENCE_COVER.index(i) if i in DIFFERENCE_COVER else -1 for i in range(PERIOD)]
)

# For each pair of residues, the smallest shift that moves both into the cover.
_SHIFT_IN_COVER = _COVER_INDEX[np.add.outer(range(PERIOD), range(PERIOD)) % PERIOD] >= 0
_SHIFT_TO_COVER = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER[None, :]).argmax(axis=2)


class CommonExtensionIndex:
    """An LCE index over non-negative 32-bit symbols that sorts about a fifth of the suffixes."""

    def __init__(self, symbols: np.ndarray) -> None:
        # Pad with unique negative sentinels so every comparison stops at the end of the input.
        n_periods = len(symbols) // PERIOD + 2
        sentinels = -np.arange(1, (n_periods + 1) * PERIOD - len(symbols) + 1)
        self._symbols = np.concatenate([symbols, sentinels]).astype(np.int32)
        positions = np.add.outer(
            np.arange(n_periods) * PERIOD, DIFFERENCE_COVER
        ).ravel()

        order, rank_levels = _sort_sampled_suffixes(
            sliding_window_view(self._symbols, PERIOD)[positions]
        )
        self._ranks = rank_levels[-1]
        left, right = order[:-1], order[1:]
        for level, ranks in reversed(list(enumerate(rank_levels[:-1]))):
            steps = (ranks[left] == ranks[right]) * (len(DIFFERENCE_COVER) << level)
            left, right = left + steps, right + steps
        tail_lengths = self._compare(
            positions[left], positions[right], np.full(len(left), PERIOD)
        )
        self._minima = _build_sparse_table(
            positions[left] - positions[order[:-1]] + tail_lengths
        )

    def lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions, up to the end of the input."""
        shifts = _SHIFT_TO_COVER[first % PERIOD, second % PERIOD]
        lengths = self._compare(first, second, shifts)
        pending = np.flatnonzero(lengths == shifts)
        first_ranks, second_ranks = (
            self._rank_at(pos[pending] + shifts[pending]) for pos in (first, second)
        )
        low = np.minimum(first_ranks, second_ranks)
        high = np.maximum(first_ranks, second_ranks)
        level = np.frexp(high - low)[1] - 1
        lengths[pending] += self._minima[level, [low, high - (1 << level)]].min(axis=0)
        return lengths

    def _rank_at(self, places: np.ndarray) -> np.ndarray:
        return self._ranks[
            places // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[places % PERIOD]
        ]

    def _compare(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count matching leading symbols by direct comparison, up to each pair's limit."""
        match_lengths = np.zeros(len(first), np.int64)
        active = np.arange(len(first))
        for offset in range(PERIOD):
            equal = (
                self._symbols[first[active] + offset]
                == self._symbols[second[active] + offset]
            )
            active = active[equal & (offset < limits[active])]
            match_lengths[active] = offset + 1
        return match_lengths


def _sort_sampled_suffixes(windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sampled suffixes' sort order and their ranks by the first 1, 2, 4, ... periods.

    Prefix doubling works because a sampled position plus a multiple of the period is also sampled.
    """
    keys = windows.view(f"S{windows.itemsize * PERIOD}").ravel()
    rank_levels = []
    while True:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        ranks = np.zeros(len(keys), np.int32)
        ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        offset = len(DIFFERENCE_COVER) << len(rank_levels)
        rank_levels.append(ranks)
        if ranks[order[-1]] == len(keys) - 1:
            return order, rank_levels
        keys = ranks.astype(np.int64) * len(keys)
        keys[:-offset] += ranks[offset:]


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table where entry ``[k, i]`` is ``min(values[i : i + 2**k])``."""
    table = np.zeros((len(values).bit_length(), len(values)), np.int32)
    table[0] = values
    for level, prev in enumerate(table[:-1]):
        np.minimum(
            prev[: -(1 << level)], prev[1 << level :], table[level + 1, : -(1 << level)]
        )
    return table
