"""Find every word window that a text shares with a set of items, using sparse fingerprints.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum k-gram hash of each window. The
choice depends only on the window, so two texts that share a window select the same k-gram at the
same offset within it. Extending each hit word by word therefore finds all shared windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

from rowferry.llm.words import RaggedArray, ragged_arange, hash_ngrams, slice_by_weight

_MAX_HITS_PER_CHUNK = 1 << 18


def choose_ngram_length(window: int) -> int:
    """Choose k so that k-grams are rare but each window still contains several."""
    return (3 * window + 4) // 5


def compute_fingerprints(
    words: RaggedArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and word position of each k-gram that is a window minimum."""
    ngram_length = choose_ngram_length(window)
    ngrams = hash_ngrams(words, ngram_length)
    ngrams_per_window = window - ngram_length + 1
    # Windows that cross a text boundary only add fingerprints; extension rejects any false hits.
    padded = np.pad(ngrams.values, ngrams_per_window - 1)
    minima = _rolling_reduce(np.minimum, padded, ngrams_per_window)
    selected = np.flatnonzero(
        _rolling_reduce(np.maximum, minima, ngrams_per_window) == ngrams.values
    )
    text_ids = ngrams.owners[selected]
    is_long_enough = words.sizes[text_ids] >= window
    selected = selected[is_long_enough]
    text_ids = text_ids[is_long_enough]
    return ngrams.values[selected], text_ids, selected - ngrams.bounds[text_ids]


def iter_item_fingerprints(
    items: RaggedArray, window: int
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Yield each window length with its fingerprints. A short item counts as a single window."""
    window_lengths = np.minimum(items.sizes, window)
    for length in np.unique(window_lengths[window_lengths > 0]).tolist():
        hashes, item_ids, positions = compute_fingerprints(items, length)
        mask = window_lengths[item_ids] == length
        yield length, (hashes[mask], item_ids[mask], positions[mask])


@dataclass(frozen=True)
class FingerprintIndex:
    """Tokenized items and their sorted fingerprints, keyed by window length."""

    items: RaggedArray
    by_window: dict[int, tuple[np.ndarray, ...]]

    @classmethod
    def build(cls, items: RaggedArray, window: int) -> FingerprintIndex:
        """Build an index over windows of ``window`` words."""
        by_window = {}
        for length, (hashes, item_ids, positions) in iter_item_fingerprints(
            items, window
        ):
            order = np.argsort(hashes)
            by_window[length] = hashes[order], item_ids[order], positions[order]
        return cls(items, by_window)

    def shared_spans(self, words: RaggedArray) -> np.ndarray:
        """Return the word spans covered by shared windows as sorted (text, item, start, end) rows."""
        spans = [np.empty((0, 4), np.int64)]
        for window, (item_hashes, item_ids, item_positions) in self.by_window.items():
            hashes, text_ids, positions = compute_fingerprints(words, window)
            first_hit = np.searchsorted(item_hashes, hashes)
            matched = np.flatnonzero(item_hashes.take(first_hit, mode="clip") == hashes)
            n_hits = (
                np.searchsorted(item_hashes, hashes[matched], "right")
                - first_hit[matched]
            )
            for chunk in slice_by_weight(n_hits, _MAX_HITS_PER_CHUNK):
                query_idx = np.repeat(matched[chunk], n_hits[chunk])
                entry_idx = first_hit[query_idx] + ragged_arange(n_hits[chunk])
                hits = (
                    text_ids[query_idx],
                    positions[query_idx],
                    item_ids[entry_idx],
                    item_positions[entry_idx],
                )
                spans.append(_merge_spans(self._extend(words, window, *hits)))
        return _merge_spans(np.concatenate(spans))

    def _extend(
        self,
        words: RaggedArray,
        window: int,
        text_ids: np.ndarray,
        places: np.ndarray,
        item_ids: np.ndarray,
        item_positions: np.ndarray,
    ) -> np.ndarray:
        """Extend hits up to one window each way and keep spans of at least ``window`` words."""
        text_offsets = words.bounds[text_ids] + places
        item_offsets = self.items.bounds[item_ids] + item_positions

        def count_matching_words(offsets: range, max_lengths: np.ndarray) -> np.ndarray:
            lengths = np.zeros(len(text_offsets), np.int64)
            active = np.arange(len(text_offsets))
            for step, offset in enumerate(offsets):
                active = active[max_lengths[active] > step]
                text_words = words.values[text_offsets[active] + offset]
                active = active[
                    text_words == self.items.values[item_offsets[active] + offset]
                ]
                lengths[active] += 1
            return lengths

        max_after = np.minimum(
            words.sizes[text_ids] - places, self.items.sizes[item_ids] - item_positions
        )
        n_after = count_matching_words(range(window), max_after)
        n_before = count_matching_words(
            range(-1, -window, -1), np.minimum(places, item_positions)
        )
        spans = np.column_stack(
            [text_ids, item_ids, places - n_before, places + n_after]
        )
        return spans[n_before + n_after >= window]


def _rolling_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    n_windows = len(values) - width + 1
    return reduce(
        ufunc, (values[offset : offset + n_windows] for offset in range(width))
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each (text, item) pair."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort(spans.T[::-1])]
    is_new_pair = np.diff(spans[:, :2], axis=0, prepend=-1).any(axis=1)
    pair_offsets = np.cumsum(is_new_pair) * (spans[:, 3].max() + 1)
    max_ends = np.maximum.accumulate(spans[:, 3] + pair_offsets)
    group_starts = np.flatnonzero(
        spans[:, 2] + pair_offsets > np.concatenate([[0], max_ends[:-1]])
    )
    return np.column_stack(
        [spans[group_starts, :3], np.maximum.reduceat(spans[:, 3], group_starts)]
    )
