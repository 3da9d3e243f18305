"""Detect and collapse periodic runs of words, such as repetition loops in model output.

A run of period q is long enough that it must cover a point on a grid whose spacing grows with q.
The grids have about n log n points in total. At each point, forward and backward longest common
extension (LCE) queries against the position q words later give the extent of the run. Short periods
are processed first, and points well inside a known run are skipped, so a long repetition costs
little more than ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import column
from rowferry.llm.common_extensions import CommonExtensionIndex
from rowferry.llm.rows import pack, unpack
from rowferry.llm.words import (
    sizes_to_offsets,
    ragged_arange,
    slice_by_weight,
    text_chunks,
)

_POINTS_AT_ONCE = 1 << 18
_RESULT_COLUMNS = ["n_words", "runs", "collapsed"]
_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


class _Runs(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


def mark_runs(
    docs: DataFrame,
    *,
    min_words: int = 24,
    min_repeats: int = 3,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns, replacing any with the same names.

    Words are split on ASCII whitespace and compared exactly. A run is a periodic span that cannot
    be extended in either direction, with a ``length`` of at least ``min_words`` words and
    ``min_repeats`` periods. Each is reported with its smallest ``period``. Runs may overlap, and are
    sorted by 0-based ``start``, then by period. The collapsed text drops every word that lies past
    the first period of any run and joins the rest with single spaces.

    A null or blank text has no runs and collapses to an empty string. Each text is searched in full
    regardless of length, using about 200 bytes per word. Duplicate rows get identical results, empty
    input gives empty output, and no shuffle is required.
    """
    if min_repeats < 2:
        raise ValueError("a run needs at least two repeats")

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            find_runs_in_texts(texts, min_words, min_repeats)
            for texts in text_chunks(batches)
        )

    # Mark the UDF nondeterministic, or Spark would inline and re-run it in each filter on its result.
    packed = pack(docs, found=find_runs_udf.asNondeterministic()(column(text_column)))
    return unpack(packed, **{name: F.col("found")[name] for name in _RESULT_COLUMNS})


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repeats (the first if tied), or null if there are no runs."""

    def select_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), select_more_repeated)


def find_runs_in_texts(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.StructArray:
    """Compute the ``mark_runs`` output columns for a batch of texts, using one shared index."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    words = parts.flatten().filter(is_word)
    word_offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
    sizes = np.diff(word_offsets)
    encoded = words.dictionary_encode()

    # Append a unique sentinel to each text so that runs cannot cross text boundaries.
    sentinels = len(encoded.dictionary) + np.arange(len(texts))
    symbols = np.insert(encoded.indices.to_numpy(), word_offsets[1:], sentinels)
    text_offsets = word_offsets + np.arange(len(word_offsets))
    starts, ends, periods = _find_runs(
        symbols, text_offsets[:-1], sizes, min_words, min_repeats
    )
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    fields = [starts - text_offsets[text_indices], ends - starts, periods]
    runs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)

    start_counts = np.bincount(
        starts + periods - text_indices, minlength=len(words) + 1
    )
    end_counts = np.bincount(ends - text_indices, minlength=len(words) + 1)
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    collapsed_words = pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[word_offsets], words.filter(keep_mask)
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes),
            pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), runs),
            pc.binary_join(collapsed_words, pa.scalar(" ", words.type)),
        ],
        _RESULT_COLUMNS,
    )


def _find_runs(
    symbols: np.ndarray,
    text_offsets: np.ndarray,
    sizes: np.ndarray,
    min_words: int,
    min_repeats: int,
) -> _Runs:
    forward_lce = CommonExtensionIndex(symbols)
    backward_lce = CommonExtensionIndex(symbols[::-1])

    # One grid per text and period. In a run, at least `spacing` consecutive words recur a period later.
    n_periods = np.where(sizes >= min_words, sizes // min_repeats, 0)
    period = ragged_arange(n_periods) + 1
    spacing = np.maximum(min_words, min_repeats * period) - period
    origin = np.repeat(text_offsets, n_periods)
    n_points = (np.repeat(sizes, n_periods) - period) // spacing

    runs = _Runs(*np.zeros((3, 0), np.int64))
    for batch in slice_by_weight(n_points, _POINTS_AT_ONCE):
        grid = np.repeat(np.arange(batch.start, batch.stop), n_points[batch])
        positions = (
            origin[grid] + (ragged_arange(n_points[batch]) + 1) * spacing[grid] - 1
        )
        shifted = positions + period[grid]
        candidates = np.flatnonzero(symbols[positions] == symbols[shifted])
        candidates = candidates[
            ~_is_inside_known_run(runs, positions[candidates], shifted[candidates])
        ]
        grid, positions, shifted = (
            grid[candidates],
            positions[candidates],
            shifted[candidates],
        )
        forward_lengths = forward_lce.lengths(positions, shifted)
        backward_lengths = backward_lce.lengths(
            len(symbols) - positions, len(symbols) - shifted
        )
        is_run = forward_lengths + backward_lengths >= spacing[grid]
        new_runs = (
            field[is_run]
            for field in (
                positions - backward_lengths,
                shifted + forward_lengths,
                period[grid],
            )
        )
        runs = _deduplicate_runs(*map(np.append, runs, new_runs))
    order = np.lexsort((runs.periods, runs.starts))
    return _Runs(*(field[order] for field in runs))


def _is_inside_known_run(
    runs: _Runs, first_positions: np.ndarray, last_positions: np.ndarray
) -> np.ndarray:
    """Return whether each span lies inside a known run, with a one-period margin on both sides.

    Such a span cannot produce a new run: by the Fine-Wilf theorem, the overlap of two runs is
    shorter than the sum of their periods.
    """
    inner_starts = np.append(-1, runs.starts + runs.periods)
    order = np.argsort(inner_starts)
    max_inner_ends = np.maximum.accumulate(
        np.append(0, runs.ends - runs.periods)[order]
    )
    return (
        last_positions
        < max_inner_ends[
            np.searchsorted(inner_starts[order], first_positions, "right") - 1
        ]
    )


def _deduplicate_runs(
    starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> _Runs:
    """Keep the smallest period for each span, since multiples of a period yield the same span."""
    order = np.lexsort((periods, ends, starts))
    is_first = (np.diff(starts[order], prepend=-1) != 0) | (
        np.diff(ends[order], prepend=-1) != 0
    )
    return _Runs(*(field[order[is_first]] for field in (starts, ends, periods)))
