"""An exact edit-distance similarity join that uses blocking to avoid a cross join.

If a string is split into k + 2 segments, k edits leave at least two of them unchanged. Each right
string is therefore indexed by every pair of its segments, and each left string probes the index
with the substrings at every position such a pair could have shifted to (based on Li et al.,
"Pass-Join", 2011). Only strings that share a block are compared.

Oversized blocks, where many right strings share a segment pair (e.g. names with a common suffix),
are split before comparison. The shared segments are removed from both sides, and the remainders,
which must still be within k edits, are blocked again until every block is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import constant_array, integer_divide
from rowferry.operators.frames import union_all
from rowferry.operators.joins import lookup_join
from rowferry.storage import store


class _Probe(NamedTuple):
    """The indexes and shifts of two unchanged segments, and the change in string length."""

    first: int
    second: int
    first_shift: int = 0
    second_shift: int = 0
    growth: int = 0


def find_similar_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    max_distance: int,
    max_block_size: int = 100,
) -> DataFrame:
    """Find all distinct pairs of ``text`` values within Levenshtein distance ``max_distance``.

    Returns ``left_text``, ``right_text`` and ``distance``. ``max_block_size`` trades comparisons
    against additional blocking passes and does not affect the result.
    """
    n_segments = max_distance + 2
    index_probes = [_Probe(*pair) for pair in combinations(range(n_segments), 2)]
    query_probes = list(_generate_probes(max_distance))
    left_df = _init_blocks(left_df)
    right_df = _init_blocks(right_df)
    candidates = []
    while True:
        query_df = _blocks(left_df, query_probes, n_segments)
        index_df = _blocks(right_df, index_probes, n_segments)
        # Remainders shorter than the segment count cannot be split further, and are few in number.
        sizes_df = (
            index_df.filter(F.length("rest") >= n_segments).groupBy("block").count()
        )
        oversized_df = store(
            sizes_df.filter(F.col("count") > max_block_size).select("block")
        )
        if oversized_df.isEmpty():
            candidates.append(_join_candidates(query_df, index_df))
            break
        candidates.append(
            _join_candidates(
                query_df, _join_on_block(index_df, oversized_df, "left_anti")
            )
        )
        left_df = store(_join_on_block(query_df, oversized_df, "left_semi").distinct())
        right_df = store(_join_on_block(index_df, oversized_df, "left_semi"))

    distance = F.levenshtein("left_text", "right_text", max_distance)
    distances_df = union_all(candidates).withColumn("distance", distance)
    return distances_df.filter(F.col("distance") >= 0).distinct()


def _init_blocks(df: DataFrame) -> DataFrame:
    # Repartition even small inputs across all cores, as each row is about to be exploded.
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    distinct_df = store(df.select("text").distinct().repartition(n_partitions))
    return distinct_df.selectExpr("text", "text AS rest", "0L AS block")


def _generate_probes(max_distance: int) -> Iterator[_Probe]:
    """Yield every alignment of the first two unchanged segments within ``max_distance`` edits."""
    last_segment = max_distance + 1
    shifts = range(-max_distance, max_distance + 1)
    for first, second in combinations(range(last_segment + 1), 2):
        for first_shift, second_shift, growth in product(shifts, repeat=3):
            gap_sizes = (first, second - first - 1, last_segment - second)
            length_deltas = (
                first_shift,
                second_shift - first_shift,
                growth - second_shift,
            )
            if any(
                delta and not gap_size
                for gap_size, delta in zip(gap_sizes, length_deltas)
            ):
                continue
            # Every segment before ``second``, except ``first``, has at least one edit.
            min_edits = (*gap_sizes[:2], 0)
            if sum(map(max, min_edits, map(abs, length_deltas))) <= max_distance:
                yield _Probe(first, second, first_shift, second_shift, growth)


def _blocks(df: DataFrame, probes: list[_Probe], n_segments: int) -> DataFrame:
    """Compute a refined ``block`` key per text and probe; ``rest`` omits the two segments."""
    fields = ",".join(f"{name}:int" for name in _Probe._fields)
    probe_array = constant_array(
        (probe._asdict() for probe in probes), f"struct<{fields}>"
    )
    exploded_df = df.withColumn("size", F.length("rest")).select(
        "*", F.inline(probe_array)
    )
    indexed_length = F.col("size") - F.col("growth")

    def get_boundary(segment: Column, shift_col: str) -> Column:
        return integer_divide(segment * indexed_length, n_segments).cast("int") + F.col(
            shift_col
        )

    first, second = F.col("first"), F.col("second")
    bounds = [
        F.lit(0),
        get_boundary(first, "first_shift"),
        get_boundary(first + 1, "first_shift"),
        get_boundary(second, "second_shift"),
        get_boundary(second + 1, "second_shift"),
        F.col("size"),
    ]
    parts = [
        F.substr("rest", start + 1, stop - start)
        for start, stop in zip(bounds, bounds[1:])
    ]
    in_bounds = (
        (bounds[0] <= bounds[1]) & (bounds[2] <= bounds[3]) & (bounds[4] <= bounds[5])
    )
    return exploded_df.filter((indexed_length >= 0) & in_bounds).select(
        "text",
        F.concat(*parts[0::2]).alias("rest"),
        F.xxhash64("block", indexed_length, first, second, *parts[1::2]).alias("block"),
    )


def _join_on_block(df: DataFrame, blocks_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(df, blocks_df, ["block"], ["text"], how)


def _join_candidates(query_df: DataFrame, index_df: DataFrame) -> DataFrame:
    pairs_df = _join_on_block(
        query_df, index_df.select("block", F.col("text").alias("right_text")), "inner"
    )
    return pairs_df.select(F.col("text").alias("left_text"), "right_text")
