"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
is not the case when the lookup side is aggregated by the join key. These joins detect hot keys with
a fixed-size sketch, salt their rows across all partitions, and replicate only their lookup rows.
Small lookup tables are broadcast instead, skipping hot key detection.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.session import get_shuffle_partitions
from rowferry.storage import store

_MAX_HOT_KEYS = 1000
_SALT = "_salt"
_GRID_SALT_COLUMNS = ["_down", "_across"]

# Typical ratio of a table's in-memory size to its on-disk size.
_DECOMPRESSION_FACTOR = 10


class Lookup(NamedTuple):
    """One dimension of a star join: the lookup table, join keys and join type.

    Set ``packs_tightly`` for highly compressible data, such as repeated long strings, so that the
    table is measured before broadcasting no matter how small its files are.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    packs_tightly: bool = False


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df`` with a left, inner, semi or anti join.

    ``salt_by`` lists columns that distinguish rows with the same key, such as a row ID. The salt
    is a hash of these columns rather than a random number, so task retries are deterministic.
    Unless ``lookup_df`` is broadcast, this eagerly scans the join key columns of ``df``.
    """
    return star_join(df, [Lookup(lookup_df, on, how)], salt_by)


def star_join(
    df: DataFrame, lookups: Sequence[Lookup], salt_by: Sequence[str]
) -> DataFrame:
    """Apply several ``lookup_join`` steps to ``df``, detecting all hot keys in a single pass."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    broadcast_flags = [
        _is_broadcastable(lookup.table, lookup.packs_tightly) for lookup in lookups
    ]
    shuffle_keys = [
        tuple(lookup.on)
        for lookup, can_broadcast in zip(lookups, broadcast_flags)
        if not can_broadcast
    ]
    hot_keys = _find_hot_keys(df, shuffle_keys, n_partitions) if shuffle_keys else {}
    for lookup, can_broadcast in zip(lookups, broadcast_flags):
        if can_broadcast:
            df = df.join(F.broadcast(lookup.table), list(lookup.on), lookup.how)
        else:
            df = _salted_join(
                df, lookup, hot_keys[tuple(lookup.on)], salt_by, n_partitions
            )
    return df


def grid_join(
    left_df: DataFrame, right_df: DataFrame, key: str, max_side: int = 1000
) -> DataFrame:
    """Perform a many-to-many inner join where both sides may be skewed. Each side is read twice.

    A key with little input data can still produce a huge number of row pairs. Keys with more than
    ``max_side`` squared pairs are salted into a grid of blocks of about that size, which are
    distributed across tasks.
    """
    count_dfs = [
        df.groupBy(key).agg(F.count("*").alias(c))
        for df, c in zip((left_df, right_df), _GRID_SALT_COLUMNS)
    ]
    hot_keys_df = (
        count_dfs[0]
        .join(count_dfs[1], key)
        .filter(
            F.col(_GRID_SALT_COLUMNS[0]) > max_side**2 / F.col(_GRID_SALT_COLUMNS[1])
        )
    )
    grid_sizes_df = store(
        hot_keys_df.select(
            key, *(F.ceil(F.col(c) / max_side).alias(c) for c in _GRID_SALT_COLUMNS)
        )
    )
    if grid_sizes_df.isEmpty():
        return left_df.join(right_df, key)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        grid_df = lookup_join(df, grid_sizes_df, [key], df.columns).fillna(
            1, _GRID_SALT_COLUMNS
        )
        salted_df = grid_df.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), salt_col)
        )
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return replicated_df.repartition(
            get_shuffle_partitions(df.sparkSession), key, *_GRID_SALT_COLUMNS
        )

    joined_df = salt_and_replicate(left_df, *_GRID_SALT_COLUMNS).join(
        salt_and_replicate(right_df, *_GRID_SALT_COLUMNS[::-1]).hint("merge"),
        [key, *_GRID_SALT_COLUMNS],
    )
    return joined_df.drop(*_GRID_SALT_COLUMNS)


def _is_broadcastable(df: DataFrame, highly_compressible: bool = False) -> bool:
    """Check that ``df`` is within the session's broadcast threshold and a safe size uncompressed.

    Spark estimates sizes from compressed files and can severely underestimate them, so the data
    is measured unless the estimate is well below the threshold.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes > threshold:
        return False
    if estimated_bytes * _DECOMPRESSION_FACTOR <= threshold and not highly_compressible:
        return True
    measured_bytes = (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return measured_bytes <= threshold * _DECOMPRESSION_FACTOR


def _salted_join(
    df: DataFrame,
    lookup: Lookup,
    hot_hashes: list[int],
    salt_by: Sequence[str],
    n_partitions: int,
) -> DataFrame:
    # Without the hint, Spark could still broadcast a side whose size it underestimates.
    lookup_df = lookup.table.hint("merge")
    on = lookup.on
    how = lookup.how
    if not hot_hashes:
        return df.join(lookup_df, list(on), how)
    # Cast first: equal keys of different types, such as int and bigint, hash differently.
    is_hot = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in on)
    ).isin(hot_hashes)
    row_salt = F.when(is_hot, F.pmod(F.hash(*salt_by), F.lit(n_partitions))).otherwise(
        0
    )
    all_salts = F.sequence(F.lit(0), F.when(is_hot, n_partitions - 1).otherwise(0))
    replicated_df = lookup_df.withColumn(_SALT, F.explode(all_salts))
    return (
        df.withColumn(_SALT, row_salt)
        .join(replicated_df, [*on, _SALT], how)
        .drop(_SALT)
    )


def _find_hot_keys(
    df: DataFrame, join_keys: Sequence[tuple[str, ...]], n_partitions: int
) -> dict[tuple[str, ...], list[int]]:
    """Map each join key to the hashes of values (including null) that exceed half a partition."""
    limit = min(2 * n_partitions, _MAX_HOT_KEYS)
    sketches = (
        F.call_function(
            "approx_top_k", F.xxhash64(*key), F.lit(limit), F.lit(20 * limit)
        )
        for key in join_keys
    )
    n_rows, *top_k_results = df.agg(F.count("*"), *sketches).first()
    return {
        key: [
            key_hash
            for key_hash, count in hash_counts
            if count > n_rows / (2 * n_partitions)
        ]
        for key, hash_counts in zip(join_keys, top_k_results)
    }
