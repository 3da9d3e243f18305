"""Deterministic shuffling into shards. A row's position can be computed without the data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import column, integer_divide
from rowferry.llm.rows import pack, row_hash, unpack
from rowferry.llm.words import GOLDEN_RATIO_64, mix64
from rowferry.operators.numbering import NumberedTable
from rowferry.storage import resolve_output_folder

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers in ``[0, size)``.

    A Feistel network permutes the range up to the next power of four. It is reapplied to values
    outside ``[0, size)`` until they are in range (cycle walking), under four times on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._keys)

    def backward(self, places: np.ndarray) -> np.ndarray:
        """Map positions back to row numbers. A slot's position is ``slot * n_shards + shard``."""
        return self._walk(places, self._keys[::-1])

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    @property
    def _keys(self) -> np.ndarray:
        seeds = np.full(_FEISTEL_ROUNDS, self.seed % (1 << 64), np.uint64)
        return mix64(
            mix64(seeds)
            + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for key in keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (right << self._half_bits) | left

    def _walk(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie from 0 to below {self.size}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, *, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows are numbered by id, then the numbers are permuted and assigned to shards round-robin. Shard
    sizes therefore differ by at most one row, slots are contiguous from 0, and the result is
    independent of the input partitioning. Null ids sort first, and ties on id are broken by a
    content hash. Duplicate rows each get their own position, regardless of text length, and empty
    input produces empty output. All columns pass through the sort, so drop any unneeded ones
    beforehand.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    spark = df.sparkSession
    packed_df = pack(df, id=column(id_column))
    sorted_df = packed_df.withColumn("content", row_hash()).orderBy("id", "content")
    numbered = NumberedTable.write(
        sorted_df.select("row"), resolve_output_folder(spark, None, "numbered")
    )
    permutation = FeistelPermutation(numbered.n_rows, seed)

    @F.arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    position = F.col("place")
    return unpack(
        numbered.read(spark).withColumn("place", permute("row_no")),
        shard=(position % n_shards).cast("int"),
        slot=integer_divide(position, n_shards),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``shard=<n>`` partitions to a new path, with file names sorting in slot order.

    A large shard is written by multiple tasks, each covering a range of slots.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
