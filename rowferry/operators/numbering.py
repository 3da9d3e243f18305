"""Consecutive row numbering without shuffling a table or a large group into a single task."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.columns import constant_array
from rowferry.storage import checkpoint, store

# monotonically_increasing_id() stores the partition ID above a 33-bit per-partition row index.
_SEQUENCE = "_sequence"
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Add zero-based row numbers ordered by ``order_by``, which should have no ties.

    Rows are globally sorted and checkpointed, then each partition's row indexes are offset by the
    row count of the preceding partitions. The result preserves the sort order.
    """
    sorted_df = checkpoint(_with_sequence(df.orderBy(*order_by)))
    partition_offsets = _first_rows(
        sorted_df.groupBy(_partition_id()).count().collect()
    )
    return _with_row_number(sorted_df, partition_offsets, output_col)


@dataclass(frozen=True)
class NumberedTable:
    """A sorted Parquet table whose row numbers are stable across Spark sessions.

    ``files`` holds the name, partition ID and row count of each file, and ``first_row`` is the
    starting row number. All fields are JSON-serializable.
    """

    path: str
    schema: dict
    files: Sequence[tuple[str, int, int]]
    first_row: int = 0

    @classmethod
    def write(
        cls, sorted_df: DataFrame, path: str, first_row: int = 0
    ) -> NumberedTable:
        """Write the result of an ``orderBy`` to a new directory."""
        df = _with_sequence(sorted_df)
        files = (
            store(df, path)
            .groupBy("_metadata.file_name", _partition_id())
            .count()
            .collect()
        )
        return cls(
            path, df.schema.jsonValue(), [tuple(file) for file in files], first_row
        )

    @property
    def n_rows(self) -> int:
        """The total row count."""
        return sum(row_count for _, _, row_count in self.files)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows with their ``row_no``."""
        return _with_row_number(
            self._scan(spark, [self.path]), self._first_rows(), "row_no"
        )

    def read_range(self, spark: SparkSession, start: int, stop: int) -> DataFrame:
        """Read rows numbered ``[start, stop)``, scanning only the relevant files and pages."""
        partition_offsets = self._first_rows()

        def to_sequence_id(row_no: int) -> int:
            partition = bisect_right(partition_offsets, row_no) - 1
            return (partition << _ROW_BITS) + row_no - partition_offsets[partition]

        first_id = to_sequence_id(start)
        last_id = to_sequence_id(stop - 1)
        paths = [
            f"{self.path}/{file_name}"
            for file_name, partition, _ in self.files
            if first_id >> _ROW_BITS <= partition <= last_id >> _ROW_BITS
        ]
        df = self._scan(spark, paths).filter(
            F.col(_SEQUENCE).between(first_id, last_id)
        )
        return _with_row_number(df, partition_offsets, "row_no")

    def _first_rows(self) -> list[int]:
        offsets = _first_rows(
            (partition, row_count) for _, partition, row_count in self.files
        )
        return [self.first_row + offset for offset in offsets]

    def _scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        return spark.read.schema(StructType.fromJson(self.schema)).parquet(*paths)


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    slice_bits: int = 20,
) -> DataFrame:
    """Rank each group's rows from 0 by an integer ``order_col`` that is unique in the group."""
    return sum_before(df, keys, order_col, F.lit(1), output_col, slice_bits)


def sum_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight: Column,
    output_col: str,
    slice_bits: int = 20,
) -> DataFrame:
    """Compute the exclusive prefix sum of ``weight`` per group, ordered by ``order_col``.

    Rows are summed within slices of ``2**slice_bits`` consecutive positions, then offset by the
    totals of preceding slices, which are summed recursively if there are many. This caps each
    window partition at the slice size, regardless of group size. ``order_col`` must be an integer
    column that is unique within each group, and keys must not be null.
    """
    min_pos, max_pos = df.agg(F.min(order_col), F.max(order_col)).first()
    span = 0 if min_pos is None else max_pos - min_pos
    weighted_df = df.withColumn("_weight", weight)
    summed_df = _exclusive_prefix_sum(
        weighted_df, list(keys), order_col, span, slice_bits
    )
    return summed_df.withColumnRenamed("_before", output_col)


def _exclusive_prefix_sum(
    df: DataFrame, keys: list[str], order_col: str, span: int, bits: int
) -> DataFrame:
    """Replace ``_weight`` with ``_before``, its sum over the preceding rows in the group."""
    slice_col, offset = f"{order_col}_slice", F.lit(0)
    if span >> bits:
        df = df.withColumn(slice_col, F.shiftright(order_col, bits))
        slice_totals_df = df.groupBy(*keys, slice_col).agg(
            F.sum("_weight").alias("_weight")
        )
        offsets_df = _exclusive_prefix_sum(
            slice_totals_df, keys, slice_col, span >> bits, bits
        )
        keys = [*keys, slice_col]
        # The window below needs the same shuffle, so a broadcast join would save nothing.
        df = df.join(offsets_df.hint("shuffle_hash"), keys)
        offset = F.col("_before")
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = offset + F.sum("_weight").over(window) - F.col("_weight")
    return df.withColumn("_before", prefix_sum).drop("_weight", slice_col)


def _with_sequence(sorted_df: DataFrame) -> DataFrame:
    return sorted_df.withColumn(_SEQUENCE, F.monotonically_increasing_id())


def _partition_id() -> Column:
    return F.shiftright(_SEQUENCE, _ROW_BITS).cast("int")


def _first_rows(partition_counts: Iterable[tuple[int, int]]) -> list[int]:
    """Return each partition's starting row number, followed by the total row count."""
    totals: Counter[int] = Counter()
    for partition, row_count in partition_counts:
        totals[partition] += row_count
    ordered_counts = (
        totals[partition] for partition in range(max(totals, default=0) + 1)
    )
    return list(accumulate(ordered_counts, initial=0))


def _with_row_number(
    df: DataFrame, partition_offsets: Sequence[int], output_col: str
) -> DataFrame:
    offset = F.get(constant_array(partition_offsets, "bigint"), _partition_id())
    index_in_partition = F.col(_SEQUENCE).bitwiseAND((1 << _ROW_BITS) - 1)
    return df.withColumn(output_col, offset + index_in_partition).drop(_SEQUENCE)
