"""Strategies for splitting an extract into batches, each sent in a single call."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import integer_divide
from rowferry.functions.text import strip_or_empty
from rowferry.operators.joins import lookup_join
from rowferry.operators.numbering import number_rows, rank_within
from rowferry.sources.extract import Extract
from rowferry.storage import store


class BatchWave(NamedTuple):
    """The whole batches sent by one Spark job, covering rows ``[start, stop)``."""

    start: int
    stop: int
    n_batches: int


class BatchingStrategy(ABC):
    """Sorts records into send order and assigns them to batches once they have a ``row_no``.

    A batch is always a contiguous range of row numbers.
    """

    @abstractmethod
    def arrange(self, extract: Extract) -> DataFrame:
        """Return the extract's rows sorted in send order."""

    @abstractmethod
    def batch_id(self) -> Column:
        """Return the batch ID of a numbered record, or null if it is not sent."""

    def narrow(self, extract: Extract) -> tuple[Extract, int]:
        """Prune unsent records if that saves work. Return the extract and its first row number."""
        return extract, 0

    def lane(self) -> Column:
        """Return an integer key shared by batches that must not be sent concurrently."""
        return self.batch_id()

    def waves(self, df: DataFrame, n_rows: int, rows_per_wave: int) -> list[BatchWave]:
        """Group the batches of rows below ``n_rows`` into waves of about ``rows_per_wave`` rows."""
        batches = df.groupBy(self.batch_id()).agg(
            F.min("row_no").alias("start"), (F.max("row_no") + 1).alias("stop")
        )
        waves = batches.groupBy(integer_divide(F.col("start"), rows_per_wave))
        wave_stats = waves.agg(F.min("start"), F.max("stop"), F.count("*")).collect()
        return sorted(BatchWave(*wave[1:]) for wave in wave_stats)

    def count_groups(self, df: DataFrame) -> int | None:
        """Return the number of record groups, or None if records are not grouped."""
        return None


@dataclass(frozen=True)
class FixedBatches(BatchingStrategy):
    """Consecutive batches of ``batch_size`` records, numbered from 0. The last may be smaller.

    Attributes:
        start: Number of records to skip. Batch numbering starts here.
        stop: Exclusive end row, for a trial run on the first rows or on a range.
        sort_by: Column to sort by, with nulls last and ties in input order.
        marker_column: If set, only records where this column exactly equals ``marker`` are sent.
    """

    batch_size: int = 100
    start: int = 0
    stop: int | None = None
    sort_by: str | None = None
    marker_column: str | None = None
    marker: str = "Missing"

    def __post_init__(self) -> None:
        if self.batch_size < 1 or self.start < 0:
            raise ValueError("batch_size must be at least 1 and start at least 0")

    def arrange(self, extract: Extract) -> DataFrame:
        df, sort_keys = self._sortable(extract)
        return df.orderBy(*sort_keys).drop("_sort_cell")

    def narrow(self, extract: Extract) -> tuple[Extract, int]:
        """For a trial run, rank just the keys so only the selected rows are cleaned and sorted."""
        if self.stop is None:
            return extract, 0
        df, sort_keys = self._sortable(extract)
        row_key = F.struct(*extract.order)
        ranked = number_rows(df.drop("cells", "headers"), sort_keys)
        in_range = ranked.filter(F.col("row_no").between(self.start, self.stop - 1))
        keys = store(in_range.select(row_key.alias("_key")))
        keyed = extract.rows.withColumn("_key", row_key)
        selected = lookup_join(keyed, keys, ["_key"], ["_key"], "left_semi").drop(
            "_key"
        )
        return extract.with_rows(selected), self.start

    def _sortable(self, extract: Extract) -> tuple[DataFrame, list[Column | str]]:
        df, sort_keys = extract.rows, list(extract.order)
        if self.sort_by is not None:
            if not df.filter(~extract.has(self.sort_by)).isEmpty():
                raise ValueError(
                    f"the extract has no column {self.sort_by!r} to sort by"
                )
            df = df.withColumn("_sort_cell", extract.cell(self.sort_by))
            sort_keys.insert(0, F.asc_nulls_last("_sort_cell"))
        if self.marker_column is not None:
            is_marked = extract.cell(self.marker_column).eqNullSafe(self.marker)
            df = df.withColumn("is_marked", is_marked)
            sort_keys.insert(0, F.desc("is_marked"))
        return df, sort_keys

    def batch_id(self) -> Column:
        row_no = F.col("row_no")
        should_send = row_no >= self.start
        if self.stop is not None:
            should_send &= row_no < self.stop
        if self.marker_column is not None:
            should_send &= F.col("is_marked")
        return F.when(should_send, integer_divide(row_no - self.start, self.batch_size))

    def waves(self, df: DataFrame, n_rows: int, rows_per_wave: int) -> list[BatchWave]:
        if self.marker_column is not None:
            n_rows = (
                df.filter(F.col("is_marked")).agg(F.max("row_no") + 1).first()[0] or 0
            )
        stop = n_rows if self.stop is None else min(self.stop, n_rows)
        step = max(rows_per_wave // self.batch_size, 1) * self.batch_size
        return [
            BatchWave(
                wave_start,
                wave_stop,
                len(range(wave_start, wave_stop, self.batch_size)),
            )
            for wave_start, wave_stop in pairwise(
                [*range(self.start, stop, step), stop]
            )
        ]


@dataclass(frozen=True)
class GroupedBatches(BatchingStrategy):
    """Batches of whole groups, numbered from 0, with groups in order of first appearance.

    Records are grouped by their stripped ``group_by`` value, whether or not they are adjacent, and
    keep their input order. Blank values and records that lack the column form a single group.
    """

    group_by: str
    groups_per_batch: int = 100

    def __post_init__(self) -> None:
        if self.groups_per_batch < 1:
            raise ValueError("groups_per_batch must be at least 1")

    def arrange(self, extract: Extract) -> DataFrame:
        keyed = extract.rows.withColumn(
            "_group", strip_or_empty(extract.cell(self.group_by))
        )
        position = (
            extract.order[0] if len(extract.order) == 1 else F.struct(*extract.order)
        )
        first_seen = keyed.groupBy("_group").agg(F.min(position).alias("_first"))
        groups = number_rows(first_seen, ["_first"], "group_no").drop("_first")
        ranked = lookup_join(keyed, groups, ["_group"], extract.order).drop("_group")
        return ranked.orderBy("group_no", *extract.order)

    def batch_id(self) -> Column:
        return integer_divide(F.col("group_no"), self.groups_per_batch)

    def count_groups(self, df: DataFrame) -> int:
        return df.agg(F.max("group_no") + 1).first()[0] or 0


@dataclass(frozen=True)
class FileBatches(BatchingStrategy):
    """Batches that never span files.

    Without ``batch_size``, each file is one batch, identified by its file ID. With it, records get
    a dense ``file_row`` and are sent in sequential batches, identified by their first row number.
    """

    batch_size: int | None = None

    def __post_init__(self) -> None:
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")

    def arrange(self, extract: Extract) -> DataFrame:
        df = extract.rows
        if self.batch_size is not None:
            df = rank_within(df, ["file_id"], "record_no", "file_row", slice_bits=14)
        return df.orderBy("file_id", "record_no")

    def batch_id(self) -> Column:
        if self.batch_size is None:
            return F.col("file_id")
        return F.col("row_no") - F.col("file_row") % self.batch_size

    def lane(self) -> Column:
        return F.col("file_id")
