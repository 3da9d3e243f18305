"""Add columns to wide rows without shuffling them.

The rows are materialized once, each with a ``ROW_ID``. Anything that needs a sort or a join is
computed on a narrow projection. The results are then packed into blocks of consecutive IDs and
joined back. The wide rows are bucketed by block, so the join shuffles only the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.storage import COMPACT_CODEC, store, store_bucketed

ROW_ID = "_row_id"

_BLOCK, _VALUES = "_block", "_values"
_BLOCK_BITS = 7


def store_with_ids(df: DataFrame) -> DataFrame:
    """Materialize rows with a unique ``ROW_ID``, bucketed for joining with an ``Annotation``."""
    with_ids = df.withColumn(ROW_ID, F.monotonically_increasing_id()).withColumn(
        _BLOCK, _block()
    )
    # Each task writes one file per bucket, so use just enough buckets to keep the cluster busy.
    return store_bucketed(
        with_ids, _BLOCK, df.sparkSession.sparkContext.defaultParallelism
    )


class Annotation:
    """The materialized column ``name`` of ``values``, which has at most one row per ``ROW_ID``."""

    def __init__(self, values: DataFrame, name: str) -> None:
        value_map = F.map_from_entries(
            F.collect_list(F.struct(_block_offset(), name))
        ).alias(_VALUES)
        self._blocks = store(
            values.groupBy(_block().alias(_BLOCK)).agg(value_map), codec=COMPACT_CODEC
        )
        self._name = name

    def add_to(self, df: DataFrame) -> DataFrame:
        """Left join the column onto rows from ``store_with_ids``. Unmatched rows get null."""
        joined = df.join(self._blocks.hint("shuffle_hash"), _BLOCK, "left")
        return joined.withColumn(
            self._name, F.try_element_at(_VALUES, _block_offset())
        ).drop(_VALUES)


def _block() -> Column:
    return F.shiftright(ROW_ID, _BLOCK_BITS)


def _block_offset() -> Column:
    return F.col(ROW_ID).bitwiseAND((1 << _BLOCK_BITS) - 1).cast("tinyint")
