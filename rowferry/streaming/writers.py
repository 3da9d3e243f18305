"""Helpers for writing streaming updates to target tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def for_each_update(
    updates: DataFrame, write_batch: Callable[[DataFrame, int], None], out_dir: str
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch's new or changed rows and id.

    An interrupted micro-batch is retried with the same id, so ``write_batch`` must be
    idempotent. The caller sets the trigger and starts the writer.
    """
    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", f"{out_dir}/checkpoint")
