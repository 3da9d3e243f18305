"""Deduplicate records by key and upsert them into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import column


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Map-side aggregation prevents skew from hot keys."""
    latest = F.max_by("_record", "_order").alias("_record")
    struct_df = df.select(*keys, _record(df, keys), F.struct(*order_by).alias("_order"))
    return struct_df.groupBy(*keys).agg(latest).select(*keys, "_record.*")


def upsert(
    target_df: DataFrame | None, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching rows from ``source_df`` and insert new ones. No rows are deleted.

    Both sides must have one row per key; ``target_df`` is None on the initial load. The result has
    the columns of ``source_df`` and a ``merge_status`` of ``created``, ``updated`` or ``kept``.
    """
    if target_df is None:
        return source_df.withColumn("merge_status", F.lit("created"))
    record = _record(source_df, keys)
    joined_df = target_df.select(*keys, record.alias("_old")).join(
        source_df.select(*keys, record.alias("_new")), list(keys), "full"
    )
    status = (
        F.when(F.col("_new").isNull(), "kept")
        .when(F.col("_old").isNull(), "created")
        .otherwise("updated")
    )
    merged_df = joined_df.withColumn("_record", F.coalesce("_new", "_old"))
    return merged_df.select(*keys, "_record.*", status.alias("merge_status"))


def _record(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(column(name) for name in df.columns if name not in keys)).alias(
        "_record"
    )
