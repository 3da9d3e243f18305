"""Streaming aggregation of order lines by proposal, allowing arbitrarily late-arriving lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowferry.functions.text import strip_or_empty
from rowferry.plans.orders import proposal_key
from rowferry.sinks.versioned_table import VersionedTable
from rowferry.sources.crm import CrmSource
from rowferry.storage import resolve_output_folder
from rowferry.streaming.replay import replay
from rowferry.streaming.writers import for_each_update


def proposal_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table maintained by ``track_proposals``.

    A micro-batch's ``changes`` list the proposals that received lines and must be resent in full.
    """
    return VersionedTable(spark, f"{out_dir}/proposals", ["proposal_key"])


def track_proposals(lines: DataFrame, out_dir: str) -> DataStreamWriter:
    """Maintain a fixed-size aggregate per proposal: line count, first line and last line."""
    catalog_code = strip_or_empty(F.col("catalog_code"))
    proposals = lines.groupBy(proposal_key()).agg(
        F.count("*").alias("n_lines"),
        F.min("file_pos").alias("first_pos"),
        F.max("file_pos").alias("last_pos"),
        F.min_by(catalog_code, "file_pos").alias("first_code"),
        F.max_by(catalog_code, "file_pos").alias("last_code"),
    )
    return for_each_update(
        proposals, proposal_table(lines.sparkSession, out_dir).add, out_dir
    )


def stream_proposal_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the order lines with a mid-stream restart and return the per-proposal aggregates."""
    folder = resolve_output_folder(spark, out_dir, "line-stream")
    lines = CrmSource(spark, data_dir).table("proposal_line")
    projected_lines = lines.select("file_pos", "crm_proposal_id", "catalog_code")
    replay([projected_lines], track_proposals, folder)
    return proposal_table(spark, folder).read()
