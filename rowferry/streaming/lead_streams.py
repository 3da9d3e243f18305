"""Streaming jobs that upsert leads and match notes to their leads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowferry.functions.text import is_missing, null_to_empty
from rowferry.operators.frames import string_columns
from rowferry.operators.joins import lookup_join
from rowferry.sinks.versioned_table import VersionedTable
from rowferry.sources.crm import CrmSource
from rowferry.sources.extract import Extract
from rowferry.storage import checkpoint, resolve_output_folder
from rowferry.streaming.replay import replay
from rowferry.streaming.writers import for_each_update

_KEY = "crm_client_id"


def lead_target_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the target table maintained by ``keep_leads_current``."""
    return VersionedTable(spark, f"{out_dir}/target", [_KEY])


def keep_leads_current(
    rows: DataFrame, null_tokens: Sequence[str], out_dir: str
) -> DataStreamWriter:
    """Upsert a stream of lead export rows into the target table, keeping the latest per key.

    Each micro-batch writes only the affected leads. Rows with a missing key go to ``quarantine``.
    """
    spark = rows.sparkSession
    is_key_missing = is_missing(F.col(_KEY), null_tokens)
    raw = Extract.from_table(
        rows, ["exported_at", "file_pos"], string_columns(rows), keep=[_KEY]
    )
    records = raw.with_nulls(null_tokens).clean(null_to_empty).rows
    latest_leads = (
        records.filter(~is_key_missing)
        .groupBy(_KEY)
        .agg(
            F.max(F.struct(*raw.order, "cells")).alias("latest"),
            F.count("*").alias("n_rows_seen"),
            F.min("exported_at").alias("first_exported_at"),
        )
        .select(_KEY, "latest.*", "n_rows_seen", "first_exported_at")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        quarantined = batch_df.filter(is_key_missing).select(*records.columns)
        VersionedTable(spark, f"{out_dir}/quarantine").add(quarantined, batch_id)
        lead_target_table(spark, out_dir).add(
            batch_df.filter(~is_key_missing), batch_id
        )

    updates = latest_leads.unionByName(
        records.filter(is_key_missing), allowMissingColumns=True
    )
    return for_each_update(updates, write_batch, out_dir)


def stream_upsert_leads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the lead extract with a mid-stream restart and return the current leads."""
    crm = CrmSource(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "lead-stream")
    job = partial(keep_leads_current, null_tokens=crm.rules.null_tokens)
    replay([crm.table("lead_client")], job, folder)
    return lead_target_table(spark, folder).read()


def settled_notes_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table of notes released or rejected by ``hold_orphan_notes``.

    The table has one version per micro-batch.
    """
    return VersionedTable(spark, f"{out_dir}/settled")


def read_pending_notes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the notes still buffered by ``hold_orphan_notes`` as of its latest micro-batch."""
    buffer_table, tombstone_table = _state_tables(spark, out_dir)
    version = buffer_table.latest_version()
    return _join_on_lead_id(
        buffer_table.read(version), tombstone_table.read(version), "left_anti"
    )


def hold_orphan_notes(
    notes: DataFrame,
    leads: DataFrame,
    null_tokens: Sequence[str],
    out_dir: str,
    purge_every: int = 50,
) -> DataStreamWriter:
    """Buffer each note until its lead arrives, with no timeout, then release it exactly once.

    ``note_state`` is ``released``, ``waiting``, or ``rejected`` if the lead id is missing. The
    streaming state holds two counts per lead id. Pending notes are buffered in a table because an
    unbounded stream-stream join would retain every note indefinitely and put all notes for a lead
    in one partition. The buffer is scanned for matches only when a lead with pending notes arrives.
    Released notes stay in it until it is compacted, every ``purge_every`` micro-batches, so its
    size tracks the backlog.
    """
    spark = notes.sparkSession
    buffer_table, tombstone_table = _state_tables(spark, out_dir)
    lead_ids = leads.selectExpr(f"{_KEY} AS crm_lead_id", "'lead' AS _kind")
    events = notes.withColumn("_kind", F.lit("note"))
    events = events.unionByName(lead_ids, allowMissingColumns=True)
    running_counts = _count_by_lead(events).withColumn("_kind", F.lit("tally"))
    note_state = (
        F.when(is_missing(F.col("crm_lead_id"), null_tokens), "rejected")
        .when(F.col("n_leads") > 0, "released")
        .otherwise("waiting")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        totals = batch_df.filter("_kind = 'tally'").select(
            "crm_lead_id", "n_leads", "n_notes"
        )
        new_notes = _join_on_lead_id(
            batch_df.filter("_kind = 'note'").select(*notes.columns), totals, "left"
        )
        new_notes = checkpoint(
            new_notes.select(*notes.columns, note_state.alias("note_state"))
        )
        is_pending = F.col("note_state") == "waiting"
        settled = new_notes.filter(~is_pending)
        pending = new_notes.filter(is_pending)

        # Release buffered notes for leads first seen in this micro-batch that have earlier notes.
        batch_counts = (
            _count_by_lead(batch_df)
            .toDF("crm_lead_id", "new_leads", "new_notes")
            .filter("new_leads > 0")
        )
        is_late_lead = (F.col("n_leads") == F.col("new_leads")) & (
            F.col("n_notes") > F.col("new_notes")
        )
        late_lead_ids = (
            totals.join(batch_counts, "crm_lead_id")
            .filter(is_late_lead)
            .select("crm_lead_id")
        )
        should_purge = batch_id > 0 and batch_id % purge_every == 0
        (tombstone_table.replace if should_purge else tombstone_table.add)(
            late_lead_ids, batch_id
        )
        if not tombstone_table.changes(batch_id).isEmpty():
            released = _join_on_lead_id(
                buffer_table.read(batch_id - 1),
                tombstone_table.changes(batch_id),
                "left_semi",
            )
            settled = settled.unionByName(
                released.withColumn("note_state", F.lit("released"))
            )
        settled_notes_table(spark, out_dir).add(settled, batch_id)

        if should_purge:
            tombstones = tombstone_table.read(batch_id - 1).union(
                tombstone_table.changes(batch_id)
            )
            still_pending = _join_on_lead_id(
                buffer_table.read(batch_id - 1), tombstones, "left_anti"
            )
            buffer_table.replace(
                pending.unionByName(still_pending).hint("rebalance"), batch_id
            )
        else:
            buffer_table.add(pending, batch_id)

    return for_each_update(
        events.unionByName(running_counts, allowMissingColumns=True),
        write_batch,
        out_dir,
    )


def stream_hold_orphan_notes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay notes and leads together with a mid-stream restart and return each note's state."""
    crm = CrmSource(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "note-stream")
    job = partial(hold_orphan_notes, null_tokens=crm.rules.null_tokens)
    replay(
        [crm.table("lead_history"), crm.table("lead_client").select(_KEY)], job, folder
    )
    notes = (
        settled_notes_table(spark, folder)
        .read()
        .unionByName(read_pending_notes(spark, folder))
    )
    return notes.select("file_pos", "crm_lead_id", "note_state")


def _state_tables(
    spark: SparkSession, out_dir: str
) -> tuple[VersionedTable, VersionedTable]:
    """Return the note buffer and its tombstone table (ids of leads whose notes were released)."""
    return VersionedTable(spark, f"{out_dir}/held"), VersionedTable(
        spark, f"{out_dir}/freed"
    )


def _count_by_lead(events: DataFrame) -> DataFrame:
    counts = (
        F.count_if(F.col("_kind") == kind).alias(f"n_{kind}s")
        for kind in ("lead", "note")
    )
    return events.groupBy("crm_lead_id").agg(*counts)


def _join_on_lead_id(notes: DataFrame, leads: DataFrame, how: str) -> DataFrame:
    return lookup_join(notes, leads, ["crm_lead_id"], ["file_pos"], how)
