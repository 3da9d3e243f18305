"""Streaming jobs that monitor running loads through their call log.

Call events can be duplicated and arrive days late, so these jobs use no watermark and retain state
for every call ID, hour and run. The state size is about 1% of the number of records loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowferry.sinks.versioned_table import VersionedTable
from rowferry.sources.crm import CrmSource
from rowferry.storage import checkpoint, resolve_output_folder
from rowferry.streaming.replay import replay
from rowferry.streaming.writers import for_each_update

_RUN_KEYS = ["run_id", "entity"]


def progress_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the output table of ``track_progress``."""
    return VersionedTable(spark, f"{out_dir}/progress", ["entity", "hour_start"])


def track_progress(calls: DataFrame, out_dir: str) -> DataStreamWriter:
    """Count calls, faults, retries, records and record errors per entity and clock hour."""
    # Build the hour from the timestamp's fields, because truncation would involve a time zone.
    day_start = F.col("sent_at").cast("date").cast("timestamp_ntz")
    hour_start = day_start + F.make_dt_interval(F.lit(0), F.hour("sent_at"))
    n_errors = F.array_size(F.filter("replies", lambda reply: reply["error"] != ""))
    call_stats_df = calls.withColumn("n_errors", F.coalesce(n_errors, F.lit(0))).drop(
        "replies"
    )
    hourly_df = (
        call_stats_df.dropDuplicates(["call_id"])
        .groupBy("entity", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("n_calls"),
            F.count("fault").alias("n_faults"),
            F.count_if(F.col("attempt") > 1).alias("n_retries"),
            F.sum("rows_sent").alias("n_records"),
            F.sum("n_errors").alias("n_record_errors"),
            F.max("duration_ms").alias("max_duration_ms"),
        )
    )
    return for_each_update(
        hourly_df, progress_table(calls.sparkSession, out_dir).add, out_dir
    )


def stream_load_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the call log, with a restart halfway, and return the hourly progress."""
    job_dir = resolve_output_folder(spark, out_dir, "progress-stream")
    replay([CrmSource(spark, data_dir).table("call_log")], track_progress, job_dir)
    return progress_table(spark, job_dir).read()


def run_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the output table of ``track_runs``."""
    return VersionedTable(spark, f"{out_dir}/runs", _RUN_KEYS)


def track_runs(calls: DataFrame, out_dir: str) -> DataStreamWriter:
    """Track each run's state and the ``file_pos`` to resume it from.

    A batch is open as long as all its calls have failed. A run is ``clean`` if it has no open
    batches, ``stopped`` if its last batch is open, and ``gaps`` otherwise. Aggregates are held in
    the state store, so each micro-batch only reads back the open batches.
    """
    spark = calls.sparkSession
    open_batches_table = VersionedTable(spark, f"{out_dir}/open_batches")
    calls = calls.drop("replies")

    # Emit each call twice to aggregate at both batch level and run level (null ``batch``).
    rollup_key = F.explode(F.array("batch_no", F.lit(None)))
    exploded_df = calls.dropDuplicates(["call_id"]).withColumn("batch", rollup_key)
    new_batches_df = calls.select(
        *_RUN_KEYS, F.col("batch_no").alias("new_batch")
    ).dropDuplicates()
    totals_df = (
        exploded_df.unionByName(new_batches_df, allowMissingColumns=True)
        .groupBy(*_RUN_KEYS, "batch")
        .agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("last_call_at"),
            F.count("call_id").alias("n_calls"),
            F.count("new_batch").alias("n_batches"),
            F.max("batch_no").alias("last_batch"),
            F.min("first_pos").alias("first_pos"),
            F.bool_and(F.col("fault").isNotNull()).alias("is_open"),
        )
    )

    def upsert_run_states(updates_df: DataFrame, epoch_id: int) -> None:
        updates_df = checkpoint(updates_df)
        is_run_level = F.col("batch").isNull()
        open_df = updates_df.filter(~is_run_level & F.col("is_open")).select(
            *_RUN_KEYS, "batch", "first_pos"
        )
        if epoch_id > 0:
            unchanged_df = open_batches_table.read(epoch_id - 1).join(
                updates_df, [*_RUN_KEYS, "batch"], "anti"
            )
            open_df = open_df.unionByName(unchanged_df)
        open_batches_table.replace(open_df.hint("rebalance"), epoch_id)
        runs_df = _compute_run_states(
            updates_df.filter(is_run_level), open_batches_table.read(epoch_id)
        )
        run_table(spark, out_dir).add(runs_df, epoch_id)

    return for_each_update(totals_df, upsert_run_states, out_dir)


def stream_run_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the call log, with a restart halfway, and return the state of every run."""
    job_dir = resolve_output_folder(spark, out_dir, "run-stream")
    replay([CrmSource(spark, data_dir).table("call_log")], track_runs, job_dir)
    return run_table(spark, job_dir).read()


def _compute_run_states(runs_df: DataFrame, open_batches_df: DataFrame) -> DataFrame:
    backlog_df = open_batches_df.groupBy(*_RUN_KEYS).agg(
        F.count("*").alias("n_open"),
        F.min("first_pos").alias("resume_pos"),
        F.max("batch").alias("last_open"),
    )
    last_open = F.col("last_open")
    state = F.when(last_open.isNull(), "clean").when(
        last_open == F.col("last_batch"), "stopped"
    )
    return runs_df.join(backlog_df, _RUN_KEYS, "left").select(
        *(*_RUN_KEYS, "started_at", "last_call_at", "n_calls", "n_batches"),
        F.coalesce("n_open", F.lit(0)).alias("n_open_batches"),
        "resume_pos",
        state.otherwise("gaps").alias("run_state"),
    )
