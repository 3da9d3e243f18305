"""Streaming jobs that load extract files as they arrive."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowferry.functions.columns import integer_divide
from rowferry.operators.batching import FileBatches
from rowferry.operators.joins import lookup_join
from rowferry.operators.loading import LoadConfig, run_load, start_run
from rowferry.sinks.bulk import DeliveryConfig
from rowferry.sinks.endpoint import Endpoint
from rowferry.sinks.scripted import ScriptedEndpoint, require_key
from rowferry.sinks.versioned_table import VersionedTable
from rowferry.sources.crm import CrmSource
from rowferry.sources.csv_files import parent_folder, parse_csv, read_csv
from rowferry.sources.extract import Extract
from rowferry.storage import checkpoint, resolve_output_folder, store
from rowferry.streaming.replay import replay
from rowferry.streaming.writers import for_each_update

# Files may load concurrently, but each file's batches are sent in order.
FILE_LOAD = LoadConfig(
    "files", None, delivery=DeliveryConfig(max_in_flight=5), batching=FileBatches(100)
)


def load_new_files(
    files: DataFrame,
    endpoint: Endpoint,
    null_tokens: Sequence[str],
    out_dir: str,
    load: LoadConfig = FILE_LOAD,
) -> DataStreamWriter:
    """Load each file in a stream once, deduplicating redeliveries however late they arrive.

    Each delivery has a unique ``file_id``. Files are deduplicated on ``entity``, ``file_name`` and
    ``csv_text``; only a hash of these is held in the state store. Each micro-batch runs as a
    separate load that can resume after an interruption.
    """
    send_batch = _make_batch_sender(
        files.sparkSession, endpoint, null_tokens, out_dir, load
    )
    digest = F.sha2(
        F.to_json(F.struct("entity", "file_name", F.sha2("csv_text", 256))), 256
    )
    hashed_df = files.select(
        "file_id", "entity", "file_name", "csv_text", digest.alias("digest")
    )
    new_digests_df = hashed_df.select("digest").dropDuplicates()

    def send_new_files(updates_df: DataFrame, epoch_id: int) -> None:
        updates_df = store(updates_df)
        is_new = F.bool_or(F.col("file_id").isNull())
        first_ids_df = updates_df.groupBy("digest").agg(
            F.when(is_new, F.min("file_id")).alias("file_id")
        )
        new_ids_df = store(first_ids_df.select("file_id").dropna())
        new_files_df = lookup_join(
            updates_df.drop("digest"), new_ids_df, ["file_id"], ["file_id"], "left_semi"
        )
        send_batch(parse_csv(new_files_df), epoch_id)

    combined_df = hashed_df.unionByName(new_digests_df, allowMissingColumns=True)
    return for_each_update(combined_df, send_new_files, out_dir)


def load_arriving_files(
    paths_df: DataFrame,
    endpoint: Endpoint,
    null_tokens: Sequence[str],
    out_dir: str,
    load: LoadConfig = FILE_LOAD,
    encoding: str = "utf-8",
) -> DataStreamWriter:
    """Load files of any size from ``watch_folder``, using the parent directory as the entity."""
    send_batch = _make_batch_sender(
        paths_df.sparkSession, endpoint, null_tokens, out_dir, load
    )

    def read_and_send(batch_df: DataFrame, epoch_id: int) -> None:
        # Files per trigger are bounded, so collect() is safe. Escape glob characters in the paths.
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in batch_df.collect()
        ]
        records_df = read_csv(paths_df.sparkSession, escaped_paths, encoding)
        send_batch(
            records_df.withColumn("entity", parent_folder(F.col("file_path"))), epoch_id
        )

    return for_each_update(paths_df, read_and_send, out_dir)


def sent_records_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table of sent records and results, with one version per completed micro-batch."""
    return VersionedTable(spark, f"{out_dir}/sent")


def stream_load_new_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the delivered files into a scripted endpoint and return all sent records.

    The job is restarted halfway and again at the end, when there is nothing left to send.
    """
    crm = CrmSource(spark, data_dir)
    job_dir = resolve_output_folder(spark, out_dir, "file-stream")
    endpoint = ScriptedEndpoint(require_key())
    job = partial(load_new_files, endpoint=endpoint, null_tokens=crm.rules.null_tokens)
    replay([crm.table("extract_file")], job, job_dir, batches_per_run=(2, 1, 0))
    file_batch_id = integer_divide(
        F.col("file_row"), FILE_LOAD.batching.batch_size
    ).alias("batch_id")
    columns = [
        "entity",
        "file_name",
        "record_no",
        file_batch_id,
        "cells",
        "status",
        "error",
    ]
    return sent_records_table(spark, job_dir).read().select(*columns)


def _make_batch_sender(
    spark: SparkSession,
    endpoint: Endpoint,
    null_tokens: Sequence[str],
    out_dir: str,
    load: LoadConfig,
) -> Callable[[DataFrame, int], None]:
    run_no = start_run(spark, out_dir)

    def send_batch(records_df: DataFrame, epoch_id: int) -> None:
        extract = Extract.from_records(checkpoint(records_df)).with_nulls(null_tokens)
        batch_config = load.with_settings(name=f"{load.name}-{epoch_id}")
        result = run_load(extract, batch_config, endpoint, out_dir, run_no)
        sent_records_table(spark, out_dir).add(result.records, epoch_id)

    return send_batch
