"""Reconstruct the row-level results of previous runs from the bulk call log.

A logged call records only its first row and its row count. Numbering the extract converts these
into a row range, so each reply can be joined back to its source row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry import storage
from rowferry.functions.columns import integer_divide
from rowferry.functions.status import ACCEPTED, STATUS_HEADER, outcome, status_or_error
from rowferry.operators.frames import constant_rows, stack
from rowferry.operators.joins import lookup_join
from rowferry.operators.loading import WriteBackConfig, run_load
from rowferry.operators.numbering import number_rows
from rowferry.plans.migration import LOADS, XML_SAFE
from rowferry.session import side_by_side
from rowferry.sinks.csv_files import write_extract
from rowferry.sinks.endpoint import LENGTH_MISMATCH, Endpoint
from rowferry.sources.crm import CrmSource

# Maps each extract table referenced in the call log to the load that sends it.
LOGGED_LOADS = {
    "lead_client": LOADS["load_lead_clients"],
    "lead_history": LOADS["load_lead_history"],
    "proposal": LOADS["load_sale_orders"],
}

RESULT_COLUMNS = (
    "call_id file_pos entity run_id batch_no attempt sent_at status error outcome"
).split()

_ROW_KEYS = ["entity", "file_pos"]

# Calls are joined to rows on fixed-size blocks, which turns a range join into an equi-join.
_BLOCK_ROWS = 128


def parse_logged_results(
    crm: CrmSource, entities: Sequence[str] = tuple(LOGGED_LOADS)
) -> DataFrame:
    """Return one result per logged call and row sent, with ``RESULT_COLUMNS`` and ``answered``.

    ``answered`` is false if the call had a fault or its reply count differs from its row count.
    All of its rows then get the same error, because the replies cannot be matched to rows.
    """
    call_rows_df = _join_calls_to_rows(crm, _numbered_rows(crm, entities))
    reply = F.get("replies", (F.col("row_no") - F.col("low")).cast("int"))
    call_error = F.coalesce("fault", F.lit(LENGTH_MISMATCH))
    error = F.when(F.col("answered"), reply["error"]).otherwise(call_error)
    results_df = call_rows_df.withColumns({"status": reply["status"], "error": error})
    classified_df = results_df.withColumn(
        "outcome", outcome(F.col("status"), F.col("error"))
    )
    return classified_df.select(*RESULT_COLUMNS, "answered")


def summarize_row_results(results_df: DataFrame) -> DataFrame:
    """Return the latest result, ``n_results`` and ``n_accepted`` for each row sent."""
    result = F.struct("sent_at", "call_id", "status", "error", "outcome")
    summary_df = results_df.groupBy(*_ROW_KEYS).agg(
        F.max(result).alias("latest"),
        F.count("*").alias("n_results"),
        F.count_if(F.col("outcome").isin(*ACCEPTED)).alias("n_accepted"),
    )
    return summary_df.select(*_ROW_KEYS, "latest.*", "n_results", "n_accepted")


def store_results(results_df: DataFrame, path: str) -> DataFrame:
    """Append results not already in the call ledger and return the full ledger."""
    spark = results_df.sparkSession
    new_df = results_df.select(*RESULT_COLUMNS)
    reader = spark.read.schema(new_df.schema)
    if storage.exists(spark, path):
        new_df = new_df.join(reader.parquet(path), ["call_id", *_ROW_KEYS], "left_anti")
    # Appending in place would also commit files left by a crashed job, creating duplicates.
    partition_no = len(storage.list_names(spark, path))
    new_df.write.partitionBy("entity").parquet(f"{path}/addition={partition_no}")
    return reader.parquet(path).select(*RESULT_COLUMNS)


def ledger_from_call_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a result to the ledger for every record of every logged call. Reruns are idempotent."""
    job_dir = storage.resolve_output_folder(spark, out_dir, "call-log")
    return store_results(
        parse_logged_results(CrmSource(spark, data_dir)), f"{job_dir}/call_ledger"
    )


def results_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replies to each batch's final call, keyed by run, entity and batch number."""
    call = F.struct("call_id", "rows_sent", "fault", "replies")
    batches_df = (
        _deduplicated_calls(CrmSource(spark, data_dir))
        .groupBy("run_id", "entity", "batch_no")
        .agg(
            F.count("*").alias("n_calls"),
            F.max_by(call, F.struct("attempt", "call_id")).alias("final"),
        )
    )
    replies = F.coalesce("final.replies", F.array())
    results = F.transform(
        replies, lambda reply: status_or_error(reply["status"], reply["error"])
    )
    return batches_df.select(
        *("run_id", "entity", "batch_no", "n_calls"),
        *("final.call_id", "final.rows_sent", "final.fault"),
        results.alias("results"),
        (F.col("final.rows_sent").cast("bigint") - F.size(replies)).alias(
            "n_unanswered"
        ),
    )


def attach_logged_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each extract to CSV with every row's latest logged result in the status column."""
    crm = CrmSource(spark, data_dir)
    job_dir = storage.resolve_output_folder(spark, out_dir, "annotated")
    summary_df = storage.checkpoint(summarize_row_results(parse_logged_results(crm)))

    def annotate_extract(entity: str) -> DataFrame:
        extract = crm.extract(entity)
        write_back = LOGGED_LOADS[entity].write_back or WriteBackConfig()
        status = write_back.status(extract, was_sent=F.col("call_id").isNotNull())
        joined_df = extract.rows.join(
            _filter_by_entity(summary_df, entity), "file_pos", "left"
        )
        status_df = storage.checkpoint(
            joined_df.select(
                "file_pos", "call_id", status.alias("import_status"), "cells"
            )
        )
        annotated = extract.with_rows(status_df).with_cell(
            STATUS_HEADER, F.col("import_status")
        )
        write_extract(annotated, f"{job_dir}/{entity}")
        return status_df.drop("cells")

    with side_by_side(spark) as submit:
        futures = {entity: submit(annotate_extract, entity) for entity in LOGGED_LOADS}
    return stack(
        {entity: future.result() for entity, future in futures.items()}, "entity"
    )


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rows read with results received per entity, using each row's latest outcome."""
    crm = CrmSource(spark, data_dir)
    read_df = (
        _extract_row_keys(crm, LOGGED_LOADS)
        .groupBy("entity")
        .agg(F.count("*").alias("n_read"))
    )
    outcomes = [*ACCEPTED, "failed", "unanswered"]
    sent_df = (
        summarize_row_results(parse_logged_results(crm))
        .groupBy("entity")
        .agg(
            F.count("*").alias("n_sent"),
            F.sum("n_results").alias("n_results"),
            *(
                F.count_if(F.col("outcome") == name).alias(f"n_{name}")
                for name in outcomes
            ),
            F.count_if(F.col("n_accepted") > 1).alias("n_accepted_twice"),
        )
    )
    entities_df = constant_rows(spark, zip(LOGGED_LOADS), entity="string")
    counts_df = (
        entities_df.join(read_df, "entity", "left")
        .join(sent_df, "entity", "left")
        .fillna(0)
    )
    return counts_df.select(
        *("entity", "n_read", "n_results"),
        *(f"n_{name}" for name in outcomes),
        (F.col("n_read") - F.col("n_sent")).alias("n_not_sent"),
        "n_accepted_twice",
    )


def find_resume_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous row ranges in each extract that no answered call covers.

    ``start_row`` and ``end_row`` can be passed to a load as its ``start`` and ``stop``.
    """
    crm = CrmSource(spark, data_dir)
    numbered_df = _numbered_rows(crm, LOGGED_LOADS)
    covered_df = _join_calls_to_rows(crm, numbered_df).filter(F.col("answered"))
    pending_df = number_rows(
        numbered_df.join(covered_df, "row_no", "left_anti"), ["row_no"], "rank"
    )
    # Gaps and islands: row number minus rank among pending rows is constant in a contiguous range.
    ranges_df = pending_df.groupBy("entity", F.col("row_no") - F.col("rank")).agg(
        F.min("row_no").alias("row_no"),
        F.count("*").alias("n_rows"),
        F.min("file_pos").alias("first_pos"),
    )
    offsets_df = numbered_df.groupBy("entity").agg(
        F.min("row_no").alias("extract_start")
    )
    start_row = F.col("row_no") - F.col("extract_start")
    return ranges_df.join(offsets_df, "entity").select(
        "entity",
        start_row.alias("start_row"),
        (start_row + F.col("n_rows")).alias("end_row"),
        "n_rows",
        "first_pos",
    )


def load_error_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group logged errors by message and count the rows that were later accepted.

    Rows whose latest result is a failure are written, with their error, to one CSV per entity.
    """
    crm = CrmSource(spark, data_dir)
    job_dir = storage.resolve_output_folder(spark, out_dir, "rejects")
    results_df = storage.checkpoint(parse_logged_results(crm))
    summary_df = storage.checkpoint(
        summarize_row_results(results_df).select(*_ROW_KEYS, "outcome", "error")
    )
    with side_by_side(spark) as submit:
        for entity in LOGGED_LOADS:
            rejected_df = _filter_by_entity(summary_df, entity).filter(
                F.col("outcome") == "failed"
            )
            extract = crm.raw_extract(entity)
            # Force a sort-merge join: Spark estimates the cells array at the size of one element
            # and would otherwise broadcast the entire extract.
            rejects = extract.with_rows(
                extract.rows.join(rejected_df.hint("merge"), "file_pos")
            )
            submit(
                write_extract,
                rejects.with_cell("Error", F.col("error")),
                f"{job_dir}/{entity}",
            )

    failures_df = results_df.filter(F.col("outcome") == "failed")
    call_stats_df = failures_df.groupBy("entity", "error").agg(
        F.count("*").alias("n_results"),
        F.count_distinct("call_id").alias("n_calls"),
        F.max("sent_at").alias("last_seen"),
    )
    failed_rows_df = failures_df.select(*_ROW_KEYS, "error").distinct()
    row_stats_df = (
        failed_rows_df.join(summary_df.select(*_ROW_KEYS, "outcome"), _ROW_KEYS)
        .groupBy("entity", "error")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("outcome").isin(*ACCEPTED)).alias("n_recovered"),
            F.min("file_pos").alias("first_pos"),
        )
    )
    return call_stats_df.join(row_stats_df, ["entity", "error"]).select(
        *("entity", "error", "n_results", "n_calls"),
        *("n_rows", "n_recovered", "first_pos", "last_seen"),
    )


def resend_unaccepted_rows(
    crm: CrmSource, entity: str, endpoint: Endpoint, out_dir: str
) -> DataFrame:
    """Resend the rows of an extract that were never accepted, with control characters removed.

    Returns the load's records, each with the ``reason`` it was resent. Both logged and new results
    are stored in ``call_ledger``; new call and run IDs continue from the highest in the log.
    """
    ledger_path = f"{out_dir}/call_ledger"
    summary_df = summarize_row_results(
        store_results(parse_logged_results(crm, [entity]), ledger_path)
    )
    extract = crm.extract(entity)
    unaccepted_df = (
        extract.rows.join(_filter_by_entity(summary_df, entity), "file_pos", "left")
        .filter(F.coalesce("n_accepted", F.lit(0)) == 0)
        .select(
            "file_pos",
            "cells",
            F.coalesce("outcome", F.lit("not_sent")).alias("reason"),
        )
    )
    load = LOGGED_LOADS[entity].with_settings(
        name=f"resend_{entity}", cleaning=XML_SAFE, headers=crm.layouts.get(entity)
    )
    records_df = run_load(
        extract.with_rows(unaccepted_df), load, endpoint, out_dir
    ).records

    max_call_id, max_run_id = (
        crm.table("call_log").agg(F.max("call_id"), F.max("run_id")).first()
    )
    ledger_columns = {
        "call_id": F.col("batch_id") + (max_call_id or 0) + 1,
        "entity": F.lit(entity),
        "run_id": F.lit((max_run_id or 0) + 1).cast("bigint"),
        "batch_no": F.col("batch_id"),
        "attempt": F.col("attempts"),
        "sent_at": F.col("sent_at").cast("timestamp_ntz"),
        "outcome": outcome(F.col("status"), F.col("error")),
    }
    store_results(records_df.withColumns(ledger_columns), ledger_path)
    return records_df


def _deduplicated_calls(crm: CrmSource) -> DataFrame:
    """Return the call log deduplicated by ``call_id``, as a call may be logged twice."""
    return crm.table("call_log").dropDuplicates(["call_id"])


def _extract_row_keys(crm: CrmSource, entities: Sequence[str]) -> DataFrame:
    return stack(
        {name: crm.table(name).select("file_pos") for name in entities}, "entity"
    )


def _numbered_rows(crm: CrmSource, entities: Sequence[str]) -> DataFrame:
    """Return the row keys of all extracts with a ``row_no`` that is consecutive across them."""
    return number_rows(_extract_row_keys(crm, entities), _ROW_KEYS)


def _join_calls_to_rows(crm: CrmSource, rows: DataFrame) -> DataFrame:
    """Join each call to the numbered rows it sent.

    ``replies`` is sliced to the row's block, so its first element corresponds to row ``low``.
    """
    starts_df = rows.selectExpr(
        "entity", "file_pos AS first_pos", "row_no AS first_row"
    )
    calls_df = _deduplicated_calls(crm).filter(F.col("rows_sent") > 0)
    calls_df = lookup_join(
        calls_df, starts_df, ["entity", "first_pos"], ["call_id"], "inner"
    )
    first = F.col("first_row")
    last = F.least(first + F.col("rows_sent"), F.lit(rows.count())) - 1
    blocks = F.sequence(
        integer_divide(first, _BLOCK_ROWS), integer_divide(last, _BLOCK_ROWS)
    )
    low = F.greatest(first, F.col("block") * _BLOCK_ROWS)
    high = F.least(last, (F.col("block") + 1) * _BLOCK_ROWS - 1)
    is_answered = F.col("fault").isNull() & F.array_size("replies").eqNullSafe(
        F.col("rows_sent")
    )
    replies = F.slice(
        "replies", (low - first + 1).cast("int"), (high - low + 1).cast("int")
    )
    call_blocks_df = calls_df.withColumn("block", F.explode(blocks)).withColumns(
        {
            "low": low,
            "high": high,
            "answered": is_answered,
            "replies": F.when(is_answered, replies),
        }
    )
    row_blocks_df = rows.withColumn(
        "block", integer_divide(F.col("row_no"), _BLOCK_ROWS)
    )
    joined_df = lookup_join(
        call_blocks_df, row_blocks_df, ["entity", "block"], ["call_id"], "inner"
    )
    return joined_df.filter(F.col("row_no").between(F.col("low"), F.col("high")))


def _filter_by_entity(rows: DataFrame, entity: str) -> DataFrame:
    return rows.filter(F.col("entity") == entity).drop("entity")
