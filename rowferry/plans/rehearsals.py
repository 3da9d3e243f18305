"""End-to-end dry runs of each migration load, from source to ledger, against a scripted endpoint.

A dry run uses the same code and settings as ``migrate`` does against the real target, but with no
delay between retries. The scripted endpoints reject records and fail calls deterministically, so a
team can preview what is sent and how each failure is recorded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.frames import stack
from rowferry.operators.loading import LoadResult, LoadStopped, resume_load, run_load
from rowferry.plans.call_log import resend_unaccepted_rows
from rowferry.plans.migration import MigrationStep, migrate
from rowferry.sinks.endpoint import Endpoint, LoginRefused, Record, Reply, Send
from rowferry.sinks.scripted import (
    ScriptedEndpoint,
    refuse_control_characters,
    require,
    require_key,
    simulate_timeout,
)
from rowferry.sources.crm import CrmSource
from rowferry.storage import resolve_output_folder

log = logging.getLogger(__name__)

_BATCH_COLUMNS = ("batch_id", "batch_pos")
_RESULT_COLUMNS = ("cells", "status", "error")


def _reply_to_note(record: Record) -> Reply:
    if not record.get("crm_lead_id", record.get("CRM Lead ID")):
        return {"error": "lead not found"}
    return {"status": "created"} if record.get("note", record.get("Note")) else {}


class _UnavailableEndpoint(ScriptedEndpoint):
    def connect(self) -> Send:
        raise LoginRefused("the target is closed for maintenance")


_KEY_REQUIRED_ENDPOINT = ScriptedEndpoint(require_key())
_KEY_REQUIRED_XML_ENDPOINT = ScriptedEndpoint(
    require_key(), [refuse_control_characters]
)
_UP_TO_TWO_TIMEOUTS = simulate_timeout(lambda call: call.attempt <= call.batch_id % 3)
_UP_TO_THREE_TIMEOUTS = simulate_timeout(lambda call: call.attempt <= call.batch_id % 4)

# Scripted endpoint used for each load's dry run.
SCRIPTED_ENDPOINTS: dict[str, Endpoint] = {
    "load_companies": _KEY_REQUIRED_XML_ENDPOINT,
    "load_addresses": ScriptedEndpoint(
        require("City", "missing city"),
        [simulate_timeout(lambda call: call.batch_id % 10 == 1)],
    ),
    "load_properties": ScriptedEndpoint(checks=[_UP_TO_THREE_TIMEOUTS]),
    "load_individuals": ScriptedEndpoint(require("Last Name", "missing name")),
    "load_opportunities": ScriptedEndpoint(require_key(status=" created ")),
    "load_site_surveys": _KEY_REQUIRED_ENDPOINT,
    "load_lead_clients": _KEY_REQUIRED_ENDPOINT,
    "load_lead_files_whole": _KEY_REQUIRED_XML_ENDPOINT,
    "load_lead_persons": _KEY_REQUIRED_ENDPOINT,
    "load_lead_services": _KEY_REQUIRED_ENDPOINT,
    "load_lead_history": ScriptedEndpoint(_reply_to_note),
    "load_sale_orders": ScriptedEndpoint(
        require_key(), [refuse_control_characters, _UP_TO_TWO_TIMEOUTS]
    ),
    "load_sale_order_lines": ScriptedEndpoint(
        require("CRM Proposal ID", "missing proposal"), [_UP_TO_THREE_TIMEOUTS]
    ),
}


def simulate_load(
    crm: CrmSource,
    name: str,
    out_dir: str | None = None,
    endpoint: Endpoint | None = None,
    **settings,
) -> LoadResult:
    """Run a single load. The jobs below forward their ``options`` to this function.

    Args:
        out_dir: Folder for the ledger and other output. Defaults to a new folder in shared storage.
        endpoint: Overrides the load's scripted endpoint. If set, the normal retry delay applies.
        settings: Keyword arguments for ``MigrationStep.of``, such as ``csv_path`` or ``start``.
    """
    if endpoint is None:
        endpoint = SCRIPTED_ENDPOINTS[name]
        settings = {"retry_wait": 0, **settings}
    return MigrationStep.of(crm, name, **settings).run(
        endpoint, resolve_output_folder(crm.spark, out_dir, name)
    )


def load_companies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load company files sequentially, continue after failed calls, and write statuses back."""
    result = simulate_load(CrmSource(spark, data_dir), "load_companies", **options)
    return result.records.select(
        *result.order, *_BATCH_COLUMNS, *_RESULT_COLUMNS, "import_status"
    )


def load_addresses(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load cleaned addresses in batches of 1,000; a failed call yields one error per record."""
    result = simulate_load(CrmSource(spark, data_dir), "load_addresses", **options)
    return result.records.select(*result.order, *_BATCH_COLUMNS, *_RESULT_COLUMNS)


def load_properties(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the property export from the source tables and load it in parallel with retries."""
    result = simulate_load(CrmSource(spark, data_dir), "load_properties", **options)
    export_key_cols = (F.col("row_no").alias("export_pos"), F.col("client_id"))
    key_cols = export_key_cols if "client_id" in result.order else result.order
    return result.records.select(
        *key_cols, *_BATCH_COLUMNS, *_RESULT_COLUMNS, "attempts"
    )


def load_individuals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Convert typed person rows to sanitized strings and load them in parallel."""
    result = simulate_load(CrmSource(spark, data_dir), "load_individuals", **options)
    return result.records.select(*result.order, *_BATCH_COLUMNS, *_RESULT_COLUMNS)


def load_opportunities(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load opportunity files sequentially and write them out with a new status column."""
    result = simulate_load(CrmSource(spark, data_dir), "load_opportunities", **options)
    return result.records.select(
        *result.order, *_BATCH_COLUMNS, *_RESULT_COLUMNS, "import_status"
    )


def load_site_surveys(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load site survey files, removing control characters without truncating long notes."""
    result = simulate_load(CrmSource(spark, data_dir), "load_site_surveys", **options)
    return result.records.select(
        *result.order, *_BATCH_COLUMNS, "headers", *_RESULT_COLUMNS
    )


def load_lead_clients(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load the lead extract in parallel, matching each result to its source row."""
    result = simulate_load(CrmSource(spark, data_dir), "load_lead_clients", **options)
    return result.records.select(*result.order, *_BATCH_COLUMNS, *_RESULT_COLUMNS)


def load_lead_files_whole(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Send each lead file in one call and write it back with statuses in its original layout."""
    result = simulate_load(
        CrmSource(spark, data_dir), "load_lead_files_whole", **options
    )
    return result.records.select(
        *result.order, "call_rows", "cells", "import_status", "error"
    )


def load_lead_persons(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load lead contacts sorted by role, with missing roles last."""
    result = simulate_load(CrmSource(spark, data_dir), "load_lead_persons", **options)
    return result.records.select(*result.order, *_BATCH_COLUMNS, *_RESULT_COLUMNS)


def load_lead_services(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load lead services with whitespace trimmed. A null in ``cells`` was sent as false."""
    result = simulate_load(CrmSource(spark, data_dir), "load_lead_services", **options)
    return result.records.select(*result.order, *_BATCH_COLUMNS, *_RESULT_COLUMNS)


def load_lead_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load lead notes sequentially and write back each note's status or error."""
    result = simulate_load(CrmSource(spark, data_dir), "load_lead_history", **options)
    return result.records.select(
        *result.order, *_BATCH_COLUMNS, *_RESULT_COLUMNS, "import_status"
    )


def load_sale_orders(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load quotes and orders in parallel with retries, returning one result per input record."""
    result = simulate_load(CrmSource(spark, data_dir), "load_sale_orders", **options)
    return result.records.select(
        *result.order, *_BATCH_COLUMNS, *_RESULT_COLUMNS, "attempts"
    )


def load_sale_order_lines(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load order lines in batches of 100 complete proposals, in file order within each proposal."""
    result = simulate_load(
        CrmSource(spark, data_dir), "load_sale_order_lines", **options
    )
    return result.records.select(
        *result.order, *_BATCH_COLUMNS, *_RESULT_COLUMNS, "attempts"
    )


def run_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate properties, site surveys, orders and order lines, with a restart halfway.

    The first run aborts on a simulated authentication failure at the orders step.
    """
    step_names = [
        "load_properties",
        "load_site_surveys",
        "load_sale_orders",
        "load_sale_order_lines",
    ]
    settings = dict.fromkeys(step_names, {"retry_wait": 0})
    folder = resolve_output_folder(spark, out_dir, "migration")
    first_run_endpoints = {
        **SCRIPTED_ENDPOINTS,
        "load_sale_orders": _UnavailableEndpoint(),
    }
    try:
        migrate(spark, data_dir, folder, first_run_endpoints, step_names, settings)
    except LoginRefused as exc:
        log.info("the first run ended: %s", exc)
    return migrate(spark, data_dir, folder, SCRIPTED_ENDPOINTS, step_names, settings)


def resume_from_offset(
    spark: SparkSession, data_dir: str, start: int | None = None, **options
) -> DataFrame:
    """Resume the history load at a row offset; earlier rows keep their existing status.

    ``start`` defaults to half the number of notes, capped at 10,900.
    """
    crm = CrmSource(spark, data_dir)
    if start is None:
        start = min(10_900, crm.table("lead_history").count() // 2)
    endpoint = ScriptedEndpoint(
        require("CRM Lead ID", "lead not found", status="updated")
    )
    result = simulate_load(
        crm, "load_lead_history", start=start, **{"endpoint": endpoint, **options}
    )
    return result.records.select(*result.order, "row_no", "batch_id", "import_status")


def restart_after_failed_call(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fail a sequential lead load at its middle batch, then resume it twice from persisted state.

    The result shows which run delivered each row and how many times the row was sent.
    """
    crm = CrmSource(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "restart")
    step = MigrationStep.of(crm, "load_lead_clients", max_in_flight=1)
    load, extract = step.load, step.extract()
    n_batches = len(range(0, extract.rows.count(), load.batching.batch_size))
    failing_endpoint = ScriptedEndpoint(
        checks=[simulate_timeout(lambda call: call.batch_id == n_batches // 2)]
    )
    try:
        run_load(extract, load, failing_endpoint, folder)
    except LoadStopped as exc:
        log.warning("%s", exc)
    resume_load(spark, load, ScriptedEndpoint(), folder)
    result = resume_load(spark, load, ScriptedEndpoint(), folder)

    times_sent = F.sum("attempts").cast("int").alias("times_sent")
    send_counts_df = result.stored_ledger.groupBy("row_no").agg(times_sent)
    records_df = result.stored_records.join(send_counts_df, "row_no")
    return records_df.select("file_pos", "batch_id", "run_no", "times_sent")


def rerun_marked_companies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Resend only the companies flagged in the marker column and write results to those rows."""
    rerun_options = {
        "marker_column": "Missed Items",
        "marker": "Missing",
        "endpoint": _KEY_REQUIRED_ENDPOINT,
    }
    result = simulate_load(
        CrmSource(spark, data_dir), "load_companies", **{**rerun_options, **options}
    )
    return result.records.select(*result.order, *_BATCH_COLUMNS, "import_status")


def trial_load_slices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run trial loads of individuals on the first 1,000 rows and on rows 2,999 to 3,999."""
    crm = CrmSource(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "trials")
    row_ranges = {"head": {"stop": 1000}, "slice": {"start": 2999, "stop": 4000}}
    trials = {
        trial: simulate_load(
            crm, "load_individuals", f"{folder}/{trial}", **row_range
        ).records
        for trial, row_range in row_ranges.items()
    }
    sent_df = stack(trials, "trial").filter(F.col("batch_id").isNotNull())
    return sent_df.select(
        "trial", "row_no", "person_id", *_BATCH_COLUMNS, "status", "error"
    )


def resend_unsettled_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: Endpoint = _KEY_REQUIRED_ENDPOINT,
) -> DataFrame:
    """Clean and resend the sale orders that were not accepted in any logged call."""
    folder = resolve_output_folder(spark, out_dir, "resend")
    records_df = resend_unaccepted_rows(
        CrmSource(spark, data_dir), "proposal", endpoint, folder
    )
    return records_df.select("file_pos", "reason", *_BATCH_COLUMNS, *_RESULT_COLUMNS)


def isolate_poison_records(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load sale orders, bisecting failed batches to isolate the records that cause the failures."""
    endpoint = ScriptedEndpoint(checks=[refuse_control_characters])
    bisect_options = {"on_failure": "split", "max_attempts": 1, "endpoint": endpoint}
    result = simulate_load(
        CrmSource(spark, data_dir), "load_sale_orders", **{**bisect_options, **options}
    )
    return result.records.select(
        *result.order,
        "batch_id",
        F.col("attempts").alias("n_calls"),
        F.col("call_rows").cast("int").alias("last_call_rows"),
        F.when(F.col("error").isNull(), "loaded")
        .otherwise("rejected")
        .alias("outcome"),
    )
