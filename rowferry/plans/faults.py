"""Diagnose load failures from untruncated error messages with cell values masked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.batching import FixedBatches
from rowferry.operators.loading import LoadConfig, LoadResult
from rowferry.operators.numbering import sum_before
from rowferry.plans.migration import AS_WRITTEN, MigrationStep
from rowferry.sinks.bulk import DeliveryConfig
from rowferry.sinks.endpoint import Call, CallFailedError, Endpoint, Record, Reply
from rowferry.sinks.ledger import get_latest_results
from rowferry.sinks.redaction import MaskingPolicy
from rowferry.sinks.scripted import ScriptedEndpoint, require_key, simulate_timeout
from rowferry.sources.crm import CrmSource
from rowferry.storage import resolve_output_folder, store

# Lead files have varying schemas, and in this load a batch can span file boundaries.
_LEAD_FILES_LOAD = LoadConfig(
    "log_load_faults",
    "leads",
    AS_WRITTEN,
    DeliveryConfig(max_in_flight=5, on_failure="record"),
    FixedBatches(100),
    masking=MaskingPolicy(exact_only=True, stock_messages=()),
)


def _fail_every_third_call(call: Call) -> None:
    if call.batch_id % 3 == 0:
        cells = (cell for record in call.records for cell in record.values())
        raise CallFailedError(f"cannot import: {'|'.join(cells)}")


def _reject_invalid_addresses(record: Record) -> Reply:
    email = record.get("Email")
    if email and "@" not in email:
        return {"error": f"invalid e-mail: {email}"}
    return {"status": "created"}


_ECHOING_ENDPOINT = ScriptedEndpoint(
    _reject_invalid_addresses, [_fail_every_third_call]
)
_TIMEOUT_ENDPOINT = ScriptedEndpoint(
    require_key(),
    [simulate_timeout(lambda call: call.attempt <= 3 - call.batch_id % 4)],
)


def log_load_faults(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: Endpoint = _ECHOING_ENDPOINT,
    **settings,
) -> DataFrame:
    """Load mixed-schema lead files and log each rejection and fault with cell values masked.

    The default ``endpoint`` is a scripted stub whose error messages echo the request payload.
    """
    step = MigrationStep(
        CrmSource(spark, data_dir),
        _LEAD_FILES_LOAD.with_settings(source=data_dir, **settings),
    )
    return build_fault_log(
        step.run(endpoint, resolve_output_folder(spark, out_dir, "faults"))
    )


def trace_retried_faults(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: Endpoint | None = None,
    **settings,
) -> DataFrame:
    """Load company files with up to three attempts per call, and report each failed attempt.

    Each row includes how many of the call's records eventually loaded. The default ``endpoint``
    is a scripted stub that times out successive batches 3, 2, 1 and 0 times, in a repeating cycle.
    """
    defaults = {"max_attempts": 3} if endpoint else {"max_attempts": 3, "retry_wait": 0}
    step = MigrationStep.of(
        CrmSource(spark, data_dir), "load_companies", **{**defaults, **settings}
    )
    result = step.run(
        endpoint or _TIMEOUT_ENDPOINT, resolve_output_folder(spark, out_dir, "retries")
    )
    faults_with_counts = with_loaded_counts(result.faults, result.stored_ledger)
    return faults_with_counts.select(
        "batch_id", "attempt", "first_row", "call_rows", "fault", "n_loaded"
    )


def with_loaded_counts(faults: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``n_loaded`` to each fault: the number of its call's records that eventually loaded.

    They may have loaded after a retry, a batch split or a rerun. ``ledger`` is the stored ledger
    of the same loads. Calls' row ranges nest when batches are split, so instead of a range join to
    the ledger, each count is the difference between the running counts at the two boundaries.
    """
    has_no_error = F.col("fault_id").isNull() & (F.coalesce("error", F.lit("")) == "")
    start = F.col("first_row")
    stop = F.col("first_row") + F.col("call_rows")
    calls = faults.withColumns({"start": 2 * start, "stop": 2 * stop})

    # Interleave records (odd positions) with call boundaries (even positions).
    loaded_positions = (
        get_latest_results(ledger)
        .filter(has_no_error)
        .select("load", 2 * F.col("row_no") + 1)
    )
    boundaries = calls.select(
        "load", F.explode(F.array("start", "stop")).alias("place")
    ).distinct()
    running_counts = sum_before(
        boundaries.union(loaded_positions),
        ["load"],
        "place",
        F.col("place") % 2,
        "before",
    )
    boundary_counts = store(
        running_counts.filter(F.col("place") % 2 == 0).select("load", "place", "before")
    )
    for boundary in ("start", "stop"):
        calls = calls.join(
            boundary_counts.toDF("load", boundary, f"before_{boundary}").hint("merge"),
            ["load", boundary],
        )
    n_loaded = F.col("before_stop") - F.col("before_start")
    return calls.select(*faults.columns, n_loaded.alias("n_loaded"))


def build_fault_log(result: LoadResult) -> DataFrame:
    """Return each sent record with its ``outcome``: ``call failed``, ``refused`` or its status.

    ``message`` holds the record's error or, on the first record of a failed call only, the full
    fault message. This keeps the log no larger than its two source tables, however long the
    fault messages are.
    """
    record_error = F.nullif("error", F.lit(""))
    faults = result.faults
    fault_messages = faults.select(
        "fault_id", F.col("first_row").alias("row_no"), "fault"
    )
    sent_records = result.stored_records.filter(F.col("batch_id").isNotNull())
    outcome = (
        F.when(F.col("fault_id").isNotNull(), "call failed")
        .when(record_error.isNotNull(), "refused")
        .otherwise(F.col("status"))
    )
    # Avoid a broadcast join: masked messages compress so well that on-disk size is misleading.
    return sent_records.join(
        fault_messages.hint("merge"), ["fault_id", "row_no"], "left"
    ).select(
        *result.order,
        "batch_id",
        outcome.alias("outcome"),
        F.coalesce("fault", record_error).alias("message"),
    )
