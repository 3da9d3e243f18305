"""Load an extract into an endpoint, with checkpointing so an interrupted run can be resumed.

The first run cleans, sorts and stages the records, so batches are identical across runs. Records
are then sent in waves: each row range is one Spark job of ``max_in_flight`` tasks, whose results
are written to the ledger before the next wave starts. A task handles at most its share of one wave,
and a wave takes several jobs if the endpoint is slow. While one wave is sent, other tasks prefetch
and encode the next. Later runs resume from the ledger. Delivery is at-least-once: see ``Call.key``.

Output directory layout::

    ledger/entity=<entity>/load=<name> results of all loads and runs
    faults/entity=<entity>/load=<name> masked error text of each failed call, referenced by results
    runs/<run_no>                      one metadata file per run
    loads/<name>/plan.json             location of the staged records, and wave boundaries
    loads/<name>/records-<run_no>      staged records, as they are sent
    loads/<name>/quarantine-<run_no>   malformed records
    loads/<name>/refused-<run_no>      records still rejected after splitting failed batches
    loads/<name>/annotated-<run_no>    the extract with its status column, as CSV
    loads/<name>/stop-<id>             marker written by a task to signal the others to stop
    loads/<name>/report.json           written last; marks the load as finished
"""

from __future__ import annotations

import logging
import uuid
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, fields, replace
from datetime import datetime, timezone
from functools import cached_property
from itertools import islice

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowferry import storage
from rowferry.functions.status import STATUS_HEADER, status_or_error, normalize_status
from rowferry.functions.text import Cleaner, null_to_empty, remove_control_characters
from rowferry.operators.batching import BatchingStrategy, FixedBatches, BatchWave
from rowferry.operators.numbering import NumberedTable
from rowferry.session import side_by_side
from rowferry.sinks.bulk import (
    DeliveryConfig,
    PackedBatches,
    SendContext,
    pack_batches,
    send_batches,
)
from rowferry.sinks.csv_files import write_each_file, write_extract
from rowferry.sinks.endpoint import Endpoint
from rowferry.sinks.ledger import (
    FAULTS,
    LEDGER,
    append_results,
    create_tables,
    get_latest_results,
    read_faults,
    read_stored_results,
    join_faults,
)
from rowferry.sinks.redaction import MaskingPolicy
from rowferry.sources.extract import Extract

log = logging.getLogger(__name__)

# Packing a wave can take longer than sending it to a fast endpoint, so prefetch several at once.
_LOOKAHEAD_WAVES = 2


@dataclass(frozen=True)
class WriteBackConfig:
    """Configuration for writing results back to the extract's status column.

    Attributes:
        show_errors: Write ``Error: <message>`` for rejected records instead of an empty status.
        keep_unsent: Preserve the existing status of unsent records instead of clearing it.
        each_file: Write each input file separately, with its own header.
    """

    show_errors: bool = False
    keep_unsent: bool = False
    each_file: bool = False

    def status(self, extract: Extract, was_sent: Column) -> Column:
        """Build the status cell from each record's ``status`` and ``error`` columns."""
        status, error = F.col("status"), F.col("error")
        sent_status = (
            status_or_error(status, error)
            if self.show_errors
            else normalize_status(status)
        )
        unsent_status = (
            null_to_empty(extract.cell(STATUS_HEADER))
            if self.keep_unsent
            else F.lit("")
        )
        return F.when(was_sent, sent_status).otherwise(unsent_status)

    def write(self, extract: Extract, path: str) -> None:
        """Write records as CSV, using ``import_status`` as the status column."""
        annotated = extract.with_cell(STATUS_HEADER, F.col("import_status"))
        (write_each_file if self.each_file else write_extract)(annotated, path)


@dataclass(frozen=True)
class LoadConfig:
    """Configuration for one load.

    Attributes:
        name: Identifies the load in its output directory and in the ledger.
        entity: The record type, or None to read it from each row's ``entity`` column.
        cleaning: Cleaning steps applied to every cell.
        write_back: If set, the extract is written back out with a status column.
        null_as_false: Send cells that are still null after cleaning as boolean false.
        headers: Maps each column to the header the target expects. Defaults to the extract's
            own headers.
        source: Identifies the data source, so that a rerun can detect if it has changed.
        masking: Policy for redacting cell values from stored errors and faults.
    """

    name: str
    entity: str | None
    cleaning: Sequence[Cleaner] = (null_to_empty, remove_control_characters)
    delivery: DeliveryConfig = DeliveryConfig()
    batching: BatchingStrategy = FixedBatches()
    write_back: WriteBackConfig | None = None
    null_as_false: bool = False
    headers: Mapping[str, str] | None = None
    source: str = "an unnamed source"
    masking: MaskingPolicy = MaskingPolicy()

    def with_settings(self, **settings) -> LoadConfig:
        """Return a copy with the given load, batching, delivery or masking fields overridden."""

        def apply_overrides(config):
            names = {field.name for field in fields(config)} & settings.keys()
            return replace(config, **{name: settings.pop(name) for name in names})

        load = apply_overrides(self)
        nested_configs = {
            name: apply_overrides(getattr(load, name))
            for name in ("batching", "delivery", "masking")
        }
        if settings:
            raise ValueError(
                f"{self.name} has no setting {', '.join(sorted(settings))}"
            )
        return replace(load, **nested_configs)


@dataclass(frozen=True)
class LoadReport:
    """Summary counts for a finished load. ``n_groups`` is None unless it was batched by group."""

    run_no: int
    n_read: int
    n_results: int
    n_batches: int
    n_groups: int | None
    annotated_path: str | None


@dataclass(frozen=True)
class LoadResult:
    """The result of a finished load. Its DataFrames read from storage and never resend records.

    In the ``stored_`` DataFrames, records from a failed call have a ``fault_id`` and no ``error``.
    The corresponding unprefixed properties join in the fault text.

    Attributes:
        order: The columns of ``records`` that define the input order.
        faults: The full, masked error text of each failed call, across all runs of the load.
        prepared: The records as they were sent, with ``row_no`` but without their results.
        import_status: Expression for each record's status cell, if write-back is enabled.
    """

    order: Sequence[str]
    report: LoadReport
    faults: DataFrame
    prepared: DataFrame
    stored_records: DataFrame
    stored_outcomes: DataFrame
    stored_ledger: DataFrame
    import_status: Column | None

    @cached_property
    def records(self) -> DataFrame:
        """Every record as it was sent, with ``row_no``, ``batch_id`` and its final result.

        Skipped records have null results; a trial run without write-back omits them.
        """
        records_df = join_faults(self.stored_records, self.faults)
        if self.import_status is None:
            return records_df
        return records_df.withColumn("import_status", self.import_status)

    @cached_property
    def outcomes(self) -> DataFrame:
        """The final results from the ledger, without the record data."""
        return join_faults(self.stored_outcomes, self.faults)

    @cached_property
    def ledger(self) -> DataFrame:
        """The load's results from all runs, including calls that aborted a run."""
        return join_faults(self.stored_ledger, self.faults)


class LoadStopped(RuntimeError):
    """Raised when a task fails to authenticate, or a call fails and the load is configured to stop.

    Completed results are in the ledger. ``row_no`` is the first row of the failed call.
    ``resume_row`` is the first row without a result, which is earlier if another task was lagging.
    """

    def __init__(
        self, load: str, batch_id: int, row_no: int, error: str, resume_row: int
    ) -> None:
        message = f"{load} stopped at batch {batch_id} (row {row_no}): {error}"
        super().__init__(f"{message}; resume from row {resume_row}")
        self.batch_id = batch_id
        self.row_no = row_no
        self.resume_row = resume_row


def start_run(spark: SparkSession, out_dir: str) -> int:
    """Allocate the next run number for an output directory, starting at 1."""
    run_no = max(map(int, storage.list_names(spark, f"{out_dir}/runs")), default=0) + 1
    run_metadata = {"started_at": datetime.now(timezone.utc).isoformat()}
    storage.write_note(spark, f"{out_dir}/runs/{run_no}", run_metadata)
    create_tables(spark, out_dir)
    return run_no


def run_load(
    extract: Extract,
    load: LoadConfig,
    endpoint: Endpoint,
    out_dir: str,
    run_no: int | None = None,
) -> LoadResult:
    """Send an extract, or resume the load if it was already started in ``out_dir``.

    A resumed load uses the records staged by its first run. To send corrected records, start in
    a new directory from the ``resume_row`` of ``LoadStopped``. Pass ``run_no`` to share one run
    number from ``start_run`` across several loads.
    """
    run = _LoadRun(extract.rows.sparkSession, load, out_dir, endpoint, run_no)
    return run.resume() or run.start(extract)


def resume_load(
    spark: SparkSession,
    load: LoadConfig,
    endpoint: Endpoint,
    out_dir: str,
    run_no: int | None = None,
) -> LoadResult | None:
    """Send any pending records without reading the source. Return None if never started."""
    return _LoadRun(spark, load, out_dir, endpoint, run_no).resume()


def read_load(spark: SparkSession, load: LoadConfig, out_dir: str) -> LoadResult | None:
    """Read a load's result from ``out_dir``, or return None if it has not finished."""
    return _StoredLoad(spark, load, out_dir).finished()


@dataclass(frozen=True)
class _LoadPlan:
    """The plan saved by the first run and reused by later runs, whose ``terms`` must match."""

    load_id: str
    run_no: int
    terms: str
    order: Sequence[str]
    layout: Sequence[str] | None
    table: NumberedTable
    waves: Sequence[BatchWave]
    n_groups: int | None

    @classmethod
    def from_note(cls, note: dict) -> _LoadPlan:
        table = NumberedTable(**note["table"])
        waves = [BatchWave(*wave) for wave in note["waves"]]
        return cls(**{**note, "table": table, "waves": waves})

    def extract(self, rows: DataFrame) -> Extract:
        return Extract(rows, self.order, self.layout)


@dataclass
class _StoredLoad:
    """Read access to a load's persisted state in an output directory."""

    spark: SparkSession
    load: LoadConfig
    out_dir: str

    def path(self, name: str) -> str:
        return f"{self.out_dir}/loads/{self.load.name}/{name}"

    def plan(self) -> _LoadPlan | None:
        plan_data = storage.read_marker(self.spark, self.path("plan.json"))
        return None if plan_data is None else _LoadPlan.from_note(plan_data)

    def finished(self) -> LoadResult | None:
        report_data = storage.read_marker(self.spark, self.path("report.json"))
        return (
            None
            if report_data is None
            else self.result(self.plan(), LoadReport(**report_data))
        )

    def ledger(self) -> DataFrame:
        return read_stored_results(self.spark, self.out_dir).filter(
            F.col("load") == self.load.name
        )

    def outcomes(self, plan: _LoadPlan, run_no: int) -> DataFrame:
        """Return each record's final result, given that run ``run_no`` completed the load."""
        # A load completed in a single run has one ledger row per record, so skip deduplication.
        return (
            self.ledger()
            if run_no == plan.run_no
            else get_latest_results(self.ledger())
        )

    def result(self, plan: _LoadPlan, report: LoadReport) -> LoadResult:
        outcomes_df = self.outcomes(plan, report.run_no).drop("load", "entity")
        prepared_df = plan.table.read(self.spark)
        records_df = prepared_df.join(outcomes_df, "row_no", "left")
        write_back = self.load.write_back
        was_sent = F.col("batch_id").isNotNull()
        return LoadResult(
            order=plan.order,
            report=report,
            faults=read_faults(self.spark, self.out_dir).filter(
                F.col("load") == self.load.name
            ),
            prepared=prepared_df,
            stored_records=records_df,
            stored_outcomes=outcomes_df,
            stored_ledger=self.ledger(),
            import_status=write_back
            and write_back.status(plan.extract(records_df), was_sent),
        )


@dataclass
class _LoadRun(_StoredLoad):
    """A single attempt to run a load to completion."""

    endpoint: Endpoint
    run_no: int | None

    def start(self, extract: Extract) -> LoadResult:
        self._begin_run()
        return self._finish(self._make_plan(extract))

    def resume(self) -> LoadResult | None:
        plan = self.plan()
        if plan is None:
            return None
        if plan.terms != self._terms():
            raise ValueError(
                f"{self.load.name} began with {plan.terms}; changes need a new folder"
            )
        result = self.finished()
        if result is not None:
            log.info("%s has finished before, so nothing is sent", self.load.name)
            return result
        self._begin_run()
        return self._finish(plan)

    def _begin_run(self) -> None:
        self.endpoint.connect()
        if self.spark.conf.get("spark.speculation", "false").lower() == "true":
            log.warning(
                "spark.speculation is on, so slow tasks may send their batches twice"
            )
        self.run_no = self.run_no or start_run(self.spark, self.out_dir)

    def _make_plan(self, extract: Extract) -> _LoadPlan:
        batching = self.load.batching
        delivery = self.load.delivery
        with side_by_side(self.spark) as submit:
            if extract.rejects is not None:
                submit(
                    extract.rejects.write.parquet,
                    self.path(f"quarantine-{self.run_no}"),
                )
            extract, first_row = (
                (extract, 0) if self.load.write_back else batching.narrow(extract)
            )
            extract = extract.with_rows(batching.arrange(extract)).clean(
                *self.load.cleaning
            )
            if self.load.headers is not None:
                extract = extract.with_headers(self.load.headers)
            path = self.path(f"records-{self.run_no}")
            table = NumberedTable.write(extract.rows, path, first_row)

        staged_df = table.read(self.spark)
        rows_per_wave = delivery.rows_per_task * delivery.max_in_flight
        plan = _LoadPlan(
            load_id=uuid.uuid4().hex,
            run_no=self.run_no,
            terms=self._terms(),
            order=extract.order,
            layout=extract.layout,
            table=table,
            waves=batching.waves(staged_df, first_row + table.n_rows, rows_per_wave),
            n_groups=batching.count_groups(staged_df),
        )
        storage.write_note(self.spark, self.path("plan.json"), asdict(plan))
        return plan

    def _finish(self, plan: _LoadPlan) -> LoadResult:
        self._send_waves(plan)
        n_results = self.outcomes(plan, self.run_no).count()
        n_expected = sum(wave.stop - wave.start for wave in plan.waves)
        if n_results != n_expected:
            raise RuntimeError(
                f"{self.load.name} has {n_results} results for {n_expected} records"
            )

        write_back = self.load.write_back
        report = LoadReport(
            run_no=self.run_no,
            n_read=plan.table.n_rows,
            n_results=n_results,
            n_batches=sum(wave.n_batches for wave in plan.waves),
            n_groups=plan.n_groups,
            annotated_path=(
                self.path(f"annotated-{self.run_no}") if write_back else None
            ),
        )
        result = self.result(plan, report)
        if write_back:
            write_back.write(plan.extract(result.records), report.annotated_path)
        if self.load.delivery.on_failure == "split":
            rejected_df = result.records.filter(F.col("error") != "")
            rejected_df.write.parquet(self.path(f"refused-{self.run_no}"))
        storage.write_note(self.spark, self.path("report.json"), asdict(report))
        log.info("%s finished: %s", self.load.name, report)
        return result

    def _send_waves(self, plan: _LoadPlan) -> None:
        # A wave starts only after all earlier waves complete, so at most one is partially sent.
        high_water_mark = 0
        if self.run_no != plan.run_no:
            high_water_mark = self.ledger().agg(F.max("row_no") + 1).first()[0] or 0
        waves = [wave for wave in plan.waves if wave.stop >= high_water_mark]
        unstarted_waves = [wave for wave in waves if wave.start >= high_water_mark]
        with closing(self._packed_ahead(plan, unstarted_waves)) as packed_waves:
            for wave in waves:
                n_rows = wave.stop - wave.start
                is_done = (
                    wave.start >= high_water_mark
                    and self._send(plan, next(packed_waves), wave) == n_rows
                )
                while not is_done:
                    pending_df = self._unsettled(plan, wave)
                    n_pending = pending_df.count()
                    is_done = (
                        n_pending == 0
                        or self._send(plan, self._pack(plan, pending_df), wave)
                        == n_pending
                    )
                log.info("%s is settled up to row %d", self.load.name, wave.stop)

    def _packed_ahead(
        self, plan: _LoadPlan, waves: Sequence[BatchWave]
    ) -> Iterator[PackedBatches]:
        """Yield packed waves in order, prefetching the next few and caching them until sent."""
        cached: dict[BatchWave, PackedBatches] = {}

        def pack_wave(wave: BatchWave) -> PackedBatches:
            return self._pack(
                plan, plan.table.read_range(self.spark, wave.start, wave.stop)
            )

        def prefetch_wave(wave: BatchWave) -> None:
            cached[wave] = pack_wave(wave)
            cached[wave].lanes.persist().count()

        try:
            with side_by_side(self.spark) as submit:
                first_packed = pack_wave(waves[0])
                lazy_futures = (submit(prefetch_wave, wave) for wave in waves[1:])
                prefetch_queue = deque(islice(lazy_futures, _LOOKAHEAD_WAVES))
                yield first_packed
                for wave in waves[1:]:
                    prefetch_queue.popleft().result()
                    prefetch_queue.extend(islice(lazy_futures, 1))
                    yield cached[wave]
                    cached.pop(wave).lanes.unpersist()
        finally:
            for unsent in cached.values():
                unsent.lanes.unpersist()

    def _unsettled(self, plan: _LoadPlan, wave: BatchWave) -> DataFrame:
        wave_df = plan.table.read_range(self.spark, wave.start, wave.stop)
        completed_df = self.ledger().filter(
            F.col("settled") & (F.col("row_no") >= wave.start)
        )
        return wave_df.join(completed_df, "row_no", "left_anti")

    def _pack(self, plan: _LoadPlan, rows: DataFrame) -> PackedBatches:
        load = self.load
        batched_df = rows.withColumns(
            {
                "entity": (
                    F.col("entity") if load.entity is None else F.lit(load.entity)
                ),
                "batch_id": load.batching.batch_id(),
                "lane": load.batching.lane(),
            }
        )
        return pack_batches(
            batched_df, plan.extract(rows).record(load.null_as_false), load.delivery
        )

    def _send(self, plan: _LoadPlan, batches: PackedBatches, wave: BatchWave) -> int:
        """Send all or part of a wave in one Spark job and return the number of completed rows."""
        load = self.load
        stop_uri = storage.full_uri(self.spark, self.path(f"stop-{uuid.uuid4().hex}"))
        context = SendContext(
            self.endpoint,
            load.delivery,
            load.masking,
            plan.load_id,
            self.run_no,
            stop_uri,
        )
        sent_df = send_batches(batches, context)
        results_df = sent_df.withColumns(
            {"load": F.lit(load.name), "run_no": F.lit(self.run_no)}
        )

        observation = Observation()
        is_fatal = (F.col("table") == FAULTS) & ~F.col("settled")
        results_df = results_df.observe(
            observation,
            F.count_if(F.col("table") == LEDGER).alias("n"),
            F.min(F.when(is_fatal, F.struct("batch_id", "row_no", "error"))).alias(
                "failure"
            ),
        )
        append_results(results_df, self.out_dir)
        metrics = observation.get
        if metrics["failure"] is not None:
            resume_row = self._unsettled(plan, wave).agg(F.min("row_no")).first()[0]
            raise LoadStopped(load.name, *metrics["failure"], resume_row)
        return metrics["n"]

    def _terms(self) -> str:
        """Serialize the settings that determine the payload, batching and target."""
        load = self.load
        settings = {
            "source": load.source,
            "target": getattr(self.endpoint, "target", "an unnamed target"),
            "batching": load.batching,
            "cleaning": [
                getattr(step, "__name__", type(step).__name__) for step in load.cleaning
            ],
            "null_as_false": load.null_as_false,
            "headers": load.headers and dict(sorted(load.headers.items())),
        }
        return ", ".join(f"{name} {value}" for name, value in settings.items())
