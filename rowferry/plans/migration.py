"""The thirteen loads of a CRM migration, and the entry point that runs them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import (
    null_to_empty,
    remove_control_characters,
    strip,
    strip_or_empty,
)
from rowferry.operators.batching import FileBatches, FixedBatches, GroupedBatches
from rowferry.operators.frames import union_all
from rowferry.operators.loading import (
    LoadConfig,
    LoadResult,
    WriteBackConfig,
    resume_load,
    run_load,
    start_run,
)
from rowferry.plans.exports import property_extract
from rowferry.sinks.bulk import DeliveryConfig
from rowferry.sinks.endpoint import Endpoint
from rowferry.sources.crm import EXTRACT_KEYS, CrmSource
from rowferry.sources.csv_files import read_csv
from rowferry.sources.extract import Extract
from rowferry.sources.rules import Rules
from rowferry.storage import checkpoint

AS_WRITTEN = (null_to_empty,)
XML_SAFE = (null_to_empty, remove_control_characters)

_SEQUENTIAL = DeliveryConfig()
_CONTINUE_ON_FAILURE = DeliveryConfig(on_failure="record")
_PARALLEL = DeliveryConfig(max_in_flight=5)
_RETRYING = DeliveryConfig(max_in_flight=5, max_attempts=3, on_failure="record")

# All loads in dependency order: parents before children.
LOADS = {
    load.name: load
    for load in (
        LoadConfig(
            "load_companies",
            "companies",
            AS_WRITTEN,
            _CONTINUE_ON_FAILURE,
            write_back=WriteBackConfig(),
        ),
        LoadConfig(
            "load_addresses",
            "addresses",
            XML_SAFE,
            _CONTINUE_ON_FAILURE,
            FixedBatches(1000),
        ),
        LoadConfig("load_properties", "properties", XML_SAFE, _RETRYING),
        LoadConfig("load_individuals", "individuals", XML_SAFE, _PARALLEL),
        LoadConfig(
            "load_opportunities",
            "opportunities",
            AS_WRITTEN,
            _SEQUENTIAL,
            write_back=WriteBackConfig(),
        ),
        LoadConfig("load_site_surveys", "site_surveys", XML_SAFE, _SEQUENTIAL),
        LoadConfig("load_lead_clients", "leads", AS_WRITTEN, _PARALLEL),
        LoadConfig(
            "load_lead_files_whole",
            "leads",
            AS_WRITTEN,
            _CONTINUE_ON_FAILURE,
            FileBatches(),
            WriteBackConfig(each_file=True),
        ),
        LoadConfig(
            "load_lead_persons",
            "lead_persons",
            AS_WRITTEN,
            _SEQUENTIAL,
            FixedBatches(sort_by="Primary Contact Relationship"),
        ),
        LoadConfig(
            "load_lead_services",
            "lead_services",
            (strip,),
            _SEQUENTIAL,
            null_as_false=True,
        ),
        LoadConfig(
            "load_lead_history",
            "lead_history",
            AS_WRITTEN,
            _SEQUENTIAL,
            write_back=WriteBackConfig(show_errors=True, keep_unsent=True),
        ),
        LoadConfig("load_sale_orders", "sale_orders", AS_WRITTEN, _RETRYING),
        LoadConfig(
            "load_sale_order_lines",
            "order_lines",
            (strip_or_empty,),
            DeliveryConfig(max_in_flight=7, max_attempts=3, on_failure="record"),
            GroupedBatches("CRM Proposal ID"),
        ),
    )
}

# Single-table loads. Properties come from an export, and the rest read their entity's files.
SOURCE_TABLES = {
    "load_addresses": "crm_address",
    "load_individuals": "crm_person",
    "load_lead_clients": "lead_client",
    "load_lead_persons": "lead_person",
    "load_sale_orders": "proposal",
    "load_sale_order_lines": "proposal_line",
    "load_lead_history": "lead_history",
}


@dataclass(frozen=True)
class MigrationStep:
    """A load and its source: either the ``crm`` tables or a CSV file or folder."""

    crm: CrmSource
    load: LoadConfig
    csv_path: str | None = None
    encoding: str = "utf-8"

    @classmethod
    def of(
        cls,
        crm: CrmSource,
        name: str,
        csv_path: str | None = None,
        encoding: str = "utf-8",
        **settings,
    ) -> MigrationStep:
        """Create a step from ``LOADS``, with any overrides accepted by ``LoadConfig.with_settings``.

        For table sources, ``headers`` defaults to the layout with the same name as the table.
        """
        if csv_path is None:
            defaults = {"source": crm.data_dir}
            if name in SOURCE_TABLES:
                defaults["headers"] = crm.layouts.get(SOURCE_TABLES[name])
        else:
            defaults = {"source": f"{csv_path} in {encoding}"}
        return cls(
            crm,
            LOADS[name].with_settings(**{**defaults, **settings}),
            csv_path,
            encoding,
        )

    def extract(self) -> Extract:
        """Read the records to load. Parsed files are checkpointed, as a load scans them repeatedly.

        Null tokens are converted to nulls for all entities except order lines, which are read as is.
        """
        crm, entity = self.crm, self.load.entity
        if self.csv_path is not None:
            records = read_csv(crm.spark, self.csv_path, self.encoding)
            extract = Extract.from_records(checkpoint(records))
        elif self.load.name in SOURCE_TABLES:
            extract = table_extract(crm, SOURCE_TABLES[self.load.name])
        elif entity == "properties":
            extract = property_extract(crm)
        else:
            extract = Extract.from_records(checkpoint(crm.file_records(entity)))
        return (
            extract
            if entity == "order_lines"
            else extract.with_nulls(crm.rules.null_tokens)
        )

    def run(
        self, endpoint: Endpoint, out_dir: str, run_no: int | None = None
    ) -> LoadResult:
        """Run the load, or resume it without rereading the source if already started in ``out_dir``."""
        resumed = resume_load(self.crm.spark, self.load, endpoint, out_dir, run_no)
        return resumed or run_load(self.extract(), self.load, endpoint, out_dir, run_no)


def table_extract(crm: CrmSource, name: str) -> Extract:
    """Read an extract table in file order, or a database table ordered by its first column."""
    table = crm.table(name)
    if name in EXTRACT_KEYS:
        return crm.raw_extract(name)
    return Extract.from_table(table, table.columns[:1])


def migrate(
    spark: SparkSession,
    data_dir: str | None,
    out_dir: str,
    endpoint: Endpoint | Mapping[str, Endpoint],
    names: Sequence[str] = tuple(LOADS),
    settings: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Run the named loads sequentially in dependency order and return one summary row per load.

    If a load aborts, the run stops. Rerunning with the same ``out_dir`` skips the completed
    loads and resumes the interrupted one.

    Args:
        data_dir: Directory of the source tables. May be None if every load reads CSV; the default
            null tokens then apply.
        endpoint: The target endpoint, or a mapping of load name to endpoint.
        settings: Overrides by load name: a ``csv_path`` to read instead of the source tables, its
            ``encoding``, and any setting accepted by ``LoadConfig.with_settings``.
    """
    settings = settings or {}
    unknown_loads = sorted({*names, *settings} - LOADS.keys())
    if unknown_loads:
        raise ValueError(f"unknown loads: {', '.join(unknown_loads)}")
    if not names:
        raise ValueError("no load is named")
    for name in names:
        if data_dir is None and settings.get(name, {}).get("csv_path") is None:
            raise ValueError(f"{name} needs a csv_path or a data_dir")
    crm = (
        CrmSource(spark, "", Rules())
        if data_dir is None
        else CrmSource(spark, data_dir)
    )
    steps = [
        MigrationStep.of(crm, name, **settings.get(name, {}))
        for name in LOADS
        if name in names
    ]
    endpoints = (
        endpoint if isinstance(endpoint, Mapping) else dict.fromkeys(names, endpoint)
    )
    targets = [endpoints[step.load.name] for step in steps]

    run_no = start_run(spark, out_dir)
    summaries = [
        _summarize_step(step_no, step.load, step.run(target, out_dir, run_no))
        for step_no, (step, target) in enumerate(zip(steps, targets), 1)
    ]
    return union_all(summaries).orderBy("step_no")


def _summarize_step(step_no: int, load: LoadConfig, result: LoadResult) -> DataFrame:
    return result.stored_outcomes.agg(
        F.lit(step_no).alias("step_no"),
        F.lit(load.name).alias("job"),
        F.lit(result.report.run_no).alias("run_no"),
        F.count("*").alias("n_records"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.count_if(strip(F.col("status")) == "created").alias("n_created"),
        F.count_if((F.col("error") != "") | F.col("fault_id").isNotNull()).alias(
            "n_failed"
        ),
    )
