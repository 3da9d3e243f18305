"""Loads from the source tables, using the display headers that the target expects as field names.

Each job sends to ``endpoint``, which defaults to a scripted endpoint for dry runs. Rerunning with
the same ``out_dir`` resumes the job. A layout is an ordered mapping of column names to headers; by
default it comes from the ``display_header`` table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import constant_array, distinct_names
from rowferry.functions.text import strip
from rowferry.operators.frames import stack
from rowferry.operators.loading import LoadResult, resume_load, run_load, start_run
from rowferry.plans.exports import NULL_TEXT, contact_extract, lead_extract
from rowferry.plans.migration import SOURCE_TABLES, MigrationStep
from rowferry.sinks.csv_files import write_csv
from rowferry.sinks.endpoint import Endpoint
from rowferry.sinks.scripted import FieldCheckingEndpoint, ScriptedEndpoint, require
from rowferry.sources.crm import CrmSource
from rowferry.sources.extract import Extract
from rowferry.storage import checkpoint, resolve_output_folder

Layout = Mapping[str, str]

_RESULT_COLUMNS = ("batch_id", "batch_pos", "headers", "cells", "status", "error")


def migrate_prospects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: Endpoint = ScriptedEndpoint(require("Company Name", "missing name")),
    layout: Layout | None = None,
) -> DataFrame:
    """Export the prospects in the full lead layout, and load them as leads in parallel.

    The extract is also written to ``extract-<run_no>`` as CSV compatible with the lead load.
    """
    crm = CrmSource(spark, data_dir)
    step = MigrationStep.of(
        crm, "load_lead_clients", headers=layout or crm.layout("lead_client")
    )
    records = _export_and_load(step, lead_extract, endpoint, out_dir)
    return records.select("client_id", *_RESULT_COLUMNS)


def migrate_prospect_contacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: Endpoint = ScriptedEndpoint(require("Last Name", "missing name")),
    layout: Layout | None = None,
) -> DataFrame:
    """Export prospect contacts in the full contact layout, and load them ordered by role.

    The extract is also written to ``extract-<run_no>`` as CSV compatible with the contact load.
    """
    crm = CrmSource(spark, data_dir)
    headers = layout or crm.layout("lead_person")
    step = MigrationStep.of(crm, "load_lead_persons", headers=headers, sort_by=None)
    records = _export_and_load(step, contact_extract, endpoint, out_dir)
    return records.select("crm_person_id", *_RESULT_COLUMNS)


def migrate_tables_by_header(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint: Endpoint | None = None,
    layouts: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Run the seven table-based loads and return control totals for every field sent.

    Reconcile the totals against the target's counts to detect dropped or truncated fields.
    Nothing is sent unless every column of every table has a header in its table's layout.
    """
    crm = CrmSource(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "tables")
    layouts = {**crm.layouts, **(layouts or {})}
    steps = [
        MigrationStep.of(crm, name, headers=layouts.get(table, {}))
        for name, table in SOURCE_TABLES.items()
    ]
    fields_by_entity = {step.load.entity: _fields(step) for step in steps}
    if endpoint is None:
        endpoint = FieldCheckingEndpoint(
            {entity: [*fields.values()] for entity, fields in fields_by_entity.items()}
        )
    run_no = start_run(spark, folder)
    totals = {
        step.load.name: _compute_field_totals(
            step.run(endpoint, folder, run_no), fields_by_entity[step.load.entity]
        )
        for step in steps
    }
    return stack(totals, "job")


def _export_and_load(
    step: MigrationStep,
    export_fn: Callable[[CrmSource, Layout], Extract],
    endpoint: Endpoint,
    out_dir: str | None,
) -> DataFrame:
    crm, load = step.crm, step.load
    folder = resolve_output_folder(crm.spark, out_dir, load.name)
    result = resume_load(crm.spark, load, endpoint, folder)
    if result is None:
        run_no = start_run(crm.spark, folder)
        extract = export_fn(crm, load.headers)
        extract = extract.with_rows(checkpoint(extract.rows))
        table = extract.with_headers(load.headers).to_table()
        write_csv(table, f"{folder}/extract-{run_no}", NULL_TEXT)
        result = run_load(
            extract.with_nulls(crm.rules.null_tokens), load, endpoint, folder, run_no
        )
    headers = distinct_names(list(load.headers.values()))
    return result.records.withColumn("headers", constant_array(headers))


def _fields(step: MigrationStep) -> dict[str, str]:
    """Map each column of a step's source table to its target header."""
    extract = step.extract()
    return dict(zip(extract.layout, extract.with_headers(step.load.headers).layout))


def _compute_field_totals(result: LoadResult, fields: Layout) -> DataFrame:
    """Compute control totals per field, unioning outcomes and cells to avoid a row-level join."""
    status_counts = result.stored_outcomes.groupBy("status").agg(
        F.count("batch_id").alias("n")
    )
    rows = status_counts.unionByName(
        result.prepared.select("cells"), allowMissingColumns=True
    )
    is_created = strip(F.col("status")) == "created"
    count_exprs = [
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_sent"),
        F.coalesce(F.sum(F.when(is_created, F.col("n"))), F.lit(0)).alias("n_created"),
    ]
    totals = []
    for index, (name, header) in enumerate(fields.items()):
        byte_length = F.octet_length(F.get("cells", index))
        label_cols = F.lit(name).alias("column_name"), F.lit(header).alias("header")
        n_bytes = F.coalesce(F.sum(byte_length), F.lit(0)).alias("n_bytes")
        totals.append(
            F.struct(
                *label_cols,
                *count_exprs,
                F.count_if(byte_length > 0).alias("n_filled"),
                n_bytes,
            )
        )
    return rows.agg(F.array(*totals).alias("fields")).select(F.inline("fields"))
