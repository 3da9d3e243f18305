"""Merge successive exports of leads and contacts into current-state tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import constant_array, distinct_names, collect_ordered
from rowferry.functions.status import STATUS_HEADER
from rowferry.functions.text import null_to_empty
from rowferry.operators.frames import stack
from rowferry.operators.joins import lookup_join
from rowferry.operators.merge import latest_per_key, upsert
from rowferry.sinks.csv_files import write_extract
from rowferry.sinks.versioned_table import VersionedTable
from rowferry.sources.crm import CrmSource
from rowferry.sources.extract import Extract, cell_under
from rowferry.storage import checkpoint, resolve_output_folder

LEAD_KEY = "crm_client_id"
LEAD_KEY_HEADER = "CRM Client Id"

# Leads were exported twice. Rows exported on or after this date belong to the second export.
SECOND_EXPORT_DATE = "2025-10-01"


def upsert_leads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutover: str = SECOND_EXPORT_DATE,
) -> DataFrame:
    """Upsert the lead exports from before and after ``cutover``, in order, into ``target``.

    A lead's latest record overwrites the entire stored row. Rows without a key go to ``quarantine``.
    """
    crm = CrmSource(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "leads")
    rows = crm.extract("lead_client", LEAD_KEY, "exported_at").clean(null_to_empty).rows
    is_key_missing = crm.is_missing(LEAD_KEY)
    VersionedTable(spark, f"{folder}/quarantine").replace(rows.filter(is_key_missing))

    target = VersionedTable(spark, f"{folder}/target")
    for in_export in (~_is_exported_since(cutover), _is_exported_since(cutover)):
        export = rows.filter(in_export & ~is_key_missing).drop("exported_at")
        latest = latest_per_key(export, [LEAD_KEY], ["file_pos"])
        target.replace(upsert(target.read(), latest, [LEAD_KEY]))
    return target.read().select(LEAD_KEY, "file_pos", "merge_status", "cells")


def upsert_lead_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert contacts into ``target`` and return the import status of every input row.

    Statuses match those of a sequential row-by-row upsert. Contacts with a missing key or an
    unknown lead are skipped and written to ``quarantine``.
    """
    crm = CrmSource(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "contacts")
    contacts = crm.table("lead_person")
    key = "crm_person_id"
    lead_ids = crm.table("lead_client").select(F.col(LEAD_KEY).alias("crm_lead_id"))
    leads = lead_ids.filter(~crm.is_missing("crm_lead_id")).distinct()
    joined = lookup_join(
        contacts,
        leads.withColumn("has_lead", F.lit(True)),
        ["crm_lead_id"],
        ["file_pos"],
    )
    error = F.when(crm.is_missing(key), "missing key").when(
        F.col("has_lead").isNull(), "lead not found"
    )
    validated = checkpoint(joined.select(*contacts.columns, error.alias("error")))
    rejected = validated.filter(F.col("error").isNotNull())
    accepted = validated.filter(F.col("error").isNull()).drop("error")
    VersionedTable(spark, f"{folder}/quarantine").replace(rejected)

    target = VersionedTable(spark, f"{folder}/target")
    target.replace(
        upsert(target.read(), latest_per_key(accepted, [key], ["file_pos"]), [key])
    )
    merged = target.read().select(
        key, "merge_status", F.col("file_pos").alias("last_pos")
    )
    contact_summary = (
        accepted.groupBy(key)
        .agg(F.min("file_pos").alias("first_pos"))
        .join(merged, key)
    )
    is_first = F.col("file_pos") == F.col("first_pos")
    accepted_statuses = lookup_join(
        accepted, contact_summary, [key], ["file_pos"]
    ).select(
        "file_pos",
        key,
        F.when(is_first, F.col("merge_status"))
        .otherwise("updated")
        .alias("import_status"),
        (F.col("file_pos") == F.col("last_pos")).alias("is_current"),
    )
    rejected_statuses = rejected.select(
        "file_pos", key, F.concat(F.lit("Error: "), "error"), F.lit(False)
    )
    return accepted_statuses.union(rejected_statuses)


def merge_drifted_lead_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge lead files with schema drift, taking each cell from the latest file that has it.

    An empty cell in a newer file clears the value; an absent column leaves it unchanged. The
    result has one row per lead and column, and ``target`` stores the same data with one row per
    lead. Records that are unreadable or have no key are written to ``quarantine``.
    """
    crm = CrmSource(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "lead-files")
    parsed = Extract.from_records(checkpoint(crm.file_records("leads")))
    extract = parsed.with_nulls(crm.rules.null_tokens)
    records = extract.rows.withColumn(LEAD_KEY, cell_under(LEAD_KEY_HEADER))
    missing_key_records = records.filter(F.col(LEAD_KEY).isNull()).drop(LEAD_KEY)
    rejected = stack(
        {"missing key": missing_key_records, "too long": extract.rejects}, "reason"
    )
    rejected.write.parquet(f"{folder}/quarantine")

    # Deduplicate before grouping: only a lead's latest record per layout can contribute a value.
    order_cols = ["exported_at", "file_id", "record_no"]
    valid_records = records.filter(F.col(LEAD_KEY).isNotNull()).select(
        LEAD_KEY, *order_cols, "headers", "cells"
    )
    versions = latest_per_key(valid_records, [LEAD_KEY, "headers"], order_cols)
    file_ids = F.array_repeat("file_id", F.size("cells")).alias("file_id")
    oldest_first = collect_ordered(
        F.arrays_zip("headers", "cells", file_ids), F.struct(*order_cols)
    )
    # Flatten records newest first, so each header's first occurrence holds its latest value.
    flattened = versions.groupBy(LEAD_KEY).agg(
        F.flatten(F.reverse(oldest_first)).alias("joined")
    )
    leads = checkpoint(flattened).select("*", "joined.headers", "joined.cells")

    excluded_headers = [LEAD_KEY_HEADER, STATUS_HEADER]
    value_headers = [
        name for name in parsed.all_headers() if name not in excluded_headers
    ]
    target = leads.select(LEAD_KEY, *map(cell_under, value_headers))
    columns = distinct_names([LEAD_KEY_HEADER, *value_headers], key=str.lower)
    target.toDF(*columns).write.parquet(f"{folder}/target")

    header = F.col("cell.headers")
    is_latest_value = (
        F.array_position("headers", header) == F.col("place") + 1
    ) & ~header.isin(excluded_headers)
    return (
        leads.select("*", F.posexplode("joined").alias("place", "cell"))
        .filter(is_latest_value)
        .select(LEAD_KEY, "cell.*")
        .toDF(LEAD_KEY, "column_name", "cell_value", "file_id")
    )


def diff_lead_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutover: str = SECOND_EXPORT_DATE,
) -> DataFrame:
    """Compare the lead exports from before and after ``cutover`` by lead key.

    Only added and changed leads need to be sent; they are written to ``delta`` as CSV.
    """
    crm = CrmSource(spark, data_dir)
    extract = crm.extract("lead_client", LEAD_KEY, "exported_at")

    def get_latest_record(in_export: Column) -> Column:
        return F.max(F.when(in_export, F.struct("file_pos", "cells")))

    pairs = (
        extract.rows.filter(~crm.is_missing(LEAD_KEY))
        .groupBy(LEAD_KEY)
        .agg(
            get_latest_record(~_is_exported_since(cutover)).alias("old"),
            get_latest_record(_is_exported_since(cutover)).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    differing_columns = F.filter(
        constant_array(extract.layout),
        lambda _, index: ~old["cells"][index].eqNullSafe(new["cells"][index]),
    )
    changed_columns = F.when(old.isNull() | new.isNull(), F.array()).otherwise(
        differing_columns
    )
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("same")
    )
    in_delta = change_kind.isin("added", "changed")
    changes = checkpoint(
        pairs.withColumn("changed_columns", changed_columns).select(
            LEAD_KEY,
            change_kind.alias("change_kind"),
            old["file_pos"].alias("old_pos"),
            new["file_pos"].alias("new_pos"),
            "changed_columns",
            F.when(in_delta, new).alias("due"),
        )
    )
    delta = extract.with_rows(changes.filter(F.col("due").isNotNull()).select("due.*"))
    write_extract(
        delta, f"{resolve_output_folder(spark, out_dir, 'lead-changes')}/delta"
    )
    return changes.drop("due")


def _is_exported_since(timestamp: str) -> Column:
    return F.col("exported_at") >= F.lit(timestamp).cast("timestamp_ntz")
