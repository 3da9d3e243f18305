"""Join leads to their contacts, services and notes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import collect_ordered
from rowferry.functions.text import missing_to_null, null_to_empty, strip
from rowferry.operators.joins import Lookup, lookup_join, star_join
from rowferry.operators.merge import latest_per_key
from rowferry.operators.numbering import number_rows
from rowferry.session import side_by_side
from rowferry.sources.crm import CrmSource
from rowferry.sources.extract import cell_under
from rowferry.storage import checkpoint, resolve_output_folder, store

# A lead's contacts are sorted in slices of 2**22 positions, so that no task sorts all of them.
_SLICE_BITS = 22


def link_lead_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each contact to its lead: ``linked``, ``repairable``, ``orphan`` or ``no_key``.

    A link is repairable if the ids differ only in case or surrounding whitespace. All contacts that
    are not ``linked`` are written to ``quarantine``.
    """
    crm = CrmSource(spark, data_dir)

    def normalize_id(col_name: str) -> Column:
        return F.upper(strip(F.col(col_name))).alias("repaired_id")

    lead_struct = F.struct(F.col("file_pos").alias("lead_pos"), "company_name")
    leads = crm.leads("company_name").select("*", normalize_id("crm_client_id"))
    exact_lookup = leads.select(
        F.col("crm_client_id").alias("crm_lead_id"), lead_struct.alias("exact")
    )
    normalized_lookup = latest_per_key(leads, ["repaired_id"], ["file_pos"]).select(
        "repaired_id", lead_struct.alias("near")
    )
    contacts = crm.table("lead_person")
    joined = star_join(
        contacts.select("file_pos", "crm_lead_id", normalize_id("crm_lead_id")),
        [
            Lookup(exact_lookup, ["crm_lead_id"]),
            Lookup(normalized_lookup, ["repaired_id"]),
        ],
        ["file_pos"],
    )
    is_key_missing = crm.is_missing("crm_lead_id")
    link_state = (
        F.when(is_key_missing, "no_key")
        .when(F.col("exact").isNotNull(), "linked")
        .when(F.col("near").isNotNull(), "repairable")
        .otherwise("orphan")
    )
    matched = joined.withColumn(
        "lead", F.when(~is_key_missing, F.coalesce("exact", "near"))
    )
    links = checkpoint(
        matched.select(
            "file_pos", "crm_lead_id", link_state.alias("link_state"), "lead.*"
        )
    )
    unlinked = links.filter(F.col("link_state") != "linked").select(
        "file_pos", "link_state"
    )
    folder = resolve_output_folder(spark, out_dir, "contact-links")
    contacts.join(unlinked, "file_pos").write.parquet(f"{folder}/quarantine")
    return links


def assemble_lead_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead with its contact positions in load order, its services and its note count."""
    crm = CrmSource(spark, data_dir)
    service_rows = crm.file_extract("lead_services").rows.select(
        cell_under("CRM Lead ID").alias("crm_client_id"),
        strip(cell_under("Service")).alias("service"),
    )
    services = (
        service_rows.filter(F.col("service") != "")
        .groupBy("crm_client_id")
        .agg(F.sort_array(F.collect_set("service")).alias("services"))
    )
    bundles = crm.leads("company_name")
    note_counts = _count_children(crm.table("lead_history"), "n_notes")
    for child_agg in (_contact_positions(crm), services, note_counts):
        bundles = bundles.join(child_agg, "crm_client_id", "left")
    return bundles.fillna(0, ["n_notes"]).select(
        "crm_client_id",
        "company_name",
        F.coalesce("contact_positions", F.array()).alias("contact_positions"),
        F.coalesce("services", F.array()).alias("services"),
        "n_notes",
    )


def sample_leads_for_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Take a stratified sample of leads for a staging run: ``share`` of each stratum, rounded up.

    Sampling depends only on the seed and the ids. The leads, all their contacts and notes, and the
    rules are written under their source table names, so loads can use the folder as their source.
    """
    crm = CrmSource(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "staging")
    leads = crm.leads("company_vs_property").select(
        "crm_client_id",
        null_to_empty(F.col("company_vs_property")).alias("stratum"),
        "file_pos",
    )
    sample_hash = F.xxhash64(F.lit(seed).cast("bigint"), "crm_client_id")
    ranked = number_rows(leads, ["stratum", sample_hash, "crm_client_id"])
    strata = ranked.groupBy("stratum").agg(
        F.min("row_no").alias("first_row"), F.count("*").alias("stratum_size")
    )
    numerator, denominator = (
        Fraction(share).limit_denominator(1_000_000).as_integer_ratio()
    )
    is_sampled = (F.col("row_no") - F.col("first_row")) * denominator < F.col(
        "stratum_size"
    ) * numerator
    sampled_rows = lookup_join(ranked, store(strata), ["stratum"], ["row_no"]).filter(
        is_sampled
    )
    sample = checkpoint(
        sampled_rows.select("crm_client_id", "stratum", "stratum_size", "file_pos")
    )

    lead_ids = sample.select(F.col("crm_client_id").alias("crm_lead_id"))

    def write_and_count_children(table_name: str, count_col: str) -> DataFrame:
        table = crm.table(table_name)
        path = f"{folder}/{table_name}.parquet"
        children = lookup_join(
            table, lead_ids, ["crm_lead_id"], ["file_pos"], "left_semi"
        )
        return _count_children(store(children.select(*table.columns), path), count_col)

    lead_records = crm.table("lead_client").join(sample, "file_pos", "left_semi")
    with side_by_side(spark) as submit:
        submit(lead_records.write.parquet, f"{folder}/lead_client.parquet")
        submit(
            crm.table("migration_rule").write.parquet,
            f"{folder}/migration_rule.parquet",
        )
        contacts_future = submit(write_and_count_children, "lead_person", "n_contacts")
        notes_future = submit(write_and_count_children, "lead_history", "n_notes")
    for future in (contacts_future, notes_future):
        sample = sample.join(future.result(), "crm_client_id", "left")
    return sample.fillna(0)


def _count_children(children: DataFrame, count_col: str) -> DataFrame:
    by_lead = children.groupBy(F.col("crm_lead_id").alias("crm_client_id"))
    return by_lead.agg(F.count("*").alias(count_col))


def _contact_positions(crm: CrmSource) -> DataFrame:
    """Collect the ``file_pos`` of each lead's contacts, ordered by role with nulls last."""
    role = missing_to_null(F.col("primary_contact_relationship"), crm.rules.null_tokens)
    slice_key = F.struct(role.isNull(), role, F.shiftright("file_pos", _SLICE_BITS))
    slices = (
        crm.table("lead_person")
        .filter(~crm.is_missing("crm_lead_id"))
        .groupBy(F.col("crm_lead_id").alias("crm_client_id"), slice_key.alias("place"))
        .agg(F.sort_array(F.collect_list("file_pos")).alias("positions"))
    )
    positions = F.flatten(collect_ordered("positions", "place"))
    return slices.groupBy("crm_client_id").agg(positions.alias("contact_positions"))
