"""Tests for the side outputs of batch jobs and how reruns affect them."""

import json
from pathlib import Path

from pyspark.sql import functions as F

from rowferry.plans import (
    call_log,
    exports,
    extracts,
    leads,
    merges,
    orders,
    preflight,
    rehearsals,
)
from rowferry.sinks.versioned_table import VersionedTable
from rowferry.sources.crm import EXTRACT_KEYS, CrmSource
from tests.support import RecordingEndpoint, read_csv_output, collect_rows


def values(df, column_name: str) -> list:
    return sorted(value for (value,) in collect_rows(df.select(column_name)))


def test_lead_export_is_written_in_order_with_null_as_text(
    strict_spark, awkward_dir, out
):
    export_df = exports.export_leads(strict_spark, awkward_dir, out).orderBy(
        "export_pos"
    )
    records = collect_rows(export_df.drop("export_pos").fillna("NULL"))
    assert len(records) > 50
    assert read_csv_output(out) == [
        export_df.drop("export_pos").columns,
        *map(list, records),
    ]


def test_payloads_include_all_fields_and_manifest_omits_records(
    spark, awkward_dir, out
):
    batches_df = extracts.pack_batch_payloads(
        spark, awkward_dir, out, batch_size=150, start=20
    )
    lines = values(spark.read.text(f"{out}/payloads"), "value")
    payloads = {batch["batch_id"]: batch["records"] for batch in map(json.loads, lines)}
    headers = CrmSource(spark, awkward_dir).extract("lead_client").layout
    assert payloads == {
        batch.batch_id: [dict(zip(headers, cells)) for cells in batch.records]
        for batch in batches_df.collect()
    }
    manifest_df = spark.read.parquet(f"{out}/manifest")
    assert "records" not in manifest_df.columns
    assert values(manifest_df, "start_row") == [20, 170, 320]


def test_preflight_quarantines_rows_with_fatal_problems(spark, awkward_dir, out):
    problems_df = preflight.preflight_validation(spark, awkward_dir, out)
    fatal_rows = problems_df.filter(
        F.col("problem").isin("missing_key", "control_character")
    ).collect()
    for name in EXTRACT_KEYS:
        output_df = spark.read.parquet(f"{out}/{name}")
        invalid_positions = sorted(
            {row.file_pos for row in fatal_rows if row.table_name == name}
        )
        assert (
            invalid_positions
            and values(output_df.filter("verdict = 'quarantined'"), "file_pos")
            == invalid_positions
        )
        assert output_df.count() == CrmSource(spark, awkward_dir).table(name).count()


def test_call_ledger_rerun_adds_no_rows(spark, awkward_dir, out):
    first_count = call_log.ledger_from_call_log(spark, awkward_dir, out).count()
    assert (
        call_log.ledger_from_call_log(spark, awkward_dir, out).count()
        == first_count
        > 0
    )
    assert len(list(Path(out, "call_ledger").glob("*/entity=proposal"))) == 1


def test_resend_appends_to_ledger_and_skips_accepted_rows(
    spark, awkward_dir, tmp_path, out
):
    initial_ledger = call_log.ledger_from_call_log(spark, awkward_dir, out).collect()
    accepted = ("created", "updated")
    accepted_positions = {
        r.file_pos
        for r in initial_ledger
        if r.entity == "proposal" and r.outcome in accepted
    }
    endpoint = RecordingEndpoint(tmp_path)
    for _ in range(2):
        resent_df = rehearsals.resend_unsettled_orders(
            spark, awkward_dir, out, endpoint
        )
    n_sent = sum(len(call["records"]) for call in endpoint.calls())
    assert accepted_positions and n_sent == 520 - len(accepted_positions)
    assert accepted_positions.isdisjoint(values(resent_df, "file_pos"))
    assert (
        spark.read.parquet(f"{out}/call_ledger").count() == len(initial_ledger) + n_sent
    )


def test_annotated_extracts_have_one_status_column_in_input_order(
    spark, awkward_dir, out
):
    statuses = (
        call_log.attach_logged_results(spark, awkward_dir, out)
        .orderBy("file_pos")
        .collect()
    )
    for entity, n_columns in (("lead_history", 7), ("proposal", 9)):
        header, *records = read_csv_output(f"{out}/{entity}")
        assert (len(header), header[-1]) == (n_columns, "Import Status")
        expected = [row.import_status for row in statuses if row.entity == entity]
        assert [record[-1] for record in records] == expected


def test_reject_files_match_reconciled_failure_counts(spark, awkward_dir, out):
    call_log.load_error_summary(spark, awkward_dir, out)
    for totals in call_log.reconcile_loads(spark, awkward_dir).collect():
        header, *records = read_csv_output(f"{out}/{totals.entity}")
        assert header[-1] == "Error" and all(record[-1] for record in records)
        assert len(records) == totals.n_failed > 0


def test_lead_upsert_is_idempotent(spark, awkward_dir, out):
    first_df, second_df = (
        merges.upsert_leads(spark, awkward_dir, out) for _ in range(2)
    )
    before, after = (
        sorted(collect_rows(df.drop("merge_status"))) for df in (first_df, second_df)
    )
    assert before == after
    crm = CrmSource(spark, awkward_dir)
    missing_key_df = crm.table("lead_client").filter(crm.is_missing("crm_client_id"))
    quarantine_df = VersionedTable(spark, f"{out}/quarantine").read()
    assert values(quarantine_df, "file_pos") == values(missing_key_df, "file_pos") != []


def test_contact_upsert_is_idempotent(spark, awkward_dir, out):
    first_df, second_df = (
        merges.upsert_lead_contacts(spark, awkward_dir, out) for _ in range(2)
    )
    assert "created" in values(first_df, "import_status")
    assert "created" not in values(second_df, "import_status")
    target = VersionedTable(spark, f"{out}/target")
    before, after = (
        sorted(collect_rows(target.read(n).drop("merge_status"))) for n in range(2)
    )
    assert before == after
    assert values(target.read(), "file_pos") == values(
        first_df.filter("is_current"), "file_pos"
    )
    rejected_df = first_df.filter(F.col("import_status").startswith("Error"))
    assert (
        VersionedTable(spark, f"{out}/quarantine").read().count()
        == rejected_df.count()
        > 0
    )


def test_merge_preserves_omitted_columns_but_nulls_empty_cells(spark, make_tables, out):
    files = [
        (2, "CRM Client Id,A\nk,\n,lost"),
        (1, "B,CRM Client Id,A,Import Status\nb,k,a,created"),
    ]
    data_dir = make_tables(
        migration_rule=[{"rule_id": 1, "rule_set": "null_token", "from_value": ""}],
        extract_file=[
            {
                "file_id": n,
                "entity": "leads",
                "exported_at": exported_at,
                "csv_text": text,
            }
            for n, (exported_at, text) in enumerate(files)
        ],
    )
    merges.merge_drifted_lead_files(spark, data_dir, out)
    [lead] = spark.read.parquet(f"{out}/target").collect()
    assert lead.asDict() == {"CRM Client Id": "k", "A": None, "B": "b"}
    quarantine_df = spark.read.parquet(f"{out}/quarantine")
    assert collect_rows(quarantine_df.select("reason", "cells")) == [
        ("missing key", [None, "lost"])
    ]


def test_delta_contains_added_and_changed_leads(spark, generated_dir, out):
    changes_df = merges.diff_lead_exports(spark, generated_dir, out)
    expected_df = changes_df.filter(
        F.col("change_kind").isin("added", "changed")
    ).orderBy("new_pos")
    written_ids = [record[0] for record in read_csv_output(f"{out}/delta")[1:]]
    assert written_ids == [row.crm_client_id for row in expected_df.collect()] != []


def test_unlinked_contacts_are_quarantined(spark, awkward_dir, out):
    links_df = leads.link_lead_contacts(spark, awkward_dir, out)
    assert set(values(links_df, "link_state")) == {
        "linked",
        "repairable",
        "orphan",
        "no_key",
    }
    unlinked_df = links_df.filter(F.col("link_state") != "linked")
    quarantine_df = spark.read.parquet(f"{out}/quarantine")
    assert values(quarantine_df, "file_pos") == values(unlinked_df, "file_pos")


def test_lines_of_held_back_groups_are_quarantined(spark, awkward_dir, out):
    plan_df = orders.plan_grouped_batches(
        spark, awkward_dir, out, max_lines=6, groups_per_batch=50
    )
    held_back, *batches = plan_df.orderBy("batch_id").collect()
    assert held_back.batch_id == orders.HELD_BACK
    assert spark.read.parquet(f"{out}/quarantine").count() == held_back.n_lines
    assert max(batch.largest_group for batch in batches) == 6
    assert spark.read.parquet(f"{out}/groups").filter("batch_id = 0").count() == 50
