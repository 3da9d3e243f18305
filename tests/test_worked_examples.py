"""Tests for exports, audits and reports against hand-computed results. All data is synthetic."""

from datetime import datetime

import pytest

from rowferry.plans import (
    call_log,
    export_audits,
    exports,
    leads,
    orders,
    preflight,
    profiles,
)
from tests.support import read_csv_output, extract, collect_rows, table

RULES = table(
    "rule_id rule_set from_value to_value",
    (1, "null_token", ""),
    (2, "null_token", "NULL"),
    (3, "company_type", "Managing Company"),
    (4, "venue_type", "Hotel"),
    (5, "exclude_id", "x"),
    (6, "type_map", "Hotel", "Lodging"),
    (7, "country_map", "US", "United States"),
    (8, "country_map", "us", "Never Used"),
)


def rows(df) -> list[tuple]:
    return sorted(collect_rows(df))


@pytest.fixture(scope="module")
def database(make_tables) -> str:
    """A managing company, its hotel, a prospect, an individual and an excluded, deleted company."""
    return make_tables(
        migration_rule=RULES,
        crm_type=table(
            "lookup_name type_id type_name old_type_id",
            ("property_type", 1, "Managing Company"),
            ("property_type", 2, "hotel "),
            ("property_type", 3, "Individual"),
            ("lead_source", 2, "Fair", 7),
            ("lead_source", 1, None, 7),
        ),
        crm_client=table(
            """client_id client_name property_type_id address_id lead_source_id
            management_company_id account_manager_id is_prospect is_deleted""",
            ("m", "Manage, Inc", 1, "a1", 7, "x", "staff"),
            ("h", "Harbour", 2, "a2", 7, "m", "gone"),
            ("p", "Prospect", None, "a3", 8, "M", None, 1),
            ("i", "Ivy", 3, "gone"),
            ("x", "Old Parent", 1, None, None, "NULL", None, 0, 1),
        ),
        crm_address=table(
            "address_id city country",
            ("a1", "Ayr", "US"),
            ("a2", "Bath", "us "),
            ("a3", "Cork", "Untied States"),
            ("a4", "Deal", "Peru"),
        ),
        crm_person=table(
            "person_id client_id first_name last_name is_primary is_technical",
            ("staff", None, None, "Stone"),
            ("p1", "p", "Pat", "Lee", True, True),
            ("p2", "p", "Sam", None, False),
            ("h1", "h", "Hal", "Roe", True),
        ),
    )


def test_company_export_returns_rows_and_writes_csv(spark, database, out):
    expected_row = ("m", "Manage, Inc", "Management Company", "Old Parent", " Stone")
    expected_row += (None, None, None, "Ayr", None, None, "United States")
    export_df = exports.export_companies(spark, database, out)
    assert rows(export_df) == [expected_row]
    assert read_csv_output(out) == [
        export_df.columns,
        [cell or "NULL" for cell in expected_row],
    ]


def test_contact_export_returns_rows_and_writes_csv(spark, database, out):
    expected_rows = [
        (
            "p1",
            "p",
            "Pat",
            "Lee",
            None,
            None,
            None,
            "Cork",
            "Untied States",
            "Primary,Technical",
        ),
        ("p2", "p", "Sam", None, None, None, None, "Cork", "Untied States", ""),
    ]
    assert rows(exports.export_lead_contacts(spark, database, out)) == expected_rows
    expected_csv = [
        ["NULL" if cell is None else cell for cell in row] for row in expected_rows
    ]
    assert sorted(read_csv_output(out)[1:]) == expected_csv


def test_exclusion_funnel_counts_first_any_and_sole_reason_matches(spark, database):
    assert rows(export_audits.export_exclusion_funnel(spark, database)) == [
        (1, "deleted", 1, 1, 0),
        (2, "prospect", 1, 1, 0),
        (3, "individual", 1, 1, 0),
        (4, "admin_company", 0, 0, 0),
        (5, "excluded_id", 0, 1, 0),
        (6, "not_property", 1, 4, 1),
        (7, "exported", 1, 1, 1),
    ]


def test_recode_coverage_reports_first_matching_rule(spark, database):
    assert rows(export_audits.recode_coverage(spark, database)) == [
        ("country", "US", "United States", 7, 1),
        ("country", "Untied States", "Untied States", None, 1),
        ("country", "us ", "United States", 7, 1),
        ("property_type", "Individual", "Individual", None, 1),
        ("property_type", "Managing Company", "Managing Company", None, 2),
        ("property_type", "hotel ", "Lodging", 6, 1),
    ]


def test_collation_sensitivity_reports_only_case_and_whitespace_variants(
    spark, database
):
    assert rows(export_audits.collation_sensitivity(spark, database)) == [
        ("h", "Property", "Unknown", "Lodging", "hotel ", "United States", "us ")
    ]


def test_duplicate_legacy_key_causes_join_fanout(spark, database):
    assert rows(export_audits.legacy_key_fanout(spark, database)) == [
        (7, 2, 2, [None, "Fair"], 4, 2),
        (8, 1, 0, [], 1, 0),
    ]


def test_country_mappings_are_suggested_only_for_close_matches(spark, database):
    assert rows(export_audits.suggest_country_mappings(spark, database)) == [
        ("Peru", 1, None, None),
        ("Untied States", 1, "United States", 2),
    ]


def test_foreign_keys_are_classified_as_missing_linked_or_dangling(spark, database):
    report_rows = rows(preflight.dangling_references(spark, database))
    assert report_rows[:5] == [
        ("crm_address", "client_id", 4, 4, 0, 0, 0),
        ("crm_client", "account_manager_id", 5, 3, 1, 1, 1),
        ("crm_client", "address_id", 5, 1, 3, 1, 1),
        ("crm_client", "management_company_id", 5, 2, 2, 1, 1),
        ("crm_person", "client_id", 4, 1, 3, 0, 0),
    ]
    assert [row[2:] for row in report_rows[5:]] == [(0, 0, 0, 0, 0)] * 4


def test_header_drift_reports_added_removed_and_moved_columns(spark, make_tables):
    earlier = datetime(2025, 9, 1)
    later = datetime(2025, 10, 1)
    deliveries = [(earlier, "\ufeffA,B\r\n1,2"), (later, "\nB,B"), (later, "")]
    files = [(file_id, "e", *delivery) for file_id, delivery in enumerate(deliveries)]
    data_dir = make_tables(
        extract_file=table("file_id entity exported_at csv_text", *files)
    )
    assert rows(profiles.header_drift_report(spark, data_dir)) == [
        ("e", "A", 1, 1, 0, 0, earlier, earlier),
        ("e", "B", 2, 0, 0, 1, earlier, later),
        ("e", "B.1", 1, 1, 1, 1, later, later),
    ]


def test_missing_value_profile_uses_first_matching_category(spark, make_tables):
    cells = [
        None,
        "",
        "NULL",
        "NULL",
        "\xa0",
        "NULL ",
        "\x1fa",
        "\u200b",
        "\U0001f4de" * 6,
    ]
    data_dir = make_tables(migration_rule=RULES, proposal=extract("notes", *zip(cells)))
    profile_df = profiles.missing_value_profile(spark, data_dir)
    assert rows(profile_df.filter("column_name IN ('notes', 'note')")) == [
        ("lead_history", "note", 0, 0, 0, 0, 0, 0, 0, None),
        ("proposal", "notes", 9, 1, 1, 2, 1, 2, 2, 6),
    ]


def test_duplicate_keys_conflict_only_when_records_differ_across_batches(
    spark, make_tables
):
    first_batch = [
        ("a", "Won"),
        ("b", None),
        ("c", "Won"),
        ("c", "Lost"),
        *[("NULL", "")] * 96,
    ]
    proposals = extract(
        "crm_proposal_id stage", *first_batch, ("a", "Lost"), ("b", "NULL")
    )
    data_dir = make_tables(migration_rule=RULES, proposal=proposals)
    assert rows(preflight.repeated_key_conflicts(spark, data_dir)) == [
        ("proposal", "a", 2, 2, 2, 0, 1000, True),
        ("proposal", "b", 2, 1, 2, 10, 1010, False),
        ("proposal", "c", 2, 2, 1, 20, 30, False),
    ]


def test_batch_results_use_latest_attempt(spark, make_tables):
    responses = [
        {"status": " created "},
        {"error": "no"},
        {"status": " ", "error": "no"},
        None,
    ]
    calls = [(1, 0, 2, None, responses)] * 2 + [
        (2, 0, 1, "timed out"),
        (3, 1, 1, "timed out"),
    ]
    columns = "run_id entity rows_sent call_id batch_no attempt fault replies"
    data_dir = make_tables(
        call_log=table(columns, *((9, "proposal", 5, *call) for call in calls))
    )
    assert rows(call_log.results_by_batch(spark, data_dir)) == [
        (9, "proposal", 0, 2, 1, 5, None, ["created", "Error: no", "", ""], 1),
        (9, "proposal", 1, 1, 3, 5, "timed out", [], 5),
    ]


def test_lead_bundle_sorts_contacts_by_role_and_deduplicates_services(
    spark, make_tables
):
    contacts = [
        ("a", "NULL"),
        ("a", "Primary"),
        ("a", None),
        ("a", "Billing"),
        ("A", "Billing"),
    ]
    services_csv = "CRM Lead ID,Service\na,TV\na, TV\na,Casting\na,NULL\nz,TV"
    data_dir = make_tables(
        migration_rule=RULES,
        lead_client=extract(
            "crm_client_id company_name", ("a", "Old"), ("a", "New"), ("b", None)
        ),
        lead_person=extract("crm_lead_id primary_contact_relationship", *contacts),
        lead_history=extract("crm_lead_id", ("a",), ("a",), ("z",)),
        extract_file=table(
            "file_id entity csv_text", (1, "lead_services", services_csv)
        ),
    )
    assert rows(leads.assemble_lead_bundles(spark, data_dir)) == [
        ("a", "New", [30, 10, 0, 20], ["Casting", "TV"], 2),
        ("b", None, [], [], 0),
    ]


def test_order_lines_are_paginated_and_nested_under_latest_header(spark, make_tables):
    lines = [("a", " x"), ("NULL", "y"), (" a", None), ("a", "z")]
    data_dir = make_tables(
        proposal=extract(
            "crm_proposal_id stage", ("a", "Draft"), ("a ", "Won"), ("NULL", "Lost")
        ),
        proposal_line=extract("crm_proposal_id catalog_code", *lines),
    )
    nested_df = orders.nest_order_lines(spark, data_dir, page_size=2)
    assert sorted(nested_df.collect()) == [
        ("NULL", 0, None, None, 1, [(10, "y", "", "")]),
        ("a", 0, None, "Won", 3, [(0, "x", "", ""), (20, "", "", "")]),
        ("a", 1, None, "Won", 3, [(30, "z", "", "")]),
    ]
