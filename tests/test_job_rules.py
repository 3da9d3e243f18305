"""Edge-case tests for individual jobs, using synthetic datasets small enough to verify by hand."""

from datetime import datetime
from decimal import Decimal

from rowferry.plans import call_log, exports, identities, orders, profiles
from rowferry.sources.rules import Rules
from tests.support import extract, collect_rows, table


def test_classification_applies_rules_in_priority_order(spark, make_tables):
    types = enumerate(["Agent", "hotel ", "Individual"])
    data_dir = make_tables(
        crm_type=table(
            "lookup_name type_id type_name", *(("property_type", *t) for t in types)
        ),
        crm_client=table(
            "client_id property_type_id number_of_rooms is_parent_company",
            ("rooms", 0, 2, None),
            ("listed", 0, None, None),
            ("agent", 0, 1, None),
            ("venue", 1, None, 1),
            ("parent", None, None, 1),
            ("blank", None, None, 2),
            ("person", 2, 9, None),
        ),
    )
    rules = Rules(
        override_ids=["LISTED"], company_types=["Agent"], venue_types=["Hotel"]
    )
    classified_df = exports.classify_clients(spark, data_dir, rules)
    assert sorted(
        collect_rows(classified_df.select("rule_no", "client_id", "client_class"))
    ) == [
        (1, "rooms", "Property"),
        (2, "listed", "Property"),
        (3, "agent", "Company"),
        (4, "venue", "Property"),
        (5, "parent", "Company"),
        (6, "blank", "Unknown"),
    ]


def test_property_export_filtering_fallbacks_join_fanout_and_ordering(
    spark, make_tables
):
    clients = table(
        """client_id client_status_id lead_source_id legal_name custom_id is_admin_company
        is_deleted""",
        ("a", 1, None, "A Ltd", "", 2, 0),
        ("b", 2, 7, " ", None, None, None),
        ("c", None, 8, None, "code", 0, None),
        ("admin", None, None, None, None, 1, None),
        ("deleted", None, None, None, None, None, 2),
    )
    common_fields = {
        "number_of_rooms": 5,
        "client_name": "name",
        "import_id": "imported",
    }
    data_dir = make_tables(
        crm_client=[{**client, **common_fields} for client in clients],
        crm_type=table(
            "lookup_name type_id type_name old_type_id",
            ("client_status", 1, "Pending", None),
            ("client_status", 2, "active ", None),
            ("lead_source", 1, "Fair", 7),
            ("lead_source", 2, "Trade Fair", 7),
        ),
    )
    export_df = exports.export_properties(spark, data_dir)
    actual_df = export_df.select(
        "export_pos", "client_id", "contract_holder", "property_code"
    )
    assert sorted(collect_rows(actual_df)) == [
        (0, "c", "name", "code"),
        (1, "b", "name", "imported"),
        (2, "b", "name", "imported"),
        (3, "a", "A Ltd", ""),
    ]
    unmatched_df = export_df.select(
        "account_manager", "brand", "tv_service", "toll_free"
    ).distinct()
    assert collect_rows(unmatched_df) == [(" ", "", None, None)]


def test_single_nonconforming_value_changes_inferred_type(spark, make_tables):
    columns = {
        "integer": ["-7", "007"],
        "float": ["1", "+.5E-3"],
        "boolean": ["TRUE", "false"],
        "string": ["1", "1 "],
        "empty": ["", ""],
    }
    text = "\n".join(map(",".join, [columns, *zip(*columns.values())]))
    data_dir = make_tables(
        migration_rule=table("rule_id rule_set from_value", (1, "null_token", "")),
        extract_file=table("file_id entity csv_text", (1, "things", text)),
    )
    report = profiles.infer_column_types(spark, data_dir).collect()
    assert {row.column_name: row.inferred_type for row in report} == dict(
        zip(columns, columns)
    )
    assert [row.column_name for row in report if row.n_leading_zero] == ["integer"]


def test_logged_replies_map_to_rows_and_gaps_become_resume_ranges(spark, make_tables):
    created = {"status": "created"}
    rejected = {"error": "no"}
    calls = table(
        "call_id first_pos rows_sent fault replies",
        (1, 10, 2, None, [created, rejected]),
        (1, 10, 2, None, [created, rejected]),
        (2, 30, 1, "timed out", None),
        (3, 40, 1, None, [created, created]),
        (4, 50, 2, None, [None, created]),
        (5, 15, 1, None, [created]),
    )
    data_dir = make_tables(
        lead_history=extract("", *[()] * 6),
        proposal=extract("", ()),
        call_log=[
            {**c, "entity": "lead_history", "sent_at": datetime(2025, 1, 1)}
            for c in calls
        ],
    )
    ledger_df = call_log.ledger_from_call_log(spark, data_dir)
    assert sorted(collect_rows(ledger_df.select("file_pos", "outcome", "error"))) == [
        (10, "created", None),
        (20, "failed", "no"),
        (30, "failed", "timed out"),
        (40, "failed", "reply length mismatch"),
        (50, "unanswered", None),
    ]
    assert sorted(collect_rows(call_log.find_resume_ranges(spark, data_dir))) == [
        ("lead_history", 0, 1, 1, 0),
        ("lead_history", 3, 5, 2, 30),
        ("proposal", 0, 1, 1, 0),
    ]


def test_counts_contiguous_key_runs_across_block_boundaries(spark, make_tables):
    keys = ["a"] * 16_384 + ["b"] * 20_000 + [" a", None, ""]
    data_dir = make_tables(proposal_line=extract("crm_proposal_id", *zip(keys)))
    index_df = orders.proposal_group_index(spark, data_dir).orderBy("group_rank")
    assert collect_rows(
        index_df.select("group_rank", "proposal_key", "n_lines", "n_stretches")
    ) == [
        (0, "a", 16_385, 2),
        (1, "b", 20_000, 1),
        (2, "", 2, 1),
    ]


def test_order_totals_are_exact(spark, make_tables):
    max_amount = "999999999999.99"
    data_dir = make_tables(
        proposal=extract(
            "crm_proposal_id total_amount", ("a", "9"), ("a ", " 0.3"), ("b", "1")
        ),
        proposal_line=extract(
            "crm_proposal_id quantity unit_price",
            ("a", "1", "0.1"),
            ("a", "2", "0.10"),
            ("b", max_amount, max_amount),
        ),
    )
    totals_df = orders.reconcile_order_totals(spark, data_dir)
    assert sorted(
        collect_rows(totals_df.select("proposal_key", "line_total", "verdict"))
    ) == [
        ("a", Decimal("0.3"), "agrees"),
        ("b", Decimal(max_amount) ** 2, "differs"),
    ]


def test_clustering_ignores_emails_shared_by_too_many_leads(spark, make_tables):
    rows = [(f"p{n}", "none@x.example", None) for n in range(21)]
    rows += [(f"s{n:02}", " Desk@X.example", None) for n in range(20)] * 2
    rows += [("s19", None, "+1 (555) 010-0001"), ("t", None, "555.010.0001")]
    rows += [("too short", None, "010-0001")]
    data_dir = make_tables(
        lead_client=extract("crm_client_id email phone_number", *rows)
    )
    clusters_df = identities.duplicate_lead_clusters(spark, data_dir).filter(
        "cluster_size > 1"
    )
    assert collect_rows(clusters_df.groupBy("cluster_id", "cluster_size").count()) == [
        ("s00", 21, 21)
    ]
