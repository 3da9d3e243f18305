"""Check that each job with a reference SQL query matches its rows, column names and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowferry.plans import (
    call_log,
    call_log_sql,
    export_audits,
    exports,
    exports_sql,
    extracts,
    extracts_sql,
    faults,
    faults_sql,
    headed_loads,
    headed_loads_sql,
    identities,
    identities_sql,
    leads,
    leads_sql,
    merges,
    merges_sql,
    orders,
    orders_sql,
    preflight,
    preflight_sql,
    profiles,
    profiles_sql,
    rehearsals,
    rehearsals_sql,
    target_tables,
    target_tables_sql,
)
from rowferry.streaming import (
    call_streams,
    file_streams,
    final_state_sql,
    lead_streams,
    line_streams,
)
from tests.support import assert_matches_sql, assert_scalable_plan

SQL_BY_JOB = {
    exports.export_properties: exports_sql.PROPERTY_EXPORT_SQL,
    exports.classify_clients: exports_sql.CLIENT_CLASSES_SQL,
    exports.export_companies: exports_sql.COMPANY_EXPORT_SQL,
    exports.export_leads: exports_sql.LEAD_EXPORT_SQL,
    exports.export_lead_contacts: exports_sql.LEAD_CONTACT_EXPORT_SQL,
    export_audits.export_exclusion_funnel: exports_sql.EXCLUSION_FUNNEL_SQL,
    export_audits.recode_coverage: exports_sql.RECODE_COVERAGE_SQL,
    export_audits.collation_sensitivity: exports_sql.COLLATION_DIFFERENCES_SQL,
    export_audits.legacy_key_fanout: exports_sql.LEGACY_KEY_FANOUT_SQL,
    export_audits.suggest_country_mappings: exports_sql.COUNTRY_SUGGESTIONS_SQL,
    extracts.read_extract_files: extracts_sql.FILE_RECORDS_SQL,
    extracts.read_order_line_files: extracts_sql.ORDER_LINE_RECORDS_SQL,
    extracts.cast_lead_columns: extracts_sql.TYPED_LEADS_SQL,
    extracts.stringify_typed_columns: extracts_sql.CLIENT_TEXTS_SQL,
    extracts.csv_round_trip: extracts_sql.WRITTEN_HISTORY_SQL,
    extracts.pack_batch_payloads: extracts_sql.BATCH_PAYLOADS_SQL,
    profiles.header_drift_report: profiles_sql.HEADER_DRIFT_SQL,
    profiles.infer_column_types: profiles_sql.COLUMN_TYPES_SQL,
    profiles.missing_value_profile: profiles_sql.MISSING_VALUES_SQL,
    preflight.preflight_validation: preflight_sql.CELL_PROBLEMS_SQL,
    preflight.dangling_references: preflight_sql.FOREIGN_KEY_COUNTS_SQL,
    preflight.repeated_key_conflicts: preflight_sql.KEY_CONFLICTS_SQL,
    rehearsals.load_companies: rehearsals_sql.COMPANY_LOAD_SQL,
    rehearsals.load_addresses: rehearsals_sql.ADDRESS_LOAD_SQL,
    rehearsals.load_properties: rehearsals_sql.PROPERTY_LOAD_SQL,
    rehearsals.load_individuals: rehearsals_sql.INDIVIDUAL_LOAD_SQL,
    rehearsals.load_opportunities: rehearsals_sql.OPPORTUNITY_LOAD_SQL,
    rehearsals.load_site_surveys: rehearsals_sql.SITE_SURVEY_LOAD_SQL,
    rehearsals.load_lead_clients: rehearsals_sql.LEAD_LOAD_SQL,
    rehearsals.load_lead_files_whole: rehearsals_sql.WHOLE_FILE_LOAD_SQL,
    rehearsals.load_lead_persons: rehearsals_sql.LEAD_PERSON_LOAD_SQL,
    rehearsals.load_lead_services: rehearsals_sql.LEAD_SERVICE_LOAD_SQL,
    rehearsals.load_lead_history: rehearsals_sql.LEAD_HISTORY_LOAD_SQL,
    rehearsals.load_sale_orders: rehearsals_sql.SALE_ORDER_LOAD_SQL,
    rehearsals.load_sale_order_lines: rehearsals_sql.ORDER_LINE_LOAD_SQL,
    rehearsals.run_migration: rehearsals_sql.MIGRATION_SUMMARY_SQL,
    rehearsals.resume_from_offset: rehearsals_sql.RESUMED_LOAD_SQL,
    rehearsals.restart_after_failed_call: rehearsals_sql.RESTARTED_LOAD_SQL,
    rehearsals.rerun_marked_companies: rehearsals_sql.MARKED_RERUN_SQL,
    rehearsals.trial_load_slices: rehearsals_sql.TRIAL_LOADS_SQL,
    rehearsals.resend_unsettled_orders: rehearsals_sql.UNSETTLED_ORDER_LOAD_SQL,
    rehearsals.isolate_poison_records: rehearsals_sql.POISON_ISOLATION_SQL,
    call_log.ledger_from_call_log: call_log_sql.CALL_LEDGER_SQL,
    faults.log_load_faults: faults_sql.FAULT_LOG_SQL,
    faults.trace_retried_faults: faults_sql.RETRIED_FAULTS_SQL,
    headed_loads.migrate_prospects: headed_loads_sql.PROSPECT_LOAD_SQL,
    headed_loads.migrate_prospect_contacts: headed_loads_sql.PROSPECT_CONTACT_LOAD_SQL,
    headed_loads.migrate_tables_by_header: headed_loads_sql.FIELD_TOTALS_SQL,
    call_log.results_by_batch: call_log_sql.BATCH_RESULTS_SQL,
    call_log.attach_logged_results: call_log_sql.LOGGED_STATUSES_SQL,
    call_log.reconcile_loads: call_log_sql.LOAD_RECONCILIATION_SQL,
    call_log.find_resume_ranges: call_log_sql.RESUME_RANGES_SQL,
    call_log.load_error_summary: call_log_sql.ERROR_SUMMARY_SQL,
    merges.upsert_leads: merges_sql.MERGED_LEADS_SQL,
    merges.upsert_lead_contacts: merges_sql.CONTACT_STATUSES_SQL,
    merges.merge_drifted_lead_files: merges_sql.MERGED_LEAD_FILES_SQL,
    merges.diff_lead_exports: merges_sql.LEAD_CHANGES_SQL,
    target_tables.apply_target_import_rules: target_tables_sql.IMPORT_OUTCOMES_SQL,
    leads.link_lead_contacts: leads_sql.CONTACT_LINKS_SQL,
    leads.assemble_lead_bundles: leads_sql.LEAD_BUNDLES_SQL,
    orders.proposal_group_index: orders_sql.PROPOSAL_INDEX_SQL,
    orders.plan_grouped_batches: orders_sql.GROUPED_BATCH_PLAN_SQL,
    orders.nest_order_lines: orders_sql.ORDER_DOCUMENTS_SQL,
    orders.reconcile_order_totals: orders_sql.ORDER_TOTALS_SQL,
    identities.management_load_order: identities_sql.MANAGEMENT_WAVES_SQL,
    identities.duplicate_lead_clusters: identities_sql.LEAD_CLUSTERS_SQL,
    identities.match_leads_to_clients: identities_sql.LEAD_MATCHES_SQL,
    file_streams.stream_load_new_files: final_state_sql.SENT_FILE_RECORDS_SQL,
    lead_streams.stream_upsert_leads: final_state_sql.CURRENT_LEADS_SQL,
    lead_streams.stream_hold_orphan_notes: final_state_sql.NOTE_STATES_SQL,
    call_streams.stream_load_progress: final_state_sql.HOURLY_PROGRESS_SQL,
    call_streams.stream_run_state: final_state_sql.RUN_STATES_SQL,
    line_streams.stream_proposal_groups: final_state_sql.PROPOSAL_RECORDS_SQL,
}


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def comparisons(request, spark, strict_spark):
    """Compare the selected jobs with their SQL on one dataset, concurrently to reduce runtime."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = strict_spark if request.param == "awkward" else spark
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]

    def check_job(job):
        result_df = job(session, data_dir)
        assert_scalable_plan(result_df)
        assert_matches_sql(result_df, SQL_BY_JOB[job], data_dir)

    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(check_job, job) for job in selected_jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
