"""DuckDB queries for each streaming job's expected state after all input is processed."""

from rowferry.plans.shared_sql import (
    RECORDS_CTE,
    NULL_TOKENS_CTE,
    as_written,
    cells,
    missing,
    stripped_or_empty,
    xml_safe,
)

SENT_FILE_RECORDS_SQL = f"""WITH {RECORDS_CTE},
sent AS (
    SELECT entity, file_name, record_no,
           (row_number() OVER (PARTITION BY file_id ORDER BY record_no) - 1) // 100 AS batch_id,
           list_transform(cells, lambda c: {xml_safe("c")}) AS cells
    FROM records, tokens
    WHERE file_id IN (SELECT min(file_id) FROM extract_file GROUP BY entity, file_name, csv_text))
SELECT *, if(cells[1] = '', NULL, 'created') AS status,
       if(cells[1] = '', 'missing key', NULL) AS error
FROM sent"""

CURRENT_LEADS_SQL = f"""WITH {NULL_TOKENS_CTE}
SELECT crm_client_id, exported_at, file_pos, {cells("lead_client", as_written)} AS cells,
       count(*) OVER one_lead AS n_rows_seen, min(exported_at) OVER one_lead AS first_exported_at
FROM lead_client, tokens WHERE NOT {missing("crm_client_id")}
WINDOW one_lead AS (PARTITION BY crm_client_id)
QUALIFY row_number() OVER (one_lead ORDER BY exported_at DESC, file_pos DESC) = 1"""

NOTE_STATES_SQL = f"""WITH {NULL_TOKENS_CTE}
SELECT file_pos, crm_lead_id,
       CASE WHEN {missing("crm_lead_id")} THEN 'rejected'
            WHEN crm_lead_id IN (SELECT crm_client_id FROM lead_client) THEN 'released'
            ELSE 'waiting' END AS note_state
FROM lead_history, tokens"""

_DEDUPLICATED_CALLS_SQL = "(SELECT DISTINCT ON (call_id) * FROM call_log)"

HOURLY_PROGRESS_SQL = f"""
SELECT entity, date_trunc('hour', sent_at) AS hour_start, count(*) AS n_calls,
       count(fault) AS n_faults, count(*) FILTER (attempt > 1) AS n_retries,
       sum(rows_sent)::BIGINT AS n_records,
       coalesce(sum(len(list_filter(replies, lambda r: r.error <> ''))), 0)::BIGINT
           AS n_record_errors,
       max(duration_ms) AS max_duration_ms
FROM {_DEDUPLICATED_CALLS_SQL} GROUP BY ALL"""

RUN_STATES_SQL = f"""
WITH calls AS (
    SELECT *, bool_and(fault IS NOT NULL) OVER (PARTITION BY run_id, entity, batch_no) AS is_open
    FROM {_DEDUPLICATED_CALLS_SQL})
SELECT run_id, entity, min(sent_at) AS started_at, max(sent_at) AS last_call_at,
       count(*) AS n_calls, count(DISTINCT batch_no) AS n_batches,
       count(DISTINCT batch_no) FILTER (is_open) AS n_open_batches,
       min(first_pos) FILTER (is_open) AS resume_pos,
       CASE WHEN n_open_batches = 0 THEN 'clean'
            WHEN max(batch_no) = max(batch_no) FILTER (is_open) THEN 'stopped'
            ELSE 'gaps' END AS run_state
FROM calls GROUP BY run_id, entity"""

PROPOSAL_RECORDS_SQL = f"""
SELECT {stripped_or_empty("crm_proposal_id")} AS proposal_key, count(*) AS n_lines,
       min(file_pos) AS first_pos, max(file_pos) AS last_pos,
       first({stripped_or_empty("catalog_code")} ORDER BY file_pos) AS first_code,
       last({stripped_or_empty("catalog_code")} ORDER BY file_pos) AS last_code
FROM proposal_line GROUP BY proposal_key"""
