"""DuckDB SQL equivalents of the call log jobs."""

from rowferry.plans.shared_sql import (
    NULL_TOKENS_CTE,
    as_written,
    union_per_table,
    stripped,
)

_ENTITIES = ("lead_client", "lead_history", "proposal")


def _numbered_rows_sql(table: str) -> str:
    return f"""SELECT '{table}' AS entity, file_pos,
        row_number() OVER (ORDER BY file_pos) - 1 AS row_no FROM {table}"""


# ``ledger`` has one result per call and row sent; ``latest`` has each row's most recent result.
LEDGER_CTES = f"""numbered AS ({union_per_table(_ENTITIES, _numbered_rows_sql)}),
calls AS (
    SELECT DISTINCT ON (call_id) *,
           coalesce(fault IS NULL AND len(replies) = rows_sent, false) AS good
    FROM call_log),
replied AS (
    SELECT call_id, r.file_pos, c.entity, run_id, batch_no, attempt, sent_at, good,
           if(good, replies[r.row_no - s.row_no + 1].status, NULL) AS status,
           if(good, replies[r.row_no - s.row_no + 1].error,
              coalesce(fault, 'reply length mismatch')) AS error
    FROM calls c JOIN numbered s ON s.entity = c.entity AND s.file_pos = c.first_pos
    JOIN numbered r
        ON r.entity = c.entity AND r.row_no >= s.row_no AND r.row_no < s.row_no + rows_sent),
ledger AS (
    SELECT *, CASE WHEN {stripped("status")} IN ('created', 'updated') THEN {stripped("status")}
                   WHEN error <> '' THEN 'failed' ELSE 'unanswered' END AS outcome
    FROM replied),
latest AS (
    SELECT *, count(*) OVER one_row AS n_results,
           count(*) FILTER (outcome IN ('created', 'updated')) OVER one_row AS n_accepted
    FROM ledger WINDOW one_row AS (PARTITION BY entity, file_pos)
    QUALIFY row_number() OVER (one_row ORDER BY sent_at DESC, call_id DESC) = 1)"""

CALL_LEDGER_SQL = f"WITH {LEDGER_CTES} SELECT * EXCLUDE (good) FROM ledger"

BATCH_RESULTS_SQL = f"""
SELECT run_id, entity, batch_no, count(*) OVER batch AS n_calls, call_id, rows_sent, fault,
       list_transform(coalesce(replies, []), lambda r:
           CASE WHEN r.status <> '' THEN {stripped("r.status")}
                WHEN r.error <> '' THEN 'Error: ' || r.error ELSE '' END) AS results,
       rows_sent - coalesce(len(replies), 0) AS n_unanswered
FROM (SELECT DISTINCT ON (call_id) * FROM call_log)
WINDOW batch AS (PARTITION BY run_id, entity, batch_no)
QUALIFY row_number() OVER (batch ORDER BY attempt DESC, call_id DESC) = 1"""

LOGGED_STATUSES_SQL = f"""WITH {NULL_TOKENS_CTE}, {LEDGER_CTES}
SELECT n.entity, n.file_pos, call_id,
       CASE WHEN status <> '' THEN {stripped("status")}
            WHEN n.entity <> 'lead_history' THEN ''
            WHEN call_id IS NULL THEN {as_written("h.import_status")}
            WHEN error <> '' THEN 'Error: ' || error ELSE '' END AS import_status
FROM numbered n LEFT JOIN latest l ON l.entity = n.entity AND l.file_pos = n.file_pos
LEFT JOIN lead_history h ON h.file_pos = n.file_pos, tokens"""

LOAD_RECONCILIATION_SQL = f"""WITH {LEDGER_CTES}
SELECT entity, count(file_pos) AS n_read, coalesce(sum(n_results), 0)::BIGINT AS n_results,
       count(*) FILTER (outcome = 'created') AS n_created,
       count(*) FILTER (outcome = 'updated') AS n_updated,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'unanswered') AS n_unanswered,
       count(file_pos) FILTER (outcome IS NULL) AS n_not_sent,
       count(*) FILTER (n_accepted > 1) AS n_accepted_twice
FROM (SELECT unnest({list(_ENTITIES)}) AS entity)
LEFT JOIN numbered USING (entity) LEFT JOIN latest USING (entity, file_pos)
GROUP BY entity"""

RESUME_RANGES_SQL = f"""WITH {LEDGER_CTES},
marked AS (
    SELECT *, count(covered) OVER (PARTITION BY entity ORDER BY row_no) AS stretch
    FROM numbered LEFT JOIN (SELECT DISTINCT entity, file_pos, true AS covered
                             FROM ledger WHERE good) USING (entity, file_pos))
SELECT entity, min(row_no) AS start_row, max(row_no) + 1 AS end_row, count(*) AS n_rows,
       min(file_pos) AS first_pos
FROM marked WHERE covered IS NULL GROUP BY entity, stretch"""

ERROR_SUMMARY_SQL = f"""WITH {LEDGER_CTES}
SELECT entity, f.error, count(*) AS n_results, count(DISTINCT f.call_id) AS n_calls,
       count(DISTINCT file_pos) AS n_rows,
       count(DISTINCT file_pos) FILTER (l.outcome IN ('created', 'updated')) AS n_recovered,
       min(file_pos) AS first_pos, max(f.sent_at) AS last_seen
FROM ledger f JOIN latest l USING (entity, file_pos) WHERE f.outcome = 'failed' GROUP BY ALL"""
