"""DuckDB reference queries for the expected output of each dry-run load."""

from collections.abc import Callable

from rowferry.plans.call_log_sql import LEDGER_CTES
from rowferry.plans.exports import PROPERTY_COLUMNS
from rowferry.plans.exports_sql import PROPERTY_EXPORT_SQL
from rowferry.plans.extracts_sql import as_text
from rowferry.plans.shared_sql import (
    CONTROL_CHAR_PATTERN,
    RECORDS_CTE,
    NULL_TOKENS_CTE,
    as_written,
    cells,
    missing,
    stripped,
    stripped_or_empty,
    cell_by_header,
    xml_safe,
)

_HAS_CONTROL_CHARS = (
    f"regexp_matches(array_to_string(cells, ''), {CONTROL_CHAR_PATTERN})"
)
_BAD_CHARACTER_ERROR = f"CASE WHEN bool_or({_HAS_CONTROL_CHARS}) OVER (PARTITION BY batch_id) THEN 'bad character' END"
_MISSING_KEY_ERROR = "CASE WHEN coalesce(cells[1], '') = '' THEN 'missing key' END"
_TIMEOUT_ERROR = "CASE WHEN batch_id % 4 = 3 THEN 'timed out' END"
_ATTEMPTS = "least(batch_id % 4 + 1, 3)::INT AS attempts"
_RESULT_COLUMNS = "batch_id, batch_pos, cells, status, error"


def _batched_rows_sql(source_sql: str, order_by: str, batch_size: int = 100) -> str:
    return f"""SELECT *, row_number() OVER (ORDER BY {order_by}) - 1 AS row_no,
        row_no // {batch_size} AS batch_id, row_no % {batch_size} AS batch_pos FROM ({source_sql})"""


def _load_results_sql(
    batches_sql: str,
    fault: str = "NULL",
    refusal: str = _MISSING_KEY_ERROR,
    status: str = "'created'",
) -> str:
    return f"""(SELECT *, CASE WHEN error IS NULL THEN {status} END AS status
        FROM (SELECT *, coalesce({fault}, {refusal}) AS error FROM ({batches_sql})))"""


def _table(table: str, order_by: str = "file_pos") -> str:
    return _batched_rows_sql(
        f"SELECT *, {cells(table, as_written)} AS cells FROM {table}, tokens", order_by
    )


def _typed_table_cells_sql(table: str, columns: list[str]) -> str:
    text_exprs = ", ".join(map(as_text, columns))
    return f"""SELECT *, list_transform([{text_exprs}], lambda c: {xml_safe("c")}) AS cells
        FROM {table}, tokens"""


def _file_records_sql(entity: str, clean: Callable[[str], str] = as_written) -> str:
    return f"""SELECT records.* REPLACE (list_transform(cells, lambda c: {clean("c")}) AS cells)
        FROM records, tokens WHERE entity = '{entity}'"""


def _batched_files_sql(entity: str, clean: Callable[[str], str] = as_written) -> str:
    return _batched_rows_sql(_file_records_sql(entity, clean), "file_id, record_no")


_ADDRESS_CELLS = _typed_table_cells_sql(
    "crm_address",
    "address_id client_id address_kind address1 address2 city state_code zip country".split(),
)
_PERSON_COLUMNS = (
    """person_id client_id first_name last_name email job_position birthday phone
    mobile is_primary is_billing is_technical internal_notes created_date""".split()
)
_PERSON_RESULTS = _load_results_sql(
    _batched_rows_sql(
        _typed_table_cells_sql("crm_person", _PERSON_COLUMNS), "person_id"
    ),
    refusal="CASE WHEN cells[4] = '' THEN 'missing name' END",
)

COMPANY_LOAD_SQL = f"""WITH {RECORDS_CTE}
SELECT file_id, record_no, {_RESULT_COLUMNS}, coalesce(status, '') AS import_status
FROM {_load_results_sql(_batched_files_sql("companies"), _BAD_CHARACTER_ERROR)}"""

_ADDRESS_RESULTS = _load_results_sql(
    _batched_rows_sql(_ADDRESS_CELLS, "address_id", 1000),
    fault="CASE WHEN batch_id % 10 = 1 THEN 'timed out' END",
    refusal="CASE WHEN cells[6] = '' THEN 'missing city' END",
)
ADDRESS_LOAD_SQL = f"WITH {NULL_TOKENS_CTE} SELECT address_id, {_RESULT_COLUMNS} FROM {_ADDRESS_RESULTS}"

_PROPERTY_BATCHES = _batched_rows_sql(
    _typed_table_cells_sql("exported", PROPERTY_COLUMNS), "export_pos"
)
PROPERTY_LOAD_SQL = f"""WITH {NULL_TOKENS_CTE}, exported AS ({PROPERTY_EXPORT_SQL})
SELECT export_pos, client_id, {_RESULT_COLUMNS}, {_ATTEMPTS}
FROM {_load_results_sql(_PROPERTY_BATCHES, _TIMEOUT_ERROR, "NULL")}"""

INDIVIDUAL_LOAD_SQL = (
    f"WITH {NULL_TOKENS_CTE} SELECT person_id, {_RESULT_COLUMNS} FROM {_PERSON_RESULTS}"
)

OPPORTUNITY_LOAD_SQL = f"""WITH {RECORDS_CTE}
SELECT file_id, record_no, {_RESULT_COLUMNS}, coalesce(trim(status), '') AS import_status
FROM {_load_results_sql(_batched_files_sql("opportunities"), status="' created '")}"""

SITE_SURVEY_LOAD_SQL = f"""WITH {RECORDS_CTE}
SELECT file_id, record_no, batch_id, batch_pos, headers, cells, status, error
FROM {_load_results_sql(_batched_files_sql("site_surveys", xml_safe))}"""

LEAD_LOAD_SQL = f"WITH {NULL_TOKENS_CTE} SELECT file_pos, {_RESULT_COLUMNS} FROM {_load_results_sql(_table('lead_client'))}"

_WHOLE_FILE_BATCHES = (
    f"SELECT *, file_id AS batch_id FROM ({_file_records_sql('leads')})"
)
WHOLE_FILE_LOAD_SQL = f"""WITH {RECORDS_CTE}
SELECT file_id, record_no, count(*) OVER (PARTITION BY file_id) AS call_rows, cells,
       coalesce(status, '') AS import_status, error
FROM {_load_results_sql(_WHOLE_FILE_BATCHES, _BAD_CHARACTER_ERROR)}"""

_ROLE_COLUMN = "primary_contact_relationship"
_ORDER_BY_ROLE = (
    f"if({missing(_ROLE_COLUMN)}, NULL, {_ROLE_COLUMN}) NULLS LAST, file_pos"
)
LEAD_PERSON_LOAD_SQL = f"""WITH {NULL_TOKENS_CTE}
SELECT file_pos, {_RESULT_COLUMNS} FROM {_load_results_sql(_table("lead_person", _ORDER_BY_ROLE))}"""

LEAD_SERVICE_LOAD_SQL = f"""WITH {RECORDS_CTE}
SELECT file_id, record_no, {_RESULT_COLUMNS} FROM {_load_results_sql(_batched_files_sql("lead_services", stripped))}"""

_NOTE_RESULTS = _load_results_sql(
    _table("lead_history"),
    refusal="CASE WHEN cells[2] = '' THEN 'lead not found' END",
    status="CASE WHEN cells[6] <> '' THEN 'created' END",
)
LEAD_HISTORY_LOAD_SQL = f"""WITH {NULL_TOKENS_CTE}
SELECT file_pos, {_RESULT_COLUMNS}, coalesce(status, 'Error: ' || error, '') AS import_status FROM {_NOTE_RESULTS}"""

SALE_ORDER_LOAD_SQL = f"""WITH {NULL_TOKENS_CTE}
SELECT file_pos, {_RESULT_COLUMNS}, if(error = 'bad character', 3, batch_id % 3 + 1)::INT AS attempts
FROM {_load_results_sql(_table("proposal"), _BAD_CHARACTER_ERROR)}"""

_MISSING_PROPOSAL_ERROR = "CASE WHEN cells[2] = '' THEN 'missing proposal' END"
ORDER_LINE_LOAD_SQL = f"""
WITH lines AS (SELECT file_pos, {cells("proposal_line", stripped_or_empty)} AS cells
               FROM proposal_line),
grouped AS (SELECT *, min(file_pos) OVER (PARTITION BY cells[2]) AS first_pos FROM lines),
batched AS (SELECT *, (dense_rank() OVER (ORDER BY first_pos) - 1) // 100 AS batch_id FROM grouped),
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY batch_id ORDER BY first_pos, file_pos) - 1 AS batch_pos
    FROM batched)
SELECT file_pos, {_RESULT_COLUMNS}, {_ATTEMPTS} FROM {_load_results_sql("FROM placed", _TIMEOUT_ERROR, _MISSING_PROPOSAL_ERROR)}"""

_SQL_BY_STEP = {
    "load_properties": PROPERTY_LOAD_SQL,
    "load_site_surveys": SITE_SURVEY_LOAD_SQL,
    "load_sale_orders": SALE_ORDER_LOAD_SQL,
    "load_sale_order_lines": ORDER_LINE_LOAD_SQL,
}
MIGRATION_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT {step_no} AS step_no, '{job}' AS job, if({step_no} <= 2, 1, 2) AS run_no,
        count(*) AS n_records, count(DISTINCT batch_id) AS n_batches,
        count(*) FILTER (status = 'created') AS n_created, count(error) AS n_failed FROM ({load_sql})"""
    for step_no, (job, load_sql) in enumerate(_SQL_BY_STEP.items(), 1)
)

RESUMED_LOAD_SQL = f"""WITH {NULL_TOKENS_CTE},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY file_pos) - 1 AS row_no,
           least(10900, count(*) OVER () // 2) AS first_sent
    FROM lead_history)
SELECT file_pos, row_no, if(row_no >= first_sent, (row_no - first_sent) // 100, NULL) AS batch_id,
       CASE WHEN row_no < first_sent THEN {as_written("import_status")}
            WHEN {missing("crm_lead_id")} THEN 'Error: lead not found'
            ELSE 'updated' END AS import_status
FROM numbered, tokens"""

RESTARTED_LOAD_SQL = f"""
SELECT file_pos, batch_id, if(batch_id < failed, 1, 2) AS run_no,
       if(batch_id = failed, 2, 1) AS times_sent
FROM (SELECT *, (max(batch_id) OVER () + 1) // 2 AS failed
      FROM ({_batched_rows_sql("FROM lead_client", "file_pos")}))"""

_MARKED_RECORDS = (
    f"{_file_records_sql('companies')} AND {cell_by_header('Missed Items')} = 'Missing'"
)
MARKED_RERUN_SQL = f"""WITH {RECORDS_CTE}
SELECT file_id, record_no, batch_id, batch_pos, coalesce(status, '') AS import_status
FROM (SELECT file_id, record_no FROM records WHERE entity = 'companies')
LEFT JOIN {_load_results_sql(_batched_rows_sql(_MARKED_RECORDS, "file_id, record_no"))} USING (file_id, record_no)"""

TRIAL_LOADS_SQL = f"""WITH {NULL_TOKENS_CTE},
trials(trial, low, high) AS (VALUES ('head', 0, 1000), ('slice', 2999, 4000))
SELECT trial, row_no, person_id, (row_no - low) // 100 AS batch_id,
       (row_no - low) % 100 AS batch_pos, status, error
FROM trials JOIN {_PERSON_RESULTS} ON row_no >= low AND row_no < high"""

_UNSETTLED_ORDERS_SQL = f"""SELECT file_pos, coalesce(outcome, 'not_sent') AS reason,
        {cells("proposal", xml_safe)} AS cells
    FROM proposal LEFT JOIN (FROM latest WHERE entity = 'proposal') USING (file_pos), tokens
    WHERE coalesce(n_accepted, 0) = 0"""
UNSETTLED_ORDER_LOAD_SQL = f"""WITH {NULL_TOKENS_CTE}, {LEDGER_CTES}
SELECT file_pos, reason, {_RESULT_COLUMNS} FROM {_load_results_sql(_batched_rows_sql(_UNSETTLED_ORDERS_SQL, "file_pos"))}"""

POISON_ISOLATION_SQL = f"""WITH RECURSIVE {NULL_TOKENS_CTE},
orders AS (SELECT file_pos, row_no, batch_id, {_HAS_CONTROL_CHARS} AS is_bad FROM ({_table("proposal")})),
calls(low, size, n_calls, bad_rows) AS (
    SELECT min(row_no), count(*), 1, coalesce(list(row_no) FILTER (is_bad), [])
    FROM orders GROUP BY batch_id
    UNION ALL
    SELECT half[1], half[2], n_calls + 1,
           list_filter(bad_rows, lambda r: r >= half[1] AND r < half[1] + half[2])
    FROM (SELECT *, unnest([[low, (size + 1) // 2], [low + (size + 1) // 2, size // 2]]) AS half
          FROM calls WHERE size > 1 AND len(bad_rows) > 0))
SELECT file_pos, batch_id, n_calls, size::INT AS last_call_rows,
       if(is_bad, 'rejected', 'loaded') AS outcome
FROM orders JOIN calls ON row_no >= low AND row_no < low + size
WHERE size = 1 OR len(bad_rows) = 0"""
