"""DuckDB SQL for the expected output of the lead and contact merge jobs."""

from rowferry.plans.shared_sql import (
    CELL_COLUMNS,
    RECORDS_CTE,
    NULL_TOKENS_CTE,
    as_written,
    cells,
    missing,
    cell_by_header,
)

_EXPORT_CTES = f"""WITH {NULL_TOKENS_CTE},
winners AS (
    SELECT crm_client_id, file_pos, {cells("lead_client", as_written)} AS cells,
           exported_at >= TIMESTAMP '2025-10-01' AS is_new
    FROM lead_client, tokens WHERE NOT {missing("crm_client_id")}
    QUALIFY row_number() OVER (PARTITION BY crm_client_id, is_new ORDER BY file_pos DESC) = 1),
pairs AS (
    SELECT crm_client_id, o.file_pos AS old_pos, n.file_pos AS new_pos,
           o.cells AS old_cells, n.cells AS new_cells
    FROM (FROM winners WHERE NOT is_new) o
    FULL JOIN (FROM winners WHERE is_new) n USING (crm_client_id))"""

MERGED_LEADS_SQL = f"""{_EXPORT_CTES}
SELECT crm_client_id, coalesce(new_pos, old_pos) AS file_pos,
       CASE WHEN old_pos IS NULL THEN 'created' WHEN new_pos IS NULL THEN 'kept'
            ELSE 'updated' END AS merge_status,
       coalesce(new_cells, old_cells) AS cells
FROM pairs"""

LEAD_CHANGES_SQL = f"""{_EXPORT_CTES}
SELECT crm_client_id,
       CASE WHEN old_pos IS NULL THEN 'added' WHEN new_pos IS NULL THEN 'removed'
            WHEN old_cells = new_cells THEN 'same' ELSE 'changed' END AS change_kind,
       old_pos, new_pos,
       list_filter({CELL_COLUMNS["lead_client"]},
                   lambda name, n: old_cells[n] <> new_cells[n]) AS changed_columns
FROM pairs"""

CONTACT_STATUSES_SQL = f"""WITH {NULL_TOKENS_CTE},
judged AS (
    SELECT file_pos, crm_person_id,
           CASE WHEN {missing("crm_person_id")} THEN 'Error: missing key'
                WHEN {missing("crm_lead_id")} OR NOT EXISTS (
                    SELECT 1 FROM lead_client WHERE crm_client_id = crm_lead_id)
                THEN 'Error: lead not found' END AS refusal
    FROM lead_person, tokens)
SELECT file_pos, crm_person_id,
       coalesce(refusal, if(file_pos = min(file_pos) OVER person, 'created', 'updated'))
           AS import_status,
       refusal IS NULL AND file_pos = max(file_pos) OVER person AS is_current
FROM judged WINDOW person AS (PARTITION BY crm_person_id, refusal)"""

MERGED_LEAD_FILES_SQL = f"""WITH {RECORDS_CTE}
SELECT crm_client_id, column_name, cell_value, file_id
FROM (SELECT *, {cell_by_header("CRM Client Id")} AS crm_client_id,
             unnest(headers) AS column_name, unnest(cells) AS cell_value
      FROM records WHERE entity = 'leads')
WHERE crm_client_id IS NOT NULL AND column_name NOT IN ('CRM Client Id', 'Import Status')
QUALIFY row_number() OVER (PARTITION BY crm_client_id, column_name
                           ORDER BY exported_at DESC, file_id DESC, record_no DESC) = 1"""
