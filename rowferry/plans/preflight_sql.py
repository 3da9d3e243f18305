"""DuckDB reference queries for the pre-load checks."""

from rowferry.plans.profiles_sql import ALL_CELLS_CTE
from rowferry.plans.shared_sql import (
    CONTROL_CHAR_PATTERN,
    NULL_TOKENS_CTE,
    as_written,
    cells,
    union_per_table,
    missing,
)

CELL_PROBLEMS_SQL = rf"""WITH {NULL_TOKENS_CTE}, {ALL_CELLS_CTE},
judged AS (
    SELECT *, table_name || '.' || column_name IN (
                  'lead_client.crm_client_id', 'lead_person.crm_person_id',
                  'lead_history.crm_history_id', 'proposal.crm_proposal_id',
                  'proposal_line.crm_line_id') AS is_key,
           file_pos > min(file_pos) OVER (PARTITION BY table_name, column_name, cell) AS is_repeat
    FROM all_cells),
problems AS (
    SELECT table_name, file_pos, column_name, unnest([
               CASE WHEN is_key AND {missing("cell")} THEN 'missing_key'
                    WHEN is_key AND is_repeat THEN 'repeated_key' END,
               if(regexp_matches(cell, {CONTROL_CHAR_PATTERN}), 'control_character', NULL),
               if(regexp_full_match(cell, '\d\.\d+E\+\d+'), 'scientific_notation', NULL),
               if(regexp_full_match(cell, '\d+\.0'), 'float_integer', NULL)]) AS problem
    FROM judged, tokens)
SELECT * FROM problems WHERE problem IS NOT NULL"""

_FOREIGN_KEYS = {
    "crm_client.management_company_id": "crm_client.client_id",
    "crm_address.client_id": "crm_client.client_id",
    "crm_person.client_id": "crm_client.client_id",
    "proposal.crm_client_id": "crm_client.client_id",
    "crm_client.address_id": "crm_address.address_id",
    "crm_client.account_manager_id": "crm_person.person_id",
    "lead_person.crm_lead_id": "lead_client.crm_client_id",
    "lead_history.crm_lead_id": "lead_client.crm_client_id",
    "proposal_line.crm_proposal_id": "proposal.crm_proposal_id",
}


def _foreign_key_counts_sql(link: str) -> str:
    (child_table, child_column), (parent_table, parent_key) = link.split(
        "."
    ), _FOREIGN_KEYS[link].split(".")
    return f"""SELECT '{child_table}' AS child_table, '{child_column}' AS child_column, count(*) AS n_rows,
        count(*) FILTER (state = 0) AS n_missing, count(*) FILTER (state = 1) AS n_linked,
        count(*) FILTER (state = 2) AS n_dangling,
        count(DISTINCT id) FILTER (state = 2) AS n_dangling_values
    FROM (SELECT id, CASE WHEN {missing("id")} THEN 0
                          WHEN id IN (SELECT {parent_key} FROM {parent_table}) THEN 1 ELSE 2 END AS state
          FROM (SELECT {child_column} AS id FROM {child_table}), tokens)"""


FOREIGN_KEY_COUNTS_SQL = (
    f"WITH {NULL_TOKENS_CTE} {union_per_table(_FOREIGN_KEYS, _foreign_key_counts_sql)}"
)


def _batched_rows_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, file_pos, {cells(table)}[1] AS record_key,
        {cells(table, as_written)} AS cells,
        (row_number() OVER (ORDER BY file_pos) - 1) // 100 AS batch_id FROM {table}, tokens"""


KEY_CONFLICTS_SQL = f"""WITH {NULL_TOKENS_CTE}
SELECT table_name, record_key, count(*) AS n_rows, count(DISTINCT cells) AS n_versions,
       count(DISTINCT batch_id) AS n_batches, min(file_pos) AS first_pos, max(file_pos) AS last_pos,
       n_versions > 1 AND n_batches > 1 AS can_race
FROM ({union_per_table(("lead_client", "proposal"), _batched_rows_sql)}), tokens
WHERE NOT {missing("record_key")} GROUP BY table_name, record_key HAVING count(*) > 1"""
