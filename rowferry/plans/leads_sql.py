"""DuckDB SQL for the expected output of the lead linking and bundling jobs."""

from rowferry.plans.shared_sql import (
    LEADS_CTE,
    RECORDS_CTE,
    NULL_TOKENS_CTE,
    missing,
    stripped,
    cell_by_header,
)

CONTACT_LINKS_SQL = f"""WITH {NULL_TOKENS_CTE}, {LEADS_CTE},
contacts AS (
    SELECT file_pos, crm_lead_id, {missing("crm_lead_id")} AS no_key,
           if(no_key, NULL, upper({stripped("crm_lead_id")})) AS repaired
    FROM lead_person, tokens)
SELECT c.file_pos, crm_lead_id,
       CASE WHEN no_key THEN 'no_key' WHEN crm_lead_id = crm_client_id THEN 'linked'
            WHEN crm_client_id IS NOT NULL THEN 'repairable' ELSE 'orphan' END AS link_state,
       l.file_pos AS lead_pos, company_name
FROM contacts c LEFT JOIN leads l ON repaired = upper({stripped("crm_client_id")})
QUALIFY row_number() OVER (PARTITION BY c.file_pos
                           ORDER BY crm_lead_id = crm_client_id DESC, l.file_pos DESC) = 1"""

_ROLE_COLUMN = "primary_contact_relationship"

LEAD_BUNDLES_SQL = f"""WITH {RECORDS_CTE}, {LEADS_CTE},
contacts AS (
    SELECT crm_lead_id AS crm_client_id,
           list(file_pos ORDER BY if({missing(_ROLE_COLUMN)}, NULL, {_ROLE_COLUMN}) NULLS LAST, file_pos) AS found
    FROM lead_person, tokens GROUP BY crm_lead_id),
interests AS (
    SELECT {cell_by_header("CRM Lead ID")} AS crm_client_id, {stripped(cell_by_header("Service"))} AS service
    FROM records WHERE entity = 'lead_services'),
wanted AS (
    SELECT crm_client_id, list_sort(list(DISTINCT service)) AS found
    FROM interests WHERE service <> '' GROUP BY crm_client_id)
SELECT crm_client_id, company_name, coalesce(contacts.found, []) AS contact_positions,
       coalesce(wanted.found, []) AS services,
       (SELECT count(*) FROM lead_history WHERE crm_lead_id = leads.crm_client_id) AS n_notes
FROM leads LEFT JOIN contacts USING (crm_client_id) LEFT JOIN wanted USING (crm_client_id)"""
