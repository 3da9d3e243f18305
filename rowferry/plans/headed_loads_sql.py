"""DuckDB SQL for the expected output of the loads that use display headers."""

from rowferry.plans.exports_sql import (
    LEAD_CONTACT_EXPORT_SQL,
    LEAD_EXPORT_SQL,
    type_name,
)
from rowferry.plans.extracts_sql import as_text
from rowferry.plans.migration import SOURCE_TABLES
from rowferry.plans.shared_sql import (
    NULL_TOKENS_CTE,
    as_written,
    union_per_table,
    stripped_or_empty,
    xml_safe,
)

_LAYOUT_CTES = f"""{NULL_TOKENS_CTE},
layouts AS (
    SELECT header_id, layout, column_name, concat_ws('.', header, nullif(
               row_number() OVER (PARTITION BY layout, header ORDER BY header_id) - 1, 0)) AS header
    FROM display_header)"""


def _layout_load_sql(source_sql: str, key: str, layout: str, name_header: str) -> str:
    """Build a layout's load result query. ``source_sql`` must expose the send order as ``place``."""
    return f"""WITH {_LAYOUT_CTES}, source AS ({source_sql}),
texts AS (UNPIVOT (SELECT place, COLUMNS(* EXCLUDE place)::VARCHAR FROM source)
    ON COLUMNS(* EXCLUDE place) INTO NAME column_name VALUE cell),
records AS (
    SELECT place, list(header ORDER BY header_id) AS headers,
           list({as_written("cell")} ORDER BY header_id) AS cells
    FROM (SELECT place FROM source) CROSS JOIN layouts CROSS JOIN tokens
    LEFT JOIN texts USING (place, column_name) WHERE layout = '{layout}' GROUP BY place),
answered AS (SELECT *, cells[list_position(headers, '{name_header}')] <> '' AS named FROM records)
SELECT {key}, place // 100 AS batch_id, place % 100 AS batch_pos, headers, cells,
       if(named, 'created', NULL) AS status, if(named, NULL, 'missing name') AS error
FROM answered JOIN source USING (place)"""


_LEADS_SQL = f"""
SELECT e.*, export_pos AS place, client_id AS crm_client_id, account_manager_id AS salesperson_id,
       management_company_id, 'New' AS lead_status, address1 AS street, address2 AS street2,
       state_code, phone AS phone_number, phone2, fax, website, number_of_rooms,
       {type_name("client_status")} AS crm_status, {type_name("brand")} AS brand,
       {type_name("sub_brand")} AS sub_brand, coalesce(custom_id, import_id) AS property_id,
       (SELECT type_name FROM crm_type WHERE lookup_name = 'lead_source'
            AND old_type_id = lead_source_id ORDER BY type_id LIMIT 1) AS lead_source,
       lead_source_id, created_date::DATE AS created_date
FROM ({LEAD_EXPORT_SQL}) e JOIN crm_client USING (client_id)
LEFT JOIN (SELECT * EXCLUDE client_id FROM crm_address) USING (address_id)"""

PROSPECT_LOAD_SQL = _layout_load_sql(
    _LEADS_SQL, "client_id", "lead_client", "Company Name"
)

_CONTACTS_SQL = f"""
SELECT e.*, contact_relationship AS primary_contact_relationship, birthday, mobile, internal_notes,
       address1 AS street_1, address2 AS street_2, state_code,
       row_number() OVER (ORDER BY nullif(contact_relationship, ''), crm_person_id) - 1 AS place
FROM ({LEAD_CONTACT_EXPORT_SQL}) e JOIN crm_person ON person_id = crm_person_id
JOIN crm_client c ON c.client_id = crm_lead_id LEFT JOIN crm_address USING (address_id)"""

PROSPECT_CONTACT_LOAD_SQL = _layout_load_sql(
    _CONTACTS_SQL, "crm_person_id", "lead_person", "Last Name"
)

_CLEANERS_BY_TABLE = {
    "crm_address": xml_safe,
    "crm_person": xml_safe,
    "proposal_line": stripped_or_empty,
}


def _field_totals_sql(job: str) -> str:
    table = SOURCE_TABLES[job]
    return f"""
SELECT '{job}' AS job, column_name, header, count(cell) AS n_sent,
       first(count(nullif(cell, ''))) OVER (ORDER BY header_id) AS n_created,
       count(nullif(cell, '')) AS n_filled, coalesce(sum(strlen(cell)), 0)::BIGINT AS n_bytes
FROM layouts LEFT JOIN (
    SELECT column_name, {_CLEANERS_BY_TABLE.get(table, as_written)("text")} AS cell
    FROM tokens, (UNPIVOT (SELECT {as_text("COLUMNS(*)")} AS '\\0' FROM {table})
        ON COLUMNS(*) INTO NAME column_name VALUE text)) USING (column_name)
WHERE layout = '{table}' AND column_name IN (SELECT column_name FROM (DESCRIBE {table}))
GROUP BY header_id, column_name, header"""


FIELD_TOTALS_SQL = (
    f"WITH {_LAYOUT_CTES} FROM ({union_per_table(SOURCE_TABLES, _field_totals_sql)})"
)
