"""DuckDB reference queries for the exports and their audits."""

from collections.abc import Callable

from rowferry.plans.exports import PROPERTY_COLUMNS
from rowferry.plans.shared_sql import folded

Normalizer = Callable[[str], str]


def _rule_exists_sql(value: str, rule_set: str, normalize: Normalizer = folded) -> str:
    return f"""EXISTS (SELECT 1 FROM migration_rule
        WHERE rule_set = '{rule_set}' AND {normalize("from_value")} = {normalize(value)})"""


def _rule_lookup_sql(
    value: str, rule_set: str, column: str, normalize: Normalizer = folded
) -> str:
    return f"""(SELECT {column} FROM migration_rule WHERE rule_set = '{rule_set}'
        AND {normalize("from_value")} = {normalize(value)} ORDER BY rule_id LIMIT 1)"""


def _recode_sql(value: str, rule_set: str, normalize: Normalizer = folded) -> str:
    return f"""CASE WHEN {_rule_exists_sql(value, rule_set, normalize)}
        THEN {_rule_lookup_sql(value, rule_set, "to_value", normalize)} ELSE {value} END"""


def type_name(lookup_name: str) -> str:
    """Return a scalar subquery that resolves a client's ``<lookup_name>_id`` to its type name."""
    return f"""(SELECT type_name FROM crm_type
        WHERE lookup_name = '{lookup_name}' AND type_id = {lookup_name}_id)"""


def _rule_no_sql(normalize: Normalizer = folded) -> str:
    return f"""CASE WHEN {normalize("raw_type")} = {normalize("'Individual'")} THEN NULL
        WHEN number_of_rooms > 1 THEN 1
        WHEN {_rule_exists_sql("client_id", "override_id", normalize)} THEN 2
        WHEN {_rule_exists_sql("raw_type", "company_type", normalize)} THEN 3
        WHEN {_rule_exists_sql("raw_type", "venue_type", normalize)} THEN 4
        WHEN is_parent_company = 1 THEN 5 ELSE 6 END"""


def _client_class_sql(rule_no: str) -> str:
    return f"""CASE WHEN {rule_no} IN (1, 2, 4) THEN 'Property'
        WHEN {rule_no} IN (3, 5) THEN 'Company' WHEN {rule_no} = 6 THEN 'Unknown' END"""


_CLIENT_CTES = f"""WITH joined AS (
    SELECT c.*, t.type_name AS raw_type, a.address1, a.address2, a.city, a.state_code, a.zip,
           a.country AS raw_country, concat(p.first_name, ' ', p.last_name) AS account_manager,
           m.client_name AS management_company
    FROM crm_client c
    LEFT JOIN crm_type t ON t.lookup_name = 'property_type' AND t.type_id = c.property_type_id
    LEFT JOIN crm_address a ON a.address_id = c.address_id
    LEFT JOIN crm_person p ON p.person_id = c.account_manager_id
    LEFT JOIN crm_client m ON m.client_id = c.management_company_id),
ruled AS (SELECT *, {_rule_no_sql()} AS rule_no, {_rule_no_sql(str)} AS exact_rule_no FROM joined),
clients AS (
    SELECT *, {_client_class_sql("rule_no")} AS client_class,
           {_recode_sql("raw_type", "type_map")} AS property_type,
           {_recode_sql("raw_country", "country_map")} AS country,
           coalesce(is_deleted, 0) <> 0 AS deleted, coalesce(is_prospect, 0) <> 0 AS prospect,
           coalesce(is_admin_company, 0) = 1 AS admin_company,
           {_rule_exists_sql("client_id", "exclude_id")} AS excluded_id
    FROM ruled),
live AS (SELECT * FROM clients WHERE NOT (deleted OR prospect OR admin_company OR excluded_id))"""

_IS_MANAGEMENT_COMPANY = f"{folded('raw_type')} = 'managing company'"

CLIENT_CLASSES_SQL = f"""{_CLIENT_CTES}
SELECT client_id, raw_type AS property_type, client_class, rule_no
FROM clients WHERE rule_no IS NOT NULL"""

PROPERTY_EXPORT_SQL = f"""{_CLIENT_CTES},
properties AS (
    SELECT live.*,
           {type_name("client_status")} AS client_status,
           coalesce({type_name("brand")}, '') AS brand,
           coalesce({type_name("sub_brand")}, '') AS sub_brand,
           coalesce({type_name("tv_server")}, '') AS tv_server,
           coalesce({type_name("pms")}, '') AS pms,
           {type_name("tv_service")} AS tv_service,
           {type_name("stb_model")} AS stb_model,
           {type_name("remote_model")} AS remote_model,
           {type_name("tent_card")} AS tent_card,
           {type_name("wifi_system")} AS wifi_system,
           if(rtrim(legal_name, ' ') <> '', legal_name, client_name) AS contract_holder,
           coalesce(custom_id, import_id) AS property_code,
           CASE WHEN rtrim(tent_toll_free, ' ') <> '' THEN tent_toll_free
                WHEN rtrim(call_center_phone, ' ') <> '' THEN call_center_phone END AS toll_free
    FROM live
    LEFT JOIN (SELECT old_type_id FROM crm_type WHERE lookup_name = 'lead_source')
        ON old_type_id = lead_source_id
    WHERE client_class = 'Property')
SELECT row_number() OVER (ORDER BY {folded("client_status")} NULLS FIRST, client_id) - 1
           AS export_pos, {", ".join(PROPERTY_COLUMNS)}
FROM properties"""

COMPANY_EXPORT_SQL = f"""{_CLIENT_CTES}
SELECT client_id, client_name AS company_name,
       CASE WHEN {_IS_MANAGEMENT_COMPANY} THEN 'Management Company' END AS company_type, management_company,
       account_manager, phone, website, address1, city, state_code, zip, country
FROM live WHERE client_class = 'Company'"""

LEAD_EXPORT_SQL = f"""{_CLIENT_CTES}
SELECT client_id,
       row_number() OVER (ORDER BY {folded("raw_type")} NULLS FIRST, client_id) - 1 AS export_pos,
       client_name AS company_name, account_manager AS salesperson, management_company, city, zip,
       raw_country AS country, client_class AS company_vs_property, raw_type AS crm_property_type,
       property_type AS new_property_type,
       CASE WHEN client_class = 'Property' THEN 'Property Itself'
            WHEN {_IS_MANAGEMENT_COMPANY} THEN 'Management Company' END AS new_company_type
FROM clients WHERE rule_no IS NOT NULL AND is_prospect = 1 AND NOT deleted"""

LEAD_CONTACT_EXPORT_SQL = """
SELECT p.person_id AS crm_person_id, p.client_id AS crm_lead_id, first_name, last_name, email,
       job_position, p.phone, city, country,
       rtrim(concat(if(is_primary, 'Primary,', ''), if(is_billing, 'Billing,', ''),
                    if(is_technical, 'Technical,', '')), ',') AS contact_relationship
FROM crm_person p JOIN crm_client c ON c.client_id = p.client_id
LEFT JOIN crm_address a ON a.address_id = c.address_id
WHERE is_prospect = 1 AND coalesce(is_deleted, 0) = 0"""

EXCLUSION_FUNNEL_SQL = f"""{_CLIENT_CTES},
flags AS (
    SELECT [deleted, prospect, rule_no IS NULL, admin_company, excluded_id,
            client_class IS DISTINCT FROM 'Property'] AS reasons
    FROM clients),
cases AS (SELECT list_append(reasons, NOT list_contains(reasons, true)) AS holds FROM flags),
steps(step_no, reason) AS (
    VALUES (1, 'deleted'), (2, 'prospect'), (3, 'individual'), (4, 'admin_company'),
           (5, 'excluded_id'), (6, 'not_property'), (7, 'exported'))
SELECT step_no, reason, count(*) FILTER (list_position(holds, true) = step_no) AS n_first,
       count(holds) AS n_any, count(*) FILTER (len(list_filter(holds, lambda h: h)) = 1) AS n_only
FROM steps LEFT JOIN cases ON holds[step_no] GROUP BY ALL"""

RECODE_COVERAGE_SQL = f"""{_CLIENT_CTES},
used AS (
    SELECT 'property_type' AS field, raw_type AS raw_value, property_type AS new_value,
           {_rule_lookup_sql("raw_type", "type_map", "rule_id")} AS rule_id FROM clients
    UNION ALL
    SELECT 'country', raw_country, country, {_rule_lookup_sql("raw_country", "country_map", "rule_id")}
    FROM clients)
SELECT *, count(*) AS n_clients FROM used WHERE raw_value IS NOT NULL GROUP BY ALL"""

COLLATION_DIFFERENCES_SQL = f"""{_CLIENT_CTES},
compared AS (
    SELECT client_id, client_class AS class_loose, {_client_class_sql("exact_rule_no")} AS class_exact,
           property_type AS type_loose, {_recode_sql("raw_type", "type_map", str)} AS type_exact,
           country AS country_loose, {_recode_sql("raw_country", "country_map", str)} AS country_exact
    FROM clients)
SELECT * FROM compared
WHERE class_loose IS DISTINCT FROM class_exact OR type_loose IS DISTINCT FROM type_exact
   OR country_loose IS DISTINCT FROM country_exact"""

LEGACY_KEY_FANOUT_SQL = """
WITH used AS (
    SELECT lead_source_id, count(*) AS n_clients FROM crm_client
    WHERE lead_source_id IS NOT NULL GROUP BY ALL)
SELECT lead_source_id, n_clients, count(type_id) AS n_matches,
       coalesce(list(type_name ORDER BY type_id) FILTER (type_id IS NOT NULL), []) AS type_names,
       n_clients * count(*) AS n_joined_rows, n_clients * (count(*) - 1) AS n_extra_rows
FROM used LEFT JOIN crm_type ON lookup_name = 'lead_source' AND old_type_id = lead_source_id
GROUP BY lead_source_id, n_clients"""

COUNTRY_SUGGESTIONS_SQL = f"""
WITH known AS (
    SELECT * FROM (SELECT rule_id, to_value, unnest([from_value, to_value]) AS spelling
                   FROM migration_rule WHERE rule_set = 'country_map')
    WHERE spelling IS NOT NULL),
unmapped AS (
    SELECT country, count(*) AS n_addresses,
           regexp_replace(lower(country), '[^a-z]', '', 'g') AS form
    FROM crm_address
    WHERE country IS NOT NULL
      AND {folded("country")} NOT IN (SELECT {folded("spelling")} FROM known)
    GROUP BY country),
closest AS (
    SELECT *, levenshtein(form, regexp_replace(lower(spelling), '[^a-z]', '', 'g'))::INT AS edits,
           form <> '' AND 3 * edits <= length(form) AS is_close
    FROM unmapped LEFT JOIN known ON true
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY edits, rule_id) = 1)
SELECT country, n_addresses, if(is_close, to_value, NULL) AS suggestion,
       if(is_close, edits, NULL) AS distance
FROM closest"""
