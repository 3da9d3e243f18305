"""DuckDB SQL for the expected output of the hierarchy, duplicate detection and fuzzy match jobs."""

from rowferry.plans.shared_sql import LEADS_CTE, NULL_TOKENS_CTE, missing, stripped

MANAGEMENT_WAVES_SQL = """
WITH RECURSIVE rooted(client_id, root_id, wave) AS (
    SELECT client_id, client_id, 0 FROM crm_client c
    WHERE NOT EXISTS (SELECT 1 FROM crm_client p WHERE p.client_id = c.management_company_id)
    UNION ALL
    SELECT c.client_id, root_id, wave + 1
    FROM rooted r JOIN crm_client c ON c.management_company_id = r.client_id),
above(client_id, ancestor) AS (
    SELECT client_id, management_company_id FROM crm_client ANTI JOIN rooted USING (client_id)
    UNION
    SELECT a.client_id, management_company_id
    FROM above a JOIN crm_client c ON c.client_id = a.ancestor)
SELECT client_id, 'rooted' AS chain_state, root_id, wave FROM rooted
UNION ALL
SELECT client_id, if(bool_or(ancestor = client_id), 'in_loop', 'under_loop'), NULL, NULL
FROM above GROUP BY client_id"""

LEAD_CLUSTERS_SQL = f"""WITH RECURSIVE {NULL_TOKENS_CTE},
keyed AS (
    SELECT crm_client_id AS id, lower({stripped("email")}) AS address,
           regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM lead_client, tokens WHERE NOT {missing("crm_client_id")}),
held AS (
    SELECT id, address AS token FROM keyed WHERE contains(address, '@')
    UNION
    SELECT id, right(digits, 10) FROM keyed WHERE length(digits) >= 10),
usable AS (FROM held QUALIFY count(*) OVER (PARTITION BY token) <= 20),
reached(id, other) AS (
    SELECT id, id FROM keyed
    UNION
    SELECT r.id, b.id FROM reached r JOIN usable a ON a.id = r.other JOIN usable b USING (token))
SELECT id AS crm_client_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached GROUP BY id"""

LEAD_MATCHES_SQL = f"""WITH {NULL_TOKENS_CTE}, {LEADS_CTE},
a AS (SELECT crm_client_id, regexp_replace(lower(company_name), '[^a-z0-9]', '', 'g') AS form
      FROM leads),
b AS (SELECT client_id, regexp_replace(lower(client_name), '[^a-z0-9]', '', 'g') AS form
      FROM crm_client)
SELECT crm_client_id, client_id, levenshtein(a.form, b.form)::INT AS distance
FROM a JOIN b ON abs(length(a.form) - length(b.form)) <= 2
WHERE length(a.form) >= 8 AND length(b.form) >= 8 AND distance <= 2"""
