"""DuckDB reference queries for the proposal and order line jobs."""

from rowferry.plans.shared_sql import cells, stripped, stripped_or_empty

_PROPOSAL_CTES = f"""WITH lines AS (
    SELECT *, {stripped_or_empty("crm_proposal_id")} AS proposal_key FROM proposal_line),
headers AS (
    SELECT *, {stripped_or_empty("crm_proposal_id")} AS proposal_key FROM proposal
    WHERE proposal_key NOT IN ('', 'NULL')
    QUALIFY row_number() OVER (PARTITION BY proposal_key ORDER BY file_pos DESC) = 1)"""


def _parse_decimal_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({stripped(expr)}, '-?\d{{1,12}}(\.\d\d?)?')
        THEN {stripped(expr)}::DECIMAL(19, 2) END"""


PROPOSAL_INDEX_SQL = f"""{_PROPOSAL_CTES}
SELECT proposal_key, row_number() OVER (ORDER BY min(file_pos)) - 1 AS group_rank,
       min(file_pos) AS first_pos, max(file_pos) AS last_pos, count(*) AS n_lines,
       count(*) FILTER (previous IS DISTINCT FROM proposal_key) AS n_stretches
FROM (SELECT *, lag(proposal_key) OVER (ORDER BY file_pos) AS previous FROM lines)
GROUP BY proposal_key"""

GROUPED_BATCH_PLAN_SQL = f"""{_PROPOSAL_CTES},
sized AS (
    SELECT count(*) AS size, min(file_pos) AS pos,
           sum(strlen(array_to_string({cells("proposal_line", stripped_or_empty)}, ''))) AS bytes
    FROM lines GROUP BY proposal_key),
planned AS (
    SELECT *, (row_number() OVER (ORDER BY pos) - 1) // 100 AS batch_id FROM sized WHERE size <= 500
    UNION ALL
    SELECT *, -1 FROM sized WHERE size > 500)
SELECT batch_id, count(*) AS n_groups, sum(size)::BIGINT AS n_lines, max(size) AS largest_group,
       min(pos) AS first_pos, sum(bytes)::BIGINT AS payload_bytes
FROM planned GROUP BY batch_id"""

ORDER_DOCUMENTS_SQL = f"""{_PROPOSAL_CTES},
paged AS (
    SELECT proposal_key, count(*) OVER (PARTITION BY proposal_key) AS total_lines,
           (row_number() OVER (PARTITION BY proposal_key ORDER BY file_pos) - 1) // 1000 AS page_no,
           struct_pack(file_pos, catalog_code := {stripped_or_empty("catalog_code")},
                       quantity := {stripped_or_empty("quantity")},
                       unit_price := {stripped_or_empty("unit_price")}) AS line
    FROM lines)
SELECT proposal_key, page_no, proposal_number, stage, total_lines,
       list(line ORDER BY line.file_pos) AS order_lines
FROM paged LEFT JOIN headers USING (proposal_key) GROUP BY ALL"""

ORDER_TOTALS_SQL = f"""{_PROPOSAL_CTES},
summed AS (
    SELECT proposal_key, count(*) AS n, count(*) - count(amount) AS n_bad, sum(amount) AS total
    FROM (SELECT proposal_key, {_parse_decimal_sql("quantity")} * {_parse_decimal_sql("unit_price")} AS amount FROM lines)
    WHERE proposal_key NOT IN ('', 'NULL') GROUP BY proposal_key)
SELECT proposal_key, coalesce(n, 0) AS n_lines, coalesce(n_bad, 0) AS n_bad_lines,
       ({_parse_decimal_sql("total_amount")})::DECIMAL(38, 4) AS stated_total,
       coalesce(total, 0)::DECIMAL(38, 4) AS line_total,
       CASE WHEN file_pos IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_lines'
            WHEN stated_total IS NULL OR n_bad > 0 THEN 'unreadable'
            WHEN stated_total <> line_total THEN 'differs' ELSE 'agrees' END AS verdict
FROM headers FULL JOIN summed USING (proposal_key)"""
