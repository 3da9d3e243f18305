"""DuckDB reference queries for the fault reports.

Masking uses a brute-force substring search, checking each cell value at each message position.
"""

from rowferry.plans.shared_sql import RECORDS_CTE, cell_by_header

FAULT_LOG_SQL = f"""WITH {RECORDS_CTE},
sent AS (
    SELECT file_id, record_no, row_number() OVER (ORDER BY file_id, record_no) - 1 AS row_no,
        row_no // 100 AS batch_id, list_transform(cells, lambda c: coalesce(c, '')) AS texts,
        {cell_by_header("Email")} AS address,
        CASE WHEN batch_id % 3 = 0 THEN 'call failed'
            WHEN address <> '' AND NOT contains(address, '@') THEN 'refused'
            ELSE 'created' END AS outcome
    FROM records WHERE entity = 'leads'),
said AS MATERIALIZED (
    SELECT min(row_no) AS row_no, flatten(list(texts ORDER BY row_no)) AS quoted,
        'cannot import: ' || array_to_string(quoted, '|') AS text
    FROM sent WHERE outcome = 'call failed' GROUP BY batch_id
    UNION ALL SELECT row_no, texts, 'invalid e-mail: ' || address FROM sent
    WHERE outcome = 'refused'),
letters AS MATERIALIZED (
    SELECT row_no, unnest(parts) AS letter, generate_subscripts(parts, 1) AS place
    FROM (SELECT row_no, regexp_extract_all(text, '(?s).') AS parts FROM said)),
beginnings AS (
    SELECT row_no, place, string_agg(letter, '') OVER (PARTITION BY row_no ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS beginning FROM letters),
sought AS (
    SELECT row_no, cell, cell[:4] AS beginning, regexp_extract_all(cell, '(?s).') AS parts
    FROM (SELECT DISTINCT row_no, unnest(quoted) AS cell FROM said) WHERE length(cell) >= 4),
tried AS (
    SELECT row_no, cell, place AS start, unnest(parts) AS letter,
        beginnings.place + generate_subscripts(parts, 1) - 1 AS place
    FROM sought JOIN beginnings USING (row_no, beginning)),
covered AS (
    SELECT DISTINCT row_no, place, true AS hidden
    FROM tried JOIN letters USING (row_no, place, letter)
    QUALIFY count(*) OVER (PARTITION BY row_no, cell, start) = length(cell)),
shown AS (
    SELECT row_no, place, CASE WHEN hidden IS NULL THEN letter
        WHEN lag(hidden) OVER (PARTITION BY row_no ORDER BY place) THEN '' ELSE '***' END AS part
    FROM letters LEFT JOIN covered USING (row_no, place))
SELECT file_id, record_no, batch_id, outcome, message FROM sent LEFT JOIN (
    SELECT row_no, string_agg(part, '' ORDER BY place) AS message FROM shown GROUP BY row_no)
    USING (row_no)"""

RETRIED_FAULTS_SQL = f"""WITH {RECORDS_CTE},
sent AS (SELECT cells, row_number() OVER (ORDER BY file_id, record_no) - 1 AS row_no
    FROM records WHERE entity = 'companies'),
calls AS (SELECT row_no // 100 AS batch_id, min(row_no) AS first_row, count(*) AS call_rows,
        count(*) FILTER (cells[1] <> '') AS n_keyed
    FROM sent GROUP BY ALL)
SELECT batch_id, unnest(range(1, 4 - batch_id % 4))::INT AS attempt, first_row, call_rows,
    'timed out' AS fault, CASE WHEN batch_id % 4 = 0 THEN 0 ELSE n_keyed END AS n_loaded
FROM calls"""
