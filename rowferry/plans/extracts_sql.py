"""DuckDB reference queries for the jobs that read, cast, write and batch extracts."""

from rowferry.plans.extracts import ORDER_LINE_HEADERS, TYPED_CLIENT_COLUMNS
from rowferry.plans.shared_sql import (
    CELL_COLUMNS,
    RAW_RECORDS_CTE,
    RECORDS_CTE,
    NULL_TOKENS_CTE,
    as_written,
    cells,
    missing,
    stripped_or_empty,
    cell_by_header,
)


def as_text(value: str) -> str:
    """Return SQL that formats a value of any type as the string that a load sends."""
    return f"""coalesce(CASE typeof({value})
        WHEN 'BOOLEAN' THEN replace(replace({value}::VARCHAR, 't', 'T'), 'f', 'F')
        WHEN 'TIMESTAMP' THEN left({value}::VARCHAR, 10)
        WHEN 'DOUBLE' THEN nullif(nullif({value}::VARCHAR, 'nan'), '-nan')
        ELSE {value}::VARCHAR END, '')"""


FILE_RECORDS_SQL = (
    f"WITH {RECORDS_CTE} SELECT file_id, record_no, entity, headers, cells FROM records"
)

_LINE_CELLS = ", ".join(
    f"if(shape = 'long', NULL, {stripped_or_empty(cell_by_header(header))}) AS {name}"
    for header, name in ORDER_LINE_HEADERS.items()
)
ORDER_LINE_RECORDS_SQL = f"""WITH {RAW_RECORDS_CTE}
SELECT file_id, record_no,
       ['short', 'ok', 'long'][sign(len(cells) - len(headers)) + 2] AS shape, {_LINE_CELLS}
FROM raw_records WHERE entity = 'order_lines'"""

_DATE_COLUMNS = ("estimated_opening_date", "created_date", "call_back_date")
_PARSED_DATES = ", ".join(
    rf"""CASE
        WHEN regexp_full_match({name}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({name}, '%m/%d/%Y')
        WHEN regexp_full_match({name}, '\d\d-\d\d-\d{{4}}') THEN try_strptime({name}, '%m-%d-%Y')
        WHEN regexp_full_match({name}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({name}, '%Y-%m-%d')
        END::DATE AS any_{name},
        if(year(any_{name}) >= 1600, any_{name}, NULL) AS typed_{name}"""
    for name in _DATE_COLUMNS
)
_TYPED_COLUMNS = ("number_of_rooms", *_DATE_COLUMNS)
_CAST_FAILURES = ", ".join(
    f"if(typed_{name} IS NULL AND NOT {missing(name)}, '{name}', NULL)"
    for name in _TYPED_COLUMNS
)
TYPED_LEADS_SQL = rf"""WITH {NULL_TOKENS_CTE},
parsed AS (
    SELECT *, {_PARSED_DATES},
           CASE WHEN regexp_full_match(number_of_rooms, '\d{{1,9}}(\.0+)?')
                THEN split_part(number_of_rooms, '.', 1)::INT END AS typed_number_of_rooms
    FROM lead_client)
SELECT file_pos, {", ".join(f"typed_{name} AS {name}" for name in _TYPED_COLUMNS)},
       list_filter([{_CAST_FAILURES}], lambda name: name IS NOT NULL) AS bad_columns
FROM parsed, tokens"""

CLIENT_TEXTS_SQL = f"""
SELECT {", ".join(f"{as_text(name)} AS {name}" for name in TYPED_CLIENT_COLUMNS)} FROM crm_client"""

_HISTORY_CELLS = ", ".join(
    f"coalesce({c}, '') AS {c}" for c in CELL_COLUMNS["lead_history"]
)
WRITTEN_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY file_pos) - 1 AS row_no, {_HISTORY_CELLS} FROM lead_history"""

BATCH_PAYLOADS_SQL = f"""WITH {NULL_TOKENS_CTE},
numbered AS (
    SELECT file_pos, row_number() OVER (ORDER BY file_pos) - 1 AS row_no,
           {cells("lead_client", as_written)} AS cells
    FROM lead_client, tokens)
SELECT (row_no - 10) // 100 AS batch_id, min(row_no) AS start_row, max(row_no) + 1 AS end_row,
       count(*) AS n_records, min(file_pos) AS first_pos,
       sum(list_sum(list_transform(cells, lambda c: strlen(c))))::BIGINT AS payload_bytes,
       list(cells ORDER BY row_no) AS records
FROM numbered WHERE row_no >= 10 GROUP BY batch_id"""
