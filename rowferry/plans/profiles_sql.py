"""DuckDB reference queries for the exact (non-approximate) profiling jobs."""

from rowferry.plans.shared_sql import (
    CELL_COLUMNS,
    RAW_RECORDS_CTE,
    RECORDS_CTE,
    NULL_TOKENS_CTE,
    cells,
    union_per_table,
    missing,
    stripped,
)


def _table_cells_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, file_pos,
        unnest({CELL_COLUMNS[table]}) AS column_name, unnest({cells(table)}) AS cell FROM {table}"""


def _table_columns_sql(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, unnest({CELL_COLUMNS[table]}) AS column_name"
    )


# ``all_cells`` has one row per cell of the five extract tables.
ALL_CELLS_CTE = f"all_cells AS ({union_per_table(CELL_COLUMNS, _table_cells_sql)})"

HEADER_DRIFT_SQL = f"""WITH {RAW_RECORDS_CTE},
files AS (
    SELECT entity, exported_at, headers, count(*) OVER (PARTITION BY entity) AS n_all
    FROM file_headers JOIN extract_file USING (file_id))
SELECT entity, column_name, count(*) AS n_files, max(n_all) - count(*) AS n_files_without,
       min(n - 1)::INT AS min_position, max(n - 1)::INT AS max_position,
       min(exported_at) AS first_seen, max(exported_at) AS last_seen
FROM (SELECT *, unnest(headers) AS column_name, generate_subscripts(headers, 1) AS n FROM files)
GROUP BY ALL"""

COLUMN_TYPES_SQL = rf"""WITH {RECORDS_CTE}
SELECT entity, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d{{1,18}}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'float'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(cell) AS n_values, count(*) - count(cell) AS n_missing,
       count(*) FILTER (regexp_full_match(cell, '0\d+')) AS n_leading_zero
FROM (SELECT entity, unnest(headers) AS column_name, unnest(cells) AS cell FROM records)
GROUP BY entity, column_name"""

_CELL_CATEGORIES = ("null", "empty", "token", "blank", "padded", "clean")
MISSING_VALUES_SQL = f"""WITH {NULL_TOKENS_CTE}, {ALL_CELLS_CTE},
judged AS (
    SELECT *, CASE WHEN cell IS NULL THEN 'null' WHEN cell = '' THEN 'empty'
                   WHEN {missing("cell")} THEN 'token' WHEN {stripped("cell")} = '' THEN 'blank'
                   WHEN {stripped("cell")} <> cell THEN 'padded' ELSE 'clean' END AS kind
    FROM all_cells, tokens)
SELECT table_name, column_name, count(kind) AS n_rows,
       {", ".join(f"count(*) FILTER (kind = '{kind}') AS n_{kind}" for kind in _CELL_CATEGORIES)},
       max(length(cell))::INT AS max_length
FROM ({union_per_table(CELL_COLUMNS, _table_columns_sql)}) LEFT JOIN judged USING (table_name, column_name)
GROUP BY ALL"""
