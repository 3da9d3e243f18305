"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The queries live in the ``*_sql`` module next to each job, and the tests compare job output against
them. They expect each source table as a view of the same name and are not optimized for scale.
"""

from __future__ import annotations

from collections.abc import Callable

# String columns of each extract table, in schema order.
CELL_COLUMNS = {
    "lead_client": """crm_client_id salesperson salesperson_id company_name management_company
        management_company_id lead_status crm_status street street2 city state_code zip country
        phone_number phone2 fax email website number_of_rooms brand sub_brand estimated_opening_date
        company_vs_property crm_property_type property_id lead_source lead_source_id found_by
        found_by_id source_notes created_date call_back_date""".split(),
    "lead_person": """crm_lead_id crm_person_id contact_type first_name last_name email job_position
        birthday phone mobile home_phone fax street_1 street_2 city state_code country
        internal_notes primary_contact_relationship""".split(),
    "lead_history": """crm_history_id crm_lead_id activity_type note_date created_by_id note
        import_status""".split(),
    "proposal": """crm_proposal_id crm_client_id proposal_number stage salesperson_id proposal_date
        total_amount notes""".split(),
    "proposal_line": """crm_line_id crm_proposal_id section_name catalog_code description quantity
        unit_price line_note""".split(),
}

CONTROL_CHAR_PATTERN = r"'[\x00-\x08\x0B\x0C\x0E-\x1F]'"
_WHITESPACE_PATTERN = r"[\t-\r\x1C-\x1F\x85\p{Z}]+"

# Single-row CTE providing the ``null_tokens`` list used by the expressions below.
NULL_TOKENS_CTE = """tokens AS (
    SELECT coalesce(list(from_value), []) AS null_tokens
    FROM migration_rule WHERE rule_set = 'null_token')"""


def missing(cell: str) -> str:
    """Return SQL that tests for null or a null token. The query must select from ``tokens``."""
    return f"({cell} IS NULL OR list_contains(null_tokens, {cell}))"


def stripped(cell: str) -> str:
    """Return SQL that trims leading and trailing whitespace from a cell."""
    return f"regexp_replace({cell}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def stripped_or_empty(cell: str) -> str:
    """Return SQL that trims a cell and replaces null with ``''``."""
    return stripped(f"coalesce({cell}, '')")


def as_written(cell: str) -> str:
    """Return SQL that replaces a missing cell with ``''`` and leaves other values unchanged."""
    return f"CASE WHEN {missing(cell)} THEN '' ELSE {cell} END"


def xml_safe(cell: str) -> str:
    """Return SQL that replaces a missing cell with ``''`` and removes control characters."""
    return f"regexp_replace({as_written(cell)}, {CONTROL_CHAR_PATTERN}, '', 'g')"


def cells(table: str, clean: Callable[[str], str] = str) -> str:
    """Return SQL for the list of an extract table's cells, with ``clean`` applied to each."""
    return f"list_transform([{', '.join(CELL_COLUMNS[table])}], lambda c: {clean('c')})"


def folded(text: str) -> str:
    """Return SQL that lowercases a string and trims trailing spaces for comparison."""
    return f"lower(rtrim({text}, ' '))"


def union_per_table(tables, build_query: Callable[[str], str]) -> str:
    """Build one query per table and combine them with UNION ALL."""
    return "\nUNION ALL\n".join(f"({build_query(table)})" for table in tables)


# ``leads``: deduplicated by lead ID, keeping the last record in file order.
LEADS_CTE = f"""leads AS (
    SELECT lead_client.* FROM lead_client, tokens WHERE NOT {missing("crm_client_id")}
    QUALIFY row_number() OVER (PARTITION BY crm_client_id ORDER BY file_pos DESC) = 1)"""

# ``file_headers`` and ``raw_records``: input CSVs, parsed by matching each cell with its delimiter.
RAW_RECORDS_CTE = r"""pieces AS (
    SELECT file_id, unnest(found) AS piece, generate_subscripts(found, 1) AS n
    FROM (SELECT file_id, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
                     '(?:"(?:[^"]|"")*"|[^,\n]*?)(?:,|\r?\n)') AS found
          FROM extract_file)),
placed AS (
    SELECT file_id, n, regexp_replace(piece, '(?:,|\r?\n)$', '') AS cell,
           count(*) FILTER (ends_with(piece, chr(10))) OVER (PARTITION BY file_id ORDER BY n
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM pieces),
lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 2 AS record_no,
           list(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                ORDER BY n) AS cells
    FROM placed GROUP BY file_id, line_no HAVING count(*) > 1 OR max(cell) <> ''),
names AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, name ORDER BY n) - 1 AS repeats
    FROM (SELECT file_id, cells, unnest(cells) AS name, generate_subscripts(cells, 1) AS n
          FROM lines WHERE record_no = -1)),
file_headers AS (
    SELECT file_id, list(CASE WHEN repeats = 0 THEN name ELSE list_filter(
               list_transform(range(1, len(cells) + 1), lambda k: name || '.' || k),
               lambda option: NOT list_contains(cells, option))[repeats] END ORDER BY n) AS headers
    FROM names GROUP BY file_id),
raw_records AS (
    SELECT file_id, entity, file_name, exported_at, record_no, headers, cells
    FROM lines JOIN file_headers USING (file_id) JOIN extract_file USING (file_id)
    WHERE record_no >= 0)"""

# ``records``: drops rows with more cells than headers, pads short rows and nulls missing cells.
RECORDS_CTE = f"""{NULL_TOKENS_CTE}, {RAW_RECORDS_CTE},
records AS (
    SELECT raw_records.* REPLACE (list_transform(range(1, len(headers) + 1),
               lambda n: CASE WHEN NOT {missing("cells[n]")} THEN cells[n] END) AS cells)
    FROM raw_records, tokens WHERE len(cells) <= len(headers))"""


def cell_by_header(header: str) -> str:
    """Return SQL that looks up a file record's cell by header name."""
    return f"cells[list_position(headers, '{header}')]"
