"""DuckDB reference query for each source record's outcome under the target's import rules."""

from rowferry.plans.exports import PROPERTY_COLUMNS
from rowferry.plans.exports_sql import COMPANY_EXPORT_SQL, PROPERTY_EXPORT_SQL
from rowferry.plans.extracts_sql import as_text
from rowferry.plans.shared_sql import (
    CELL_COLUMNS,
    RECORDS_CTE,
    union_per_table,
    missing,
    stripped,
)

# Fixed-layout sources: name -> (table or subquery, sort key).
_SOURCES = {
    "export_companies": (f"({COMPANY_EXPORT_SQL})", "client_id"),
    "export_properties": (f"({PROPERTY_EXPORT_SQL})", "export_pos"),
    "crm_address": ("crm_address", "address_id"),
    "crm_person": ("crm_person", "person_id"),
    **{table: (table, "file_pos") for table in CELL_COLUMNS},
}


def _unpivot_cells_sql(source: str) -> str:
    relation, sort_key = _SOURCES[source]
    return f"""SELECT '{source}' AS source_name, record_pos, header_id AS place, header, cell
    FROM (UNPIVOT (SELECT row_number() OVER (ORDER BY source.{sort_key}) - 1 AS record_pos,
            {as_text("COLUMNS(*)")} AS '\\0' FROM {relation} source)
        ON COLUMNS(* EXCLUDE record_pos) INTO NAME column_name VALUE cell)
    JOIN layouts USING (column_name) WHERE layout = '{source}'"""


def _validation_sql(depth: int) -> str:
    """Build a CTE of rejection reasons, valid for records with up to ``depth`` ancestor levels."""
    return f"""judged_{depth + 1} AS MATERIALIZED (
    SELECT * REPLACE (coalesce(reason, CASE WHEN parent IS NOT NULL AND NOT EXISTS (
        FROM judged_{depth} p WHERE p.reason IS NULL AND p.record_key[1] = c.parent
        AND p.rule_id < c.rule_id AND list_contains(c.parent_entities, p.entity))
        THEN 'parent not found' END) AS reason) FROM judged_1 c)"""


_ASCII_UPPER_TEMPLATE = (
    "translate({}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
)
_CELL_BY_HEADER_TEMPLATE = "ifnull(texts[list_position(headers, {0})], if({0} = default_header, default_value, NULL))"

IMPORT_OUTCOMES_SQL = rf"""WITH {RECORDS_CTE},
named AS (
    SELECT header_id, layout, column_name, header FROM display_header
    UNION ALL SELECT place, 'export_properties', name, coalesce((
        SELECT arg_min(to_value, rule_id) FROM migration_rule
        WHERE rule_set = 'export_header' AND from_value = name), name)
    FROM unnest({list(PROPERTY_COLUMNS)}) WITH ORDINALITY AS exported(name, place)),
layouts AS (
    SELECT * REPLACE (concat_ws('.', header, nullif(
        row_number() OVER (PARTITION BY layout, header ORDER BY header_id) - 1, 0)) AS header)
    FROM named),
given AS (
    SELECT false AS is_file, * FROM ({union_per_table(_SOURCES, _unpivot_cells_sql)})
    UNION ALL SELECT true, entity, record_pos, generate_subscripts(cells, 1), unnest(headers),
        unnest(cells)
    FROM (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY file_id, record_no) - 1
        AS record_pos FROM records)),
tidied AS (
    SELECT rule_id, entity, record_pos, place, header, {stripped("cell")} AS bare,
        if({missing("bare")}, if(header = default_header, default_value, NULL), bare) AS text,
        CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{{4}}|\d\d-\d\d-\d{{4}}')
                THEN try_strptime(replace(text, '-', '/'), '%m/%d/%Y')
            WHEN regexp_full_match(text, '\d{{4}}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
        END::DATE AS day
    FROM given JOIN import_rule USING (source_name), tokens
    WHERE is_file = (source_kind = 'files')),
typed AS (
    SELECT *, CASE WHEN field_type IS NULL THEN text
        WHEN field_type = 'integer' AND regexp_full_match(text, '\d{{1,9}}(\.0+)?')
            THEN split_part(text, '.', 1)::INT::VARCHAR
        WHEN field_type = 'decimal' AND regexp_full_match(text, '-?\d{{1,12}}(\.\d{{1,4}})?')
            THEN text::DECIMAL(19, 4)::VARCHAR
        WHEN field_type = 'boolean' THEN MAP {{'true': 'True', 'false': 'False'}}[lower(text)]
        WHEN field_type = 'date' AND year(day) >= 1600 THEN day::VARCHAR END AS converted
    FROM tidied LEFT JOIN (SELECT entity, header, arg_min(field_type, field_id) AS field_type
        FROM import_field GROUP BY ALL) USING (entity, header)),
whole AS (
    SELECT rule_id, record_pos, list(header ORDER BY place) AS headers,
        list(text ORDER BY place) AS texts, list(converted ORDER BY place) AS cells,
        count(converted) < count(text) AS misfits
    FROM typed GROUP BY rule_id, record_pos),
judged_1 AS MATERIALIZED (
    SELECT rule_id, record_pos, entity, cells, parent_entities,
        {_ASCII_UPPER_TEMPLATE.format(_CELL_BY_HEADER_TEMPLATE.format("parent_header"))} AS parent,
        [{_ASCII_UPPER_TEMPLATE.format(_CELL_BY_HEADER_TEMPLATE.format("name"))} FOR name IN key_headers] AS record_key,
        CASE WHEN list_count(record_key) < len(key_headers) THEN 'missing key'
            WHEN list_count([{_CELL_BY_HEADER_TEMPLATE.format("name")} FOR name IN required_headers])
                < len(required_headers) THEN 'missing field'
            WHEN misfits THEN 'bad value' END AS reason
    FROM whole JOIN import_rule USING (rule_id)),
{_validation_sql(1)},
{_validation_sql(2)}
SELECT rule_id, record_pos, entity, record_key,
    coalesce(reason, if(record_key = [] OR row_number() OVER same_key = 1, 'created', 'updated'))
        AS outcome,
    reason IS NULL AND (record_key = [] OR lead(rule_id) OVER same_key IS NULL) AS is_current,
    if(reason IS NULL, cells, NULL) AS cells
FROM judged_3
WINDOW same_key AS (PARTITION BY entity, record_key, reason ORDER BY rule_id, record_pos)"""
