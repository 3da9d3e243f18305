"""Build the target tables directly, for systems that accept tables instead of API calls.

The ``import_rule`` table lists each entity's sources, parents first, with the headers of their key,
required, defaulted and parent key fields. ``import_field`` defines the field types.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import Future

from pyspark.sql import DataFrame, Row, SparkSession

from rowferry.operators.frames import collect_bounded, stack
from rowferry.operators.importing import (
    ImportResult,
    ImportRule,
    validate_records,
    import_records,
)
from rowferry.plans.exports import company_rows, property_extract
from rowferry.plans.migration import table_extract
from rowferry.session import side_by_side
from rowferry.sources.crm import CrmSource
from rowferry.sources.extract import Extract
from rowferry.sources.rules import MAX_RULES
from rowferry.storage import COMPACT_CODEC, resolve_output_folder, store

_RESULT_COLUMNS = (
    "rule_id",
    "record_pos",
    "entity",
    "record_key",
    "outcome",
    "is_current",
    "cells",
)


def apply_target_import_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import each entity's sources into typed tables, enforcing referential integrity.

    Each entity is written to a folder of the same name, containing a ``table`` whose schema is the
    union of its sources' headers, and a ``quarantine``. The result has one row per source record
    with its outcome (``created``, ``updated`` or the rejection reason), whether it is the current
    stored version, and its converted cells.
    """
    crm = CrmSource(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "target")
    sources = _group_sources_by_entity(crm)
    field_types = _get_field_types(crm)
    null_tokens = crm.rules.null_tokens
    futures: dict[str, Future[ImportResult]] = {}

    def import_entity(entity: str) -> ImportResult:
        validated_sources = [
            validate_records(
                _build_extract(crm, source),
                _build_import_rule(source, field_types[entity]),
                null_tokens,
            )
            for source in sources[entity]
        ]
        parent_names = {
            name for rule, _ in validated_sources for name in rule.parent_entities
        }
        parent_results = {name: futures[name].result() for name in parent_names}
        return import_records(validated_sources, parent_results, f"{folder}/{entity}")

    with side_by_side(spark) as submit:
        for entity in sources:
            futures[entity] = submit(import_entity, entity)
    results = {entity: future.result().results for entity, future in futures.items()}
    return stack(results, "entity").select(*_RESULT_COLUMNS)


def _group_sources_by_entity(crm: CrmSource) -> dict[str, list[Row]]:
    rules = collect_bounded(crm.table("import_rule"), MAX_RULES, "import rules")
    if not rules:
        raise ValueError("import_rule lists no source")
    sources: dict[str, list[Row]] = {}
    for rule in sorted(rules, key=lambda rule: rule.rule_id):
        sources.setdefault(rule.entity, []).append(rule)
        preceding_entities = list(sources)[: list(sources).index(rule.entity)]
        if not set(rule.parent_entities) <= set(preceding_entities):
            raise ValueError(f"the parents of {rule.entity} must be listed before it")
    return sources


def _get_field_types(crm: CrmSource) -> dict[str, dict[str, str]]:
    """Return field types by entity and header, keeping the lowest ``field_id`` for duplicates."""
    fields_df = crm.table("import_field").select(
        "field_id", "entity", "header", "field_type"
    )
    field_types = defaultdict(dict)
    for _, entity, header, field_type in sorted(
        collect_bounded(fields_df, MAX_RULES, "typed fields")
    ):
        field_types[entity].setdefault(header, field_type)
    return field_types


def _build_extract(crm: CrmSource, source: Row) -> Extract:
    """Build an extract of a source's records with their display headers."""
    match source.source_kind, source.source_name:
        case "files", entity:
            records_df = store(crm.file_records(entity), codec=COMPACT_CODEC)
            return Extract.from_records(records_df).with_nulls(crm.rules.null_tokens)
        case "table", table:
            return table_extract(crm, table).with_headers(crm.layout(table))
        case "query", "export_properties":
            return property_extract(crm)
        case "query", "export_companies" as layout:
            companies = Extract.from_table(company_rows(crm), ["client_id"])
            return companies.with_headers(crm.layout(layout))
        case kind, name:
            raise ValueError(f"there is no source {name} of kind {kind}")


def _build_import_rule(source: Row, field_types: dict[str, str]) -> ImportRule:
    has_default = source.default_header is not None
    return ImportRule(
        rule_id=source.rule_id,
        source=f"{source.source_kind} {source.source_name}",
        key_headers=source.key_headers,
        required_headers=source.required_headers,
        defaults={source.default_header: source.default_value} if has_default else {},
        parent_header=source.parent_header,
        parent_entities=source.parent_entities,
        field_types=field_types,
    )
