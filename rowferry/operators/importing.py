"""Importing text records into typed tables, with matching, defaults and validation.

The outcome is that of taking the records one by one. But whether a record is accepted does not
depend on others of its entity, so all are checked at once, and only the first and the last accepted
record of each key have to be found. The checked records are stored once and never shuffled: ranks,
orphans and repeated keys are found from their keys alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegerType

from rowferry.functions.casts import (
    parse_amount,
    parse_count,
    parse_date,
    parse_flag,
    to_text,
)
from rowferry.functions.columns import distinct_names
from rowferry.functions.text import strip
from rowferry.operators.annotating import ROW_ID, Annotation, store_with_ids
from rowferry.operators.frames import union_all
from rowferry.operators.joins import lookup_join
from rowferry.operators.numbering import number_rows
from rowferry.sources.extract import Extract
from rowferry.storage import COMPACT_CODEC, store

# For each type of field, what reads its text, giving null if that does not fit, and what is stored.
FIELD_TYPES = {
    "integer": (parse_count, IntegerType()),
    "decimal": (partial(parse_amount, places=4), DecimalType(19, 4)),
    "boolean": (parse_flag, BooleanType()),
    "date": (parse_date, DateType()),
}


@dataclass(frozen=True)
class ImportRule:
    """How the records of one source become rows of a table. Cells are named by their headers.

    Attributes:
        rule_id: Rules take effect in this order.
        source: What the source is called in the quarantine.
        key_headers: The cells that identify a record, with a to z in upper case. A later record
            replaces an earlier one of its key whole. Without any, every record is a new one.
        defaults: The text that takes the place of a null or absent cell.
        parent_header: The cell that, unless it is null, must be the key of a parent.
        parent_entities: Where an earlier rule must have stored that parent.
        field_types: One of ``FIELD_TYPES`` for each field that is not stored as text.
    """

    rule_id: int
    source: str
    key_headers: Sequence[str] = ()
    required_headers: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    parent_header: str | None = None
    parent_entities: Sequence[str] = ()
    field_types: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := set(self.field_types.values()) - FIELD_TYPES.keys():
            raise ValueError(f"there is no field type {', '.join(sorted(unknown))}")


class ValidatedSource(NamedTuple):
    """A rule, and its source's records with converted cells and any ``reason`` to reject them."""

    rule: ImportRule
    extract: Extract


class ImportResult(NamedTuple):
    """What became of one entity's records.

    Attributes:
        table: The current records, with ``record_key``, ``parent_key`` and a column per header.
        keys: The ``record_key`` and ``rule_id`` of every accepted record.
        results: Every record's ``outcome``, whether it ``is_current``, and its accepted ``cells``.
    """

    table: DataFrame
    keys: DataFrame
    results: DataFrame


def validate_records(
    extract: Extract, rule: ImportRule, null_tokens: Sequence[str]
) -> ValidatedSource:
    """Judge each of a source's records on all but its parent.

    Cells are stripped before null tokens are looked for. A record's ``reason`` is the first that
    holds of ``missing key``, ``missing field`` and ``bad value``.
    """
    extract = extract.with_rows(extract.rows.withColumn("as_read", F.col("cells")))
    extract = extract.clean(strip).with_nulls(null_tokens)
    for header, default in rule.defaults.items():
        extract = extract.with_cell(
            header, F.coalesce(extract.cell(header), F.lit(default))
        )

    def lacks_any(headers: Sequence[str]) -> Column:
        return F.exists(
            F.array(*map(extract.cell, headers)), lambda cell: cell.isNull()
        )

    misfits = F.size(F.array_compact("converted")) < F.size(F.array_compact("cells"))
    key = F.array(*(_ascii_upper(extract.cell(header)) for header in rule.key_headers))
    parent = (
        F.lit(None) if rule.parent_header is None else extract.cell(rule.parent_header)
    )
    converted = F.zip_with(
        extract.headers, "cells", lambda h, cell: _convert_cell(h, cell, rule)
    )
    judged = extract.rows.withColumn("converted", converted).withColumns(
        {
            "record_key": key.cast("array<string>"),
            "parent_key": _ascii_upper(parent),
            "reason": F.when(lacks_any(rule.key_headers), "missing key")
            .when(lacks_any(rule.required_headers), "missing field")
            .when(misfits, "bad value"),
            "cells": F.col("converted"),
        }
    )
    return ValidatedSource(rule, extract.with_rows(judged))


def import_records(
    sources: Sequence[ValidatedSource],
    parents: Mapping[str, ImportResult],
    out_dir: str,
) -> ImportResult:
    """Write one entity's current records to ``table``, and the rejected ones to ``quarantine``.

    ``parents`` has the entities that the rules refer to; an orphan is rejected as ``parent not
    found``. Rejected records change nothing. The quarantine has them as they were read, and those
    that could not be read, each with its ``source``, ``position`` and ``reason``.
    """
    records = store_with_ids(
        union_all(_to_common_schema(sources, n) for n in range(len(sources)))
    )
    positions = Annotation(_record_positions(records, len(sources)), "record_pos")
    judged = _reject_orphans(records, sources, parents)
    is_accepted = F.isnull("reason")
    quarantined = _build_quarantine(judged.filter(~is_accepted), sources)
    quarantined.write.parquet(f"{out_dir}/quarantine", compression=COMPACT_CODEC)

    keyed = judged.filter(is_accepted & (F.size("record_key") > 0))
    matched = Annotation(_flag_versions(keyed, positions), "version").add_to(judged)
    is_current = is_accepted & F.coalesce("version.is_last", F.lit(True))
    table = store(
        _build_typed_table(matched.filter(is_current), sources),
        f"{out_dir}/table",
        codec=COMPACT_CODEC,
    )

    merged_as = F.when(~F.col("version.is_first"), "updated").otherwise("created")
    results = positions.add_to(matched).select(
        *("rule_id", "record_pos", "record_key"),
        F.coalesce("reason", merged_as).alias("outcome"),
        is_current.alias("is_current"),
        F.when(is_accepted, F.col("cells")).alias("cells"),
    )
    return ImportResult(table, keyed.select("record_key", "rule_id"), results)


def _ascii_upper(cell: Column) -> Column:
    return F.translate(cell.cast("string"), ascii_lowercase, ascii_uppercase)


def _convert_cell(header: Column, cell: Column, rule: ImportRule) -> Column:
    """A typed cell as the text of its value, or null if it does not fit. Others stay."""
    converted = cell
    for kind, (parse, stored) in FIELD_TYPES.items():
        if headers := [name for name, own in rule.field_types.items() if own == kind]:
            as_text = to_text(parse(cell).cast(stored), stored)
            converted = F.when(header.isin(headers), as_text).otherwise(converted)
    return converted


def _lineage_columns(source: ValidatedSource) -> list[Column]:
    """Where a record comes from. It carries its ``headers`` only if its source's layouts differ."""
    rule, extract = source
    headers = (
        F.col("headers")
        if extract.layout is None
        else F.lit(None).cast("array<string>")
    )
    return [
        F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
        F.lit(rule.source).alias("source"),
        headers.alias("headers"),
    ]


def _order(source_no: int) -> str:
    """The column with the sort key of one source's records. It is null for those of the others."""
    return f"order_{source_no}"


def _to_common_schema(sources: Sequence[ValidatedSource], source_no: int) -> DataFrame:
    """One source's records. Defaults for the columns that a record lacks go into ``added``.

    A record that is rejected, or may yet be, keeps the ``originals`` of the cells that changed.
    """

    def order(n: int, extract: Extract) -> Column:
        absent = F.lit(None).cast(extract.rows.select(*extract.order).schema)
        return (F.struct(*extract.order) if n == source_no else absent).alias(_order(n))

    def original(as_read: Column, place: Column) -> Column:
        return F.when(
            ~as_read.eqNullSafe(F.get("cells", place)), F.struct(as_read.alias("text"))
        )

    source = sources[source_no]
    width = F.size("as_read")
    is_at_risk = F.isnotnull("reason") | F.isnotnull("parent_key")
    return source.extract.rows.select(
        *_lineage_columns(source),
        *(order(n, extract) for n, (_, extract) in enumerate(sources)),
        *("record_key", "parent_key", "reason"),
        F.when(is_at_risk, F.transform("as_read", original)).alias("originals"),
        F.slice("cells", 1, width).alias("cells"),
        F.slice("cells", width + 1, F.size("cells")).alias("added"),
    )


def _record_positions(records: DataFrame, n_sources: int) -> DataFrame:
    """Each record's rank in its source, as ``record_pos``."""
    ranked = []
    for order in map(_order, range(n_sources)):
        keys = records.filter(F.isnotnull(order)).select(f"{order}.*", ROW_ID)
        ranked.append(
            number_rows(keys, keys.columns, "record_pos").select(ROW_ID, "record_pos")
        )
    return union_all(ranked)


def _reject_orphans(
    records: DataFrame,
    sources: Sequence[ValidatedSource],
    parents: Mapping[str, ImportResult],
) -> DataFrame:
    """Give a ``reason`` to the records whose parent no earlier rule has stored."""
    is_orphan = refers = F.isnull("reason") & F.isnotnull("parent_key")

    def orphans(source_no: int, rule: ImportRule) -> DataFrame:
        own = records.filter(refers & F.isnotnull(_order(source_no))).select(
            ROW_ID, "parent_key"
        )
        if rule.parent_entities:
            keys = union_all(parents[name].keys for name in rule.parent_entities)
            earlier = keys.filter(F.col("rule_id") < rule.rule_id)
            known = earlier.select(
                F.get("record_key", 0).alias("parent_key")
            ).distinct()
            own = lookup_join(own, known, ["parent_key"], [ROW_ID], "left_anti")
        return own.select(ROW_ID, F.lit(True).alias("is_orphan"))

    if any(rule.parent_entities for rule, _ in sources):
        found = union_all(orphans(n, rule) for n, (rule, _) in enumerate(sources))
        records, is_orphan = Annotation(found, "is_orphan").add_to(records), F.col(
            "is_orphan"
        )
    return records.withColumn(
        "reason", F.coalesce("reason", F.when(is_orphan, "parent not found"))
    )


def _flag_versions(keyed: DataFrame, positions: Annotation) -> DataFrame:
    """The ``version`` of records that may share a key: whether each ``is_first`` or ``is_last``.

    Hashes rule out the keys that occur once. The others are compared whole.
    """
    hashed = keyed.withColumn("key_hash", F.xxhash64("record_key"))
    shared = store(
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    place = F.struct("rule_id", "record_pos").alias("place")
    placed = positions.add_to(hashed).select(ROW_ID, "key_hash", "record_key", place)
    repeats = lookup_join(placed, shared, ["key_hash"], [ROW_ID], "left_semi")
    repeats = store(repeats.drop("key_hash"), codec=COMPACT_CODEC)
    ends = repeats.groupBy("record_key").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    version = F.struct(
        *((F.col("place") == F.col(e)).alias(f"is_{e}") for e in ("first", "last"))
    )
    compared = lookup_join(repeats, ends, ["record_key"], [ROW_ID])
    return compared.select(ROW_ID, version.alias("version"))


def _build_quarantine(
    rejected: DataFrame, sources: Sequence[ValidatedSource]
) -> DataFrame:
    def unread(source: ValidatedSource) -> DataFrame:
        position = F.to_json(F.struct(*source.extract.order)).alias("position")
        too_long = F.lit("more cells than headers").alias("reason")
        return source.extract.rejects.select(
            *_lineage_columns(source), position, too_long, "cells"
        )

    def as_read(cell: Column, original: Column) -> Column:
        return F.when(original.isNull(), cell).otherwise(original["text"])

    kept = rejected.select(
        *("rule_id", "source"),
        F.coalesce(*(F.to_json(_order(n)) for n in range(len(sources)))).alias(
            "position"
        ),
        *("headers", "reason"),
        F.zip_with("cells", "originals", as_read).alias("cells"),
    )
    return union_all(
        [kept, *(unread(s) for s in sources if s.extract.rejects is not None)]
    )


def _build_typed_table(
    current: DataFrame, sources: Sequence[ValidatedSource]
) -> DataFrame:
    """A typed column for each header of any source. Names that differ in case are numbered."""
    headers = list(
        dict.fromkeys(name for _, extract in sources for name in extract.all_headers())
    )
    kinds = {
        name: kind
        for rule, _ in sources[::-1]
        for name, kind in rule.field_types.items()
    }
    aligned = F.lit(None)
    for rule, extract in sources:
        own = F.array(*map(extract.cell, headers))
        aligned = F.when(F.col("rule_id") == rule.rule_id, own).otherwise(aligned)
    filled = current.withColumn("cells", F.concat("cells", "added")).withColumn(
        "cells", aligned
    )
    fields = (
        F.get("cells", place).cast(
            FIELD_TYPES[kinds[name]][1] if name in kinds else "string"
        )
        for place, name in enumerate(headers)
    )
    names = distinct_names(["record_key", "parent_key", *headers], str.lower)
    return filled.select("record_key", "parent_key", *fields).toDF(*names)
