"""Track schema drift by matching columns across successive export layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.operators.column_matching import match_columns
from rowferry.operators.frames import constant_rows, union_all
from rowferry.sources.crm import CrmSource
from rowferry.sources.csv_files import parse_csv, with_headers
from rowferry.sources.extract import Extract
from rowferry.sources.rules import DEFAULT_NULL_TOKENS
from rowferry.storage import checkpoint

# Maps extract tables to entities. The lead table counts as the latest layout of the lead files.
_ENTITY_BY_TABLE = {"lead_client": "leads", "lead_person": "lead_persons"}

# Contacts have no previous layout, so they are only compared with leads to find similar columns.
_CROSS_ENTITY_LAYOUTS = ("lead_persons", "lead_client", "lead_person")


def match_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column of a layout as the same, renamed, reworked or new.

    Each layout is compared with its entity's previous layout, ordered by first appearance. File
    layouts are identified by entity, column count and header hash; table layouts by table name.
    Cross-entity matches are not renames: a contact column is ``alike`` a lead's or ``unrelated``.
    """
    crm = CrmSource(spark, data_dir)
    header_hash = F.left(F.sha2(F.to_json("headers"), 256), F.lit(12))
    files = with_headers(crm.table("extract_file")).withColumn(
        "layout", F.concat_ws("/", "entity", F.size("headers"), header_hash)
    )
    file_layouts = files.groupBy("entity", "layout", "headers").agg(
        F.min("exported_at").alias("first_seen")
    )
    tables = (
        (entity, name, table_no)
        for table_no, (name, entity) in enumerate(_ENTITY_BY_TABLE.items())
    )
    table_layouts = constant_rows(
        spark, tables, entity="string", layout="string", table_no="int"
    )
    version_window = Window.partitionBy("entity").orderBy(
        "table_no", "first_seen", "layout"
    )
    layouts = checkpoint(
        file_layouts.unionByName(table_layouts, allowMissingColumns=True).withColumn(
            "old_layout", F.lag("layout").over(version_window)
        )
    )

    cell_dfs = [
        # Include column names even for layouts whose files have no records.
        layouts.select(
            "layout", F.explode("headers").alias("column"), F.lit("").alias("cell")
        ),
        _layout_cells(Extract.from_records(parse_csv(files)), F.col("layout")),
        *(
            _layout_cells(crm.raw_extract(name), F.lit(name))
            for name in _ENTITY_BY_TABLE
        ),
    ]
    layout_pairs = layouts.selectExpr(
        "entity", "old_layout", "layout AS new_layout"
    ).dropna()
    cross_entity_pair = constant_rows(
        spark, [_CROSS_ENTITY_LAYOUTS], **dict.fromkeys(layout_pairs.columns, "string")
    )
    cross_entity_verdict = F.nvl2("old_column", F.lit("alike"), F.lit("unrelated"))
    is_cross_entity = F.col("new_layout") == _CROSS_ENTITY_LAYOUTS[-1]
    return match_columns(
        union_all(cell_dfs), layout_pairs.union(cross_entity_pair)
    ).select(
        *("entity", "old_layout", "new_layout", "new_column", "old_column"),
        F.when(is_cross_entity, cross_entity_verdict)
        .otherwise(F.col("verdict"))
        .alias("verdict"),
        "score",
        *("name_likeness", "value_likeness", "shape_likeness"),
    )


def _layout_cells(extract: Extract, layout: Column) -> DataFrame:
    rows = extract.with_nulls(DEFAULT_NULL_TOKENS).rows
    rows_with_headers = rows.select(
        layout.alias("layout"), extract.headers.alias("headers"), "cells"
    )
    cell = F.inline(F.arrays_zip("headers", "cells")).alias("column", "cell")
    return rows_with_headers.select("layout", cell)
