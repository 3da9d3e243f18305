"""Data profiling jobs for assessing the extracts before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import column
from rowferry.functions.text import strip, strip_or_empty, total_bytes
from rowferry.operators.frames import constant_rows, stack, string_columns, union_all
from rowferry.operators.inference import type_profile
from rowferry.sources.crm import EXTRACT_KEYS, CrmSource
from rowferry.sources.csv_files import with_headers
from rowferry.storage import checkpoint

# The foreign key column that references the parent in each child extract.
PARENT_COLUMNS = {
    "proposal_line": "crm_proposal_id",
    "proposal": "crm_client_id",
    "lead_person": "crm_lead_id",
    "lead_history": "crm_lead_id",
}

# 2**14 HyperLogLog registers give a standard error of 0.8% using about 10 KB per column.
_SKETCH_BITS = 14

# This many counters bounds the error in each key's count at 0.05% of the table's rows.
_TRACKED_KEYS = 6000


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns in each entity's files, showing additions, removals and reordering."""
    files = with_headers(CrmSource(spark, data_dir).table("extract_file"))
    layouts = checkpoint(
        files.groupBy("entity", "headers").agg(
            F.count("*").alias("n_files"),
            F.min("exported_at").alias("first_seen"),
            F.max("exported_at").alias("last_seen"),
        )
    )
    column_positions = layouts.select(
        "*", F.posexplode("headers").alias("position", "column_name")
    )
    column_stats = column_positions.groupBy("entity", "column_name").agg(
        F.sum("n_files").alias("n_files"),
        F.min("position").alias("min_position"),
        F.max("position").alias("max_position"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    file_counts = layouts.groupBy("entity").agg(
        F.sum("n_files").alias("n_entity_files")
    )
    return column_stats.join(file_counts, "entity").select(
        *("entity", "column_name", "n_files"),
        (F.col("n_entity_files") - F.col("n_files")).alias("n_files_without"),
        *("min_position", "max_position", "first_seen", "last_seen"),
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file column's type and count the values whose leading zeros a cast would drop."""
    records = CrmSource(spark, data_dir).file_extract().rows
    header_cell_pairs = F.inline(F.arrays_zip("headers", "cells")).alias(
        "column_name", "cell"
    )
    cells = records.select("entity", header_cell_pairs)
    return cells.groupBy("entity", "column_name").agg(*type_profile(F.col("cell")))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty, null-token, blank, padded and clean values in each extract column."""
    crm = CrmSource(spark, data_dir)
    cell = F.col("cell")
    count_cols = ["n_null", "n_empty", "n_token", "n_blank", "n_padded", "n_clean"]
    null, empty, token, blank, padded, clean = range(len(count_cols))
    category = (
        F.when(cell.isNull(), null)
        .when(cell == "", empty)
        .when(crm.is_missing("cell"), token)
        .when(strip(cell) == cell, clean)
        .when(strip(cell) == "", blank)
        .otherwise(padded)
    )
    profile = _aggregate_by_column(
        crm,
        _unpivot_cells(crm).withColumn("kind", category),
        F.count("*").alias("n_rows"),
        *(
            F.count_if(F.col("kind") == i).alias(name)
            for i, name in enumerate(count_cols)
        ),
        F.max(F.length(cell)).alias("max_length"),
    )
    return profile.fillna(0, ["n_rows", *count_cols])


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each extract column's cardinality in one pass to identify keys and categories."""
    crm = CrmSource(spark, data_dir)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("cell"), _SKETCH_BITS))
    return _aggregate_by_column(
        crm,
        _unpivot_cells(crm).filter(~crm.is_missing("cell")),
        F.count("*").alias("n_values"),
        F.least(estimate, F.count("*")).alias("approx_distinct"),
    ).fillna(0)


def approx_record_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of record sizes in each extract to help choose batch sizes."""
    crm = CrmSource(spark, data_dir)
    size = total_bytes(F.col("cells")).alias("size")
    sizes = {name: crm.raw_extract(name).rows.select(size) for name in EXTRACT_KEYS}
    percentiles = (50, 90, 99)
    size_stats = (
        stack(sizes, "table_name")
        .groupBy("table_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("max_bytes"),
            F.percentile_approx("size", [p / 100 for p in percentiles]).alias(
                "quantiles"
            ),
        )
    )
    quantiles = {
        f"p{p}_bytes": F.get("quantiles", i) for i, p in enumerate(percentiles)
    }
    return size_stats.withColumns(quantiles).drop("quantiles")


def approx_heavy_parents(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find heavy-hitter parent keys that would inflate a grouped batch, using a single pass."""
    crm = CrmSource(spark, data_dir)
    keys = {
        name: crm.table(name).select(strip_or_empty(F.col(parent_col)).alias("key"))
        for name, parent_col in PARENT_COLUMNS.items()
    }
    k = F.lit(min(int(2 / min_share), _TRACKED_KEYS))
    top_keys = F.call_function("approx_top_k", F.col("key"), k, F.lit(_TRACKED_KEYS))
    table_stats = (
        stack(keys, "table_name")
        .groupBy("table_name")
        .agg(F.count("*").alias("table_rows"), top_keys.alias("frequent"))
    )
    parents = table_stats.select(
        "*", F.inline("frequent").alias("parent_key", "approx_rows")
    )
    heavy_hitters = parents.filter(
        F.col("approx_rows") >= min_share * F.col("table_rows")
    )
    return heavy_hitters.select("table_name", "parent_key", "table_rows", "approx_rows")


def _list_text_columns(crm: CrmSource) -> list[tuple[str, str]]:
    """List the extracts' string columns as (table, column) pairs, indexed by ``column_no``."""
    return [
        (table, name)
        for table in EXTRACT_KEYS
        for name in string_columns(crm.table(table))
    ]


def _unpivot_cells(crm: CrmSource) -> DataFrame:
    """Unpivot the extracts' string columns into rows of ``column_no`` and ``cell``."""
    tables, offset = [], 0
    for table in map(crm.table, EXTRACT_KEYS):
        names = string_columns(table)
        cells = table.select(
            F.posexplode(F.array(*map(column, names))).alias("place", "cell")
        )
        tables.append(
            cells.select((F.col("place") + offset).alias("column_no"), "cell")
        )
        offset += len(names)
    return union_all(tables)


def _aggregate_by_column(
    crm: CrmSource, cells: DataFrame, *aggregations: Column
) -> DataFrame:
    """Aggregate cells by column. Columns with no cells still get a row, with null aggregates."""
    column_rows = ((i, *names) for i, names in enumerate(_list_text_columns(crm)))
    columns = constant_rows(
        crm.spark,
        column_rows,
        column_no="int",
        table_name="string",
        column_name="string",
    )
    column_stats = cells.groupBy("column_no").agg(*aggregations)
    return columns.join(column_stats, "column_no", "left").drop("column_no")
