"""Pre-load checks for invalid keys, dangling foreign keys and corrupt cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.casts import is_full_match
from rowferry.functions.columns import column, constant_array, integer_divide
from rowferry.functions.text import CONTROL_CHARACTER, null_to_empty
from rowferry.operators.frames import constant_rows, stack, string_columns, union_all
from rowferry.operators.joins import lookup_join
from rowferry.operators.numbering import number_rows
from rowferry.session import side_by_side
from rowferry.sources.crm import EXTRACT_KEYS, CrmSource
from rowferry.storage import resolve_output_folder, store

# All foreign keys between the migrated entities, as (child table, child column, parent table).
FOREIGN_KEYS = (
    ("crm_client", "management_company_id", "crm_client"),
    ("crm_client", "address_id", "crm_address"),
    ("crm_client", "account_manager_id", "crm_person"),
    ("crm_address", "client_id", "crm_client"),
    ("crm_person", "client_id", "crm_client"),
    ("proposal", "crm_client_id", "crm_client"),
    ("proposal_line", "crm_proposal_id", "proposal"),
    ("lead_person", "crm_lead_id", "lead_client"),
    ("lead_history", "crm_lead_id", "lead_client"),
)

_PRIMARY_KEYS = {
    "crm_client": "client_id",
    "crm_address": "address_id",
    "crm_person": "person_id",
    **EXTRACT_KEYS,
}


def preflight_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report missing and duplicate keys, control characters and spreadsheet corruption.

    Each extract table is also written out, partitioned into ``verdict=loadable`` and
    ``verdict=quarantined``. Rows with a missing key or a control character are quarantined because
    a target cannot accept them.
    """
    crm = CrmSource(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "preflight")

    def validate_table(name: str) -> DataFrame:
        table = crm.table(name)
        is_invalid = crm.is_missing(EXTRACT_KEYS[name]) | _concat_text_cells(
            table
        ).rlike(CONTROL_CHARACTER)
        classified = table.withColumn(
            "verdict", F.when(is_invalid, "quarantined").otherwise("loadable")
        )
        stored = store(classified, f"{folder}/{name}", partition_by=["verdict"])
        # A row-level prefilter rules out most rows, so few need to be exploded into cells.
        marker_checks = (
            _concat_text_cells(table).contains(marker) for marker in ("E+", ".0\t")
        )
        candidates = stored.filter(
            F.greatest(F.col("verdict") == "quarantined", *marker_checks)
        )
        return _find_corrupt_cells(candidates.drop("verdict"))

    with side_by_side(spark) as submit:
        futures = {name: submit(validate_table, name) for name in EXTRACT_KEYS}
        key_problems = _find_key_problems(crm)
    corrupt_cells = stack(
        {name: future.result() for name, future in futures.items()}, "table_name"
    )
    return corrupt_cells.unionByName(key_problems)


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with missing, valid and dangling references for each foreign key."""
    crm = CrmSource(spark, data_dir)
    children = union_all(
        crm.table(table).select(
            F.lit(fk_index).alias("link_no"),
            F.lit(parent).alias("parent"),
            F.col(name).alias("key"),
        )
        for fk_index, (table, name, parent) in enumerate(FOREIGN_KEYS)
    )
    keys = {
        name: crm.table(name).select(F.col(_PRIMARY_KEYS[name]).alias("key"))
        for _, _, name in FOREIGN_KEYS
    }
    parents = stack(keys, "parent").distinct().withColumn("found", F.lit(True))
    key_counts = children.groupBy("link_no", "parent", "key").count()
    state = F.when(crm.is_missing("key"), "missing").when(F.col("found"), "linked")
    classified = key_counts.join(parents, ["parent", "key"], "left").withColumn(
        "state", state.otherwise("dangling")
    )
    counts = classified.groupBy("link_no").agg(
        F.sum("count").alias("n_rows"),
        *(
            F.sum(F.when(F.col("state") == name, F.col("count"))).alias(f"n_{name}")
            for name in ("missing", "linked", "dangling")
        ),
        F.count_if(F.col("state") == "dangling").alias("n_dangling_values"),
    )
    fk_rows = (
        (fk_index, table, name)
        for fk_index, (table, name, _) in enumerate(FOREIGN_KEYS)
    )
    foreign_keys = constant_rows(
        spark, fk_rows, link_no="int", child_table="string", child_column="string"
    )
    return foreign_keys.join(counts, "link_no", "left").drop("link_no").fillna(0)


def repeated_key_conflicts(
    spark: SparkSession, data_dir: str, batch_size: int = 100
) -> DataFrame:
    """Find duplicate lead and order keys, and flag possible race conditions in ``can_race``.

    If different versions of a record fall into different batches, a parallel load may leave either
    one in the target.
    """
    crm = CrmSource(spark, data_dir)

    def hash_records(name: str) -> DataFrame:
        key = EXTRACT_KEYS[name]
        records = crm.extract(name, key).clean(null_to_empty).rows
        # Compare versions by SHA-256 digest to avoid shuffling the cell values.
        digests = records.filter(~crm.is_missing(key)).select(
            "file_pos",
            F.col(key).alias("record_key"),
            F.unhex(F.sha2(F.to_json("cells"), 256)).alias("version"),
        )
        return digests.join(
            number_rows(records.select("file_pos"), ["file_pos"]), "file_pos"
        )

    key_stats = (
        stack(
            {name: hash_records(name) for name in ("lead_client", "proposal")},
            "table_name",
        )
        .groupBy("table_name", "record_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("version").alias("n_versions"),
            F.count_distinct(integer_divide(F.col("row_no"), batch_size)).alias(
                "n_batches"
            ),
            F.min("file_pos").alias("first_pos"),
            F.max("file_pos").alias("last_pos"),
        )
    )
    can_race = (F.col("n_versions") > 1) & (F.col("n_batches") > 1)
    return key_stats.filter(F.col("n_rows") > 1).withColumn("can_race", can_race)


def _concat_text_cells(table: DataFrame) -> Column:
    """Concatenate a row's non-null string values, each followed by a tab."""
    return F.concat_ws("\t", *map(column, string_columns(table)), F.lit(""))


def _find_corrupt_cells(table: DataFrame) -> DataFrame:
    names = string_columns(table)
    cells = table.select("file_pos", F.posexplode(F.array(*map(column, names))))
    return cells.select(
        "file_pos",
        F.get(constant_array(names), F.col("pos")).alias("column_name"),
        _detect_corruption(F.col("col")).alias("problem"),
    ).filter(F.col("problem").isNotNull())


def _detect_corruption(cell: Column) -> Column:
    """Return a cell's corruption type, or null if it is clean. The types are mutually exclusive."""
    is_scientific_notation = cell.contains("E+") & is_full_match(
        cell, r"[0-9]\.[0-9]+E\+[0-9]+"
    )
    is_float_integer = cell.endswith(".0") & is_full_match(cell, r"[0-9]+\.0")
    return (
        F.when(cell.rlike(CONTROL_CHARACTER), "control_character")
        .when(is_scientific_notation, "scientific_notation")
        .when(is_float_integer, "float_integer")
    )


def _find_key_problems(crm: CrmSource) -> DataFrame:
    keys = {
        name: crm.table(name).select(
            "file_pos", F.lit(key).alias("column_name"), F.col(key).alias("key")
        )
        for name, key in EXTRACT_KEYS.items()
    }
    rows = stack(keys, "table_name")
    is_missing = crm.is_missing("key")
    keyed_rows = rows.filter(~is_missing)
    duplicate_keys = (
        keyed_rows.groupBy("table_name", "key")
        .agg(F.min("file_pos").alias("first_pos"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    duplicate_rows = lookup_join(
        keyed_rows, duplicate_keys, ["table_name", "key"], ["file_pos"], "inner"
    )
    problems = {
        "missing_key": rows.filter(is_missing),
        "repeated_key": duplicate_rows.filter(
            F.col("file_pos") > F.col("first_pos")
        ).select(*rows.columns),
    }
    return stack(problems, "problem").drop("key")
