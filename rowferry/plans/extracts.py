"""Jobs that read, cast, write and batch extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.casts import columns_to_text, parse_count, parse_date
from rowferry.functions.columns import collect_ordered
from rowferry.functions.text import (
    missing_to_null,
    null_to_empty,
    strip_or_empty,
    total_bytes,
)
from rowferry.operators.batching import FixedBatches
from rowferry.operators.joins import lookup_join
from rowferry.operators.numbering import number_rows, sum_before
from rowferry.sinks.csv_files import write_extract
from rowferry.sources.crm import CrmSource
from rowferry.sources.csv_files import parent_folder, read_csv
from rowferry.sources.extract import Extract, cell_under
from rowferry.storage import checkpoint, resolve_output_folder, store

# Maps each order line file header to its output column.
ORDER_LINE_HEADERS = {
    "CRM Proposal ID": "crm_proposal_id",
    "Section": "section_name",
    "Catalog Code": "catalog_code",
    "Description": "description",
    "Quantity": "quantity",
    "Unit Price": "unit_price",
    "Note": "line_note",
}

# The parser for each typed column of the lead extract.
LEAD_CASTS = {
    "number_of_rooms": parse_count,
    "estimated_opening_date": parse_date,
    "created_date": parse_date,
    "call_back_date": parse_date,
}

# Client columns covering every data type in the source database.
TYPED_CLIENT_COLUMNS = (
    "client_id import_id number_of_rooms is_prospect has_wired_internet tent_card_cost "
    "circuit_size created_date last_updated_date"
).split()


def read_extract_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Read input CSV files of any schema into string records, with missing values as null.

    Records with more cells than headers go to ``quarantine``. With ``csv_dir``, the files are
    read from there, one subfolder per entity, instead of from the ``extract_file`` table.
    """
    crm = CrmSource(spark, data_dir)
    if csv_dir is None:
        records = crm.file_records()
    else:
        records = read_csv(spark, csv_dir, encoding)
        records = records.withColumn("entity", parent_folder(F.col("file_path")))
    extract = Extract.from_records(records).with_nulls(crm.rules.null_tokens)
    extract.rejects.write.parquet(
        f"{resolve_output_folder(spark, out_dir, 'extracts')}/quarantine"
    )
    return extract.rows.select("file_id", "record_no", "entity", "headers", "cells")


def read_order_line_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Read order line files as trimmed strings, flagging each record as ok, short or long.

    A long record's cells cannot be mapped to columns, so they are null here and kept in
    ``quarantine``. With ``csv_dir``, the files are read from there instead of from the
    ``extract_file`` table.
    """
    if csv_dir is None:
        records = CrmSource(spark, data_dir).file_records("order_lines")
    else:
        records = read_csv(spark, csv_dir, encoding)
    output_folder = resolve_output_folder(spark, out_dir, "order-lines")
    Extract.from_records(records).rejects.write.parquet(f"{output_folder}/quarantine")
    n_extra_cells = F.size("cells") - F.size("headers")
    return records.select(
        "file_id",
        "record_no",
        F.when(n_extra_cells > 0, "long")
        .when(n_extra_cells < 0, "short")
        .otherwise("ok")
        .alias("shape"),
        *(
            F.when(n_extra_cells <= 0, strip_or_empty(cell_under(header))).alias(name)
            for header, name in ORDER_LINE_HEADERS.items()
        ),
    )


def cast_lead_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast lead room counts and dates, listing columns that fail to parse in ``bad_columns``."""
    crm = CrmSource(spark, data_dir)
    normalized_columns = {
        name: missing_to_null(F.col(name), crm.rules.null_tokens) for name in LEAD_CASTS
    }
    leads = crm.table("lead_client").withColumns(normalized_columns)
    typed_leads = leads.select(
        "file_pos",
        *(parse(F.col(name)).alias(name) for name, parse in LEAD_CASTS.items()),
        F.struct(*LEAD_CASTS).alias("given"),
    )
    cast_failures = (
        F.when(F.col("given")[name].isNotNull() & F.col(name).isNull(), name)
        for name in LEAD_CASTS
    )
    return typed_leads.withColumn(
        "bad_columns", F.array_compact(F.array(*cast_failures))
    ).drop("given")


def stringify_typed_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = "crm_client",
    columns: Sequence[str] | None = tuple(TYPED_CLIENT_COLUMNS),
) -> DataFrame:
    """Format a table's columns (None for all) as the non-null strings that a load would send."""
    df = CrmSource(spark, data_dir).table(table)
    column_names = columns or df.columns
    return df.select(*map(null_to_empty, columns_to_text(df, column_names))).toDF(
        *column_names
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history extract as ordered CSV, then read it back and return the rows."""
    extract = CrmSource(spark, data_dir).raw_extract("lead_history")
    output_folder = resolve_output_folder(spark, out_dir, "history")
    write_extract(extract, output_folder)
    records = store(
        read_csv(spark, output_folder).select("file_id", "record_no", "cells")
    )
    file_row_counts = records.groupBy("file_id").agg(F.count("*").alias("size"))
    offsets = sum_before(file_row_counts, [], "file_id", F.col("size"), "first_row")
    return lookup_join(records, store(offsets), ["file_id"], ["record_no"]).select(
        (F.col("first_row") + F.col("record_no")).alias("row_no"),
        *(
            F.get("cells", index).alias(name)
            for index, name in enumerate(extract.layout)
        ),
    )


def pack_batch_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = 100,
    start: int = 10,
) -> DataFrame:
    """Build the lead load's payloads offline, one row per batch, beginning at offset ``start``.

    Writes one JSON line of records per batch to ``payloads``, and each batch's row range and size,
    without any cell values, to ``manifest``.
    """
    extract = CrmSource(spark, data_dir).extract("lead_client").clean(null_to_empty)
    batch_id = FixedBatches(batch_size, start).batch_id()
    numbered_leads = number_rows(extract.rows, extract.order).withColumn(
        "batch_id", batch_id
    )
    batches = checkpoint(
        numbered_leads.filter(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.min("row_no").alias("start_row"),
            (F.max("row_no") + 1).alias("end_row"),
            F.count("*").alias("n_records"),
            F.min("file_pos").alias("first_pos"),
            F.sum(total_bytes(F.col("cells"))).alias("payload_bytes"),
            collect_ordered("cells", "row_no").alias("records"),
        )
    )
    output_folder = resolve_output_folder(spark, out_dir, "payloads")
    record_maps = F.transform(
        "records", lambda cells: F.map_from_arrays(extract.headers, cells)
    )
    batches.select("batch_id", record_maps.alias("records")).write.json(
        f"{output_folder}/payloads"
    )
    batches.drop("records").write.parquet(f"{output_folder}/manifest")
    return batches
