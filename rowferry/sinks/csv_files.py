"""Write RFC 4180 CSV that round-trips unchanged. Existing folders are never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import integer_divide
from rowferry.functions.csv_text import join_cells
from rowferry.session import get_shuffle_partitions
from rowferry.sources.extract import Extract
from rowferry.storage import make_folder

# Files of this many records open in a spreadsheet, and are usually read back as a single split.
_RECORDS_PER_PART = 100_000


def write_csv(df: DataFrame, path: str, null_text: str = "") -> None:
    """Write a DataFrame as UTF-8 CSV files, each with a header row.

    If the DataFrame is sorted, reading the files in name order preserves that order.
    """
    # With a single column, an unquoted empty cell would be an empty line, which readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    df.write.option("maxRecordsPerFile", _RECORDS_PER_PART).csv(
        path,
        header=True,
        escape='"',
        emptyValue=empty_value,
        nullValue=null_text or empty_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_extract(extract: Extract, path: str) -> None:
    """Write all records in input order, using the union of their columns as the header."""
    df = extract.to_table()
    if df.columns:
        write_csv(df, path)
    else:
        make_folder(df.sparkSession, path)


def write_each_file(extract: Extract, path: str) -> None:
    """Write the records of each input file under that file's own header.

    Output is partitioned into ``file=<id>`` folders. Large files are split into additional
    ``file=<id>_<n>`` partitions, so that no single task has to write the whole file.
    """
    part_no = F.nullifzero(integer_divide(F.col("record_no"), _RECORDS_PER_PART))
    keyed_df = extract.rows.withColumn("file", F.concat_ws("_", "file_id", part_no))
    # Fix the partition count, as many small files take longer to create than their size suggests.
    num_partitions = get_shuffle_partitions(keyed_df.sparkSession)
    row_number = F.row_number().over(Window.partitionBy("file").orderBy("record_no"))
    partitioned_df = keyed_df.repartition(num_partitions, "file").withColumn(
        "_nth", row_number
    )
    header = F.when(F.col("_nth") == 1, join_cells(extract.headers))
    lines_df = partitioned_df.sortWithinPartitions("file", "record_no").select(
        "file", F.concat_ws("\n", header, join_cells(F.col("cells")))
    )
    lines_df.write.partitionBy("file").text(path)
