"""Read CSV files with a header row, of any schema and size, as string records.

``parse_csv`` and ``read_csv`` return one row per record, with ``file_id``, ``record_no`` (0-based
per file), ``headers`` (the file's headers, made unique) and ``cells`` (raw values, of any count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rowferry.functions import csv_text
from rowferry.functions.columns import integer_divide
from rowferry.operators.joins import lookup_join
from rowferry.operators.numbering import number_rows
from rowferry.storage import checkpoint

# Uncompressed files up to this size are read whole by one task in a single pass.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

# Longer records are assumed to be caused by an unbalanced quote.
MAX_RECORD_BYTES = 64 * 1024 * 1024

_RECORDS_PER_CHUNK = 500
_LINES_PER_BLOCK = 100_000
_MAX_BROADCAST_FILES = 200_000

# File extensions that Spark decompresses automatically.
_COMPRESSED = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def with_headers(files_df: DataFrame) -> DataFrame:
    """Add a ``headers`` column parsed from ``csv_text``, dropping files with no records."""
    header = csv_text.get_first_record(csv_text.drop_byte_order_mark(F.col("csv_text")))
    return _with_headers(files_df, header)


def parse_csv(files_df: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` value (one whole file) into records, preserving other columns."""
    return _records(_split_files_into_chunks(files_df))


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    encoding: str = "utf-8",
    *,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read records from the given files or directory, tagging each with its ``file_path``.

    ``file_id`` is assigned in path order. Uncompressed files larger than ``whole_file_bytes`` are
    read in parallel with identical results, even if cells contain line breaks. Compressed files are
    decompressed by one task and parsed in parallel. The read fails with an error naming the file if
    its bytes are invalid in ``encoding``, a quoted cell is never closed, or a record exceeds
    ``max_record_bytes``.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.option("recursiveFileLookup", True)
    files_df = reader.format("binaryFile").load(paths)
    file_path = F.col("_metadata.file_path")
    is_uncompressed = ~F.col("_metadata.file_name").rlike(_COMPRESSED)
    is_whole_file = (F.col("_metadata.file_size") <= whole_file_bytes) & is_uncompressed

    def decode_column(col_name: str) -> Column:
        decode_error = _read_error(file_path, f"the text is not valid {encoding}")
        return F.coalesce(csv_text.decode(F.col(col_name), encoding), decode_error)

    ids_df = number_rows(
        files_df.select(file_path, is_whole_file.alias("is_whole")),
        ["file_path"],
        "file_id",
    )
    n_files, n_whole_files = ids_df.agg(F.count("*"), F.count_if("is_whole")).first()
    ids_df = ids_df.drop("is_whole").hint(
        "broadcast" if n_files <= _MAX_BROADCAST_FILES else "merge"
    )

    whole_files_df = files_df.filter(is_whole_file).select(
        file_path, decode_column("content").alias("csv_text")
    )
    chunks_df = _split_files_into_chunks(
        whole_files_df.join(ids_df, "file_path", "left")
    )
    if n_whole_files < n_files:
        lines_df = reader.text(paths, lineSep="\n").filter(~is_whole_file)
        split_offset = F.col("_metadata.file_block_start").alias("split")
        lines_df = lines_df.select(
            file_path, split_offset, decode_column("value").alias("value")
        )
        text_chunks_df = checkpoint(
            _group_lines_into_chunks(lines_df, max_record_bytes)
        )
        chunks_df = chunks_df.unionByName(
            _split_chunks_into_records(text_chunks_df, ids_df)
        )
    records_df = _records(chunks_df, max_record_bytes)
    return records_df.select("file_id", "file_path", "record_no", "headers", "cells")


def watch_folder(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``path`` of each file that arrives in ``<path>/<entity>/``."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    return reader.load(f"{path}/*", maxFilesPerTrigger=files_per_batch).select("path")


def parent_folder(path: Column) -> Column:
    """Return the name of a file's parent directory."""
    return F.element_at(F.split(path, "/"), -2)


def _with_headers(files_df: DataFrame, header: Column) -> DataFrame:
    with_headers_df = _with_cells(files_df, header, "headers").filter(
        F.col("headers").isNotNull()
    )
    return with_headers_df.withColumn(
        "headers", csv_text.distinct_headers(F.col("headers"))
    )


def _split_files_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split each ``csv_text`` into chunks of a few hundred records, with the file's headers."""
    records = csv_text.split_records(csv_text.drop_byte_order_mark(F.col("csv_text")))
    split_df = files_df.withColumn("_records", records).drop("csv_text")
    chunks = F.transform(
        F.sequence(F.lit(0), F.size("_records") - 1, F.lit(_RECORDS_PER_CHUNK)),
        lambda offset: F.struct(
            offset, F.slice("_records", offset + 1, _RECORDS_PER_CHUNK)
        ),
    )
    with_headers_df = _with_headers(split_df, F.get("_records", 0))
    chunks_df = with_headers_df.select(
        "*", F.inline(chunks).alias("first_place", "piece")
    ).drop("_records")
    # With at most one task per core, the largest file dominates runtime, so repartition the chunks.
    # In a larger scan, no single ``csv_text`` value can cause significant skew.
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        chunks_df.repartition(n_cores)
        if files_df.rdd.getNumPartitions() <= n_cores
        else chunks_df
    )


def _records(chunks_df: DataFrame, max_record_bytes: int | None = None) -> DataFrame:
    """Explode each chunk (``piece``) into records. Its offset is ``first_place`` (header = 0).

    If ``max_record_bytes`` is set, oversized records and unclosed quotes raise an error.
    """
    records_df = chunks_df.select(
        "*", F.posexplode_outer("piece").alias("_nth", "_record")
    )
    record = F.col("_record")
    record_no = F.col("first_place").cast("bigint") + F.col("_nth") - 1
    is_data_row = record_no >= 0
    if max_record_bytes is not None:
        has_unclosed_quote = record.contains('"') & csv_text.ends_inside_quotes(record)
        is_data_row = (
            F.when(has_unclosed_quote, _unclosed_quote_error(record_no))
            .when(
                F.octet_length(record) > max_record_bytes,
                _record_too_long_error(record_no),
            )
            .otherwise(is_data_row)
        )
    data_df = records_df.filter(is_data_row).withColumn("record_no", record_no)
    return _with_cells(data_df, record, "cells").drop(
        "piece", "first_place", "_nth", "_record"
    )


def _unclosed_quote_error(record_no: Column) -> Column:
    return _read_error(
        F.col("file_path"), "a quote in record %d is never closed", record_no
    )


def _record_too_long_error(record_no: Column) -> Column:
    return _read_error(
        F.col("file_path"), "record %d is too long; look for a stray quote", record_no
    )


def _read_error(file_path: Column, reason: str, *format_args: Column) -> Column:
    return F.raise_error(
        F.format_string(f"cannot read %s: {reason}", file_path, *format_args)
    )


def _with_cells(df: DataFrame, record: Column, output_col: str) -> DataFrame:
    # Use a generator, because predicate pushdown through a projection would split records twice.
    return df.withColumn(output_col, F.explode(F.array(csv_text.split_cells(record))))


def _split_chunks_into_records(
    text_chunks_df: DataFrame, ids_df: DataFrame
) -> DataFrame:
    first_chunks_df = text_chunks_df.filter(F.col("first_place") == 0)
    headers_df = _with_headers(
        first_chunks_df, csv_text.get_first_record(F.col("csv_text"))
    )
    files_df = headers_df.select("file_path", "headers").join(ids_df, "file_path")
    joined_df = lookup_join(text_chunks_df, files_df, ["file_path"], ["first_place"])
    return joined_df.withColumn(
        "piece", csv_text.split_records(F.col("csv_text"))
    ).drop("csv_text")


def _group_lines_into_chunks(
    raw_lines_df: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Group the lines of large files into text chunks of a few hundred complete records.

    A task reading a block from the middle of a file cannot know whether it starts inside a quoted
    cell. Quote state is therefore computed for both cases, and a prefix scan over block summaries
    resolves the actual start state and record offset. The scan also detects unclosed quotes that
    span whole blocks before their lines are aggregated. A compressed file is a single ``split``,
    so blocks are also capped by line count. Spark's line reader has already stripped any BOM.
    """
    line = F.col("value")
    has_quote = line.contains('"')
    numbered_df = raw_lines_df.withColumn("line_no", F.monotonically_increasing_id())
    block_key = F.struct("split", integer_divide(F.col("line_no"), _LINES_PER_BLOCK))
    block_window = _cumulative_window(
        Window.partitionBy("file_path", "block").orderBy("line_no")
    )
    lines_df = numbered_df.withColumn("block", block_key).select(
        "*",
        (has_quote & csv_text.ends_inside_quotes(line)).alias("from_outside"),
        (~has_quote | csv_text.ends_inside_quotes(F.concat(F.lit('"'), line))).alias(
            "from_inside"
        ),
    )
    lines_df = _accumulate_quote_states(lines_df, block_window)
    has_text = ~line.isin("", "\r")

    blocks_df = lines_df.groupBy("file_path", "block").agg(
        F.max_by("from_outside", "line_no").alias("from_outside"),
        F.max_by("from_inside", "line_no").alias("from_inside"),
        F.count_if(has_text & ~F.col("from_outside")).alias("ends_from_outside"),
        F.count_if(has_text & ~F.col("from_inside")).alias("ends_from_inside"),
        F.sum(F.when(has_text, F.octet_length(line))).alias("n_bytes"),
    )
    lines_df = lines_df.join(
        _compute_block_start_states(blocks_df, max_record_bytes), ["file_path", "block"]
    )

    in_quotes = F.when(F.col("starts_inside"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    ends_record = (has_text & ~in_quotes).cast("bigint")
    indexed_df = lines_df.withColumn(
        "place",
        F.col("records_before") + F.sum(ends_record).over(block_window) - ends_record,
    )
    chunk_offset = F.col("place") - F.col("place") % _RECORDS_PER_CHUNK
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "value")))
    return indexed_df.groupBy("file_path", chunk_offset.alias("first_place")).agg(
        F.concat(F.array_join(sorted_lines["value"], "\n"), F.lit("\n")).alias(
            "csv_text"
        )
    )


def _compute_block_start_states(
    blocks_df: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Compute whether each block starts inside quotes and how many records end before it."""
    file_window = Window.partitionBy("file_path").orderBy("block")
    end_states_df = _accumulate_quote_states(blocks_df, _cumulative_window(file_window))
    start_states_df = end_states_df.withColumn(
        "starts_inside", F.lag("from_outside", 1, False).over(file_window)
    )
    n_record_ends = F.when(F.col("starts_inside"), F.col("ends_from_inside")).otherwise(
        F.col("ends_from_outside")
    )
    offsets_df = start_states_df.withColumns(
        {
            "records_before": F.sum(n_record_ends).over(_cumulative_window(file_window))
            - n_record_ends,
            "ends": n_record_ends,
            "is_last": F.lead("block").over(file_window).isNull(),
        }
    )
    offset = F.col("records_before")
    unclosed_record_no = F.when(
        F.col("is_last") & F.col("from_outside"), offset + F.col("ends") - 1
    )
    unclosed_record_no = F.max(unclosed_record_no).over(Window.partitionBy("file_path"))
    record_window = Window.partitionBy("file_path", offset)
    spanned_bytes = F.sum(F.when(F.col("ends") == 0, F.col("n_bytes"))).over(
        record_window
    )
    validation = F.when(
        unclosed_record_no.isNotNull(), _unclosed_quote_error(unclosed_record_no)
    ).when(spanned_bytes > max_record_bytes, _record_too_long_error(offset - 1))
    return offsets_df.select(
        "file_path",
        "block",
        "starts_inside",
        validation.otherwise(offset).alias("records_before"),
    )


def _accumulate_quote_states(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Accumulate the per-row ``from_outside`` and ``from_inside`` transitions over ``window``.

    These flags say whether a text segment ends inside quotes, given that it starts outside or
    inside them. Each transition preserves, toggles or resets the state, so the cumulative state
    is the value set by the last reset, inverted once for each later toggle.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    toggles_df = transitions_df.withColumn(
        "_flips", F.count_if(from_outside & ~from_inside).over(window)
    )
    reset_state = F.when(
        from_outside == from_inside, from_outside.cast("int") + F.col("_flips")
    )
    last_reset_df = toggles_df.withColumn(
        "_fixed", F.last(reset_state, ignorenulls=True).over(window)
    )
    states = {
        col_name: (F.coalesce("_fixed", F.lit(initial_state)) + F.col("_flips")) % 2
        == 1
        for initial_state, col_name in enumerate(("from_outside", "from_inside"))
    }
    return last_reset_df.withColumns(states).drop("_flips", "_fixed")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
