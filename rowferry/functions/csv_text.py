"""Column expressions for parsing and formatting RFC 4180 CSV.

Spark's CSV reader requires one schema for all files and cannot report whether a record has too few
or too many cells. These expressions return each record's actual cells instead. Lines end in LF or
CRLF. Backslashes are literal characters, as are quotes in a cell that does not start with one.
The regexes never backtrack, so matching takes linear time and constant stack at any cell length.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.casts import is_full_match
from rowferry.functions.text import null_to_empty

_BYTE_ORDER_MARK = "\ufeff"
_UNDEFINED = "\N{REPLACEMENT CHARACTER}"
_QUOTED_SEGMENT = r'(?:"(?>[^"]*)")'
_UP_TO_COMMA = r"(?>[^,]*)"
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED_SEGMENT}++|"|\r(?!\n))++'
_CELL_AND_COMMA = rf"({_QUOTED_SEGMENT}*+{_UP_TO_COMMA}),"
_CLOSED_CELL = rf'{_QUOTED_SEGMENT}*+(?!"){_UP_TO_COMMA}'


def decode(raw: Column, encoding: str) -> Column:
    """Decode bytes as UTF-8 or a single-byte ASCII superset. Invalid input becomes null."""
    if codecs.lookup(encoding).name in ("utf-8", "utf-8-sig"):
        return F.try_validate_utf8(raw.cast("string"))
    decoders = (codecs.getincrementaldecoder(encoding)("replace") for _ in range(256))
    charmap = [decoder.decode(bytes([byte])) for byte, decoder in enumerate(decoders)]
    if charmap[:128] != list(map(chr, range(128))) or set(map(len, charmap)) != {1}:
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a one-byte extension of ASCII"
        )
    latin1_text = F.decode(raw.cast("binary"), "ISO-8859-1")
    text = F.translate(
        latin1_text, "".join(map(chr, range(128, 256))), "".join(charmap[128:])
    )
    return F.when(~text.contains(_UNDEFINED), text)


def drop_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line terminators and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def get_first_record(text: Column) -> Column:
    """Return the first CSV record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def split_cells(record: Column) -> Column:
    """Split a CSV record into cells and unquote them."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_AND_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted cell."""
    return ~is_full_match(line, rf"{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+")


def distinct_headers(headers: Column) -> Column:
    """Rename duplicates of ``X`` to ``X.1``, ``X.2`` and so on, skipping names already in use."""

    def rename_duplicate(name: Column, index: Column) -> Column:
        prior_count = F.size(
            F.filter(F.slice(headers, 1, index), lambda header: header == name)
        )
        candidates = F.transform(
            F.sequence(F.lit(1), F.size(headers)),
            lambda suffix: F.concat_ws(".", name, suffix),
        )
        unused_names = F.array_except(candidates, headers)
        return F.when(F.array_position(headers, name) > index, name).otherwise(
            F.get(unused_names, prior_count - 1)
        )

    return F.transform(headers, rename_duplicate)


def join_cells(cells: Column) -> Column:
    """Serialize an array of cells as a CSV record, writing nulls as empty cells."""
    record = F.array_join(F.transform(cells, _quote), ",")
    # Quote a single empty cell so the record is not mistaken for an empty line.
    return F.when((F.size(cells) == 1) & (record == ""), '""').otherwise(record)


def _unquote(cell: Column) -> Column:
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def _quote(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(null_to_empty(cell))
