"""Conversions between typed values and the string formats used by extracts and endpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowferry.functions.columns import column

_MICROSECONDS_PER_DAY = 86_400_000_000
_FIRST_YEAR = 1600


def is_full_match(cell: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire cell, including any trailing newline."""
    return cell.rlike(rf"\A(?:{pattern})\z")


def to_text(value: Column, data_type: DataType) -> Column:
    """Format a value as the string an endpoint expects. Null and NaN become null.

    Booleans become ``True`` or ``False``, timestamps are truncated to the date (in UTC if
    timezone-aware), and numbers avoid scientific notation where practical.
    """
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False")
    if isinstance(data_type, TimestampNTZType):
        return value.cast("date").cast("string")
    if isinstance(data_type, TimestampType):
        epoch_day = F.floor(
            F.unix_micros(value).cast("decimal(19,0)") / _MICROSECONDS_PER_DAY
        )
        return F.date_from_unix_date(epoch_day.cast("int")).cast("string")
    if isinstance(data_type, (FloatType, DoubleType)):
        return _format_float(value)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    if isinstance(data_type, BinaryType):
        return F.base64(value)
    return value.cast("string")


def columns_to_text(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return a ``to_text`` expression for each of the named columns."""
    schema = df.schema
    return [to_text(column(name), schema[name].dataType) for name in names]


def _format_float(value: Column) -> Column:
    text = value.cast("string")
    # The JVM uses scientific notation outside [1e-3, 1e7). A decimal cast expands the same digits.
    fixed_point = F.regexp_replace(
        text.try_cast("decimal(38,21)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    return (
        F.when(value == float("inf"), "inf")
        .when(value == float("-inf"), "-inf")
        .when(
            (F.abs(value) >= 1e-4) & (F.abs(value) < 1e16) & text.contains("E"),
            fixed_point,
        )
        .when(~F.isnan(value), text)
    )


def parse_count(cell: Column) -> Column:
    """Parse up to nine digits as an int, accepting spreadsheet-style values such as ``120.0``."""
    return F.regexp_extract(cell, r"\A([0-9]{1,9})(?:\.0+)?\z", 1).try_cast("int")


def parse_amount(cell: Column, places: int = 2) -> Column:
    """Parse an amount as an exact decimal, or return null if it is invalid.

    Accepts an optional minus sign, up to twelve integer digits and up to ``places`` decimal places.
    """
    is_valid = is_full_match(cell, rf"-?[0-9]{{1,12}}(?:\.[0-9]{{1,{places}}})?")
    return F.when(is_valid, cell.try_cast(f"decimal({12 + places},{places})"))


def parse_flag(cell: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean. Other values become null."""
    return F.when(is_full_match(cell, "(?i)true|false"), cell.try_cast("boolean"))


def parse_date(cell: Column) -> Column:
    """Parse M/d/yyyy, MM-dd-yyyy or yyyy-MM-dd. Invalid dates and dates before 1600 become null."""
    is_month_first = is_full_match(
        cell, r"(?:[0-9]{1,2}/[0-9]{1,2}/|[0-9]{2}-[0-9]{2}-)[0-9]{4}"
    )
    iso = F.when(
        is_month_first, F.regexp_replace(cell, r"(\d+)\D(\d+)\D(\d+)", "$3-$1-$2")
    ).when(is_full_match(cell, r"[0-9]{4}-[0-9]{2}-[0-9]{2}"), cell)
    return F.when(iso >= str(_FIRST_YEAR), iso.try_cast("date"))
