"""Column expressions for cleaning and building strings."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Cleaner = Callable[[Column], Column]

# Unicode whitespace plus the separators U+001C to U+001F. Excludes the zero-width space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The control characters that XML 1.0 forbids: all below U+0020 except tab, LF and CR.
CONTROL_CHARACTER = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def null_to_empty(cell: Column) -> Column:
    """Replace null with ``''``."""
    return F.coalesce(cell, F.lit(""))


def strip(cell: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, preserving nulls."""
    return F.btrim(cell, F.lit(WHITE_SPACE))


def strip_or_empty(cell: Column) -> Column:
    """Trim leading and trailing whitespace and replace null with ``''``."""
    return strip(null_to_empty(cell))


def remove_control_characters(cell: Column) -> Column:
    """Remove control characters that would make an XML request invalid."""
    return F.regexp_replace(cell, CONTROL_CHARACTER, "")


def is_missing(cell: Column, null_tokens: Sequence[str]) -> Column:
    """Check whether a cell is null or exactly matches a null token. Never returns null."""
    return cell.isNull() | cell.isin(*null_tokens)


def missing_to_null(cell: Column, null_tokens: Sequence[str]) -> Column:
    """Replace null tokens with null. Values are not trimmed before comparison."""
    return F.when(~cell.isin(*null_tokens), cell)


def first_nonblank(*cells: Column) -> Column:
    """Return the first cell with a non-space character, untrimmed, or null if there is none."""
    return F.coalesce(*(F.when(F.rtrim(cell) != "", cell) for cell in cells))


def full_name(first: Column, last: Column) -> Column:
    """Concatenate first and last name with a space, which is kept even if either name is null."""
    return F.concat(null_to_empty(first), F.lit(" "), null_to_empty(last))


def join_labels(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose flag is true, or ``''`` if there are none."""
    return F.concat_ws(",", *(F.when(flag, label) for label, flag in flags.items()))


def total_bytes(cells: Column) -> Column:
    """Return the total UTF-8 byte length of an array of cells, counting nulls as 0."""
    return F.octet_length(F.array_join(cells, "")).cast("bigint")


def shape(cell: Column) -> Column:
    """Return a value's format pattern: ``9`` for a leading digit, else ``a``, then its punctuation.

    For example, ``(555) 010-0000`` becomes ``a() -`` and ``12/31/2024`` becomes ``9//``.
    """
    prefix = F.when((cell >= "0") & (cell < ":"), "9").otherwise("a")
    return F.concat(prefix, F.regexp_replace(cell, r"\w++", ""))
