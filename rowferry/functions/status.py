"""Convert endpoint responses to status values and outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.text import strip, strip_or_empty

STATUS_HEADER = "Import Status"

# Statuses that confirm the target system stored the record.
ACCEPTED = ("created", "updated")


def normalize_status(status: Column) -> Column:
    """Return the stripped status, or ``''`` if it is null. Error messages are not included."""
    return strip_or_empty(status)


def status_or_error(status: Column, error: Column) -> Column:
    """Return the stripped status, falling back to ``Error: <message>`` and then ``''``.

    A whitespace-only status still counts as a response and takes precedence over the error.
    """
    return (
        F.when(status != "", strip(status))
        .when(error != "", F.concat(F.lit("Error: "), error))
        .otherwise("")
    )


def outcome(status: Column, error: Column) -> Column:
    """Classify a response as ``created``, ``updated``, ``failed`` or ``unanswered``."""
    return (
        F.when(strip(status).isin(*ACCEPTED), strip(status))
        .when(error != "", "failed")
        .otherwise("unanswered")
    )
