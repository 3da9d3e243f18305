"""Mock endpoints for dry runs without a target. They store nothing and return scripted replies."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from rowferry.functions.columns import to_column_name
from rowferry.functions.text import CONTROL_CHARACTER
from rowferry.sinks.endpoint import Call, CallFailedError, Record, Reply, Send

RecordHandler = Callable[[Record], Reply]
CallCheck = Callable[[Call], None]


def accept_all(record: Record) -> Reply:
    """Return a ``created`` status for any record."""
    return {"status": "created"}


@dataclass(frozen=True)
class ScriptedEndpoint:
    """Runs ``checks`` on each call, any of which may fail it, then calls ``answer`` per record."""

    answer: RecordHandler = accept_all
    checks: Sequence[CallCheck] = ()
    target: str = "a rehearsal"

    def connect(self) -> Send:
        """Return the send function. No authentication is needed."""
        return self._send

    def _send(self, call: Call) -> list[Reply]:
        for check in self.checks:
            check(call)
        return [self.answer(record) for record in call.records]


@dataclass(frozen=True)
class FieldCheckingEndpoint:
    """Accepts only records with exactly their entity's ``fields`` and a non-empty first field."""

    fields: Mapping[str, Sequence[str]]
    target: str = "a rehearsal"

    def connect(self) -> Send:
        """Return the send function. No authentication is needed."""
        return self._send

    def _send(self, call: Call) -> list[Reply]:
        headers = self.fields[call.entity]
        expected_fields = set(headers)

        def validate_record(record: Record) -> Reply:
            if record.keys() != expected_fields:
                return {"error": "unknown field"}
            return (
                {"status": "created"}
                if record[headers[0]]
                else {"error": "missing key"}
            )

        return [validate_record(record) for record in call.records]


def require_key(status: str = "created") -> RecordHandler:
    """Return a handler that rejects records whose first cell is empty."""
    accepted = {"status": status}
    rejected = {"error": "missing key"}
    return lambda record: accepted if next(iter(record.values())) else rejected


def require(header: str, error: str, status: str = "created") -> RecordHandler:
    """Return a handler that rejects records with no value under ``header`` or its column name."""
    accepted = {"status": status}
    rejected = {"error": error}
    column_name = to_column_name(header)
    return lambda record: (
        accepted if record.get(column_name) or record.get(header) else rejected
    )


def refuse_control_characters(call: Call) -> None:
    """Fail a call containing characters that are invalid in XML, without identifying the record."""
    pattern = re.compile(CONTROL_CHARACTER)
    if any(
        pattern.search("".join(filter(None, record.values())))
        for record in call.records
    ):
        raise CallFailedError("bad character")


def simulate_timeout(predicate: Callable[[Call], bool]) -> CallCheck:
    """Return a check that fails calls matching ``predicate`` with a timeout message."""

    def check(call: Call) -> None:
        if predicate(call):
            raise CallFailedError("timed out")

    return check
