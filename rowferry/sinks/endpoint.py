"""The interface between a load and its target system."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

Record = dict[str, str | bool]
Reply = Mapping[str, object] | None

# Error message for a call that does not return exactly one reply per record.
LENGTH_MISMATCH = "reply length mismatch"


@dataclass(frozen=True)
class Call:
    """One attempt to deliver a batch.

    Attributes:
        entity: The record type, such as ``companies``.
        batch_id: The batch that the records belong to.
        attempt: The 1-based attempt number for these records in this run.
        key: Idempotency key that is stable across retries, executor failures and restarts.
            A target that tracks keys can use it to deduplicate calls.
        records: The records in order, each keyed by header.
    """

    entity: str
    batch_id: int
    attempt: int
    key: str
    records: Sequence[Record] = field(repr=False)


Send = Callable[[Call], Sequence[Reply]]


class Endpoint(Protocol):
    """A bulk import interface. It is pickled to the executors, so it holds no open connection.

    An optional ``target`` attribute identifies the target system. A load cannot be resumed against
    a different target, so progress from a dry run is never mistaken for that of a real load.
    """

    def connect(self) -> Send:
        """Authenticate and return a send function, or raise if authentication fails.

        The function raises if a call fails as a whole. Otherwise it returns one reply per record,
        in order, each with an optional ``status`` and an optional ``error``.
        """


class LoginRefused(RuntimeError):
    """The target rejected the credentials."""


class CallFailedError(RuntimeError):
    """A call failed as a whole, so the status of its individual records is unknown."""
