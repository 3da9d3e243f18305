"""Send batches to an endpoint from inside Spark tasks.

This is the only step of a load that runs Python on the executors. Records arrive serialized as
JSON, and a task holds one batch in memory at a time.
"""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import groupby, pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowferry.operators.joins import lookup_join
from rowferry.sinks.endpoint import (
    LENGTH_MISMATCH,
    Call,
    CallFailedError,
    Endpoint,
    LoginRefused,
    Record,
    Reply,
    Send,
)
from rowferry.sinks.ledger import FAULTS, LEDGER
from rowferry.sinks.redaction import MaskingPolicy
from rowferry.sinks.stop_flag import StopFlag

_CHUNK_ROWS = 1000

# Outcomes are flushed to Spark once the buffer reaches about this many bytes.
_OUTCOME_CHUNK_BYTES = 1 << 20
_BYTES_PER_REPLY = 64

# Task output for a range of consecutive records that shared their last call. Faults use the same
# schema, with the fault as the only reply.
_OUTCOME_SCHEMA = pa.schema(
    {
        "table": pa.string(),
        "entity": pa.string(),
        "batch_id": pa.int64(),
        "first_row": pa.int64(),
        "first_batch_pos": pa.int64(),
        "call_rows": pa.int64(),
        "attempts": pa.int32(),
        "sent_at": pa.timestamp("us", "UTC"),
        "settled": pa.bool_(),
        "fault_id": pa.string(),
        "replies": pa.list_(pa.struct({"status": pa.string(), "error": pa.string()})),
    }
)


@dataclass(frozen=True)
class DeliveryConfig:
    """Concurrency, retry and failure-handling settings for a load.

    Attributes:
        max_in_flight: Maximum number of concurrent calls. With 1, batches are sent in strict order.
        max_attempts: Maximum attempts per call.
        retry_wait: Seconds to wait between attempts.
        on_failure: After the last attempt, ``stop`` the run so that a restart resends the batch,
            ``record`` the error on all its records and continue, or ``split`` it in half
            repeatedly to isolate the failing records. An authentication error always stops the run.
        max_call_rows: Larger batches are not sent. Their records are marked as failed and the run
            continues.
        rows_per_task: Approximate number of records per task.
        seconds_per_task: A task starts no new batch after this long; the rest go to the next task.
            Results are therefore persisted at about this interval however slow the endpoint is,
            which also bounds the work lost when an executor fails.
    """

    max_in_flight: int = 1
    max_attempts: int = 1
    retry_wait: float = 3.0
    on_failure: Literal["stop", "record", "split"] = "stop"
    max_call_rows: int | None = None
    rows_per_task: int = 100_000
    seconds_per_task: float = 120.0

    def __post_init__(self) -> None:
        if self.on_failure not in ("stop", "record", "split"):
            raise ValueError(
                f"on_failure must be stop, record or split, not {self.on_failure!r}"
            )
        if min(self.max_in_flight, self.max_attempts, self.rows_per_task) < 1:
            raise ValueError(
                "max_in_flight, max_attempts and rows_per_task must be at least 1"
            )


@dataclass(frozen=True)
class SendContext:
    """Context shared by all tasks of one send job.

    Attributes:
        load_id: Prefix of every call's idempotency key.
        stop_uri: An unused path in shared storage for the ``StopFlag``.
    """

    endpoint: Endpoint
    delivery: DeliveryConfig
    masking: MaskingPolicy
    load_id: str
    run_no: int
    stop_uri: str


class PackedBatches(NamedTuple):
    """Batches that are ready to send. Evaluating these DataFrames sends nothing.

    Attributes:
        lanes: The records as JSON, with one partition per send task, in send order.
        oversized: Error results for the batches that exceed the size limit, if one is set.
    """

    lanes: DataFrame
    oversized: DataFrame | None = None


def pack_batches(
    df: DataFrame, record: Column, delivery: DeliveryConfig
) -> PackedBatches:
    """Serialize each row's ``record`` map and partition the batches across the send tasks.

    ``df`` must have ``entity``, ``batch_id``, a ``row_no`` that is contiguous within each batch,
    and an integer ``lane``. All batches in a lane are sent by one task, in order.
    """
    if delivery.max_call_rows is None:
        return PackedBatches(_partition_for_sending(df, record, delivery.max_in_flight))

    # Reject oversized batches before repartitioning, so they are never shuffled into one task.
    batch_sizes = df.groupBy("batch_id").agg(
        F.count("*").alias("call_rows"), F.min("row_no").alias("first_row")
    )
    sized_df = lookup_join(df, batch_sizes, ["batch_id"], ["row_no"])
    within_limit = F.col("call_rows") <= delivery.max_call_rows
    oversized_df = sized_df.where(~within_limit).select(
        F.lit(LEDGER).alias("table"),
        *("entity", "row_no", "batch_id", "call_rows"),
        (F.col("row_no") - F.col("first_row")).alias("batch_pos"),
        F.lit(f"over {delivery.max_call_rows} rows in one call").alias("error"),
        F.lit(0).alias("attempts"),
        F.lit(True).alias("settled"),
    )
    return PackedBatches(
        _partition_for_sending(
            sized_df.where(within_limit), record, delivery.max_in_flight
        ),
        oversized_df,
    )


def send_batches(packed: PackedBatches, context: SendContext) -> DataFrame:
    """Return a lazy DataFrame that sends the packed batches when evaluated.

    It has a result for every attempted row and a fault for every failed call, each tagged with its
    destination ``table``. Cell values are masked before any error message leaves its task. Every
    action on the DataFrame resends the batches, so write it once and read it back from storage.
    """
    results_df = _send(packed.lanes, context)
    if packed.oversized is None:
        return results_df
    return results_df.unionByName(packed.oversized, allowMissingColumns=True)


def _partition_for_sending(
    df: DataFrame, record: Column, num_partitions: int
) -> DataFrame:
    partitioned_df = df.repartitionById(
        num_partitions, F.pmod("lane", F.lit(num_partitions)).cast("int")
    )
    encoded = F.to_json(record).alias("record")
    return partitioned_df.sortWithinPartitions("row_no").select(
        "entity", "batch_id", "row_no", encoded
    )


def _send(partitioned_df: DataFrame, context: SendContext) -> DataFrame:
    def send_partition(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for outcome_chunk in _chunk_outcomes(
            _PartitionSender(context).outcomes(chunks)
        ):
            yield pa.RecordBatch.from_pylist(outcome_chunk, _OUTCOME_SCHEMA)

    outcomes_df = partitioned_df.mapInArrow(
        send_partition, from_arrow_schema(_OUTCOME_SCHEMA)
    )
    return outcomes_df.select(
        "*", F.posexplode("replies").alias("nth", "reply")
    ).select(
        "table",
        "entity",
        (F.col("first_row") + F.col("nth")).alias("row_no"),
        "batch_id",
        (F.col("first_batch_pos") + F.col("nth")).alias("batch_pos"),
        "reply.status",
        "reply.error",
        "fault_id",
        "attempts",
        "call_rows",
        "sent_at",
        "settled",
    )


class _ArrowRecords(Sequence):
    """Arrow-backed records, deserialized on access to limit memory use for large batches."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        self._texts = texts

    def __len__(self) -> int:
        return len(self._texts)

    def __getitem__(self, index: int | slice) -> Record | _ArrowRecords:
        if isinstance(index, slice):
            return _ArrowRecords(self._texts[index])
        return json.loads(self._texts[index].as_py())

    def __iter__(self) -> Iterator[Record]:
        for start in range(0, len(self), _CHUNK_ROWS):
            texts = self._texts.slice(start, _CHUNK_ROWS).to_numpy()
            yield from json.loads(f"[{','.join(texts)}]")


class _Fault(NamedTuple):
    fault_id: str
    sent_at: datetime
    text: str


class _CallResult(NamedTuple):
    """The result of a call across all attempts. ``replies`` is None if none succeeded."""

    replies: Sequence[tuple[str | None, str | None]] | None
    faults: Sequence[_Fault]
    attempts: int
    stops_run: bool = False


class _PartitionSender:
    """Sends the batches of one partition, reconnecting after every failed call."""

    def __init__(self, context: SendContext) -> None:
        self._sending = context
        self._delivery = context.delivery
        self._stop_flag = StopFlag(context.stop_uri)
        self._send: Send | None = None

    def outcomes(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        """Send batches in order until done, the deadline passes or any task stops the run."""
        deadline = time.monotonic() + self._delivery.seconds_per_task
        is_concurrent = self._delivery.max_in_flight > 1
        should_stop = False
        for batch in _rechunk_by_batch(chunks):
            # Drain the remaining input so that Spark can reuse this Python worker.
            should_stop = should_stop or (is_concurrent and self._stop_flag.is_set())
            if should_stop:
                continue
            # A batch is resent in full, so its splits are only settled if all of them are.
            outcomes = list(self._batch_outcomes(batch))
            settled = outcomes[-1]["settled"]
            for outcome in outcomes:
                yield (
                    {**outcome, "settled": settled}
                    if outcome["table"] == LEDGER
                    else outcome
                )
            should_stop = not settled or time.monotonic() >= deadline

    def _batch_outcomes(self, batch: pa.Table) -> Iterator[dict]:
        entity, batch_id, first_row = (
            values[0].as_py() for values in batch.columns[:3]
        )
        records = _ArrowRecords(batch["record"])
        pending_ranges = deque([(0, len(records), 0)])
        while pending_ranges:
            start, stop, previous_attempts = pending_ranges.popleft()
            key = f"{self._sending.load_id}:{first_row + start}-{first_row + stop}"
            sent_at = datetime.now(timezone.utc)
            result = self._deliver(entity, batch_id, key, records[start:stop])
            attempts = previous_attempts + result.attempts
            failed = result.replies is None
            call = {
                "entity": entity,
                "batch_id": batch_id,
                "first_row": first_row + start,
                "first_batch_pos": start,
                "call_rows": stop - start,
            }
            if result.stops_run:
                self._stop_flag.set()
            yield from _build_fault_outcomes(call, result)
            can_split = self._delivery.on_failure == "split" and stop - start > 1
            if failed and can_split and not result.stops_run:
                middle = (start + stop + 1) // 2
                pending_ranges.extend(
                    [(start, middle, attempts), (middle, stop, attempts)]
                )
                continue
            yield from _build_record_outcomes(
                {**call, "attempts": attempts, "sent_at": sent_at}, result
            )
            if result.stops_run:
                return

    def _deliver(
        self, entity: str, batch_id: int, key: str, records: _ArrowRecords
    ) -> _CallResult:
        masking, faults = self._sending.masking, []
        for attempt in range(1, self._delivery.max_attempts + 1):
            if attempt > 1:
                time.sleep(self._delivery.retry_wait)
            sent_at = datetime.now(timezone.utc)
            try:
                replies = self._call(Call(entity, batch_id, attempt, key, records))
            except Exception as exc:
                message, is_auth_error = _format_failure(exc), isinstance(
                    exc, LoginRefused
                )
            else:
                return _CallResult(
                    _parse_replies(replies, records, masking), faults, attempt
                )
            # Outside the except block, exception chaining cannot leak the unmasked fault to a log.
            self._send = None
            fault_id = f"{key}:{self._sending.run_no}.{attempt}"
            faults.append(_Fault(fault_id, sent_at, masking.apply(message, records)))
            if is_auth_error:
                return _CallResult(None, faults, attempt - 1, stops_run=True)
        return _CallResult(
            None, faults, attempt, stops_run=self._delivery.on_failure == "stop"
        )

    def _call(self, call: Call) -> Sequence[Reply]:
        self._send = self._send or self._sending.endpoint.connect()
        replies = self._send(call)
        if not isinstance(replies, (list, tuple)) or len(replies) != len(call.records):
            raise CallFailedError(LENGTH_MISMATCH)
        return replies


def _build_fault_outcomes(call: dict, result: _CallResult) -> Iterator[dict]:
    """Yield an outcome per failed attempt. Only the one that stops the run is not ``settled``."""
    for attempt, fault in enumerate(result.faults, 1):
        yield {
            **call,
            "table": FAULTS,
            "attempts": attempt,
            "sent_at": fault.sent_at,
            "settled": not result.stops_run or attempt < len(result.faults),
            "fault_id": fault.fault_id,
            "replies": [(None, fault.text)],
        }


def _build_record_outcomes(call: dict, result: _CallResult) -> Iterator[dict]:
    """Yield outcomes with each record's reply, or the last ``fault_id`` if the call failed."""
    replies = result.replies or [(None, None)] * call["call_rows"]
    for offset in range(0, len(replies), _CHUNK_ROWS):
        yield {
            **call,
            "table": LEDGER,
            "first_row": call["first_row"] + offset,
            "first_batch_pos": call["first_batch_pos"] + offset,
            "settled": not result.stops_run,
            "fault_id": None if result.replies else result.faults[-1].fault_id,
            "replies": replies[offset : offset + _CHUNK_ROWS],
        }


def _parse_replies(
    replies: Sequence[Reply], records: _ArrowRecords, masking: MaskingPolicy
) -> list[tuple[str | None, str | None]]:
    """Return the status and masked error of each reply."""
    results = []
    # This loop blocks the next call, so keep the common case (a dict with an ASCII status) fast.
    for index, reply in enumerate(replies):
        reply = reply if isinstance(reply, (dict, Mapping)) else {}
        status = reply.get("status")
        error = reply.get("error")
        if type(status) is not str or not status.isascii():
            status = _to_safe_text(status)
        if (
            error is not None
            and (error := _to_safe_text(error))
            and not masking.is_stock(error)
        ):
            error = masking.apply(error, records[index : index + 1])
        results.append((status, error))
    return results


def _format_failure(exc: Exception) -> str:
    return _to_safe_text(exc) or type(exc).__name__


def _to_safe_text(value: object) -> str | None:
    """Convert a value to valid UTF-8 text, replacing lone surrogates with question marks."""
    # Targets without a null type return False for missing values.
    return (
        None
        if value is None or value is False
        else str(value).encode(errors="replace").decode()
    )


def _chunk_outcomes(outcomes: Iterable[dict]) -> Iterator[list[dict]]:
    chunk, size = [], 0
    for outcome in outcomes:
        chunk.append(outcome)
        replies = outcome["replies"]
        size += _BYTES_PER_REPLY * len(replies) + sum(
            len(error) for _, error in replies if error
        )
        if size >= _OUTCOME_CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _rechunk_by_batch(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup Arrow chunks, whose boundaries are arbitrary, into one table per ``batch_id``."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for chunk in filter(len, chunks):
            ids = chunk["batch_id"].to_numpy()
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)]
            ):
                yield ids[start], chunk.slice(start, stop - start)

    for _, parts in groupby(iter_slices(), key=lambda item: item[0]):
        yield pa.Table.from_batches([part for _, part in parts])
