"""Compute checksums of formatted conversations for validation against the source data."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rowferry.llm.chat import (
    content_part,
    format_conversations,
    extract_loss_text,
    parse_turns,
)


def audit_text_conversations(turns: DataFrame) -> DataFrame:
    """Format turns with a plain ``text`` column and return their ``conversation_digests``."""
    parts = F.array(content_part("text", text=F.col("text"))).alias("parts")
    pages = format_conversations(turns.select("conv_id", "turn", "role", parts))
    return conversation_digests(pages)


def conversation_digests(pages: DataFrame) -> DataFrame:
    """Return one row of digests per conversation, using only its pages' text and loss mask.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline, and
    ``loss_sha256`` covers all text in the loss spans. SHA-256 must be computed sequentially, so a
    multi-page conversation is streamed through a single task, one page at a time.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed = pages.select(
        "conv_id",
        "page",
        "n_pages",
        F.transform(parse_turns(F.col("text")), serialize_turn).alias("turns"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    single_page_digests = parsed.where(F.col("n_pages") == 1).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    schema = to_arrow_schema(single_page_digests.schema)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, conv_pages in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_digest_conversation(conv_pages)}], schema
            )

    multi_page = parsed.where(F.col("n_pages") > 1).repartition("conv_id")
    sorted_pages = multi_page.sortWithinPartitions("conv_id", "page")
    return single_page_digests.union(
        sorted_pages.mapInArrow(digest_partition, single_page_digests.schema)
    )


def _digest_conversation(pages: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for page in pages:
        turns_hasher.update("".join(page["turns"]).encode())
        loss_hasher.update(page["loss"].encode())
        n_turns += len(page["turns"])
        loss_chars += len(page["loss"])
        formatted_chars += page["formatted_chars"]
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hasher.hexdigest(),
        "formatted_chars": formatted_chars,
    }
