"""Detect benchmark contamination in training documents using winnowing fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import column
from rowferry.llm.rows import pack, row_hash, unpack
from rowferry.llm.winnowing import (
    FingerprintIndex,
    compute_fingerprints,
    iter_item_fingerprints,
)
from rowferry.llm.words import (
    NOT_ALPHANUMERIC,
    RaggedArray,
    hash_words,
    text_chunks,
    text_slices,
)
from rowferry.operators.joins import Lookup, lookup_join, star_join
from rowferry.storage import store

_WORD = r"[\p{Alnum}\P{ASCII}]+"
_BYTES_PER_ITEM = 64


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    percent: int = 5,
    text_column: str = "text",
    max_broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate each row with its text's overlap with the benchmark items (``item_id``, ``text``).

    Text is split into words on non-alphanumeric ASCII characters, and A to Z are lowercased. A
    word matches if it is in an n-gram of ``window`` words that also occurs in an item, or in a full
    copy of a shorter item. These columns are added, or replaced if they exist:

    - ``spans``: zero-based ``start`` and ``end`` word offsets and ``item_id`` of each matched span.
    - ``item_ids``, ``n_words`` and ``n_hit``, the number of words covered by any span.
    - ``contaminated``: true if at least one word, and at least ``percent`` % of all words, match.

    A null document or item text has no words. Items that share an id count as one; an item with a
    null id still matches but is omitted from ``item_ids``. Duplicate rows get the same result.
    Texts are never truncated. Empty input returns no rows, and an empty benchmark matches nothing.

    A benchmark of up to ``max_broadcast_bytes`` is broadcast and joined map-side, so the corpus is
    not shuffled. A larger one uses a shuffle join, with the same result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select("item_id", "text").filter(F.col("text").isNotNull())
    id_bytes = F.coalesce(F.octet_length(F.col("item_id").cast("string")), F.lit(0))
    size_bytes = (
        items.agg(F.sum(F.octet_length("text") + id_bytes + _BYTES_PER_ITEM)).first()[0]
        or 0
    )
    join_fn = (
        _join_by_broadcast if size_bytes <= max_broadcast_bytes else _join_by_shuffle
    )
    joined = join_fn(pack(docs, text=column(text_column)), items, window)
    n_words, n_hit = F.col("n_words"), F.col("n_hit")
    return unpack(
        joined.withColumn("n_hit", _span_union_length(F.col("spans"))),
        spans=F.col("spans"),
        item_ids=F.sort_array(F.array_distinct(F.array_compact("spans.item_id"))),
        n_words=n_words,
        n_hit=n_hit,
        contaminated=(n_hit > 0) & (100 * n_hit >= percent * n_words),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_column: str = "text", **settings: int
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` flags, preserving the input columns."""
    marked = mark_contamination(
        pack(docs, text=column(text_column)), benchmark, **settings
    )
    return unpack(marked.filter(~F.col("contaminated")))


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        added_length = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["size"] + added_length).alias("size"), end.alias("end"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, F.struct(zero.alias("size"), zero.alias("end")), merge_span
    )["size"]


def _join_by_broadcast(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    item_ids, item_texts = (
        values.combine_chunks() for values in items.toArrow().columns
    )
    index = FingerprintIndex.build(_words(item_texts), window)

    @F.arrow_udf(f"n_words bigint, spans array<{_span_type(items)}>")
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            words = _words(texts)
            spans = index.shared_spans(words)
            offsets = np.searchsorted(spans[:, 0], np.arange(len(texts) + 1))
            span_lists = pa.ListArray.from_arrays(
                offsets, _build_span_structs(spans, item_ids)
            )
            yield pa.StructArray.from_arrays(
                [pa.array(words.sizes), span_lists], ["n_words", "spans"]
            )

    # Mark the UDF nondeterministic, or Spark would inline and rerun it in each downstream filter.
    with_spans = rows.select(
        "row", find_spans.asNondeterministic()("text").alias("found")
    )
    return with_spans.select(
        "row", "found.n_words", F.sort_array("found.spans").alias("spans")
    )


def _join_by_shuffle(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    rows = rows.withColumn("digest", _text_digest())
    texts = store(rows.select("digest", "text").dropna().dropDuplicates(["digest"]))
    items = store(items.distinct().withColumn("digest", _text_digest()))
    lengths = items.select(F.least(_count_words(), F.lit(window))).distinct().collect()
    window_sizes = [length for (length,) in lengths if length]

    def winnow(table: DataFrame, is_benchmark: bool) -> DataFrame:
        def fingerprint_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _parts(batches):
                words = _words(chunk["text"])
                if is_benchmark:
                    fingerprints = dict(iter_item_fingerprints(words, window)).values()
                else:
                    fingerprints = (
                        compute_fingerprints(words, length) for length in window_sizes
                    )
                for hashes, row_indices, _ in fingerprints:
                    digests = chunk["digest"].take(row_indices)
                    yield pa.record_batch(
                        {"hash": hashes.view(np.int64), "digest": digests}
                    )

        return table.mapInArrow(fingerprint_partition, "hash bigint, digest binary")

    def extend_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _parts(batches):
            table = pa.Table.from_batches([chunk])
            digests, doc_texts = _select_distinct(table, "digest", "text")
            item_ids, item_texts = _select_distinct(table, "item_id", "item_text")
            spans = FingerprintIndex.build(_words(item_texts), window).shared_spans(
                _words(doc_texts)
            )
            columns = {
                "digest": digests.take(spans[:, 0]),
                "span": _build_span_structs(spans, item_ids),
            }
            yield pa.record_batch(columns)

    # Any join key can be skewed: a widely quoted passage, its item, or a text quoting many items.
    item_hashes = store(winnow(items, True).toDF("hash", "item").distinct())
    matches = lookup_join(
        store(winnow(texts, False)), item_hashes, ["hash"], ["digest"], "inner"
    )
    item_lookup = items.toDF("item_id", "item_text", "item")
    lookups = [Lookup(item_lookup, ["item"]), Lookup(texts, ["digest"])]
    candidates = star_join(
        store(matches.drop("hash").distinct()), lookups, ["digest", "item"]
    )
    spans = candidates.mapInArrow(
        extend_matches, f"digest binary, span {_span_type(items)}"
    )
    spans_by_text = spans.groupBy("digest").agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )
    rows = rows.withColumn("content", row_hash())
    return lookup_join(rows, store(spans_by_text), ["digest"], ["content"]).select(
        "row",
        _count_words().alias("n_words"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).substr(1, 16)


def _count_words() -> Column:
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD))
    return n_words.cast("bigint")


def _span_type(items: DataFrame) -> str:
    id_type = items.schema["item_id"].dataType.simpleString()
    return f"struct<start:bigint,end:bigint,item_id:{id_type}>"


def _build_span_structs(spans: np.ndarray, item_ids: pa.Array) -> pa.Array:
    fields = [pa.array(spans[:, 2]), pa.array(spans[:, 3]), item_ids.take(spans[:, 1])]
    return pa.StructArray.from_arrays(fields, ["start", "end", "item_id"])


def _words(texts: pa.Array) -> RaggedArray:
    return hash_words(texts, NOT_ALPHANUMERIC)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def _select_distinct(table: pa.Table, *names: str) -> list[pa.Array]:
    distinct_rows = table.group_by(names, use_threads=False).aggregate([])
    return [distinct_rows[name].combine_chunks() for name in names]
