"""Exact prefix filtering for documents that share an oversized LSH bucket but are not near-duplicates.

Shingles are ordered globally, rarest first. The first shingle shared by two near-duplicates must
leave enough shingles in each to reach the required overlap (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008). A document therefore only needs to be compared with those that
share one of its rarest shingles. Pages built from the same template, whose rarest shingles are
unique to each page, produce no candidate pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.odd_sketches import Likeness
from rowferry.llm.words import RaggedArray, sizes_to_offsets, ragged_arange, text_chunks
from rowferry.operators.joins import lookup_join
from rowferry.storage import store

_SHINGLE_COUNT_SCHEMA = (
    "block bigint, shingle bigint, n bigint, low bigint, high bigint"
)
_MEMBER_COLUMNS = ["node", "version", "component"]
_ENTRY_SCHEMA = ", ".join(
    f"{name} bigint" for name in [*_MEMBER_COLUMNS, "bucket", "n_shingles", "reach"]
)


def build_rare_shingle_buckets(docs: DataFrame, config: Likeness) -> DataFrame:
    """Bucket documents so that any two near-duplicates in different components share a bucket.

    ``docs`` has ``node``, ``version``, ``component``, ``text`` and a ``block`` of bounded size. The
    more similar a block's texts are, the fewer shingles are shuffled. Returns the first three
    columns for each bucket member, plus ``n_shingles``, ``bucket`` and ``late``. ``late`` means the
    shingle is so far into the document's ordering that only a smaller set can match, so two late
    members need not be compared.
    """

    def count_block_shingles(block: pa.Table) -> pa.Table:
        return _count_shingles(block, config)

    def select_block_prefixes(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _select_prefix_shingles(block, counts, config)

    block_counts = store(
        docs.groupBy("block").applyInArrow(count_block_shingles, _SHINGLE_COUNT_SCHEMA)
    )
    is_shared = (F.min("low") < F.max("high")).alias("is_shared")
    global_counts = block_counts.groupBy("shingle").agg(
        F.sum("n").alias("n"), is_shared
    )
    shared_shingles = store(global_counts.filter("is_shared").select("shingle", "n"))
    block_shingles = block_counts.select("block", "shingle")
    counts = lookup_join(
        block_shingles, shared_shingles, ["shingle"], ["block"], "inner"
    )
    entries = (
        docs.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(select_block_prefixes, _ENTRY_SCHEMA)
    )
    return _deduplicate_buckets(store(_apply_size_filter(store(entries))))


def _apply_size_filter(entries: DataFrame) -> DataFrame:
    """Drop members whose set size is incompatible with every other member of the bucket."""
    size = F.col("n_shingles")
    max_match_size = F.col("reach")
    bucket_stats = entries.groupBy("bucket").agg(
        F.min(size).alias("least_size"),
        F.max(max_match_size).alias("most_reach"),
        (F.min("component") < F.max("component")).alias("is_shared"),
    )
    joined = lookup_join(
        entries, store(bucket_stats.filter("is_shared")), ["bucket"], ["node"], "inner"
    )
    candidates = joined.filter(
        (max_match_size >= F.col("least_size")) & (size <= F.col("most_reach"))
    )
    return candidates.select(
        *_MEMBER_COLUMNS, "n_shingles", "bucket", (max_match_size < size).alias("late")
    )


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Deduplicate buckets with identical members, such as those from a shared passage's shingles."""
    checksum = F.sum(F.xxhash64(*_MEMBER_COLUMNS, "late").cast("decimal(38,0)"))
    fingerprints = members.groupBy("bucket").agg(
        checksum.alias("sum"), F.min("node").alias("first")
    )
    buckets = store(
        fingerprints.groupBy("sum", "first").agg(F.min("bucket").alias("bucket"))
    )
    return lookup_join(
        members, buckets.select("bucket"), ["bucket"], ["node"], "left_semi"
    )


def _count_shingles(block: pa.Table, config: Likeness) -> pa.Table:
    """Return each shingle's document frequency and its minimum and maximum component in a block."""
    sets = _build_shingle_sets(block, config)
    occurrences = block.select(["block", "component"]).take(sets.owners)
    by_shingle = occurrences.append_column("shingle", [sets.values]).group_by(
        ["block", "shingle"], False
    )
    counts = by_shingle.aggregate(
        [("component", agg_func) for agg_func in ("count", "min", "max")]
    )
    return counts.rename_columns(_SHINGLE_COUNT_SCHEMA.split()[::2])


def _select_prefix_shingles(
    block: pa.Table, counts: pa.Table, config: Likeness
) -> pa.Table:
    """Select the shingles that could be the first one a document shares with another component.

    Shingles missing from ``counts`` occur in no other component, so they sort first and never match.
    ``reach`` is the largest set size that can meet the threshold if this is the first shared shingle.
    """
    sets = _build_shingle_sets(block, config)
    percent = config.percent
    doc_indices = sets.owners
    sizes = np.repeat(sets.sizes, sets.sizes)
    count_indices = pc.index_in(sets.values, counts["shingle"])
    doc_freqs = counts["n"].take(count_indices).fill_null(0).to_numpy()
    order = np.lexsort((sets.values, doc_freqs, doc_indices))
    n_remaining = sizes - ragged_arange(sets.sizes)
    is_candidate = (doc_freqs[order] > 0) & (100 * n_remaining >= percent * sizes)
    members = block.select(_MEMBER_COLUMNS).take(doc_indices[is_candidate])
    entry_columns = (
        sets.values[order],
        sizes,
        n_remaining * (100 + percent) // percent - sizes,
    )
    return pa.table(
        [*members.columns, *(values[is_candidate] for values in entry_columns)],
        _ENTRY_SCHEMA.split()[::2],
    )


def _build_shingle_sets(block: pa.Table, config: Likeness) -> RaggedArray:
    chunks = [config.shingle_sets(texts) for texts in text_chunks(block["text"].chunks)]
    values, sizes = map(
        np.concatenate, zip(*((chunk.values, chunk.sizes) for chunk in chunks))
    )
    return RaggedArray(values.view(np.int64), sizes_to_offsets(sizes))
