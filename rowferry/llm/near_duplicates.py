"""Cluster near-duplicate documents.

MinHash bands generate candidate pairs, odd sketches filter them, and full shingle sets verify them.
No bucket is exploded into pairs, collected in a single task or truncated:

1. Documents with identical shingle sets are deduplicated and linked to the one with the lowest id.
2. Each document is compared with a bounded random subset of its two largest buckets. This connects
   a near-duplicate cluster of any size with work linear in that size.
3. Buckets with only a few documents outside their largest component are split into tiles, so that
   every cross-component pair is compared once.
4. Documents in all other buckets, such as pages sharing a template, are rebucketed by their rarest
   shingles without losing any match. The new buckets are tiled in the same way.

Tiles shuffle only sketches until a pair is similar enough to require its full texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import column
from rowferry.llm.odd_sketches import Likeness, compute_set_digests
from rowferry.llm.rare_shingles import build_rare_shingle_buckets
from rowferry.llm.rows import pack, releasing_shuffles, row_hash, small_batches, unpack
from rowferry.llm.tiles import confirm, screen
from rowferry.llm.words import text_slices
from rowferry.operators.graphs import connected_components
from rowferry.operators.joins import lookup_join
from rowferry.storage import resolve_output_folder, scratch_tables, store

# A document's weight is its shingle count plus this constant, which bounds a block's rows and bytes.
_DOCUMENT_WEIGHT = 2000
_INITIAL_BUCKETS = 2

# Two members of a bucket need no comparison if both are in its largest component, or both are marked
# ``late`` by ``build_rare_shingle_buckets``. A member's kind is the bitmask of these flags.
_INNER, _LATE = 1, 2
_N_KINDS = 4

# Each id is a graph node. Different texts with the same id are distinguished by their hashes.
_TEXT_KEY = ["node", "version"]

_SIGNATURE_SCHEMA = (
    "node bigint, version bigint, n_shingles bigint, digest array<bigint>, bands array<bigint>, "
    "sketch array<bigint>"
)


def near_duplicate_groups(
    docs: DataFrame,
    config: Likeness = Likeness(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 500,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    The component id is the smallest integer id reachable through near-duplicate links, and that
    document is the one kept. Text is split on ASCII whitespace, with A to Z lowercased. A text
    shorter than a shingle forms one shingle; a text that is null or has no words never matches.
    Rows that share an id count as one document. A row with a null id is kept and has no component.
    Other columns are ignored, empty input produces empty output, and text is never truncated.
    A task processes two blocks of about ``block_rows`` documents at a time, or fewer documents if
    they are long; the block size does not affect the result.
    """
    texts = docs.select(
        column(id_column).cast("bigint").alias("node"),
        F.xxhash64(column(text_column)).alias("version"),
        column(text_column).alias("text"),
    )
    spark = docs.sparkSession
    path = resolve_output_folder(spark, None, "groups")
    with scratch_tables(spark), releasing_shuffles(spark), small_batches(spark):
        signatures = store(_compute_signatures(texts, config))
        components = _find_connected_components(
            texts, signatures, config, block_rows * _DOCUMENT_WEIGHT
        )
        labelled = store(
            _with_component(signatures.select("node", "n_shingles"), components), path
        )
    return labelled.select(
        F.col("node").alias(id_column),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: Likeness = Likeness(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns.

    Rows that share a kept id are deterministically deduplicated to one row per distinct text.
    """
    groups = near_duplicate_groups(
        docs, config, id_column=id_column, text_column=text_column
    )
    id_counts = groups.groupBy(column(id_column).alias("node"), "kept").count()
    ids_to_deduplicate = store(
        id_counts.dropna().filter(~F.col("kept") | (F.col("count") > 1))
    )
    rows = pack(
        docs,
        node=column(id_column).cast("bigint"),
        text=F.sha2(column(text_column), 256),
    )
    deduplicated = _filter_by_keys(rows, ids_to_deduplicate.select("node"), "left_anti")
    repeated_ids = ids_to_deduplicate.filter("kept")
    if not repeated_ids.isEmpty():
        repeated_rows = _filter_by_keys(rows, repeated_ids.select("node"))
        representative = F.min_by("row", row_hash()).alias("row")
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("node", "text").agg(representative)
        )
    return unpack(deduplicated)


def _find_connected_components(
    texts: DataFrame, signatures: DataFrame, config: Likeness, block_weight: int
) -> DataFrame:
    """Return the ``component`` of every ``node`` except the smallest in each component."""
    signatures = signatures.filter(
        F.col("node").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_signatures = store(_deduplicate_signatures(signatures))
    representatives = unique_signatures.select("digest", F.col("node").alias("first"))
    exact_matches = lookup_join(
        signatures.select("digest", "node"),
        representatives,
        ["digest"],
        ["node"],
        "inner",
    )
    members = store(_find_shared_buckets(unique_signatures))
    sketches = unique_signatures.select(*_TEXT_KEY, "bands", "sketch")
    sketches = store(_filter_by_keys(sketches, members.select(_TEXT_KEY).distinct()))
    candidates = store(_filter_by_keys(texts, sketches.select(_TEXT_KEY)).distinct())

    def merge_components(
        components: DataFrame, members: DataFrame, blocks: DataFrame
    ) -> DataFrame:
        tiles = screen(_build_covering_tiles(members, blocks, sketches), config)
        merged = connected_components(
            confirm(_join_on_text_key(tiles, candidates), config)
        )
        remapped = lookup_join(
            components, merged.toDF("component", "least"), ["component"], ["node"]
        )
        return merged.union(remapped.select("node", F.coalesce("least", "component")))

    initial_tiles = _join_on_text_key(
        _join_on_text_key(_build_initial_tiles(members, block_weight), sketches),
        candidates,
    )
    initial_edges = confirm(initial_tiles, config)
    components = connected_components(
        initial_edges.union(exact_matches.select("node", "first"))
    )

    members = store(
        _with_component(members, components).withColumn("late", F.lit(False))
    )
    blocks = store(_count_blocks(members, block_weight))
    is_oversized = F.col("blocks")[0] > 1
    components = merge_components(components, members, blocks.filter(~is_oversized))
    if blocks.filter(is_oversized).isEmpty():
        return components

    oversized_buckets = lookup_join(
        members, blocks.filter(is_oversized), ["bucket"], ["node"], "left_semi"
    )
    doc_blocks = _build_initial_tiles(oversized_buckets, block_weight, 1).select(
        *_TEXT_KEY, F.col("tile").alias("block")
    )
    docs = store(_join_on_text_key(_with_component(doc_blocks, components), candidates))
    members = build_rare_shingle_buckets(docs, config)
    members = store(members.withColumns({"weight": _weight(), "band": F.lit(0)}))
    return merge_components(
        components, members, store(_count_blocks(members, block_weight))
    )


def _compute_signatures(texts: DataFrame, config: Likeness) -> DataFrame:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                shingle_sets = config.shingle_sets(batch["text"][row_slice])
                bands, sketches = config.sign(shingle_sets)
                yield pa.record_batch(
                    {
                        "node": batch["node"][row_slice],
                        "version": batch["version"][row_slice],
                        "n_shingles": shingle_sets.sizes,
                        "digest": to_list_array(compute_set_digests(shingle_sets)),
                        "bands": to_list_array(bands),
                        "sketch": to_list_array(sketches),
                    }
                )

    return texts.mapInArrow(compute_batch_signatures, _SIGNATURE_SCHEMA)


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    """Keep the row with the smallest node id for each distinct shingle set."""
    representative = F.min(F.struct(*_TEXT_KEY, "n_shingles", "bands", "sketch")).alias(
        "first"
    )
    return signatures.groupBy("digest").agg(representative).select("digest", "first.*")


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return members of multi-document buckets, with their ``weight`` and the bucket ``total``."""
    members = signatures.select(
        *_TEXT_KEY,
        _weight().alias("weight"),
        F.posexplode("bands").alias("band", "bucket"),
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("weight").alias("total")
    )
    shared_buckets = store(buckets.filter(F.col("n") > 1).drop("n"))
    return lookup_join(members, shared_buckets, ["bucket"], ["node"], "inner")


def _build_initial_tiles(
    members: DataFrame, block_weight: int, n: int = _INITIAL_BUCKETS
) -> DataFrame:
    """Assign each document to one block in each of its ``n`` largest buckets."""
    buckets_by_size = F.sort_array(
        F.collect_set(F.struct("total", "bucket")), asc=False
    )
    top_buckets = members.groupBy(_TEXT_KEY).agg(
        F.slice(buckets_by_size, 1, n).alias("buckets")
    )
    return top_buckets.select(*_TEXT_KEY, F.inline("buckets")).select(
        F.xxhash64("bucket", _block(F.ceil(F.col("total") / block_weight))).alias(
            "tile"
        ),
        F.lit(0).alias("band"),
        F.lit(0).alias("side"),
        *_TEXT_KEY,
        F.col("node").alias("component"),
    )


def _count_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Find each multi-component bucket's ``largest`` component and count ``blocks`` per kind."""
    early_weight, late_weight = (
        F.sum(F.when(F.col("late") == flag, F.col("weight"))) for flag in (False, True)
    )
    component_weights = members.groupBy("bucket", "component").agg(
        F.zeroifnull(early_weight).alias("early"),
        F.zeroifnull(late_weight).alias("late"),
    )
    largest = F.max(
        F.struct(F.col("early") + F.col("late"), "component", "early", "late")
    )
    weights_by_kind = [
        weight
        for weight_column in ("early", "late")
        for weight in (
            F.sum(weight_column) - largest[weight_column],
            largest[weight_column],
        )
    ]
    buckets = component_weights.groupBy("bucket").agg(
        largest["component"].alias("largest"),
        F.array(*(F.ceil(weight / block_weight) for weight in weights_by_kind)).alias(
            "blocks"
        ),
        F.count("*").alias("n_components"),
    )
    return buckets.filter(F.col("n_components") > 1).drop("n_components")


def _build_covering_tiles(
    members: DataFrame, blocks: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Build tiles that cover every pair of bucket members whose kinds share no flag.

    A tile is a pair of blocks. The blocks of a kind are numbered ``kind``, ``kind + 4``, and so on.
    """
    in_largest_component = F.col("component") == F.col("largest")
    kind = F.when(in_largest_component, _INNER).otherwise(0) + F.when(
        F.col("late"), _LATE
    ).otherwise(0)

    def get_blocks_to_compare(other_kind: int) -> Column:
        n_blocks = F.col("blocks")[other_kind]
        block_ids = F.sequence(
            F.lit(other_kind), _N_KINDS * n_blocks - 1, F.lit(_N_KINDS)
        )
        should_compare = (kind.bitwiseAND(other_kind) == 0) & (n_blocks > 0)
        return F.when(should_compare, block_ids).otherwise(F.array())

    own_block = F.col("own")
    other_block = F.col("other")
    block_pairs = _join_on_text_key(
        lookup_join(members, blocks, ["bucket"], ["node"], "inner"), sketches
    ).select(
        "*",
        (kind + _N_KINDS * _block(F.get("blocks", kind))).alias("own"),
        F.explode(F.concat(*map(get_blocks_to_compare, range(_N_KINDS)))).alias(
            "other"
        ),
    )
    return block_pairs.select(
        F.xxhash64(
            "bucket",
            F.least(own_block, other_block),
            F.greatest(own_block, other_block),
        ).alias("tile"),
        "band",
        F.signum(own_block - other_block).cast("int").alias("side"),
        *_TEXT_KEY,
        "component",
        "bands",
        "sketch",
    )


def _weight() -> Column:
    return F.col("n_shingles") + _DOCUMENT_WEIGHT


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", *_TEXT_KEY), n_blocks)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = _join_on_node(rows, components, "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _join_on_node(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join on ``node``.

    Both sides grow with the corpus, so broadcasting either based on a size estimate is unsafe.
    """
    return rows.join(table.hint("merge"), "node", how)


def _join_on_text_key(rows: DataFrame, table: DataFrame) -> DataFrame:
    return rows.join(table.hint("merge"), _TEXT_KEY)


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` against the distinct ``keys`` using a shuffle hash join.

    Each task holds only its partition of the keys and streams the wide rows without sorting them.
    """
    return rows.join(keys.hint("shuffle_hash"), keys.columns, how)
