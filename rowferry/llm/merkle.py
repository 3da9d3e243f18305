"""Merkle tree manifests that prove a row belongs to a table and has not been modified.

Each row is a leaf, ordered by id within its group. Adjacent nodes are hashed in pairs, with a
trailing unpaired node hashed alone, until one subroot per group remains. The subroots are combined
into the root in the same way. A parent hash is the SHA-256 of its children's hex-encoded hashes.

All levels are stored as rows that link to their parents. A recursive query follows those links
from each leaf, collecting siblings and recomputing the root from the row's current hash. The
traversal runs in passes of a few levels, which bounds both the proof data shuffled at each step and
the recomputation after an executor failure. Paths that reach the same node with the same hash, as
those of unmodified rows do, are deduplicated between passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry import storage
from rowferry.functions.columns import column
from rowferry.llm.rows import map_groups, releasing_shuffles
from rowferry.operators.frames import union_all
from rowferry.operators.joins import Lookup, lookup_join, star_join
from rowferry.operators.numbering import NumberedTable
from rowferry.storage import store

# A node id holds the level in its high bits and the index of its first leaf in its low bits.
_LEVEL_SHIFT = 48

# Number of levels that a task builds for each block of adjacent nodes.
_BLOCK_LEVELS = 10

# Levels per traversal pass. The first is shorter because it runs before any paths are deduplicated.
_FIRST_LEG, _LATER_LEGS = 4, 8

_MAX_BROADCAST_NODES = 50_000

_LINK_SCHEMA = "node bigint, hash binary, parent bigint, left binary, right binary"

# LIMIT ALL disables Spark's row limit for recursive CTEs.
_PROOF_PATH_SQL = """
WITH RECURSIVE ascent(climber, node, hash, proof) AS (
    SELECT climber, node, hash, CAST(array() AS ARRAY<STRUCT<left: BINARY, right: BINARY>>)
    FROM {climbers}
    UNION ALL
    SELECT climber, link.parent,
        unhex(sha2(lower(concat_ws('', hex(link.left), hex(ascent.hash), hex(link.right))), 256)),
        concat(proof, array(named_struct('left', link.left, 'right', link.right)))
    FROM ascent JOIN {links} AS link ON link.node = ascent.node)
SELECT * FROM ascent WHERE node >= :end LIMIT ALL
"""


def leaf_hash(columns: Sequence[str]) -> Column:
    """Hash a row's values, encoding each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = (column(name).cast("string") for name in columns)
    fields = (
        F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
        for t in texts
    )
    return F.sha2(F.concat(*fields), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf hash and its proof. No manifest is required."""

    def hash_with_sibling(acc: Column, step: Column) -> Column:
        return F.sha2(F.concat_ws("", step["left"], acc, step["right"]), 256)

    return F.aggregate(proof, leaf, hash_with_sibling)


def proof_siblings(proof: Column) -> Column:
    """Return the sibling hashes in a proof, ordered from leaf to root."""
    return F.array_compact(
        F.transform(proof, lambda step: F.coalesce(step["left"], step["right"]))
    )


@dataclass(frozen=True)
class Manifest:
    """A stored Merkle tree, its ``root`` (None for an empty table), and the columns that it covers.

    The directory holds ``leaves``, ``groups`` with their subroots, and the non-root ``nodes``.
    """

    spark: SparkSession
    path: str
    columns: Sequence[str]
    id_column: str
    root: str | None
    height: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        path: str | None = None,
        *,
        id_column: str = "doc_id",
        group_column: str = "lang",
    ) -> Manifest:
        """Build a Merkle tree over ``columns`` at a new ``path``; other columns are ignored.

        Null group keys form their own group, which sorts first, as do null ids within a group. Rows
        with the same id are ordered by hash, and each duplicate row gets its own leaf. Null and
        empty values hash differently, and text is never truncated. The input is read once, and
        hashes are shuffled instead of full rows.
        """
        spark = rows.sparkSession
        path = storage.resolve_output_folder(spark, path, "manifest")
        with storage.scratch_tables(spark), releasing_shuffles(spark):
            group_key = _key(group_column).alias("group")
            hashed = store(rows.select(group_key, *_leaf_columns(id_column, columns)))
            numbered = _with_row_numbers(hashed, "group", "id", "hash")
            group_ranges = numbered.groupBy("group").agg(
                F.min("row_no").alias("tree"), F.count("*").alias("size")
            )
            groups = _with_row_numbers(group_ranges, "tree").withColumnRenamed(
                "row_no", "rank"
            )
            n_groups, max_size = groups.agg(F.count("*"), F.max("size")).first()

            # Place all subroots on the same level, regardless of subtree height.
            subroot_level = _tree_height(max_size or 1)
            upper_height = _tree_height(n_groups or 1)
            groups = groups.withColumn("top", _node_id(subroot_level, F.col("rank")))
            leaves = lookup_join(numbered, groups, ["group"], ["row_no"]).withColumn(
                "node",
                F.when(F.col("size") == 1, F.col("top")).otherwise(F.col("row_no")),
            )
            leaves.select("row_no", "id", "hash", "node", "top").write.parquet(
                f"{path}/leaves"
            )
            lower_links, subroots = _build_trees(leaves, 0, subroot_level)
            groups.join(subroots, "top").write.parquet(f"{path}/groups")

            subroot_nodes = subroots.select(
                F.col("top").alias("node"),
                "hash",
                _node_id(subroot_level, F.lit(0)).alias("tree"),
                F.lit(n_groups).cast("bigint").alias("size"),
                _node_id(subroot_level + upper_height, F.lit(0)).alias("top"),
            )
            upper_links, roots = _build_trees(subroot_nodes, 0, upper_height)
            nodes = union_all(
                [
                    spark.createDataFrame([], _LINK_SCHEMA).limit(0),
                    *lower_links,
                    *upper_links,
                ]
            )
            nodes.write.parquet(f"{path}/nodes")
            root = roots.agg(F.max(_hex("hash"))).first()[0]
        metadata = {"columns": list(columns), "id_column": id_column, "root": root}
        storage.write_note(
            spark,
            f"{path}/manifest.json",
            {**metadata, "height": subroot_level + upper_height},
        )
        return cls.read(spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest written by a completed ``build``."""
        metadata = storage.read_marker(spark, f"{path}/manifest.json")
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no finished manifest")
        return cls(spark, path, **metadata)

    def verify(self, rows: DataFrame) -> DataFrame:
        """For each leaf, recompute the root from its stored proof and the current row with its id.

        Returns the id, the original ``leaf``, ``subroot`` and ``root``, the ``proof`` (nullable
        ``left`` and ``right`` siblings per level), the recomputed ``folded_root``, and ``verified``,
        which is true if the roots match. A leaf whose row is missing has a null ``folded_root`` and
        fails verification.

        If several rows share an id, the row with a matching hash is used, falling back to the
        smallest hash. Duplicate counts are not checked. Use ``unlisted`` to find inserted rows.
        """
        current_hashes = store(
            rows.select(*_leaf_columns(self.id_column, self.columns)).distinct()
        )
        lookups = [
            Lookup(current_hashes.withColumn("same", F.col("hash")), ["id", "hash"]),
            Lookup(
                current_hashes.groupBy("id").agg(F.min("hash").alias("other")), ["id"]
            ),
            Lookup(
                self._table("groups").select("top", _hex("hash").alias("subroot")),
                ["top"],
            ),
        ]
        with releasing_shuffles(self.spark):
            matched = star_join(self._table("leaves"), lookups, ["row_no"])
            current_hash = F.coalesce("same", "other").alias("now")
            leaves = store(
                matched.select("row_no", "id", "node", "hash", "subroot", current_hash)
            )
            start_nodes = leaves.select("row_no", "node", F.coalesce("now", "hash"))
            proofs = self._climb(
                start_nodes.toDF("climber", "node", "hash"), 0, _FIRST_LEG
            )

        def hex_encode_step(step: Column) -> Column:
            return F.struct(
                *(_hex(step[side]).alias(side) for side in ("left", "right"))
            )

        root = F.lit(self.root).cast("string")
        computed_root = F.when(F.col("now").isNotNull(), _hex("folded"))
        proofs = proofs.toDF("row_no", "folded", "proof")
        return leaves.join(proofs.hint("merge"), "row_no").select(
            F.col("id.value").alias(self.id_column),
            _hex("hash").alias("leaf"),
            "subroot",
            root.alias("root"),
            F.transform("proof", hex_encode_step).alias("proof"),
            computed_root.alias("folded_root"),
            computed_root.eqNullSafe(root).alias("verified"),
        )

    def unlisted(self, rows: DataFrame) -> DataFrame:
        """Return distinct ids and ``leaf`` hashes of rows inserted or updated since the build."""
        current_hashes = rows.select(
            *_leaf_columns(self.id_column, self.columns)
        ).distinct()
        stored_hashes = self._table("leaves").select("id", "hash").distinct()
        return current_hashes.join(
            stored_hashes.hint("merge"), ["id", "hash"], "left_anti"
        ).select(F.col("id.value").alias(self.id_column), _hex("hash").alias("leaf"))

    def _climb(self, climbers: DataFrame, level: int, n_levels: int) -> DataFrame:
        """Return the recomputed root ``hash`` and the ``proof`` for each path id (``climber``)."""
        start = level << _LEVEL_SHIFT
        end = min(level + n_levels, self.height) << _LEVEL_SHIFT
        links = (
            self._table("nodes")
            .filter(F.col("node").between(start, end - 1))
            .drop("hash")
        )
        # Join keys are skewed near the root, where there are few enough nodes to broadcast.
        links = links.hint(
            "broadcast" if links.count() <= _MAX_BROADCAST_NODES else "merge"
        )
        paths = self.spark.sql(
            _PROOF_PATH_SQL, {"end": end}, climbers=climbers, links=links
        )
        if level + n_levels >= self.height:
            return store(paths.drop("node"))

        # Window partitions stay small: their paths start at distinct nodes of one small subtree.
        representative_id = F.min("climber").over(Window.partitionBy("node", "hash"))
        paths = store(paths.withColumn("leader", representative_id))
        unique_paths = paths.filter(F.col("climber") == F.col("leader"))
        upper_paths = self._climb(unique_paths, level + n_levels, _LATER_LEGS).toDF(
            "leader", "top", "rest"
        )
        return paths.join(upper_paths.hint("merge"), "leader").select(
            "climber",
            F.col("top").alias("hash"),
            F.concat("proof", "rest").alias("proof"),
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


def _build_trees(
    nodes: DataFrame, level: int, height: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build trees from ``level`` up, returning their links and the ``hash`` of each root (``top``).

    For each ``node``, ``tree`` is the id of its tree's first leaf and ``size`` is the leaf count.
    """
    nodes = nodes.select("tree", "size", "top", "node", "hash")
    is_root = F.col("node") == F.col("top")
    roots = nodes.filter(is_root).select("top", "hash")
    if level >= height:
        return [], roots

    first_leaf = F.col("node") - (level << _LEVEL_SHIFT)
    block_id = first_leaf - (first_leaf - F.col("tree")) % (1 << level + _BLOCK_LEVELS)
    blocks = nodes.filter(~is_root).withColumn("block", block_id)
    n_levels = _BLOCK_LEVELS
    schema = f"{_LINK_SCHEMA}, tree bigint, size bigint, top bigint"
    built_nodes = map_groups(
        blocks,
        "block",
        "node",
        lambda rows: _build_levels(rows, level, n_levels),
        schema,
    )
    built_nodes = store(built_nodes)
    has_parent = F.col("parent").isNotNull()
    links, upper_roots = _build_trees(
        built_nodes.filter(~has_parent), level + n_levels, height
    )
    return [
        built_nodes.filter(has_parent).drop("tree", "size", "top"),
        *links,
    ], roots.union(upper_roots)


def _build_levels(nodes: pa.Table, level: int, n_levels: int) -> pa.Table:
    """Hash complete blocks pairwise for ``n_levels`` levels. The top nodes have a null parent."""
    tables = []
    for span in (1 << height for height in range(level, level + n_levels)):
        tree, size, root, node = (values.to_numpy() for values in nodes.columns[:4])
        offset = (node - tree) % (1 << _LEVEL_SHIFT)
        is_right = offset & span > 0
        parent = np.where(
            size <= 2 * span, root, node - is_right * span + (1 << _LEVEL_SHIFT)
        )
        hashes = nodes["hash"]
        indices = np.arange(len(nodes))
        left = hashes.take(pa.array(indices - 1, mask=~is_right))
        right = hashes.take(
            pa.array(indices + 1, mask=is_right | (offset + span >= size))
        )
        tables.append(
            pa.table([node, hashes, parent, left, right], _LINK_SCHEMA.split()[::2])
        )

        pairs = zip(
            hashes.filter(~is_right).to_pylist(), right.filter(~is_right).to_pylist()
        )
        parent_hashes = [
            sha256((lhs + (rhs or b"")).hex().encode()).digest() for lhs, rhs in pairs
        ]
        parent_columns = [values[~is_right] for values in (tree, size, root, parent)]
        nodes = pa.table(
            [*parent_columns, pa.array(parent_hashes, hashes.type)],
            nodes.column_names[:5],
        )
        is_root = (parent == root)[~is_right]
        tables.append(nodes.filter(is_root))
        nodes = nodes.filter(~is_root)
    return pa.concat_tables([*tables, nodes], promote_options="default")


def _leaf_columns(id_column: str, columns: Sequence[str]) -> list[Column]:
    return [_key(id_column).alias("id"), F.unhex(leaf_hash(columns)).alias("hash")]


def _key(name: str) -> Column:
    """Wrap a column in a struct to make it a null-safe join key."""
    return F.struct(column(name).alias("value"))


def _with_row_numbers(rows: DataFrame, *order: str) -> DataFrame:
    path = storage.resolve_output_folder(rows.sparkSession, None, "numbered")
    return NumberedTable.write(rows.orderBy(*order), path).read(rows.sparkSession)


def _tree_height(n_leaves: int) -> int:
    return (n_leaves - 1).bit_length()


def _node_id(level: int, first_leaf: Column) -> Column:
    return F.lit(level << _LEVEL_SHIFT).cast("bigint") + first_leaf


def _hex(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))
