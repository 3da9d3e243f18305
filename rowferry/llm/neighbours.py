"""Approximate nearest neighbour search by cosine similarity, using a recall-calibrated k-means tree.

The tree is stored as tiers of subtrees, each fitted by one task on a bounded sample of its rows.
Every row is assigned to a leaf, and an oversized leaf becomes a subtree in the next tier. The tree
therefore scales with the table, leaves stay small, and no part of it is collected to the driver.

Queries traverse the tiers in sequence using best-bin-first search. Adjacent leaves are packed into
evenly sized cells. A probe identifies a query, a cell and the leaves to scan in that cell. Each
task scores one block of probes against one cell.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import column, integer_divide
from rowferry.llm.cosines import MATCH_SCHEMA, Vectors, find_top_k_matches
from rowferry.llm.rows import bounded_sample, uniform
from rowferry.llm.subtrees import (
    SUBTREE_SCHEMA,
    PROBE_SCHEMA,
    file_rows,
    fit_subtree,
    probe_subtree_leaves,
)
from rowferry.operators.frames import union_all
from rowferry.operators.joins import lookup_join
from rowferry.session import get_shuffle_partitions
from rowferry.storage import resolve_output_folder, scratch_tables, store

log = logging.getLogger(__name__)

# A leaf is split again if it exceeds the target row count by this factor.
_OVERFLOW_FACTOR = 4

_INITIAL_PROBES = 1024
_PROBE_GROWTH_FACTOR = 1.5
_STANDARD_ERRORS = 2

# Rows per block for indexing, tree traversal and probe scoring.
_INDEX_BLOCK_ROWS = 8192
_TRAVERSAL_BLOCK_ROWS = 256
_PROBE_BLOCK_ROWS = 2048


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` by cosine similarity, at the target ``recall``.

    Both inputs need an integer id and a vector; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and the exact ``score``, with ties broken by the smaller id. A
    query is compared only with vectors of the same dimension and never matches its own id. If there
    are fewer than ``k`` candidates, all are returned, so an empty table yields no rows.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite value. Duplicate ids are resolved by keeping the vector that sorts first.
    """
    if k < 1:
        raise ValueError("k must be positive")
    path = resolve_output_folder(vectors.sparkSession, None, "neighbours")
    with scratch_tables(vectors.sparkSession):
        valid_vectors = select_valid_vectors(vectors, id_column, vector_column)
        index = VectorIndex.build(_limit_duplicate_vectors(valid_vectors, k))
        valid_queries = store(select_valid_vectors(queries, id_column, vector_column))
        return store(
            index.search(
                valid_queries, k, index.calibrate(valid_queries, k, recall)
            ).drop("leaf"),
            path,
        )


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one finite, non-zero ``vector`` of floats or doubles per ``id``."""
    vector = F.col("vector")
    projected = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )
    vector_type = (
        "array<float>" if projected.dtypes[1][1] == "array<float>" else "array<double>"
    )
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid = projected.dropna().filter(
        is_finite & F.exists(vector, lambda value: value != 0)
    )
    return valid.groupBy("id").agg(F.min(vector).cast(vector_type).alias("vector"))


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index, materialised as ``tiers`` of subtrees.

    ``rows`` holds each ``id`` and ``vector`` with its assigned ``leaf`` and ``cell``. Each vector
    dimension has its own root. Probing all ``n_leaves`` leaves makes a search exact.
    """

    tiers: Sequence[DataFrame]
    rows: DataFrame
    n_leaves: int
    cell_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        sample_size: int = 8192,
        branching: int = 32,
        leaf_rows: int = 64,
        cell_rows: int = 4096,
        seed: int = 0,
    ) -> VectorIndex:
        """Build an index from the output of ``select_valid_vectors``.

        Each subtree is fitted on about ``sample_size`` of its rows. Leaves target ``leaf_rows`` rows
        and hold at most four times that, unless all their vectors have the same direction. Such a
        leaf is distributed across cells like any other rows.
        """
        pending = store(_assign_to_root(vectors))
        node_counts = store(pending.groupBy("node").count())
        schema = f"id bigint, vector {vectors.dtypes[1][1]}, branch bigint, place int, node bigint"

        def fit(sample: pa.Table) -> pa.Table:
            return fit_subtree(sample, branching, leaf_rows, seed)

        tiers, indexed_dfs, n_leaves = [], [], 0
        while True:
            with_counts = lookup_join(pending, node_counts, ["node"], ["id"], "inner")
            sample = with_counts.filter(
                uniform(seed, "node", "id") * F.col("count") <= sample_size
            )
            subtrees = store(sample.groupBy("node").applyInArrow(fit, SUBTREE_SCHEMA))
            partitioner = _BlockPartitioner("node", node_counts, _INDEX_BLOCK_ROWS)
            assigned = store(partitioner.meet(pending, subtrees, file_rows, schema))

            children = store(
                _summarize_child_nodes(assigned, _OVERFLOW_FACTOR * leaf_rows)
            )
            is_leaf = F.col("start") >= 0
            child_list = F.collect_list(F.struct("place", "count", "start")).alias(
                "ends"
            )
            by_subtree = children.groupBy(F.col("branch").alias("node")).agg(child_list)
            tiers.append(store(subtrees.join(by_subtree, "node")))
            indexed_dfs.append(
                _assign_cells(assigned, children.filter(is_leaf), cell_rows)
            )
            n_new_leaves, n_oversized = children.agg(
                F.count_if(is_leaf), F.count_if(~is_leaf)
            ).first()
            n_leaves += n_new_leaves
            if not n_oversized:
                return cls(tiers, union_all(indexed_dfs), n_leaves, cell_rows)
            pending = assigned.select("id", "vector", "node")
            node_counts = children.filter(~is_leaf).select("node", "count")

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 400
    ) -> int:
        """Estimate how many leaves to probe, using exact results for up to ``sample_size`` queries.

        The probe count grows until the sample recall, minus two standard errors, reaches ``recall``.
        """
        sample = store(bounded_sample(queries, "id", sample_size, seed=1))
        exact_matches = self._exact(sample.toArrow(), k)
        ground_truth = store(
            exact_matches.select("query_id", "leaf").toDF("id", "node")
        )

        def find_min_probes(max_probes: int) -> int | None:
            visited = self._visit(sample, k, max_probes)
            joined = ground_truth.join(
                visited.join(ground_truth.distinct(), ground_truth.columns),
                ground_truth.columns,
                "left",
            )
            query_ids, probe_ranks = (
                joined.select("id", "turn").fillna(max_probes + 1).toArrow().columns
            )
            return _min_probes_for_recall(
                query_ids.to_numpy(), probe_ranks.to_numpy(), max_probes, recall
            )

        def increase_probes(n_probes: int) -> tuple[int, int]:
            while (
                min_probes := find_min_probes(n_probes)
            ) is None and n_probes < self.n_leaves:
                n_probes = math.ceil(n_probes * _PROBE_GROWTH_FACTOR)
            return n_probes, min_probes or n_probes

        _, n_probes = increase_probes(_INITIAL_PROBES)
        if len(self.tiers) > 1:
            # A lower probe count also expands fewer subtrees, so recall must be measured again.
            n_probes, _ = increase_probes(n_probes)
        log.info(
            "a recall of %.2f takes %d of %d leaves", recall, n_probes, self.n_leaves
        )
        return n_probes

    def probes(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return one row per query ``id`` and probed ``cell``, with the ``leaves`` to scan."""
        first = F.col("start")
        last = F.col("start") + F.col("size") - 1
        cells = F.sequence(
            integer_divide(first, self.cell_rows), integer_divide(last, self.cell_rows)
        )
        visited = self._visit(queries, k, n_probes).withColumn(
            "cell_no", F.explode(cells)
        )
        by_cell = visited.groupBy("id", _cell_id(F.col("cell_no")))
        return by_cell.agg(F.collect_list("node").alias("leaves"))

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return the top ``k`` matches from each query's first ``n_probes`` leaves.

        More leaves are probed if those contain too few rows.
        """

        def score_block(block: pa.Table, cell: pa.Table) -> pa.Table:
            cell = cell.sort_by("leaf")
            return find_top_k_matches(
                Vectors.of(block), cell, _iter_leaf_probes(block, cell), k
            )

        probes = store(self.probes(queries, k, n_probes))
        partitioner = _BlockPartitioner(
            "cell", store(probes.groupBy("cell").count()), _PROBE_BLOCK_ROWS
        )
        return _rank_top_k(
            partitioner.meet(
                _with_vectors(probes, queries), self.rows, score_block, MATCH_SCHEMA
            ),
            k,
        )

    def _visit(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return the leaves to probe for each query, with their probe rank in ``turn``."""

        def traverse_tier(
            query_vectors: DataFrame, query_nodes: DataFrame, tier: DataFrame
        ) -> DataFrame:
            def probe_block(block: pa.Table, subtree: pa.Table) -> pa.Table:
                return probe_subtree_leaves(block, subtree, n_probes, k)

            partitioner = _BlockPartitioner(
                "node",
                store(query_nodes.groupBy("node").count()),
                _TRAVERSAL_BLOCK_ROWS,
            )
            return partitioner.meet(query_vectors, tier, probe_block, PROBE_SCHEMA)

        root_queries = _assign_to_root(queries).withColumn("distance", F.lit(-math.inf))
        frontier = traverse_tier(root_queries, root_queries, self.tiers[0])
        window = Window.partitionBy("id").orderBy("distance", "turn", "node")
        for tier in self.tiers[1:]:
            frontier = store(frontier)
            is_leaf = F.col("start") >= 0
            branches = frontier.filter(~is_leaf).select("id", "node", "distance")
            children = traverse_tier(_with_vectors(branches, queries), branches, tier)
            probe_rank = F.row_number().over(window)
            preceding_rows = F.sum("size").over(window) - F.col("size")
            merged = (
                frontier.filter(is_leaf)
                .union(children)
                .withColumns({"turn": probe_rank, "seen": preceding_rows})
            )
            frontier = merged.filter(
                (F.col("turn") <= n_probes) | (F.col("seen") <= k)
            ).drop("seen")
        return frontier

    def _exact(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact neighbours of a small set of queries in a single full scan."""
        queries_by_dim = {
            dim: Vectors.of(group) for dim, group in _group_by_dimension(queries)
        }

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dim, rows in _group_by_dimension(batch):
                    if query_vectors := queries_by_dim.get(dim):
                        all_pairs = np.arange(len(query_vectors.ids)), range(len(rows))
                        yield from find_top_k_matches(
                            query_vectors, rows, [all_pairs], k
                        ).to_batches()

        return _rank_top_k(self.rows.mapInArrow(score_batches, MATCH_SCHEMA), k)


@dataclass(frozen=True)
class _BlockPartitioner:
    """Partitions rows into blocks of about ``block_rows``, given the ``count`` of each ``key``."""

    key: str
    counts: DataFrame
    block_rows: int

    def meet(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block of ``df`` with the ``lookup_df`` rows for its key and apply ``func``.

        ``lookup_df`` should have few rows per key, as they are replicated to each of its blocks.
        """
        n_blocks = F.ceil(F.col("count") / self.block_rows)
        hashed_block = F.pmod(F.xxhash64(self.key, "id"), n_blocks)
        all_blocks = F.explode(F.sequence(F.lit(0), n_blocks - 1))
        blocks, lookup_blocks = (
            lookup_join(side, self.counts, [self.key], side.columns[:1], "inner")
            .select(*side.columns, block.alias("block"))
            .repartition(get_shuffle_partitions(df.sparkSession), self.key, "block")
            .groupBy(self.key, "block")
            for side, block in ((df, hashed_block), (lookup_df, all_blocks))
        )
        return blocks.cogroup(lookup_blocks).applyInArrow(func, schema)


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids for each distinct vector.

    Duplicates tie on score, so a search only needs ``k`` of them besides the query's own id.
    """
    window = Window.partitionBy(F.xxhash64("vector"), F.hash("vector")).orderBy("id")
    ranked = vectors.withColumn("nth", F.row_number().over(window))
    return ranked.filter(F.col("nth") <= k + 1).drop("nth")


def _assign_to_root(vectors: DataFrame) -> DataFrame:
    return vectors.select("id", "vector", F.size("vector").cast("bigint").alias("node"))


def _with_vectors(df: DataFrame, queries: DataFrame) -> DataFrame:
    return df.join(queries.select("id", "vector").hint("merge"), "id")


def _summarize_child_nodes(assigned: DataFrame, max_rows: int) -> DataFrame:
    """Return the row ``count`` and ``start`` offset of each ``node`` that was assigned rows.

    ``start`` is relative to the subtree, or -1 if the node must be split further.
    """
    size = F.col("count")
    subtree_window = Window.partitionBy("branch")
    # A node that received every row of its subtree cannot be split.
    is_leaf = (size <= max_rows) | (size == F.sum(size).over(subtree_window))
    children = (
        assigned.groupBy("branch", "place", "node")
        .count()
        .withColumn("held", F.when(is_leaf, size))
    )
    start = F.sum("held").over(subtree_window.orderBy("place")) - F.col("held")
    return children.withColumn("start", F.coalesce(start, F.lit(-1))).drop("held")


def _assign_cells(assigned: DataFrame, leaves: DataFrame, cell_rows: int) -> DataFrame:
    with_offsets = lookup_join(
        assigned, leaves.select("node", "count", "start"), ["node"], ["id"], "inner"
    )
    cell_no = integer_divide(
        F.col("start") + F.pmod(F.xxhash64("id"), "count"), cell_rows
    )
    return with_offsets.select(
        "id", "vector", F.col("node").alias("leaf"), _cell_id(cell_no)
    )


def _cell_id(cell_no: Column) -> Column:
    return F.xxhash64("branch", cell_no).alias("cell")


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score", "leaf").filter(
        F.col("rank") <= k
    )


def _iter_leaf_probes(
    block: pa.Table, cell: pa.Table
) -> Iterator[tuple[np.ndarray, range]]:
    """Yield the query indices and row range of each probed leaf in a cell sorted by leaf."""
    probed_leaves = pc.list_flatten(block["leaves"]).to_numpy()
    cell_leaves = cell["leaf"].to_numpy()
    order = np.argsort(probed_leaves)
    query_indices = pc.list_parent_indices(block["leaves"].combine_chunks()).to_numpy()[
        order
    ]
    leaves, offsets = np.unique(probed_leaves[order], return_index=True)
    row_ranges = map(
        range,
        np.searchsorted(cell_leaves, leaves),
        np.searchsorted(cell_leaves, leaves, "right"),
    )
    return zip(
        (
            query_indices[start:end]
            for start, end in pairwise([*offsets, len(query_indices)])
        ),
        row_ranges,
    )


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    dims = pc.list_value_length(rows["vector"]).to_numpy()
    return ((dim, rows.filter(dims == dim)) for dim in np.unique(dims).tolist())


def _min_probes_for_recall(
    query_ids: np.ndarray, probe_ranks: np.ndarray, max_probes: int, recall: float
) -> int | None:
    """Return the smallest probe count up to ``max_probes`` that achieves ``recall``, or None.

    ``probe_ranks`` holds the rank at which each query probes the leaf of each true neighbour.
    """
    if not len(query_ids):
        return 1
    _, query_indices, n_true = np.unique(
        query_ids, return_inverse=True, return_counts=True
    )
    for n_probes in np.unique(probe_ranks[probe_ranks <= max_probes]).tolist():
        recalls = np.bincount(query_indices, probe_ranks <= n_probes) / n_true
        if (
            recalls.mean() - _STANDARD_ERRORS * recalls.std() / math.sqrt(len(recalls))
            >= recall
        ):
            return n_probes
    return None
