"""Per-task operations on one subtree of a k-means tree that is too large to fit in memory.

A subtree is stored as one row: its ``node`` id in the full tree, plus the ``centres`` and
``n_children`` of its own nodes. After rows are assigned, ``ends`` lists its non-empty leaves. Each
has an index within the subtree (``place``), a row count (``size``) and an offset into the subtree's
rows (``start``). The offset is -1 if the leaf was too large and became the root of another subtree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rowferry.llm.cosines import Vectors
from rowferry.llm.kmeans_tree import KMeansTree
from rowferry.llm.words import GOLDEN_RATIO_64, mix64

SUBTREE_SCHEMA = "node bigint, centres array<double>, n_children array<bigint>"
PROBE_SCHEMA = "id bigint, distance double, turn bigint, branch bigint, node bigint, size bigint, start bigint"

# Lower bound on the target number of sample points per leaf, which limits the subtree size.
_MIN_POINTS = 12


def fit_subtree(
    sample: pa.Table, branching: int, leaf_size: int, seed: int
) -> pa.Table:
    """Fit a subtree on a sample of a node's ``count`` rows, targeting ``leaf_size`` per leaf."""
    points_per_leaf = max(
        leaf_size * len(sample) // sample["count"][0].as_py(), _MIN_POINTS
    )
    tree = KMeansTree.fit(
        Vectors.of(sample).directions, branching, points_per_leaf, seed
    )
    fields = [
        sample["node"][:1],
        [tree.centres.ravel()],
        [list(map(len, tree.children))],
    ]
    return pa.table(fields, SUBTREE_SCHEMA.split()[::2])


def file_rows(rows: pa.Table, subtree: pa.Table) -> pa.Table:
    """Assign each row to a leaf of the subtree.

    In the output, ``branch`` is the subtree's root, ``node`` is the leaf's id and ``place`` is the
    leaf's index within the subtree.
    """
    leaves = _deserialize_tree(subtree).leaves_of(Vectors.of(rows).directions)
    assignments = {
        "branch": rows["node"],
        "place": leaves,
        "node": _node_ids(subtree, leaves),
    }
    return pa.table({"id": rows["id"], "vector": rows["vector"], **assignments})


def probe_subtree_leaves(
    queries: pa.Table, subtree: pa.Table, n_probes: int, k: int
) -> pa.Table:
    """Probe non-empty leaves until each query has covered ``n_probes`` leaves and over ``k`` rows.

    ``distance`` is the maximum popped from the query's priority queue so far, in this subtree or
    its ancestors. Merging probes of several subtrees by it reproduces the order of a single queue.
    """
    tree = _deserialize_tree(subtree)
    nonempty, *leaf_stats = (
        field.to_numpy() for field in subtree["ends"][0].values.flatten()
    )
    sizes, starts = node_stats = np.zeros((2, len(tree.children)), np.int64)
    node_stats[:, nonempty] = leaf_stats
    leaf_sizes = sizes.tolist()

    def probe(direction: np.ndarray) -> Iterator[tuple[float, int]]:
        n_visited = n_rows = 0
        for distance, leaf in tree.walk(direction):
            if leaf_sizes[leaf]:
                yield distance, leaf
                n_visited = n_visited + 1
                n_rows = n_rows + leaf_sizes[leaf]
                if n_visited >= n_probes and n_rows > k:
                    return

    per_query = [
        np.fromiter(probe(direction), "f8,i8")
        for direction in Vectors.of(queries).directions
    ]
    probes = np.concatenate(per_query)
    query_indices = np.repeat(np.arange(len(per_query)), list(map(len, per_query)))
    leaves = probes["f1"]
    fields = [
        queries["id"].take(query_indices),
        np.maximum(probes["f0"], queries["distance"].to_numpy()[query_indices]),
        np.arange(len(probes)) - np.searchsorted(query_indices, query_indices) + 1,
        pa.repeat(subtree["node"][0], len(probes)),
        _node_ids(subtree, leaves),
        sizes[leaves],
        starts[leaves],
    ]
    return pa.table(fields, PROBE_SCHEMA.split()[::2])


def _deserialize_tree(subtree: pa.Table) -> KMeansTree:
    centres, n_children = (
        subtree[name][0].values.to_numpy() for name in ("centres", "n_children")
    )
    return KMeansTree.from_counts(centres.reshape(len(n_children), -1), n_children)


def _node_ids(subtree: pa.Table, places: np.ndarray) -> np.ndarray:
    root = subtree["node"].to_numpy().view(np.uint64)
    return mix64(mix64(root) + (places + 1).astype(np.uint64) * GOLDEN_RATIO_64).view(
        np.int64
    )
