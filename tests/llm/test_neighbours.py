import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowferry.llm.jobs import similar_embeddings
from rowferry.llm.kmeans_tree import KMeansTree
from rowferry.llm.neighbours import (
    VectorIndex,
    nearest_neighbours,
    select_valid_vectors,
)
from rowferry.storage import store
from tests.llm.support import with_conflicting_columns
from tests.support import collect_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(neighbours_df, ids: np.ndarray, points: np.ndarray) -> float:
    """Return recall@5 against exact cosine search, using IDs divisible by 50 as queries."""
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    exact_pairs = set()
    for query in np.flatnonzero(ids % 50 == 0):
        scores = np.where(ids == ids[query], -2, unit_vectors @ unit_vectors[query])
        exact_pairs |= {(ids[query], ids[i]) for i in np.argsort(-scores)[:5]}
    actual_pairs = collect_rows(neighbours_df.select("query_id", "vec_id"))
    assert len(actual_pairs) == len(exact_pairs)
    return len(exact_pairs & set(actual_pairs)) / len(exact_pairs)


def test_traversal_visits_every_leaf_once():
    points = np.random.default_rng(0).normal(size=(500, 4))
    tree = KMeansTree.fit(points, branching=3, leaf_size=10, seed=0)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert len(leaves) >= 50
    assert sorted(leaf for _, leaf in tree.walk(points[0])) == leaves
    assert set(tree.leaves_of(points)) <= set(leaves)


def test_index_scales_beyond_sample_size_with_bounded_leaf_sizes(spark):
    rng = np.random.default_rng(0)
    points = 4 * rng.normal(size=(300, 16))[rng.integers(300, size=12_000)]
    points += rng.normal(size=points.shape)
    table = pa.table({"id": np.arange(len(points)), "vector": list(points)})
    vectors_df = store(spark.createDataFrame(table))
    index = VectorIndex.build(vectors_df, sample_size=500, leaf_rows=16)
    leaf_sizes = dict(collect_rows(index.rows.groupBy("leaf").count()))
    assert len(index.tiers) > 1 and len(leaf_sizes) == index.n_leaves > 500
    assert sum(leaf_sizes.values()) == len(points) and max(leaf_sizes.values()) <= 64

    queries_df = vectors_df.filter("id % 50 = 0")
    n_probes = index.calibrate(queries_df, 5, recall=0.95, sample_size=100)
    probes_df = index.probes(queries_df, 5, n_probes)
    assert probes_df.columns == ["id", "cell", "leaves"]
    n_scanned = sum(
        leaf_sizes[leaf] for *_, leaves in collect_rows(probes_df) for leaf in leaves
    )
    assert n_scanned < 0.2 * len(points) * len(points) / 50
    assert (
        compute_recall(
            index.search(queries_df, 5, n_probes), np.arange(len(points)), points
        )
        >= 0.9
    )


def test_similar_embeddings_job_meets_recall_target(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    points = np.array(table["embedding"].to_pylist())
    neighbours_df = similar_embeddings(spark, str(data_root / "sf0.1"))
    assert compute_recall(neighbours_df, table["vec_id"].to_numpy(), points) >= 0.9


def test_calibrated_search_meets_recall_target_and_exhaustive_search_is_exact(
    strict_spark,
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 12))[rng.integers(20, size=3000)] + rng.normal(
        size=(3000, 12)
    )
    points[::3] = points[0]
    embeddings_df = strict_spark.createDataFrame(
        list(enumerate(points.tolist())), SCHEMA
    )
    vectors_df = select_valid_vectors(embeddings_df, "vec_id", "embedding")
    index = VectorIndex.build(vectors_df, sample_size=1500, branching=6, cell_rows=100)
    assert index.rows.groupBy("cell").count().filter("count > 200").isEmpty()

    norms, expected = np.linalg.norm(points, axis=1), []
    for query in range(0, 3000, 20):
        scores = (points * points[query]).sum(axis=1) / (norms * norms[query])
        scores[query] = -2
        nearest = enumerate(np.argsort(-scores, kind="stable")[:5], 1)
        expected += [
            (query, rank, vec_id, pytest.approx(scores[vec_id]))
            for rank, vec_id in nearest
        ]

    queries_df = vectors_df.filter("id % 20 = 0")
    assert (
        sorted(collect_rows(index.search(queries_df, 5, index.n_leaves).drop("leaf")))
        == expected
    )
    n_probes = index.calibrate(queries_df, 5, recall=0.95, sample_size=60)
    actual_pairs = set(
        collect_rows(index.search(queries_df, 5, n_probes).select("query_id", "vec_id"))
    )
    assert n_probes < index.n_leaves / 2
    assert len(actual_pairs) == len(expected)
    assert len(
        actual_pairs & {(query, vec_id) for query, _, vec_id, _ in expected}
    ) >= 0.9 * len(expected)


def test_invalid_vectors_are_excluded_and_ties_break_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0],
    ]
    rows = [(0, [1.0, 0.0]), (3, [1e300, 0.0]), (2, [1e-300, 0.0]), (1, [0.0, 2.0])] * 2
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    # One ID has a second vector, and two IDs have vectors of a less common dimension.
    rows += [(1, [3.0, 0.0]), (50, [0.0, 0.0, 1.0]), (5, [0.0, 0.0, -4.0])]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), k=5
    )
    expected = [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 0.0), (50, 1, 5, -1.0)]
    assert sorted(collect_rows(neighbours_df)) == expected


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty_df, empty_df, k=5).isEmpty()
