"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.operators.joins import Lookup, lookup_join, star_join
from rowferry.storage import store


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``parent`` from every ``node``. A node with a null or unknown parent is a root.

    Returns each ``node`` with its ``state``: ``rooted``, with ``root`` and ``depth``; ``in_loop``
    if it is part of a cycle; or ``under_loop`` if its ancestors lead into a cycle of other nodes.
    """
    # Leaves are never ancestors, so exclude them from the iterations and join them back at the end.
    parents = edges.select(F.col("parent").alias("node")).distinct()
    internal_nodes = store(edges.join(parents, "node", "left_semi"))
    pointers = _run_pointer_jumping(_init_pointers(internal_nodes))

    parent_pointers = pointers.select(
        F.col("node").alias("parent"), F.struct("*").alias("above")
    )
    cycle_nodes = (
        pointers.filter(~F.col("at_root"))
        .select(F.col("ancestor").alias("node"))
        .distinct()
    )
    joined = lookup_join(edges, parent_pointers, ["parent"], ["node"]).join(
        cycle_nodes.withColumn("in_loop", F.lit(True)), "node", "left"
    )
    is_root = F.col("above").isNull()
    reaches_root = F.col("above.at_root")
    state = F.when(is_root | reaches_root, "rooted").when(F.col("in_loop"), "in_loop")
    return joined.select(
        "node",
        state.otherwise("under_loop").alias("state"),
        F.when(is_root, F.col("node"))
        .when(reaches_root, F.col("above.ancestor"))
        .alias("root"),
        F.when(is_root, 0).when(reaches_root, F.col("above.hops") + 1).alias("depth"),
    )


def _init_pointers(edges: DataFrame) -> DataFrame:
    """Point every node at its parent, and every root at itself."""
    nodes = edges.select(F.col("node").alias("parent"), F.col("node").alias("ancestor"))
    is_root = F.col("ancestor").isNull()
    return lookup_join(edges, nodes, ["parent"], ["node"]).select(
        "node",
        F.coalesce("ancestor", "node").alias("ancestor"),
        F.when(is_root, 0).otherwise(1).cast("bigint").alias("hops"),
        is_root.alias("at_root"),
    )


def _run_pointer_jumping(pointers: DataFrame) -> DataFrame:
    """Run pointer jumping until every pointer reaches a root or a cycle.

    While any path to a root is unresolved, each iteration resolves at least one more node. The
    remaining nodes' ancestor set shrinks until it holds exactly the cycle nodes, then stays fixed.
    The algorithm has therefore converged once an iteration changes neither count.
    """
    prev_counts = None
    while True:
        pointers = store(pointers)
        unresolved = pointers.filter(~F.col("at_root"))
        counts = tuple(
            unresolved.agg(F.count("*"), F.count_distinct("ancestor")).first()
        )
        if counts in ((0, 0), prev_counts):
            return pointers
        prev_counts = counts
        next_pointers = pointers.select(
            F.col("node").alias("ancestor"), F.struct("*").alias("next")
        )
        doubled = lookup_join(unresolved, next_pointers, ["ancestor"], ["node"]).select(
            "node", "next.ancestor", F.col("hops") + F.col("next.hops"), "next.at_root"
        )
        pointers = pointers.filter(F.col("at_root")).union(doubled)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the minimum node of its ``component``.

    The minimum nodes themselves are omitted. Each iteration applies the connect, shortcut and alter
    steps of Liu and Tarjan, "Simple Concurrent Connected Components Algorithms" (2019), and never
    increases the edge count.
    """
    while True:
        endpoint_cols = edges.columns
        edges = edges.select(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        )
        edges = store(edges.filter(F.col("high") != F.col("low")).distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _relink_to_parents(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("degree") > 1)).isEmpty()


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its parent, the minimum of its smaller neighbors.

    An edge from a node to its own parent keeps that node, so it ends up pointing at the grandparent.
    """
    parents = edges.groupBy("high").agg(F.min("low"))
    lookups = [
        Lookup(parents.toDF(endpoint, f"{endpoint}_parent"), [endpoint])
        for endpoint in ("high", "low")
    ]
    high = F.col("high")
    low = F.col("low")
    high_parent = F.col("high_parent")
    return star_join(edges, lookups, ["high", "low"]).select(
        F.when(low == high_parent, high).otherwise(high_parent).alias("high"),
        F.coalesce("low_parent", low).alias("low"),
    )
