"""Test the numbering, join, merge, graph and similarity operators against brute-force results."""

from collections import Counter
from dataclasses import asdict
from itertools import groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from rowferry.operators.frames import collect_bounded
from rowferry.operators.graphs import connected_components, find_roots
from rowferry.operators.joins import lookup_join
from rowferry.operators.merge import upsert
from rowferry.operators.numbering import NumberedTable, number_rows, rank_within
from rowferry.operators.similarity import find_similar_pairs
from tests.support import assert_scalable_plan, collect_rows


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def wide_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def test_row_numbers_are_contiguous_across_partitions(wide_spark):
    df = wide_spark.range(5000).withColumn("mixed", F.xxhash64("id"))
    numbered_df = number_rows(df, [F.desc("mixed")])
    actual = sorted(collect_rows(numbered_df.select("mixed", "row_no")), reverse=True)
    assert [row_no for _, row_no in actual] == list(range(5000))
    assert max_partition_rows(numbered_df) < 1000


def test_read_range_prunes_files_outside_range(wide_spark, out):
    wide_spark.conf.set("spark.sql.files.maxRecordsPerFile", "40")
    written_table = NumberedTable.write(
        wide_spark.range(1000).orderBy(F.desc("id")), out
    )
    table = NumberedTable(**asdict(written_table))
    range_df = table.read_range(wide_spark, 480, 560)
    assert sorted(collect_rows(range_df.select("row_no", "id"))) == [
        (n, 999 - n) for n in range(480, 560)
    ]
    assert len(range_df.inputFiles()) < len(table.files) / 3
    assert table.n_rows == 1000


@pytest.mark.parametrize("bits", [12, 23, 62])
def test_ranks_restart_in_each_group(strict_spark, bits):
    rng = Random(bits)
    limit = 2**bits
    positions = {
        rng.randrange(-limit, limit) >> rng.randrange(bits) for _ in range(900)
    }
    rows = sorted((rng.choice("aaabc"), position) for position in positions)
    df = strict_spark.createDataFrame(rows, "key string, pos bigint")
    expected = [
        (*row, rank)
        for _, group in groupby(rows, lambda r: r[0])
        for rank, row in enumerate(group)
    ]
    ranked_df = rank_within(df, ["key"], "pos", "rank")
    assert sorted(collect_rows(ranked_df.select("key", "pos", "rank"))) == expected


def test_ranking_splits_skewed_group_across_partitions(wide_spark):
    df = wide_spark.range(6000).selectExpr("'hot' AS key", "id * 65536 AS p")
    assert (
        max_partition_rows(rank_within(df, ["key"], "p", "rank").filter("rank >= 0"))
        < 1000
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_distributes_skewed_and_null_keys_without_changing_results(
    wide_spark, how
):
    bucket = F.col("id") % 3
    join_key = F.when(bucket == 0, 7).when(bucket == 1, F.col("id"))
    df = wide_spark.range(9000).withColumn("key", join_key)
    lookup_df = wide_spark.range(0, 9000, 7).groupBy(F.col("id").alias("key")).count()
    joined_df = lookup_join(df, lookup_df, ["key"], ["id"], how)
    assert Counter(collect_rows(joined_df)) == Counter(
        collect_rows(df.join(lookup_df, "key", how))
    )
    assert max_partition_rows(joined_df) < 1500


def test_skewed_key_matches_lookup_key_of_wider_type(wide_spark):
    df = wide_spark.range(500).withColumn("key", (F.col("id") % 2).cast("int"))
    lookup_df = wide_spark.range(2).toDF("key")
    assert lookup_join(df, lookup_df, ["key"], ["id"], "inner").count() == 500


def test_lookup_join_handles_empty_input(wide_spark):
    assert lookup_join(
        wide_spark.range(0), wide_spark.range(5), ["id"], ["id"]
    ).isEmpty()


def test_upsert_replaces_whole_rows_and_deletes_nothing(spark):
    target_df = spark.createDataFrame([(1, "a"), (2, "b")], "key int, value string")
    incoming_df = spark.createDataFrame([(2, None), (3, "c")], target_df.schema)
    merged_df = upsert(target_df, incoming_df, ["key"])
    assert sorted(collect_rows(merged_df)) == [
        (1, "a", "kept"),
        (2, None, "updated"),
        (3, "c", "created"),
    ]
    remerged_df = upsert(merged_df, incoming_df, ["key"])
    assert sorted(collect_rows(remerged_df)) == [
        (1, "a", "kept"),
        (2, None, "updated"),
        (3, "c", "updated"),
    ]


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rules")) == 3
    with pytest.raises(ValueError, match="more than 3 rules"):
        collect_bounded(spark.range(4), 3, "rules")


def test_find_roots_handles_long_chains_cycles_and_cycle_descendants(spark):
    chain = [(0, -1), *((n, n - 1) for n in range(1, 70))]
    cycle = [(100 + n, 100 + (n + 1) % 13) for n in range(13)]
    cycle_descendants = [(200, 105), *((n, n - 1) for n in range(201, 340))]
    isolated = [(400, 400), (401, None)]
    edges_df = spark.createDataFrame(
        [*chain, *cycle, *cycle_descendants, *isolated], ["node", "parent"]
    )
    assert sorted(collect_rows(find_roots(edges_df))) == [
        *((n, "rooted", 0, n) for n, _ in chain),
        *((n, "in_loop", None, None) for n, _ in cycle),
        *((n, "under_loop", None, None) for n, _ in cycle_descendants),
        (400, "in_loop", None, None),
        (401, "rooted", 401, 0),
    ]


def test_connected_components_on_shuffled_path_and_random_edges(spark):
    rng = Random(5)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *(rng.choices(range(200, 400), k=2) for _ in range(110)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node > min(members)
    )
    assert (
        sorted(collect_rows(connected_components(spark.createDataFrame(edges))))
        == expected
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize(
    ("max_distance", "max_block"), [(1, 1000), (2, 1000), (2, 3), (3, 1000)]
)
def test_find_similar_pairs_matches_brute_force(spark, max_distance, max_block):
    rng = Random(max_block)

    def generate_texts() -> set[str]:
        words = ("".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(200))
        return {rng.choice(["{}", "grand{}", "{}hotel"]).format(word) for word in words}

    text_sets = generate_texts(), generate_texts()
    left_df, right_df = (
        spark.createDataFrame(zip(texts), "text string") for texts in text_sets
    )
    scored_pairs = ((a, b, edit_distance(a, b)) for a, b in product(*text_sets))
    pairs_df = find_similar_pairs(left_df, right_df, max_distance, max_block)
    assert_scalable_plan(pairs_df)
    assert sorted(collect_rows(pairs_df)) == sorted(
        pair for pair in scored_pairs if pair[2] <= max_distance
    )
