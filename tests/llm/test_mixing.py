import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowferry.llm.jobs import SOURCE_WEIGHTS, read_table, source_mix
from rowferry.llm.mixing import (
    count_words,
    cyclic_weights,
    mix_sources,
    plan_mix,
    prose_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import evaluate, collect_rows

SCHEMA = "doc_id bigint, source string, text string"


def test_weights_are_assigned_round_robin_by_code_point_with_nulls_last(spark):
    docs = spark.createDataFrame(
        [(0, s, "") for s in [None, "b", "B", "é", "a", "a"]], SCHEMA
    )
    weights = dict(collect_rows(cyclic_weights(docs, [5, 2, 1])))
    assert weights == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_excess_share_of_capped_sources_is_redistributed_and_targets_are_met(
    strict_spark,
):
    # Source "a" is capped at 30 of the 10,000 words. Redistributing its excess also caps "b", at 2,400.
    source_specs = {"a": (2, 5), "b": (80, 10), "c": (3000, 3), None: (19, 10)}
    rows = [
        (source, "w " * n_words)
        for source, (n, n_words) in source_specs.items()
        for _ in range(n)
    ]
    docs = strict_spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], SCHEMA
    )
    weights = [("a", 5.0), ("b", 2.0), ("c", 2.9), (None, 0.1), ("absent", 9.0)]
    plan_df = plan_mix(
        docs, strict_spark.createDataFrame(weights, "source string, weight double")
    )
    assert not uses_python_workers(plan_df)

    plan_rows = plan_df.toArrow().to_pylist()
    for source, target in {
        "a": 30,
        "b": 2400,
        "c": 7570 * 29 / 30,
        None: 7570 / 30,
    }.items():
        source_rows = [row for row in plan_rows if row["source"] == source]
        n_docs, n_words = source_specs[source]
        assert {row["source_size"] for row in source_rows} == {n_docs * n_words}
        assert source_rows[0]["target"] == pytest.approx(target)
        assert (
            abs(sum(row["copies"] * row["size"] for row in source_rows) - target)
            <= n_words / 2
        )
        epochs = target // (n_docs * n_words)
        assert {row["copies"] for row in source_rows} <= {epochs, min(epochs + 1, 3)}


def test_copy_counts_match_reference_weighted_sampling(spark):
    rng = random.Random(1)
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    rows = [
        (
            doc_id,
            rng.choice("abbcc"),
            rng.randint(1, 90),
            rng.uniform(0.1, 1),
            rng.random(),
        )
        for doc_id in range(3000)
    ]
    total_size = sum(row[2] for row in rows)
    expected = {}
    for source, weight in weights.items():
        ranked_rows = sorted(
            (-math.log(u) / q, size, i) for i, s, size, q, u in rows if s == source
        )
        epochs, remaining = divmod(
            weight * total_size, sum(size for _, size, _ in ranked_rows)
        )
        for _, size, doc_id in ranked_rows:
            expected[doc_id], remaining = (
                epochs + (size / 2 < remaining),
                remaining - size,
            )

    docs = spark.createDataFrame(rows, ["doc_id", "source", "n", "q", "u"])
    weights_df = spark.createDataFrame(list(weights.items()), ["source", "weight"])
    plan_df = plan_mix(
        docs, weights_df, size=F.col("n"), quality=F.col("q"), draw=F.col("u")
    )
    assert dict(collect_rows(plan_df.select("doc_id", "copies"))) == expected


def test_empty_input_returns_empty_mix(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs, cyclic_weights(docs, [1])).isEmpty()


def test_sampling_is_proportional_to_quality_and_deterministic(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'s' AS source", "'w' AS text"
    )
    options = {
        "quality": F.get(F.lit([1.0, 4.0, float("nan")]), docs.doc_id % 3),
        "budget": 1000,
    }
    mixes = [
        sorted(collect_rows(mix_sources(df, cyclic_weights(docs, [1]), **options)))
        for df in (docs, docs.repartition(3))
    ]
    assert mixes[0] == mixes[1]
    counts_by_quality = Counter(doc_id % 3 for doc_id, _, _ in mixes[0])
    assert counts_by_quality.total() == 1000 and counts_by_quality[2] == 0
    assert 3.2 < counts_by_quality[1] / counts_by_quality[0] < 4.8


def test_heavily_duplicated_rows_are_sampled_only_up_to_target(strict_spark):
    rows = [(None, "a", "w w", note % 7) for note in range(3000)] + [
        (1, "b", "w", 0)
    ] * 40
    docs = strict_spark.createDataFrame(rows, f"{SCHEMA}, note int")
    weights_df = cyclic_weights(docs, [49, 1])
    plans = [
        plan_mix(df, weights_df, budget=2500) for df in (docs, docs.repartition(3))
    ]
    assert not uses_python_workers(plans[0])
    first, second = (
        Counter(collect_rows(plan.select("source", "copies", "note"))) for plan in plans
    )
    assert first == second
    counts_by_copies = Counter(
        (source, copies) for source, copies, _ in first.elements()
    )
    assert counts_by_copies == {
        ("a", 1): 1225,
        ("a", 0): 1775,
        ("b", 2): 10,
        ("b", 1): 30,
    }


def test_mix_preserves_columns_of_edge_case_rows_and_drops_empty_texts(spark):
    rng = random.Random(0)
    rows = [(rng.choice([None, 1]), None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    mixed_df = mix_sources(docs, cyclic_weights(docs, [5, 2, 1]))
    assert mixed_df.dtypes == docs.dtypes
    non_empty_rows = (row for row in collect_rows(docs) if (row[2] or "").strip())
    assert Counter(collect_rows(mixed_df)) == Counter(non_empty_rows)


def test_plan_from_stored_metrics_matches_plan_from_texts(spark, generated_dir):
    docs = read_table(spark, generated_dir, "documents")
    text_plan_df = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), seed=7)
    plans = (text_plan_df, source_mix(spark, generated_dir, seed=7))
    first, second = (
        sorted(collect_rows(plan.select("doc_id", "size", "copies"))) for plan in plans
    )
    assert first == second


def test_word_counts_and_quality_scores(spark):
    assert evaluate(spark, count_words, [None, " ", "a\x0bb\xa0c\r\nd"]) == [0, 0, 3]
    assert evaluate(spark, prose_quality, ["ab", "a\na", "a1", ""]) == [
        1,
        0.5,
        0.5,
        None,
    ]
