import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowferry.llm import decontamination
from rowferry.llm.decontamination import drop_contaminated, mark_contamination
from rowferry.llm.winnowing import FingerprintIndex, compute_fingerprints
from rowferry.llm.words import NOT_ALPHANUMERIC, hash_words
from rowferry.operators.joins import star_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    lowered_words,
    with_conflicting_columns,
)
from tests.support import collect_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
parametrize_join_strategies = pytest.mark.parametrize(
    "limit", [1 << 20, -1], ids=["in scan", "by shuffle"]
)


def matched_word_positions(text: str | None, item: str | None, window: int) -> set[int]:
    words = lowered_words(text, WORD_PATTERN)
    item_words = lowered_words(item, WORD_PATTERN)
    n = min(window, len(item_words))
    item_ngrams = {
        tuple(item_words[pos : pos + n]) for pos in range(len(item_words) - n + 1)
    }
    starts = (
        pos for pos in range(len(words)) if tuple(words[pos : pos + n]) in item_ngrams
    )
    return {pos for start in starts for pos in range(start, start + n)}


def hash_texts(texts: list[str]):
    return hash_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)


repetitive_texts = st.lists(
    st.lists(st.sampled_from("aab"), max_size=25).map(" ".join), max_size=4
)


@settings(deadline=None, max_examples=300)
@given(repetitive_texts, repetitive_texts, st.integers(1, 13))
def test_winnowing_finds_every_shared_window(texts, items, window):
    spans = FingerprintIndex.build(hash_texts(items), window).shared_spans(
        hash_texts(texts)
    )
    actual = [
        (text_idx, item_idx, pos)
        for text_idx, item_idx, start, end in spans
        for pos in range(start, end)
    ]
    assert actual == [
        (text_idx, item_idx, pos)
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        for pos in sorted(matched_word_positions(text, item, window))
    ]


def test_fingerprint_density_is_about_two_sevenths():
    words = hash_texts([" ".join(random_words(random.Random(0), 7000))])
    assert 1800 < len(compute_fingerprints(words, 13)[0]) < 2200


@parametrize_join_strategies
def test_mark_contamination_matches_brute_force(strict_spark, limit):
    rng = random.Random(1)
    passages = [random_words(rng, n) for n in (1, 3, 12, 13, 14, 40, 40)]
    items = [(10 - i, ", ".join(words)) for i, words in enumerate(passages)]
    items += [
        (4, " ".join(passages[5][20:])),
        (None, "no id at all"),
        (1, None),
        (2, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "No ID at-all",
        " ".join(passages[3] * 3),
        " ".join(passages[3][:12]),
    ]
    texts += [" ".join(passages[3] + ["pad"] * n) for n in (247, 248)]
    for _ in range(60):
        excerpts = (
            rng.choice(passages)[rng.randint(0, 2) : rng.randint(10, 40)]
            for _ in range(3)
        )
        texts.append(
            "\n".join(
                " ".join(random_words(rng, 40) + excerpt).title()
                for excerpt in excerpts
            )
        )

    expected = []
    for doc_id, text in enumerate(texts):
        hits = [
            (item_id, matched_word_positions(text, item, 13)) for item_id, item in items
        ]
        n_words = len(lowered_words(text, WORD_PATTERN))
        n_hit = len(set().union(*(h for _, h in hits)))
        item_ids = sorted(
            {item_id for item_id, positions in hits if positions} - {None}
        )
        expected.append(
            (doc_id, item_ids, n_words, n_hit, 0 < n_hit and 20 * n_hit >= n_words)
        )

    benchmark = strict_spark.createDataFrame(
        items + items[:2], "item_id bigint, text string"
    )
    docs = documents(strict_spark, texts)
    marked = mark_contamination(docs, benchmark, max_broadcast_bytes=limit)
    assert sorted(collect_rows(marked.drop("text", "spans"))) == expected


def test_skewed_item_matches_are_distributed_across_partitions(
    strict_spark, monkeypatch
):
    rng = random.Random(2)
    question = random_words(rng, 15)
    texts = [" ".join(random_words(rng, 5) + question) for _ in range(600)]
    items = [(7, " ".join(question))]
    benchmark = strict_spark.createDataFrame(items, "item_id bigint, text string")
    rows_per_partition = []

    def star_join_spy(*args):
        hits = star_join(*args)
        rows_per_partition.extend(
            n for _, n in hits.groupBy(F.spark_partition_id()).count().collect()
        )
        return hits

    monkeypatch.setattr(decontamination, "star_join", star_join_spy)
    marked = mark_contamination(
        documents(strict_spark, texts), benchmark, max_broadcast_bytes=0
    )
    assert collect_rows(marked.select("item_ids", "n_hit")) == [([7], 15)] * 600
    assert sum(rows_per_partition) == 600 and max(rows_per_partition) < 300


@parametrize_join_strategies
def test_empty_benchmark_drops_no_rows(spark, limit):
    docs = with_conflicting_columns(documents(spark, ["a", "a", None]))
    benchmark = spark.createDataFrame([], "item_id string, text string")
    clean_docs = drop_contaminated(docs, benchmark, max_broadcast_bytes=limit)
    assert sorted(collect_rows(clean_docs)) == collect_rows(docs)


@pytest.mark.parametrize("limit", [16 << 20, 0], ids=["in the scan", "shuffled"])
def test_preserves_map_column_with_skewed_text(strict_spark, limit):
    docs = documents(strict_spark, ["the question"] * 40 + ["other"])
    docs = docs.withColumn("tags", F.create_map(F.lit("id"), "doc_id"))
    items = strict_spark.createDataFrame(
        [(1, "The question?")], "item_id bigint, text string"
    )
    clean_docs = drop_contaminated(docs, items, max_broadcast_bytes=limit)
    assert collect_rows(clean_docs) == [(40, "other", [("id", 40)])]
    assert drop_contaminated(docs.limit(0), items, max_broadcast_bytes=limit).isEmpty()
