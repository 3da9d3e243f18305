import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowferry.llm import near_duplicates, tiles
from rowferry.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from rowferry.llm.odd_sketches import Likeness
from rowferry.storage import store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    lowered_words,
    with_conflicting_columns,
)
from tests.support import collect_rows


def brute_force_clusters(texts: list[str | None], length: int) -> list[tuple]:
    sets = [
        {
            tuple(words[at : at + length])
            for at in range(max(len(words) - length + 1, 1))
        }
        - {()}
        for words in map(lowered_words, texts)
    ]
    labels = list(range(len(texts)))
    for one, other in combinations(range(len(texts)), 2):
        shared = len(sets[one] & sets[other])
        if shared and 100 * shared >= 80 * (len(sets[one]) + len(sets[other]) - shared):
            low, high = sorted((labels[one], labels[other]))
            labels = [low if label == high else label for label in labels]
    return [(at, len(sets[at]), label, at == label) for at, label in enumerate(labels)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for place in rng.sample(range(len(words)), n_edits):
        words[place] = f"edit{rng.random()}"
    return words


@pytest.mark.parametrize("length", [2, 5])
def test_groups_equal_those_of_comparing_all_pairs(strict_spark, length):
    rng = random.Random(length)
    base, link = random_words(rng, 120), random_words(rng, 120)
    cloud = [
        apply_random_edits(rng, base, rng.randint(0, 24 // length)) for _ in range(200)
    ]
    chain = [link := apply_random_edits(rng, link, 10 // length) for _ in range(25)]
    strangers = [base[:60] + random_words(rng, 25) for _ in range(60)]
    exactly_at_threshold = [
        [f"w{n}" for n in range(size + length - 1)] for size in (4, 5)
    ]
    texts = [
        " ".join(words) for words in cloud + chain + strangers + exactly_at_threshold
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        texts[0].upper(),
        *[texts[1]] * 40,
    ]
    rng.shuffle(texts)

    session = strict_spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    groups = near_duplicate_groups(
        documents(session, texts), Likeness(length), block_rows=20
    )
    assert sorted(collect_rows(groups)) == brute_force_clusters(texts, length)


def template_pages(n_pages: int, own_words: range) -> list[str]:
    rng = random.Random(n_pages)
    head = random_words(random.Random(0), 60)
    foot = random_words(random.Random(1), 60)
    bodies = (random_words(rng, rng.choice(own_words)) for _ in range(n_pages))
    return [" ".join([*head, *body, *foot]) for body in bodies]


def test_template_pages_cost_work_in_proportion_and_lose_no_link(spark, monkeypatch):
    compared = []

    def counting(step):
        def count_rows(rows, likeness):
            rows = store(rows)
            compared[-1] += rows.count()
            return step(rows, likeness)

        return count_rows

    for step in (tiles.screen, tiles.confirm):
        monkeypatch.setattr(near_duplicates, step.__name__, counting(step))
    for n_pages in (300, 1200):
        # No two pages are near copies, but the bare template is one of each short page.
        texts = template_pages(n_pages, range(18, 40)) + template_pages(1, range(1))
        compared.append(0)
        groups = near_duplicate_groups(
            documents(spark, texts), Likeness(2), block_rows=20
        )
        assert sorted(collect_rows(groups)) == brute_force_clusters(texts, 2)
        assert 0.3 < groups.filter("kept").count() / n_pages < 0.7
    assert compared[1] <= 5 * compared[0]


def test_a_hot_id_with_many_texts_and_repeats_is_one_document(strict_spark):
    texts = template_pages(150, range(30, 40))
    rows = [(5, text) for text in texts[1:]] + [(5, texts[1])] * 300
    rows += [(2, texts[0]), (3, f"{texts[7]} and more"), (9, f"{texts[8]} and more")]
    docs = strict_spark.createDataFrame(rows, "doc_id bigint, text string")
    groups = (
        near_duplicate_groups(docs, block_rows=20)
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert sorted(collect_rows(groups)) == [
        (2, 2, 1),
        (3, 3, 1),
        (5, 3, 449),
        (9, 3, 1),
    ]


class MemoryLimitedSimilarity(Likeness):
    def shingle_sets(self, texts: pa.Array):
        # A slice keeps the buffers of its whole batch alive.
        if (held := texts.get_total_buffer_size()) > 3 << 20:
            raise MemoryError(f"a task holds {held} bytes of text in one batch")
        return super().shingle_sets(texts)


def test_long_texts_are_signed_and_confirmed_a_few_at_a_time(spark):
    originals = [
        " ".join(f"{n}-{at}-{'x' * 90}" for at in range(400)) for n in range(100)
    ]
    texts = [text + ending for text in originals for ending in ("", " and more")]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    groups = near_duplicate_groups(
        documents(session, texts).coalesce(1), MemoryLimitedSimilarity()
    )
    assert sorted(collect_rows(groups)) == brute_force_clusters(texts, 5)


def test_dropping_does_not_sort_the_texts(strict_spark):
    kept = drop_near_duplicates(documents(strict_spark, ["a b", "A b", "c"]))
    assert sorted(collect_rows(kept)) == [(0, "a b"), (2, "c")]
    assert "Sort" not in kept._jdf.queryExecution().executedPlan().toString()


def test_an_empty_table_has_no_groups(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_dropping_keeps_columns_and_one_of_repeated_rows(strict_spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A  b"),
        (None, "a b"),
        (5, None),
        (6, None),
        (7, "c"),
    ]
    rows += [(7, "another text under the same id")]
    docs = with_conflicting_columns(
        strict_spark.createDataFrame(rows, "doc_id int, text string")
    )
    kept = drop_near_duplicates(docs)
    assert kept.dtypes == docs.dtypes
    assert sorted(str(row[0]) for row in collect_rows(kept)) == [
        "3",
        "5",
        "6",
        "7",
        "7",
        "None",
    ]


@pytest.mark.parametrize("n_own", [0, 5, 50])
def test_a_sketch_is_nearly_as_precise_as_the_samples_folded_into_it(n_own):
    likeness = Likeness(shingle_words=1)
    similarity = 400 / (400 + 2 * n_own)
    errors = []
    for trial in range(1000):
        shared = [f"{trial}-{n}" for n in range(400)]
        pair = [
            " ".join(shared + [f"{side}{trial}-{n}" for n in range(n_own)])
            for side in "ab"
        ]
        sketches = likeness.sign(likeness.shingle_sets(pa.array(pair))).sketches
        errors.append(likeness.estimate(*sketches) - similarity)
    sampling_error = np.sqrt(similarity * (1 - similarity) / likeness.n_samples)
    assert np.sqrt(np.mean(np.square(errors))) <= 1.15 * sampling_error
