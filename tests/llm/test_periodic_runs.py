import random
from fractions import Fraction
from hashlib import sha256
from itertools import groupby, permutations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import periodic_runs
from rowferry.llm.common_extensions import (
    DIFFERENCE_COVER,
    PERIOD,
    CommonExtensionIndex,
)
from rowferry.llm.jobs import repeated_runs
from rowferry.llm.periodic_runs import mark_runs, find_runs_in_texts
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_rows

PHRASES = st.tuples(st.lists(st.sampled_from("abA"), max_size=12), st.integers(1, 14))
PERIODIC_WORDS = st.lists(PHRASES, max_size=4).map(
    lambda parts: sum((p * n for p, n in parts), [])
)


def brute_force_runs(
    words: list[str], min_words: int = 24, min_repeats: int = 3
) -> dict:
    """Find and collapse periodic runs by checking every period at every position."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, pairs in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            n_pairs = len(list(pairs))
            run = words[start : start + n_pairs + period] if is_match else []
            meets_min_length = len(run) >= max(min_words, min_repeats * period)
            if meets_min_length and all(
                run[shift:] != run[:-shift] for shift in range(1, period)
            ):
                runs.append({"start": start, "length": len(run), "period": period})
            start += n_pairs
    dropped_positions = {
        run["start"] + i for run in runs for i in range(run["period"], run["length"])
    }
    return {
        "n_words": len(words),
        "runs": sorted(runs, key=lambda run: (run["start"], run["period"])),
        "collapsed": " ".join(
            word for i, word in enumerate(words) if i not in dropped_positions
        ),
    }


def reference_report(words: list[str]) -> tuple:
    result = brute_force_runs(words)
    runs = [tuple(run.values()) for run in result["runs"]]
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    texts = "".join("{},{},{}\n".format(*run) for run in runs), result["collapsed"]
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def fibonacci_word(length: int) -> list[str]:
    previous, current = ["a"], ["a", "b"]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize(
    "symbols",
    [
        [7],
        [0] * 155,
        list(map(ord, fibonacci_word(260))),
        [0, 256] * 70 + [1] + [0, 256] * 50,
    ],
    ids=["one", "constant", "Fibonacci", "broken loop"],
)
def test_index_returns_common_prefix_length_for_every_suffix_pair(symbols):
    pairs = list(permutations(range(len(symbols) + 1), 2))
    actual = CommonExtensionIndex(np.array(symbols)).lengths(*np.array(pairs).T)
    assert actual.tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(PERIODIC_WORDS, min_size=1, max_size=3),
    st.sampled_from([(24, 3), (1, 2), (9, 4)]),
)
def test_runs_match_brute_force(texts, thresholds):
    actual = find_runs_in_texts(
        pa.array([" ".join(words) for words in texts * 2]), *thresholds
    )
    assert actual.to_pylist() == [
        brute_force_runs(words, *thresholds) for words in texts * 2
    ]


def test_batched_search_finds_overlapping_runs(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_POINTS_AT_ONCE", 50)
    words = fibonacci_word(1500)
    assert find_runs_in_texts(pa.array([" ".join(words)]), 24, 3).to_pylist() == [
        brute_force_runs(words)
    ]


@settings(deadline=None, max_examples=150)
@given(PERIODIC_WORDS, st.integers(1, 3), st.sampled_from([(24, 3), (1, 2), (9, 4)]))
def test_skipping_known_runs_does_not_miss_enclosing_or_overlapping_runs(
    words, copies, thresholds
):
    words = words[:80] * copies
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "_POINTS_AT_ONCE", 1)
        actual = find_runs_in_texts(pa.array([" ".join(words)]), *thresholds)
    assert actual.to_pylist() == [brute_force_runs(words, *thresholds)]


def test_long_run_needs_fewer_index_queries_than_words(monkeypatch):
    query_counts = []
    original_lengths = CommonExtensionIndex.lengths

    def count_queries(index, first, second):
        query_counts.append(len(first))
        return original_lengths(index, first, second)

    monkeypatch.setattr(periodic_runs, "_POINTS_AT_ONCE", 1000)
    monkeypatch.setattr(CommonExtensionIndex, "lengths", count_queries)
    (result,) = find_runs_in_texts(pa.array(["again " * 50_000]), 24, 3).to_pylist()
    assert result["runs"] == [{"start": 0, "length": 50_000, "period": 1}]
    assert sum(query_counts) < 50_000


def test_mark_runs_preserves_columns_for_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *["\tgo\x0b" * 24 + "go\xa0on"] * 2, "so on " * 150_000]
    docs = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "'mine' AS runs"
    )
    marked_rows = mark_runs(docs).orderBy("doc_id").toArrow().to_pylist()
    assert {row["row"] for row in marked_rows} == {"mine"}
    expected_collapsed = [
        "",
        "",
        "",
        *EDGE_CASE_TEXTS[3:],
        *["go go\xa0on"] * 2,
        "so on",
    ]
    assert [row["collapsed"] for row in marked_rows] == expected_collapsed
    assert marked_rows[-1]["runs"] == [{"start": 0, "length": 300_000, "period": 2}]
    assert mark_runs(docs.limit(0)).isEmpty()


def test_repeated_runs_job_reports_most_repeated_run(spark, tmp_path):
    rng = random.Random(0)
    tied_runs = [*"ab" * 15, "x", *"cde" * 15]
    texts = [
        [],
        tied_runs,
        fibonacci_word(400),
        *(rng.choices("aaaaab", k=300) for _ in range(20)),
    ]
    documents(spark, list(map(" ".join, texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, *reference_report(words)) for doc_id, words in enumerate(texts)
    ]
    assert sorted(collect_rows(repeated_runs(spark, str(tmp_path)))) == expected
