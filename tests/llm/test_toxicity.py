"""The abuse in these texts is made up for the tests, in part in an invented language."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowferry.llm.jobs import is_held_out, read_table, toxicity_scores
from rowferry.llm.label_model import LabelModel
from rowferry.llm.sparse_logistic import fit_logistic
from rowferry.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from rowferry.llm.voters import (
    BUILT_IN_VOTERS,
    TokenizedTexts,
    hash_terms,
    compute_votes,
)
from rowferry.storage import store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import evaluate, collect_rows


def corpus(toxic_lexicons: list[list[str]], n_texts: int = 1200) -> list[str]:
    """Generate random texts, adding three words from one of the lexicons to every eighth text."""
    rng, texts = random.Random(0), []
    for i in range(n_texts):
        words = random_words(rng, rng.randint(20, 150))
        words += rng.choices(rng.choice(toxic_lexicons), k=3) if i % 8 == 0 else []
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.2
    rates = np.array(
        [[0.02, 0.05, 0.01, 0.03, 0.02, 0.1], [0.8, 0.7, 0.5, 0.6, 0.9, 0.3]]
    )
    votes = rng.random((len(true_labels), 6)) < rates[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, -1], votes[:, -1]])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(vote_patterns, counts, np.full(len(counts), np.nan))

    assert model.firing_rates[:, :6] == pytest.approx(rates, abs=0.08)
    assert (
        model.correlations[:, 5, 7].min()
        > 0.95
        > 0.1
        > abs(model.correlations[:, 0, 1]).max()
    )
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.97
    correlated_votes_only = np.array([[False] * 5 + [True] * 3])
    assert model.posterior(correlated_votes_only) < 0.1


def test_voters_match_whole_words_case_insensitively():
    texts = TokenizedTexts(
        pa.array(["You’re an “IDIOT”!", "an oxymoron in a scrapbook", None, "shut up"])
    )
    fired = [
        {voter.name for voter, vote in zip(BUILT_IN_VOTERS, votes) if vote}
        for votes in compute_votes(BUILT_IN_VOTERS, texts)
    ]
    assert fired == [
        {"insults", "dense abuse", "name calling"},
        set(),
        set(),
        {"dismissal"},
    ]
    counts = np.column_stack(texts.counts(hash_terms(["an", "oxy*"])))
    assert counts.tolist() == [[0, 0, 1], [1, 0, 1], [1, 1, 1]]


@pytest.mark.parametrize("sieve_bits", [1, 16])
def test_term_counts_match_brute_force_for_any_prefilter_size(monkeypatch, sieve_bits):
    def matches_term(term: str, word: str) -> bool:
        return re.fullmatch(term.replace("*", ".+"), word) is not None

    monkeypatch.setattr("rowferry.llm.voters._SIEVE_BITS", sieve_bits)
    rng = random.Random(0)
    terms = ["bab*", "a", "abab", "aba*", "abab*", "never"]
    doc_words = [
        ["".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(n)]
        for n in range(30)
    ]
    texts = TokenizedTexts(pa.array([*map(" ".join, doc_words), None]))
    hashes = hash_terms(terms)

    expected_counts = Counter(
        (doc_idx, term_idx)
        for doc_idx, words in enumerate(doc_words)
        for word in words
        for term_idx, term in enumerate(terms)
        if matches_term(term, word)
    )
    expected_hits = [
        sum(any(matches_term(term, word) for term in terms) for word in words)
        for words in doc_words
    ]
    assert {
        (doc_idx, term_idx): n for doc_idx, term_idx, n in zip(*texts.counts(hashes))
    } == expected_counts
    assert texts.hits(hashes).tolist() == [*expected_hits, 0]
    assert not texts.hits(hashes[:0]).any()


def test_weakly_supervised_classifier_follows_voters_and_learns_new_words(spark):
    model = fit_toxicity(
        documents(spark, corpus([["idiot", "stupid", "scum", "grolf"]]))
    )
    texts = [
        "what a stupid idiot",
        "shut up, you shitty bastard",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    scored = sorted(
        collect_rows(
            score_toxicity(docs_df, model).select("doc_id", "score", "predicted")
        )
    )
    assert all(0 < score < 1 for _, score, _ in scored)
    assert [predicted for *_, predicted in scored] == [1, 1] + [0] * 2 * len(
        EDGE_CASE_TEXTS
    )
    assert sorted(collect_rows(drop_toxic(docs_df, model))) == collect_rows(docs_df)[2:]
    new_word_score, neutral_score = evaluate(
        spark, model.score, ["grolf " * 30, "kalo " * 30]
    )
    assert new_word_score > 20 * neutral_score


def test_learns_foreign_toxic_words_from_partial_labels(strict_spark):
    foreign_words = [f"brux{suffix}" for suffix in ("a", "ek", "ilo", "on", "ut", "ys")]
    texts = corpus([["moron", "pathetic", "trash"], foreign_words])
    rows = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(500)]
    rows += [(None, 1), (1, None), (0, 0)]
    labels_df = strict_spark.createDataFrame(rows, "doc_id bigint, toxic int")
    docs_df = documents(strict_spark, texts)
    held_out_df = score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).filter(
        "doc_id >= 500"
    )
    assert held_out_df.filter("predicted != int(doc_id % 8 = 0)").count() <= 3


def test_job_meets_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    true_positives = F.sum(F.col("predicted") * F.col("toxic"))
    metrics_df = scored_df.filter("held_out").agg(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    )
    precision, recall = metrics_df.first()
    assert precision > 0.95 and recall > 0.9


def test_learns_large_toxic_vocabulary_and_matches_reference_scores(spark):
    rng = random.Random(1)
    toxic_words = ["".join(rng.choices("bcdfgjqwxyé", k=7)) for _ in range(600)]
    texts = corpus([toxic_words], 16_000)
    docs_df = documents(spark, texts)
    labels_df = spark.range(9000).toDF("doc_id")
    model = fit_toxicity(
        docs_df, labels_df.withColumn("toxic", F.expr("int(doc_id % 8 = 0)"))
    )
    scores = dict(
        collect_rows(score_toxicity(docs_df, model).select("doc_id", "score"))
    )
    flagged = Counter(
        doc_id % 8 == 0 for doc_id in range(9000, 16_000) if scores[doc_id] >= 0.3
    )
    assert flagged[True] >= 0.95 * 7000 / 8 and flagged[False] <= 5

    intercept, vote_weight, *term_weights = model.classifier.weights
    weights = dict(zip(model.classifier.terms, term_weights))
    assert len(weights) > 2000
    for doc_id, text in enumerate(texts[:40]):
        words = re.findall(r"\w+", text)
        term_counts = Counter(
            words + [f"{w[:n]}*" for w in words for n in range(3, min(len(w), 9))]
        )
        features = (
            math.sqrt(100 * n / max(len(words), 100)) for n in term_counts.values()
        )
        margin = sum(
            weights.get(term, 0) * x
            for term, x in zip(hash_terms(list(term_counts)), features)
        )
        margin += (
            intercept
            + vote_weight
            * compute_votes(BUILT_IN_VOTERS, TokenizedTexts(pa.array([text]))).sum()
        )
        assert scores[doc_id] == pytest.approx(1 / (1 + math.exp(-margin)))


def test_logistic_regression_matches_newtons_method_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    features = rng.random((300, 6)) * (rng.random((300, 6)) < 0.4)
    labels = (features @ [3, -2, 0, 1, 5, -4] > rng.logistic(size=300)).astype(float)
    newton_weights = np.zeros(6)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ newton_weights))
        hessian = features.T * probs * (1 - probs) @ features + np.eye(6)
        newton_weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + newton_weights
        )

    examples = zip(features, labels.tolist())
    sparse_rows = [
        (row.nonzero()[0].tolist(), row[row > 0].tolist(), 1, label)
        for row, label in examples
    ]
    schema = "columns array<bigint>, values array<double>, n bigint, hits double"
    dfs = (
        store(spark.createDataFrame(sparse_rows, schema).repartition(n)) for n in (1, 3)
    )
    single_partition_fit, multi_partition_fit = (
        fit_logistic(df, np.zeros(6), np.ones(6)).tolist() for df in dfs
    )
    assert (
        single_partition_fit
        == multi_partition_fit
        == pytest.approx(newton_weights.tolist(), abs=0.15)
    )


def test_two_voter_posterior_matches_bayes_rule():
    vote_patterns = np.array(
        [[False, False], [False, True], [True, False], [True, True]]
    )
    n_clean = np.array([9000, 600, 300, 100])
    n_toxic = np.array([100, 200, 300, 900])
    labels = np.repeat([0.0, 1.0], 4)
    model = LabelModel.fit(
        np.vstack([vote_patterns, vote_patterns]), np.append(n_clean, n_toxic), labels
    )
    assert model.posterior(vote_patterns) == pytest.approx(
        n_toxic / (n_clean + n_toxic), abs=0.002
    )


def test_held_out_labels_do_not_leak_into_scores(spark, generated_dir, tmp_path):
    flipped = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_table(spark, generated_dir, "labels").withColumn("toxic", flipped)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{generated_dir}/documents.parquet")
    baseline_df, flipped_df = (
        toxicity_scores(spark, data_dir) for data_dir in (generated_dir, str(tmp_path))
    )
    assert sorted(collect_rows(baseline_df)) == sorted(collect_rows(flipped_df))


def test_positive_only_labels_do_not_cause_false_positives(spark):
    docs_df = documents(spark, corpus([["moron", "pathetic", "trash"]]))
    labels_df = spark.range(0, 400, 8).selectExpr("id AS doc_id", "1 AS toxic")
    model = fit_toxicity(docs_df, labels_df)
    assert (
        score_toxicity(docs_df, model)
        .filter("predicted != int(doc_id % 8 = 0)")
        .isEmpty()
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()
