"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", 2016).

1. Built-in lexicons and patterns are combined with lexicons mined from any available labels.
2. Each voter (labelling function) is applied to every document. A label model estimates voter
   accuracies and correlations from the vote counts over the whole corpus.
3. Its posterior labels train a logistic regression on hashed words, stems and the built-in votes,
   which generalizes to abuse that no voter detects.

Every term is a candidate feature. Grafting (Perkins, Lacker and Theiler, 2003) keeps the model
sparse: Spark aggregates the gradient for all terms, and every term with a statistically significant
gradient joins the active set, with no top-k cutoff.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import column
from rowferry.llm.label_model import LabelModel
from rowferry.llm.rows import bounded_sample, pack, releasing_shuffles, unpack
from rowferry.llm.sparse_logistic import fit_logistic, quantize, logistic
from rowferry.llm.voters import (
    BUILT_IN_VOTERS,
    LexiconVoter,
    TokenizedTexts,
    Voter,
    compute_votes,
)
from rowferry.llm.words import (
    WHITE_SPACE,
    hash_ngrams,
    hash_words,
    text_chunks,
    text_slices,
)
from rowferry.storage import scratch_tables, store

log = logging.getLogger(__name__)

# One row is collected per vote pattern, so this bounds the result size on the driver.
MAX_VOTERS = 20

# The model is sent to every task. Exceeding this limit raises an error instead of dropping terms.
MAX_TERMS = 4_000_000

_DEDUP_SHINGLE_WORDS = 5

# Minimum likelihood ratio for a term's texts under their observed versus predicted toxic rate.
_MIN_ODDS = 300

# Rarer terms only become significant once the model accounts for the most obvious abuse.
_GRAFTING_ROUNDS = 2

# Weight vector indices of the intercept, the positive vote count and the first term.
_INTERCEPT, _VOTES, _FIRST_TERM = range(3)


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on the positive vote count and hashed term frequencies.

    Each term feature is the square root of the term's occurrences per hundred words.
    """

    voters: Sequence[Voter]
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def constant(cls, probability: float) -> Classifier:
        """Create a classifier that predicts the same probability for every text."""
        with np.errstate(divide="ignore"):
            intercept = np.log(probability) - np.log1p(-probability)
        return cls((), np.zeros(0, np.int64), np.array([intercept, 0]))

    def term_features(
        self, texts: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term features as (text indices, weight indices, values)."""
        text_indices, term_indices, counts = texts.counts(self.terms)
        rates = 100 * counts / np.maximum(texts.n_words, 100)[text_indices]
        return text_indices, term_indices + _FIRST_TERM, np.sqrt(rates)

    def n_votes(self, texts: TokenizedTexts) -> np.ndarray:
        """Count the positive votes for each text."""
        return sum(
            (voter.fires(texts) for voter in self.voters), np.zeros(len(texts.raw))
        )

    def chances(self, texts: TokenizedTexts) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        text_indices, weight_indices, values = self.term_features(texts)
        term_logits = np.bincount(
            text_indices, values * self.weights[weight_indices], len(texts.raw)
        )
        vote_logits = self.weights[_VOTES] * self.n_votes(texts)
        return logistic(self.weights[_INTERCEPT] + vote_logits + term_logits)


@dataclass(frozen=True)
class ToxicityModel:
    """A text-only linear classifier and the label model that generated its training labels."""

    label_model: LabelModel
    classifier: Classifier

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null text is scored as empty."""

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_chunks(batches):
                yield pa.array(self.classifier.chances(TokenizedTexts(texts)))

        # Spark would inline a deterministic UDF into each filter on its result and re-evaluate it.
        return score.asNondeterministic()(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    voters: Sequence[Voter] = BUILT_IN_VOTERS,
    max_labelled: int = 10_000,
    max_unlabelled: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on a corpus and optional ``labels`` with an id and a ``toxic`` value of 0 or 1.

    The label model is fitted on the votes for all documents. Lexicon mining and classifier training
    use at most ``max_labelled`` labelled and ``max_unlabelled`` other ids, with texts deduplicated.
    Labels with a null id or value are ignored, and conflicting labels for an id resolve to toxic.
    Single-class labels carry no information about voter accuracy, so they only train the
    classifier. If no example appears toxic, as in an empty corpus, every text scores 0.
    """
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    if labels is None:
        labels = docs.select(column(id_column), F.lit(0).alias("toxic")).limit(0)
    gold_labels = labels.select(
        column(id_column).alias("id"), F.col("toxic").cast("double")
    ).dropna()
    gold_labels = gold_labels.groupBy("id").agg(F.max("toxic").alias("known"))

    with scratch_tables(docs.sparkSession), releasing_shuffles(docs.sparkSession):
        sampled_labels = F.broadcast(
            store(bounded_sample(gold_labels, "id", max_labelled))
        )
        texts = texts.join(sampled_labels, "id", "left")
        examples = store(
            _select_training_examples(
                texts, docs.select(column(id_column)), max_unlabelled
            )
        )
        labelled_df = examples.select("text", F.col("known").alias("toxic")).dropna()
        n_toxic, n_labelled = _count_toxic(labelled_df)
        votes_only = n_toxic in (0, n_labelled)
        if votes_only:
            all_voters, texts = voters, texts.withColumn(
                "known", F.lit(None).cast("double")
            )
        else:
            all_voters = [*voters, *_mine_voters(labelled_df, n_toxic / n_labelled)]
        label_model = _fit_label_model(texts, all_voters)

        posterior = F.coalesce("known", _posterior(label_model, all_voters))
        training_df = store(examples.select("text", posterior.alias("toxic")))
        # Exclude mined voters, or the classifier would copy their votes instead of learning terms.
        return ToxicityModel(
            label_model, _fit_classifier(training_df, voters, votes_only)
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if ``score >= threshold``) columns.

    Scores depend only on the full text, so duplicate rows get the same score. Null text is scored
    as empty, and empty input produces empty output.
    """
    scored_df = pack(docs, score=model.score(column(text_column)))
    return unpack(
        scored_df,
        score=F.col("score"),
        predicted=(F.col("score") >= threshold).cast("int"),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored_df = pack(docs, score=model.score(column(text_column)))
    return unpack(scored_df.filter(F.col("score") < threshold))


def _select_training_examples(
    texts: DataFrame, ids: DataFrame, max_unlabelled: int
) -> DataFrame:
    """Select the labelled and sampled texts, deduplicated by minimum shingle hash.

    Most near-duplicates share that hash. Without deduplication, every rare word in a heavily
    duplicated toxic text would look abusive.
    """

    @F.arrow_udf("bigint")
    def compute_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in text_chunks(batches):
            ngrams = hash_ngrams(hash_words(chunk, WHITE_SPACE), _DEDUP_SHINGLE_WORDS)
            min_hashes = np.zeros(len(chunk), np.uint64)
            nonempty = ngrams.sizes > 0
            min_hashes[nonempty] = np.minimum.reduceat(
                ngrams.values, ngrams.bounds[:-1][nonempty]
            )
            yield pa.array(min_hashes.view(np.int64))

    sample = bounded_sample(ids.toDF("id"), "id", max_unlabelled, seed=1).distinct()
    flagged_df = texts.join(
        F.broadcast(sample.withColumn("sampled", F.lit(True))), "id", "left"
    )
    selected_df = flagged_df.filter(F.col("sampled") | F.col("known").isNotNull())
    by_minhash = selected_df.withColumn("shingle", compute_minhash("text")).groupBy(
        "shingle"
    )
    return by_minhash.agg(F.max(F.struct("known", "text")).alias("example")).select(
        "example.*"
    )


def _mine_voters(labelled_df: DataFrame, base_rate: float) -> list[Voter]:
    terms = _find_predictive_terms(
        labelled_df, Classifier.constant(base_rate), precision=0.8
    )
    return [
        LexiconVoter("mined words", terms[terms % 2 == 0], min_hits=2, min_share=0.005),
        LexiconVoter("mined stems", terms[terms % 2 == 1], min_hits=2, min_share=0.005),
        LexiconVoter("dense mined terms", terms, min_hits=2, min_share=0.01),
    ]


def _find_predictive_terms(
    examples: DataFrame, classifier: Classifier, precision: float
) -> np.ndarray:
    """Find new terms whose toxic rate meets ``precision`` and significantly exceeds predictions."""

    def compute_term_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for labels, texts in _tokenize_batches(batches):
            text_indices, term_indices, _ = texts.counts(texts.terms)
            text_stats = (np.ones(len(labels)), labels, classifier.chances(texts))
            sums = (
                np.bincount(term_indices, quantize(stat)[text_indices]).astype(float)
                for stat in text_stats
            )
            yield pa.record_batch([texts.terms, *sums], ["term", "n", "toxic", "due"])

    partial_df = examples.mapInArrow(
        compute_term_stats, "term bigint, n double, toxic double, due double"
    )
    stats_df = (
        partial_df.groupBy("term").sum("n", "toxic", "due").toDF(*partial_df.columns)
    )
    observed = F.col("toxic") / F.col("n")
    expected = F.col("due") / F.col("n")
    kl_components = (
        F.zeroifnull(p * F.log(p / F.greatest(q, F.lit(1e-9))))
        for p, q in ((observed, expected), (1 - observed, 1 - expected))
    )
    is_significant = F.col("n") * sum(kl_components) >= math.log(_MIN_ODDS)
    # A single toxic text, however unexpected, is not evidence for any one of its terms.
    predictive_df = stats_df.filter(
        is_significant
        & (observed >= precision)
        & (observed > expected)
        & (stats_df.toxic > 1.5)
    )
    terms_df = store(predictive_df.select("term"))
    if terms_df.count() > MAX_TERMS:
        raise ValueError(
            f"more than {MAX_TERMS} terms tell toxic texts apart; fit on fewer texts"
        )
    return np.setdiff1d(terms_df.toArrow()["term"].to_numpy(), classifier.terms)


def _fit_label_model(texts: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    if len(voters) > MAX_VOTERS:
        raise ValueError(f"more than {MAX_VOTERS} voters, the mined ones included")
    bits = 1 << np.arange(len(voters))

    @F.arrow_udf("bigint")
    def encode_votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(compute_votes(voters, TokenizedTexts(chunk)) @ bits)
            for chunk in text_chunks(batches)
        )

    vote_counts = (
        texts.select(encode_votes("text").alias("ballot"), "known")
        .groupBy("ballot", "known")
        .count()
    )
    vote_counts = vote_counts.toArrow().sort_by(
        [("ballot", "ascending"), ("known", "ascending")]
    )
    vote_masks, gold_labels, counts = (
        values.to_numpy() for values in vote_counts.columns
    )
    model = LabelModel.fit(vote_masks[:, None] & bits > 0, counts, gold_labels)
    for voter, (false_positive_rate, recall) in zip(voters, model.firing_rates.T):
        log.info(
            "%s: recall %.3f, false alarms %.5f",
            voter.name,
            recall,
            false_positive_rate,
        )
    return model


def _posterior(model: LabelModel, voters: Sequence[Voter]) -> Column:
    @F.arrow_udf("double")
    def compute_posterior(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            yield pa.array(
                model.posterior(compute_votes(voters, TokenizedTexts(texts)))
            )

    return compute_posterior("text")


def _fit_classifier(
    examples: DataFrame, voters: Sequence[Voter], separate_votes: bool
) -> Classifier:
    """Select terms by grafting and fit their weights under a standard normal prior.

    The intercept is only weakly regularized.
    """
    n_toxic, n_examples = _count_toxic(examples)
    if n_toxic < 0.5:
        return Classifier.constant(0)
    classifier = Classifier.constant(n_toxic / (n_examples + 1))
    for round_index in range(_GRAFTING_ROUNDS):
        new_terms = _find_predictive_terms(examples, classifier, precision=0.5)
        if round_index and not len(new_terms):
            break
        initial_weights = np.append(classifier.weights, np.zeros(len(new_terms)))
        classifier = Classifier(
            voters, np.append(classifier.terms, new_terms), initial_weights
        )
        penalties = np.where(np.arange(len(initial_weights)) == _INTERCEPT, 0.01, 1)
        features_df = store(_build_feature_rows(examples, classifier, separate_votes))
        classifier = replace(
            classifier, weights=fit_logistic(features_df, initial_weights, penalties)
        )
    return classifier


def _build_feature_rows(
    examples: DataFrame, classifier: Classifier, separate_votes: bool
) -> DataFrame:
    """Build sparse feature rows, aggregating examples with identical features (the common case).

    When labels are derived only from votes, the vote feature leaves no signal for the terms. For
    that case, ``separate_votes`` puts an example's term and vote features in separate rows.
    """

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in _tokenize_batches(batches):
            text_indices, *entries = classifier.term_features(texts)
            offsets = np.searchsorted(text_indices, np.arange(len(labels) + 1))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in entries
            ]
            fields = [*list_arrays, classifier.n_votes(texts), quantize(labels)]
            yield pa.record_batch(fields, ["places", "rates", "votes", "toxic"])

    schema = "places array<bigint>, rates array<double>, votes double, toxic double"
    features_df = examples.mapInArrow(featurize, schema)
    if separate_votes:
        features_df = store(features_df)
        votes_df = features_df.filter("votes > 0").withColumns(
            {"places": F.array(), "rates": F.array()}
        )
        features_df = features_df.withColumn("votes", F.lit(0.0)).union(votes_df)
    by_features = features_df.groupBy(
        F.concat(F.lit([_INTERCEPT, _VOTES]), "places").alias("columns"),
        F.concat(F.array(F.lit(1.0), "votes"), "rates").alias("values"),
    )
    return by_features.agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))


def _count_toxic(examples: DataFrame) -> tuple[float, int]:
    """Return the label sum and row count, using decimals so the sum is order-independent."""
    n_toxic, n = examples.agg(
        F.sum(F.col("toxic").cast("decimal(9,8)")), F.count("*")
    ).first()
    return float(n_toxic or 0), n


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, TokenizedTexts]]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )
    return (
        (chunk["toxic"].to_numpy(), TokenizedTexts(chunk["text"])) for chunk in chunks
    )
