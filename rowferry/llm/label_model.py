"""A generative label model that combines votes from noisy labeling functions (LFs) into soft labels.

Given the latent class, each LF depends on at most one other (a Chow-Liu tree, as in Friedman et
al., "Bayesian Network Classifiers", 1997), so highly correlated LFs count roughly as one. The tree
and its conditional probability tables are learnt jointly by expectation maximisation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior probabilities that an LF abstains or fires (columns) on a negative or positive document
# (rows). The prior has the weight of one document in each of the LF's probability tables.
_PRIOR_VOTE_PROBS = np.array([[0.99, 0.01], [0.7, 0.3]])
_EM_ITERATIONS = 50


@dataclass(frozen=True)
class LabelModel:
    """``seen[y, i, a, j, b]`` counts documents of class y where LF i voted a and LF j voted b."""

    seen: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit the model to rows of boolean ``votes``, each observed ``counts`` times.

        ``labels`` holds each row's true class, or NaN. Labeled rows are upweighted to match the
        unlabeled rows' total weight, so the classes keep their meaning at any corpus size.
        """
        is_labeled = ~np.isnan(labels)
        scale = max(1.0, counts[~is_labeled].sum() / max(counts[is_labeled].sum(), 1))
        weights = counts * np.where(is_labeled, scale, 1.0)
        n_lfs = votes.shape[1]
        one_hot = (
            np.stack([~votes, votes], axis=2)
            .reshape(len(votes), 2 * n_lfs)
            .astype(float)
        )
        probs = 1 - 0.5 ** votes.sum(axis=1)
        for _ in range(_EM_ITERATIONS):
            soft_labels = np.where(is_labeled, labels, probs)
            weights_by_class = np.stack([1 - soft_labels, soft_labels]) * weights
            pair_counts = (one_hot.T * weights_by_class[:, None, :]) @ one_hot
            model = cls(pair_counts.reshape(2, n_lfs, 2, n_lfs, 2))
            probs = model.posterior(votes)
        return model

    @property
    def firing_rates(self) -> np.ndarray:
        """Each LF's firing rate by class: row 0 is the false positive rate, row 1 the recall."""
        return np.einsum("yiaia->yia", self._pairs)[:, :, 1]

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LFs within each class."""
        rates = self.firing_rates
        std = np.sqrt(rates * (1 - rates))
        covariance = self._pairs[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None, :]
        return covariance / (std[:, :, None] * std[:, None, :])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        parents = _maximum_spanning_tree(self._mutual_information())
        int_votes = votes.astype(int)
        lf_ids = np.arange(len(parents))
        parent_votes = int_votes[:, parents]
        pair_counts = (
            self.seen[:, parents, parent_votes, lf_ids, int_votes]
            + _PRIOR_VOTE_PROBS[:, int_votes]
        )
        # LF 0 is the root and its own parent. Its unnormalised counts supply the class prior.
        parent_counts = (
            self.seen[:, parents, parent_votes, parents, parent_votes][:, :, 1:] + 1
        )
        log_joint = np.log(pair_counts).sum(axis=2) - np.log(parent_counts).sum(axis=2)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    @property
    def _class_sizes(self) -> np.ndarray:
        return self.seen[:, 0, :, 0, :].sum(axis=(1, 2)) + 1

    @property
    def _pairs(self) -> np.ndarray:
        """Smoothed pairwise joint probabilities within each class, computed from ``seen``."""
        identity = np.eye(self.seen.shape[1])
        prior = np.einsum(
            "ya,yb,ij->yiajb", _PRIOR_VOTE_PROBS, _PRIOR_VOTE_PROBS, 1 - identity
        )
        prior += np.einsum("ya,ab,ij->yiajb", _PRIOR_VOTE_PROBS, np.eye(2), identity)
        return (self.seen + prior) / self._class_sizes.reshape(2, 1, 1, 1, 1)

    def _mutual_information(self) -> np.ndarray:
        """Return the pairwise mutual information of LFs given the class, weighted by class size."""
        joint = self._pairs
        marginals = np.einsum("yiaia->yia", joint)
        lift = np.where(
            joint > 0, joint / np.einsum("yia,yjb->yiajb", marginals, marginals), 1
        )
        return np.einsum("y,yiajb->ij", self._class_sizes, joint * np.log(lift))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0."""
    parents = np.zeros(len(edge_weights), int)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        frontier = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, child = np.unravel_index(frontier.argmax(), frontier.shape)
        parents[child], visited[child] = parent, True
    return parents
