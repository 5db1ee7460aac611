"""A generative model that turns votes from noisy labeling functions (LFs) into label probabilities.

Given the latent label, each LF depends on at most one other: a tree-augmented naive Bayes model
(Friedman, Geiger and Goldszmidt 1997). Expectation-maximization (EM) learns both the tree and the
conditional probabilities, so correlated LFs are not double-counted. Fitting needs only the
frequency of each vote pattern, which Spark aggregates over all rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.fitting import sigmoid

# Limits the number of vote patterns, and therefore the rows collected to the driver.
MAX_LABELING_FUNCTIONS = 18

MAX_EM_ITERATIONS = 500

# Pseudocount that smooths each rate towards its prior.
_PRIOR_PSEUDOCOUNT = 1.0


@dataclass(frozen=True)
class LabelModel:
    """Fitted model. ``rates[lf, label, parent_vote]`` is the probability that the LF votes 1.

    ``parents`` holds each LF's parent in the dependency tree; the root is its own parent.
    ``accuracies[lf, label]`` is the LF's accuracy on rows with that label, and
    ``correlations`` holds the pairwise LF correlations conditional on the label.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def _evidence(self) -> np.ndarray:
        """Return log-likelihood ratios indexed by ``[lf, parent_vote, vote]``."""
        log_probs = np.log(np.stack([1 - self.rates, self.rates], axis=-1))
        return log_probs[:, 1] - log_probs[:, 0]

    def _prior_odds(self) -> float:
        return float(np.log(self.prevalence / (1 - self.prevalence)))

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a binary vote matrix."""
        terms = self._evidence()[
            np.arange(votes.shape[1]), votes[:, self.parents], votes
        ]
        return np.exp(-np.logaddexp(0, -self._prior_odds() - terms.sum(1)))

    def posterior(self, votes: Column) -> Column:
        """Return the probability of label 1, given a bitmask where bit n is the vote of LF n."""
        terms = (
            F.lit(table.ravel().tolist())[
                2 * _get_vote(votes, parent) + _get_vote(votes, lf_idx)
            ]
            for lf_idx, (parent, table) in enumerate(
                zip(self.parents.tolist(), self._evidence())
            )
        )
        return sigmoid(reduce(add, terms, F.lit(self._prior_odds())))


def _get_vote(votes: Column, lf_idx: int) -> Column:
    return F.getbit(votes, F.lit(lf_idx))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0."""
    parents = np.zeros(len(edge_weights), np.int64)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents


def _maximization_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the most likely model from the expected row counts per label and vote pattern."""
    lf_indices = np.arange(votes.shape[1])
    one_hot = (
        np.stack([1 - votes, votes], axis=-1)
        .reshape(len(votes), 2 * len(lf_indices))
        .astype(float)
    )
    # joint[label, i, vote of i, j, vote of j]
    joint = np.stack([(one_hot.T * row) @ one_hot for row in weights])
    joint = joint.reshape(2, len(lf_indices), 2, len(lf_indices), 2)
    label_totals = weights.sum(1)
    prior_rates = (weights.sum(0) @ votes + 0.5) / (label_totals.sum() + 1)
    positive_rates = (weights @ votes + _PRIOR_PSEUDOCOUNT * prior_rates) / (
        label_totals[:, None] + _PRIOR_PSEUDOCOUNT
    )

    marginal_product = joint.sum(4, keepdims=True) * joint.sum(2, keepdims=True)
    lift = np.maximum(
        joint * label_totals[:, None, None, None, None], 1e-30
    ) / np.maximum(marginal_product, 1e-30)
    parents = _maximum_spanning_tree((joint * np.log(lift)).sum((0, 2, 4)))
    edge_counts = joint[:, parents, :, lf_indices, :]
    rates = (edge_counts[..., 1] + _PRIOR_PSEUDOCOUNT * positive_rates.T[..., None]) / (
        edge_counts.sum(-1) + _PRIOR_PSEUDOCOUNT
    )
    rates[0] = positive_rates[:, :1]

    covariance = sum(
        ((votes - mean).T * row) @ (votes - mean)
        for mean, row in zip(positive_rates, weights)
    )
    std = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return LabelModel(
        prevalence=(label_totals[1] + 0.5) / (label_totals.sum() + 1),
        parents=parents,
        rates=rates,
        accuracies=np.column_stack([1 - positive_rates[0], positive_rates[1]]),
        correlations=covariance / np.outer(std, std),
    )


def fit_label_model(df: DataFrame, n_lfs: int) -> LabelModel:
    """Fit on all rows of ``df``: ``votes`` (bit n is LF n's vote) and ``label`` (0, 1 or null).

    Known labels stay fixed and anchor the two classes. Unlabelled rows are initialized so that more
    positive votes make label 1 more likely. EM stops when the posteriors converge, or after
    ``MAX_EM_ITERATIONS`` iterations.
    """
    if not 1 <= n_lfs <= MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"A label model takes from 1 to {MAX_LABELING_FUNCTIONS} voters"
        )
    label = F.coalesce(F.col("label").cast("long"), F.lit(-1))
    pattern_counts = np.array(
        sorted(df.groupBy("votes", label).count().collect()), np.int64
    )
    masks, labels, counts = pattern_counts.reshape(-1, 3).T
    votes = masks[:, None] >> np.arange(n_lfs) & 1
    probs = np.where(labels < 0, 1 - 0.7 ** votes.sum(1), labels)
    for _ in range(MAX_EM_ITERATIONS):
        model = _maximization_step(votes, np.stack([1 - probs, probs]) * counts)
        probs, prev_probs = np.where(labels < 0, model.posteriors(votes), labels), probs
        if np.allclose(probs, prev_probs, rtol=0, atol=1e-6):
            break
    return model
