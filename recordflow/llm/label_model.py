"""Estimate the accuracy of weak labelers from their votes alone, using expectation-maximisation (Dawid and Skene)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from recordflow.llm.logistic import sigmoid

# Prior vote probabilities (negative, abstain, positive) for false and true spans. False candidates often pass a
# check, while true spans rarely fail one. The prior also determines which of the two learnt classes is positive.
_PRIOR_VOTE_RATES = np.array([[0.30, 0.45, 0.25], [0.02, 0.45, 0.53]])
_EXPECTED_SPANS, _UNSEEN_VOTE = 1.0, 0.01
# Weight of the initial labels in each E-step. It keeps the classes from drifting to fit correlations between labelers.
_PRIOR_WEIGHT = 0.05


class LabelModel(NamedTuple):
    """`rates[label, labeler, vote + 1]` is P(vote | label), and `true_share` is the fraction of true spans."""

    rates: np.ndarray
    true_share: float

    @classmethod
    def expected(cls, num_labelers: int) -> LabelModel:
        return cls(np.repeat(_PRIOR_VOTE_RATES[:, None], num_labelers, axis=1), 0.5)

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to the distinct vote patterns in `votes`, weighted by their span `counts`."""
        model = prior = cls.expected(votes.shape[1])
        one_hot_votes = np.eye(3)[votes + 1]
        initial_labels = prior.posterior(votes)
        # Smooth classes with few spans towards the prior, but only over the votes that each labeler actually casts.
        pseudo_counts = prior.rates * (
            np.einsum("p,plv->lv", counts, one_hot_votes) / counts.sum() + _UNSEEN_VOTE
        )
        pseudo_counts *= _EXPECTED_SPANS / pseudo_counts.sum(axis=2, keepdims=True)
        for _ in range(500):
            soft_labels = (1 - _PRIOR_WEIGHT) * model.posterior(
                votes
            ) + _PRIOR_WEIGHT * initial_labels
            class_weights = np.stack([1 - soft_labels, soft_labels]) * counts
            vote_counts = (
                np.einsum("cp,plv->clv", class_weights, one_hot_votes) + pseudo_counts
            )
            class_counts = class_weights.sum(axis=1) + _EXPECTED_SPANS
            previous = model
            model = cls(
                vote_counts / class_counts[:, None, None],
                class_counts[1] / class_counts.sum(),
            )
            if np.abs(model.rates - previous.rates).max() < 1e-7:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a span is true for each row of votes."""
        neg_log_prob, pos_log_prob = np.log(
            self.rates[:, np.arange(votes.shape[1]), votes + 1]
        ).sum(axis=2)
        return sigmoid(
            pos_log_prob
            - neg_log_prob
            + np.log(self.true_share / (1 - self.true_share))
        )

    def reliabilities(self) -> np.ndarray:
        """Return each labeler's estimated accuracy, excluding abstentions."""
        neg_joint = self.rates[0] * (1 - self.true_share)
        pos_joint = self.rates[1] * self.true_share
        p_correct = neg_joint[:, 0] + pos_joint[:, 2]
        return p_correct / (p_correct + neg_joint[:, 2] + pos_joint[:, 0])
