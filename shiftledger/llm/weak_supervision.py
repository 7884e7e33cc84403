"""Train a classifier by weak supervision, using only noisy labeler votes.

Examples are pre-aggregated: all examples with the same votes and features form one row with a count. The number of
rows is bounded by the number of labelers and features, so training cost is independent of corpus size.
"""

from dataclasses import dataclass

import numpy as np

# Prior labeler accuracy and its weight as a pseudo-count of votes. Estimates are clipped to stay above chance.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_ACCURACY_RANGE = (0.55, 0.95)
_EM_STEPS = 100
_NEWTON_STEPS = 25
_REGULARIZATION_STRENGTH = 0.2


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler `accuracies` and a logistic regression over the votes followed by the other features."""

    accuracies: list[float]
    weights: list[float]
    bias: float

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        features: np.ndarray,
        certain: np.ndarray,
        counts: np.ndarray,
    ) -> "SpanClassifier":
        """Estimate labeler accuracies by expectation-maximisation, then train on the inferred labels.

        Votes are 1, -1 or 0 (abstain), and rows flagged as `certain` are known positives. Each row is weighted by the
        label model's confidence, so the other features decide the prediction where labelers abstain or disagree.
        """
        accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
        for _ in range(_EM_STEPS):
            p_positive = np.where(certain, 1, _sigmoid(votes @ _logit(accuracies)))
            correct_votes = (counts * p_positive) @ (votes > 0) + (
                counts * (1 - p_positive)
            ) @ (votes < 0)
            estimate = (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
                counts @ (votes != 0) + _PRIOR_VOTES
            )
            accuracies = estimate.clip(*_ACCURACY_RANGE)

        inputs = np.column_stack((votes, features, np.ones(len(votes))))
        sample_weights = (
            counts * np.abs(2 * p_positive - 1) / (counts.sum() + _PRIOR_VOTES)
        )
        weights = prior_weights = np.pad(_logit(accuracies), (0, features.shape[1] + 1))
        for _ in range(_NEWTON_STEPS):
            predicted = _sigmoid(inputs @ weights)
            gradient = inputs.T @ (
                sample_weights * (predicted - (p_positive > 0.5))
            ) + _REGULARIZATION_STRENGTH * (weights - prior_weights)
            hessian = inputs.T * (sample_weights * predicted * (1 - predicted)) @ inputs
            weights = weights - np.linalg.solve(
                hessian + _REGULARIZATION_STRENGTH * np.eye(len(weights)), gradient
            )
        return cls(accuracies.tolist(), weights[:-1].tolist(), float(weights[-1]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
