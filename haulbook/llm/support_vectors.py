"""One-vs-one multiclass classification with linear support vector machines."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Log odds per unit of margin: a sample on a classifier's margin gets a probability of about 0.98.
_MARGIN_LOG_ODDS = 4.0


def fit_linear_svm(
    features: np.ndarray, rows: np.ndarray, signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimize squared hinge loss on `rows`, by dual coordinate descent (Hsieh et al., 2008).

    Each epoch updates only the rows whose multipliers violate the KKT conditions, found with one matrix product.
    """
    weights = np.zeros(features.shape[1], np.float32)
    bias = 0.0
    multipliers = np.zeros(len(rows))
    regularization = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        gradients = (
            signs * ((features @ weights)[rows] + bias)
            - 1
            + regularization * multipliers
        )
        active_set = np.flatnonzero(
            (gradients < -_TOLERANCE) | ((gradients > _TOLERANCE) & (multipliers > 0))
        )
        if not len(active_set):
            break
        for index in rng.permutation(active_set):
            row = features[rows[index]]
            gradient = (
                signs[index] * (row @ weights + bias)
                - 1
                + regularization * multipliers[index]
            )
            delta = max(
                -gradient / (row @ row + 1 + regularization), -multipliers[index]
            )
            if delta:
                multipliers[index] += delta
                weights += np.float32(delta * signs[index]) * row
                bias += delta * signs[index]
    return weights, bias


@dataclass(frozen=True)
class OneVersusOne:
    """One-vs-one SVM. Classifier `k` votes for class `pairs[k, 0]` if its margin is non-negative, else `pairs[k, 1]`."""

    classes: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, rows: np.ndarray, labels: np.ndarray, cost: float
    ) -> OneVersusOne:
        """Train one binary classifier per pair of classes on the given `rows` of `features` and their `labels`."""
        classes, class_ids = np.unique(labels, return_inverse=True)
        pairs = np.array(list(combinations(range(len(classes)), 2)), np.int64).reshape(
            -1, 2
        )
        weights = np.zeros((len(pairs), features.shape[1]), np.float32)
        biases = np.zeros(len(pairs))
        for pair_index, (positive, negative) in enumerate(pairs):
            in_pair = (class_ids == positive) | (class_ids == negative)
            signs = np.where(class_ids[in_pair] == positive, 1.0, -1.0)
            weights[pair_index], biases[pair_index] = fit_linear_svm(
                features, rows[in_pair], signs, cost
            )
        return cls(classes, pairs, weights, biases)

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes for each row, and its confidence. Ties are broken by confidence.

        Confidence is computed by pairwise coupling (Price et al., 1994) and is 1 if there is only one class.
        """
        margins = features @ self.weights.T + self.biases
        positive_one_hot, negative_one_hot = np.eye(len(self.classes))[self.pairs.T]
        votes = (margins >= 0) @ positive_one_hot + (margins < 0) @ negative_one_hot
        odds = np.exp(np.clip(_MARGIN_LOG_ODDS * margins, -50, 50))
        confidence = 1 / (1 + (1 / odds) @ positive_one_hot + odds @ negative_one_hot)
        predictions = np.argmax(2 * votes + confidence, axis=1)
        return (
            self.classes[predictions],
            confidence[np.arange(len(features)), predictions],
        )
