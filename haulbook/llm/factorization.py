"""A second-order factorization machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from haulbook.llm.ragged import Ragged, lengths_to_bounds, concat_ranges

BATCH_SIZE = 256

# Initialization scale and initial Adagrad learning rate for factors, relative to a column's prior standard deviation.
_INITIAL_FACTORS, _FACTOR_STEP = 0.05, 0.3
# Initial learning rate for the bias and weights.
_WEIGHT_LEARNING_RATE = 4.0
# Squared z-score reached by one in four billion unrelated pairs. Also the minimum row count needed to reach that score.
_SIGNIFICANCE_THRESHOLD = 40
_COLUMNS_PER_PRODUCT = 512


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix holding each row's nonzero `columns` and their `values`."""

    columns: Ragged
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = self.columns.bounds[rows + 1] - self.columns.bounds[rows]
        indices = concat_ranges(self.columns.bounds[rows], lengths)
        return SparseRows(
            Ragged(self.columns.values[indices], lengths_to_bounds(lengths)),
            self.values[indices],
        )

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Return the same rows with all columns outside `column_mask` set to zero."""
        indices = np.flatnonzero(column_mask[self.columns.values])
        columns = Ragged(
            self.columns.values[indices], np.searchsorted(indices, self.columns.bounds)
        )
        return SparseRows(columns, self.values[indices])

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the row sums of `terms`, which has one entry per stored value."""
        totals = np.zeros(len(self.columns), terms.dtype)
        nonempty = np.flatnonzero(self.columns.lengths)
        totals[nonempty] = np.add.reduceat(terms, self.columns.bounds[nonempty])
        return totals


@dataclass(frozen=True)
class FactorizationMachine:
    """Models the log odds as `bias + sum(w[i] x[i]) + sum(dot(v[:, i], v[:, j]) x[i] x[j] for i < j)`.

    Each interaction weight is the dot product of two latent vectors, so the model generalizes to unseen feature pairs.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds for each row."""
        return self._margins_and_sums(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the summed logistic loss with respect to the bias, weights and factors."""
        margins, factor_sums = self._margins_and_sums(rows)
        errors = logistic(margins) - labels
        columns = rows.columns.values
        lengths = rows.columns.lengths
        weighted_errors = np.repeat(errors, lengths) * rows.values
        factor_gradients = (
            -np.bincount(columns, weighted_errors * rows.values, len(self.weights))
            * self.factors
        )
        for gradient, sums in zip(factor_gradients, factor_sums, strict=True):
            gradient += np.bincount(
                columns, weighted_errors * np.repeat(sums, lengths), len(self.weights)
            )
        return (
            errors.sum(keepdims=True),
            np.bincount(columns, weighted_errors, len(self.weights)),
            factor_gradients,
        )

    def _margins_and_sums(
        self, rows: SparseRows
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the margins and per-factor row sums. The pairwise term is (square of sum - sum of squares) / 2."""
        columns = rows.columns.values.astype(np.intp, copy=False)
        unary_terms = self.weights.take(columns) * rows.values
        factor_sums = []
        for factor in self.factors:
            terms = factor.take(columns) * rows.values
            factor_sums.append(rows.sums(terms))
            unary_terms -= 0.5 * terms * terms
        return (
            self.bias
            + rows.sums(unary_terms)
            + 0.5 * sum(np.square(sums) for sums in factor_sums),
            factor_sums,
        )


class AdagradTrainer:
    """Fits `machine` with proximal Adagrad on random mini-batches. Each step updates only the columns in its batch.

    Priors are Gaussian, given by their standard deviations (spreads). With `rank` 0 this is plain logistic regression.
    """

    def __init__(
        self,
        labels: np.ndarray,
        row_counts: np.ndarray,
        weight_stds: np.ndarray,
        rank: int,
    ):
        self._labels = labels
        self._row_counts = row_counts
        self._random = np.random.default_rng(0)
        self._weight_spreads = weight_stds
        self._factor_spreads = np.ones(len(row_counts), np.float32)
        bias = np.log(
            [(labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)],
            dtype=np.float32,
        )
        factors = _INITIAL_FACTORS * self._random.standard_normal(
            (rank, len(row_counts)), np.float32
        )
        self._parameters = (bias, np.zeros(len(row_counts), np.float32), factors)
        self._squared_gradients = [
            np.full_like(parameter, 1e-12) for parameter in self._parameters
        ]
        self.machine = FactorizationMachine(*self._parameters)

    def widen_factors(self, columns: np.ndarray, stds: np.ndarray) -> None:
        """Reinitialize the factors of `columns` under wider priors with standard deviations `stds`."""
        noise = self._random.standard_normal((len(self.machine.factors), len(columns)))
        self.machine.factors[:, columns], self._factor_spreads[columns] = (
            _INITIAL_FACTORS * stds * noise,
            stds,
        )
        self._squared_gradients[-1][:, columns] = 1e-12

    def run(self, rows: SparseRows, steps: int) -> None:
        for _ in range(steps if len(self._labels) else 0):
            batch_indices = self._random.integers(len(self._labels), size=BATCH_SIZE)
            self._step(rows.take(batch_indices), self._labels[batch_indices])

    def _step(self, batch: SparseRows, labels: np.ndarray) -> None:
        """Apply one update, scaling each column's regularization by the fraction of its rows in the batch.

        The learning rate is damped by the mean row sum; otherwise thousands of correlated columns would overshoot.
        """
        active, columns, counts = np.unique(
            batch.columns.values, return_inverse=True, return_counts=True
        )
        param_indices = ([0], active, active)
        fractions = counts / self._row_counts[active]
        params = [
            param.take(indices, axis=-1)
            for param, indices in zip(self._parameters, param_indices, strict=True)
        ]
        batch = SparseRows(
            Ragged(columns, batch.columns.bounds), batch.values.astype(np.float32)
        )
        gradients = FactorizationMachine(*params).gradients(batch, labels)
        base_rates = (
            _WEIGHT_LEARNING_RATE,
            _WEIGHT_LEARNING_RATE,
            _FACTOR_STEP * self._factor_spreads[active],
        )
        precisions = (
            0,
            fractions / self._weight_spreads[active] ** 2,
            fractions / self._factor_spreads[active] ** 2,
        )
        damping = max(_WEIGHT_LEARNING_RATE * batch.values.sum() / len(labels), 1)
        for i, indices in enumerate(param_indices):
            accumulator = self._squared_gradients[i]
            accumulator[..., indices] = sum_squares = accumulator.take(
                indices, axis=-1
            ) + np.square(gradients[i])
            rates = base_rates[i] / damping / np.sqrt(sum_squares)
            self._parameters[i][..., indices] = (params[i] - rates * gradients[i]) / (
                1 + rates * precisions[i]
            )


def find_interacting_columns(rows: SparseRows, errors: np.ndarray) -> np.ndarray:
    """Return the columns whose co-occurrence with another column correlates significantly with a model's errors.

    Gradient descent alone does not find such a pair among millions when neither column has a main effect, so every
    pair frequent enough to be significant is tested with a matrix product.
    """
    is_frequent = np.bincount(rows.columns.values) >= _SIGNIFICANCE_THRESHOLD
    candidates = np.flatnonzero(is_frequent)
    columns = rows.only(is_frequent).columns
    if not len(candidates):
        return candidates
    indicators = np.zeros((len(candidates), len(errors)), np.float32)
    indicators[np.searchsorted(candidates, columns.values), columns.rows] = 1
    indicators -= indicators.mean(axis=1, keepdims=True)
    indicators /= np.maximum(np.sqrt(np.einsum("ij,ij->i", indicators, indicators)), 1)[
        :, None
    ]
    errors = (errors - errors.mean()).astype(np.float32)
    selected = []
    for chunk in np.array_split(
        np.arange(len(candidates)), len(candidates) // _COLUMNS_PER_PRODUCT + 1
    ):
        scores = np.abs((indicators[chunk] * errors) @ indicators.T)
        scores[np.arange(len(chunk)), chunk] = 0
        best_matches = scores.argmax(axis=1)
        interactions = indicators[chunk] * indicators[best_matches]
        variances = np.square(interactions) @ np.maximum(
            np.square(errors), errors.var()
        )
        is_significant = (
            np.square(interactions @ errors) > _SIGNIFICANCE_THRESHOLD * variances
        )
        selected += [chunk[is_significant], best_matches[is_significant]]
    return candidates[np.unique(np.concatenate(selected))]
