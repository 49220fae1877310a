"""A generalised additive model with pairwise interactions, for binary classification.

Follows Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). Cyclic
boosting fits a shallow tree to one feature at a time and adds it to that feature's lookup table.
The feature pairs that best explain the residuals then get two-dimensional tables in the same way.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

MAX_BINS = 48
_LEARNING_RATE = 0.15
_L2_REGULARIZATION = 1.0
_TREE_DEPTH = 2
_VALIDATION_STRIDE = 6
_EARLY_STOPPING_ROUNDS = 8
_MIN_GAIN = 1e-5

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """``cuts`` holds each feature's bin edges, and ``tables`` each term's log odds per bin."""

    cuts: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.cuts)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit(
    features: np.ndarray, labels: np.ndarray, *, n_pairs: int = 8, max_cycles: int = 200
) -> AdditiveModel:
    """Fit the model to rows given in random order, holding out every sixth for early stopping.

    With no training rows, the model predicts 0.5.
    """
    quantile_levels = np.arange(1, MAX_BINS) / MAX_BINS
    bin_edges = [_compute_bin_edges(column, quantile_levels) for column in features.T]
    bins = _bin_features(features, bin_edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    booster = _Booster(bins, [len(edges) + 1 for edges in bin_edges], labels, intercept)

    tables = booster.boost(
        [(feature,) for feature in range(len(bin_edges))], max_cycles
    )
    pairs = sorted(
        combinations(range(len(bin_edges)), 2), key=booster.interaction, reverse=True
    )
    return AdditiveModel(
        bin_edges, intercept, tables | booster.boost(pairs[:n_pairs], max_cycles)
    )


class _Booster:
    """Gradient booster that tracks the current log odds of each training row."""

    def __init__(
        self, bins: np.ndarray, n_bins: list[int], labels: np.ndarray, intercept: float
    ):
        self._bins = bins
        self._n_bins = n_bins
        self._labels = labels.astype(np.float64)
        self._log_odds = np.full(len(labels), intercept)
        self._is_fitted = (
            np.arange(len(labels)) % _VALIDATION_STRIDE < _VALIDATION_STRIDE - 1
        )

    def boost(self, terms: list[Term], max_cycles: int) -> dict[Term, np.ndarray]:
        """Boost the terms cyclically, stopping early once the validation loss stops improving."""
        cells = {term: self._cells(term) for term in terms}
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        best_loss, best_cycle = self._validation_loss(), 0
        for cycle in range(1, max_cycles + 1):
            for term in terms:
                hist = self._histogram(term, cells[term])
                tree = (
                    _fit_tree(hist, _TREE_DEPTH)
                    if len(term) == 1
                    else _fit_interaction_tree(hist)[1]
                )
                tables[term] += _LEARNING_RATE * tree
                self._log_odds += _LEARNING_RATE * tree.ravel()[cells[term]]
            if (loss := self._validation_loss()) < best_loss - _MIN_GAIN:
                best_loss, best_cycle = loss, cycle
            elif cycle - best_cycle >= _EARLY_STOPPING_ROUNDS:
                break
        return tables

    def interaction(self, pair: Term) -> float:
        """Return the gain on the current residuals from splitting each of two features once."""
        return _fit_interaction_tree(self._histogram(pair, self._cells(pair)))[0]

    def _shape(self, term: Term) -> tuple[int, ...]:
        return tuple(self._n_bins[feature] for feature in term)

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(tuple(self._bins[list(term)]), self._shape(term))

    def _histogram(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Return the gradient and Hessian sums for each cell."""
        probs = sigmoid(self._log_odds)
        shape = self._shape(term)
        derivatives = self._labels - probs, probs * (1 - probs)
        sums = [
            np.bincount(cells, self._is_fitted * d, np.prod(shape)) for d in derivatives
        ]
        return np.reshape(sums, (2, *shape))

    def _validation_loss(self) -> float:
        margins = ((2 * self._labels - 1) * self._log_odds)[~self._is_fitted]
        return np.logaddexp(0, -margins).sum() / max(len(margins), 1)


def _compute_bin_edges(values: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return quantile edges, plus evenly spaced ones to split sparse regions between clusters."""
    if not len(values):
        return np.empty(0)
    quantiles = np.quantile(values, levels)
    return np.unique(
        [*quantiles, *np.linspace(quantiles[0], quantiles[-1], len(levels) // 4)]
    )


def _bin_features(features: np.ndarray, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_REGULARIZATION)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_tree(hist: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree to one feature's histogram and return the leaf value for each bin."""
    total = hist.sum(axis=1, keepdims=True)
    if depth == 0 or hist.shape[1] == 1:
        return np.repeat(_leaf_value(total), hist.shape[1])
    left_sums = hist.cumsum(axis=1)[:, :-1]
    split = 1 + (_gain(left_sums) + _gain(total - left_sums)).argmax()
    return np.concatenate(
        (_fit_tree(hist[:, :split], depth - 1), _fit_tree(hist[:, split:], depth - 1))
    )


def _fit_interaction_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Find the best pair of splits, one per feature, and return its gain and per-cell values."""
    top_left = hist.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = np.stack(
        (top_left, top - top_left, left - top_left, total - top - left + top_left),
        axis=1,
    )
    gains = _gain(quadrants).sum(axis=0)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    leaf_values = _leaf_value(quadrants[:, :, split_row, split_col])
    return (
        gains[split_row, split_col],
        leaf_values[2 * (rows > split_row) + (columns > split_col)],
    )
