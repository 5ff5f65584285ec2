"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one feature or a pair of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_FEATURE_BINS = 64
_PAIR_BINS = 16
_LEARNING_RATE = 0.05
# L2 regularization added to each leaf's Hessian, which shrinks leaves with few rows toward 0.
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """The log-odds contribution of a feature or pair. ``table`` has one axis per feature, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of the feature matrix."""
        bins = [
            np.searchsorted(edges, X[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier consisting of an intercept and additive terms."""

    intercept: float
    terms: Sequence[Term]

    def probability(self, X: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        log_odds = np.full(len(X), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(X)]
        return _sigmoid(log_odds)


def fit_additive(
    X: np.ndarray, labels: np.ndarray, cycles: int, n_pairs: int
) -> AdditiveModel:
    """Fit the main effects by cyclic boosting, then the pairwise interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(X), intercept)
    non_constant_features = [
        feature for feature in range(X.shape[1]) if np.ptp(X[:, feature]) > 0
    ]

    main_effects = _init_terms(X, combinations(non_constant_features, 1), _FEATURE_BINS)
    _boost(main_effects, X, labels, log_odds, cycles)

    def pair_gain(pair: Term) -> float:
        return _find_best_splits(
            *_gradient_histograms(pair, pair.cells(X), labels, log_odds)
        )[0]

    pairs = sorted(
        _init_terms(X, combinations(non_constant_features, 2), _PAIR_BINS),
        key=pair_gain,
        reverse=True,
    )[:n_pairs]
    _boost(pairs, X, labels, log_odds, cycles)
    return AdditiveModel(intercept, main_effects + pairs)


def _init_terms(X: np.ndarray, feature_sets, n_bins: int) -> list[Term]:
    edges = [_quantile_edges(column, n_bins) for column in X.T]
    return [
        Term(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in feature_sets
    ]


def _quantile_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, placed midway between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) <= n_bins:
        return (distinct[:-1] + distinct[1:]) / 2
    upper_idx = np.searchsorted(
        np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins
    )
    upper_idx = np.unique(upper_idx.clip(1, len(distinct) - 1))
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


def _boost(
    terms: Sequence[Term],
    X: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
) -> None:
    """Add one shallow tree to each term in every cycle. Updates the tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(X) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            gradient, hessian = _gradient_histograms(term, cells, labels, log_odds)
            step = _LEARNING_RATE * _fit_shallow_tree(
                gradient, hessian, levels=2 // len(term.features)
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Return the per-cell sums of the log-likelihood's gradient and negative Hessian."""
    predicted = _sigmoid(log_odds)
    derivatives = (labels - predicted, predicted * (1 - predicted))
    return [
        np.bincount(cells, values, term.table.size).reshape(term.table.shape)
        for values in derivatives
    ]


def _fit_shallow_tree(
    gradient: np.ndarray, hessian: np.ndarray, levels: int
) -> np.ndarray:
    """Return the Newton step for each cell, from a tree that splits each axis once per level."""
    step = np.full(gradient.shape, gradient.sum() / (hessian.sum() + _RIDGE_PENALTY))
    if levels and min(gradient.shape) > 1:
        splits = _find_best_splits(gradient, hessian)[1]
        for sides in np.ndindex((2,) * gradient.ndim):
            region = tuple(
                slice(split, None) if is_upper else slice(split)
                for split, is_upper in zip(splits, sides)
            )
            step[region] = _fit_shallow_tree(
                gradient[region], hessian[region], levels - 1
            )
    return step


def _find_best_splits(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, list[int]]:
    """Return the gain and indices of the best combination of one split per axis, using cumulative sums."""
    regions = [np.stack([gradient, hessian])]
    for axis in range(1, gradient.ndim + 1):
        cumsums = [np.split(region.cumsum(axis), [-1], axis) for region in regions]
        regions = [side for left, total in cumsums for side in (left, total - left)]
    gain = sum(
        gradient_sum**2 / (hessian_sum + _RIDGE_PENALTY)
        for gradient_sum, hessian_sum in regions
    )
    return float(gain.max()), [
        int(index) + 1 for index in np.unravel_index(gain.argmax(), gain.shape)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
