"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. Tables
are learned by cyclic boosting: each in turn receives a small update from a shallow tree fitted
only on its own features, so every table is interpretable as the effect of those features.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 64
PAIR_BINS = 16
LEARNING_RATE = 0.1
L2_PENALTY = 1.0

TreeFitter = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass
class Term:
    """A log-odds lookup table over one or two binned features; pairwise terms use coarser bins."""

    features: tuple[int, ...]
    table: np.ndarray

    def cells(self, bins: np.ndarray) -> np.ndarray:
        term_bins = bins[list(self.features)] * len(self.table) // BINS
        return np.ravel_multi_index(term_bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    cuts: list[np.ndarray]
    intercept: float
    terms: list[Term]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each feature row."""
        bins = _bin_features(features, self.cuts)
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(bins))
        return _logistic(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, rounds: int = 80, pairs: int = 8
) -> AdditiveModel:
    """Fit one main effect per feature, then the top ``pairs`` interactions on the residuals.

    With no training rows, the model always predicts 0.5.
    """
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = _bin_features(features, bin_edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    main_effects = [
        Term((feature,), np.zeros(BINS)) for feature in range(len(bin_edges))
    ]
    _boost(main_effects, _fit_single_feature_tree, bins, labels, log_odds, rounds)

    def compute_gain(term: Term) -> float:
        return _fit_interaction_tree(
            _histogram(term, term.cells(bins), labels, log_odds)
        )[0]

    feature_pairs = combinations(range(len(bin_edges)), 2)
    candidates = [
        Term(pair, np.zeros((PAIR_BINS, PAIR_BINS))) for pair in feature_pairs
    ]
    interactions = sorted(candidates, key=compute_gain, reverse=True)[:pairs]
    _boost(interactions, _fit_interaction_tree, bins, labels, log_odds, rounds // 2)
    return AdditiveModel(bin_edges, intercept, main_effects + interactions)


def _boost(
    terms: Sequence[Term],
    fit_tree: TreeFitter,
    bins: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
) -> None:
    """Add one tree to each term per round, updating ``log_odds`` in place."""
    cells_by_term = [term.cells(bins) for term in terms]
    for _ in range(rounds):
        for term, cells in zip(terms, cells_by_term):
            step = (
                LEARNING_RATE * fit_tree(_histogram(term, cells, labels, log_odds))[1]
            )
            term.table += step
            log_odds += step.take(cells)


def _histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log-likelihood gradient and negative Hessian for each cell of a term's table."""
    probs = _logistic(log_odds)
    derivatives = (labels - probs, probs * (1 - probs))
    sums = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
    return np.array(sums, np.float64).reshape(2, *term.table.shape)


def _fit_single_feature_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and Newton step of the best tree with two splits on one feature."""
    prefix_sums = np.pad(histogram.cumsum(axis=1), [(0, 0), (1, 0)])
    lower, upper = np.triu_indices(BINS + 1)
    left = prefix_sums[:, lower]
    middle = prefix_sums[:, upper] - prefix_sums[:, lower]
    best, gain, steps = _best_split([left, middle, prefix_sums[:, -1:] - left - middle])
    return gain, steps[np.digitize(np.arange(BINS), [lower[best], upper[best]])]


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and Newton step of the best tree with one split on each of two features."""
    low_low = histogram.cumsum(axis=1).cumsum(axis=2)
    low_high = low_low[:, :, -1:] - low_low
    high_low = low_low[:, -1:] - low_low
    high_high = low_low[:, -1:, -1:] - low_low - low_high - high_low
    quadrants = [
        part.reshape(2, -1) for part in (low_low, low_high, high_low, high_high)
    ]
    best, gain, steps = _best_split(quadrants)
    row_mask, col_mask = (
        np.arange(PAIR_BINS) > split for split in divmod(best, PAIR_BINS)
    )
    return gain, steps[2 * row_mask[:, np.newaxis] + col_mask]


def _best_split(leaves: Sequence[np.ndarray]) -> tuple[int, float, np.ndarray]:
    gradients, hessians = np.stack(leaves, axis=1)
    steps = gradients / (hessians + L2_PENALTY)
    gains = (steps * gradients).sum(axis=0)
    # Splits in an empty gap between classes have equal gain; the middle one generalises best.
    tied = np.flatnonzero(gains == gains.max())
    best = int(tied[len(tied) // 2])
    return best, float(gains[best]), steps[:, best]


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges: half at quantiles, and half evenly spaced to cover gaps in the data."""
    if not len(values):
        return values
    fractions = np.linspace(0, 1, BINS // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _bin_features(features: np.ndarray, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
