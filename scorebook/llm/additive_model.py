"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one per binned feature, and one per selected feature pair,
using coarser bins. Cyclic boosting adds a shallow tree to each table in turn, which keeps the model
interpretable and inference cheap.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to each leaf's Hessian, so that leaves with few rows get small updates.
_RIDGE = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for fitting an additive model."""

    bins: int = 32
    pair_bins: int = 8
    pairs: int = 4
    cycles: int = 40
    pair_cycles: int = 20
    depth: int = 2
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """The per-bin log-odds contribution of one feature or feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [np.searchsorted(e, X[:, f]) for f, e in zip(self.features, self.edges)]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted binary classifier."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of the feature matrix."""
        logits = np.full(len(X), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(X)]
        return _logistic(logits)


def fit_additive_model(
    X: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    If the training set is empty, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    logits = np.full(len(labels), intercept)
    main_effects = _init_terms(X, 1, config.bins)
    _boost(main_effects, X, labels, logits, config.cycles, config)

    derivatives = _compute_loss_derivatives(labels, logits)
    pairs = _init_terms(X, 2, config.pair_bins)
    pairs.sort(
        key=lambda term: -_fit_quadrant_tree(
            *_histograms(term, term.cells(X), derivatives)
        )[0]
    )
    _boost(pairs[: config.pairs], X, labels, logits, config.pair_cycles, config)
    return AdditiveModel(intercept, (*main_effects, *pairs[: config.pairs]))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _init_terms(X: np.ndarray, order: int, num_bins: int) -> list[Term]:
    edges = [_bin_edges(column, num_bins) for column in X.T]
    return [
        Term(
            group,
            tuple(edges[f] for f in group),
            np.zeros([len(edges[f]) + 1 for f in group]),
        )
        for group in combinations(range(len(edges)), order)
    ]


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return roughly equal-frequency bin edges, each at the midpoint of the widest nearby gap."""
    sorted_values = np.sort(column)
    gaps = np.diff(sorted_values)
    windows = (
        window
        for window in np.array_split(np.arange(len(gaps)), num_bins - 1)
        if len(window)
    )
    widest_idx = np.array([window[gaps[window].argmax()] for window in windows], int)
    return (sorted_values[widest_idx] + gaps[widest_idx] / 2)[gaps[widest_idx] > 0]


def _boost(
    terms: Sequence[Term],
    X: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    num_cycles: int,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating the term tables and ``logits`` in place."""
    cells_by_term = [term.cells(X) for term in terms]
    for _ in range(num_cycles):
        for term, cell_indices in zip(terms, cells_by_term):
            histograms = _histograms(
                term, cell_indices, _compute_loss_derivatives(labels, logits)
            )
            is_pair = len(term.features) == 2
            tree = (
                _fit_quadrant_tree(*histograms)[1]
                if is_pair
                else _fit_tree(*histograms, config.depth)
            )
            step = config.learning_rate * tree
            term.table[...] += step
            logits += step.ravel()[cell_indices]


def _compute_loss_derivatives(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row residual (negative gradient) and Hessian of the log loss."""
    probs = _logistic(logits)
    return labels - probs, probs * (1 - probs)


def _histograms(
    term: Term, cell_indices: np.ndarray, derivatives: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.bincount(cell_indices, d, term.table.size).reshape(term.table.shape)
        for d in derivatives
    ]


def _gain(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return residual**2 / (hessian + _RIDGE)


def _fit_tree(residual: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    if not depth or len(residual) == 1:
        return np.full(len(residual), residual.sum() / (hessian.sum() + _RIDGE))
    cum_resid = residual.cumsum()
    cum_hess = hessian.cumsum()
    gains = _gain(cum_resid, cum_hess) + _gain(
        cum_resid[-1] - cum_resid, cum_hess[-1] - cum_hess
    )
    children = zip(
        *(np.split(hist, [gains[:-1].argmax() + 1]) for hist in (residual, hessian))
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children])


def _fit_quadrant_tree(
    residual: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain of the best four-quadrant split of a pair's table and each cell's Newton step.

    Both splits are chosen jointly, since a pure interaction has no gain from either split alone.
    """

    def sum_quadrants(hist: np.ndarray) -> np.ndarray:
        top_left = hist.cumsum(0).cumsum(1)
        top, left = top_left[:, -1:], top_left[-1:]
        bottom_right = top_left[-1, -1] - top - left + top_left
        return np.stack([top_left, top - top_left, left - top_left, bottom_right])

    residual_sums = sum_quadrants(residual)
    hessian_sums = sum_quadrants(hessian)
    gains = _gain(residual_sums, hessian_sums).sum(axis=0)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    steps = (residual_sums / (hessian_sums + _RIDGE))[:, split_row, split_col]
    return (
        gains[split_row, split_col],
        steps[2 * (rows > split_row) + (columns > split_col)],
    )
