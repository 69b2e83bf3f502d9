"""A generalised additive model with pairwise interactions (Lou et al., "Accurate Intelligible Models
with Pairwise Interactions", 2013).

Cyclic boosting fits a shallow tree to one feature at a time. Each feature's trees are summed into a lookup
table over its bins. The feature pairs that best explain the residuals then each get an interaction table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from starsift.llm.training import prior_log_odds, sigmoid

_NUM_BINS = 256
_NUM_PAIR_BINS = 32
_L2_REGULARIZATION = 1.0

Term = tuple[int, ...]


@dataclass
class AdditiveModel:
    """Predicts log odds as ``intercept`` plus a lookup in each of ``tables``, keyed by feature or feature pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices, one row per feature. Low-cardinality features are spread over the full bin range."""
        return np.stack(
            [
                np.searchsorted(edges, values) * _NUM_BINS // (len(edges) + 1)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Return the log odds of binned samples by summing the intercept and each term's contribution."""
        total = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            total += table.take(_get_cell_indices(bins, term))
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of ``features``."""
        return sigmoid(self.log_odds(self.bins(features)))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    num_rounds: int = 60,
    pairs: int = 8,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit to labels in [0, 1], boosting main effects and then the top ``pairs`` interactions ``num_rounds`` times."""
    model = AdditiveModel(
        [_compute_bin_edges(values) for values in features.T],
        prior_log_odds(labels),
        {},
    )
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    feature_indices = range(features.shape[1])

    def boost(terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray]) -> None:
        log_odds = model.log_odds(bins)
        cell_indices = {term: _get_cell_indices(bins, term) for term in terms}
        for term in terms * num_rounds:
            update = learning_rate * fit_tree(
                _histogram(cell_indices[term], term, sigmoid(log_odds), labels)
            )
            model.tables[term] = model.tables.get(term, 0) + update
            log_odds += update.take(cell_indices[term])

    boost([(index,) for index in feature_indices], _fit_feature_tree)
    predictions = sigmoid(model.log_odds(bins))
    interaction_scores = {
        pair: _score_interaction(
            _histogram(_get_cell_indices(bins, pair), pair, predictions, labels)
        )
        for pair in combinations(feature_indices, 2)
    }
    boost(
        sorted(interaction_scores, key=interaction_scores.get, reverse=True)[:pairs],
        _fit_pair_tree,
    )
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next larger value."""
    sorted_values = np.sort(values)
    upper_indices = np.unique(
        np.searchsorted(
            sorted_values,
            sorted_values[:: len(sorted_values) // (_NUM_BINS - 1) + 1],
            "right",
        )
    )
    upper_indices = upper_indices[upper_indices < len(sorted_values)]
    return (sorted_values[upper_indices - 1] + sorted_values[upper_indices]) / 2


def _get_cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    row, column = bins[list(term)] // (_NUM_BINS // _NUM_PAIR_BINS)
    return row * _NUM_PAIR_BINS + column


def _histogram(
    cell_indices: np.ndarray, term: Term, predictions: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Sum the residuals and their variances (Hessians) for each cell of a term's lookup table."""
    shape = (_NUM_BINS,) if len(term) == 1 else (_NUM_PAIR_BINS, _NUM_PAIR_BINS)
    sums = [
        np.bincount(cell_indices, weights, np.prod(shape))
        for weights in (labels - predictions, predictions * (1 - predictions))
    ]
    return np.reshape(sums, (2, *shape))


def _compute_leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_REGULARIZATION)


def _compute_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _compute_leaf_value(sums)


def _fit_feature_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a tree greedily and return each bin's leaf value. If splits tie on gain, use the middle one."""
    prefix_sums = histogram.cumsum(axis=1)
    if depth == 0 or histogram.shape[1] == 1:
        return np.full(histogram.shape[1], _compute_leaf_value(prefix_sums[:, -1]))
    gains = _compute_gain(prefix_sums[:, :-1]) + _compute_gain(
        prefix_sums[:, -1:] - prefix_sums[:, :-1]
    )
    best_splits = np.flatnonzero(gains == gains.max())
    child_histograms = np.split(
        histogram, [best_splits[len(best_splits) // 2] + 1], axis=1
    )
    return np.concatenate(
        [_fit_feature_tree(child, depth - 1) for child in child_histograms]
    )


def _compute_quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return quadrant sums for all split pairs, indexed by (statistic, row side, column side, row, column)."""
    prefix_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    row_sums = prefix_sums[:, :, -1:]
    column_sums = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    return np.moveaxis(
        np.array(
            [
                [prefix_sums, row_sums - prefix_sums],
                [
                    column_sums - prefix_sums,
                    total - row_sums - column_sums + prefix_sums,
                ],
            ]
        ),
        2,
        0,
    )


def _score_interaction(histogram: np.ndarray) -> float:
    return _compute_gain(_compute_quadrant_sums(histogram)).sum(axis=(0, 1)).max()


def _fit_pair_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split per feature and return each cell's leaf value."""
    quadrants = _compute_quadrant_sums(histogram)
    row_split, column_split = divmod(
        _compute_gain(quadrants).sum(axis=(0, 1)).argmax(), _NUM_PAIR_BINS
    )
    sides = [
        (np.arange(_NUM_PAIR_BINS) > split).astype(int)
        for split in (row_split, column_split)
    ]
    return _compute_leaf_value(quadrants[..., row_split, column_split])[np.ix_(*sides)]
