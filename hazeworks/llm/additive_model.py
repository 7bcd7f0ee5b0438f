"""A generalized additive classifier with pairwise interactions (GA2M).

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Features are discretized into quantile bins. Cyclic boosting fits a shallow tree to one
feature at a time and adds it to that feature's lookup table. The pairs that best explain the
residuals then get two-dimensional tables in the same way. A score is a sum of table entries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from hazeworks.llm.arrays import sigmoid

# The feature indices of a lookup table: one for a main effect, two for an interaction.
Term = tuple[int, ...]

# Added to each leaf's Hessian sum to shrink the values of leaves with few examples.
_L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Each cycle adds one tree of `depth` levels to every table."""

    bins: int = 32
    pairs: int = 8
    cycles: int = 60
    depth: int = 2
    learning_rate: float = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """An interpretable model with bin edges per feature and a log-odds lookup table per term."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]
    examples: int

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bins[list(term)])]
        return sigmoid(logits)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Compute each leaf's gain (loss reduction) from its residual and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _find_best_split(histogram: np.ndarray, axis: int) -> tuple[float, int, int]:
    marginal = (
        np.moveaxis(histogram, axis, 1)
        .reshape(2, histogram.shape[axis], -1)
        .sum(axis=2)
    )
    cumulative = marginal.cumsum(axis=1)
    gains = _leaf_gain(cumulative[:, :-1]) + _leaf_gain(
        cumulative[:, -1:] - cumulative[:, :-1]
    )
    return gains.max(), axis, gains.argmax() + 1


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree to a histogram and return the leaf value of each cell."""
    axes = [axis for axis in range(1, histogram.ndim) if histogram.shape[axis] > 1]
    if depth == 0 or not axes:
        residual, hessian = histogram.reshape(2, -1).sum(axis=1)
        return np.full(histogram.shape[1:], residual / (hessian + _L2_REGULARIZATION))
    _, axis, split_index = max(_find_best_split(histogram, axis) for axis in axes)
    children = np.split(histogram, [split_index], axis)
    return np.concatenate([_fit_tree(child, depth - 1) for child in children], axis - 1)


def _interaction_strength(histogram: np.ndarray) -> float:
    """Return the gain of the best four-quadrant split of a feature pair's histogram."""
    cumulative = histogram.cumsum(axis=1).cumsum(axis=2)
    row_cumsum = cumulative[:, :, -1:]
    col_cumsum = cumulative[:, -1:, :]
    total = cumulative[:, -1:, -1:]
    quadrants = (
        cumulative,
        row_cumsum - cumulative,
        col_cumsum - cumulative,
        total - row_cumsum - col_cumsum + cumulative,
    )
    return sum(map(_leaf_gain, quadrants)).max()


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to 0/1 labels. With no training examples, every predicted probability is 0.5."""
    n_samples, n_features = features.shape
    if n_samples == 0:
        return AdditiveModel([np.empty(0)] * n_features, 0.0, {}, 0)
    quantiles = np.arange(1, params.bins) / params.bins
    edges = [np.unique(np.quantile(feature, quantiles)) for feature in features.T]
    intercept = float(np.log((labels.sum() + 0.5) / (n_samples - labels.sum() + 0.5)))
    model = AdditiveModel(edges, intercept, {}, n_samples)
    bins = model.bins(features)
    logits = np.full(n_samples, intercept)

    def get_table_shape(term: Term) -> list[int]:
        return [len(edges[feature]) + 1 for feature in term]

    def get_cell_indices(term: Term) -> np.ndarray:
        return np.ravel_multi_index(bins[list(term)], get_table_shape(term))

    def build_histogram(term: Term) -> np.ndarray:
        probs = sigmoid(logits)
        indices = get_cell_indices(term)
        n_cells = np.prod(get_table_shape(term))
        sums = [
            np.bincount(indices, weights, n_cells)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, [2, *get_table_shape(term)])

    def boost(terms: Sequence[Term]) -> None:
        for term in list(terms) * params.cycles:
            step = params.learning_rate * _fit_tree(build_histogram(term), params.depth)
            model.tables[term] = model.tables.get(term, 0) + step
            np.add(logits, step.take(get_cell_indices(term)), out=logits)

    feature_indices = range(n_features)
    boost([(feature,) for feature in feature_indices])
    pair_gains = {
        pair: _interaction_strength(build_histogram(pair))
        for pair in combinations(feature_indices, 2)
    }
    boost(sorted(pair_gains, key=pair_gains.get, reverse=True)[: params.pairs])
    return model
