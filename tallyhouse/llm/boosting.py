"""Gradient-boosted trees for binary classification with monotonic constraints."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NUM_BINS = 128
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-3


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays.

    A row is routed to ``left[node]``, or to ``left[node] + 1`` if it exceeds the threshold.
    A leaf is its own left child and has an infinite threshold, so all rows take ``depth`` steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        directions: np.ndarray,
        num_trees: int = 40,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> Self:
        """Fit the ensemble using histogram-based Newton boosting with logistic loss.

        ``directions`` sets each feature's monotonic constraint on the score: 1 for non-decreasing,
        -1 for non-increasing, and 0 for unconstrained.
        """
        builder = _TreeBuilder(features, directions)
        bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        scores, roots = np.full(len(labels), bias), []
        for _ in range(num_trees):
            probs = sigmoid(scores)
            roots.append(len(builder.nodes))
            step = builder.grow(labels - probs, probs * (1 - probs), depth)
            scores += learning_rate * step
        feature, threshold, left, value = map(np.array, zip(*builder.nodes))
        return cls(
            bias,
            depth,
            np.array(roots),
            feature,
            threshold,
            left,
            learning_rate * value,
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


class _TreeBuilder:
    """Builds trees in a shared list of ``(feature, threshold, left, value)`` nodes."""

    def __init__(self, features: np.ndarray, directions: np.ndarray):
        self.nodes, self.directions = [], directions
        self.edges = [_compute_bin_edges(column) for column in features.T]
        binned = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]
        self.bins = np.column_stack(binned)

    def grow(
        self, residuals: np.ndarray, hessians: np.ndarray, depth: int
    ) -> np.ndarray:
        """Add a tree and return its prediction for each training row.

        A split on a constrained feature bounds both subtrees at the midpoint of the child values,
        so deeper splits cannot violate monotonicity.
        """
        predictions = np.zeros(len(residuals))
        stack = [(len(self.nodes), np.arange(len(residuals)), depth, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node, rows, remaining_depth, bounds = stack.pop()
            node_stats = residuals[rows], hessians[rows]
            split = (
                self._best_split(self.bins[rows], *node_stats, bounds)
                if remaining_depth
                else None
            )
            if split is None:
                predictions[rows] = value = _leaf_value_and_gain(
                    node_stats[0].sum(), node_stats[1].sum(), bounds
                )[0]
                self.nodes[node] = (0, np.inf, node, value)
                continue
            feature, split_bin, midpoint = split
            left = len(self.nodes)
            lower_range = (bounds[0], midpoint)
            upper_range = (midpoint, bounds[1])
            self.nodes[node] = (feature, self.edges[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            child_bounds = {
                0: (bounds, bounds),
                1: (lower_range, upper_range),
                -1: (upper_range, lower_range),
            }
            left_bounds, right_bounds = child_bounds[self.directions[feature]]
            left_mask = self.bins[rows, feature] <= split_bin
            stack.append((left, rows[left_mask], remaining_depth - 1, left_bounds))
            stack.append(
                (left + 1, rows[~left_mask], remaining_depth - 1, right_bounds)
            )
        return predictions

    def _best_split(
        self,
        bins: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple,
    ) -> tuple[int, int, float] | None:
        num_features = bins.shape[1]
        flat_bins = (bins + _NUM_BINS * np.arange(num_features)).ravel()
        residual_sum, hessian_sum = (
            np.bincount(
                flat_bins, np.repeat(weights, num_features), num_features * _NUM_BINS
            )
            .reshape(num_features, -1)
            .cumsum(1)
            for weights in (residuals, hessians)
        )
        left, left_gain = _leaf_value_and_gain(residual_sum, hessian_sum, bounds)
        right, right_gain = _leaf_value_and_gain(
            residual_sum[:, -1:] - residual_sum,
            hessian_sum[:, -1:] - hessian_sum,
            bounds,
        )
        gain = left_gain + right_gain - left_gain[:, -1:]
        gain[self.directions[:, None] * (right - left) < 0] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left[best] + right[best]) / 2)
            if gain[best] > _MIN_SPLIT_GAIN
            else None
        )


def _leaf_value_and_gain(
    residual_sum: np.ndarray, hessian_sum: np.ndarray, bounds: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
    value = np.clip(residual_sum / (hessian_sum + _L2_PENALTY), *bounds)
    return value, value * residual_sum - value**2 * (hessian_sum + _L2_PENALTY) / 2


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges midway between distinct values, at quantiles and in the widest gaps."""
    values = np.unique(column)
    gaps = np.diff(values)
    quantile_indices = np.arange(len(gaps))[:: len(gaps) // (_NUM_BINS - 16) + 1]
    edge_indices = np.union1d(quantile_indices, np.argsort(-gaps)[:15])
    return values[edge_indices] + gaps[edge_indices] / 2
