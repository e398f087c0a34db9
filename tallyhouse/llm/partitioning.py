"""Partition a vector space from a sample (Dong et al., Learning Space Partitions, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A
small neural network is then trained to predict which partitions contain a vector's neighbours.
"""

from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np

_NUM_NEIGHBOURS = 15
_PROPAGATION_ITERATIONS = 12
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 400
_BATCH_SIZE = 256


def directions(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length. The vectors must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    degree = min(_NUM_NEIGHBOURS + 1, len(points))
    batches = np.array_split(points, ceil(len(points) / _BATCH_SIZE))
    ranked = (np.argpartition(batch @ points.T, -degree) for batch in batches)
    return np.vstack([order[:, -degree:].copy() for order in ranked])


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign points to partitions of at most ``ceil(len(points) / num_partitions)`` points each.

    Starts from recursive bisection along the directions of greatest variance. Balanced label
    propagation then moves points to the partition with most of their neighbours, until the edge cut
    stops decreasing.
    """
    labels = np.empty(len(points), np.int64)
    for partition_id, indices in enumerate(
        _bisect(points, np.arange(len(points)), num_partitions)
    ):
        labels[indices] = partition_id
    sources = np.repeat(np.arange(len(points)), graph.shape[1])
    targets = graph.ravel()
    sources, targets = np.concatenate([sources, targets]), np.concatenate(
        [targets, sources]
    )
    for _ in range(_PROPAGATION_ITERATIONS):
        votes = np.bincount(
            sources * num_partitions + labels[targets],
            minlength=len(points) * num_partitions,
        )
        new_labels = _assign_partitions(
            votes.reshape(-1, num_partitions), ceil(len(points) / num_partitions)
        )
        if np.sum(new_labels[sources] != new_labels[targets]) >= np.sum(
            labels[sources] != labels[targets]
        ):
            break
        labels = new_labels
    return labels


@dataclass(frozen=True)
class Router:
    """Neural network with one hidden layer that scores each partition for a vector."""

    layers: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int = 0) -> Self:
        """Partition the sample, then train with Adam to predict each point's neighbour partitions."""
        points = directions(sample)
        rng = np.random.default_rng(seed)
        graph = build_knn_graph(points)
        neighbour_labels = balanced_partition(points, graph, num_partitions)[graph]
        shapes = (
            (points.shape[1], _HIDDEN_UNITS),
            _HIDDEN_UNITS,
            (_HIDDEN_UNITS, num_partitions),
            num_partitions,
        )
        layers = [np.zeros(shape, np.float32) for shape in shapes]
        layers[0] += rng.standard_normal(shapes[0], np.float32) / 2
        router = cls(tuple(layers))
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in layers] for _ in range(2)
        )
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.integers(len(points), size=_BATCH_SIZE)
            soft_labels = np.eye(num_partitions, dtype=np.float32)[
                neighbour_labels[batch]
            ].mean(axis=1)
            gradients = router._gradients(points[batch], soft_labels)
            learning_rate = (
                0.02
                * (1 - step / _TRAINING_STEPS)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for layer, m, v, gradient in zip(
                layers, first_moments, second_moments, gradients
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                layer -= learning_rate * m / (np.sqrt(v) + 1e-8)
        return router

    @property
    def parts(self) -> int:
        return len(self.layers[-1])

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the logits for each vector (row) and partition (column)."""
        return self._forward(directions(vectors))[1]

    def _forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(points @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _gradients(
        self, points: np.ndarray, soft_labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hidden, logits = self._forward(points)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels
        ) / len(points)
        grad_hidden = (grad_logits @ self.layers[2].T) * (hidden > 0)
        return (
            points.T @ grad_hidden,
            grad_hidden.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        )


def _bisect(
    points: np.ndarray, indices: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    if num_partitions == 1:
        return [indices]
    centred = points[indices] - points[indices].mean(axis=0)
    projection = centred @ centred[0]
    for _ in range(10):
        projection = centred @ (
            centred.T @ (projection / (np.linalg.norm(projection) or 1))
        )
    half = num_partitions // 2
    left, right = np.split(
        indices[np.argsort(projection)], [len(indices) * half // num_partitions]
    )
    return _bisect(points, left, half) + _bisect(points, right, num_partitions - half)


def _assign_partitions(votes: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each point to its highest-voted partition with remaining capacity.

    An oversubscribed partition accepts the points with the most votes first.
    """
    labels = np.empty(len(votes), np.int64)
    remaining_capacity = np.full(votes.shape[1], capacity)
    unassigned = np.arange(len(votes))
    while len(unassigned):
        preferred = np.where(remaining_capacity > 0, votes[unassigned], -1).argmax(
            axis=1
        )
        order = np.lexsort([-votes[unassigned, preferred], preferred])
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < remaining_capacity[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        remaining_capacity -= np.bincount(
            preferred[accepted], minlength=len(remaining_capacity)
        )
        unassigned = unassigned[~accepted]
    return labels
