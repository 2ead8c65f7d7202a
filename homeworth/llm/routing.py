"""Learned vector routing: a balanced partitioning of a k-NN graph and a classifier that extends it to any vector.

This follows Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor search" (2020). All
training runs on a bounded sample.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from homeworth.llm.arrays import rank_within_groups
from homeworth.llm.descent import Adam

MAX_IMBALANCE = 0.1

_GRAPH_DEGREE = 32
_POINTS_PER_BATCH = 256
_SWEEPS = 40
_STEPS = 80
_LEARNING_RATE = 0.05


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. A query's inner-product ranking depends only on its direction."""
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1.0)


def build_neighbour_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbours by inner product, excluding itself."""
    points, graph = points.astype(np.float32), np.empty((len(points), degree), np.intp)
    for start in range(0, len(points), _POINTS_PER_BATCH):
        batch = slice(start, start + _POINTS_PER_BATCH)
        distances = -points[batch] @ points.T
        np.fill_diagonal(distances[:, batch], np.inf)
        graph[batch] = np.argpartition(distances, degree, axis=1)[:, :degree]
    return graph


def _count_edges_by_partition(
    graph: np.ndarray, labels: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Return a (points, partitions) matrix counting each point's incoming and outgoing edges per partition."""
    src = np.repeat(np.arange(len(graph)), graph.shape[1])
    dst = graph.ravel()
    flat_indices = np.concatenate(
        [src * n_partitions + labels[dst], dst * n_partitions + labels[src]]
    )
    return np.bincount(flat_indices, minlength=len(graph) * n_partitions).reshape(
        len(graph), n_partitions
    )


def init_balanced_partitions(
    points: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise equal-sized partitions, each from the unassigned points nearest to a randomly chosen one."""
    labels = np.empty(len(points), np.intp)
    unassigned = np.arange(len(points))
    for partition in range(n_partitions):
        nearest_first = unassigned[
            np.argsort(
                -points[unassigned] @ points[rng.choice(unassigned)], kind="stable"
            )
        ]
        selected, unassigned = np.split(
            nearest_first, [len(unassigned) // (n_partitions - partition)]
        )
        labels[selected] = partition
    return labels


def improve_cut(
    graph: np.ndarray, labels: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Reduce the edge cut by label propagation, keeping partition sizes within ``MAX_IMBALANCE`` of the mean.

    In each sweep, a random half of the points may move to the partition they share the most edges with. Moves with the
    largest gains take priority.
    """
    labels = labels.copy()
    nodes = np.arange(len(graph))
    mean_size = len(graph) / n_partitions
    min_size = math.floor((1 - MAX_IMBALANCE) * mean_size)
    max_size = math.ceil((1 + MAX_IMBALANCE) * mean_size)
    for _ in range(_SWEEPS):
        edge_counts = _count_edges_by_partition(graph, labels, n_partitions)
        sizes = np.bincount(labels, minlength=n_partitions)
        targets = edge_counts.argmax(axis=1)
        gains = edge_counts[nodes, targets] - edge_counts[nodes, labels]
        to_move = np.flatnonzero((gains > 0) & (rng.random(len(graph)) < 0.5))
        to_move = to_move[
            rank_within_groups(targets[to_move], -gains[to_move])
            < max_size - sizes[targets[to_move]]
        ]
        to_move = to_move[
            rank_within_groups(labels[to_move], -gains[to_move])
            < sizes[labels[to_move]] - min_size
        ]
        labels[to_move] = targets[to_move]
    return labels


class Router(NamedTuple):
    """Softmax classifier that predicts, from a vector's direction, which partition contains its neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    def log_odds(self, vectors: np.ndarray) -> np.ndarray:
        """Return a (vectors, partitions) logit matrix, summed in a fixed order so that batching cannot affect it."""
        return (
            np.einsum("vd,dp->vp", normalise_vectors(vectors), self.weights)
            + self.biases
        )

    def routes(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self.log_odds(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, n_partitions: int, seed: int) -> Router:
    """Partition the sample's k-NN graph and fit the classifier to each point's fraction of edges per partition."""
    if n_partitions == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    points = normalise_vectors(sample)
    graph = build_neighbour_graph(
        points, min(_GRAPH_DEGREE, len(points) // n_partitions // 2)
    )
    labels = improve_cut(
        graph, init_balanced_partitions(points, n_partitions, rng), n_partitions, rng
    )
    targets = _count_edges_by_partition(graph, labels, n_partitions).astype(np.float32)
    targets /= targets.sum(axis=1, keepdims=True)

    mean = points.mean(axis=0)
    std = (points - mean).std() + 1e-12
    features = np.column_stack([(points - mean) / std, np.ones(len(points))]).astype(
        np.float32
    )
    weights = np.zeros((features.shape[1], n_partitions), np.float32)
    optimiser = Adam(_LEARNING_RATE)
    for _ in range(_STEPS):
        logits = features @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        weights += optimiser.step(
            features.T @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
        )
    coefficients = weights[:-1] / std
    return Router(coefficients, weights[-1] - mean @ coefficients)
