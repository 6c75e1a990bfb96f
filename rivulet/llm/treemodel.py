"""A yes-or-no graphical model over trees, with exact marginals by sum-product messages.

Many trees are handled as one forest.  A node's label depends on its features and on
its parent's label.  Messages pass from the leaves to the roots and back, one depth
at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``parent`` is -1 for roots; parents come before their children."""

    parent: np.ndarray
    depth: np.ndarray
    features: np.ndarray

    def levels(self) -> list[np.ndarray]:
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depth))[:-1]) if len(order) else []


@dataclass
class TreeModel:
    """Feature weights for a yes, and the score of each (parent's label, own label)."""

    weights: np.ndarray
    pair: np.ndarray


def marginals(model: TreeModel, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a yes for each node, and of each (parent's label, own label), zero for roots."""
    n, levels = len(forest.parent), forest.levels()
    below = np.zeros((n, 2))
    below[:, 1] = forest.features @ model.weights
    up = np.zeros((n, 2))
    for nodes in levels[:0:-1]:
        joint = below[nodes][:, None, :] + model.pair
        up[nodes] = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
        np.add.at(below, forest.parent[nodes], up[nodes])
    belief, pairs = below.copy(), np.zeros((n, 2, 2))
    for nodes in levels[1:]:
        above = belief[forest.parent[nodes]] - up[nodes]
        joint = above[:, :, None] + model.pair + below[nodes][:, None, :]
        joint -= joint.max(axis=(1, 2), keepdims=True)
        p = np.exp(joint)
        pairs[nodes] = p / p.sum(axis=(1, 2), keepdims=True)
        down = np.logaddexp(above[:, 0, None] + model.pair[0], above[:, 1, None] + model.pair[1])
        belief[nodes] = below[nodes] + down
        belief[nodes] -= belief[nodes].max(axis=1, keepdims=True)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), pairs


def fit(forest: Forest, labels: np.ndarray, steps: int = 300, decay: float = 1e-4) -> TreeModel:
    """Most likely weights for labelled trees: observed minus expected counts are the gradient."""
    child = forest.parent >= 0
    observed = np.zeros((2, 2))
    np.add.at(observed, (labels[forest.parent[child]], labels[child]), 1)
    model = TreeModel(np.zeros(forest.features.shape[1]), np.zeros((2, 2)))
    n = max(len(labels), 1)
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in (model.weights, model.pair)]
    for step in range(1, steps + 1):
        p, pairs = marginals(model, forest)
        gradients = [(labels - p) @ forest.features / n, (observed - pairs.sum(axis=0)) / n]
        for value, gradient, (mean, square) in zip((model.weights, model.pair), gradients, moments):
            gradient = gradient - decay * value
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model
