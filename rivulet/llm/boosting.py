"""Gradient-boosted trees over a handful of yes-or-no features.

Rows with equal features are one pattern with two counts, so the size of the
training set does not matter.
"""

from __future__ import annotations

import numpy as np


def _best_split(bits: np.ndarray, gradient: np.ndarray, weight: np.ndarray, inside: np.ndarray) -> int:
    """The feature whose two sides have the greatest gain."""
    g, w = np.where(inside, gradient, 0), np.where(inside, weight, 0)
    yes_g, yes_w = g @ bits, w @ bits
    gain = yes_g**2 / (yes_w + 1) + (g.sum() - yes_g) ** 2 / (w.sum() - yes_w + 1)
    return int(np.argmax(gain))


def boosted_scores(bits: np.ndarray, positive: np.ndarray, total: np.ndarray, rounds: int = 60, rate: float = 0.3) -> np.ndarray:
    """Probability of each pattern after ``rounds`` trees of depth two.

    ``bits`` has a row for each pattern, ``positive`` and ``total`` its counts;
    patterns that never occur have zeros and are scored by what resembles them.
    """
    bits = bits.astype(np.float64)
    share = (positive.sum() + 0.5) / (total.sum() + 1)
    score = np.full(len(bits), np.log(share / (1 - share)))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = positive - total * p, total * p * (1 - p)
        root = bits[:, _best_split(bits, gradient, weight, np.ones(len(bits), dtype=bool))] > 0
        for side in (root, ~root):
            split = bits[:, _best_split(bits, gradient, weight, side)] > 0
            for leaf in (side & split, side & ~split):
                score[leaf] += rate * gradient[leaf].sum() / (weight[leaf].sum() + 1)
    return 1 / (1 + np.exp(-score))


def calibrated_threshold(score: np.ndarray, positive: np.ndarray, total: np.ndarray, precision: float) -> float:
    """The lowest score from which up every level of scores has the wanted share of positives; above 1 if none has."""
    threshold = 1.1
    for level in np.unique(score[total > 0])[::-1]:
        at = score == level
        if positive[at].sum() < precision * total[at].sum():
            break
        threshold = level
    return threshold
