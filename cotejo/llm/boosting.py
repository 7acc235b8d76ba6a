"""Gradient-boosted trees: training on a bounded sample, compilation to a Spark SQL expression, and calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cotejo.llm.arrays import sigmoid

N_LEVELS = 64
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
_MIN_GAIN = 0.1
_NEWTON_STEPS = 30


class Split(NamedTuple):
    """An internal tree node. Leaves are stored as plain floats."""

    feature: int
    limit: int
    up_to_limit: Split | float
    above_limit: Split | float


Tree = Split | float


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    gradient = gradients.sum()
    hessian = hessians.sum()
    n_features = features.shape[1]
    if depth:
        bins = (features + N_LEVELS * np.arange(n_features)).ravel()
        left_gradient, left_hessian = (
            np.bincount(bins, np.repeat(values, n_features), N_LEVELS * n_features)
            .reshape(n_features, -1)
            .cumsum(1)
            for values in (gradients, hessians)
        )
        gains = left_gradient**2 / (left_hessian + _L2_PENALTY)
        gains += (gradient - left_gradient) ** 2 / (
            hessian - left_hessian + _L2_PENALTY
        )
        if gains.max() - gradient**2 / (hessian + _L2_PENALTY) > _MIN_GAIN:
            feature, threshold = divmod(int(gains.argmax()), N_LEVELS)
            left = features[:, feature] <= threshold
            children = (
                _grow_tree(features[idx], gradients[idx], hessians[idx], depth - 1)
                for idx in (left, ~left)
            )
            return Split(feature, threshold, *children)
    return float(-_LEARNING_RATE * gradient / (hessian + _L2_PENALTY))


def _predict(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    left = features[:, tree.feature] <= tree.limit
    return np.where(
        left, _predict(tree.up_to_limit, features), _predict(tree.above_limit, features)
    )


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Sum the tree predictions for each row to get the log-odds of the positive class."""
    return sum((_predict(tree, features) for tree in trees), np.zeros(len(features)))


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> list[Tree]:
    """Fit trees by second-order boosting with logistic loss. Features must be integers in ``[0, N_LEVELS)``."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(_grow_tree(features, probs - labels, probs * (1 - probs), depth))
        margins += _predict(trees[-1], features)
    return trees


def margin_sql(trees: list[Tree], features_col: str) -> str:
    """Build the SQL equivalent of :func:`predict_margins` for an integer array column."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        condition = f"{features_col}[{tree.feature}] <= {tree.limit}"
        return f"CASE WHEN {condition} THEN {to_sql(tree.up_to_limit)} ELSE {to_sql(tree.above_limit)} END"

    return f"aggregate(array({', '.join(map(to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    design = np.c_[margins, np.ones(len(margins))]
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(hessian, design.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def best_threshold(probs: np.ndarray, labels: np.ndarray, beta: float) -> float:
    """Return the threshold that maximizes F-beta, midway between held-out probabilities, or 1 without positives."""
    if not labels.any():
        return 1.0
    unique_probs = np.unique(np.append(probs, 0))
    thresholds = (unique_probs[1:] + unique_probs[:-1]) / 2
    n_predicted_pos, n_true_pos = (
        len(p) - np.searchsorted(np.sort(p), thresholds) for p in (probs, probs[labels])
    )
    return float(
        thresholds[np.argmax(n_true_pos / (beta**2 * labels.sum() + n_predicted_pos))]
    )
