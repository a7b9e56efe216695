"""Gradient-boosted trees for a small table of integer features, compiled to SQL."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class TrainingExamples(NamedTuple):
    """Distinct feature rows with their positive and negative example counts."""

    features: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray

    def only(self, selection: np.ndarray) -> TrainingExamples:
        return TrainingExamples(*(column[selection] for column in self))


class SplitNode(NamedTuple):
    """A split that takes the ``low`` branch if the feature is at most ``limit``. Leaves are floats."""

    feature: int
    limit: int
    low: SplitNode | float
    high: SplitNode | float


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    examples: TrainingExamples,
    num_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.5,
    regularization: float = 1.0,
) -> list[SplitNode | float]:
    """Fit trees whose outputs sum to log-odds. Each takes a Newton step on the logistic loss."""
    features = examples.features
    totals = examples.positives + examples.negatives
    splits = [
        (i, int(threshold))
        for i, column in enumerate(features.T)
        for threshold in np.unique(column)[:-1]
    ]
    if not splits:
        return []
    left_masks = np.column_stack(
        [features[:, i] <= threshold for i, threshold in splits]
    )

    def score_node(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + regularization)

    def build_tree(
        derivatives: np.ndarray, rows: np.ndarray, remaining_depth: int
    ) -> SplitNode | float:
        node_sums = derivatives[:, rows].sum(axis=1)
        if remaining_depth:
            left_sums = derivatives[:, rows] @ left_masks[rows]
            gains = (
                score_node(*left_sums)
                + score_node(*(node_sums[:, None] - left_sums))
                - score_node(*node_sums)
            )
            best_split = gains.round(6).argmax()
            if gains[best_split] > regularization:
                children = (
                    rows[left_masks[rows, best_split]],
                    rows[~left_masks[rows, best_split]],
                )
                return SplitNode(
                    *splits[best_split],
                    *(
                        build_tree(derivatives, child_rows, remaining_depth - 1)
                        for child_rows in children
                    ),
                )
        return round(
            float(learning_rate * node_sums[0] / (node_sums[1] + regularization)), 4
        )

    trees, margins = [], np.zeros(len(features))
    for _ in range(num_trees):
        probabilities = logistic(margins)
        expected = totals * probabilities
        derivatives = np.stack(
            (examples.positives - expected, expected * (1 - probabilities))
        )
        trees.append(build_tree(derivatives, np.arange(len(features)), max_depth))
        margins += predict(trees[-1:], features)
    return trees


def predict(trees: Sequence[SplitNode | float], features: np.ndarray) -> np.ndarray:
    """Return the margin (sum of tree outputs) for each feature row."""
    margins = np.zeros(len(features))
    for tree in trees:
        if isinstance(tree, SplitNode):
            low, high = (predict([child], features) for child in (tree.low, tree.high))
            margins += np.where(features[:, tree.feature] <= tree.limit, low, high)
        else:
            margins += tree
    return margins


def trees_sql(trees: Sequence[SplitNode | float], features_sql: str) -> str:
    """Build a SQL expression that sums the tree outputs for the feature array ``features_sql``."""

    def compile_node(node: SplitNode | float) -> str:
        if not isinstance(node, SplitNode):
            return f"{node!r}D"
        condition = f"{features_sql}[{node.feature}] <= {node.limit}"
        return f"if({condition}, {compile_node(node.low)}, {compile_node(node.high)})"

    return f"({' + '.join(map(compile_node, trees)) or '0D'})"


def calibrate(margins: np.ndarray, examples: TrainingExamples) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    positives = examples.positives
    negatives = examples.negatives
    # Label smoothing keeps the fit finite when the classes are perfectly separable.
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    inputs = np.stack((margins, np.ones(len(margins))))
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = logistic(coefficients @ inputs)
        hessian = (
            inputs * (positives + negatives) * probabilities * (1 - probabilities)
        ) @ inputs.T
        gradient = inputs @ (targets - (positives + negatives) * probabilities)
        coefficients += np.linalg.solve(hessian + 1e-6 * np.eye(2), gradient)
    return round(float(coefficients[0]), 6), round(float(coefficients[1]), 6)


def find_min_cost_threshold(
    probabilities: np.ndarray, examples: TrainingExamples, miss_cost: float
) -> float:
    """Return the decision threshold with the lowest misclassification cost.

    A false positive costs 1 and a false negative costs ``miss_cost``. Ties go to the threshold
    closest to the optimum for perfectly calibrated probabilities.
    """
    thresholds = np.arange(1, 100) / 100
    predicted_positive = probabilities >= thresholds[:, None]
    costs = predicted_positive @ examples.negatives + miss_cost * (
        ~predicted_positive @ examples.positives
    )
    best_thresholds = thresholds[costs == costs.min()]
    return float(
        best_thresholds[np.abs(best_thresholds - 1 / (1 + miss_cost)).argmin()]
    )
