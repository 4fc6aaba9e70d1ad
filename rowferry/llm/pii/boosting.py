"""Gradient-boosted trees that are fitted on a sample and evaluated as a column expression."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.once import let
from rowferry.llm.calibration import sigmoid

_QUANTILES = np.linspace(0, 1, 33)
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class DecisionTree:
    """A complete binary tree: node n branches to 2n + 2 if feature > threshold, else to 2n + 1."""

    features: list[int]
    cuts: list[float]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of equal-depth trees whose leaf values sum to the positive-class log-odds."""

    depth: int
    trees: list[DecisionTree]

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        n_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit 0/1 labels by Newton steps on the logistic loss, splitting features at quantiles."""
        splits = [
            (feature, float(threshold))
            for feature, values in enumerate(x.T)
            for threshold in np.unique(np.quantile(values, _QUANTILES, method="lower"))
        ]
        split_masks = np.column_stack(
            [x[:, feature] > threshold for feature, threshold in splits]
        ).astype(float)
        margins, trees = np.zeros(len(x)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            grad_hess = np.stack([y - probs, probs * (1 - probs)])
            node, tree_splits = np.zeros(len(x), int), []
            for level in range(depth):
                best_splits = _find_best_splits(grad_hess, node, 2**level, split_masks)
                tree_splits += [splits[split] for split in best_splits]
                node = 2 * node + split_masks[
                    np.arange(len(x)), best_splits[node]
                ].astype(int)
            grad_sum, hess_sum = (np.bincount(node, row, 2**depth) for row in grad_hess)
            leaves = learning_rate * grad_sum / (hess_sum + _LEAF_PENALTY)
            margins += leaves[node]
            trees.append(
                DecisionTree(
                    *map(list, zip(*tree_splits, strict=True)), leaves.tolist()
                )
            )
        return cls(depth, trees)

    def of_array(self, x: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        margins = np.zeros(len(x))
        for tree in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                values = x[np.arange(len(x)), np.take(tree.features, node)]
                node = 2 * node + 1 + (values > np.take(tree.cuts, node))
            margins += np.take(tree.leaves, node - len(tree.cuts))
        return margins

    def of_column(self, features: Column) -> Column:
        """Return the log-odds for a feature array; the trees are a single literal in the plan."""
        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])),
            "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>",
        )

        def predict_margin(x: Column) -> Column:
            def predict_tree(tree: Column) -> Column:
                def descend(node: Column, _: Column) -> Column:
                    is_above = x[tree["features"][node]] > tree["cuts"][node]
                    return 2 * node + 1 + is_above.cast("int")

                leaf_node = F.aggregate(
                    F.lit(list(range(self.depth))), F.lit(0), descend
                )
                return tree["leaves"][leaf_node - (2**self.depth - 1)]

            return F.aggregate(
                trees, F.lit(0.0), lambda margin, tree: margin + predict_tree(tree)
            )

        return let(features, predict_margin)


def _find_best_splits(
    grad_hess: np.ndarray, node: np.ndarray, n_nodes: int, split_masks: np.ndarray
) -> np.ndarray:
    """Return the index of the highest-gain column of `split_masks` for each node in a level."""
    by_node = grad_hess[:, None, :] * (node == np.arange(n_nodes)[:, None])
    right = (by_node.reshape(2 * n_nodes, -1) @ split_masks).reshape(2, n_nodes, -1)
    left = by_node.sum(axis=2, keepdims=True) - right
    gains = sum(
        grad_sum**2 / (hess_sum + _LEAF_PENALTY) for grad_sum, hess_sum in (left, right)
    )
    # Round so that equally good splits tie regardless of floating-point summation order.
    return gains.round(6).argmax(axis=1)
