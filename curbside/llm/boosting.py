"""Gradient-boosted trees that are fitted on a small table and then run as one SQL expression."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from curbside.llm.fitting import sigmoid

_RIDGE = 1.0
_MIN_GAIN = 0.5


class Split(NamedTuple):
    """An internal tree node. Leaves are stored as plain floats."""

    feature: int
    limit: int
    at_most: "Split | float"
    above: "Split | float"


class BoostedTrees(NamedTuple):
    """A tree ensemble over named integer features whose leaf values sum to a label's log-odds."""

    features: Sequence[str]
    trees: list[Split | float]

    @classmethod
    def fit(
        cls,
        features: Sequence[str],
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 4,
        learning_rate: float = 0.5,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss. Values in ``rows`` must be non-negative."""
        trees, margins = [], np.zeros(len(rows))
        for _ in range(n_trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    rows, labels - probs, probs * (1 - probs), depth, learning_rate
                )
            )
            margins += _predict_tree(trees[-1], rows)
        return cls(features, trees)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, rows) for tree in self.trees)

    def sql(self, struct_name: str) -> str:
        """Build a Spark SQL expression that computes the margin from a struct of features."""

        def node_to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            condition = f"{struct_name}.{self.features[node.feature]} <= {node.limit}"
            return f"if({condition}, {node_to_sql(node.at_most)}, {node_to_sql(node.above)})"

        # Sum a flat array, because the analyzer needs one pass per level of chained additions.
        return f"aggregate(array({', '.join(map(node_to_sql, self.trees))}), 0D, (a, b) -> a + b)"


def _grow_tree(
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    resid_sum = residuals.sum()
    hess_sum = hessians.sum()
    best_gain = resid_sum**2 / (hess_sum + _RIDGE) + _MIN_GAIN
    best_split = None
    for feature, values in enumerate(rows.T if depth and len(rows) else []):
        left_resid, left_hess = (
            np.bincount(values, x).cumsum() for x in (residuals, hessians)
        )
        gains = left_resid**2 / (left_hess + _RIDGE)
        gains += (resid_sum - left_resid) ** 2 / (hess_sum - left_hess + _RIDGE)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(learning_rate * resid_sum / (hess_sum + _RIDGE))
    is_left = rows[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            rows[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, *children)


def _predict_tree(node: Split | float, rows: np.ndarray) -> np.ndarray:
    if not isinstance(node, Split):
        return np.full(len(rows), node)
    is_left = rows[:, node.feature] <= node.limit
    return np.where(
        is_left, _predict_tree(node.at_most, rows), _predict_tree(node.above, rows)
    )
