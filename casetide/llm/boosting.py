"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64
_RIDGE = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in one set of parallel arrays.

    A row moves from a node to ``left[node]``, or to ``left[node] + 1`` if its ``feature`` exceeds the
    ``threshold``. Leaves point to themselves, so traversal is ``depth`` steps vectorised over rows and trees.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``features``."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass
class _Node:
    value: float
    left: int
    feature: int = 0
    threshold: float = np.inf


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    n_trees: int = 60,
    max_depth: int = 3,
    learning_rate: float = 0.2,
    min_leaf_rows: int = 3,
) -> Forest:
    """Fit trees to the logistic loss using Newton boosting and histogram-based splits.

    A constraint of 1 makes the score non-decreasing in that feature, -1 makes it non-increasing, and
    0 leaves it unconstrained. With no training examples, every score is 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    builder = _TreeBuilder(features, np.asarray(monotonic_constraints), min_leaf_rows)
    logits = np.full(len(labels), bias)
    roots = []
    for _ in range(n_trees):
        roots.append(len(builder.nodes))
        scores = sigmoid(logits)
        logits += learning_rate * builder.add_tree(
            labels - scores, scores * (1 - scores), max_depth
        )
    feature, threshold, left, value = (
        np.array([getattr(node, name) for node in builder.nodes])
        for name in ("feature", "threshold", "left", "value")
    )
    return Forest(
        bias,
        max_depth,
        np.array(roots),
        feature,
        threshold,
        left,
        learning_rate * value,
    )


class _TreeBuilder:
    """Builds trees on binned features and appends their nodes to one list."""

    def __init__(
        self,
        features: np.ndarray,
        monotonic_constraints: np.ndarray,
        min_leaf_rows: int,
    ):
        self.nodes: list[_Node] = []
        self._features = features
        self._directions = monotonic_constraints
        self._min_leaf_rows = min_leaf_rows
        ranks = np.column_stack(
            [np.searchsorted(np.sort(column), column) for column in features.T]
        )
        self._bins = ranks * _BINS // max(len(features), 1)

    def add_tree(
        self, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
    ) -> np.ndarray:
        """Build one tree and return its prediction for each training example."""
        predictions = np.empty(len(residuals))
        root = self._add_leaf(residuals.sum() / (hessians.sum() + _RIDGE))
        stack = [(root, np.arange(len(residuals)), max_depth, (-np.inf, np.inf))]
        while stack:
            node, rows, levels, limits = stack.pop()
            predictions[rows] = node.value
            split = (
                self._best_split(
                    rows, residuals[rows], hessians[rows], node.value, limits
                )
                if levels
                else None
            )
            if split is None:
                continue
            node.feature, split_bin, values = split
            left_mask = self._bins[rows, node.feature] <= split_bin
            column = self._features[rows, node.feature]
            node.threshold, node.left = (
                column[left_mask].max() + column[~left_mask].min()
            ) / 2, len(self.nodes)

            # For a constrained split, bound both subtrees at the midpoint to preserve monotonicity.
            lower = (limits[0], values.mean())
            upper = (values.mean(), limits[1])
            child_limits = {1: (lower, upper), 0: (limits, limits), -1: (upper, lower)}[
                self._directions[node.feature]
            ]
            for value, mask, side_limits in zip(
                values, (left_mask, ~left_mask), child_limits, strict=True
            ):
                stack.append(
                    (self._add_leaf(value), rows[mask], levels - 1, side_limits)
                )
        return predictions

    def _add_leaf(self, value: float) -> _Node:
        self.nodes.append(_Node(value, left=len(self.nodes)))
        return self.nodes[-1]

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        value: float,
        limits: tuple[float, float],
    ) -> tuple[int, int, np.ndarray] | None:
        """Return the best valid split as (feature, last left bin, child values), or None if there is no gain."""
        resid_sum, hess_sum, count = (
            self._side_sums(rows, weights) for weights in (residuals, hessians, None)
        )
        values = np.clip(resid_sum / (hess_sum + _RIDGE), *limits)
        parent_gain = 2 * residuals.sum() * value - (hessians.sum() + _RIDGE) * value**2
        gains = (2 * resid_sum * values - (hess_sum + _RIDGE) * values**2).sum(
            axis=0
        ) - parent_gain
        gains[count.min(axis=0) < self._min_leaf_rows] = 0
        gains[self._directions[:, None] * (values[1] - values[0]) < 0] = 0
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (feature, split_bin, values[:, feature, split_bin])
            if gains[feature, split_bin] > 1e-9
            else None
        )

    def _side_sums(self, rows: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
        """Return the left and right sums for every candidate split, indexed by side, feature and bin."""
        left = np.cumsum(
            [np.bincount(bins, weights, _BINS) for bins in self._bins[rows].T], axis=1
        )
        return np.stack([left, left[:, -1:] - left])
