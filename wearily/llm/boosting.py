"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingOptions:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble in shared node arrays. A leaf's left and right child point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    prior: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1, vectorised over rows and trees."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(rows, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return logistic(self.prior + self.value[nodes].sum(axis=1))


def logistic(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -margin))


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    directions: np.ndarray,
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Fit a classifier on 0/1 labels using logistic loss and histogram-based splits.

    ``directions`` sets each feature's monotonic constraint on the probability: 1 is non-decreasing,
    -1 is non-increasing and 0 is unconstrained. With no rows, the model predicts 0.5.
    """
    builder = _TreeBuilder(rows, directions, options)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margin = np.full(len(labels), prior)
    roots = []
    for _ in range(options.trees):
        predicted = logistic(margin)
        root, outputs = builder.add_tree(
            predicted - labels, predicted * (1 - predicted)
        )
        roots.append(root)
        margin += outputs
    return BoostedTrees(
        np.array(roots), *map(np.array, zip(*builder.nodes)), options.depth, prior
    )


class _TreeBuilder:
    """Appends trees to ``nodes``, a list of (feature, threshold, left, right, value)."""

    def __init__(
        self, rows: np.ndarray, directions: np.ndarray, options: BoostingOptions
    ) -> None:
        self.rows = rows
        self.directions = directions
        self.options = options
        self.binned = np.column_stack(
            [_assign_bins(column, options.bins) for column in rows.T]
        )
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(
        self, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Grow one tree and return its root index and each row's margin update."""
        outputs = np.zeros(len(gradient))

        def grow(indices: np.ndarray, depth: int, low: float, high: float) -> int:
            node = len(self.nodes)
            grad_hess = gradient[indices], hessian[indices]
            weight, _ = self._best_weight(
                grad_hess[0].sum(), grad_hess[1].sum(), low, high
            )
            outputs[indices] = value = self.options.learning_rate * weight
            self.nodes.append((0, 0.0, node, node, value))
            if depth == 0 or not (
                split := self._best_split(indices, *grad_hess, low, high)
            ):
                return node
            feature, split_bin, midpoint = split
            left_mask = self.binned[indices, feature] <= split_bin
            # Enforce monotonicity by keeping the subtrees' weights on either side of the midpoint.
            left_bounds, right_bounds = {
                1: ((low, midpoint), (midpoint, high)),
                0: ((low, high), (low, high)),
                -1: ((midpoint, high), (low, midpoint)),
            }[self.directions[feature]]
            left = grow(indices[left_mask], depth - 1, *left_bounds)
            right = grow(indices[~left_mask], depth - 1, *right_bounds)
            values = self.rows[indices, feature]
            threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
            self.nodes[node] = (feature, threshold, left, right, 0.0)
            return node

        return (
            grow(np.arange(len(gradient)), self.options.depth, -np.inf, np.inf),
            outputs,
        )

    def _best_weight(self, gradient, hessian, low: float, high: float):
        """Return the optimal leaf weight within the bounds, and its loss reduction."""
        regularised_hessian = hessian + self.options.l2
        weight = np.clip(-gradient / regularised_hessian, low, high)
        return weight, -weight * (gradient + regularised_hessian * weight / 2)

    def _best_split(
        self,
        indices: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        *bounds: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, mean child weight), or None."""
        n_features = self.binned.shape[1]
        n_bins = self.options.bins
        flat_bins = (self.binned[indices] + n_bins * np.arange(n_features)).ravel()
        histograms = [
            np.bincount(
                flat_bins, np.repeat(weights, n_features), n_features * n_bins
            ).reshape(n_features, n_bins)
            for weights in (gradient, hessian, np.ones(len(indices)))
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        left_weight, left_gain = self._best_weight(left[0], left[1], *bounds)
        right_weight, right_gain = self._best_weight(right[0], right[1], *bounds)
        _, parent_gain = self._best_weight(gradient.sum(), hessian.sum(), *bounds)
        is_valid = (
            np.minimum(left[2], right[2]) >= max(self.options.min_leaf_rows, 1)
        ) & (self.directions[:, None] * (right_weight - left_weight) >= 0)
        gain = np.where(is_valid, left_gain + right_gain - parent_gain, 0.0)
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] <= 1e-9:
            return None
        return int(best[0]), int(best[1]), (left_weight[best] + right_weight[best]) / 2


def _assign_bins(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Assign values to quantile bins, with extra bin edges at the widest gaps between values."""
    sorted_values = np.sort(column)
    if len(sorted_values) < 2:
        return np.zeros(len(column), np.int64)
    n_gaps = n_bins // 8
    quantile_idx = np.linspace(0, len(sorted_values) - 1, n_bins - n_gaps + 1)[
        1:-1
    ].astype(int)
    gap_idx = np.argsort(-np.diff(sorted_values), kind="stable")[:n_gaps]
    return np.searchsorted(
        np.unique(sorted_values[np.concatenate([quantile_idx, gap_idx])]), column
    )
