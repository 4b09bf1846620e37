"""Two boosted models of a yes-or-no label, small enough to fit in memory and to send to tasks.

Both minimise logistic loss with Newton steps on histograms of binned features. Features are
matrices with one row per feature and one column per example.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to the curvature of every leaf, which pulls leaves with little evidence towards zero.
_L2_PENALTY = 1.0

Term = tuple[int, ...]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LookupTable:
    """What one feature, or one pair of features, adds to the log odds in each of its bins."""

    term: Term
    edges: tuple[np.ndarray, ...]
    values: np.ndarray

    @classmethod
    def blank(cls, features: np.ndarray, term: Term, bins: int) -> LookupTable:
        """A table of zeros, with bins that suit these features."""
        edges = tuple(_compute_bin_edges(features[feature], bins) for feature in term)
        return cls(term, edges, np.zeros([len(axis) + 1 for axis in edges]))

    def cells(self, features: np.ndarray) -> np.ndarray:
        """The place of each example in the flattened table."""
        axes = zip(self.term, self.edges, strict=True)
        bins = [np.searchsorted(edges, features[feature]) for feature, edges in axes]
        return np.ravel_multi_index(bins, self.values.shape)

    def histogram(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights in each bin."""
        return np.bincount(cells, weights, self.values.size).reshape(self.values.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A generalised additive model with pairwise interactions (Lou et al., 2013)."""

    intercept: float
    tables: tuple[LookupTable, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        cycles: int = 60,
        pairs: int = 8,
        rate: float = 0.1,
    ) -> AdditiveModel:
        """Boost each feature's table in turn, then those of the pairs that explain the most.

        Without examples, every probability is one half.
        """
        intercept = _prior_log_odds(labels)
        log_odds = np.full(len(labels), intercept)
        singles = [
            LookupTable.blank(features, (one,), 64) for one in range(len(features))
        ]
        _run_cyclic_boosting(singles, features, labels, log_odds, cycles, rate)

        slopes = _compute_residuals_and_hessians(labels, log_odds)

        def strength(table: LookupTable) -> float:
            cells = table.cells(features)
            residual, curvature = (
                table.histogram(cells, weights) for weights in slopes
            )
            return float(
                np.sum(residual * _fit_shallow_tree(residual, curvature, depth=2))
            )

        every_pair = combinations(range(len(features)), 2)
        blanks = (LookupTable.blank(features, pair, 12) for pair in every_pair)
        strongest = sorted(blanks, key=strength, reverse=True)[:pairs]
        _run_cyclic_boosting(strongest, features, labels, log_odds, cycles // 2, rate)
        return cls(intercept, (*singles, *strongest))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """The sum of one entry per table for each example."""
        looked_up = (table.values.take(table.cells(features)) for table in self.tables)
        return sum(looked_up, np.full(features.shape[1], self.intercept))


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees (Friedman, 2001), each complete and stored in heap order.

    Node 1 is the root, and an example goes from node i to 2i + 1 if its feature is above the
    threshold, else to 2i.
    """

    intercept: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 100,
        depth: int = 6,
        rate: float = 0.2,
    ) -> BoostedTrees:
        """Grow each tree on half of the features and on a reweighted sample of the examples.

        The sample favours those that are still predicted badly.
        """
        random = np.random.default_rng(0)
        edges = [
            np.append(_compute_bin_edges(values, 16), np.inf) for values in features
        ]
        bins = np.array(list(map(np.searchsorted, edges, features)), np.uint8)
        shape = (trees, 2**depth)
        model = cls(
            _prior_log_odds(labels),
            np.zeros(shape, int),
            np.zeros(shape),
            np.zeros(shape),
        )
        log_odds = np.full(len(labels), model.intercept)
        for tree in range(trees):
            residual, curvature = _compute_residuals_and_hessians(labels, log_odds)
            chance = np.minimum(5 * np.abs(residual) + 0.05, 1)
            drawn = np.flatnonzero(random.random(len(labels)) < chance)
            weighted = (
                residual[drawn] / chance[drawn],
                curvature[drawn] / chance[drawn],
            )
            offered = random.permutation(len(bins))[: (len(bins) + 1) // 2]
            chosen, cut, values = _fit_deep_tree(
                bins[offered].take(drawn, axis=1), *weighted, depth
            )
            model.features[tree], model.leaves[tree] = offered[chosen], rate * values
            splits = zip(offered[chosen], cut, strict=True)
            model.thresholds[tree] = [
                edges[one].take(at, mode="clip") for one, at in splits
            ]
            log_odds += model._tree_output(tree, features)
        return model

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """The sum of one leaf per tree for each example."""
        outputs = (
            self._tree_output(tree, features) for tree in range(len(self.leaves))
        )
        return sum(outputs, np.full(features.shape[1], self.intercept))

    def _tree_output(self, tree: int, features: np.ndarray) -> np.ndarray:
        size = features.shape[1]
        width = self.leaves.shape[1]
        row_starts = self.features[tree] * size
        thresholds = self.thresholds[tree]
        examples = np.arange(size)
        node = np.ones(size, np.int64)
        for _ in range(width.bit_length() - 1):
            values = features.take(row_starts.take(node) + examples)
            node = 2 * node + (values > thresholds.take(node))
        return self.leaves[tree].take(node - width)


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _compute_residuals_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each example's residual, and the curvature of its loss."""
    predicted = sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Cuts halfway between seen values: at equal counts, and at equal widths for the tails."""
    if not len(values):
        return np.empty(0)
    ordered = np.sort(values).astype(np.float64)
    by_count = ordered[np.arange(bins) * len(ordered) // bins]
    by_width = np.linspace(ordered[0], ordered[-1], bins)
    above = np.unique(np.searchsorted(ordered, np.append(by_count, by_width), "right"))
    above = above[above < len(ordered)]
    return (ordered[above - 1] + ordered[above]) / 2


def _compute_split_gains(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """How much the loss falls by cutting after each bin of the last axis; 0 after the last."""
    left = residual.cumsum(axis=-1)
    left_curvature = curvature.cumsum(axis=-1)
    total = left[..., -1:]
    total_curvature = left_curvature[..., -1:]
    return (
        left**2 / (left_curvature + _L2_PENALTY)
        + (total - left) ** 2 / (total_curvature - left_curvature + _L2_PENALTY)
        - total**2 / (total_curvature + _L2_PENALTY)
    )


def _run_cyclic_boosting(
    tables: list[LookupTable],
    features: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    rate: float,
) -> None:
    """Add one shallow tree per cycle to each table, and keep `log_odds` up to date."""
    placed = [(table, table.cells(features)) for table in tables]
    for table, cells in placed * cycles:
        histograms = (
            table.histogram(cells, weights)
            for weights in _compute_residuals_and_hessians(labels, log_odds)
        )
        step = rate * _fit_shallow_tree(*histograms, depth=2)
        table.values[...] += step
        log_odds += step.take(cells)


def _fit_shallow_tree(
    residual: np.ndarray, curvature: np.ndarray, depth: int
) -> np.ndarray:
    """A tree over a histogram of one or two features, as the value that it gives each bin."""
    axis, cut = (
        _find_best_split(residual, curvature, look_ahead=depth > 1) if depth else (0, 0)
    )
    if not 0 < cut < residual.shape[axis]:
        return np.full(residual.shape, residual.sum() / (curvature.sum() + _L2_PENALTY))
    sides = zip(
        np.split(residual, [cut], axis), np.split(curvature, [cut], axis), strict=True
    )
    return np.concatenate([_fit_shallow_tree(*side, depth - 1) for side in sides], axis)


def _find_best_split(
    residual: np.ndarray, curvature: np.ndarray, look_ahead: bool
) -> tuple[int, int]:
    """The best axis and the number of bins before its cut.

    A pure interaction gains nothing from any single cut, so the best cuts across the two sides
    are counted in as well.
    """
    options = []
    for axis, size in enumerate(residual.shape):
        grids = [
            np.moveaxis(grid, axis, 0).reshape(size, -1)
            for grid in (residual, curvature)
        ]
        gains = _compute_split_gains(*(grid.sum(axis=1) for grid in grids))
        if look_ahead and residual.ndim > 1:
            before = [grid.cumsum(axis=0) for grid in grids]
            after = [grid[-1] - grid for grid in before]
            gains = (
                gains
                + _compute_split_gains(*before).max(axis=1)
                + _compute_split_gains(*after).max(axis=1)
            )
        options.append((gains.max(), axis, int(gains.argmax()) + 1))
    return max(options)[1:]


def _fit_deep_tree(
    bins: np.ndarray, residual: np.ndarray, curvature: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level: each node's feature and last left bin, and the leaf values."""
    width = 2**depth
    n_bins = int(bins.max(initial=0)) + 1
    feature = np.zeros(width, int)
    cut = np.zeros(width, int)
    examples, node = np.arange(len(residual)), np.ones(len(residual), np.int64)
    for level in (2**above for above in range(depth)):
        cells = bins + (node - level) * n_bins
        histograms = (
            np.array([np.bincount(row, weights, level * n_bins) for row in cells])
            for weights in (residual, curvature)
        )
        gains = _compute_split_gains(
            *(grid.reshape(-1, level, n_bins) for grid in histograms)
        )
        per_node = gains.swapaxes(0, 1).reshape(level, -1)
        feature[level : 2 * level], best = np.divmod(per_node.argmax(axis=1), n_bins)
        cut[level : 2 * level] = np.where(per_node.max(axis=1) > 1e-6, best, 255)
        node = 2 * node + (bins[feature[node], examples] > cut[node])
    total, weight = (
        np.bincount(node - width, sums, width) for sums in (residual, curvature)
    )
    return feature, cut, total / (weight + _L2_PENALTY)
