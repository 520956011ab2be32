"""Gradient-boosted trees for binary classification, stored as arrays so one task can both parse and score a page."""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2 = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node n has children 2n + 1 (<= threshold) and 2n + 2 (> threshold)."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        total = np.zeros(len(samples))
        flat_values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(samples), np.intp)
            for _ in range(len(features).bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (flat_values[row_offsets + features[nodes]] > thresholds[nodes])
                )
            total += leaves[nodes - len(features)]
        return total


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    seed: int = 42,
) -> BoostedTrees:
    """Fit trees by Newton boosting with logistic loss on quantile bins, subsampling about 50% of rows per tree."""
    rng = np.random.default_rng(seed)
    edges = np.stack([_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, samples.T)
        ]
    ).astype(np.uint8)
    log_odds, trees = np.zeros(len(samples)), []
    for _ in range(num_trees):
        in_bag = rng.random(len(samples)) < 0.5
        probs = 1 / (1 + np.exp(-log_odds[in_bag]))
        features, split_bins, leaf_values = _grow_tree(
            bins[:, in_bag], labels[in_bag] - probs, probs * (1 - probs), depth
        )
        trees.append(
            (features, edges[features, split_bins], learning_rate * leaf_values)
        )
        log_odds += BoostedTrees(*(array[None] for array in trees[-1])).log_odds(
            samples
        )
    return BoostedTrees(*map(np.stack, zip(*trees)))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    edges = np.unique(values)
    if len(edges) >= _BINS:
        edges = np.unique(
            np.quantile(values, np.linspace(0, 1, _BINS - 1), method="lower")
        )
    return np.pad(edges, (0, _BINS - 1 - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level-wise. Return each split's feature and last left-side bin, and each leaf's Newton step."""
    nodes, features, split_bins = np.zeros(bins.shape[1], np.intp), [], []
    for level in range(depth):
        hist_indices = [nodes * _BINS + column for column in bins]
        cum_resid, cum_hess = (
            np.stack(
                [
                    np.bincount(idx, weights, _BINS << level).reshape(-1, _BINS)
                    for idx in hist_indices
                ],
                1,
            ).cumsum(2)
            for weights in (residuals, hessians)
        )
        gains = cum_resid**2 / (cum_hess + _L2) + (
            cum_resid[..., -1:] - cum_resid
        ) ** 2 / (cum_hess[..., -1:] - cum_hess + _L2)
        feature, split_bin = np.divmod(
            gains[..., :-1].reshape(1 << level, -1).argmax(1), _BINS - 1
        )
        nodes = 2 * nodes + (
            bins[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
        features.append(feature)
        split_bins.append(split_bin)
    leaf_values = np.bincount(nodes, residuals, 1 << depth) / (
        np.bincount(nodes, hessians, 1 << depth) + _L2
    )
    return np.concatenate(features), np.concatenate(split_bins), leaf_values
