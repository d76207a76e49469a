"""Gradient-boosted trees for binary classification, small enough to run inside a parsing task.

The trees are symmetric (oblivious): all nodes at a level share the same split, so evaluating a tree
on a batch takes one comparison per level.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 16
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble storing a split feature and threshold per level, and log-odds per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each example. `inputs` has shape (n_features, n_examples)."""
        logits = np.zeros(inputs.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            logits += leaf_values[_leaf_indices(inputs, features, thresholds)]
        return logits

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        trees: int = 140,
        depth: int = 6,
        learning_rate: float = 0.25,
        rows_per_tree: int = 2500,
        seed: int = 0,
    ) -> "BoostedTrees":
        """Fit the ensemble by minimising logistic loss with Newton boosting.

        Each tree chooses its splits on `rows_per_tree` examples, importance-sampled to favour
        large residuals. Leaf values are then computed from all examples.
        """
        rng = np.random.default_rng(seed)
        bin_edges = np.array([_bin_thresholds(row) for row in inputs])
        bins = np.array(list(map(np.searchsorted, bin_edges, inputs)), np.uint8)
        logits, fitted_trees = np.zeros(len(labels)), []
        for _ in range(trees):
            probs = 1 / (1 + np.exp(-logits))
            residuals = labels - probs
            hessians = probs * (1 - probs)
            importance = np.abs(residuals) + np.abs(residuals).mean() / 2
            sample = rng.choice(
                len(labels), rows_per_tree, p=importance / importance.sum()
            )
            weights = importance.sum() / rows_per_tree / importance[sample]
            features, split_bins = _find_best_splits(
                bins[:, sample],
                residuals[sample] * weights,
                hessians[sample] * weights,
                depth,
            )
            leaf_idx = _leaf_indices(bins, features, split_bins)
            leaf_values = np.bincount(leaf_idx, residuals, 2**depth) * learning_rate
            leaf_values /= np.bincount(leaf_idx, hessians, 2**depth) + _L2_PENALTY
            logits += leaf_values[leaf_idx]
            fitted_trees.append(
                (features, bin_edges[features, split_bins], leaf_values)
            )
        return cls(*map(np.array, zip(*fitted_trees)))


def _bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return thresholds that give the minimum its own bin and split the rest into quantiles."""
    above_min = values[values > values.min()] if np.ptp(values) else values
    quantiles = np.linspace(0, 1, _BINS)[1:-1]
    return np.array([values.min(), *np.quantile(above_min, quantiles, method="lower")])


def _leaf_indices(
    inputs: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_idx = np.zeros(inputs.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_idx += leaf_idx + (inputs[feature] > threshold)
    return leaf_idx


def _find_best_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """Greedily choose each level's split feature and bin to maximise total gain over its nodes."""
    leaf_idx = np.zeros(bins.shape[1], np.int64)
    splits = []
    bin_idx = bins + _BINS * np.arange(len(bins))[:, None]
    hist_weights = np.tile(residuals, len(bins)), np.tile(hessians, len(bins))
    for level in range(depth):
        hist_idx, shape = (bin_idx + leaf_idx * _BINS * len(bins)).ravel(), (
            2**level,
            len(bins),
            _BINS,
        )
        cum_resid, cum_hess = (
            np.bincount(hist_idx, weights, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for weights in hist_weights
        )
        gain = cum_resid**2 / (cum_hess + _L2_PENALTY)
        gain += (cum_resid[..., -1:] - cum_resid) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _L2_PENALTY
        )
        feature, split_bin = divmod(gain.sum(axis=0).argmax(), _BINS)
        leaf_idx += leaf_idx + (bins[feature] > split_bin)
        splits.append((feature, min(split_bin, _BINS - 2)))
    return np.array(splits).T
