"""Gradient-boosted trees with logistic loss, stored as arrays so that tasks can score with NumPy.

Splits are chosen from gradient histograms, and each tree is trained on rows sampled in proportion
to their gradient magnitude, as in Ke et al., "LightGBM" (NeurIPS 2017). Feature matrices have
shape (n_features, n_samples).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_N_BINS = 32
_ROWS_PER_TREE = 5000
_L2_PENALTY = 2.0
_MAX_DELTA_STEP = 4.0


class _Tree(NamedTuple):
    """A complete binary tree in heap order. Samples above a node's threshold go right."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def leaves(self, features: np.ndarray) -> np.ndarray:
        flat = features.ravel()
        sample_idx = np.arange(features.shape[1])
        offsets = self.feature * len(sample_idx)
        node = np.zeros_like(sample_idx)
        for _ in range(len(self.feature).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    flat.take(offsets.take(node) + sample_idx)
                    > self.threshold.take(node)
                )
            )
        return node - len(self.feature)


def _find_best_splits(
    binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and highest left-child bin. The top bin means no split."""
    sample_idx = np.arange(binned.shape[1])
    node, splits = np.zeros_like(sample_idx), []
    for level in range(depth):
        hist_idx, shape = node * _N_BINS + binned, (len(binned), 1 << level, _N_BINS)
        g, h = (
            np.reshape(
                [np.bincount(row, values, _N_BINS << level) for row in hist_idx], shape
            ).cumsum(2)
            for values in (gradient, hessian)
        )
        gain = g**2 / (h + _L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _L2_PENALTY
        )
        feature, split_bin = np.divmod(
            gain.swapaxes(0, 1).reshape(1 << level, -1).argmax(1), _N_BINS
        )
        splits.append((feature, split_bin))
        node = 2 * node + (binned[feature[node], sample_idx] > split_bin[node])
    return tuple(map(np.concatenate, zip(*splits)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at quantiles of all values and of distinct values, padded with infinity."""
    probs = np.linspace(0, 1, _N_BINS // 2, endpoint=False)
    quantiles = [
        np.quantile(data, probs, method="lower") for data in (values, np.unique(values))
    ]
    edges = np.unique(quantiles)
    return np.pad(edges, (0, _N_BINS - len(edges)), constant_values=np.inf)


@dataclass(frozen=True)
class BoostedTrees:
    """A gradient-boosted binary classifier."""

    trees: tuple[_Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.35,
    ) -> BoostedTrees:
        """Fit the model to boolean labels. Training is deterministic."""
        edges = np.array([_compute_bin_edges(row) for row in features])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, features)], dtype=np.uint8
        )
        rng = np.random.default_rng(0)
        scores = np.zeros(len(labels))
        trees = []
        for _ in range(n_trees):
            pred_prob = 1 / (1 + np.exp(-scores))
            gradient, hessian = labels - pred_prob, pred_prob * (1 - pred_prob)
            weight = np.abs(gradient) + 1e-9
            sample_prob = np.minimum(_ROWS_PER_TREE * weight / weight.sum(), 1)
            sampled = np.flatnonzero(rng.random(len(sample_prob)) < sample_prob)
            feature, split_bin = _find_best_splits(
                binned[:, sampled],
                (gradient / sample_prob)[sampled],
                (hessian / sample_prob)[sampled],
                depth,
            )
            tree = _Tree(feature, edges[feature, split_bin], np.zeros(1 << depth))
            leaves = tree.leaves(features)
            g, h = (
                np.bincount(leaves, values, 1 << depth)
                for values in (gradient, hessian)
            )
            tree.leaf_value[:] = learning_rate * np.clip(
                g / (h + _L2_PENALTY), -_MAX_DELTA_STEP, _MAX_DELTA_STEP
            )
            scores += tree.leaf_value[leaves]
            trees.append(tree)
        return cls(tuple(trees))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        return sum(tree.leaf_value[tree.leaves(features)] for tree in self.trees)
