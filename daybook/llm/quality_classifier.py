"""Score document quality with gradient-boosted trees trained on document statistics.

Splits are chosen from histograms of binned features. Each tree is stored as a complete binary tree
in flat arrays, so inference traverses all trees for a whole batch at once, one level per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.statistics import feature_matrix, labelled_features, text_statistics


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``l2`` regularization shrinks small leaves' values towards zero."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_examples: int = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees stored one per array row. Node ``n`` has children ``2n`` and ``2n + 1``; the root is 1.

    A document goes right if ``feature`` is above ``threshold``, which is infinite for unsplit
    nodes. ``leaves`` holds the log-odds contribution of each node below the last split level.
    """

    base_log_odds: float
    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        n_trees, n_leaves = self.leaves.shape
        tree = np.arange(n_trees)
        row = np.arange(len(features))[:, None]
        node = np.ones((len(features), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                features[row, self.feature[tree, node]] > self.threshold[tree, node]
            )
        return _sigmoid(
            self.base_log_odds + self.leaves[tree, node - n_leaves].sum(axis=1)
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Fit trees to at most ``max_examples`` documents; see ``labelled_features``.

    With no training examples, every score is 0.5. With only one class, all texts get the same score.
    """
    return fit_boosted_trees(*labelled_features(docs, labels, max_examples), config)


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add ``score``, the probability that the full text is good quality. Requires no shuffle.

    The score depends only on the text, with null treated as empty, so duplicate rows get the same
    score. An existing ``score`` column is overwritten; all others pass through.
    """

    @F.arrow_udf("double")
    def predict(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(feature_matrix(statistics)))

    return docs.withColumn("score", predict(text_statistics(F.col("text"))))


def fit_boosted_trees(
    features: np.ndarray, is_good: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit trees sequentially, each with a Newton step on the current ensemble's logistic loss."""
    shape = (config.trees if len(is_good) else 0, 2**config.depth)
    base_log_odds = float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))
    model = TreeEnsemble(
        base_log_odds, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
    )
    edges = np.stack([_bin_edges(values, config.bins) for values in features.T])
    binned = np.column_stack(list(map(np.searchsorted, edges, features.T)))
    rows = np.arange(len(is_good))
    log_odds = np.full(len(is_good), base_log_odds)

    for tree in range(shape[0]):
        predicted = _sigmoid(log_odds)
        gradient, hessian = predicted - is_good, predicted * (1 - predicted)
        node = np.zeros(len(is_good), np.intp)
        for level in range(config.depth):
            n_nodes = 2**level
            feature, split_bin = _best_splits(
                binned, node, n_nodes, gradient, hessian, config
            )
            model.feature[tree, n_nodes : 2 * n_nodes] = feature
            model.threshold[tree, n_nodes : 2 * n_nodes] = edges[feature, split_bin]
            node = 2 * node + (binned[rows, feature[node]] > split_bin[node])
        gradient_sum, hessian_sum = (
            np.bincount(node, values, shape[1]) for values in (gradient, hessian)
        )
        model.leaves[tree] = (
            -config.learning_rate * gradient_sum / (hessian_sum + config.l2)
        )
        log_odds += model.leaves[tree, node]
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of approximate quantile bins, midway between values; the last is infinite."""
    unique_values, counts = np.unique(values, return_counts=True)
    midpoints = np.append((unique_values[:-1] + unique_values[1:]) / 2, np.inf)
    edge_indices = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins)
    )
    return np.pad(
        midpoints[edge_indices], (0, n_bins - len(edge_indices)), constant_values=np.inf
    )


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node in a level: the feature and the left child's last bin."""
    shape = (n_nodes, binned.shape[1], config.bins)
    flat_indices = (
        (node[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + binned
    ).ravel()

    def sum_by_child(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_indices, np.repeat(values, shape[1]), np.prod(shape)
        )
        left = histogram.reshape(shape).cumsum(axis=2)
        return np.stack([left, left[..., -1:] - left])

    split_score = (
        sum_by_child(gradient) ** 2 / (sum_by_child(hessian) + config.l2)
    ).sum(axis=0)
    is_valid = sum_by_child(np.ones(len(node))).min(axis=0) >= config.min_leaf_examples
    gain = np.where(is_valid, split_score - split_score[..., -1:], 0).reshape(
        n_nodes, -1
    )
    feature, split_bin = np.divmod(gain.argmax(axis=1), config.bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, config.bins - 1)
