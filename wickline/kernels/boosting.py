"""Histogram-based gradient boosting with squared error loss.

Targets are integer multiples of ``FIXED_POINT_UNIT`` and bin edges come from exact counts, so every statistic is an
integer sum. Training is therefore deterministic regardless of row order or partitioning.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickline.kernels.forest import build_feature_matrix
from wickline.schemas import FEATURES

FIXED_POINT_UNIT = 2.0**-27
NUM_BINS = 32

# Bin edge precision: keep the sign, exponent and top nine mantissa bits of a 32-bit float.
_BIN_EDGE_MASK = np.uint32(0xFFFFC000)
_NO_SPLIT = NUM_BINS - 1


class BoostingConfig(NamedTuple):
    """Training hyperparameters. ``smoothing`` (L2 regularization) acts as that many zero-residual rows per leaf."""

    trees: int = 12
    max_depth: int = 3
    learning_rate: float = 0.2
    min_leaf_rows: int = 10
    smoothing: float = 20.0


class Tree(NamedTuple):
    """A full binary tree in which node i has children 2i and 2i + 1. A row goes left if its bin is at most ``cut``."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature's sorted distinct values at bin edge precision, and their counts."""
    return np.unique(
        (values.view(np.uint32) & _BIN_EDGE_MASK).view(np.float32), return_counts=True
    )


def compute_bin_edges(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute quantile edges that divide the values into ``NUM_BINS`` bins of roughly equal frequency."""
    return values[
        np.searchsorted(
            np.cumsum(counts),
            counts.sum() * np.arange(1, NUM_BINS) // NUM_BINS,
            side="right",
        )
    ]


def assign_bins(inputs: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return bin indices with shape (features, rows)."""
    return np.array(
        [
            np.searchsorted(cuts, values, side="right")
            for cuts, values in zip(edges, inputs.T)
        ],
        np.uint8,
    )


def traverse_tree(tree: Tree, bins: np.ndarray, depth: int) -> np.ndarray:
    """Return the node that each row reaches after ``depth`` splits."""
    row_idx = np.arange(bins.shape[1])
    node = np.ones_like(row_idx)
    for _ in range(depth):
        node = 2 * node + (
            bins.take(tree.feature.take(node) * len(row_idx) + row_idx)
            > tree.cut.take(node)
        )
    return node


def update_residuals(
    residuals: np.ndarray, bins: np.ndarray, trees: Sequence[Tree], depth: int
) -> np.ndarray:
    """Return the residuals minus the predictions of ``trees``."""
    return residuals - sum(
        tree.value.take(traverse_tree(tree, bins, depth)) for tree in trees
    )


def build_histogram(
    bins: np.ndarray, residuals: np.ndarray, tree: Tree, level: int
) -> np.ndarray:
    """Aggregate row counts and residual sums by node, feature and bin at the given ``level``."""
    shape = (1 << level, len(FEATURES), NUM_BINS)
    node = traverse_tree(tree, bins, level) - shape[0]
    flat_idx = (
        bins
        + (np.arange(len(FEATURES)) * NUM_BINS)[:, None]
        + node * (len(FEATURES) * NUM_BINS)
    ).ravel()
    sums = [
        np.bincount(flat_idx, weights, np.prod(shape))
        for weights in (None, np.tile(residuals, len(FEATURES)))
    ]
    return np.array(sums, np.int64).reshape(2, *shape)


def grow_trees(
    num_models: int,
    histogram_fn: Callable[[list[Tree], int], Sequence[np.ndarray]],
    config: BoostingConfig,
) -> list[Tree]:
    """Grow the next tree for each of ``num_models`` models, level by level, from per-model histograms."""
    size = 2 << config.max_depth
    trees = [
        Tree(
            np.zeros(size, np.int64), np.full(size, _NO_SPLIT), np.zeros(size, np.int64)
        )
        for _ in range(num_models)
    ]
    for level in range(config.max_depth):
        for tree, histogram in zip(trees, histogram_fn(trees, level)):
            _split_level(tree, level, histogram, config)
    return trees


def _split_level(
    tree: Tree, level: int, histogram: np.ndarray, config: BoostingConfig
) -> None:
    """Apply the best positive-gain split, if any, to each node at ``level``, and set node and child values."""
    offsets = np.arange(1 << level)
    nodes = np.arange(1 << level, 2 << level)
    left = histogram.cumsum(axis=-1).reshape(2, len(nodes), -1)
    parent = left[:, :, -1:]
    right = parent - left

    def regularized_mean(row_count: np.ndarray, residual_sum: np.ndarray) -> np.ndarray:
        return residual_sum / np.maximum(row_count + config.smoothing, 1)

    scores = [regularized_mean(*stats) * stats[1] for stats in (left, right, parent)]
    has_min_rows = np.minimum(left[0], right[0]) >= config.min_leaf_rows
    gain = np.where(has_min_rows, scores[0] + scores[1] - scores[2], 0)
    best_split = np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), _NO_SPLIT)
    tree.feature[nodes], tree.cut[nodes] = np.divmod(best_split, NUM_BINS)
    node_stats = (
        parent[:, :, 0],
        left[:, offsets, best_split],
        right[:, offsets, best_split],
    )
    for node_idx, stats in zip((nodes, 2 * nodes, 2 * nodes + 1), node_stats):
        tree.value[node_idx] = np.rint(config.learning_rate * regularized_mean(*stats))


def serialize_model(
    name: str, base_score: int, trees: Sequence[Tree], edges: np.ndarray
) -> pa.Table:
    """Serialize a model to one row with its name in ``symbol``, its ``base_score`` and its reachable ``nodes``."""
    feature, cut, value = (np.array(field) for field in zip(*trees))
    positions = np.arange(cut.shape[1])
    tree_id, position = reachable = np.nonzero(
        (positions == 1) | (cut[:, positions // 2] != _NO_SPLIT)
    )
    is_leaf = cut[reachable] == _NO_SPLIT
    nodes = pa.record_batch(
        {
            "tree_id": tree_id,
            "place": position,
            "feature": pa.array(FEATURES).take(
                pa.array(feature[reachable], mask=is_leaf)
            ),
            "threshold": pa.array(
                edges[feature[reachable], cut[reachable] % _NO_SPLIT].astype(float),
                mask=is_leaf,
            ),
            "leaf_value": pa.array(value[reachable] * FIXED_POINT_UNIT, mask=~is_leaf),
        }
    ).to_struct_array()
    node_list = pa.ListArray.from_arrays([0, len(nodes)], nodes)
    return pa.table(
        {
            "symbol": [name],
            "base_score": [base_score * FIXED_POINT_UNIT],
            "nodes": node_list,
        }
    )


def fit_in_memory(examples: pa.Table, config: BoostingConfig) -> pa.Table:
    """Fit one model on its full training set in memory."""
    inputs = build_feature_matrix(examples)
    targets = examples["units"].to_numpy()
    edges = np.array([compute_bin_edges(*value_counts(values)) for values in inputs.T])
    bins = assign_bins(inputs, edges)
    base_score = int(targets.sum()) // len(targets)
    residuals, trees = targets - base_score, []
    for _ in range(config.trees):
        trees += grow_trees(
            1,
            lambda new_trees, level: [
                build_histogram(bins, residuals, new_trees[0], level)
            ],
            config,
        )
        residuals = update_residuals(residuals, bins, trees[-1:], config.max_depth)
    return serialize_model(examples["symbol"][0].as_py(), base_score, trees, edges)
