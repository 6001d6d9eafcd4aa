"""Vectorized batch inference for regression trees."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.schemas import FEATURES, FORECAST

_SPLIT_OPERATORS = {"<": np.less, "<=": np.less_equal}
# Row-tree pairs per traversal batch; small enough to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 32_768


class Forest(NamedTuple):
    """Model routes and trees stored as flat arrays.

    Leaves point to themselves. Invalid splits and missing children point to a trailing sentinel leaf with value NaN.
    """

    routes: pa.Table
    roots: dict[int, np.ndarray]
    node_id: np.ndarray
    is_split: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray


def build_forest(routes: pa.Table, nodes: pa.Table) -> Forest:
    """Build a ``Forest`` from the ``model_routes`` and ``model_nodes`` tables."""
    nodes = nodes.sort_by("node_id")
    node_id = nodes["node_id"].to_numpy()
    sentinel_idx = nodes.num_rows
    tree_keys = np.column_stack(
        [nodes["model_id"].to_numpy(), nodes["tree_id"].to_numpy()]
    )
    trees, first_nodes, tree_idx = np.unique(
        tree_keys, axis=0, return_index=True, return_inverse=True
    )
    model_ids, first_trees = np.unique(trees[:, 0], return_index=True)

    is_split = nodes["leaf_value"].is_null().to_numpy()
    feature = pc.index_in(nodes["feature"], pa.array(FEATURES)).fill_null(-1).to_numpy()
    threshold = as_float32(nodes["threshold"])
    node_idx = np.arange(sentinel_idx)

    def resolve_children(column: str) -> np.ndarray:
        child_idx = (
            pc.index_in(nodes[column], pa.array(node_id)).fill_null(0).to_numpy()
        )
        is_valid = (
            (child_idx > node_idx)
            & (tree_idx[child_idx] == tree_idx)
            & (feature >= 0)
            & ~np.isnan(threshold)
        )
        return np.append(
            np.where(is_split, np.where(is_valid, child_idx, sentinel_idx), node_idx),
            sentinel_idx,
        )

    return Forest(
        routes=routes.combine_chunks(),
        roots=dict(zip(model_ids.tolist(), np.split(first_nodes, first_trees[1:]))),
        node_id=node_id,
        is_split=np.append(is_split, False),
        feature=np.append(np.maximum(feature, 0), 0),
        threshold=np.append(threshold, np.float32(0)),
        children=np.column_stack(
            [resolve_children("right_id"), resolve_children("left_id")]
        ).ravel(),
        value=np.append(nodes["leaf_value"].to_numpy(), np.nan),
    )


def as_float32(column: pa.ChunkedArray) -> np.ndarray:
    """Cast a column to float32, the precision used for split comparisons. Nulls become NaN."""
    return column.cast(pa.float32()).to_numpy()


def build_feature_matrix(rows: pa.Table, prefix: str = "") -> np.ndarray:
    """Build a matrix of shape (rows, features), with features in model order."""
    return np.column_stack([as_float32(rows[prefix + name]) for name in FEATURES])


def _lookup_routes(rows: pa.Table, forest: Forest) -> pa.Table:
    return forest.routes.take(
        pc.index_in(rows["symbol"], forest.routes["symbol"].combine_chunks())
    )


def _traverse_forest(
    forest: Forest, routes: pa.Table, inputs: np.ndarray
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield batches of scorable row indices with their decision paths: one (trees, rows) node array per level."""
    valid_idx = np.flatnonzero(~np.isnan(inputs).any(axis=1))
    indexed_routes = routes.take(valid_idx).append_column("row", pa.array(valid_idx))
    groups = indexed_routes.group_by(
        ["model_id", "split_op"], use_threads=False
    ).aggregate([("row", "list")])
    group_keys = zip(groups["model_id"].to_pylist(), groups["split_op"].to_pylist())
    for (model_id, split_op), row_idx in zip(group_keys, groups["row_list"]):
        if model_id not in forest.roots:
            continue
        roots = forest.roots[model_id]
        goes_left = _SPLIT_OPERATORS.get(split_op)
        row_idx = row_idx.values.to_numpy()
        for rows in np.array_split(
            row_idx, -(-len(row_idx) * len(roots) // _TRAVERSAL_BATCH_SIZE)
        ):
            path = [np.repeat(roots[:, None], len(rows), axis=1)]
            while goes_left and forest.is_split.take(node_idx := path[-1]).any():
                values = inputs.take(
                    forest.feature.take(node_idx) + rows * len(FEATURES)
                )
                path.append(
                    forest.children.take(
                        2 * node_idx
                        + goes_left(values, forest.threshold.take(node_idx))
                    )
                )
            yield rows, path


def _compute_forecasts(
    forest: Forest, routes: pa.Table, inputs: np.ndarray
) -> np.ndarray:
    """Sum the base score and leaf values in tree order, returning NaN for rows that cannot be scored."""
    base_scores = routes["base_score"].to_numpy()
    forecasts = np.full(len(inputs), np.nan)
    with np.errstate(invalid="ignore", over="ignore"):
        for rows, path in _traverse_forest(forest, routes, inputs):
            forecasts[rows] = sum(forest.value.take(path[-1]), start=base_scores[rows])
    return forecasts


def forecast(
    rows: pa.Table, forest: Forest, prefixes: Sequence[str] = ("",)
) -> pa.Table:
    """Append ``model_id``, a ``has_trees`` flag for that model, and one forecast column per feature prefix."""
    routes = _lookup_routes(rows, forest)
    has_trees = pc.is_in(routes["model_id"], pa.array(forest.roots.keys(), pa.int64()))
    scored = rows.append_column("model_id", routes["model_id"]).append_column(
        "has_trees", has_trees
    )
    for prefix in prefixes:
        forecasts = _compute_forecasts(
            forest, routes, build_feature_matrix(rows, prefix)
        )
        scored = scored.append_column(
            prefix + FORECAST, pa.array(forecasts, from_pandas=True)
        )
    return scored


def count_visits(rows: pa.Table, forest: Forest) -> pa.Table:
    """Count the rows that pass through each node, excluding rows without a forecast."""
    routes = _lookup_routes(rows, forest)
    inputs = build_feature_matrix(rows)
    inputs[np.isnan(_compute_forecasts(forest, routes, inputs))] = np.nan
    visits = np.zeros(len(forest.value), np.int64)
    for _, path in _traverse_forest(forest, routes, inputs):
        path_nodes = [
            path[0].ravel(),
            *(
                children[children != parents]
                for parents, children in zip(path, path[1:])
            ),
        ]
        np.add.at(visits, np.concatenate(path_nodes), 1)
    visited = np.flatnonzero(visits)
    return pa.table({"node_id": forest.node_id[visited], "visits": visits[visited]})


def measure_shifts(rows: pa.Table, forest: Forest) -> pa.Table:
    """Compute each row's absolute forecast change when each feature in turn is replaced by ``typical_<feature>``."""
    routes = _lookup_routes(rows, forest)
    inputs = build_feature_matrix(rows)
    typical = build_feature_matrix(rows, "typical_")
    baseline = _compute_forecasts(forest, routes, inputs)
    shifts = {"symbol": rows["symbol"]}
    for col_idx, name in enumerate(FEATURES):
        perturbed = inputs.copy()
        perturbed[:, col_idx] = typical[:, col_idx]
        with np.errstate(invalid="ignore"):
            shift = np.abs(_compute_forecasts(forest, routes, perturbed) - baseline)
        shifts[name] = np.where(np.isnan(shift), 0.0, shift)
    return pa.table(shifts)
