"""Validate boosted-tree JSON model files and convert them to route and node tables."""

from pyspark.sql import DataFrame

from wickline.functions.numbers import finite_or_null, parse_double
from wickline.functions.payloads import with_json_object
from wickline.operators.ordered.newest import get_latest_per_key
from wickline.operators.ordered.running import (
    ARRIVAL_BLOCK_WIDTHS,
    total,
    with_running_aggregates,
)
from wickline.runtime import materialize_lookup_table
from wickline.schemas import FEATURES

# The subset of XGBoost's JSON model format required for scoring.
_MODEL_FILE_SCHEMA = """learner STRUCT<
    learner_model_param STRUCT<base_score STRING, num_feature STRING>,
    objective STRUCT<name STRING>,
    gradient_booster STRUCT<name STRING, model STRUCT<trees ARRAY<STRUCT<
        left_children ARRAY<BIGINT>, right_children ARRAY<BIGINT>,
        split_indices ARRAY<BIGINT>, split_conditions ARRAY<DOUBLE>>>>>>"""
_TREE_ARRAY_FIELDS = (
    "left_children",
    "right_children",
    "split_indices",
    "split_conditions",
)
_IS_LEAF = "node.left_children = -1"


def validate_files(files: DataFrame) -> DataFrame:
    """Parse ``content`` into ``base_score`` and ``trees``, and set ``reason`` to the first failed rule, if any.

    A file must be an additive ensemble of plain regression trees over the eight features. One invalid tree rejects
    the whole file.
    """
    # arrays_zip pads shorter arrays with nulls, so mismatched lengths fail the null check.
    nodes_expr = (
        f"arrays_zip({', '.join(f'tree.{name}' for name in _TREE_ARRAY_FIELDS)})"
    )
    has_finite_fields = " AND ".join(
        f"{finite_or_null(f'double(node.{name})')} IS NOT NULL"
        for name in _TREE_ARRAY_FIELDS
    )
    is_valid_split = " AND ".join(
        [f"node.split_indices BETWEEN 0 AND {len(FEATURES) - 1}"]
        + [
            f"node.{child_field} > place AND node.{child_field} < size(tree)"
            for child_field in _TREE_ARRAY_FIELDS[:2]
        ]
    )
    validation_rules = {
        "no_symbol": "symbol IS NOT NULL",
        "malformed": "body.learner IS NOT NULL AND NOT mistyped",
        "other_booster": "body.learner.gradient_booster.name = 'gbtree'",
        "other_objective": "body.learner.objective.name = 'reg:squarederror'",
        "other_features": f"body.learner.learner_model_param.num_feature = '{len(FEATURES)}'",
        "bad_base_score": "base_score IS NOT NULL",
        "no_trees": "size(trees) > 0",
        "bad_lists": f"forall(trees, tree -> size(tree) > 0 AND forall(tree, node -> {has_finite_fields}))",
        "bad_split": f"forall(trees, tree -> array_min(transform(tree, (node, place) -> {_IS_LEAF} OR {is_valid_split})))",
    }
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in validation_rules.items()
    )
    base_score_text = r"regexp_replace(body.learner.learner_model_param.base_score, r'\A\[(.*)\]\z', '$1')"
    parsed = with_json_object(files, "content", _MODEL_FILE_SCHEMA).selectExpr(
        "*",
        f"{parse_double(base_score_text)} AS base_score",
        f"transform(body.learner.gradient_booster.model.trees, tree -> {nodes_expr}) AS trees",
    )
    return parsed.selectExpr(
        "file_id",
        "symbol",
        "saved_at",
        "base_score",
        "trees",
        f"CASE {when_clauses} END AS reason",
    )


def select_valid_files(validation_results: DataFrame) -> DataFrame:
    """Return valid files with their ``first_node`` id, flagging the latest saved per symbol as ``routed``.

    ``validation_results`` is read several times, so it should be materialized.
    """
    valid_files = validation_results.filter("reason IS NULL")
    node_counts = valid_files.selectExpr(
        "file_id",
        "symbol",
        "aggregate(trees, 0L, (nodes, tree) -> nodes + size(tree)) AS nodes",
    )
    node_offsets = with_running_aggregates(
        node_counts,
        [],
        "file_id",
        ARRIVAL_BLOCK_WIDTHS[:1],
        inclusive=False,
        first_node=total("nodes"),
    )
    latest = get_latest_per_key(
        valid_files.select("symbol", "saved_at", "file_id"),
        ["symbol"],
        ["saved_at", "file_id"],
    )
    with_latest_id = node_offsets.join(
        latest.selectExpr("symbol", "file_id AS latest"), "symbol"
    )
    file_lookup, _ = materialize_lookup_table(
        with_latest_id.selectExpr("file_id", "first_node", "file_id = latest AS routed")
    )
    return valid_files.join(file_lookup, "file_id")


def list_nodes(valid_files: DataFrame) -> DataFrame:
    """Explode trees into one row per node, keeping the file's node numbering and adding the tree's ``root_id``."""
    root_id_expr = (
        "aggregate(slice(sizes, 1, tree_no), first_node, (nodes, more) -> nodes + more)"
    )
    return (
        valid_files.selectExpr("*", "transform(trees, tree -> size(tree)) AS sizes")
        .selectExpr("*", "posexplode(trees) AS (tree_no, tree)")
        .selectExpr("*", f"{root_id_expr} AS root_id")
        .selectExpr("*", "posexplode(tree) AS (node_no, node)")
        .selectExpr(
            *("file_id", "symbol", "routed", "base_score", "tree_no", "node_no"),
            f"IF({_IS_LEAF}, NULL, array{FEATURES}[int(node.split_indices)]) AS feature",
            f"IF({_IS_LEAF}, NULL, node.split_conditions) AS threshold",
            f"IF({_IS_LEAF}, NULL, int(node.left_children)) AS left_no",
            f"IF({_IS_LEAF}, NULL, int(node.right_children)) AS right_no",
            f"IF({_IS_LEAF}, node.split_conditions, NULL) AS leaf_value",
            "root_id",
        )
    )


def to_model_tables(valid_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build ``model_routes`` for routed files and ``model_nodes`` for all files, using the file id as the model id."""
    routes = valid_files.filter("routed").selectExpr(
        "symbol", "file_id AS model_id", "base_score", "'<' AS split_op"
    )
    return routes, list_nodes(valid_files).selectExpr(
        "root_id + node_no AS node_id",
        "file_id AS model_id",
        "bigint(tree_no) AS tree_id",
        "feature",
        "threshold",
        "root_id + left_no AS left_id",
        "root_id + right_no AS right_id",
        "leaf_value",
    )
