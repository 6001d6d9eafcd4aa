"""Tests for importing externally trained models. The model files are synthetic."""

import json
import math
from contextlib import suppress

import numpy as np

from tests.brute_force import ReferenceTreeScorer, classify_risk
from tests.markets import timestamp_at
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    read_parquet_rows,
    write_tables,
)
from wickline.plans import training, training_sql
from wickline.schemas import FEATURES, FORECAST
from wickline.sources.models import read_models
from wickline.sources.tables import read_table

TREE_ARRAY_FIELDS = (
    "left_children",
    "right_children",
    "split_indices",
    "split_conditions",
)


def make_model_json(base_score, objective="reg:squarederror"):
    two_split_tree = {
        "left_children": [1, -1, 3, -1, -1],
        "right_children": [2, -1, 4, -1, -1],
        "split_indices": [2, 0, 7, 0, 0],
        "split_conditions": [0.5, 1, 0, 2, 4],
    }
    single_leaf_tree = {
        "left_children": [-1],
        "right_children": [-1],
        "split_indices": [0],
        "split_conditions": [0.25],
    }
    learner = {
        "learner_model_param": {"base_score": base_score, "num_feature": "8"},
        "objective": {"name": objective},
        "gradient_booster": {
            "name": "gbtree",
            "model": {"trees": [two_split_tree, single_leaf_tree]},
        },
    }
    return json.dumps({"learner": learner}, indent=1)


def test_imported_models_produce_expected_forecasts(spark, tmp_path):
    (tmp_path / "A-USD.json").write_text(make_model_json("1E1"))
    (tmp_path / "B +.x.json").write_text(make_model_json("[2E1]"))
    training.import_models(spark, str(tmp_path), str(tmp_path / "tables"))

    cases = [
        ("A-USD", 0.4, 0.0, 11.25),
        ("A-USD", 0.5, -1.0, 12.25),
        ("B +.x", 0.5, 0.0, 24.25),
    ]
    rows = [
        dict.fromkeys(FEATURES, 9.0)
        | {"symbol": symbol, "interval_start": i, "realized_vol_60": vol, "roc_22": roc}
        for i, (symbol, vol, roc, _) in enumerate(cases)
    ]
    scored_df = (
        read_models(spark, str(tmp_path / "tables"))
        .score(spark.createDataFrame(rows))
        .orderBy("interval_start")
    )
    assert [row[FORECAST] for row in scored_df.collect()] == [
        case[-1] for case in cases
    ]


def test_import_rejects_invalid_files_and_routes_to_latest_valid_model(spark, tmp_path):
    valid_json = json.dumps(json.loads(make_model_json("1")))
    expected_reasons = {
        **dict.fromkeys(
            [
                None,
                "[]",
                valid_json[:-1],
                valid_json.replace("[2, -1, 4", "[2.5, -1, 4"),
            ],
            "malformed",
        ),
        valid_json.replace("gbtree", "dart"): "other_booster",
        make_model_json("1", objective="reg:gamma"): "other_objective",
        valid_json.replace('"8"', '"9"'): "other_features",
        **dict.fromkeys(
            [make_model_json("NaN"), make_model_json("[1")], "bad_base_score"
        ),
        valid_json.replace('"trees"', '"bushes"'): "no_trees",
        **{
            valid_json.replace("[0.25]", invalid): "bad_lists"
            for invalid in ("[]", "[1, 2]", "[null]", "[NaN]", "null")
        },
        **{
            valid_json.replace("[2, -1, 4", invalid): "bad_split"
            for invalid in ("[0, -1, 4", "[2, -1, 5")
        },
        valid_json.replace("[2, 0, 7", "[2, 0, 8"): "bad_split",
    }
    contents = [valid_json] * 3 + list(expected_reasons)
    save_times = [5, 5, 4] + [9] * len(expected_reasons)
    files = [
        {
            "file_id": i,
            "symbol": "A",
            "saved_at": timestamp_at(save_times[i]),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]
    imported_df = training.import_models(
        spark, write_tables(tmp_path / "in", model_files=files), str(tmp_path)
    )

    assert sorted(imported_df.select("file_id", "routed").distinct().collect()) == [
        (0, False),
        (1, True),
        (2, False),
    ]
    rejected = read_table(spark, str(tmp_path), "rejected_model_files").collect()
    assert {contents[row.file_id]: row.reason for row in rejected} == expected_reasons


def parse_reference_nodes(content):
    """Yield the tree nodes of a model file, raising an error if the file is invalid."""
    learner = json.loads(content)["learner"]
    model_params = learner["learner_model_param"]
    booster = learner["gradient_booster"]
    assert (booster["name"], learner["objective"]["name"]) == (
        "gbtree",
        "reg:squarederror",
    )
    base_score = float(model_params["base_score"].strip("[]"))
    assert (
        model_params["num_feature"] == "8"
        and math.isfinite(base_score)
        and booster["model"]["trees"]
    )
    for tree_no, tree in enumerate(booster["model"]["trees"]):
        nodes = list(zip(*(tree[name] for name in TREE_ARRAY_FIELDS), strict=True))
        assert nodes
        for node_no, (left, right, feature_index, value) in enumerate(nodes):
            assert {type(left), type(right), type(feature_index)} == {
                int
            } and math.isfinite(value)
            assert left == -1 or (
                0 <= feature_index < 8
                and node_no < min(left, right) <= max(left, right) < len(nodes)
            )
            value = float(value)
            node_values = (
                [None] * 4 + [value]
                if left == -1
                else [FEATURES[feature_index], value, left, right, None]
            )
            columns = (
                "base_score",
                "tree_no",
                "node_no",
                "feature",
                "threshold",
                "left_no",
                "right_no",
                "leaf_value",
            )
            yield dict(zip(columns, [base_score, tree_no, node_no, *node_values]))


def test_all_valid_files_are_imported_with_deterministic_ids(spark, tables, tmp_path):
    expected, routed_symbols = [], set()
    for file in sorted(
        read_parquet_rows(tables, "model_files"),
        key=lambda row: (row["saved_at"], row["file_id"]),
    )[::-1]:
        with suppress(AssertionError, KeyError, TypeError, ValueError):
            nodes, symbol = list(parse_reference_nodes(file["content"])), file["symbol"]
            assert symbol is not None
            metadata = {
                "file_id": file["file_id"],
                "symbol": symbol,
                "routed": symbol not in routed_symbols,
            }
            expected += [metadata | node for node in nodes]
            routed_symbols.add(symbol)
    assert_same_rows(
        training.import_models(spark, tables, str(tmp_path)), expected, tolerance=0
    )

    training.import_models(spark, tables, str(tmp_path))
    first_run_df, second_run_df = (
        read_models(spark, str(tmp_path), version).nodes for version in (0, 1)
    )
    assert first_run_df.exceptAll(second_run_df).isEmpty() and first_run_df.select(
        "node_id"
    ).distinct().count() == len(expected)


def compute_forecast_error(forecasts, examples):
    if examples and None not in forecasts:
        return math.sqrt(
            np.mean(
                [
                    (forecast - row["target"]) ** 2
                    for forecast, row in zip(forecasts, examples)
                ]
            )
        )
    return None


def test_only_better_candidates_are_promoted(spark, tables, tmp_path):
    actual_df = training.promote_models(spark, tables, str(tmp_path / "promoted"))
    training.import_models(spark, tables, str(tmp_path / "imported"))
    model_sets = (
        read_models(spark, str(model_dir))
        for model_dir in (tables, tmp_path / "imported", tmp_path / "promoted")
    )
    current_scorer, candidate_scorer, promoted_scorer = (
        ReferenceTreeScorer(collect_rows(models.routes), collect_rows(models.nodes))
        for models in model_sets
    )

    scorable_rows = collect_rows(
        run_duckdb_query(tables, training_sql.SCORABLE_CANDLES)
    )
    expected = []
    for symbol, route in candidate_scorer.routes.items():
        examples = [
            row
            for row in scorable_rows
            if row["symbol"] == symbol and row["target"] is not None
        ]
        current_forecasts, candidate_forecasts = (
            [scorer.forecast(symbol, row) for row in examples]
            for scorer in (current_scorer, candidate_scorer)
        )
        current_rmse = compute_forecast_error(current_forecasts, examples)
        candidate_rmse = compute_forecast_error(candidate_forecasts, examples)
        expected.append(
            {"symbol": symbol, "file_id": route["model_id"], "examples": len(examples)}
            | {"current_rmse": current_rmse, "candidate_rmse": candidate_rmse}
            | {
                "risk_changes": sum(
                    classify_risk(a) != classify_risk(b)
                    for a, b in zip(current_forecasts, candidate_forecasts)
                )
            }
            | {
                "promoted": len(examples) >= 100
                and (current_rmse is None or current_rmse > candidate_rmse)
            }
        )
    assert_same_rows(actual_df, expected)
    promoted_symbols = {row["symbol"] for row in expected if row["promoted"]}
    assert promoted_symbols
    for row in scorable_rows[::7]:
        expected_scorer = (
            candidate_scorer if row["symbol"] in promoted_symbols else current_scorer
        )
        assert promoted_scorer.forecast(row["symbol"], row) == expected_scorer.forecast(
            row["symbol"], row
        )
