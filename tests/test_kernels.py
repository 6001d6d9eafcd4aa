"""Property-based tests that compare executor-side kernels with reference implementations."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import ReferenceTreeScorer
from tests.support import make_arrow_table
from wickline.kernels import forest
from wickline.kernels.heartbeats import find_first_above
from wickline.kernels.ranks import select_kth_in_prefix
from wickline.schemas import FEATURES, FORECAST

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)
small_numbers = st.integers(-5, 5)


@hypothesis_settings
@given(st.lists(small_numbers, max_size=40), small_numbers)
def test_find_first_above_matches_linear_scan(values, threshold):
    starts = range(len(values) + 1)
    expected = [
        next(
            (i for i in range(start, len(values)) if values[i] > threshold), len(values)
        )
        for start in starts
    ]
    assert (
        find_first_above(
            np.array(values), np.array(starts), np.full(len(starts), threshold)
        ).tolist()
        == expected
    )


@hypothesis_settings
@given(st.lists(small_numbers, min_size=1, max_size=33))
def test_select_kth_in_prefix_matches_sorted_prefix(values):
    queries = [
        (length, rank) for length in range(1, len(values) + 1) for rank in range(length)
    ]
    actual = select_kth_in_prefix(np.array(values), *np.array(queries).T)
    assert actual.tolist() == [
        sorted(values[:length])[rank] for length, rank in queries
    ]


# Include values that differ in float64 but are equal in float32, so rounding determines the branch taken.
feature_values = st.sampled_from([0.1, 0.1 + 1e-12, 0.2, -0.0, 0.0, 1e30, 1e300])
children = st.sampled_from([1, 1, 1, 2, 2, 2, 3, 0, -1, None])
node_shapes = st.tuples(
    st.sampled_from([1, 1, 1, 1, 2]),
    st.sampled_from([0, 0, 0, 1]),
    st.sampled_from([*FEATURES, "unknown", None]),
    st.one_of(feature_values, feature_values, feature_values, st.none()),
    children,
    children,
    st.sampled_from([None, None, None, 0.01, 0.02, -0.003, 0.004, math.nan]),
)


@pytest.mark.filterwarnings("ignore:overflow encountered in cast")
@hypothesis_settings
@given(
    st.lists(node_shapes, max_size=9), st.lists(feature_values, min_size=8, max_size=8)
)
def test_forest_matches_reference_scorer_including_malformed_trees(node_specs, values):
    nodes = [
        {"node_id": i, "model_id": model_id, "tree_id": tree_id}
        | {"feature": feature, "threshold": threshold, "leaf_value": leaf_value}
        | {
            "left_id": None if left is None else i + left,
            "right_id": None if right is None else i + right,
        }
        for i, (
            model_id,
            tree_id,
            feature,
            threshold,
            left,
            right,
            leaf_value,
        ) in enumerate(node_specs)
    ]
    routes = [
        {
            "symbol": f"{model_id}{split_op}",
            "model_id": model_id,
            "base_score": 0.005,
            "split_op": split_op,
        }
        for model_id in (1, 2, 3)
        for split_op in ("<", "<=", "?")
    ]
    symbols = ["unrouted", *(route["symbol"] for route in routes)]
    rows = [{"symbol": symbol, **dict(zip(FEATURES, values))} for symbol in symbols]
    rows.append(rows[1] | {"roc_22": None})

    packed_forest = forest.build_forest(
        make_arrow_table("model_routes", routes),
        make_arrow_table("model_nodes", nodes[::-1]),
    )
    reference_scorer = ReferenceTreeScorer(routes, nodes)
    actual = forest.forecast(pa.Table.from_pylist(rows), packed_forest)[
        FORECAST
    ].to_pylist()
    assert actual == [reference_scorer.forecast(row["symbol"], row) for row in rows]
