"""Tests that check approximate quantiles against the exact sorted values."""

import math

import pytest

from tests.support import run_duckdb_query, collect_rows
from wickline.plans import features, features_sql, runs, runs_sql, trades, trades_sql


@pytest.fixture(params=["large_tables", "rough_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_rows_with_values(actual, expected, *keys):
    """Pair each actual row with the sorted reference values for its key."""
    values_by_key = {
        tuple(row.pop(key) for key in keys): row.popitem()[1]
        for row in collect_rows(expected)
    }
    actual = collect_rows(actual)
    assert len(actual) == len(values_by_key)
    return [(row, values_by_key[tuple(row[key] for key in keys)]) for row in actual]


def assert_within_rank_error(estimate, sorted_values, fraction, error):
    count = len(sorted_values)
    min_rank = math.floor((fraction - error) * count)
    max_rank = math.ceil((fraction + error) * count + 1)
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


def test_trade_delay_quantiles_are_within_rank_error(spark, data_dir):
    expected = run_duckdb_query(data_dir, trades_sql.SORTED_DELAYS)
    for row, delays in pair_rows_with_values(
        trades.approx_trade_delay(spark, data_dir), expected, "symbol"
    ):
        assert (row["trade_count"], row["max_delay_seconds"]) == (
            len(delays),
            delays[-1],
        )
        for percentile in (50, 95, 99):
            assert_within_rank_error(
                row[f"p{percentile}_seconds"], delays, percentile / 100, 0.001
            )


def test_feature_quantiles_are_within_rank_error(spark, data_dir):
    expected = run_duckdb_query(data_dir, features_sql.SORTED_FEATURE_VALUES)
    for row, values in pair_rows_with_values(
        features.approx_feature_quantiles(spark, data_dir),
        expected,
        "symbol",
        "feature",
    ):
        assert row["value_count"] == len(values)
        for percentile in (5, 50, 95):
            # Spark and DuckDB round features differently, so first match the estimate to the nearest reference value.
            estimate = min(
                values, key=lambda value: abs(value - row[f"p{percentile:02}"])
            )
            assert estimate == pytest.approx(row[f"p{percentile:02}"], rel=1e-9)
            assert_within_rank_error(
                round(estimate, 12),
                [round(value, 12) for value in values],
                percentile / 100,
                0.01,
            )


def test_hourly_p95_latency_is_within_rank_error(spark, data_dir):
    expected = run_duckdb_query(data_dir, runs_sql.SORTED_LATENCIES_BY_HOUR)
    for row, latencies in pair_rows_with_values(
        runs.approx_running_latency(spark, data_dir), expected, "run_id", "hour_start"
    ):
        assert row["latency_count"] == len(latencies)
        assert_within_rank_error(row["p95_latency_seconds"], latencies, 0.95, 0.01)
