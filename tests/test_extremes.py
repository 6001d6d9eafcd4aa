"""Tests for keys and numeric values near the limits of their types. All data is synthetic."""

import math
import random

import pytest

from tests import markets
from tests.support import assert_same_rows, run_duckdb_query, collect_rows, write_tables
from wickline.plans import (
    candles,
    candles_sql,
    feed,
    feed_sql,
    forecasts,
    runs,
    runs_sql,
    training,
)
from wickline.schemas import FORECAST

EXTREME_BIGINT = 9 * 10**18


@pytest.fixture(scope="module")
def extreme_tables(tmp_path_factory):
    rng = random.Random(5)
    series = markets.generate_random_walk(
        "A", 400, seed=1
    ) + markets.generate_random_walk("", 300, seed=2)
    for row, close in zip(series[150:], [1e308, 1e-308, 1e308, 5e-324, -1e308]):
        row.update(close=close, volume=1.7e308)
    series += [
        markets.make_candle("A", 0, 1.0) | {"interval_start": start}
        for start in (-EXTREME_BIGINT, -61, -1, 0, EXTREME_BIGINT)
    ]
    sequence_numbers = sorted(
        rng.randrange(-EXTREME_BIGINT, EXTREME_BIGINT) for _ in range(200)
    )
    frames = [
        frame | {"seq": seq}
        for frame, seq in zip(
            markets.generate_out_of_order_feed(seed=3), sequence_numbers
        )
    ]
    predictions = [
        {
            "run_id": -EXTREME_BIGINT,
            "batch_id": batch_id,
            "symbol": "A",
            "interval_start": 0,
            "latency_seconds": latency,
        }
        for batch_id in sequence_numbers
        for latency in (
            rng.uniform(-1e30, 1e30),
            rng.choice([math.inf, -math.inf, math.nan, -0.0]),
        )
    ]
    batch_log = [
        {"run_id": -EXTREME_BIGINT, "batch_id": batch_id, "runtime_seconds": math.inf}
        for batch_id in sequence_numbers
    ]
    tables = {
        "candles": markets.with_sequence_numbers(series),
        "feed_frames": frames,
        "predictions": predictions,
        "batch_log": batch_log,
    }
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **tables, **markets.make_stump_models("A")
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (feed.collect_candles, feed_sql.COLLECTED_CANDLES),
        (feed.heartbeat_outages, feed_sql.HEARTBEAT_OUTAGES),
        (candles.candle_gaps, candles_sql.GAPS),
        (candles.candle_rollups, candles_sql.ROLLUPS),
        (runs.running_latency, runs_sql.RUNNING_LATENCY),
        (runs.running_throughput, runs_sql.RUNNING_THROUGHPUT),
        (runs.run_summary, runs_sql.RUN_SUMMARY),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql_on_extreme_values(spark, extreme_tables, job, sql):
    assert_same_rows(job(spark, extreme_tables), run_duckdb_query(extreme_tables, sql))


@pytest.mark.parametrize(
    "job", [forecasts.forecast_volatility, training.ewma_volatility]
)
def test_overflowing_returns_do_not_drop_rows(spark, extreme_tables, job):
    assert len(collect_rows(job(spark, extreme_tables))) == 705


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (training.train_volatility_models, FORECAST),
        (training.train_fallback_model, FORECAST),
        (training.fit_garch_baseline, "log_likelihood"),
        (training.fit_linear_baseline, "rmse"),
        (forecasts.feature_importance, "max_shift"),
        (forecasts.forecast_backtest, "rmse"),
    ],
)
def test_model_outputs_stay_finite_when_returns_overflow(
    spark, extreme_tables, job, column
):
    values = [row[column] for row in collect_rows(job(spark, extreme_tables))]
    assert values
    assert all(map(math.isfinite, values))
