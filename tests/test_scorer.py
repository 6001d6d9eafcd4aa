"""Tests for streaming scoring and historical replay against a batch-by-batch reference implementation."""

import logging
import random
from operator import itemgetter

import numpy as np
import pytest

from tests import markets
from tests.brute_force import ReferenceTreeScorer, replay_predictions
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    read_parquet_rows,
    write_tables,
)
from wickline.plans import (
    candles_sql,
    dashboard,
    features_sql,
    forecasts,
    forecasts_sql,
    live,
    replays,
    runs,
)
from wickline.schemas import FORECAST
from wickline.sources.models import read_models
from wickline.sources.sinks import AppendTable
from wickline.sources.tables import read_history, read_table
from wickline.sources.topics import FolderTopic
from wickline.streaming.job import TRIGGER_AVAILABLE_NOW
from wickline.streaming.metrics import METRICS_SCHEMA, RunMetrics

WALL_CLOCK_COLUMNS = ("prediction_timestamp", "latency_seconds")


@pytest.fixture(scope="module")
def unruly_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("unruly"), **markets.generate_edge_case_topic(seed=1)
    )


@pytest.fixture(scope="module")
def restless_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("restless"), **markets.generate_multiweek_topic(seed=1)
    )


def appended_minute(message):
    return int(message["appended_at"].timestamp()) // 60 * 60


def assert_matches_replay(actual, data_dir, batch_column, get_batch_key):
    expected = replay_predictions(data_dir, get_batch_key)
    assert_same_rows(
        actual,
        [
            {name: row.get(name, row["batch"]) for name in actual.columns}
            for row in expected
        ],
    )
    assert batch_column in actual.columns


def assert_latencies_match_timestamps(rows):
    for row in rows:
        if row["market_timestamp"] is None:
            assert row["latency_seconds"] is None
        else:
            latency = row["prediction_timestamp"] - row["market_timestamp"]
            assert row["latency_seconds"] == pytest.approx(
                latency.total_seconds(), abs=1e-6
            )


@pytest.mark.parametrize("source", ["tables", "unruly_tables"])
def test_stream_scores_each_delivery_with_point_in_time_history(
    spark, request, source, tmp_path
):
    data_dir = request.getfixturevalue(source)
    scored = replays.score_candle_stream(spark, data_dir, str(tmp_path))

    assert_matches_replay(
        scored.drop(*WALL_CLOCK_COLUMNS), data_dir, "delivery", itemgetter("delivery")
    )
    rows = collect_rows(scored)
    assert_latencies_match_timestamps(rows)
    delivery_timestamps = {
        (row["delivery"], row["prediction_timestamp"]) for row in rows
    }
    assert len(delivery_timestamps) == len(dict(delivery_timestamps))
    assert_same_rows(
        read_history(spark, f"{tmp_path}/state"),
        run_duckdb_query(data_dir, candles_sql.UPSERTED_HISTORY),
    )
    rejected = run_duckdb_query(data_dir, candles_sql.REJECTED_MESSAGES).drop_columns(
        "delivery"
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "message_rejects").drop("batch_id"), rejected
    )

    tiles = dashboard.dashboard_refresh(spark, str(tmp_path), watchlist_dir=data_dir)
    forecast_count = sum(row[FORECAST] is not None for row in rows)
    assert tiles.filter("label = 'total_predictions'").first().shown == str(
        forecast_count
    )


@pytest.mark.usefixtures("tiny_limits")
def test_metrics_accumulate_over_the_run(spark, unruly_tables, tmp_path, caplog):
    caplog.set_level(logging.INFO, "wickline")
    metrics = collect_rows(
        replays.scoring_run_metrics(spark, unruly_tables, str(tmp_path)).orderBy(
            "delivery"
        )
    )
    predictions = collect_rows(read_table(spark, str(tmp_path), "predictions"))
    stored = read_table(spark, str(tmp_path), "batch_metrics").orderBy("batch_id")
    batch_times = [row["processing_time_ms"] for row in collect_rows(stored)]

    assert [(row["delivery"], row["batch_count"]) for row in metrics] == [
        (2, 1),
        (3, 2),
        (4, 3),
        (7, 4),
    ]
    assert metrics == sorted(metrics, key=itemgetter("runtime_seconds"))
    for batch_id, row in enumerate(metrics):
        cumulative = [
            prediction
            for prediction in predictions
            if prediction["batch_id"] <= batch_id
        ]
        latencies = [
            value
            for prediction in cumulative
            if (value := prediction["latency_seconds"]) is not None
        ]
        assert row["total_messages"] == len(cumulative)
        assert row["total_predictions"] == sum(
            prediction[FORECAST] is not None for prediction in cumulative
        )
        assert row["throughput_msg_per_sec"] == pytest.approx(
            len(cumulative) / row["runtime_seconds"]
        )
        assert row["avg_latency_seconds"] == pytest.approx(
            np.mean(latencies), rel=1e-12
        )
        assert row["p95_latency_seconds"] == pytest.approx(
            np.percentile(latencies, 95), rel=1e-12
        )
        assert row["avg_processing_time_ms"] == pytest.approx(
            np.mean(batch_times[: batch_id + 1])
        )
        assert row["p95_processing_time_ms"] == pytest.approx(
            np.percentile(batch_times[: batch_id + 1], 95)
        )
    assert "Final metrics" in caplog.text
    final_metrics = {
        name: value for name, value in metrics[-1].items() if name != "delivery"
    }
    assert_same_rows(
        runs.run_summary(spark, str(tmp_path)).drop("run_id"), [final_metrics]
    )


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("small", [False, True])
def test_percentiles_stay_exact_outside_tracked_bounds(
    spark, tmp_path, monkeypatch, small
):
    monkeypatch.setattr("wickline.streaming.metrics.UNTALLIED_BATCHES", 2)
    rng, all_latencies = random.Random(3), []
    table = AppendTable(
        spark,
        str(tmp_path / "predictions"),
        f"{FORECAST} DOUBLE, latency_seconds DOUBLE",
    )
    run_metrics = RunMetrics(
        table, AppendTable(spark, str(tmp_path / "metrics"), METRICS_SCHEMA)
    )
    for batch_id, (count, mean) in enumerate(
        [(0, 0), (600, 5), (3, 5), (2, 5), (200, 50), (9_000, -3), (1, 7)]
    ):
        latencies = [round(rng.gauss(mean, 1), 3) for _ in range(count)]
        all_latencies += latencies
        table.append(
            spark.createDataFrame(
                [(None, value) for value in [*latencies, None]], table.schema
            ),
            batch_id,
        )
        actual = run_metrics.record(batch_id, batch_id**2, small)
        assert actual["p95_latency_seconds"] == pytest.approx(
            np.percentile(all_latencies or [0], 95), rel=1e-12
        )
        assert actual["p95_processing_time_ms"] == pytest.approx(
            np.percentile(np.arange(batch_id + 1) ** 2, 95)
        )
        assert (actual["total_messages"], actual["batch_count"]) == (
            len(all_latencies) + batch_id + 1,
            batch_id + 1,
        )


def test_restart_after_crash_scores_exactly_once(spark, unruly_tables, tmp_path):
    recovered = replays.resume_candle_scoring(spark, unruly_tables, str(tmp_path))

    assert_matches_replay(recovered, unruly_tables, "delivery", itemgetter("delivery"))
    metrics = collect_rows(
        read_table(spark, str(tmp_path), "batch_metrics").orderBy("batch_id")
    )
    assert [(row["batch_id"], row["batch_count"]) for row in metrics] == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 3),
    ]

    part_files = sorted(tmp_path.rglob("part-*.parquet"))
    assert_same_rows(
        replays.resume_candle_scoring(spark, unruly_tables, str(tmp_path)),
        recovered,
        tolerance=0,
    )
    assert sorted(tmp_path.rglob("part-*.parquet")) == part_files


def test_recovers_from_crash_with_single_delivery(spark, tmp_path):
    tables = markets.generate_edge_case_topic(seed=2)
    tables["candle_messages"] = tables["candle_messages"][:100]
    data_dir = write_tables(tmp_path, **tables)
    assert_matches_replay(
        replays.resume_candle_scoring(spark, data_dir),
        data_dir,
        "delivery",
        itemgetter("delivery"),
    )


def test_live_scorer_starts_at_the_latest_offsets_and_idles_without_input(
    spark, unruly_tables, tmp_path
):
    topic_dir = tmp_path / "topic"
    output_dir = tmp_path / "scorer"
    topic = FolderTopic.within(str(topic_dir))
    messages = read_table(spark, unruly_tables, "candle_messages")

    def run_and_list_outputs():
        live.run_scorer(
            spark,
            str(topic_dir),
            str(output_dir),
            model_dir=unruly_tables,
            trigger=TRIGGER_AVAILABLE_NOW,
        )
        return sorted(output_dir.glob("*.parquet/*/*"))

    topic.publish(messages.filter("delivery = 2"))
    assert run_and_list_outputs() == []
    topic.publish(messages.filter("delivery = 3"))
    assert run_and_list_outputs() == run_and_list_outputs() != []
    keys_sql = f"SELECT DISTINCT symbol, interval_start FROM ({candles_sql.DECODED_MESSAGES}) WHERE delivery = 3"
    predictions = read_table(spark, str(output_dir), "predictions")
    assert_same_rows(
        predictions.select("symbol", "interval_start"),
        run_duckdb_query(unruly_tables, keys_sql),
    )


def test_live_topic_scores_all_messages_published_after_first_trigger(
    spark, unruly_tables
):
    scored = live.score_live_topic(spark, unruly_tables).drop(*WALL_CLOCK_COLUMNS)
    assert_matches_replay(scored, unruly_tables, "batch_id", lambda message: 0)


@pytest.mark.parametrize(
    "source",
    ["tables", "rough_tables", "unruly_tables", "restless_tables", "empty_tables"],
)
@pytest.mark.parametrize("small_blocks", [False, True])
def test_scoring_replay_matches_per_minute_reference(
    spark, request, source, small_blocks
):
    if small_blocks:
        request.getfixturevalue("tiny_limits")
    data_dir = request.getfixturevalue(source)
    assert_matches_replay(
        forecasts.replay_live_scoring(spark, data_dir),
        data_dir,
        "batch_minute",
        appended_minute,
    )


def test_history_must_cover_feature_lookback(spark, unruly_tables):
    with pytest.raises(ValueError, match="too short"):
        forecasts.replay_live_scoring(spark, unruly_tables, depth=64)


def test_backfill_scores_full_series_and_rerun_overwrites_output(
    spark, rough_tables, tmp_path
):
    forecasts.backfill_predictions(
        spark, rough_tables, str(tmp_path), medium=0.5, high=0.6
    )
    predictions = forecasts.backfill_predictions(spark, rough_tables, str(tmp_path))

    expected_sql = f"""SELECT symbol, interval_start, close, volume, {FORECAST}, realized_vol_60 AS current_volatility,
        realized_vol_5 AS rolling_volatility_5, realized_vol_22 AS rolling_volatility_22, log_return, roc_5 AS roc,
        risk_signal
        FROM ({features_sql.CANDLE_FEATURES}) JOIN ({forecasts_sql.FORECASTS}) USING (symbol, interval_start)"""
    assert_same_rows(
        predictions.drop("market_timestamp", *WALL_CLOCK_COLUMNS),
        run_duckdb_query(rough_tables, expected_sql),
    )
    assert_latencies_match_timestamps(collect_rows(predictions))
    assert (
        spark.read.parquet(f"{tmp_path}/predictions.parquet").count()
        == predictions.count()
    )
    assert_same_rows(
        read_history(spark, str(tmp_path)),
        run_duckdb_query(rough_tables, candles_sql.HISTORY_TAIL),
    )
    null_key_rows = [
        row
        for row in read_parquet_rows(rough_tables, "candles")
        if None in (row["symbol"], row["interval_start"])
    ]
    assert_same_rows(read_table(spark, str(tmp_path), "unkeyed_candles"), null_key_rows)


def test_running_scorer_switches_to_retrained_models(spark, unruly_tables, tmp_path):
    actual = collect_rows(
        replays.stream_model_refresh(spark, unruly_tables, str(tmp_path))
    )

    assert {(row["delivery"], row["model_version"]) for row in actual} == {
        (2, 0),
        (3, 0),
        (7, 1),
    }
    retrained = read_models(spark, f"{tmp_path}/trainer", 1)
    reference_scorer = ReferenceTreeScorer(
        collect_rows(retrained.routes), collect_rows(retrained.nodes)
    )
    assert reference_scorer.routes["A"]["model_id"] != 1
    assert reference_scorer.routes["Ç"]["model_id"] == 1
    reference_by_key = {
        (row["batch"], row["symbol"], row["interval_start"]): row
        for row in replay_predictions(unruly_tables, itemgetter("delivery"))
    }
    assert len(actual) == len(reference_by_key)
    for row in actual:
        reference = reference_by_key[
            row["delivery"], row["symbol"], row["interval_start"]
        ]
        expected = (
            reference_scorer.forecast(row["symbol"], reference)
            if row["model_version"]
            else reference[FORECAST]
        )
        assert row[FORECAST] == pytest.approx(expected)
