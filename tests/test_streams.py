"""Tests for time-dependent streaming jobs and for services that consume another service's output."""

import pytest

from tests import markets
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_parquet_rows,
    write_tables,
)
from wickline.operators.reports import symbol_state
from wickline.plans import candles, dashboard, live, replays
from wickline.sources.models import list_model_versions, read_models
from wickline.sources.tables import read_predictions, read_table
from wickline.sources.topics import FolderTopic
from wickline.streaming import retraining
from wickline.streaming.dashboard import PredictionCharts
from wickline.streaming.job import TRIGGER_AVAILABLE_NOW


def test_candle_service_rejects_trades_for_closed_windows_after_restart(
    spark, tmp_path
):
    for run_index, seconds in enumerate([(10, 200), (20, 70)]):
        trade_rows = [
            {"seq": second, **markets.make_trade("A", second, 5)} for second in seconds
        ]
        trades = read_table(
            spark, write_tables(tmp_path / str(run_index), trades=trade_rows), "trades"
        )
        trades.write.parquet(f"{tmp_path}/trades.parquet", mode="append")
        live.run_trade_candles(
            spark,
            str(tmp_path),
            f"{tmp_path}/out",
            trigger=TRIGGER_AVAILABLE_NOW,
            state_partitions=2,
        )

    closed, rejected = (
        read_table(spark, f"{tmp_path}/out", name)
        for name in ("closed_candles", "unusable_trades")
    )
    assert closed.select("interval_start", "trade_count").collect() == [
        (markets.FIRST_MINUTE, 1)
    ]
    assert rejected.select("seq", "reason").collect() == [(20, "late")]


def test_empty_trade_stream_emits_no_candles(spark, empty_tables):
    assert replays.stream_candles_with_grace(spark, empty_tables).collect() == []


def test_future_dated_trade_is_rejected_without_affecting_candles(
    spark, small_tables, tmp_path
):
    results = []
    for name, overrides in (
        ("void", {"price": None}),
        ("future", {"time": "2099-01-01T00:00:00Z"}),
    ):
        trades = sorted(
            read_parquet_rows(small_tables, "trades"), key=lambda row: row["seq"]
        )
        trades[20] |= overrides
        data_dir = write_tables(tmp_path / name, trades=trades)
        results.append(
            collect_rows(replays.stream_candles_with_grace(spark, data_dir, data_dir))
        )
    assert len(results[0]) > 500
    assert_same_rows(*results)
    rejected = read_table(spark, data_dir, "unusable_trades").filter(
        "reason = 'future'"
    )
    assert [row.seq for row in rejected.collect()] == [trades[20]["seq"]]


def test_trainer_refits_on_full_history_only_for_symbols_with_enough_new_examples(
    spark, tmp_path, monkeypatch
):
    original_fit = retraining.fit_boosted_trees
    example_counts = []

    def record_and_fit(examples, settings):
        example_counts.append(dict(examples.groupBy("symbol").count().collect()))
        return original_fit(examples, settings)

    monkeypatch.setattr(retraining, "fit_boosted_trees", record_and_fit)
    series_a = markets.generate_random_walk("A", 700, seed=1)
    series_b = markets.generate_random_walk("B", 420, seed=2)
    for run_index, batch in enumerate(
        [
            series_a[:400] + series_b[:400],
            series_a[400:] + series_b[400:410],
            series_b[410:],
        ]
    ):
        data_dir = write_tables(
            tmp_path / str(run_index), candles=markets.with_sequence_numbers(batch)
        )
        candles.publish_candle_messages(spark, data_dir, str(tmp_path))
        live.run_trainer(
            spark,
            str(tmp_path),
            f"{tmp_path}/out",
            model_dir=data_dir,
            trigger=TRIGGER_AVAILABLE_NOW,
        )

    assert example_counts == [{"A": 400 - 82, "B": 400 - 82}, {"A": 700 - 82}]
    assert list_model_versions(spark, f"{tmp_path}/out") == [1, 2]
    v1_routes, v2_routes = (
        set(read_models(spark, f"{tmp_path}/out", version).routes.collect())
        for version in (1, 2)
    )
    assert [route.symbol for route in v1_routes & v2_routes] == ["B"]


def test_dashboard_state_charts_and_alerts_update_from_scorer_output(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **markets.generate_edge_case_topic(seed=4))
    messages = read_table(spark, data_dir, "candle_messages")
    scorer_dir = str(tmp_path / "scorer")
    for delivery in (2, 3):
        FolderTopic.within(str(tmp_path)).publish(
            messages.filter(f"delivery = {delivery}")
        )
        thresholds = {"medium": -1.0, "high": -1.0 if delivery == 2 else 1.0}
        settings = {
            "model_dir": data_dir,
            "from_start": True,
            "trigger": TRIGGER_AVAILABLE_NOW,
        }
        live.run_scorer(spark, str(tmp_path), scorer_dir, **settings, **thresholds)
        live.run_dashboard_state(
            spark, scorer_dir, f"{tmp_path}/dashboard", TRIGGER_AVAILABLE_NOW
        )
        live.run_dashboard_charts(
            spark, scorer_dir, f"{tmp_path}/dashboard", TRIGGER_AVAILABLE_NOW
        )
        live.run_risk_alerts(
            spark, scorer_dir, f"{tmp_path}/alerts", TRIGGER_AVAILABLE_NOW
        )

    state = read_table(spark, f"{tmp_path}/dashboard", "symbol_state")
    assert_same_rows(state, symbol_state(read_predictions(spark, scorer_dir)))
    recent = read_table(spark, f"{tmp_path}/dashboard", "recent_predictions").drop(
        "run_id", "batch_id"
    )
    assert_same_rows(recent, dashboard.recent_predictions(spark, scorer_dir))
    assert read_table(spark, f"{tmp_path}/dashboard", "recent_metrics").count() == 2
    matrix = PredictionCharts(spark, f"{tmp_path}/dashboard").matrix()
    assert (matrix.columns, matrix.count()) == (["prediction_timestamp", "A", "Ç"], 2)
    alerts = collect_rows(
        read_table(spark, f"{tmp_path}/alerts", "risk_alerts").orderBy(
            "symbol", "prediction_timestamp"
        )
    )
    assert [
        (row["symbol"], row["alert"], row["previous_signal"]) for row in alerts
    ] == [
        ("A", "entered", None),
        ("A", "cleared", "HIGH"),
        ("Ç", "entered", None),
        ("Ç", "cleared", "HIGH"),
    ]
