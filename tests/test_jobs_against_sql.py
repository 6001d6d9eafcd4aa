"""Tests that compare every job expressible in SQL with its reference query on full tables."""

import pytest

from tests.support import assert_same_rows, run_duckdb_query
from wickline.plans import (
    candles,
    candles_sql,
    dashboard,
    dashboard_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    forecasts,
    forecasts_sql,
    replays,
    runs,
    runs_sql,
    trades,
    trades_sql,
    training,
    training_sql,
)

REFERENCE_QUERIES = {
    feed.collect_candles: feed_sql.COLLECTED_CANDLES,
    feed.feed_to_risk: feed_sql.FEED_RISK,
    feed.frame_trades: feed_sql.FRAME_TRADES,
    feed.heartbeat_clock: feed_sql.HEARTBEAT_CLOCKS,
    feed.frame_quarantine: feed_sql.QUARANTINED_FRAMES,
    feed.feed_connection_summary: feed_sql.CONNECTION_SUMMARY,
    feed.late_trade_policies: feed_sql.LATE_TRADE_POLICIES,
    feed.unflushed_candles: feed_sql.UNFLUSHED_CANDLES,
    feed.heartbeat_outages: feed_sql.HEARTBEAT_OUTAGES,
    feed.connection_disagreements: feed_sql.CONNECTION_MISMATCHES,
    trades.trades_to_risk: trades_sql.TRADE_RISK,
    trades.watched_trades: trades_sql.WATCHED_TRADES,
    trades.ohlcv_candles: trades_sql.TRADE_CANDLES,
    trades.corrected_candles: trades_sql.CORRECTED_CANDLES,
    trades.trade_arrival_audit: trades_sql.ARRIVAL_AUDIT,
    trades.grace_period_losses: trades_sql.GRACE_LOSSES,
    candles.decode_candle_messages: candles_sql.DECODED_MESSAGES,
    candles.candle_message_rejects: candles_sql.REJECTED_MESSAGES,
    candles.latest_candles: candles_sql.LATEST_CANDLES,
    candles.upsert_candle_history: candles_sql.UPSERTED_HISTORY,
    candles.rebuild_history_tail: candles_sql.HISTORY_TAIL,
    candles.repair_candle_fragments: candles_sql.REPAIRED_CANDLES,
    candles.candle_rollups: candles_sql.ROLLUPS,
    candles.candle_gaps: candles_sql.GAPS,
    candles.candle_quality_report: candles_sql.QUALITY_REPORT,
    features.candle_features: features_sql.CANDLE_FEATURES,
    features.feature_vectors: features_sql.FEATURE_VECTORS,
    features.feature_daily_profile: features_sql.DAILY_PROFILE,
    features.return_correlations: features_sql.RETURN_CORRELATIONS,
    forecasts.forecast_volatility: forecasts_sql.FORECASTS,
    forecasts.rescore_revised_candles: forecasts_sql.RESCORED_CANDLES,
    forecasts.forecast_coverage: forecasts_sql.COVERAGE,
    forecasts.model_node_traffic: forecasts_sql.NODE_TRAFFIC,
    forecasts.forecast_backtest: forecasts_sql.BACKTEST,
    forecasts.risk_signal_accuracy: forecasts_sql.SIGNAL_ACCURACY,
    forecasts.feature_importance: forecasts_sql.IMPORTANCE,
    forecasts.live_forecast_accuracy: forecasts_sql.LIVE_ACCURACY,
    training.ewma_volatility: training_sql.EWMA,
    runs.batch_counts: runs_sql.BATCH_COUNTS,
    runs.running_throughput: runs_sql.RUNNING_THROUGHPUT,
    runs.running_processing_time: runs_sql.RUNNING_PROCESSING_TIME,
    runs.running_latency: runs_sql.RUNNING_LATENCY,
    runs.run_summary: runs_sql.RUN_SUMMARY,
    runs.metrics_restarts: runs_sql.RESTARTS,
    dashboard.dashboard_refresh: dashboard_sql.TILES,
    dashboard.compact_predictions: dashboard_sql.COMPACTED_PREDICTIONS,
    dashboard.latest_per_symbol: dashboard_sql.LATEST_PER_SYMBOL,
    dashboard.volatility_pivot: dashboard_sql.FORECAST_CELLS,
    dashboard.volatility_compare: dashboard_sql.COMPARISON_SERIES,
    dashboard.latency_series: dashboard_sql.LATENCY_SERIES,
    dashboard.system_metrics_series: dashboard_sql.SYSTEM_SERIES,
    dashboard.recent_predictions: dashboard_sql.RECENT_PREDICTIONS,
    dashboard.recent_metrics: dashboard_sql.RECENT_METRICS,
    dashboard.hourly_dashboard_rollup: dashboard_sql.HOURLY_POINTS,
    dashboard.risk_episodes: dashboard_sql.RISK_EPISODES,
    dashboard.risk_board_history: dashboard_sql.BOARD_HISTORY,
    replays.collect_candles_stream: feed_sql.COLLECTED_CANDLES,
    replays.stream_closed_candles: feed_sql.CLOSED_CANDLES,
    replays.feed_to_risk_board_stream: feed_sql.RISK_BOARD,
    replays.stream_ohlcv_candles: trades_sql.TRADE_CANDLES,
    replays.stream_candle_upsert: candles_sql.LATEST_MESSAGES,
    replays.stream_candle_features: features_sql.FEATURES_WITHOUT_PRICES,
    replays.stream_dashboard_state: dashboard_sql.SYMBOL_STATE,
    replays.stream_dashboard_charts: dashboard_sql.CHART_POINTS,
    replays.stream_risk_alerts: dashboard_sql.RISK_ALERTS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_QUERIES, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_reference_sql(spark, tables, job):
    assert_same_rows(
        job(spark, tables), run_duckdb_query(tables, REFERENCE_QUERIES[job])
    )


@parametrize_jobs
@pytest.mark.usefixtures("tiny_limits", "foreign_session")
def test_job_matches_reference_sql_on_dirty_data_with_small_chunks(
    spark, rough_tables, job
):
    assert_same_rows(
        job(spark, rough_tables), run_duckdb_query(rough_tables, REFERENCE_QUERIES[job])
    )
