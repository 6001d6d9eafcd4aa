"""Table and message schemas, and column groups shared across jobs."""

from collections.abc import Iterable

MINUTE = 60
HOUR = 3_600
DAY = 86_400

CANDLE_KEY = ("symbol", "interval_start")
OHLCV = ("open", "high", "low", "close", "volume")
CANDLE_COLUMNS = ("timestamp", *CANDLE_KEY, *OHLCV, "source", "granularity")

# Feature columns, in the order the models expect.
FEATURES = (
    "realized_vol_5",
    "realized_vol_22",
    "realized_vol_60",
    "lag_1_vol",
    "lag_5_vol",
    "volume_rolling_mean",
    "roc_5",
    "roc_22",
)
FORECAST = "predicted_volatility_60min"

# Columns of a prediction record, in storage order.
PREDICTION_COLUMNS = (
    "prediction_timestamp",
    "market_timestamp",
    *CANDLE_KEY,
    "close",
    "volume",
    FORECAST,
    "current_volatility",
    "rolling_volatility_5",
    "rolling_volatility_22",
    "log_return",
    "roc",
    "latency_seconds",
    "risk_signal",
)

# Price and size are declared as strings because the exchange sends both quoted and unquoted numbers.
FRAME_SCHEMA = (
    "channel STRING, events ARRAY<STRUCT<current_time STRING, "
    "trades ARRAY<STRUCT<product_id STRING, time STRING, price STRING, size STRING>>>>"
)
CANDLE_SCHEMA = (
    "timestamp STRING, symbol STRING, interval_start BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume DOUBLE, source STRING, granularity STRING"
)
MESSAGE_SCHEMA = "msg_offset BIGINT, key BINARY, value BINARY"

TABLE_SCHEMAS = {
    "feed_frames": "seq BIGINT, conn_id BIGINT, received_at TIMESTAMP, value STRING",
    "trades": (
        "seq BIGINT, received_at TIMESTAMP, trade_id BIGINT, product_id STRING, time STRING, price STRING, size STRING"
    ),
    "candles": f"seq BIGINT, {CANDLE_SCHEMA}",
    "candle_messages": "msg_offset BIGINT, delivery INT, appended_at TIMESTAMP, key BINARY, value BINARY",
    "candle_history": CANDLE_SCHEMA,
    "model_routes": "symbol STRING, model_id BIGINT, base_score DOUBLE, split_op STRING",
    "model_nodes": (
        "node_id BIGINT, model_id BIGINT, tree_id BIGINT, feature STRING, threshold DOUBLE, "
        "left_id BIGINT, right_id BIGINT, leaf_value DOUBLE"
    ),
    "model_files": "file_id BIGINT, symbol STRING, saved_at TIMESTAMP, content STRING",
    "watchlist": "entry STRING, headline BOOLEAN",
    "predictions": (
        "run_id BIGINT, batch_id BIGINT, prediction_timestamp STRING, market_timestamp STRING, symbol STRING, "
        f"interval_start BIGINT, close DOUBLE, volume DOUBLE, {FORECAST} DOUBLE, current_volatility DOUBLE, "
        "rolling_volatility_5 DOUBLE, rolling_volatility_22 DOUBLE, log_return DOUBLE, roc DOUBLE, "
        "latency_seconds DOUBLE, risk_signal STRING"
    ),
    "batch_log": (
        "run_id BIGINT, batch_id BIGINT, timestamp TIMESTAMP, runtime_seconds DOUBLE, processing_time_ms DOUBLE"
    ),
    "batch_metrics": (
        "batch_id BIGINT, timestamp STRING, runtime_seconds DOUBLE, total_messages BIGINT, "
        "total_predictions BIGINT, throughput_msg_per_sec DOUBLE, avg_processing_time_ms DOUBLE, "
        "p95_processing_time_ms DOUBLE, avg_latency_seconds DOUBLE, p95_latency_seconds DOUBLE"
    ),
}


def build_double_schema(names: Iterable[str]) -> str:
    """Build a DDL schema string with a DOUBLE column for each name."""
    return ", ".join(f"{name} DOUBLE" for name in names)
