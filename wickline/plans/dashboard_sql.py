"""DuckDB SQL equivalents of the dashboard jobs."""

from wickline.plans.common_sql import (
    bucket_start,
    finite,
    parse_iso_time,
    not_nan,
    parse_plain_time,
)
from wickline.schemas import FORECAST

_PREDICTIONS_CTE = f"""timed AS MATERIALIZED (
    SELECT * REPLACE ({parse_plain_time("prediction_timestamp")} AS prediction_timestamp,
                      {parse_plain_time("market_timestamp")} AS market_timestamp)
    FROM predictions
)"""
_METRICS_CTE = f"metrics AS (SELECT * REPLACE ({parse_iso_time('timestamp')} AS timestamp) FROM batch_metrics)"
_LATEST_FIRST = "prediction_timestamp DESC NULLS LAST, interval_start DESC, run_id DESC, batch_id DESC"


def _qualify_latest(partition_by: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {_LATEST_FIRST}) = 1"


TILES = f"""WITH {_PREDICTIONS_CTE}, newest AS (SELECT * FROM timed {_qualify_latest("symbol")}), panels AS (
    SELECT 'headline' AS panel, symbol AS label, printf('%.5f', {not_nan(FORECAST)}) AS shown
    FROM (SELECT DISTINCT trim(entry, ' ') AS symbol FROM watchlist WHERE headline) LEFT JOIN newest USING (symbol)
    WHERE symbol != ''
    UNION ALL SELECT 'risk', symbol, risk_signal FROM newest
    UNION ALL SELECT 'kpi', 'avg_latency', printf('%.2f', avg({not_nan("latency_seconds")})) FROM timed
    UNION ALL SELECT 'kpi', 'total_predictions', count({not_nan(FORECAST)})::VARCHAR FROM timed
)
SELECT panel, label, coalesce(shown, 'N/A') AS shown FROM panels"""

COMPACTED_PREDICTIONS = f"""WITH {_PREDICTIONS_CTE}
SELECT *, count(*) OVER (PARTITION BY symbol, interval_start) AS copies
FROM timed {_qualify_latest("symbol, interval_start")}"""

LATEST_PER_SYMBOL = f"WITH {_PREDICTIONS_CTE} SELECT * EXCLUDE (run_id, batch_id) FROM timed {_qualify_latest('symbol')}"

FORECAST_CELLS = f"""WITH {_PREDICTIONS_CTE}
SELECT prediction_timestamp, symbol, {FORECAST} FROM timed
WHERE prediction_timestamp IS NOT NULL AND NOT isnan({FORECAST}) {_qualify_latest("prediction_timestamp, symbol")}"""

COMPARISON_SERIES = f"""WITH {_PREDICTIONS_CTE}
SELECT prediction_timestamp, symbol, interval_start, {not_nan("current_volatility")} AS current_volatility,
       {not_nan(FORECAST)} AS {FORECAST}
FROM timed WHERE prediction_timestamp IS NOT NULL"""

LATENCY_SERIES = f"""WITH {_PREDICTIONS_CTE}
SELECT prediction_timestamp, symbol, latency_seconds
FROM timed WHERE prediction_timestamp IS NOT NULL AND NOT isnan(latency_seconds)"""

SYSTEM_SERIES = f"""WITH {_METRICS_CTE}
SELECT timestamp, throughput_msg_per_sec, avg_processing_time_ms, p95_latency_seconds
FROM metrics WHERE timestamp IS NOT NULL"""

RECENT_PREDICTIONS = f"""WITH {_PREDICTIONS_CTE}
SELECT row_number() OVER (
           ORDER BY prediction_timestamp DESC NULLS LAST, interval_start DESC, symbol, run_id DESC, batch_id DESC
       )::INT AS position, * EXCLUDE (run_id, batch_id)
FROM timed QUALIFY position <= 20"""

RECENT_METRICS = f"""WITH {_METRICS_CTE}
SELECT row_number() OVER (ORDER BY timestamp DESC NULLS LAST, metrics DESC)::INT AS position, *
FROM metrics QUALIFY position <= 20"""

HOURLY_POINTS = f"""WITH {_PREDICTIONS_CTE}
SELECT symbol, to_timestamp({bucket_start("prediction_timestamp", 3600)}) AS hour_start, count(*) AS row_count,
       count({finite(FORECAST)}) AS prediction_count, count(*) FILTER (risk_signal = 'HIGH') AS high_count,
       avg({finite(FORECAST)}) AS avg_forecast, max({finite(FORECAST)}) AS max_forecast,
       first({FORECAST} ORDER BY {_LATEST_FIRST}) FILTER (isfinite({FORECAST})) AS last_forecast,
       avg({finite("current_volatility")}) AS avg_current_volatility,
       avg({finite("latency_seconds")}) AS avg_latency_seconds
FROM timed WHERE prediction_timestamp IS NOT NULL GROUP BY ALL"""

RISK_EPISODES = f"""WITH {_PREDICTIONS_CTE}, scores AS (
    SELECT *, coalesce(risk_signal, 'N/A') AS level FROM timed {_qualify_latest("symbol, interval_start")}
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY interval_start)
              - row_number() OVER (PARTITION BY symbol, level ORDER BY interval_start) AS island
    FROM scores
), episodes AS (
    SELECT symbol, min(interval_start) AS first_interval, max(interval_start) AS last_interval, level AS risk_signal,
           count(*) AS candle_count, max({not_nan(FORECAST)}) AS peak_forecast
    FROM islands GROUP BY symbol, level, island
)
SELECT *, lead(risk_signal) OVER (PARTITION BY symbol ORDER BY first_interval) AS next_signal FROM episodes"""

BOARD_HISTORY = f"""WITH {_PREDICTIONS_CTE}, levels AS (
    SELECT * FROM timed WHERE prediction_timestamp IS NOT NULL {_qualify_latest("symbol, prediction_timestamp")}
), spans AS (
    SELECT coalesce(risk_signal, '') AS level, prediction_timestamp AS since,
           lead(prediction_timestamp, 1, 'infinity') OVER (PARTITION BY symbol ORDER BY prediction_timestamp) AS until
    FROM levels
)
SELECT prediction_timestamp, count(*) FILTER (level = 'HIGH') AS high_symbols,
       count(*) FILTER (level = 'MEDIUM') AS medium_symbols, count(*) FILTER (level = 'LOW') AS low_symbols,
       count(*) FILTER (level NOT IN ('HIGH', 'MEDIUM', 'LOW')) AS unrated_symbols
FROM (SELECT DISTINCT prediction_timestamp FROM levels)
JOIN spans ON since <= prediction_timestamp AND prediction_timestamp < until
GROUP BY ALL"""

SYMBOL_STATE = f"""WITH {_PREDICTIONS_CTE}
SELECT symbol, count(*) OVER own AS row_count, count({not_nan(FORECAST)}) OVER own AS prediction_count,
       avg({not_nan("latency_seconds")}) OVER own AS avg_latency_seconds, prediction_timestamp, interval_start,
       {not_nan(FORECAST)} AS {FORECAST}, coalesce(risk_signal, 'N/A') AS risk_signal
FROM timed WINDOW own AS (PARTITION BY symbol) {_qualify_latest("symbol")}"""

RISK_ALERTS = f"""WITH {_PREDICTIONS_CTE}, levels AS (
    SELECT * FROM timed WHERE prediction_timestamp IS NOT NULL AND risk_signal IS NOT NULL
    {_qualify_latest("symbol, prediction_timestamp")}
), followed AS (
    SELECT *, lag(risk_signal) OVER (PARTITION BY symbol ORDER BY prediction_timestamp) AS previous_signal FROM levels
)
SELECT symbol, prediction_timestamp, interval_start, IF(risk_signal = 'HIGH', 'entered', 'cleared') AS alert,
       previous_signal, risk_signal
FROM followed WHERE (risk_signal = 'HIGH') != (coalesce(previous_signal, '') = 'HIGH')"""

_PANELS = {
    "volatility_pivot": FORECAST_CELLS,
    "volatility_compare": COMPARISON_SERIES,
    "latency_series": LATENCY_SERIES,
    "system_metrics_series": SYSTEM_SERIES,
    "recent_predictions": RECENT_PREDICTIONS,
    "recent_metrics": RECENT_METRICS,
}
_ALL_PANELS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS panel, * FROM ({sql})" for name, sql in _PANELS.items()
)

CHART_POINTS = f"""SELECT panel, position, coalesce(prediction_timestamp, timestamp) AS point_time, symbol,
       interval_start, predicted_volatility_60min, current_volatility, latency_seconds, batch_id,
       throughput_msg_per_sec, avg_processing_time_ms, p95_latency_seconds
FROM ({_ALL_PANELS})"""
