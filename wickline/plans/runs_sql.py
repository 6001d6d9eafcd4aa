"""DuckDB SQL reference queries for the run reports."""

from wickline.plans.common_sql import (
    bucket_start,
    finite,
    parse_iso_time,
    not_nan,
    parse_plain_time,
)

_FORECAST_COUNT = f"count({not_nan('predicted_volatility_60min')})"
_THROUGHPUT = f"IF({not_nan('runtime_seconds')} > 0, total_messages / runtime_seconds, 0) AS throughput_msg_per_sec"
_CUMULATIVE_RUN_WINDOW = "OVER (PARTITION BY run_id ORDER BY batch_id)"


def _timing_aggregates(column: str, over_clause: str = "") -> str:
    return f"""coalesce(avg({finite(column)}) {over_clause}, 0) AS avg_{column},
       coalesce(quantile_cont({finite(column)}, 0.95) {over_clause}, 0) AS p95_{column}"""


BATCH_COUNTS = f"""WITH counted AS (
    SELECT run_id, batch_id, count(*) AS stored, {_FORECAST_COUNT} AS forecasts,
           count(DISTINCT (symbol, interval_start)) AS keys
    FROM predictions GROUP BY ALL
)
SELECT run_id, batch_id, coalesce(stored, 0) AS row_count, coalesce(forecasts, 0) AS prediction_count,
       coalesce(stored - keys, 0) AS repeated_rows, timestamp IS NOT NULL AS logged,
       count(*) OVER (PARTITION BY batch_id) AS attempts
FROM counted FULL JOIN batch_log USING (run_id, batch_id)"""

RUNNING_THROUGHPUT = f"""WITH totals AS (
    SELECT l.run_id, l.batch_id, l.batch_count, count(p.symbol) AS total_messages, {_FORECAST_COUNT} AS total_predictions,
           l.runtime_seconds
    FROM (SELECT *, count(*) {_CUMULATIVE_RUN_WINDOW} AS batch_count FROM batch_log) l
    LEFT JOIN predictions p ON p.run_id = l.run_id AND p.batch_id <= l.batch_id
    GROUP BY ALL
)
SELECT *, {_THROUGHPUT} FROM totals"""

RUNNING_PROCESSING_TIME = f"SELECT run_id, batch_id, {_timing_aggregates('processing_time_ms', _CUMULATIVE_RUN_WINDOW)} FROM batch_log"

RUNNING_LATENCY = f"""SELECT DISTINCT ON (run_id, batch_id) run_id, batch_id,
       count({finite("latency_seconds")}) {_CUMULATIVE_RUN_WINDOW} AS latency_count, {_timing_aggregates("latency_seconds", _CUMULATIVE_RUN_WINDOW)}
FROM predictions"""

SORTED_LATENCIES_BY_HOUR = f"""WITH hours AS (
    SELECT run_id, {bucket_start(parse_plain_time("prediction_timestamp"), 3600)} AS hour, list(latency_seconds) AS own
    FROM predictions WHERE isfinite(latency_seconds) GROUP BY ALL
)
SELECT run_id, to_timestamp(hour) AS hour_start,
       list_sort(flatten(list(own) OVER (PARTITION BY run_id ORDER BY hour))) AS latencies
FROM hours WHERE hour IS NOT NULL"""

RUN_SUMMARY = f"""WITH logged AS (
    SELECT run_id, arg_max(runtime_seconds, batch_id) AS runtime_seconds, count(*) AS batch_count,
           {_timing_aggregates("processing_time_ms")}
    FROM batch_log GROUP BY ALL
), written AS (
    SELECT run_id, count(symbol) AS total_messages, {_FORECAST_COUNT} AS total_predictions, {_timing_aggregates("latency_seconds")}
    FROM logged LEFT JOIN predictions USING (run_id) GROUP BY run_id
)
SELECT run_id, runtime_seconds, batch_count, total_messages, total_predictions, {_THROUGHPUT},
       avg_processing_time_ms, p95_processing_time_ms, avg_latency_seconds, p95_latency_seconds
FROM logged JOIN written USING (run_id)"""

RESTARTS = f"""WITH readings AS (
    SELECT DISTINCT {parse_iso_time("timestamp")} AS written_at, batch_id, runtime_seconds, total_messages, total_predictions
    FROM batch_metrics
), marked AS (
    SELECT *, row_number() OVER w AS row_no,
           coalesce(runtime_seconds < lag(runtime_seconds) OVER w OR total_messages < lag(total_messages) OVER w, true)
           AS begins
    FROM readings WHERE written_at IS NOT NULL
    WINDOW w AS (ORDER BY written_at, batch_id, runtime_seconds, total_messages, total_predictions)
), runs AS (
    SELECT run_no, min(written_at) AS first_at, max(written_at) AS last_at, count(*) AS batch_count,
           arg_max(total_messages, row_no) AS total_messages, arg_max(total_predictions, row_no) AS total_predictions
    FROM (SELECT *, count(*) FILTER (begins) OVER (ORDER BY row_no) AS run_no FROM marked) GROUP BY run_no
)
SELECT *, (epoch_us(first_at) - epoch_us(lag(last_at) OVER (ORDER BY run_no))) / 1e6 AS silent_seconds FROM runs"""
