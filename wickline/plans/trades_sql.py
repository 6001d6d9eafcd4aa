"""DuckDB SQL reference queries for the trade jobs."""

from wickline.plans.common_sql import (
    bucket_start,
    build_features_cte,
    parse_iso_time,
    parse_number,
    build_scoring_ctes,
)

_VALID_TRADES_CTE = f"""typed AS MATERIALIZED (
    SELECT seq, received_at, trade_id, product_id AS symbol, {parse_iso_time("time")} AS trade_time,
           {parse_number("price")} AS price, {parse_number("size")} AS size
    FROM trades
), valid AS (
    SELECT *, {bucket_start("trade_time")} AS interval_start FROM typed
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL AND size IS NOT NULL
)"""

_CANDLES_CTE = f"""{_VALID_TRADES_CTE}, built AS (
    SELECT symbol, interval_start, arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, seq) AS close, sum(size) AS volume, count(*) AS trade_count
    FROM valid GROUP BY ALL
)"""

TRADE_RISK = f"""WITH RECURSIVE {_CANDLES_CTE}, {build_features_cte("built")}, {build_scoring_ctes()}
SELECT symbol, interval_start, close, volume, current_volatility, predicted_volatility_60min, risk_signal FROM scored"""

WATCHED_TRADES = f"""WITH {_VALID_TRADES_CTE}
SELECT seq, symbol, trade_time, interval_start, price, size
FROM valid WHERE symbol IN (SELECT trim(entry, ' ') FROM watchlist) AND symbol != ''"""

TRADE_CANDLES = f"WITH {_CANDLES_CTE} SELECT * FROM built"

CORRECTED_CANDLES = f"""WITH {_CANDLES_CTE}, kept AS (
    SELECT * FROM valid QUALIFY trade_id IS NULL OR seq = min(seq) OVER (PARTITION BY symbol, trade_id)
), corrected AS (
    SELECT symbol, interval_start, arg_min(price, (trade_time, seq)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, (trade_time, seq)) AS close, sum(size) AS volume, count(*) AS trade_count
    FROM kept GROUP BY ALL
)
SELECT c.*, c.open != b.open OR c.close != b.close OR c.trade_count != b.trade_count AS changed
FROM corrected c JOIN built b USING (symbol, interval_start)"""

ARRIVAL_AUDIT = f"""WITH {_VALID_TRADES_CTE}, judged AS (
    SELECT seq, trade_id IS NOT NULL AND seq > min(seq) OVER (PARTITION BY symbol, trade_id) AS is_resent,
           max(epoch_us(trade_time)) OVER (PARTITION BY symbol ORDER BY seq) - epoch_us(trade_time) AS behind,
           epoch_us(received_at) >= (interval_start + 60) * 1000000 AS is_late
    FROM valid
)
SELECT product_id, count(*) AS received, count(*) - count(behind) AS invalid, count(*) FILTER (is_resent) AS resent,
       count(*) FILTER (behind > 0) AS out_of_order, coalesce(max(behind), 0) / 1e6 AS max_disorder_seconds,
       count(*) FILTER (is_late) AS after_minute
FROM trades LEFT JOIN judged USING (seq) GROUP BY ALL"""

SORTED_DELAYS = f"""WITH {_VALID_TRADES_CTE}
SELECT symbol, list_sort(list((epoch_us(received_at) - epoch_us(trade_time)) / 1e6)) AS delays
FROM typed WHERE symbol IS NOT NULL AND trade_time IS NOT NULL GROUP BY ALL"""

GRACE_LOSSES = f"""WITH {_VALID_TRADES_CTE}, judged AS (
    SELECT *, epoch_us(clock) >= (interval_start + 60 + grace_seconds) * 1000000 AS lost
    FROM (SELECT *, max(trade_time) OVER (ORDER BY seq) AS clock, unnest([0, 5, 30, 120, 600]) AS grace_seconds
          FROM valid)
)
SELECT symbol, grace_seconds, count(*) AS trade_count, count(*) FILTER (lost) AS lost_trades,
       sum(IF(lost, size, 0)) AS lost_volume, count(DISTINCT interval_start) FILTER (lost) AS damaged_candles
FROM judged GROUP BY ALL"""
