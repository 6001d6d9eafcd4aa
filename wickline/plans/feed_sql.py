"""DuckDB SQL equivalents of the feed jobs."""

from wickline.plans.common_sql import (
    bucket_start,
    build_features_cte,
    parse_heartbeat_time,
    parse_iso_time,
    parse_number,
    build_scoring_ctes,
)


def _is_object_array_or_null(expr: str) -> str:
    return f"""(coalesce(json_type({expr}), 'NULL') = 'NULL' OR json_type({expr}) = 'ARRAY'
        AND len(list_filter(json_extract({expr}, '$[*]'),
                            lambda item: coalesce(json_type(item), '') != 'OBJECT')) = 0)"""


_FRAMES_CTE = f"""bodies AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS body FROM feed_frames
), checked AS (
    SELECT *, coalesce(json_type(body) = 'OBJECT' AND {_is_object_array_or_null("(body -> 'events')")}
        AND len(list_filter(json_extract(body, '$.events[*]'),
                            lambda e: NOT {_is_object_array_or_null("(e -> 'trades')")})) = 0,
        false) AS well_formed
    FROM bodies
), frames AS MATERIALIZED (
    SELECT *, CASE WHEN well_formed THEN body ->> 'channel' END AS channel, json_extract(body, '$.events[*]') AS listed
    FROM checked
), frame_events AS (
    SELECT seq, conn_id, received_at, channel, unnest(listed) AS event, generate_subscripts(listed, 1) - 1 AS event_pos
    FROM frames
), raw_trades AS (
    SELECT seq, conn_id, event_pos, unnest(json_extract(event, '$.trades[*]')) AS trade,
           generate_subscripts(json_extract(event, '$.trades[*]'), 1) - 1 AS trade_pos
    FROM frame_events WHERE channel = 'market_trades'
), typed AS (
    SELECT seq, conn_id, event_pos::INT AS event_pos, trade_pos::INT AS trade_pos, trade ->> 'product_id' AS symbol,
           {parse_iso_time("(trade ->> 'time')")} AS trade_time,
           {parse_number("(trade ->> 'price')")} AS price, {parse_number("(trade ->> 'size')")} AS size
    FROM raw_trades
), judged AS MATERIALIZED (
    SELECT *, bool_and(symbol IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL AND size IS NOT NULL)
              OVER (PARTITION BY seq ORDER BY event_pos, trade_pos) AS counts
    FROM typed
), counted AS (
    SELECT * EXCLUDE (counts), {bucket_start("trade_time")} AS interval_start FROM judged WHERE counts
), clock_texts AS (
    SELECT seq, conn_id, received_at, arg_min(event ->> 'current_time', event_pos) AS text
    FROM frame_events WHERE channel = 'heartbeats' AND (event ->> 'current_time') != '' GROUP BY ALL
), readings AS MATERIALIZED (
    SELECT *, {parse_heartbeat_time("text")} AS clock FROM clock_texts
), clocks AS (
    SELECT *, {bucket_start("clock")} AS clock_minute FROM readings WHERE clock IS NOT NULL
)"""

_OHLCV_AGGREGATES = """arg_min(price, (seq, event_pos, trade_pos)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (seq, event_pos, trade_pos)) AS close, sum(size) AS volume"""

_EMISSIONS_CTE = f"""{_FRAMES_CTE}, flushed AS (
    SELECT *, (SELECT min(h.seq) FROM clocks h
               WHERE h.conn_id = t.conn_id AND h.seq > t.seq AND h.clock_minute > t.interval_start) AS flush_seq
    FROM counted t
), emissions AS (
    SELECT conn_id, flush_seq, emitted_at, symbol, interval_start, {_OHLCV_AGGREGATES}
    FROM flushed JOIN (SELECT seq AS flush_seq, received_at AS emitted_at FROM clocks) USING (flush_seq)
    GROUP BY ALL
)"""

COLLECTED_CANDLES = f"WITH {_EMISSIONS_CTE} SELECT * FROM emissions"

FEED_RISK = f"""WITH RECURSIVE {_EMISSIONS_CTE}, kept AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, interval_start) AS versions FROM emissions
    QUALIFY row_number() OVER (PARTITION BY symbol, interval_start ORDER BY emitted_at DESC, flush_seq DESC) = 1
), {build_features_cte("kept")}, {build_scoring_ctes()}
SELECT symbol, interval_start, versions, close, volume, current_volatility, predicted_volatility_60min, risk_signal
FROM scored"""

RISK_BOARD = f"""SELECT * EXCLUDE (versions, volume) FROM ({FEED_RISK})
QUALIFY interval_start = max(interval_start) OVER (PARTITION BY symbol)"""

FRAME_TRADES = f"WITH {_FRAMES_CTE} SELECT * EXCLUDE (interval_start) FROM counted"

HEARTBEAT_CLOCKS = (
    f"WITH {_FRAMES_CTE} SELECT seq, conn_id, clock, clock_minute FROM clocks"
)

QUARANTINED_FRAMES = f"""WITH {_FRAMES_CTE}, faults AS (
    SELECT seq, 'malformed' AS reason, 0 AS trades_lost FROM frames WHERE NOT well_formed
    UNION ALL SELECT seq, 'bad_trade', count(*) FROM judged WHERE NOT counts GROUP BY seq
    UNION ALL SELECT seq, 'bad_heartbeat', 0 FROM readings WHERE clock IS NULL
)
SELECT seq, conn_id, reason, trades_lost, value FROM faults JOIN feed_frames USING (seq)"""

CONNECTION_SUMMARY = f"""WITH {_FRAMES_CTE}
SELECT conn_id, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS frames,
       count(*) FILTER (channel = 'market_trades') AS trade_frames,
       count(*) FILTER (channel = 'heartbeats') AS heartbeat_frames,
       count(*) FILTER (well_formed AND coalesce(channel, '') NOT IN ('market_trades', 'heartbeats')) AS other_frames,
       count(*) FILTER (NOT well_formed) AS malformed_frames,
       (SELECT count(*) FROM counted t WHERE t.conn_id = f.conn_id) AS trade_count,
       (SELECT count(DISTINCT symbol) FROM counted t WHERE t.conn_id = f.conn_id) AS symbol_count
FROM frames f GROUP BY conn_id"""

LATE_TRADE_POLICIES = f"""WITH {_EMISSIONS_CTE}, versioned AS (
    SELECT *, count(*) OVER candle AS versions,
           flush_seq = min(flush_seq) OVER candle AS is_first, flush_seq = max(flush_seq) OVER candle AS is_last
    FROM emissions WINDOW candle AS (PARTITION BY conn_id, symbol, interval_start)
), used AS (
    SELECT 'drop' AS policy, * FROM versioned WHERE is_first
    UNION ALL SELECT 'replace', * FROM versioned WHERE is_last
    UNION ALL SELECT 'merge', * FROM versioned
)
SELECT policy, conn_id, symbol, interval_start, versions, arg_min(open, flush_seq) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, flush_seq) AS close, sum(volume) AS volume
FROM used GROUP BY ALL"""

UNFLUSHED_CANDLES = f"""WITH {_EMISSIONS_CTE}
SELECT conn_id, symbol, interval_start, {_OHLCV_AGGREGATES}, count(*) AS trade_count
FROM flushed WHERE flush_seq IS NULL GROUP BY ALL"""

CLOSED_CANDLES = f"""WITH {_FRAMES_CTE}
SELECT conn_id, symbol, interval_start, {_OHLCV_AGGREGATES}, count(*) AS trade_count
FROM counted t
WHERE seq < (SELECT min(h.seq) FROM clocks h WHERE h.conn_id = t.conn_id AND h.clock_minute > t.interval_start)
GROUP BY ALL"""

HEARTBEAT_OUTAGES = f"""WITH {_FRAMES_CTE}, pauses AS (
    SELECT conn_id, seq AS from_seq, lead(seq) OVER w AS to_seq, received_at AS began_at,
           (epoch_us(lead(received_at) OVER w) - epoch_us(received_at)) / 1e6 AS gap_seconds
    FROM clocks WINDOW w AS (PARTITION BY conn_id ORDER BY seq)
)
SELECT *, (SELECT count(*) FROM counted t WHERE t.conn_id = p.conn_id AND t.seq BETWEEN from_seq AND to_seq)
          AS trades_waiting
FROM pauses p WHERE gap_seconds > 60"""

CONNECTION_MISMATCHES = f"""WITH {_FRAMES_CTE}, seen AS (
    SELECT conn_id, symbol, interval_start, {_OHLCV_AGGREGATES}, count(*) AS trades FROM counted GROUP BY ALL
)
SELECT symbol, interval_start, count(*) AS connections, min(close) AS min_close, max(close) AS max_close,
       min(trades) AS min_trades, max(trades) AS max_trades, last(conn_id ORDER BY trades, conn_id) AS fullest_conn_id
FROM seen GROUP BY ALL HAVING count(DISTINCT (close, trades)) > 1"""
