"""DuckDB reference queries for the candle jobs."""

from wickline.plans.common_sql import (
    CANDLE_FIELDS,
    LATEST_CTE,
    finite,
    floor_to,
    parse_iso_time,
)
from wickline.schemas import OHLCV

_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_OHLCV_EXPRS = ", ".join(
    f"CASE WHEN json_type(body -> '{name}') IN ('DOUBLE', {_INTEGER_TYPES}) THEN (body ->> '{name}')::DOUBLE END AS {name}"
    for name in OHLCV
)

DECODED_CTE = f"""bodies AS (
    SELECT *, CASE WHEN encode(text) = value AND json_valid(text) THEN text::JSON END AS body
    FROM (SELECT *, decode(value, 'replace') AS text FROM candle_messages)
), parsed AS MATERIALIZED (
    SELECT msg_offset, delivery, appended_at, value, coalesce(json_type(body) = 'OBJECT', false) AS well_formed,
           body ->> 'timestamp' AS timestamp, body ->> 'symbol' AS symbol,
           CASE WHEN json_type(body -> 'interval_start') IN ({_INTEGER_TYPES})
                THEN try_cast(body ->> 'interval_start' AS BIGINT) END AS interval_start,
           {_OHLCV_EXPRS}, body ->> 'source' AS source, body ->> 'granularity' AS granularity
    FROM bodies
), decoded AS (
    SELECT * FROM parsed WHERE well_formed AND symbol IS NOT NULL AND interval_start IS NOT NULL
)"""

_QUALIFY_LATEST_180 = "QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY interval_start DESC) <= 180"
_QUALIFY_LATEST_MESSAGE = """QUALIFY row_number() OVER (
    PARTITION BY symbol, interval_start ORDER BY timestamp DESC NULLS LAST, msg_offset DESC NULLS LAST) = 1"""


def _ohlcv_aggregates(order_by: str) -> str:
    return f"""arg_min({finite("open")}, {order_by}) AS open, max({finite("high")}) AS high, min({finite("low")}) AS low,
       arg_max({finite("close")}, {order_by}) AS close, sum({finite("volume")}) AS volume"""


DECODED_MESSAGES = (
    f"WITH {DECODED_CTE} SELECT msg_offset, delivery, {CANDLE_FIELDS} FROM decoded"
)

REJECTED_MESSAGES = f"""WITH {DECODED_CTE}
SELECT msg_offset, delivery,
       CASE WHEN NOT well_formed THEN 'malformed' WHEN symbol IS NULL THEN 'no_symbol' ELSE 'no_interval_start' END
       AS reason, value
FROM parsed ANTI JOIN decoded USING (msg_offset)"""

LATEST_MESSAGES = f"WITH {DECODED_CTE} SELECT msg_offset, {CANDLE_FIELDS} FROM decoded {_QUALIFY_LATEST_MESSAGE}"

LATEST_CANDLES = f"WITH {LATEST_CTE} SELECT {CANDLE_FIELDS}, copies FROM latest"

UPSERTED_HISTORY = f"""WITH {DECODED_CTE}, versions AS (
    SELECT msg_offset, {CANDLE_FIELDS} FROM decoded
    UNION ALL SELECT NULL, {CANDLE_FIELDS} FROM candle_history WHERE symbol IS NOT NULL AND interval_start IS NOT NULL
)
SELECT {CANDLE_FIELDS} FROM (SELECT * FROM versions {_QUALIFY_LATEST_MESSAGE}) {_QUALIFY_LATEST_180}"""

HISTORY_TAIL = (
    f"WITH {LATEST_CTE} SELECT {CANDLE_FIELDS} FROM latest {_QUALIFY_LATEST_180}"
)

REPAIRED_CANDLES = f"""WITH versions AS (
    SELECT * FROM (SELECT *, {parse_iso_time("timestamp")} AS emitted FROM candles)
    WHERE symbol IS NOT NULL AND interval_start IS NOT NULL AND emitted IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, interval_start, emitted)
)
SELECT symbol, interval_start, {_ohlcv_aggregates("emitted")}, count(*) AS versions
FROM versions GROUP BY symbol, interval_start"""

ROLLUPS = f"""WITH {LATEST_CTE}
SELECT width_seconds, symbol, {floor_to("interval_start", "width_seconds")} AS bucket_start,
       {_ohlcv_aggregates("interval_start")}, count(*) AS candle_count
FROM (SELECT *, unnest([300, 3600, 86400]) AS width_seconds FROM latest) GROUP BY 1, 2, 3"""

GAPS = f"""WITH minutes AS (
    SELECT DISTINCT symbol, {floor_to("interval_start", 60)} AS minute
    FROM candles WHERE symbol IS NOT NULL AND interval_start IS NOT NULL
), neighbours AS (
    SELECT symbol, minute + 60 AS gap_start, lead(minute) OVER (PARTITION BY symbol ORDER BY minute) AS gap_end
    FROM minutes
)
SELECT *, (gap_end - gap_start) // 60 AS missing_minutes FROM neighbours WHERE gap_end > gap_start"""

QUALITY_REPORT = f"""WITH judged AS (
    SELECT *, coalesce({" AND ".join(f"isfinite({name})" for name in OHLCV)}, false) AS sound,
           count(DISTINCT timestamp) OVER (PARTITION BY symbol, interval_start) AS stamps
    FROM candles
)
SELECT symbol, count(*) AS row_count,
       count(*) FILTER (interval_start IS NULL OR interval_start % 60 != 0) AS bad_start,
       count(*) - count({parse_iso_time("timestamp")}) AS bad_timestamp,
       count(*) FILTER (NOT sound) AS bad_number,
       count(*) FILTER (sound AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0)) AS bad_sign,
       count(*) FILTER (sound AND (open < low OR close < low OR open > high OR close > high)) AS bad_range,
       count(DISTINCT interval_start) AS candle_count,
       count(DISTINCT interval_start) FILTER (stamps > 1) AS revised_candles
FROM judged GROUP BY symbol"""
