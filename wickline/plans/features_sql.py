"""DuckDB SQL equivalents of the feature jobs."""

from wickline.plans.common_sql import (
    HAS_ALL_FEATURES,
    FEATURE_FIELDS,
    LATEST_CTE,
    build_features_cte,
    floor_to,
)
from wickline.schemas import FEATURES

FEATURES_CTE = f"{LATEST_CTE}, {build_features_cte('latest')}"

_STACKED_CTE = f"""{FEATURES_CTE}, stacked AS (
    SELECT symbol, interval_start, unnest({list(FEATURES)}) AS feature, unnest([{FEATURE_FIELDS}]) AS value
    FROM featured
)"""

CANDLE_FEATURES = f"""WITH {FEATURES_CTE}
SELECT symbol, interval_start, close, volume, log_return, {FEATURE_FIELDS} FROM featured"""

FEATURES_WITHOUT_PRICES = f"SELECT * EXCLUDE (close, volume) FROM ({CANDLE_FEATURES})"

FEATURE_VECTORS = f"""WITH {FEATURES_CTE}
SELECT symbol, interval_start, {HAS_ALL_FEATURES} AS scorable,
       CASE WHEN {HAS_ALL_FEATURES} THEN [{FEATURE_FIELDS}]::FLOAT[] END AS features
FROM featured"""

DAILY_PROFILE = f"""WITH {_STACKED_CTE}
SELECT symbol, {floor_to("interval_start", 86400)} AS day_start, feature, count(value) AS value_count,
       count(*) - count(value) AS null_count, min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM stacked GROUP BY ALL"""

SORTED_FEATURE_VALUES = f"""WITH {_STACKED_CTE}
SELECT symbol, feature, list(value ORDER BY value) AS feature_values
FROM stacked WHERE value IS NOT NULL GROUP BY ALL"""

RETURN_CORRELATIONS = f"""WITH {FEATURES_CTE}, returns AS (
    SELECT symbol, interval_start, log_return FROM featured
    QUALIFY isfinite(log_return)
        AND lag(interval_start) OVER (PARTITION BY symbol ORDER BY interval_start) + 60 = interval_start
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes,
       stddev_samp(a.log_return) AS volatility_a, stddev_samp(b.log_return) AS volatility_b,
       CASE WHEN volatility_a > 0 AND volatility_b > 0 THEN corr(a.log_return, b.log_return) END AS correlation
FROM returns a JOIN returns b ON a.interval_start = b.interval_start AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 60"""
