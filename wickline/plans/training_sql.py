"""DuckDB reference queries for the training steps expressible in SQL: the EWMA baseline and the training examples."""

from wickline.plans.common_sql import HAS_ALL_FEATURES, FEATURE_FIELDS, risk_signal
from wickline.plans.features_sql import FEATURES_CTE

EWMA = f"""WITH RECURSIVE {FEATURES_CTE}, smoothed AS (
    SELECT symbol, interval_start, row_no, NULL::DOUBLE AS variance FROM featured WHERE row_no = 1
    UNION ALL
    SELECT f.symbol, f.interval_start, f.row_no,
           coalesce(0.94 * variance + 0.06 * log_return ** 2, log_return ** 2, variance)
    FROM smoothed s JOIN featured f ON f.symbol = s.symbol AND f.row_no = s.row_no + 1
)
SELECT symbol, interval_start, sqrt(variance) AS ewma_volatility, {risk_signal("sqrt(variance)")} AS risk_signal
FROM smoothed"""

SCORABLE_CANDLES = f"""WITH {FEATURES_CTE}
SELECT symbol, interval_start, {FEATURE_FIELDS}, target
FROM featured WHERE {HAS_ALL_FEATURES} ORDER BY symbol, interval_start"""
