"""DuckDB SQL equivalents of the forecast jobs."""

from wickline.plans.common_sql import (
    HAS_ALL_FEATURES,
    LATEST_CTE,
    build_features_cte,
    finite,
    risk_signal,
    build_scoring_ctes,
)
from wickline.plans.dashboard_sql import COMPACTED_PREDICTIONS
from wickline.plans.features_sql import FEATURES_CTE
from wickline.schemas import FEATURES

_SCORED_CTE = f"RECURSIVE {FEATURES_CTE}, {build_scoring_ctes()}"
_FROM_LABELED_FORECASTS = (
    "FROM scored WHERE predicted_volatility_60min IS NOT NULL AND target IS NOT NULL"
)
_ERROR_METRICS = """count(*) AS pairs, avg(predicted_volatility_60min - target) AS bias,
       avg(abs(predicted_volatility_60min - target)) AS mae,
       sqrt(avg((predicted_volatility_60min - target) ** 2)) AS rmse,
       sqrt(avg((current_volatility - target) ** 2)) AS naive_rmse"""

FORECASTS = f"""WITH {_SCORED_CTE}
SELECT symbol, interval_start, model_id, predicted_volatility_60min, risk_signal FROM scored"""

RESCORED_CANDLES = f"""WITH RECURSIVE {LATEST_CTE}, both_series AS (
    SELECT 'current' AS series, symbol, interval_start, close, volume FROM latest
    UNION ALL
    SELECT 'first', symbol, interval_start, close, volume FROM candles
    WHERE symbol IS NOT NULL AND interval_start IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY symbol, interval_start)
), {build_features_cte("both_series", "series, symbol")}, {build_scoring_ctes()}, compared AS (
    SELECT symbol, interval_start, f.close IS DISTINCT FROM c.close OR f.volume IS DISTINCT FROM c.volume AS revised,
           f.predicted_volatility_60min AS first_forecast, f.risk_signal AS first_risk,
           c.predicted_volatility_60min AS current_forecast, c.risk_signal AS current_risk
    FROM scored f JOIN scored c USING (symbol, interval_start) WHERE f.series = 'first' AND c.series = 'current'
)
SELECT * FROM compared QUALIFY bool_or(revised) OVER (PARTITION BY symbol ORDER BY interval_start ROWS 65 PRECEDING)"""

COVERAGE = f"""WITH {_SCORED_CTE}
SELECT symbol, model_id, count(*) AS candle_count, count(predicted_volatility_60min) AS forecasts,
       count(*) FILTER (trees IS NULL) AS no_model,
       count(*) FILTER (trees > 0 AND row_no <= 22) AS warming_up,
       count(*) FILTER (trees > 0 AND row_no > 22 AND NOT ({HAS_ALL_FEATURES})) AS missing_feature,
       count(*) FILTER (trees > 0 AND {HAS_ALL_FEATURES} AND predicted_volatility_60min IS NULL) AS model_failed
FROM scored GROUP BY ALL"""

NODE_TRAFFIC = f"""WITH {_SCORED_CTE}, visits AS (
    SELECT node_id, row_id FROM walk JOIN scored USING (row_id) WHERE predicted_volatility_60min IS NOT NULL
)
SELECT node_id, model_id, tree_id, leaf_value IS NOT NULL AS is_leaf, count(row_id) AS row_count
FROM model_nodes LEFT JOIN visits USING (node_id) GROUP BY ALL"""

BACKTEST = f"WITH {_SCORED_CTE} SELECT symbol, {_ERROR_METRICS} {_FROM_LABELED_FORECASTS} GROUP BY ALL"

SIGNAL_ACCURACY = f"""WITH {_SCORED_CTE}, counted AS (
    SELECT symbol, risk_signal, {risk_signal("target")} AS realized_signal, count(*) AS pairs {_FROM_LABELED_FORECASTS} GROUP BY ALL
)
SELECT *, pairs / sum(pairs) OVER (PARTITION BY symbol, risk_signal) AS share FROM counted"""

_MEDIANS = ", ".join(
    f"list({name} ORDER BY {name})[(count(*) + 1) // 2] AS {name}" for name in FEATURES
)
_MEDIAN_SUBSTITUTIONS = ", ".join(
    f"IF(held = '{name}', m.{name}, o.{name}) AS {name}" for name in FEATURES
)

IMPORTANCE = f"""WITH RECURSIVE original AS MATERIALIZED (
    WITH {_SCORED_CTE} SELECT * FROM scored WHERE predicted_volatility_60min IS NOT NULL
), medians AS (
    SELECT symbol, {_MEDIANS} FROM original GROUP BY symbol
), swapped AS MATERIALIZED (
    SELECT symbol, held, o.predicted_volatility_60min AS unchanged, {_MEDIAN_SUBSTITUTIONS}, row_number() OVER () AS row_id
    FROM (SELECT *, unnest({list(FEATURES)}) AS held FROM original) o JOIN medians m USING (symbol)
), {build_scoring_ctes("swapped")}, shifts AS (
    SELECT symbol, held AS feature, coalesce({finite("abs(predicted_volatility_60min - unchanged)")}, 0) AS shift
    FROM scored
)
SELECT symbol, feature, count(*) AS row_count, avg(shift) AS mean_shift, max(shift) AS max_shift
FROM shifts GROUP BY ALL"""

LIVE_ACCURACY = f"""WITH followed AS (
    SELECT *, lead(current_volatility, 60) OVER (PARTITION BY symbol ORDER BY interval_start) AS target
    FROM ({COMPACTED_PREDICTIONS})
)
SELECT run_id, symbol, {_ERROR_METRICS}
FROM followed WHERE isfinite(predicted_volatility_60min) AND isfinite(current_volatility) AND isfinite(target)
GROUP BY ALL"""
