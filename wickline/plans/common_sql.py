"""DuckDB SQL fragments shared by the queries of several jobs.

The queries favour readability over performance: they use windows over entire keys, non-equi joins and recursive CTEs.
"""

from wickline.schemas import FEATURES

CANDLE_FIELDS = "timestamp, symbol, interval_start, open, high, low, close, volume, source, granularity"
FEATURE_FIELDS = ", ".join(FEATURES)
HAS_ALL_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{1,9})?"


def _cast_timestamp(expr: str) -> str:
    return rf"try_cast(regexp_replace({expr}, '(\.\d{{6}})\d+', '\1') AS TIMESTAMPTZ)"


def parse_iso_time(expr: str) -> str:
    pattern = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(Z|[+-]\d\d:\d\d)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {_cast_timestamp(expr)} END"


def parse_plain_time(expr: str) -> str:
    with_timezone = f"{expr} || 'Z'"
    return f"CASE WHEN regexp_full_match({expr}, '{_DATE_PATTERN} {_TIME_PATTERN}') THEN {_cast_timestamp(with_timezone)} END"


def parse_heartbeat_time(expr: str) -> str:
    pattern = (
        rf"({_DATE_PATTERN} {_TIME_PATTERN}) ([+-]\d\d):?(\d\d)(?: UTC)?(?: m=\+.*)?"
    )
    with_timezone = rf"regexp_replace({expr}, '{pattern}', '\1\2:\3')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {_cast_timestamp(with_timezone)} END"


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def not_nan(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def parse_number(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite(f'try_cast({expr} AS DOUBLE)')} END"


def floor_to(expr: str, multiple: int | str) -> str:
    return f"({expr} - ({expr} % {multiple} + {multiple}) % {multiple})"


def bucket_start(timestamp: str, width_seconds: int = 60) -> str:
    return f"({floor_to(f'epoch_us({timestamp})', width_seconds * 10**6)} // 1000000)"


def risk_signal(volatility: str) -> str:
    return (
        f"CASE WHEN {volatility} > 0.02 THEN 'HIGH' WHEN {volatility} > 0.01 THEN 'MEDIUM' "
        f"WHEN {volatility} IS NOT NULL THEN 'LOW' END"
    )


LATEST_CTE = """latest AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, interval_start) AS copies
    FROM candles
    WHERE symbol IS NOT NULL AND interval_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, interval_start ORDER BY timestamp DESC NULLS LAST, seq DESC) = 1
)"""


def build_features_cte(source_table: str, partition_by: str = "symbol") -> str:
    """Build the ``featured`` CTE: ``source_table`` plus its features, row number within the partition and target."""
    window_clause = f"WINDOW w AS (PARTITION BY {partition_by} ORDER BY interval_start)"
    return f"""cleaned AS (
    SELECT * REPLACE ({finite("close")} AS close, {finite("volume")} AS volume) FROM {source_table}
), ratios AS (
    SELECT *, close / nullif(lag(close) OVER w, 0) AS ratio,
           (close - lag(close, 5) OVER w) / nullif(lag(close, 5) OVER w, 0) AS roc_5,
           (close - lag(close, 22) OVER w) / nullif(lag(close, 22) OVER w, 0) AS roc_22,
           avg(volume) OVER (w ROWS 4 PRECEDING) AS volume_rolling_mean,
           row_number() OVER w AS row_no
    FROM cleaned {window_clause}
), volatilities AS (
    SELECT *, stddev_samp(log_return) OVER (w ROWS 4 PRECEDING) AS realized_vol_5,
           stddev_samp(log_return) OVER (w ROWS 21 PRECEDING) AS realized_vol_22,
           stddev_samp(log_return) OVER (w ROWS 59 PRECEDING) AS realized_vol_60
    FROM (SELECT *, CASE WHEN ratio > 0 THEN ln(ratio) END AS log_return FROM ratios) {window_clause}
), featured AS MATERIALIZED (
    SELECT *, lag(realized_vol_60, 1) OVER w AS lag_1_vol, lag(realized_vol_60, 5) OVER w AS lag_5_vol,
           lead(realized_vol_60, 60) OVER w AS target, row_number() OVER () AS row_id
    FROM volatilities {window_clause}
)"""


def build_scoring_ctes(source_table: str = "featured") -> str:
    """Build the CTEs that score ``source_table``: ``walk`` (tree nodes each row visits) and ``scored`` (forecasts)."""
    feature_value = (
        "CASE n.feature "
        + " ".join(f"WHEN '{name}' THEN f.{name}" for name in FEATURES)
        + " END::FLOAT"
    )
    return f"""roots AS (
    SELECT model_id, tree_id, min(node_id) AS node_id FROM model_nodes GROUP BY ALL
), walk AS (
    SELECT row_id, node_id, split_op
    FROM {source_table} JOIN model_routes USING (symbol) JOIN roots USING (model_id)
    WHERE {HAS_ALL_FEATURES}
    UNION ALL
    SELECT w.row_id, child.node_id, w.split_op
    FROM walk w
    JOIN {source_table} f ON f.row_id = w.row_id
    JOIN model_nodes n ON n.node_id = w.node_id AND n.leaf_value IS NULL
    JOIN model_nodes child
      ON child.node_id = CASE (CASE w.split_op WHEN '<' THEN {feature_value} < n.threshold::FLOAT
                                               WHEN '<=' THEN {feature_value} <= n.threshold::FLOAT END)
                         WHEN true THEN n.left_id WHEN false THEN n.right_id END
    WHERE [child.model_id = n.model_id, child.tree_id = n.tree_id, child.node_id > n.node_id] = [true, true, true]
), leaves AS (
    SELECT row_id, list(leaf_value ORDER BY tree_id) AS reached
    FROM walk JOIN model_nodes USING (node_id) WHERE leaf_value IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT f.*, model_id, trees,
           CASE WHEN len(reached) = trees THEN list_sum(list_prepend(base_score, reached)) END AS total
    FROM {source_table} f
    LEFT JOIN model_routes USING (symbol)
    LEFT JOIN (SELECT model_id, count(*) AS trees FROM roots GROUP BY ALL) USING (model_id)
    LEFT JOIN leaves USING (row_id)
), scored AS (
    SELECT *, {not_nan("total")} AS predicted_volatility_60min, {risk_signal(not_nan("total"))} AS risk_signal,
           realized_vol_60 AS current_volatility
    FROM totals
)"""
