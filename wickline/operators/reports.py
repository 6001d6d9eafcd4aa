"""Dashboard tiles, tables and chart series. Input times must be parsed timestamps, null where parsing failed."""

import hashlib
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.columns import alias_expressions, to_named_columns, struct
from wickline.functions.numbers import finite_or_null, format_fixed_point, nan_to_null
from wickline.functions.times import bucket_start
from wickline.operators.ordered.newest import get_top_n_per_key, get_latest_per_key
from wickline.operators.runs import FORECAST_COUNT
from wickline.schemas import CANDLE_KEY, FORECAST, HOUR, PREDICTION_COLUMNS

NOT_AVAILABLE = "'N/A'"
RECENT_ROWS = 20
PREVIEW_ROWS = 5
SYSTEM_SERIES = (
    "throughput_msg_per_sec",
    "avg_processing_time_ms",
    "p95_latency_seconds",
)

# Sort key for a symbol's predictions. Tie-breakers are needed because all rows in a batch share one timestamp.
RECENCY_COLUMNS = ("prediction_timestamp", "interval_start", "run_id", "batch_id")


def get_latest_per_symbol(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction record for each symbol, even if its forecast is null."""
    return get_latest_per_key(predictions, ["symbol"], RECENCY_COLUMNS).select(
        *PREDICTION_COLUMNS
    )


def get_latest_per_candle(predictions: DataFrame, **aggregates: str) -> DataFrame:
    """Return the latest prediction for each candle, with ``aggregates`` computed over all of the candle's rows."""
    return get_latest_per_key(
        predictions,
        CANDLE_KEY,
        ["prediction_timestamp", "run_id", "batch_id"],
        **aggregates,
    )


def symbol_state(predictions: DataFrame) -> DataFrame:
    """Aggregate each symbol's latest forecast, risk level and totals for the KPI tiles. Supports streaming input."""
    forecast_expr = f"{nan_to_null(FORECAST)} AS {FORECAST}"
    latency_expr = nan_to_null("latency_seconds")
    state = get_latest_per_key(
        predictions.selectExpr(
            "symbol", *RECENCY_COLUMNS, forecast_expr, "risk_signal", "latency_seconds"
        ),
        ["symbol"],
        RECENCY_COLUMNS,
        row_count="count(*)",
        prediction_count=FORECAST_COUNT,
        latency_count=f"count({latency_expr})",
        latency_sum=f"sum({latency_expr})",
    )
    return state.drop("run_id", "batch_id", "latency_seconds")


def format_tiles(state: DataFrame, headline_symbols: DataFrame) -> DataFrame:
    """Format the display text for the headline symbols, the risk list and the two KPI tiles."""
    headline_state = headline_symbols.join(state, "symbol", "left")
    headlines = headline_state.selectExpr(
        "'headline'", "symbol", format_fixed_point(FORECAST, 5)
    )
    risks = state.selectExpr("'risk'", "symbol", "risk_signal")
    kpis = state.selectExpr(
        f"{format_fixed_point('try_divide(sum(latency_sum), sum(latency_count))', 2)} AS latency",
        "string(coalesce(sum(prediction_count), 0)) AS forecasts",
    ).selectExpr(
        "'kpi'", "stack(2, 'avg_latency', latency, 'total_predictions', forecasts)"
    )
    panels = headlines.union(risks).union(kpis).toDF("panel", "label", "shown")
    return panels.selectExpr(
        "panel", "label", f"coalesce(shown, {NOT_AVAILABLE}) AS shown"
    )


def last_forecasts(predictions: DataFrame) -> DataFrame:
    """Return the latest non-null, non-NaN forecast per prediction timestamp and symbol, with its recency columns."""
    valid_rows = predictions.filter(
        f"prediction_timestamp IS NOT NULL AND {nan_to_null(FORECAST)} IS NOT NULL"
    )
    return get_latest_per_key(
        valid_rows.select("symbol", *RECENCY_COLUMNS, FORECAST),
        ["prediction_timestamp", "symbol"],
        RECENCY_COLUMNS[1:],
    )


def get_forecast_cells(predictions: DataFrame) -> DataFrame:
    """Return the non-null cells of the forecast matrix in long format."""
    return last_forecasts(predictions).select(
        "prediction_timestamp", "symbol", FORECAST
    )


def assign_matrix_columns(cells: DataFrame) -> dict[str, str]:
    """Map each symbol to its matrix column name, which is the symbol itself unless names collide.

    Spark cannot write columns whose names differ only in case, so colliding symbols that are not uppercase get a
    suffix derived from their hash. This ensures a column name is never reassigned to a different symbol.
    """
    symbols = sorted(
        row["symbol"] for row in cells.select("symbol").distinct().collect()
    )
    name_counts = Counter(name.lower() for name in ["prediction_timestamp", *symbols])

    def get_column_name(symbol: str) -> str:
        has_case_collision = (
            name_counts[symbol.lower()] > 1 and symbol != symbol.lower().upper()
        )
        needs_suffix = has_case_collision or symbol.lower() == "prediction_timestamp"
        return (
            f"{symbol}~{hashlib.sha256(symbol.encode()).hexdigest()[:12]}"
            if needs_suffix
            else symbol
        )

    return {symbol: get_column_name(symbol) for symbol in symbols}


def forecast_matrix(cells: DataFrame, symbol_columns: dict[str, str]) -> DataFrame:
    """Pivot the cells to one row per prediction timestamp and one column per symbol, with no limit on symbols."""
    if not symbol_columns:
        return cells.select("prediction_timestamp")
    pivoted = (
        cells.groupBy("prediction_timestamp")
        .pivot("symbol", list(symbol_columns))
        .max(FORECAST)
    )
    return pivoted.toDF("prediction_timestamp", *symbol_columns.values())


def get_comparison_series(predictions: DataFrame) -> DataFrame:
    """Return current and predicted volatility for every row with a prediction timestamp."""
    volatility_exprs = alias_expressions(
        **{name: nan_to_null(name) for name in ("current_volatility", FORECAST)}
    )
    timestamped = predictions.filter("prediction_timestamp IS NOT NULL")
    return timestamped.selectExpr(
        "prediction_timestamp", *CANDLE_KEY, *volatility_exprs
    )


def get_latency_points(predictions: DataFrame) -> DataFrame:
    """Return the latency series, excluding rows with a missing latency or prediction timestamp."""
    valid_rows = predictions.filter(
        f"prediction_timestamp IS NOT NULL AND {nan_to_null('latency_seconds')} IS NOT NULL"
    )
    return valid_rows.select("prediction_timestamp", "symbol", "latency_seconds")


def system_series(metrics: DataFrame) -> DataFrame:
    """Return the available system chart series for timestamped rows, or no rows if ``timestamp`` is absent."""
    timestamped = (
        metrics
        if "timestamp" in metrics.columns
        else metrics.selectExpr("*", "timestamp(NULL) AS timestamp")
    )
    available_series = [name for name in SYSTEM_SERIES if name in metrics.columns]
    return timestamped.filter("timestamp IS NOT NULL").select(
        "timestamp", *available_series
    )


def _get_top_n(df: DataFrame, order_by: list[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a leading ``position`` column. Each task emits only its local top rows."""
    position = F.row_number().over(Window.orderBy(order_by)).alias("position")
    return df.orderBy(order_by).limit(limit).select(position, "*")


def get_recent_predictions(
    predictions: DataFrame, limit: int = RECENT_ROWS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``limit`` predictions, including the extra columns in ``keep``."""
    order_by = [
        *map(F.desc, RECENCY_COLUMNS[:2]),
        F.asc("symbol"),
        *map(F.desc, RECENCY_COLUMNS[2:]),
    ]
    return _get_top_n(predictions, order_by, limit).select(
        "position", *PREDICTION_COLUMNS, *keep
    )


def get_recent_metrics(metrics: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the latest ``limit`` metrics rows, ordered by ``timestamp`` if present, then by the other columns."""
    sort_columns = sorted(metrics.columns, key=lambda name: name != "timestamp")
    return _get_top_n(metrics, [F.desc(name) for name in sort_columns], limit)


def preview_batches(predictions: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``limit`` rows from each batch."""
    preview = get_top_n_per_key(
        predictions,
        ["run_id", "batch_id"],
        "symbol, interval_start",
        limit,
        rank="slot",
    )
    return preview.select(
        "run_id", "batch_id", "slot", *CANDLE_KEY, FORECAST, "risk_signal"
    )


def downsample_hourly(predictions: DataFrame) -> DataFrame:
    """Downsample the volatility, risk and latency series to one point per symbol and hour."""
    forecast_expr = finite_or_null(FORECAST)
    return (
        predictions.filter("prediction_timestamp IS NOT NULL")
        .groupBy(
            "symbol",
            *to_named_columns(
                hour_start=f"timestamp_seconds({bucket_start('prediction_timestamp', HOUR)})"
            ),
        )
        .agg(
            *to_named_columns(
                row_count="count(*)",
                prediction_count=f"count({forecast_expr})",
                high_count="count_if(risk_signal = 'HIGH')",
                avg_forecast=f"avg({forecast_expr})",
                max_forecast=f"max({forecast_expr})",
                last_forecast=f"max_by({FORECAST}, {struct(RECENCY_COLUMNS)}) FILTER (WHERE {forecast_expr} IS NOT NULL)",
                avg_current_volatility=f"avg({finite_or_null('current_volatility')})",
                avg_latency_seconds=f"avg({finite_or_null('latency_seconds')})",
            )
        )
    )
