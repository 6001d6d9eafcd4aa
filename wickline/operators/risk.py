"""Track risk level changes over time: episodes, the risk board and alerts."""

from pyspark.sql import DataFrame

from wickline.functions.columns import alias_expressions, to_named_columns, struct
from wickline.functions.numbers import nan_to_null
from wickline.operators.ordered.running import (
    running_max,
    total,
    with_running_aggregates,
)
from wickline.operators.ordered.stretches import find_segments
from wickline.operators.reports import (
    NOT_AVAILABLE,
    RECENCY_COLUMNS,
    get_latest_per_candle,
)
from wickline.runtime import materialize
from wickline.schemas import DAY, FORECAST

LEVEL_SCHEMA = "symbol STRING, prediction_timestamp TIMESTAMP, interval_start BIGINT, risk_signal STRING"
ALERT_SCHEMA = (
    "symbol STRING, prediction_timestamp TIMESTAMP, interval_start BIGINT, alert STRING, previous_signal STRING, "
    "risk_signal STRING"
)

_WEEK = 7 * DAY
_LEVEL_CHANGED = "head.risk_signal != previous.risk_signal"


def find_episodes(predictions: DataFrame) -> DataFrame:
    """Group each symbol's consecutive candles into episodes by the risk level of their latest prediction."""
    latest_predictions = get_latest_per_candle(
        predictions.select("symbol", *RECENCY_COLUMNS, FORECAST, "risk_signal")
    )
    episodes = find_segments(
        latest_predictions.selectExpr(
            "* EXCEPT (risk_signal)",
            f"coalesce(risk_signal, {NOT_AVAILABLE}) AS risk_signal",
        ),
        keys=["symbol"],
        fields=["interval_start", "risk_signal"],
        blocks=[f"head.interval_start DIV {_WEEK}"],
        breaks=_LEVEL_CHANGED,
        candle_count=("sum", "1L"),
        peak_forecast=("max", nan_to_null(FORECAST)),
    )
    return episodes.selectExpr(
        "symbol",
        *alias_expressions(
            first_interval="head.interval_start", last_interval="tail.interval_start"
        ),
        "head.risk_signal",
        "candle_count",
        "peak_forecast",
        "next_head.risk_signal AS next_signal",
    )


def build_level_timeline(predictions: DataFrame) -> DataFrame:
    """Return the risk level of the latest row for each symbol and prediction timestamp."""
    return (
        predictions.filter("prediction_timestamp IS NOT NULL")
        .groupBy("symbol", "prediction_timestamp")
        .agg(
            *to_named_columns(
                interval_start="max(interval_start)",
                risk_signal=f"max_by(risk_signal, {struct(RECENCY_COLUMNS[1:])})",
            )
        )
    )


def _find_level_intervals(timeline: DataFrame) -> DataFrame:
    """Find the time intervals during which a symbol's risk level is constant. Levels must not be null."""
    return find_segments(
        timeline,
        keys=["symbol"],
        fields=["prediction_timestamp", "interval_start", "risk_signal"],
        blocks=[f"unix_seconds(head.prediction_timestamp) DIV {_WEEK}"],
        breaks=_LEVEL_CHANGED,
    )


def replay_board(predictions: DataFrame) -> DataFrame:
    """Count the symbols at each risk level as of every prediction timestamp.

    Each interval emits +1 for its level at its start and -1 at its end, so the counts are a running sum of deltas.
    """
    level_by_column = {
        "high_symbols": "HIGH",
        "medium_symbols": "MEDIUM",
        "low_symbols": "LOW",
        "unrated_symbols": "",
    }
    level_expr = (
        "IF(risk_signal IN ('HIGH', 'MEDIUM', 'LOW'), risk_signal, '') AS risk_signal"
    )
    deltas = _find_level_intervals(
        build_level_timeline(predictions).selectExpr(
            "* EXCEPT (risk_signal)", level_expr
        )
    ).selectExpr(
        "head.risk_signal",
        "stack(2, head.prediction_timestamp, 1, next_head.prediction_timestamp, -1) AS (prediction_timestamp, move)",
    )
    net_delta_exprs = {
        f"{name}_change": f"sum(IF(risk_signal = '{level}', move, 0))"
        for name, level in level_by_column.items()
    }
    net_deltas = (
        deltas.unionByName(
            predictions.select("prediction_timestamp"), allowMissingColumns=True
        )
        .groupBy("prediction_timestamp")
        .agg(*to_named_columns(**net_delta_exprs))
        .filter("prediction_timestamp IS NOT NULL")
    )
    running_totals = {name: total(f"{name}_change") for name in level_by_column}
    board = with_running_aggregates(
        materialize(net_deltas),
        [],
        "unix_micros(prediction_timestamp)",
        [_WEEK * 10**6],
        **running_totals,
    )
    return board.select("prediction_timestamp", *level_by_column)


def raise_alerts(timeline: DataFrame, is_small: bool = False) -> DataFrame:
    """Return an alert for each ``is_new`` row where a symbol enters or leaves the HIGH risk level.

    Set ``is_small`` to skip block partitioning when the timeline is known to be small.
    """
    with_previous_level = with_running_aggregates(
        timeline,
        keys=["symbol"],
        order="unix_micros(prediction_timestamp)",
        widths=[] if is_small else [_WEEK * 10**6],
        inclusive=False,
        ties="is_new",
        before=running_max("struct(prediction_timestamp, is_new, risk_signal)"),
    )
    return with_previous_level.filter(
        "is_new AND (risk_signal = 'HIGH') != (before.risk_signal <=> 'HIGH')"
    ).selectExpr(
        "symbol",
        "prediction_timestamp",
        "interval_start",
        "IF(risk_signal = 'HIGH', 'entered', 'cleared') AS alert",
        "before.risk_signal AS previous_signal",
        "risk_signal",
    )
