"""Score feature rows with per-symbol tree models."""

import time
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.functions.columns import alias_expressions
from wickline.functions.risk import DEFAULT_RISK_THRESHOLDS, RiskLevels
from wickline.functions.times import iso_time, seconds_between
from wickline.kernels.forest import Forest, forecast, build_forest
from wickline.runtime import materialize, run_concurrently
from wickline.schemas import (
    CANDLE_KEY,
    DAY,
    FEATURES,
    FORECAST,
    PREDICTION_COLUMNS,
    build_double_schema,
)

# Maximum rows per model table to broadcast; about 50 MB once packed.
BROADCAST_ROWS = 1_000_000

PREDICTION_SCHEMA = (
    "prediction_timestamp TIMESTAMP, market_timestamp TIMESTAMP, symbol STRING, interval_start BIGINT, "
    f"{build_double_schema(PREDICTION_COLUMNS[4:-1])}, risk_signal STRING"
)

Kernel = Callable[[pa.Table, Forest], pa.Table]


class Models:
    """Tree models prepared for scoring from ``model_routes`` and ``model_nodes`` rows.

    If neither table exceeds ``BROADCAST_ROWS`` rows, they are collected and broadcast once, so scoring needs no
    shuffle. Otherwise, input rows are cogrouped with their model by symbol and month.
    """

    def __init__(self, routes: DataFrame, nodes: DataFrame) -> None:
        self.routes, self.nodes = routes, nodes
        spark = routes.sparkSession
        arrow_tables = run_concurrently(
            spark, *(df.limit(BROADCAST_ROWS + 1).toArrow for df in (routes, nodes))
        )
        can_broadcast = all(table.num_rows <= BROADCAST_ROWS for table in arrow_tables)
        self._shared = (
            spark.sparkContext.broadcast(tuple(build_forest(*arrow_tables)))
            if can_broadcast
            else None
        )

    def score(
        self,
        features: DataFrame,
        keep: Sequence[str] = (),
        risk: RiskLevels = DEFAULT_RISK_THRESHOLDS,
        prefixes: Sequence[str] = ("",),
    ) -> DataFrame:
        """Return each row's key and ``keep`` columns with ``model_id``, ``has_trees``, forecast and ``risk_signal``.

        The forecast is null if a feature is missing, the symbol has no usable model or a tree is malformed. A row may
        hold several feature sets under different ``prefixes``; each gets a forecast and signal with the same prefix.
        """
        passthrough_columns = list(dict.fromkeys([*CANDLE_KEY, *keep]))
        forecast_columns = [prefix + FORECAST for prefix in prefixes]
        score_schema = f"model_id BIGINT, has_trees BOOLEAN, {build_double_schema(forecast_columns)}"
        output_schema = f"{features.select(passthrough_columns).schema.toNullable().toDDL()}, {score_schema}"
        output_columns = [
            *passthrough_columns,
            "model_id",
            "has_trees",
            *forecast_columns,
        ]
        inputs = features.select(
            *dict.fromkeys(
                [
                    *passthrough_columns,
                    *(prefix + name for prefix in prefixes for name in FEATURES),
                ]
            )
        )
        scored = self.apply(
            inputs,
            lambda batch, forest: forecast(batch, forest, prefixes).select(
                output_columns
            ),
            output_schema,
        )
        signal_exprs = {
            f"{prefix}risk_signal": risk.signal(prefix + FORECAST)
            for prefix in prefixes
        }
        return scored.selectExpr("*", *alias_expressions(**signal_exprs))

    def apply(self, df: DataFrame, kernel: Kernel, layout: str) -> DataFrame:
        """Run ``kernel`` on bounded batches of candle-keyed rows and their models. ``layout`` is the output schema."""
        if self._shared is None:
            return self._apply_by_shuffle(df, kernel, layout)
        broadcast_forest = self._shared

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            forest = Forest(*broadcast_forest.value)
            for batch in batches:
                yield from kernel(pa.table(batch), forest).to_batches()

        return df.mapInArrow(process_partition, layout)

    def _apply_by_shuffle(
        self, df: DataFrame, kernel: Kernel, layout: str
    ) -> DataFrame:
        with_month = materialize(
            df.selectExpr("*", f"interval_start DIV {30 * DAY} AS month")
        )
        trees = (
            with_month.selectExpr("symbol AS routed", "month AS routed_month")
            .distinct()
            .join(self.routes.selectExpr("*", "symbol AS routed"), "routed")
            .join(self.nodes, "model_id", "left")
        )
        route_columns = self.routes.columns

        def process_group(group: pa.Table, model: pa.Table) -> pa.Table:
            nodes = model.filter(model["node_id"].is_valid())
            return kernel(
                group, build_forest(model.select(route_columns).slice(0, 1), nodes)
            )

        cogrouped = with_month.groupBy("symbol", "month").cogroup(
            trees.groupBy("routed", "routed_month")
        )
        return cogrouped.applyInArrow(process_group, layout)


def assess_risk(
    features: DataFrame,
    models: Models,
    keep: Sequence[str],
    risk: RiskLevels = DEFAULT_RISK_THRESHOLDS,
) -> DataFrame:
    """Return each row's key and ``keep`` columns with its current volatility, forecast volatility and risk level."""
    return models.score(features, [*keep, "realized_vol_60"], risk).selectExpr(
        *CANDLE_KEY,
        *keep,
        "realized_vol_60 AS current_volatility",
        FORECAST,
        "risk_signal",
    )


def predict(
    features: DataFrame,
    models: Models,
    risk: RiskLevels = DEFAULT_RISK_THRESHOLDS,
    now: float | None = None,
) -> DataFrame:
    """Return one prediction per feature row, all timestamped ``now`` (epoch seconds; defaults to the current time)."""
    scored_at = (
        f"timestamp_micros({round((time.time() if now is None else now) * 1e6)})"
    )
    feature_aliases = {
        "current_volatility": "realized_vol_60",
        "rolling_volatility_5": "realized_vol_5",
        "rolling_volatility_22": "realized_vol_22",
        "roc": "roc_5",
    }
    return (
        models.score(
            features,
            ["timestamp", "close", "volume", "log_return", *feature_aliases.values()],
            risk,
        )
        .selectExpr(
            "*",
            *alias_expressions(
                prediction_timestamp=scored_at,
                market_timestamp=iso_time("timestamp"),
                **feature_aliases,
            ),
        )
        .selectExpr(
            "*",
            f"{seconds_between('market_timestamp', 'prediction_timestamp')} AS latency_seconds",
        )
        .select(*PREDICTION_COLUMNS)
    )
