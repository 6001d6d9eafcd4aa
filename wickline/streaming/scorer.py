"""Streaming jobs that score the candle topic."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.risk import DEFAULT_RISK_THRESHOLDS, RiskLevels
from wickline.operators.candles import (
    HISTORY_DEPTH,
    get_history_tail,
    get_latest_versions,
)
from wickline.operators.features import (
    LOOKBACK_ROWS,
    validate_history_depth,
    compute_features_where,
)
from wickline.operators.ordered.newest import get_top_n_per_key
from wickline.operators.reports import PREVIEW_ROWS
from wickline.operators.scoring import PREDICTION_SCHEMA, Models, assess_risk, predict
from wickline.runtime import materialize, run_concurrently
from wickline.schemas import (
    CANDLE_SCHEMA,
    CANDLE_COLUMNS,
    CANDLE_KEY,
    FORECAST,
    build_double_schema,
)
from wickline.sources.sinks import SnapshotTable
from wickline.streaming.candles import MessageJob
from wickline.streaming.job import materialize_with_stats
from wickline.streaming.metrics import METRICS_SCHEMA, RunMetrics

log = logging.getLogger(__name__)


class Scorer(MessageJob):
    """Merges each micro-batch into a bounded history, appends a prediction per incoming candle, and records metrics.

    ``initial_history`` is used until the job has written its own history. ``totals`` holds the run's latest metrics.
    """

    prediction_layout = f"run_id BIGINT, {PREDICTION_SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        models: Models,
        initial_history: DataFrame | None = None,
        risk: RiskLevels = DEFAULT_RISK_THRESHOLDS,
        depth: int = HISTORY_DEPTH,
    ) -> None:
        super().__init__(spark, output_dir)
        self.models = models
        self.risk = risk
        self.depth = validate_history_depth(depth)
        self.history = self._state("candle_history", CANDLE_SCHEMA, initial_history)
        self.predictions = self._output("predictions", self.prediction_layout)
        self.metrics = self._output("batch_metrics", METRICS_SCHEMA)
        self._run = RunMetrics(self.predictions, self.metrics)
        self._batch_began = time.monotonic()
        self.totals: dict[str, float] = {}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._batch_began = time.monotonic()
        super().process(batch_df, batch_id)

    def carried(self, batch_id: int) -> DataFrame:
        return self.history.read(before=batch_id)

    def take(self, versions: DataFrame, batch_id: int, small: bool) -> None:
        self._score(versions, batch_id, small)
        elapsed_ms = (time.monotonic() - self._batch_began) * 1e3
        previous_totals, self.totals = self.totals, self._run.record(
            batch_id, elapsed_ms, small
        )
        if log.isEnabledFor(logging.INFO):
            self._report(batch_id, previous_totals)

    def _score(self, versions: DataFrame, batch_id: int, small: bool) -> None:
        """Score a micro-batch and write its predictions and the updated candle history."""
        merged_df = get_latest_versions(
            versions, "msg_offset", arrived="bool_or(is_new)"
        )
        if not small:
            merged_df = materialize(merged_df)
        run_concurrently(
            self.spark,
            lambda: self.predictions.append(
                self._predict(compute_features_where(merged_df, "arrived", small)),
                batch_id,
            ),
            lambda: self.history.replace(
                get_history_tail(merged_df.select(*CANDLE_COLUMNS), self.depth),
                batch_id,
            ),
        )

    def _predict(self, features: DataFrame) -> DataFrame:
        return predict(features, self.models, self.risk).selectExpr(
            f"{self._run.run_id}L AS run_id", "*"
        )

    def _report(self, batch_id: int, previous_totals: dict[str, float]) -> None:
        row_count, forecast_count = (
            self.totals[name] - previous_totals.get(name, 0)
            for name in ("total_messages", "total_predictions")
        )
        preview_rows = (
            self.predictions.read(batch_id)
            .select(*CANDLE_KEY, "close", FORECAST, "risk_signal")
            .take(PREVIEW_ROWS)
        )
        log.info(
            "Batch %d: %d rows, %d forecasts, %.0f ms; mean latency of the run %.3f s%s",
            batch_id,
            row_count,
            forecast_count,
            self.totals["processing_time_ms"],
            self.totals["avg_latency_seconds"],
            "".join(f"\n  {row.asDict()}" for row in preview_rows),
        )

    def finish(self) -> None:
        log.info("Scorer stopped. Final metrics: %s", self.totals or "no batches")


class LatestRiskScorer(MessageJob):
    """Maintains the forecast and risk of each symbol's latest candle, rescoring when its lookback window is updated.

    The history holds only the candles needed for the latest candle's features. It retains their message offsets, so
    the risk board does not depend on the order in which messages are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        models: Models,
        risk: RiskLevels = DEFAULT_RISK_THRESHOLDS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.models, self.risk = models, risk
        self.history = self._state(
            "candle_history", f"msg_offset BIGINT, {CANDLE_SCHEMA}"
        )
        value_fields = build_double_schema(["close", "current_volatility", FORECAST])
        schema = (
            f"symbol STRING, interval_start BIGINT, {value_fields}, risk_signal STRING"
        )
        self.board = SnapshotTable(spark, f"{output_dir}/risk_board.parquet", schema)

    def carried(self, batch_id: int) -> DataFrame:
        return self.history.read(before=batch_id)

    def take(self, versions: DataFrame, batch_id: int, small: bool) -> None:
        merged_df = get_latest_versions(
            versions, "msg_offset", arrived="bool_or(is_new)"
        )
        lookback_df, _ = materialize_with_stats(
            get_top_n_per_key(
                merged_df,
                ["symbol"],
                "interval_start DESC",
                LOOKBACK_ROWS + 1,
                rank="age",
            )
        )
        flagged_df = lookback_df.selectExpr(
            "*", "bool_or(arrived) OVER (PARTITION BY symbol) AS changed"
        )
        latest_features_df = compute_features_where(
            flagged_df, "changed AND age = 1", small=True
        )
        scored_df = assess_risk(latest_features_df, self.models, ["close"], self.risk)
        run_concurrently(
            self.spark,
            lambda: self.board.upsert(scored_df, "symbol", batch_id),
            lambda: self.history.replace(
                lookback_df.select("msg_offset", *CANDLE_COLUMNS), batch_id
            ),
        )
