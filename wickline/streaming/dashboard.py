"""Streaming jobs that update the dashboard from newly appended predictions and metrics."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import reports, risk
from wickline.operators.ordered.newest import get_latest_per_key
from wickline.operators.scoring import PREDICTION_SCHEMA
from wickline.runtime import run_concurrently
from wickline.schemas import FORECAST, TABLE_SCHEMAS, build_double_schema
from wickline.sources.sinks import SnapshotTable
from wickline.sources.upserts import UpsertTable
from wickline.streaming.job import StreamJob, materialize_with_stats


class DashboardState(StreamJob):
    """Maintains each symbol's latest forecast and running totals for the dashboard tiles."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, state_partitions: int | None = None
    ) -> None:
        super().__init__(spark, output_dir, state_partitions)
        schema = (
            f"symbol STRING, prediction_timestamp TIMESTAMP, interval_start BIGINT, {FORECAST} DOUBLE, "
            "risk_signal STRING, row_count BIGINT, prediction_count BIGINT, latency_count BIGINT, latency_sum DOUBLE"
        )
        self.state = SnapshotTable(spark, f"{output_dir}/symbol_state.parquet", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return reports.symbol_state(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.state.upsert(batch_df, "symbol", batch_id)


class PredictionCharts(StreamJob):
    """Incrementally updates the prediction charts and the table of the 20 most recent predictions."""

    progress_name = "prediction_charts_progress"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        point_fields = "prediction_timestamp TIMESTAMP, symbol STRING"
        lineage_fields = "run_id BIGINT, batch_id BIGINT"
        candle_fields = f"{point_fields}, interval_start BIGINT"
        self.cells = UpsertTable(
            spark,
            output_dir,
            "forecast_cells",
            f"{candle_fields}, {lineage_fields}, {FORECAST} DOUBLE",
        )
        self.volatility = self._output(
            "volatility_series",
            f"{candle_fields}, {build_double_schema(['current_volatility', FORECAST])}",
        )
        self.latency = self._output(
            "latency_series", f"{point_fields}, latency_seconds DOUBLE"
        )
        recent_schema = f"position INT, {PREDICTION_SCHEMA}, {lineage_fields}"
        self.recent = SnapshotTable(
            spark, f"{output_dir}/recent_predictions.parquet", recent_schema
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self.recent.read(before=batch_id).drop("position")
        new_df, _ = materialize_with_stats(batch_df.select(previous_df.columns))
        recent_df = reports.get_recent_predictions(
            previous_df.union(new_df), keep=["run_id", "batch_id"]
        )
        run_concurrently(
            self.spark,
            lambda: self.cells.upsert(reports.last_forecasts(new_df), batch_id),
            lambda: self.volatility.append(
                reports.get_comparison_series(new_df), batch_id
            ),
            lambda: self.latency.append(reports.get_latency_points(new_df), batch_id),
            lambda: self.recent.replace(recent_df, batch_id),
        )

    def matrix(self) -> DataFrame:
        """Pivot the stored forecast cells into a wide table with one column per symbol seen so far."""
        cells_df = self.cells.read()
        return reports.forecast_matrix(
            cells_df, reports.assign_matrix_columns(cells_df)
        )


class MetricsCharts(StreamJob):
    """Maintains the system chart and the 20 most recent metrics rows, independently of the prediction panels."""

    progress_name = "metrics_charts_progress"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.system = self._output(
            "system_series",
            f"timestamp TIMESTAMP, {build_double_schema(reports.SYSTEM_SERIES)}",
        )
        metrics_schema = TABLE_SCHEMAS["batch_metrics"].replace(
            "timestamp STRING", "timestamp TIMESTAMP"
        )
        self.recent = SnapshotTable(
            spark,
            f"{output_dir}/recent_metrics.parquet",
            f"position INT, {metrics_schema}",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self.recent.read(before=batch_id).drop("position")
        new_df, _ = materialize_with_stats(
            previous_df.limit(0)
            .unionByName(batch_df, allowMissingColumns=True)
            .select(previous_df.columns)
        )
        run_concurrently(
            self.spark,
            lambda: self.system.append(reports.system_series(new_df), batch_id),
            lambda: self.recent.replace(
                reports.get_recent_metrics(previous_df.union(new_df)), batch_id
            ),
        )


class RiskAlerts(StreamJob):
    """Appends an alert whenever a symbol enters or leaves HIGH risk."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.alerts = self._output("risk_alerts", risk.ALERT_SCHEMA)
        self.last_levels = self._state("last_levels", risk.LEVEL_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        levels_df = risk.build_level_timeline(
            batch_df.filter("risk_signal IS NOT NULL")
        ).selectExpr("*", "true AS is_new")
        state_df = self.last_levels.read(before=batch_id).selectExpr(
            "*", "false AS is_new"
        )
        timeline_df, stats = materialize_with_stats(levels_df.unionByName(state_df))
        latest_df = get_latest_per_key(
            timeline_df, ["symbol"], ["prediction_timestamp", "is_new"]
        ).drop("is_new")
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(
                risk.raise_alerts(timeline_df, stats["small"]), batch_id
            ),
            lambda: self.last_levels.replace(latest_df, batch_id),
        )
