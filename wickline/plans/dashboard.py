"""Dashboard jobs that read stored predictions and metrics.

A symbol's latest prediction is selected by prediction timestamp, with ties broken by interval start, run ID and batch
ID. Unparseable timestamps sort as the oldest.
"""

import logging
from collections.abc import Callable

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wickline.operators import reports, risk
from wickline.runtime import materialize, create_scratch_folder, run_concurrently
from wickline.sources.sinks import publish
from wickline.sources.tables import read_metrics, read_predictions, read_watchlist

log = logging.getLogger(__name__)

NO_PREDICTIONS_MESSAGE = (
    "There are no predictions yet. Start the collector and the scorer first."
)


def _write_with_empty_fallback(
    write_panels: Callable[[DataFrame], tuple], df: DataFrame
) -> tuple:
    """Write a table's panels. If one of its files cannot be read, write them all again as those of an empty table."""
    try:
        return write_panels(df)
    except (PySparkException, Py4JJavaError) as exc:
        if "FAILED_READ_FILE" not in str(exc):
            raise
        log.warning("A file cannot be read; treating its table as empty: %.300s", exc)
        return write_panels(df.limit(0))


def _publish_matrix(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write ``forecast_matrix`` and its symbol-to-column mapping, ``forecast_matrix_columns``. Return the cells."""
    spark = predictions.sparkSession
    cells = materialize(reports.get_forecast_cells(predictions))
    column_by_symbol = reports.assign_matrix_columns(cells)
    mapping_data = {
        "symbol": list(column_by_symbol),
        "column_name": list(column_by_symbol.values()),
    }
    mapping_df = spark.createDataFrame(
        pa.table(
            {
                name: pa.array(values, pa.string())
                for name, values in mapping_data.items()
            }
        )
    )
    run_concurrently(
        spark,
        lambda: publish(
            reports.forecast_matrix(cells, column_by_symbol),
            output_dir,
            "forecast_matrix",
        ),
        lambda: publish(mapping_df.coalesce(1), output_dir, "forecast_matrix_columns"),
    )
    return cells


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watchlist_dir: str | None = None,
) -> DataFrame:
    """Write all dashboard tables and return the display values for the tiles and risk list.

    A missing or unreadable prediction or metrics table is treated as empty. The watchlist is read from
    ``watchlist_dir``, which defaults to ``data_dir``.
    """
    output_dir = output_dir or create_scratch_folder(spark)

    def build_tiles(predictions: DataFrame) -> DataFrame:
        symbol_state = materialize(reports.symbol_state(predictions))
        if symbol_state.isEmpty():
            log.warning(NO_PREDICTIONS_MESSAGE)
        return reports.format_tiles(
            symbol_state,
            read_watchlist(spark, watchlist_dir or data_dir, headline_only=True),
        )

    def write_prediction_panels(predictions: DataFrame) -> tuple:
        return run_concurrently(
            spark,
            lambda: publish(build_tiles(predictions), output_dir, "tiles"),
            lambda: _publish_matrix(predictions, output_dir),
            lambda: publish(
                reports.get_comparison_series(predictions),
                output_dir,
                "volatility_series",
            ),
            lambda: publish(
                reports.get_latency_points(predictions), output_dir, "latency_series"
            ),
            lambda: publish(
                reports.get_recent_predictions(predictions),
                output_dir,
                "recent_predictions",
            ),
        )

    def write_metrics_panels(metrics: DataFrame) -> tuple:
        return run_concurrently(
            spark,
            lambda: publish(
                reports.system_series(metrics), output_dir, "system_series"
            ),
            lambda: publish(
                reports.get_recent_metrics(metrics), output_dir, "recent_metrics"
            ),
        )

    (tiles, *_), _ = run_concurrently(
        spark,
        lambda: _write_with_empty_fallback(
            write_prediction_panels, read_predictions(spark, data_dir, missing_ok=True)
        ),
        lambda: _write_with_empty_fallback(
            write_metrics_panels, read_metrics(spark, data_dir, missing_ok=True)
        ),
    )
    return tiles


def compact_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate predictions, keeping the latest for each candle, and write ``compacted_predictions``."""
    compacted = reports.get_latest_per_candle(
        read_predictions(spark, data_dir), copies="count(*)"
    )
    return publish(compacted, output_dir, "compacted_predictions")


def batch_preview(
    spark: SparkSession, data_dir: str, count: int = reports.PREVIEW_ROWS
) -> DataFrame:
    """Return up to ``count`` prediction rows per batch."""
    return reports.preview_batches(read_predictions(spark, data_dir), count)


def latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full row of each symbol's latest prediction."""
    return reports.get_latest_per_symbol(read_predictions(spark, data_dir))


def volatility_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the time-by-symbol ``forecast_matrix`` for the main chart and return its non-null cells."""
    return _publish_matrix(
        read_predictions(spark, data_dir), output_dir or create_scratch_folder(spark)
    )


def volatility_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and predicted volatility time series for the comparison chart."""
    return reports.get_comparison_series(read_predictions(spark, data_dir))


def latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring latency time series for the latency chart."""
    return reports.get_latency_points(read_predictions(spark, data_dir))


def system_metrics_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the throughput, mean batch processing time and p95 latency time series for the system chart."""
    return reports.system_series(read_metrics(spark, data_dir))


def recent_predictions(
    spark: SparkSession, data_dir: str, count: int = reports.RECENT_ROWS
) -> DataFrame:
    """Return the ``count`` most recent predictions."""
    return reports.get_recent_predictions(read_predictions(spark, data_dir), count)


def recent_metrics(
    spark: SparkSession, data_dir: str, count: int = reports.RECENT_ROWS
) -> DataFrame:
    """Return the ``count`` most recent rows of batch metrics."""
    return reports.get_recent_metrics(read_metrics(spark, data_dir), count)


def hourly_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the chart series to one point per symbol and hour, so that years of predictions can be plotted."""
    return reports.downsample_hourly(read_predictions(spark, data_dir))


def risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's consecutive identical risk signals into episodes, with their length and the next signal."""
    return risk.find_episodes(read_predictions(spark, data_dir))


def risk_board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols at each risk level as of every prediction timestamp."""
    return risk.replay_board(read_predictions(spark, data_dir))
