"""Cumulative metrics for a scorer run."""

import math
import time
from functools import reduce

from pyspark.sql import DataFrame, Row

from wickline.functions.columns import alias_expressions, to_named_columns
from wickline.functions.numbers import double
from wickline.operators.ordered import quantiles
from wickline.operators.runs import TAIL_FRACTION
from wickline.schemas import FORECAST
from wickline.sources.sinks import AppendTable
from wickline.streaming.job import materialize_with_stats

METRICS_SCHEMA = (
    "run_id BIGINT, timestamp TIMESTAMP, processing_time_ms DOUBLE, batch_count BIGINT, runtime_seconds DOUBLE, "
    "total_messages BIGINT, total_predictions BIGINT, throughput_msg_per_sec DOUBLE, avg_processing_time_ms DOUBLE, "
    "p95_processing_time_ms DOUBLE, avg_latency_seconds DOUBLE, p95_latency_seconds DOUBLE"
)

UNTALLIED_BATCHES = 16

_SUM_FIELDS = ("rows", "forecasts", "total", "below", "above")
_EMPTY_STATS = Row(rows=0, forecasts=0, mean=0.0, tail=0.0)


class RunMetrics:
    """Tracks cumulative metrics for one run, including the exact p95 of row latency and batch processing time.

    Measurements are counted by value in a histogram, after being clamped to bounds around the percentile. This keeps
    the histogram small, so the per-batch cost does not grow over the run. Small batches are compacted into it only
    every ``UNTALLIED_BATCHES`` batches; until then their stored rows serve as deltas. The run's predictions and metrics
    are rescanned to recompute the bounds only when a percentile falls outside them or they contain too many entries.
    """

    def __init__(self, predictions: AppendTable, metrics: AppendTable) -> None:
        self.run_id = time.time_ns() // 1_000
        self._predictions = predictions
        self._metrics = metrics
        self._spark = metrics.spark
        self._began = time.monotonic()
        self._first_batch: int | None = None
        self._brackets = dict.fromkeys(("latency", "batch_time"), (-math.inf, math.inf))
        self._tallies: list[DataFrame] = []
        self._untallied: dict[int, float] = {}

    def record(
        self, batch_id: int, processing_time_ms: float, small: bool = False
    ) -> dict[str, float]:
        """Record a batch whose predictions are already written, then append and return the cumulative metrics."""
        if self._first_batch is None:
            self._first_batch = batch_id
        self._untallied[batch_id] = processing_time_ms
        entries_df = self._entries(
            self._readings(
                self._predictions.read(*self._untallied), self._untallied_times()
            )
        )
        entries_df = reduce(DataFrame.unionByName, self._tallies, entries_df)
        # An exact percentile buffers all values in memory, so skip it in the initial bounds check of a large batch.
        summaries = self._summarize(
            entries_df.coalesce(1) if small else entries_df, with_tail=small
        )
        if not all(summary.bracketed for summary in summaries.values()):
            summaries = self._summarize(
                self._retally(self._rebracketed(batch_id, summaries))
            )
        elif not small or len(self._untallied) >= UNTALLIED_BATCHES:
            summaries = self._summarize(self._retally(entries_df))

        latency_stats = summaries.get("latency", _EMPTY_STATS)
        batch_time_stats = summaries["batch_time"]
        runtime_seconds = time.monotonic() - self._began
        totals = {
            "run_id": self.run_id,
            "processing_time_ms": float(processing_time_ms),
            "batch_count": batch_time_stats.rows,
            "runtime_seconds": runtime_seconds,
            "total_messages": latency_stats.rows,
            "total_predictions": latency_stats.forecasts,
            "throughput_msg_per_sec": latency_stats.rows / runtime_seconds,
            "avg_processing_time_ms": batch_time_stats.mean,
            "p95_processing_time_ms": batch_time_stats.tail,
            "avg_latency_seconds": latency_stats.mean,
            "p95_latency_seconds": latency_stats.tail,
        }
        run_id_expr, *metric_exprs = alias_expressions(
            **{name: _to_sql_literal(value) for name, value in totals.items()}
        )
        self._metrics.append(
            self._one_row(
                run_id_expr, "current_timestamp() AS timestamp", *metric_exprs
            ),
            batch_id,
        )
        return totals

    def _one_row(self, *expressions: str) -> DataFrame:
        return self._spark.sql(f"SELECT {', '.join(expressions)}")

    def _untallied_times(self) -> DataFrame:
        time_literals = ", ".join(map(double, self._untallied.values()))
        return self._one_row(f"explode(array({time_literals})) AS processing_time_ms")

    @staticmethod
    def _readings(predictions: DataFrame, batch_times_df: DataFrame) -> DataFrame:
        forecast_count_expr = f"bigint({FORECAST} IS NOT NULL) AS forecasts"
        latencies_df = predictions.selectExpr(
            "'latency' AS kind", "latency_seconds AS value", forecast_count_expr
        )
        return latencies_df.union(
            batch_times_df.selectExpr("'batch_time'", "processing_time_ms", "0L")
        )

    def _bracket(self) -> tuple[str, ...]:
        """Return SQL expressions for the lower and upper percentile bounds of a row's measurement kind."""
        bounds = zip(self._brackets["latency"], self._brackets["batch_time"])
        return tuple(
            f"IF(kind = 'latency', {double(latency)}, {double(batch_time)})"
            for latency, batch_time in bounds
        )

    def _entries(self, measurements_df: DataFrame) -> DataFrame:
        low, high = self._bracket()
        return measurements_df.selectExpr(
            "kind",
            f"IF(value IS NULL, NULL, least(greatest(value, {low}), {high})) AS value",
            "1L AS rows",
            "forecasts",
            "value AS total",
            f"bigint(value < {low}) AS below",
            f"bigint(value > {high}) AS above",
        )

    def _summarize(
        self, entries_df: DataFrame, with_tail: bool = True
    ) -> dict[str, Row]:
        """Return statistics per kind, including whether its bounds contain the percentile and are narrow enough."""
        (low, high), count_expr = (
            self._bracket(),
            "sum(rows) FILTER (WHERE value IS NOT NULL)",
        )
        rank_in_bounds = f"{double(TAIL_FRACTION)} * ({count_expr} - 1) BETWEEN sum(below) AND {count_expr} - 1 - sum(above)"
        within_size_limit = f"count_if(value > {low} AND value < {high}) <= {2 * quantiles.BRACKET_ROWS}"
        summaries_df = entries_df.groupBy("kind").agg(
            *to_named_columns(
                rows="sum(rows)",
                forecasts="sum(forecasts)",
                mean=f"coalesce(sum(total) / {count_expr}, 0D)",
                tail=(
                    f"coalesce(percentile(value, {double(TAIL_FRACTION)}, rows), 0D)"
                    if with_tail
                    else "NULL"
                ),
                bracketed=f"coalesce({rank_in_bounds} AND {within_size_limit}, true)",
            )
        )
        return {summary.kind: summary for summary in summaries_df.collect()}

    def _retally(self, entries_df: DataFrame) -> DataFrame:
        histogram_df, _ = materialize_with_stats(
            entries_df.groupBy("kind", "value").agg(
                *to_named_columns(**{name: f"sum({name})" for name in _SUM_FIELDS})
            )
        )
        self._tallies, self._untallied = [histogram_df], {}
        return histogram_df

    def _rebracketed(self, batch_id: int, summaries: dict[str, Row]) -> DataFrame:
        """Recompute the percentile bounds from all of the run's data and return its entries clamped to them."""
        compacted_filter = (
            f"batch_id >= {self._first_batch} AND batch_id < {min(self._untallied)}"
        )
        batch_times_df = (
            self._metrics.read()
            .filter(compacted_filter)
            .select("processing_time_ms")
            .union(self._untallied_times())
        )
        predictions_df = self._predictions.read().filter(
            f"batch_id BETWEEN {self._first_batch} AND {batch_id}"
        )
        measurements_df = self._readings(predictions_df, batch_times_df)
        with_bounds_df = quantiles.with_bracket(
            measurements_df,
            ["kind"],
            TAIL_FRACTION,
            max(summary.rows for summary in summaries.values()),
        )
        for kind, *bounds in (
            with_bounds_df.select("kind", "bracket_low", "bracket_high")
            .distinct()
            .collect()
        ):
            self._brackets[kind] = tuple(bounds)
        return self._entries(measurements_df)


def _to_sql_literal(number: float) -> str:
    return f"{number}L" if isinstance(number, int) else double(number)
