"""Scorer run metrics: counts, throughput, batch processing time and latency. Totals reset with each run."""

from pyspark.sql import DataFrame

from wickline.functions.columns import alias_expressions, to_named_columns
from wickline.functions.numbers import (
    double,
    finite_or_null,
    nan_to_null,
    rate_per_second,
)
from wickline.functions.times import bucket_start, seconds_between
from wickline.operators.ordered.quantiles import CLAMPED_VALUE, with_bracket
from wickline.operators.ordered.running import (
    RunningAggregate,
    running_max,
    partition_by_range,
    total,
    with_running_aggregates,
)
from wickline.operators.ordered.running_quantile import running_quantile
from wickline.operators.ordered.stretches import find_segments
from wickline.runtime import materialize
from wickline.schemas import DAY, FORECAST, HOUR

TAIL_FRACTION = 0.95
BATCH_BLOCKS = (2**14,)
FORECAST_COUNT = f"count({nan_to_null(FORECAST)})"

_BATCH_KEY = ("run_id", "batch_id")


def count_batches(predictions: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Count rows, forecasts and duplicates for each batch in either table, and the runs that attempted its ID."""
    per_candle = predictions.groupBy(*_BATCH_KEY, "symbol", "interval_start").agg(
        *to_named_columns(copies="count(*)", forecasts=FORECAST_COUNT)
    )
    entries = per_candle.selectExpr(
        *_BATCH_KEY, "copies", "forecasts", "copies - 1 AS repeats", "false AS logged"
    )
    batches = (
        entries.union(batch_log.selectExpr(*_BATCH_KEY, "0L", "0L", "0L", "true"))
        .groupBy(*_BATCH_KEY)
        .agg(
            *to_named_columns(
                row_count="sum(copies)",
                prediction_count="sum(forecasts)",
                repeated_rows="sum(repeats)",
                logged="bool_or(logged)",
            )
        )
    )
    batch_keys = predictions.select(*_BATCH_KEY).union(batch_log.select(*_BATCH_KEY))
    attempts = batch_keys.groupBy("batch_id").agg(
        *to_named_columns(attempts="count(DISTINCT run_id)")
    )
    return batches.join(attempts, "batch_id").select(*batches.columns, "attempts")


def accumulate_throughput(predictions: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Compute each run's cumulative batch, message and forecast counts and throughput as of every logged batch."""
    entries = predictions.selectExpr(
        *_BATCH_KEY, FORECAST, "false AS is_log"
    ).unionByName(
        batch_log.selectExpr(*_BATCH_KEY, "runtime_seconds", "true AS is_log"),
        allowMissingColumns=True,
    )
    batches = entries.groupBy(*_BATCH_KEY).agg(
        *to_named_columns(
            logged="count_if(is_log)",
            messages="count_if(NOT is_log)",
            forecasts=FORECAST_COUNT,
            runtime_seconds="max(runtime_seconds)",
        )
    )
    running_totals = {
        "batch_count": total("logged"),
        "total_messages": total("messages"),
        "total_predictions": total("forecasts"),
    }
    return (
        with_running_aggregates(
            materialize(batches), ["run_id"], "batch_id", BATCH_BLOCKS, **running_totals
        )
        .filter("logged > 0")
        .selectExpr(
            *_BATCH_KEY,
            *running_totals,
            "runtime_seconds",
            f"{rate_per_second('total_messages', 'runtime_seconds')} AS throughput_msg_per_sec",
        )
    )


def accumulate_timing(df: DataFrame, column: str) -> DataFrame:
    """Compute each run's cumulative ``value_count``, mean and exact p95 of finite ``column`` values at every batch."""
    values = df.selectExpr(
        "run_id AS series", "batch_id AS step", f"{finite_or_null(column)} AS value"
    )
    return running_quantile(values, TAIL_FRACTION).selectExpr(
        "series AS run_id",
        "step AS batch_id",
        "value_count",
        f"mean AS avg_{column}",
        f"quantile AS p95_{column}",
    )


def estimate_hourly_latency(
    predictions: DataFrame, sketch_size: int = 1_024
) -> DataFrame:
    """Compute each run's cumulative latency count and approximate p95 at every hour by merging KLL sketches."""
    hourly_sketches = (
        predictions.filter(
            f"prediction_timestamp IS NOT NULL AND {finite_or_null('latency_seconds')} IS NOT NULL"
        )
        .groupBy(
            "run_id", *to_named_columns(hour=bucket_start("prediction_timestamp", HOUR))
        )
        .agg(
            *to_named_columns(
                sketch=f"kll_sketch_agg_double(latency_seconds, {sketch_size})"
            )
        )
    )
    running_sketch = RunningAggregate(
        "sketch",
        f"kll_merge_agg_double({{0}}, {sketch_size})",
        "coalesce(kll_sketch_merge_double({0}, {1}), {1})",
    )
    return with_running_aggregates(
        hourly_sketches, ["run_id"], "hour", [30 * DAY], so_far=running_sketch
    ).selectExpr(
        "run_id",
        "timestamp_seconds(hour) AS hour_start",
        "kll_sketch_get_n_double(so_far) AS latency_count",
        f"kll_sketch_get_quantile_double(so_far, {TAIL_FRACTION}D) AS p95_latency_seconds",
    )


def _summarize_timing(df: DataFrame, column: str) -> DataFrame:
    values = df.selectExpr("run_id", f"{finite_or_null(column)} AS value").filter(
        "value IS NOT NULL"
    )
    aggregates = {
        f"avg_{column}": "avg(value)",
        f"p95_{column}": f"percentile({CLAMPED_VALUE}, {double(TAIL_FRACTION)})",
    }
    return (
        with_bracket(values, ["run_id"], TAIL_FRACTION, df.count())
        .groupBy("run_id")
        .agg(*to_named_columns(**aggregates))
    )


def summarize_runs(predictions: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Return final totals, throughput, processing time and latency per logged run. Missing metrics default to 0."""
    last_runtime_expr = "max_by(runtime_seconds, batch_id)"
    summary = batch_log.groupBy("run_id").agg(
        *to_named_columns(runtime_seconds=last_runtime_expr, batch_count="count(*)")
    )

    def join_metrics(runs: DataFrame, metrics: DataFrame) -> DataFrame:
        zero_fill_exprs = {name: f"coalesce({name}, 0)" for name in metrics.columns[1:]}
        return runs.join(metrics, "run_id", "left").selectExpr(
            *runs.columns, *alias_expressions(**zero_fill_exprs)
        )

    totals = predictions.groupBy("run_id").agg(
        *to_named_columns(total_messages="count(*)", total_predictions=FORECAST_COUNT)
    )
    throughput_expr = rate_per_second("total_messages", "runtime_seconds")
    summary = join_metrics(summary, totals).selectExpr(
        "*", f"{throughput_expr} AS throughput_msg_per_sec"
    )
    summary = join_metrics(summary, _summarize_timing(batch_log, "processing_time_ms"))
    return join_metrics(summary, _summarize_timing(predictions, "latency_seconds"))


def split_into_runs(metrics: DataFrame) -> DataFrame:
    """Infer runs from a metrics table without run IDs. A new run starts when runtime or message count decreases."""
    fields = [
        "timestamp",
        "batch_id",
        "runtime_seconds",
        "total_messages",
        "total_predictions",
    ]
    runs = find_segments(
        partition_by_range(
            metrics.filter("timestamp IS NOT NULL").select(fields).distinct(), fields
        ),
        keys=[],
        fields=["slab", *fields],
        blocks=["head.slab"],
        breaks="head.runtime_seconds < previous.runtime_seconds OR head.total_messages < previous.total_messages",
        batch_count=("sum", "1L"),
    )
    numbered_runs = with_running_aggregates(
        materialize(runs),
        keys=[],
        order="head.slab",
        widths=[1],
        inclusive=False,
        ties="head",
        earlier_runs=total("1"),
        last_heard=running_max("tail.timestamp"),
    )
    return numbered_runs.selectExpr(
        *alias_expressions(
            run_no="earlier_runs + 1",
            first_at="head.timestamp",
            last_at="tail.timestamp",
        ),
        "batch_count",
        "tail.total_messages",
        "tail.total_predictions",
        f"{seconds_between('last_heard', 'head.timestamp')} AS silent_seconds",
    )
