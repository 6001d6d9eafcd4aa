"""Jobs that report on past scorer runs. Duplicate rows are counted, and NaN forecasts are treated as missing."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import runs
from wickline.sources.sinks import publish
from wickline.sources.tables import read_batch_log, read_metrics, read_predictions


def _read_predictions_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_predictions(spark, data_dir), read_batch_log(spark, data_dir)


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and forecasts per batch, and reconcile the stored predictions with the batch log."""
    return runs.count_batches(*_read_predictions_and_log(spark, data_dir))


def running_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative batch, message and forecast counts and its throughput as of each batch."""
    return runs.accumulate_throughput(*_read_predictions_and_log(spark, data_dir))


def running_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative mean and exact 95th percentile of processing time as of each batch."""
    return runs.accumulate_timing(
        read_batch_log(spark, data_dir), "processing_time_ms"
    ).drop("value_count")


def running_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative mean and exact 95th percentile of row latency as of each batch."""
    latencies = runs.accumulate_timing(
        read_predictions(spark, data_dir), "latency_seconds"
    )
    return latencies.withColumnRenamed("value_count", "latency_count")


def approx_running_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's cumulative 95th-percentile latency by hour, with a rank error well under 1%."""
    return runs.estimate_hourly_latency(read_predictions(spark, data_dir))


def run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's final totals, throughput, processing time and latency to ``run_summary``."""
    return publish(
        runs.summarize_runs(*_read_predictions_and_log(spark, data_dir)),
        output_dir,
        "run_summary",
    )


def metrics_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize stored metrics that have no run ID into runs, with each run's totals and preceding downtime."""
    return runs.split_into_runs(read_metrics(spark, data_dir))
