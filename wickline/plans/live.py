"""Long-running streaming jobs. Each resumes from the checkpoint in its ``output_dir``.

``trigger`` is an interval such as ``10 seconds``, or ``available-now`` to stop once all available input is processed.
With ``brokers``, ``topic`` is a Kafka topic; otherwise the ``candle_messages`` folder is used instead. A micro-batch
reads at most ``max_files`` files, or that many million Kafka messages. Any remaining backlog goes to later batches.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.risk import (
    HIGH_RISK_THRESHOLD,
    MEDIUM_RISK_THRESHOLD,
    RiskLevels,
)
from wickline.operators.candles import HISTORY_DEPTH
from wickline.operators.collector import SOURCE_LABEL
from wickline.runtime import create_scratch_folder
from wickline.schemas import PREDICTION_COLUMNS, TABLE_SCHEMAS
from wickline.sources.models import read_models
from wickline.sources.tables import read_history, read_table, stream_folder
from wickline.sources.topics import DEFAULT_TOPIC, KafkaTopic, resolve_topic
from wickline.streaming.candles import (
    GRACE_SECONDS,
    MAX_LEAD_SECONDS,
    WatermarkedCandles,
)
from wickline.streaming.collector import Collector
from wickline.streaming.dashboard import (
    DashboardState,
    MetricsCharts,
    PredictionCharts,
    RiskAlerts,
)
from wickline.streaming.job import TRIGGER_IMMEDIATE, TRIGGER_EVERY_MINUTE, run_jobs
from wickline.streaming.metrics import METRICS_SCHEMA
from wickline.streaming.replay import process_available_files
from wickline.streaming.retraining import (
    REFIT_GROWTH_THRESHOLD,
    RefreshingScorer,
    Trainer,
)
from wickline.streaming.scorer import Scorer

MAX_FILES = 1_000


def run_collector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    brokers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    frames_topic: str | None = None,
    symbols: Sequence[str] = (),
    source: str = SOURCE_LABEL,
    trigger: str = "1 second",
    max_files: int = MAX_FILES,
) -> None:
    """Build and publish candles from the ``feed_frames`` stream for ``symbols`` (all products by default).

    Frames must be written in arrival order. If ``frames_topic`` is set, they are read from Kafka instead.
    """
    if frames_topic is None:
        frames = stream_folder(
            spark,
            f"{data_dir}/feed_frames.parquet",
            TABLE_SCHEMAS["feed_frames"],
            max_files,
        )
    elif brokers:
        frames = KafkaTopic(brokers, frames_topic).frames(spark, max_files)
    else:
        raise ValueError("A frames topic needs brokers")
    Collector(
        spark, output_dir, resolve_topic(brokers, topic, output_dir), symbols, source
    ).run(frames, trigger)


def run_trade_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    grace_seconds: int = GRACE_SECONDS,
    max_lead_seconds: int = MAX_LEAD_SECONDS,
    trigger: str = "10 seconds",
    max_files: int = MAX_FILES,
    state_partitions: int | None = None,
) -> None:
    """Append ``closed_candles`` from the ``trades`` stream, and quarantine rejected rows in ``unusable_trades``.

    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    """
    raw_trades = stream_folder(
        spark, f"{data_dir}/trades.parquet", TABLE_SCHEMAS["trades"], max_files
    )
    WatermarkedCandles(
        spark, output_dir, grace_seconds, max_lead_seconds, state_partitions
    ).run(raw_trades, trigger)


def run_scorer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    brokers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    model_dir: str | None = None,
    history_dir: str | None = None,
    from_start: bool = False,
    medium: float = MEDIUM_RISK_THRESHOLD,
    high: float = HIGH_RISK_THRESHOLD,
    depth: int = HISTORY_DEPTH,
    trained_dir: str | None = None,
    trigger: str = TRIGGER_EVERY_MINUTE,
    max_files: int = MAX_FILES,
) -> None:
    """Score new messages on the candle topic, appending to ``predictions`` and ``batch_metrics``.

    Models and initial history are read from ``model_dir`` and ``history_dir``, which default to ``data_dir``. If
    ``trained_dir`` is set, the scorer loads each new model version published there.
    """
    models = read_models(spark, model_dir or data_dir)
    history = read_history(spark, history_dir or data_dir)
    messages = resolve_topic(brokers, topic, data_dir).subscribe(
        spark, output_dir, not from_start, max_files
    )
    scorer_factory = (
        partial(RefreshingScorer, trained_dir=trained_dir) if trained_dir else Scorer
    )
    scorer_factory(
        spark, output_dir, models, history, RiskLevels(medium, high), depth
    ).run(messages, trigger)


def run_trainer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    brokers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    model_dir: str | None = None,
    history_dir: str | None = None,
    growth: float = REFIT_GROWTH_THRESHOLD,
    trigger: str = "1 hour",
    max_files: int = MAX_FILES,
) -> None:
    """Consume the whole candle topic and publish new models for symbols whose example count grew by ``growth``."""
    models = read_models(spark, model_dir or data_dir)
    history = read_history(spark, history_dir or data_dir)
    messages = resolve_topic(brokers, topic, data_dir).subscribe(
        spark, output_dir, False, max_files
    )
    Trainer(spark, output_dir, models, history, growth).run(messages, trigger)


def score_live_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    brokers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    trigger: str = TRIGGER_EVERY_MINUTE,
) -> DataFrame:
    """Score a Kafka topic from its latest offsets until the job is interrupted, then return the predictions.

    Without ``brokers``, the scorer subscribes to a new folder topic. The stored messages are published after its first
    trigger, and it stops once they are processed, without waiting between triggers.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    source = resolve_topic(brokers, topic, output_dir)
    messages = source.subscribe(spark, output_dir, max_segments=MAX_FILES)
    scorer = Scorer(
        spark, output_dir, read_models(spark, data_dir), read_history(spark, data_dir)
    )
    if brokers:
        scorer.run(messages, trigger)
    else:
        with scorer.running(messages, TRIGGER_IMMEDIATE) as query:
            query.processAllAvailable()
            source.publish(read_table(spark, data_dir, "candle_messages"))
            process_available_files(query)
    return scorer.predictions.read().select("batch_id", *PREDICTION_COLUMNS)


def _read_scorer_stream(
    spark: SparkSession, data_dir: str, name: str, max_files: int
) -> DataFrame:
    """Read a scorer's ``predictions`` or ``batch_metrics`` output in ``data_dir`` as a stream."""
    schema = Scorer.prediction_layout if name == "predictions" else METRICS_SCHEMA
    stream_df = stream_folder(spark, f"{data_dir}/{name}.parquet", schema, max_files)
    return stream_df.selectExpr(
        "*",
        r"bigint(regexp_extract(_metadata.file_path, r'batch_id=(\d+)')) AS batch_id",
    )


def run_dashboard_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trigger: str = "5 seconds",
    max_files: int = MAX_FILES,
    state_partitions: int | None = None,
) -> None:
    """Incrementally update ``symbol_state`` from the scorer's predictions in ``data_dir``.

    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    """
    predictions = _read_scorer_stream(spark, data_dir, "predictions", max_files)
    DashboardState(spark, output_dir, state_partitions).run(predictions, trigger)


def run_dashboard_charts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trigger: str = "5 seconds",
    max_files: int = MAX_FILES,
) -> None:
    """Incrementally update the chart series and latest-20 tables from the scorer's output in ``data_dir``."""
    streams = {
        PredictionCharts(spark, output_dir): _read_scorer_stream(
            spark, data_dir, "predictions", max_files
        ),
        MetricsCharts(spark, output_dir): _read_scorer_stream(
            spark, data_dir, "batch_metrics", max_files
        ),
    }
    run_jobs(streams, trigger)


def run_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trigger: str = "5 seconds",
    max_files: int = MAX_FILES,
) -> None:
    """Append ``risk_alerts`` derived from the scorer's predictions in ``data_dir``."""
    RiskAlerts(spark, output_dir).run(
        _read_scorer_stream(spark, data_dir, "predictions", max_files), trigger
    )
