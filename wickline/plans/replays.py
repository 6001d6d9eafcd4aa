"""Jobs that play stored tables through the stream jobs and return what those wrote.

They serve to reprocess a capture exactly as the live pipeline would, and to rehearse restarts: most stop their stream
halfway and let a new one go on from the stored progress. Run again on the same ``output_dir``, a replay plays
only what is left.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from wickline.operators import messages
from wickline.operators.ordered.newest import get_latest_per_key
from wickline.operators.reports import NOT_AVAILABLE, RECENCY_COLUMNS, SYSTEM_SERIES
from wickline.plans.feed import collect_candles
from wickline.runtime import create_scratch_folder, run_concurrently
from wickline.schemas import (
    CANDLE_KEY,
    FORECAST,
    PREDICTION_COLUMNS,
    build_double_schema,
)
from wickline.sources.models import read_models
from wickline.sources.sinks import read_folders
from wickline.sources.tables import (
    read_history,
    read_metrics,
    read_predictions,
    read_table,
)
from wickline.sources.topics import SEGMENT_MESSAGES, FolderTopic
from wickline.streaming.candles import (
    GRACE_SECONDS,
    MAX_LEAD_SECONDS,
    LatestCandles,
    RollingFeatures,
    TradeCandles,
    WatermarkedCandles,
)
from wickline.streaming.collector import Collector, FinalCandleCollector
from wickline.streaming.dashboard import (
    DashboardState,
    MetricsCharts,
    PredictionCharts,
    RiskAlerts,
)
from wickline.streaming.job import TRIGGER_IMMEDIATE, TRIGGER_AVAILABLE_NOW
from wickline.streaming.replay import MICRO_BATCHES, Replay, process_available_files
from wickline.streaming.retraining import (
    REFIT_GROWTH_THRESHOLD,
    RETRAIN_EVERY,
    RefreshingScorer,
    Trainer,
)
from wickline.streaming.scorer import LatestRiskScorer, Scorer

_SCORE_COLUMNS = ("close", "current_volatility", FORECAST, "risk_signal")
_CHART_POINT_SCHEMA = (
    "panel STRING, position INT, point_time TIMESTAMP, symbol STRING, interval_start BIGINT, "
    f"{build_double_schema([FORECAST, 'current_volatility', 'latency_seconds'])}, batch_id BIGINT, {build_double_schema(SYSTEM_SERIES)}"
)


def collect_candles_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Stream feed frames through the collector, which keeps open candles across micro-batches and a restart."""
    replay = Replay.in_order_of(
        read_table(spark, data_dir, "feed_frames"), "seq", batches, output_dir
    )
    return replay.play_with_restart(Collector).emissions.read().drop("batch_id")


def stream_closed_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Stream feed frames into candles that are emitted once, when a heartbeat closes their minute for good."""
    replay = Replay.in_order_of(
        read_table(spark, data_dir, "feed_frames"), "seq", batches, output_dir
    )
    return (
        replay.play_with_restart(FinalCandleCollector).candles.read().drop("batch_id")
    )


def feed_to_risk_board_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Run the collector and the risk board as two streams linked by stored messages, and return the board."""
    replay = Replay.in_order_of(
        read_table(spark, data_dir, "feed_frames"), "seq", batches, output_dir
    )
    board = LatestRiskScorer(
        spark, f"{replay.output_dir}/board", read_models(spark, data_dir)
    )
    published = FolderTopic.within(replay.output_dir).subscribe(
        spark, board.output_dir, latest=False
    )
    with board.running(published, TRIGGER_IMMEDIATE) as query:
        replay.play_with_restart(Collector)
        process_available_files(query)
    return board.board.read()


def stream_ohlcv_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Keep a candle table up to date from a trade stream, merging late trades into their minutes."""
    replay = Replay.in_order_of(
        read_table(spark, data_dir, "trades"), "seq", batches, output_dir
    )
    return (
        replay.play_with_restart(TradeCandles)
        .candles.read()
        .drop("first_seq", "last_seq")
    )


def stream_candles_with_grace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = MICRO_BATCHES,
    grace_seconds: int = GRACE_SECONDS,
    max_lead_seconds: int = MAX_LEAD_SECONDS,
) -> DataFrame:
    """Stream candles from trades alone, closing a minute once trade time has passed it by the grace period.

    Invalid and late trades, and those dated over ``max_lead_seconds`` after their arrival, go to ``unusable_trades``.
    """
    replay = Replay.in_order_of(
        read_table(spark, data_dir, "trades"), "seq", batches, output_dir
    )
    job = replay.play(
        WatermarkedCandles(spark, replay.output_dir, grace_seconds, max_lead_seconds)
    )
    return job.candles.read().drop("batch_id")


def stream_candle_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Keep a table of the newest version of every candle from the message stream."""
    replay = Replay.in_order_of(
        read_table(spark, data_dir, "candle_messages"),
        "msg_offset",
        batches,
        output_dir,
    )
    return replay.play_with_restart(LatestCandles).candles.read()


def stream_candle_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Stream the archive in time order into rolling features, carrying only a bounded tail of each symbol."""
    replay = Replay.in_order_of(
        read_table(spark, data_dir, "candles"), "interval_start", batches, output_dir
    )
    return replay.play_with_restart(RollingFeatures).features.read().drop("batch_id")


def _prepare_delivery_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Replay, Callable[..., Scorer]]:
    """A replay with one part per delivery, and a function that sets up a kind of scorer for it."""
    replay, models = run_concurrently(
        spark,
        lambda: Replay(
            read_table(spark, data_dir, "candle_messages"), "delivery", output_dir
        ),
        lambda: read_models(spark, data_dir),
    )

    def set_up(kind: type[Scorer] = Scorer, **settings: str) -> Scorer:
        return kind(
            spark, replay.output_dir, models, read_history(spark, data_dir), **settings
        )

    return replay, set_up


def _label_by_delivery(table: DataFrame, replay: Replay, *columns: str) -> DataFrame:
    """Rows of a stream's output under the delivery that their micro-batch was."""
    deliveries = f"CAST(array({', '.join(map(str, replay.parts))}) AS ARRAY<INT>)"
    return table.selectExpr(f"{deliveries}[int(batch_id)] AS delivery", *columns)


def score_candle_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the candle messages through the scorer, one micro-batch per delivery, and return its predictions.

    Each delivery gets a row for every candle that it carried, computed from what the scorer knew at that point.
    """
    replay, set_up = _prepare_delivery_replay(spark, data_dir, output_dir)
    scorer = replay.play(set_up())
    return _label_by_delivery(scorer.predictions.read(), replay, *PREDICTION_COLUMNS)


def scoring_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the candle messages through the scorer, and return the cumulative metrics it wrote after each delivery."""
    replay, set_up = _prepare_delivery_replay(spark, data_dir, output_dir)
    scorer = replay.play(set_up())
    return _label_by_delivery(
        scorer.metrics.read(),
        replay,
        "* EXCEPT (run_id, timestamp, processing_time_ms, batch_id)",
    )


class RehearsedCrash(RuntimeError):
    """The failure that a recovery drill brings about."""


class _CrashingScorer(Scorer):
    """A scorer that fails after storing the predictions and history of the micro-batch ``crash_in``."""

    crash_in = 0

    def _score(self, versions: DataFrame, batch_id: int, small: bool) -> None:
        super()._score(versions, batch_id, small)
        if batch_id == self.crash_in:
            raise RehearsedCrash(
                f"Recovery drill: failing in batch {batch_id} on purpose"
            )


def resume_candle_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rehearse recovery: crash the scorer in the second delivery, restart it, and return the stored predictions.

    The crash comes at the worst moment, after the batch's output is written and before its progress is recorded.
    Nothing is lost or stored twice.
    """
    replay, set_up = _prepare_delivery_replay(spark, data_dir, output_dir)
    doomed = set_up(_CrashingScorer)
    doomed.crash_in = len(replay.parts[:2]) - 1
    try:
        replay.play(doomed, replay.parts[:2])
    except StreamingQueryException as failure:
        if RehearsedCrash.__name__ not in str(failure):
            raise
    successor = replay.play(set_up())
    return _label_by_delivery(
        successor.predictions.read(), replay, *CANDLE_KEY, *_SCORE_COLUMNS
    )


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain_every: int = RETRAIN_EVERY,
    growth: float = REFIT_GROWTH_THRESHOLD,
) -> DataFrame:
    """Score the deliveries while a trainer follows them, and switch to its models without restarting the scorer.

    The trainer catches up after every ``retrain_every`` deliveries that more follow, and refits the symbols whose
    examples grew by ``growth``. Returns the predictions with the ``model_version`` that made them.
    """
    replay, set_up = _prepare_delivery_replay(spark, data_dir, output_dir)
    trained_dir = f"{replay.output_dir}/trainer"
    scorer = set_up(RefreshingScorer, trained_dir=trained_dir)
    trainer = Trainer(
        spark, trained_dir, scorer.models, read_history(spark, data_dir), growth
    )

    def train_if_due(part: int) -> None:
        if part in replay.parts[retrain_every - 1 : -1 : retrain_every]:
            trainer.run(replay.stream(), TRIGGER_AVAILABLE_NOW)

    replay.play(scorer, after=train_if_due)
    return _label_by_delivery(
        scorer.predictions.read(), replay, "model_version", *CANDLE_KEY, *_SCORE_COLUMNS
    )


def replay_archive_through_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 4,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Replay the archive into a topic that the collector has used, to a scorer that joined at the latest offsets.

    Returns each candle's last prediction, with the partition and offset of its last message.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    topic = FolderTopic.within(output_dir, partitions)
    archive = read_table(spark, data_dir, "candles")
    _, encoded, models = run_concurrently(
        spark,
        lambda: collect_candles(spark, data_dir, output_dir, partitions=partitions),
        lambda: messages.encode_archive(archive),
        lambda: read_models(spark, data_dir),
    )
    scorer = Scorer(spark, f"{output_dir}/scorer", models)
    per_batch = archive.count() // batches + 1
    topic = replace(topic, segment_messages=min(per_batch, SEGMENT_MESSAGES))
    subscribed = topic.subscribe(
        spark, scorer.output_dir, max_segments=per_batch // topic.segment_messages
    )
    sent = topic.publish(
        encoded, ["position", "key"], publisher=f"archive of {data_dir}"
    )
    scorer.run(subscribed, TRIGGER_AVAILABLE_NOW)

    places = messages.decode_messages(sent).select(
        *CANDLE_KEY, "topic_partition", "topic_offset"
    )
    scored = get_latest_per_key(
        scorer.predictions.read().select(*CANDLE_KEY, *_SCORE_COLUMNS, "batch_id"),
        CANDLE_KEY,
        ["batch_id"],
    )
    return get_latest_per_key(places, CANDLE_KEY, ["topic_offset"]).join(
        scored.drop("batch_id"), list(CANDLE_KEY)
    )


def _build_prediction_replay(
    spark: SparkSession, data_dir: str, batches: int, output_dir: str | None
) -> Replay:
    needed = read_predictions(spark, data_dir).select(
        "symbol", *RECENCY_COLUMNS, FORECAST, "latency_seconds", "risk_signal"
    )
    return Replay.in_order_of(
        needed, "unix_micros(prediction_timestamp)", batches, output_dir
    )


def stream_dashboard_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Keep each symbol's latest values and totals current from new predictions, never reading old ones again."""
    job = _build_prediction_replay(
        spark, data_dir, batches, output_dir
    ).play_with_restart(DashboardState)
    return job.state.read().selectExpr(
        "symbol",
        "row_count",
        "prediction_count",
        "try_divide(latency_sum, latency_count) AS avg_latency_seconds",
        "prediction_timestamp",
        "interval_start",
        FORECAST,
        f"coalesce(risk_signal, {NOT_AVAILABLE}) AS risk_signal",
    )


def _to_chart_points(panel: str, table: DataFrame) -> DataFrame:
    """A panel's rows in the layout that all panels share."""
    layout = read_folders(table.sparkSession, _CHART_POINT_SCHEMA)
    timed = table.withColumnsRenamed(
        {"prediction_timestamp": "point_time", "timestamp": "point_time"}
    )
    labelled = timed.selectExpr("*", f"'{panel}' AS panel")
    return layout.unionByName(labelled, allowMissingColumns=True).select(layout.columns)


def stream_dashboard_charts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Keep the chart series and newest-20 tables fresh from new predictions and metrics, never reading old ones again.

    Returns the rows of all six stored tables, each under the name of the job that computes it in one go.
    """
    output_dir = output_dir or create_scratch_folder(spark)

    def played(
        table: DataFrame, kind: type[PredictionCharts | MetricsCharts]
    ) -> PredictionCharts | MetricsCharts:
        replay = Replay.in_order_of(
            table, "batch_id", batches, f"{output_dir}/{kind.__name__}"
        )
        return replay.play_with_restart(lambda *_: kind(spark, output_dir))

    predictions, metrics = run_concurrently(
        spark,
        lambda: played(read_predictions(spark, data_dir), PredictionCharts),
        lambda: played(read_metrics(spark, data_dir), MetricsCharts),
    )
    panels = {
        "volatility_pivot": predictions.cells.read().drop(*RECENCY_COLUMNS[1:]),
        "volatility_compare": predictions.volatility.read().drop("batch_id"),
        "latency_series": predictions.latency.read().drop("batch_id"),
        "recent_predictions": predictions.recent.read().drop("batch_id"),
        "system_metrics_series": metrics.system.read().drop("batch_id"),
        "recent_metrics": metrics.recent.read(),
    }
    return reduce(
        DataFrame.union,
        (_to_chart_points(panel, table) for panel, table in panels.items()),
    )


def stream_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = MICRO_BATCHES,
) -> DataFrame:
    """Stream predictions in time order, raising an alert whenever a symbol enters or leaves HIGH risk."""
    job = _build_prediction_replay(
        spark, data_dir, batches, output_dir
    ).play_with_restart(RiskAlerts)
    return job.alerts.read().drop("batch_id")
