"""Jobs that process captured feed frames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.risk import (
    HIGH_RISK_THRESHOLD,
    MEDIUM_RISK_THRESHOLD,
    RiskLevels,
)
from wickline.operators import collector, frames, messages
from wickline.operators.candles import get_latest_versions
from wickline.operators.collector import SOURCE_LABEL
from wickline.operators.features import with_features
from wickline.operators.scoring import assess_risk
from wickline.runtime import (
    repartition_small_scan,
    materialize,
    create_scratch_folder,
    run_concurrently,
)
from wickline.schemas import CANDLE_KEY, OHLCV
from wickline.sources.models import read_models
from wickline.sources.sinks import publish
from wickline.sources.tables import read_table
from wickline.sources.topics import DEFAULT_TOPIC, FolderTopic, Topic, resolve_topic
from wickline.streaming.collector import publish_emissions


def _read_decoded_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.decode_frames(
        repartition_small_scan(read_table(spark, data_dir, "feed_frames"))
    )


def _collect_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    topic: Topic,
    symbols: Sequence[str] = (),
    source: str = SOURCE_LABEL,
) -> tuple[DataFrame, DataFrame]:
    """Run the collector on all frames and return the emitted candles and their published messages."""
    decoded = materialize(
        frames.clear_valid_payloads(_read_decoded_frames(spark, data_dir))
    )

    def build_emissions() -> DataFrame:
        return collector.select_emissions(
            collector.flush_candles(collector.extract_events(decoded, symbols))
        )

    emissions, _ = run_concurrently(
        spark,
        lambda: publish(build_emissions(), output_dir, "emitted_candles"),
        lambda: publish(
            frames.extract_rejects(decoded), output_dir, "frame_quarantine"
        ),
    )
    return emissions, publish_emissions(
        emissions, topic, source, publisher=f"frames of {data_dir}"
    )


def collect_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    symbols: Sequence[str] = (),
    source: str = SOURCE_LABEL,
    brokers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    partitions: int = 1,
) -> DataFrame:
    """Aggregate feed frames into one-minute candles, flush them on heartbeats and publish them keyed by symbol.

    Returns one row per flushing heartbeat, symbol and minute. Open and close follow arrival order, and a late trade
    produces a new version. Writes ``emitted_candles`` and ``frame_quarantine``. Messages go to ``topic`` if ``brokers``
    is set, otherwise to the folder topic ``candle_messages``, where reruns on the same frames are idempotent.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    destination = resolve_topic(brokers, topic, output_dir, partitions)
    return _collect_and_publish(
        spark, data_dir, output_dir, destination, symbols, source
    )[0]


def feed_to_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    medium: float = MEDIUM_RISK_THRESHOLD,
    high: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Reprocess feed frames end to end: collect candles, publish them as messages, forecast and label risk.

    A candle's ``versions`` are deduplicated across all connections, keeping the last emitted as the live scorer does.
    Writes the collector's tables and ``risk_forecasts``.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    (_, published_messages), models = run_concurrently(
        spark,
        lambda: _collect_and_publish(
            spark, data_dir, output_dir, FolderTopic.within(output_dir)
        ),
        lambda: read_models(spark, data_dir),
    )
    candles = messages.extract_candles(
        messages.decode_messages(published_messages.select("msg_offset", "value"))
    )
    latest_candles = get_latest_versions(
        candles.select("msg_offset", "timestamp", *CANDLE_KEY, "close", "volume"),
        "msg_offset",
        versions="count(*)",
    )
    features = with_features(
        materialize(latest_candles.drop("msg_offset", "timestamp"))
    )
    forecasts = assess_risk(
        features, models, ["versions", "close", "volume"], RiskLevels(medium, high)
    )
    return publish(forecasts, output_dir, "risk_forecasts")


def frame_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten feed frames into typed trades with their arrival order, and write them as ``frame_trades``.

    The first invalid trade in a frame is dropped, along with all later trades in that frame.
    """
    return publish(
        frames.extract_trades(_read_decoded_frames(spark, data_dir)),
        output_dir,
        "frame_trades",
    )


def heartbeat_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the exchange timestamp, which determines when candles close, from each heartbeat frame."""
    candidates = frames.prefilter_by_channel(
        read_table(spark, data_dir, "feed_frames"), frames.HEARTBEAT_CHANNEL
    )
    return frames.extract_heartbeats(frames.decode_frames(candidates))


def frame_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write fully or partially rejected frames to ``frame_quarantine``, with the reason and dropped trade count."""
    return publish(
        frames.extract_rejects(_read_decoded_frames(spark, data_dir)),
        output_dir,
        "frame_quarantine",
    )


def feed_connection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed connection's lifetime and frame counts by channel."""
    return frames.summarize_connections(_read_decoded_frames(spark, data_dir))


def late_trade_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each minute's final candle under the three late-trade policies: drop, replace and merge."""
    flushed = collector.flush_candles(
        collector.extract_events(_read_decoded_frames(spark, data_dir))
    )
    return collector.apply_late_trade_policies(collector.select_emissions(flushed))


def unflushed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover candles that were never published because they were still open when their connection ended."""
    flushed = collector.flush_candles(
        collector.extract_events(_read_decoded_frames(spark, data_dir))
    )
    return collector.select_open_candles(flushed).select(
        "conn_id", *CANDLE_KEY, *OHLCV, "trade_count"
    )


def heartbeat_outages(
    spark: SparkSession, data_dir: str, longer_than: float = 60.0
) -> DataFrame:
    """Find heartbeat gaps over ``longer_than`` seconds and count the trades delayed while no candle could close."""
    return frames.find_outages(_read_decoded_frames(spark, data_dir), longer_than)


def connection_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles that differ across overlapping connections, and the connection that received the most trades.

    The scorer keeps the last emitted version, so it may have used incorrect values for these candles.
    """
    return collector.compare_connections(
        collector.extract_events(_read_decoded_frames(spark, data_dir))
    )
