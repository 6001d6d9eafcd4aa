"""Streaming jobs that aggregate feed frames into one-minute candles, closed by heartbeats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import collector, frames
from wickline.operators.messages import encode_candles
from wickline.runtime import materialize, materialize_with_metrics, run_concurrently
from wickline.schemas import CANDLE_KEY, OHLCV
from wickline.sources.topics import FolderTopic, Topic
from wickline.streaming.job import StreamJob, materialize_with_stats


def publish_emissions(
    emissions_df: DataFrame,
    topic: Topic,
    source: str,
    publisher: str,
    batch_id: int | None = None,
    small: bool = False,
) -> DataFrame:
    """Publish emitted candles to a topic, ordered by flush, symbol and interval start, and return the messages."""
    records_df = collector.to_candle_records(emissions_df, source)
    messages_df = encode_candles(
        records_df, "flush_seq", "interval_start", "emitted_at AS appended_at"
    )
    return topic.publish(
        messages_df, ["flush_seq", "key", "interval_start"], publisher, batch_id, small
    )


class _FrameJob(StreamJob):
    """Base job that quarantines invalid frames and keeps open candles as state between micro-batches."""

    def __init__(
        self, spark: SparkSession, output_dir: str, symbols: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, output_dir)
        self.symbols = symbols
        self.quarantine = self._output("frame_quarantine", frames.QUARANTINE_SCHEMA)
        self.open_candles = self._state("open_candles", collector.EVENT_SCHEMA)

    def _events(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, bool]:
        """Return the union of the batch's events and the previous state, and whether the result is small."""
        decoded_df = frames.clear_valid_payloads(frames.decode_frames(batch_df))
        decoded_df, frame_stats = materialize_with_metrics(
            decoded_df, rejects="count(reason)"
        )
        state_df = self.open_candles.read(before=batch_id)
        tasks = [
            lambda: materialize_with_stats(
                collector.extract_events(decoded_df, self.symbols).unionByName(state_df)
            )
        ]
        if frame_stats["rejects"]:
            tasks.append(
                lambda: self.quarantine.append(
                    frames.extract_rejects(decoded_df), batch_id
                )
            )
        events_df, event_stats = run_concurrently(self.spark, *tasks)[0]
        return events_df, event_stats["small"]


class Collector(_FrameJob):
    """Publishes a candle whenever a heartbeat flushes it. A late trade produces a new version of the candle."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        topic: Topic | None = None,
        symbols: Sequence[str] = (),
        source: str = collector.SOURCE_LABEL,
    ) -> None:
        super().__init__(spark, output_dir, symbols)
        self.topic = topic or FolderTopic.within(output_dir)
        self.source = source
        self.emissions = self._output("emitted_candles", collector.EMISSION_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        flushed_df, stats = materialize_with_stats(
            collector.flush_candles(*self._events(batch_df, batch_id)),
            emitted="count(flush_seq)",
        )
        emissions_df = collector.select_emissions(flushed_df)
        publisher = f"collector in {self.output_dir}"
        tasks = [
            lambda: self.open_candles.replace(
                collector.select_open_candles(flushed_df), batch_id
            )
        ]
        if stats["emitted"]:
            tasks += [
                lambda: publish_emissions(
                    emissions_df,
                    self.topic,
                    self.source,
                    publisher,
                    batch_id,
                    stats["small"],
                ),
                lambda: self.emissions.append(emissions_df, batch_id),
            ]
        run_concurrently(self.spark, *tasks)


class FinalCandleCollector(_FrameJob):
    """Appends each candle once, when its minute closes, and drops late-arriving trades."""

    def __init__(
        self, spark: SparkSession, output_dir: str, symbols: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, output_dir, symbols)
        self.candles = self._output(
            "closed_candles", collector.CONNECTION_CANDLE_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        merged_df = materialize(
            collector.finalize_candles(*self._events(batch_df, batch_id))
        )
        closed_df = merged_df.filter("closed").select(
            "conn_id", *CANDLE_KEY, *OHLCV, "trade_count"
        )
        run_concurrently(
            self.spark,
            lambda: self.candles.append(closed_df, batch_id),
            lambda: self.open_candles.replace(
                merged_df.filter("NOT closed").drop("closed"), batch_id
            ),
        )
