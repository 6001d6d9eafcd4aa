"""Jobs that process the candle archive and the candle topic.

A candle's current version is the one with the greatest timestamp string, with ties broken by latest arrival.
"""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import candles, messages
from wickline.runtime import repartition_small_scan, create_scratch_folder
from wickline.schemas import CANDLE_COLUMNS
from wickline.sources.sinks import publish
from wickline.sources.tables import read_history, read_table
from wickline.sources.topics import DEFAULT_TOPIC, resolve_topic


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(
        repartition_small_scan(read_table(spark, data_dir, "candle_messages"))
    )


def publish_candle_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    brokers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    partitions: int = 1,
) -> DataFrame:
    """Republish every archived version as a keyed JSON message, in ascending interval order per symbol.

    Messages go to ``topic`` if ``brokers`` is set, otherwise to the file-based topic ``candle_messages``. Returns the
    published keys and values as strings; ``position`` is the message's sequence number within its symbol.
    """
    destination = resolve_topic(
        brokers, topic, output_dir or create_scratch_folder(spark), partitions
    )
    encoded = messages.encode_archive(read_table(spark, data_dir, "candles"))
    published = destination.publish(
        encoded, ["position", "key"], publisher=f"archive of {data_dir}"
    )
    return published.selectExpr(
        "seq",
        "position",
        "string(key) AS message_key",
        "string(value) AS message_value",
    )


def decode_candle_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into typed candles, keeping all versions and duplicates. Mistyped fields become null."""
    return messages.extract_candles(_read_decoded_messages(spark, data_dir), "delivery")


def candle_message_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write topic messages that cannot be decoded into candles to ``message_rejects``, with the rejection reason."""
    return publish(
        messages.extract_rejects(_read_decoded_messages(spark, data_dir), "delivery"),
        output_dir,
        "message_rejects",
    )


def latest_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the archive to each candle's current version and ``copies`` count, and write ``latest_candles``."""
    latest = candles.get_latest_versions(
        read_table(spark, data_dir, "candles"), copies="count(*)"
    )
    return publish(latest.drop("seq"), output_dir, "latest_candles")


def upsert_candle_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = candles.HISTORY_DEPTH,
) -> DataFrame:
    """Upsert a message backlog into the scorer's history, keeping the latest ``depth`` candles per symbol.

    The result is written as a new version of ``candle_history``; the previous version remains readable.
    """
    merged = candles.merge_into_history(
        read_history(spark, data_dir), decode_candle_messages(spark, data_dir)
    )
    return publish(
        candles.get_history_tail(merged.select(*CANDLE_COLUMNS), depth),
        output_dir,
        "candle_history",
    )


def rebuild_history_tail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = candles.HISTORY_DEPTH,
) -> DataFrame:
    """Rebuild a lost scorer history from the archive, and write it as ``candle_history``."""
    return publish(
        candles.get_archive_tail(read_table(spark, data_dir, "candles"), depth),
        output_dir,
        "candle_history",
    )


def repair_candle_fragments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-trade fragments back into the full candles they overwrote, and write ``repaired_candles``."""
    return publish(
        candles.repair_fragments(read_table(spark, data_dir, "candles")),
        output_dir,
        "repaired_candles",
    )


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current one-minute candles to five-minute, hourly and daily candles."""
    archive = read_table(spark, data_dir, "candles").drop("source", "granularity")
    return candles.roll_up(candles.get_latest_versions(archive))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing minutes per symbol. Gaps make row-based feature windows span more time."""
    return candles.find_gaps(read_table(spark, data_dir, "candles"))


def candle_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive before scoring: count invalid keys, timestamps and prices and revised candles per symbol."""
    return candles.check_quality(read_table(spark, data_dir, "candles"))
