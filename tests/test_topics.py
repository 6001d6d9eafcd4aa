"""Tests for candle topic offsets, subscriptions and backlogs."""

import logging
import shutil
from collections import Counter
from dataclasses import replace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from tests import markets
from tests.support import assert_same_rows, run_duckdb_query, collect_rows, write_tables
from wickline.plans import (
    candles,
    candles_sql,
    features_sql,
    feed,
    forecasts_sql,
    live,
    replays,
)
from wickline.schemas import CANDLE_KEY, FORECAST, MESSAGE_SCHEMA, TABLE_SCHEMAS
from wickline.sources.tables import read_table
from wickline.sources.topics import FolderTopic, KafkaTopic
from wickline.streaming.job import TRIGGER_AVAILABLE_NOW

KAFKA_RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
KAFKA_OPTIONS = {"kafka.bootstrap.servers": "one:9092,two:9092"}


def make_numbered_messages(spark, start, end):
    return spark.range(start, end).selectExpr(
        "id", "binary(string(id % 7)) AS key", "binary(string(id)) AS value"
    )


@pytest.mark.parametrize("one_task_messages", [0, 1_000])
def test_offsets_are_contiguous_across_publishers(
    spark, tmp_path, monkeypatch, one_task_messages
):
    monkeypatch.setattr("wickline.sources.topics.ONE_TASK_MESSAGES", one_task_messages)
    for partitions, publisher, start, end in [
        (3, "a", 0, 40),
        (1, "b", 40, 90),
        (9, "a", 0, 40),
        (3, "b", 0, 0),
    ]:
        FolderTopic.within(str(tmp_path), partitions).publish(
            make_numbered_messages(spark, start, end), ["id"], publisher
        )
    topic = FolderTopic.within(str(tmp_path))
    for _ in range(2):
        topic.publish(make_numbered_messages(spark, 90, 100), ["id"], "a", sequence=0)

    stored = sorted(collect_rows(topic.read(spark)), key=lambda row: int(row["value"]))
    assert [int(row["value"]) for row in stored] == list(range(100))
    assert len({row["msg_offset"] for row in stored}) == 100
    assert len({(row["key"], row["topic_partition"]) for row in stored}) == 7
    end_offsets = Counter()
    for row in stored:
        assert (
            row["topic_offset"]
            == end_offsets[row["topic_partition"]]
            == row["msg_offset"] // 3
        )
        end_offsets[row["topic_partition"]] += 1
    assert len(end_offsets) > 1


@pytest.mark.parametrize("first", [0, 7, 9, 10, 99, 190, 909])
def test_consumer_receives_exactly_the_messages_published_after_subscribing(
    spark, tmp_path, first
):
    topic = FolderTopic.within(str(tmp_path), 3)
    consumer_dir = f"{tmp_path}/consumer"
    received = []
    topic.publish(make_numbered_messages(spark, 0, first), ["id"])
    topic.subscribe(spark, consumer_dir)
    topic.publish(make_numbered_messages(spark, first, 2_000), ["id"])

    writer = topic.subscribe(spark, consumer_dir).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(lambda batch, _: received.extend(batch.collect()))
    writer.start(checkpointLocation=f"{consumer_dir}/progress").awaitTermination()
    assert sorted(int(row.value) for row in received) == list(range(first, 2_000))


def test_end_offsets_and_deduplication_do_not_depend_on_metadata_files(
    spark, tmp_path, monkeypatch
):
    for publisher, start, end in [("a", 0, 40), ("b", 40, 41)]:
        FolderTopic(f"{tmp_path}/topic", 3).publish(
            make_numbered_messages(spark, start, end), ["id"], publisher
        )
    shutil.copytree(
        tmp_path / "topic", tmp_path / "rows", ignore=shutil.ignore_patterns("_*", ".*")
    )
    topic = FolderTopic(f"{tmp_path}/rows")
    topic.publish(make_numbered_messages(spark, 41, 42), ["id"], "b")
    monkeypatch.setattr("wickline.sources.topics.RECENT_PUBLICATIONS", 1)
    for publisher, start, end in [("b", 42, 60), ("a", 0, 40)]:
        assert (
            topic.publish(
                make_numbered_messages(spark, start, end), ["id"], publisher
            ).count()
            == end - start
        )

    single_batch = FolderTopic(f"{tmp_path}/at_once", 3).publish(
        make_numbered_messages(spark, 0, 60), ["id"]
    )
    assert_same_rows(topic.read(spark).drop("batch_id"), single_batch.drop("id"))


def test_scorer_started_after_collector_scores_full_archive(spark, tables, tmp_path):
    for publisher in (feed.collect_candles, candles.publish_candle_messages):
        publisher(spark, tables, str(tmp_path))
        live.run_scorer(
            spark,
            str(tmp_path),
            str(tmp_path),
            model_dir=tables,
            trigger=TRIGGER_AVAILABLE_NOW,
        )
    expected_keys = run_duckdb_query(tables, candles_sql.LATEST_CANDLES).select(
        CANDLE_KEY
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "predictions").select(*CANDLE_KEY),
        expected_keys,
    )

    published_paths = sorted(tmp_path.glob("candle_messages.parquet/*"))
    feed.collect_candles(spark, tables, str(tmp_path))
    assert sorted(tmp_path.glob("candle_messages.parquet/*")) == published_paths


def test_archive_replay_through_non_empty_topic_matches_backfill(
    spark, tables, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "wickline")
    actual = replays.replay_archive_through_topic(spark, tables, str(tmp_path))

    expected_sql = f"""SELECT symbol, interval_start, close, realized_vol_60 AS current_volatility, {FORECAST}, risk_signal
        FROM ({features_sql.CANDLE_FEATURES}) JOIN ({forecasts_sql.FORECASTS}) USING (symbol, interval_start)"""
    assert_same_rows(
        actual.drop("topic_partition", "topic_offset"),
        run_duckdb_query(tables, expected_sql),
    )
    offsets = (
        actual.orderBy(*CANDLE_KEY)
        .select("symbol", "topic_partition", "topic_offset")
        .collect()
    )
    assert offsets == sorted(offsets) and len({row[1:] for row in offsets}) == len(
        offsets
    )
    assert {row.topic_partition for row in offsets} == {0, 1, 2, 3}
    reports = [
        record.message for record in caplog.records if "mean latency" in record.message
    ]
    assert len(reports) == 3 and all(report.count("\n") == 5 for report in reports)


def test_backlog_drains_in_order_in_bounded_batches(spark, tmp_path):
    archive = markets.with_sequence_numbers(
        markets.generate_random_walk("A", 100, seed=1)
    )
    data_dir = write_tables(
        tmp_path / "in", candles=archive, **markets.make_stump_models("A")
    )
    messages = candles.publish_candle_messages(spark, data_dir)
    topic = replace(FolderTopic.within(str(tmp_path)), segment_messages=9)
    topic.publish(
        messages.selectExpr(
            "seq", "binary(message_key) AS key", "binary(message_value) AS value"
        ),
        ["seq"],
    )

    settings = {
        "model_dir": data_dir,
        "from_start": True,
        "trigger": TRIGGER_AVAILABLE_NOW,
    }
    live.run_scorer(spark, str(tmp_path), str(tmp_path), max_files=4, **settings)
    scored = (
        read_table(spark, str(tmp_path), "predictions")
        .orderBy("interval_start")
        .collect()
    )
    assert [row.batch_id for row in scored] == [i // 36 for i in range(100)]


def test_hot_key_is_published_to_kafka_in_ordered_batches(spark, tmp_path, monkeypatch):
    writes = []
    monkeypatch.setattr("wickline.sources.topics.SEGMENT_MESSAGES", 4)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda self, **options: writes.append((self._df.collect(), options)),
    )
    data_dir = write_tables(
        tmp_path,
        candles=markets.with_sequence_numbers(
            markets.generate_random_walk("A", 10, seed=1)[::-1]
        ),
    )
    published = candles.publish_candle_messages(
        spark, data_dir, brokers="one:9092,two:9092", topic="bars"
    )

    assert [(len(rows), options) for rows, options in writes] == [
        (count, {"format": "kafka", "topic": "bars", **KAFKA_OPTIONS})
        for count in (4, 4, 2)
    ]
    expected_values = [
        row.message_value for row in published.orderBy("position").collect()
    ]
    assert [row.value.decode() for rows, _ in writes for row in rows] == expected_values


def test_kafka_subscription_passes_options_to_connector():
    session = MagicMock()
    KafkaTopic("one:9092,two:9092", "bars").subscribe(session, "unused", max_segments=2)
    expected_options = {
        "subscribe": "bars",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "2000000",
    }
    session.readStream.load.assert_called_once_with(
        format="kafka", **expected_options, **KAFKA_OPTIONS
    )


def test_kafka_records_map_to_table_schemas_with_unique_sequence_numbers(spark):
    topic = KafkaTopic("one:9092", "raw")
    session = MagicMock()
    records = [
        (None, b"{}", "raw", partition, offset, None)
        for partition in range(3)
        for offset in range(3)
    ]
    session.readStream.load.return_value = spark.createDataFrame(
        records, KAFKA_RECORD_SCHEMA
    )

    assert topic.subscribe(session, "unused").schema == StructType.fromDDL(
        MESSAGE_SCHEMA
    )
    assert topic.frames(session).schema == StructType.fromDDL(
        TABLE_SCHEMAS["feed_frames"]
    )
    frame_keys = topic.frames(session).select("conn_id", "seq").collect()
    assert (
        frame_keys == sorted(frame_keys) and len({row.seq for row in frame_keys}) == 9
    )
