"""Tests for frame decoding and one-minute candle closing. All frames, including malformed ones, are synthetic."""

import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.markets import (
    FIRST_MINUTE,
    timestamp_at,
    generate_out_of_order_feed,
    frames,
    make_heartbeat_frame,
    make_trade,
    make_trade_frame,
)
from tests.support import assert_same_rows, run_duckdb_query, collect_rows, write_tables
from wickline.plans import feed, feed_sql, live, replays
from wickline.schemas import OHLCV
from wickline.sources.tables import read_table
from wickline.streaming.job import TRIGGER_AVAILABLE_NOW

SHORT_FEED = frames(
    make_trade_frame(make_trade("AAA", 5, 100), make_trade("AAA", 40, 103, 2)),
    make_trade_frame(
        make_trade("AAA", 20, 99, 0.5), make_trade("BBB", 59.999999, 10, 4)
    ),
    make_heartbeat_frame(59.9),
    make_trade_frame(make_trade("AAA", 60, 101)),
    make_heartbeat_frame(60),
    make_trade_frame(make_trade("AAA", 50, 90, 0.25)),
    '{"channel":"other"}',
    "{bad",
    make_heartbeat_frame(30),
    make_heartbeat_frame(120.25),
    make_trade_frame(make_trade("AAA", 121, 7)),
)


@pytest.fixture(scope="module")
def erratic_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("erratic"),
        feed_frames=generate_out_of_order_feed(seed=1),
    )


def read_published_messages(output_dir):
    """Read the messages from a file-based topic in publish order."""
    files = sorted(
        Path(output_dir).glob("candle_messages.parquet/batch_id=*/*.parquet")
    )
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def test_heartbeats_close_candles_and_late_trades_emit_revisions(spark, tmp_path):
    emitted_df = feed.collect_candles(
        spark, write_tables(tmp_path / "in", feed_frames=SHORT_FEED), str(tmp_path)
    )

    assert sorted(
        tuple(row) for row in emitted_df.drop("conn_id", "emitted_at").collect()
    ) == [
        (5, "AAA", FIRST_MINUTE, 100, 103, 99, 99, 3.5),
        (5, "BBB", FIRST_MINUTE, 10, 10, 10, 10, 4),
        (10, "AAA", FIRST_MINUTE, 90, 90, 90, 90, 0.25),
        (10, "AAA", FIRST_MINUTE + 60, 101, 101, 101, 101, 1),
    ]
    messages = read_published_messages(tmp_path)
    assert [(row["key"], json.loads(row["value"])["open"]) for row in messages] == [
        (b"AAA", 100),
        (b"BBB", 10),
        (b"AAA", 90),
        (b"AAA", 101),
    ]
    assert json.loads(messages[0]["value"]) == {
        "timestamp": timestamp_at(5).isoformat(timespec="microseconds"),
        "symbol": "AAA",
        "interval_start": FIRST_MINUTE,
        **dict(zip(OHLCV, (100, 103, 99, 99, 3.5))),
        "source": "exchange-feed",
        "granularity": "1m",
    }
    assert [
        row.seq
        for row in read_table(spark, str(tmp_path), "frame_quarantine").collect()
    ] == [8]


def test_frame_validation_checks_schema_and_reports_first_error(spark, tmp_path):
    valid_trade = make_trade("A", 1, 2)
    valid_heartbeat = {"current_time": "2024-01-01 00:00:00 +0000"}

    def make_frame(channel, events):
        return json.dumps({"channel": channel, "events": events})

    malformed = [
        None,
        "",
        "null",
        "7",
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'channel': 'x'}",
        '{"a":1,}',
    ]
    invalid_events = (
        {},
        "",
        3,
        [None],
        [1],
        [[]],
        [{"trades": {}}],
        [{"trades": [None]}],
    )
    malformed += [make_frame("market_trades", events) for events in invalid_events]
    malformed += [
        make_frame("market_trades", [{"trades": [valid_trade]}]) + suffix
        for suffix in ('],"x":[1', '],"closed":true} junk')
    ]
    expected_errors = dict.fromkeys(malformed, ("malformed", 0)) | {
        make_frame(
            "market_trades",
            [{"trades": [valid_trade, {}, valid_trade]}, {"trades": [valid_trade]}],
        ): ("bad_trade", 3),
        make_frame(
            "market_trades", [{"trades": [valid_trade | {"price": math.nan}]}]
        ): ("bad_trade", 1),
        make_frame("market_trades", [{"trades": [valid_trade | {"size": True}]}]): (
            "bad_trade",
            1,
        ),
        make_frame(
            "heartbeats",
            [{"current_time": ""}, {"current_time": "unset"}, valid_heartbeat],
        ): ("bad_heartbeat", 0),
        make_frame(
            "heartbeats", [{}, valid_heartbeat, {"current_time": "unset"}]
        ).replace("heart", r"\u0068eart"): None,
        make_frame("heartbeats", [{"current_time": None}]): None,
        make_frame("Market_Trades", [{"trades": [{}]}]): None,
        make_frame(
            "market_trades",
            [
                {"trades": None},
                {},
                {"trades": [valid_trade | {"price": -1e-3, "size": 0}]},
            ],
        ): None,
        make_frame("market_trades", None): None,
        ' {"fault": "x", "closed": false} \n': None,
    }
    data_dir = write_tables(tmp_path, feed_frames=frames(*expected_errors))

    actual_errors = {
        row.value: (row.reason, row.trades_lost)
        for row in feed.frame_quarantine(spark, data_dir).collect()
    }
    assert actual_errors == {
        value: error for value, error in expected_errors.items() if error
    }
    trades_df = feed.frame_trades(spark, data_dir).select(
        "event_pos", "trade_pos", "price", "size"
    )
    assert sorted(map(tuple, trades_df.collect())) == [(0, 0, 2, 1), (2, 0, -0.001, 0)]
    assert [
        row["clock"] for row in collect_rows(feed.heartbeat_clock(spark, data_dir))
    ] == [timestamp_at(0)]


@pytest.mark.parametrize("block_frames", [16, 3_000, 10**9])
def test_out_of_order_feed_flushes_same_candles_for_any_block_size(
    spark, erratic_tables, monkeypatch, block_frames
):
    monkeypatch.setattr("wickline.operators.collector.BLOCK_FRAMES", block_frames)
    assert_same_rows(
        feed.collect_candles(spark, erratic_tables),
        run_duckdb_query(erratic_tables, feed_sql.COLLECTED_CANDLES),
    )


def test_emitted_and_unflushed_volume_sum_to_total_trade_volume(spark, erratic_tables):
    unflushed_df = feed.unflushed_candles(spark, erratic_tables)
    emitted_candles, trades = (
        run_duckdb_query(erratic_tables, sql)
        for sql in (feed_sql.COLLECTED_CANDLES, feed_sql.FRAME_TRADES)
    )
    assert sum(
        row["volume"]
        for row in collect_rows(unflushed_df) + collect_rows(emitted_candles)
    ) == sum(trades["size"].to_pylist())


def test_streaming_collector_publishes_once_and_keeps_only_open_candles_in_state(
    spark, erratic_tables, tmp_path
):
    expected = run_duckdb_query(erratic_tables, feed_sql.COLLECTED_CANDLES)
    assert_same_rows(
        replays.collect_candles_stream(spark, erratic_tables, str(tmp_path), batches=5),
        expected,
    )

    assert [row["msg_offset"] for row in read_published_messages(tmp_path)] == list(
        range(len(expected))
    )
    assert [row["flush_seq"] for row in read_published_messages(tmp_path)] == sorted(
        expected["flush_seq"].to_pylist()
    )
    expected_state = run_duckdb_query(erratic_tables, feed_sql.UNFLUSHED_CANDLES)
    assert_same_rows(
        read_table(spark, f"{tmp_path}/state", "open_candles").select(
            expected_state.column_names
        ),
        expected_state,
    )


def test_closed_candles_never_reopen(spark, erratic_tables):
    actual = replays.stream_closed_candles(spark, erratic_tables, batches=4)
    assert_same_rows(actual, run_duckdb_query(erratic_tables, feed_sql.CLOSED_CANDLES))


def test_collector_service_ingests_new_files_and_filters_by_symbol(spark, tmp_path):
    landing_dir = tmp_path / "in" / "feed_frames.parquet"
    landing_dir.mkdir(parents=True)
    for index, batch in enumerate((SHORT_FEED[:4], SHORT_FEED[4:])):
        frames_dir = write_tables(tmp_path / str(index), feed_frames=batch)
        pq.write_table(
            pq.read_table(f"{frames_dir}/feed_frames.parquet"),
            landing_dir / f"{index}.parquet",
        )
        settings = {
            "symbols": ["BBB"],
            "source": "it's",
            "trigger": TRIGGER_AVAILABLE_NOW,
        }
        live.run_collector(spark, str(landing_dir.parent), str(tmp_path), **settings)
    assert [
        (row["key"], json.loads(row["value"])["source"])
        for row in read_published_messages(tmp_path)
    ] == [(b"BBB", "it's")]
