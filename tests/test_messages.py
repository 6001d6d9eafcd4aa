"""Tests for publishing and decoding candle messages. The malformed messages are synthetic."""

import json
import math
from collections import Counter
from operator import itemgetter

from tests.brute_force import finite_or_none
from tests.support import collect_rows, read_parquet_rows, write_tables
from wickline.plans import candles
from wickline.schemas import CANDLE_COLUMNS, OHLCV


def test_published_messages_round_trip_in_position_order(spark, rough_tables, tmp_path):
    published_by_seq = {
        row["seq"]: row
        for row in collect_rows(
            candles.publish_candle_messages(spark, rough_tables, str(tmp_path))
        )
    }

    archive = [
        row | {name: finite_or_none(row[name]) for name in OHLCV}
        for row in read_parquet_rows(rough_tables, "candles")
        if None not in (row["symbol"], row["interval_start"])
    ]
    archive.sort(key=lambda row: (row["symbol"], row["interval_start"], row["seq"]))
    positions = Counter()
    assert len(published_by_seq) == len(archive)
    for row in archive:
        positions[row["symbol"]] += 1
        message = published_by_seq[row["seq"]]
        assert (message["message_key"], message["position"]) == (
            row["symbol"],
            positions[row["symbol"]],
        )
        fields = {name: row[name] for name in CANDLE_COLUMNS if row[name] is not None}
        assert json.loads(message["message_value"]) == fields

    decoded = collect_rows(
        candles.decode_candle_messages(spark, str(tmp_path)).orderBy(
            "symbol", "msg_offset"
        )
    )
    assert sorted(row["msg_offset"] for row in decoded) == list(range(len(archive)))
    fields = itemgetter(*CANDLE_COLUMNS)
    assert list(map(fields, decoded)) == list(map(fields, archive))


def test_decoding_nulls_invalid_fields_and_rejects_invalid_keys_or_json(
    spark, tmp_path
):
    def make_message(fields):
        return b'{"symbol": "A", "interval_start": 60, %s}' % fields

    valid = make_message(b'"a": 1')
    invalid_numbers = (
        b'"1.5"',
        b'"NaN"',
        b'"-Infinity"',
        rb'"N\u0061N"',
        b'""',
        b"true",
        b"[1]",
    )
    invalid_integers = (b'"60"', b"60.0", b"null", b"9" * 20)
    expected_closes = {
        make_message(b'"close": 1, "meta": {"close": 2}'): 1.0,
        make_message(b'"close": -Infinity, "open": "NaN"'): -math.inf,
        make_message(b'"close": 2.5, "source": "\\"close\\": \\"NaN\\""'): 2.5,
        **dict.fromkeys(make_message(b'"close": ' + text) for text in invalid_numbers),
        make_message(b'"Close": 1'): None,
        make_message(rb'"c\u006Cose": "NaN"'): None,
        make_message(rb'"close": 3, "source": "+INF \\"'): 3.0,
    }
    malformed = [
        None,
        b"",
        b"ping",
        b"[1]",
        b"[%s]" % valid,
        valid + b"}",
        valid[:-1],
        make_message(b'"close": +INF'),
    ]
    malformed += [
        valid + suffix
        for suffix in (
            b'],"x":[1',
            b'],"closed":true} junk',
            b",{}",
            b",{}]} junk",
            b',{"x":[1',
        )
    ]
    expected_reasons = {
        **dict.fromkeys(
            [
                *malformed,
                make_message(b'"source": "\xff"'),
                make_message(b'"close": 1.'),
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [b"{}", b'{"symbol": null, "interval_start": 60}'], "no_symbol"
        ),
        **{
            b'{"symbol": "A", "interval_start": %s}' % text: "no_interval_start"
            for text in invalid_integers
        },
    }
    payloads = [*expected_closes, *expected_reasons]
    messages = [
        {"msg_offset": offset, "value": payload}
        for offset, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, candle_messages=messages)

    decoded = candles.decode_candle_messages(spark, data_dir).collect()
    assert {payloads[row.msg_offset]: row.close for row in decoded} == expected_closes
    assert {
        row["value"]: row["reason"]
        for row in collect_rows(candles.candle_message_rejects(spark, data_dir))
    } == expected_reasons
