"""Small synthetic market datasets for tests, with deliberate edge cases."""

import json
import math
import random
from datetime import datetime, timedelta, timezone

from wickline.schemas import FEATURES

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
FIRST_MINUTE = int(START.timestamp())


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_trade(symbol: str, seconds: float, price: float, size: float = 1) -> dict:
    return {
        "product_id": symbol,
        "time": timestamp_at(seconds).isoformat(),
        "price": str(price),
        "size": str(size),
    }


def make_trade_frame(*trades: dict) -> str:
    return json.dumps({"channel": "market_trades", "events": [{"trades": trades}]})


def make_heartbeat_frame(seconds: float) -> str:
    current_time = f"{timestamp_at(seconds):%Y-%m-%d %H:%M:%S.%f} +0000 UTC"
    return json.dumps(
        {"channel": "heartbeats", "events": [{"current_time": current_time}]}
    )


def frames(*values: str | None) -> list[dict]:
    """Wrap the values as frames from a single connection, with sequence numbers starting at 1."""
    return [
        {"seq": seq, "conn_id": 1, "received_at": timestamp_at(seq), "value": value}
        for seq, value in enumerate(values, 1)
    ]


def generate_out_of_order_feed(seed: int, length: int = 900) -> list[dict]:
    """Generate frames with heartbeats that stall, regress and jump ahead, plus late and future-dated trades."""
    rng, seq, rows = random.Random(seed), -40, []
    for now in range(0, length * 4, 4):
        seq += rng.choice([1, 1, 1, 2, 900])
        conn_id = rng.choice([1, 1, 1, 2, 3])
        event_time = (
            now
            + rng.choice([0] * 8 + [-70, -400, -3_000, 90, 700])
            + (10**8 if rng.random() < 0.004 else 0)
        )
        if conn_id != 3 and rng.random() < 0.3 and not 1_000 < now < 1_500:
            value = make_heartbeat_frame(event_time)
        else:
            trades = [
                make_trade(rng.choice("AAB"), event_time, rng.randint(1, 99))
                for _ in range(rng.randint(1, 3))
            ]
            value = make_trade_frame(*trades)
        rows.append(
            {
                "seq": seq,
                "conn_id": conn_id,
                "received_at": timestamp_at(now - now % 7),
                "value": value,
            }
        )
    return rows


def make_candle(
    symbol: str, minute: int, close: float | None, version: int = 0, **fields: object
) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    key = {"symbol": symbol, "interval_start": FIRST_MINUTE + 60 * minute}
    emitted_at = timestamp_at(60 * minute + 60 + version).isoformat()
    return {
        "timestamp": emitted_at,
        **key,
        **prices,
        "volume": 1.0 + minute % 7,
        "granularity": "1m",
        **fields,
    }


def with_sequence_numbers(candles: list[dict]) -> list[dict]:
    return [{"seq": seq, **row} for seq, row in enumerate(candles)]


def generate_random_walk(
    symbol: str, length: int, seed: int, step_minutes: int = 1
) -> list[dict]:
    """Generate random-walk candles whose volatility drifts slowly enough to be forecast."""
    rng, price, rows = random.Random(seed), 100.0, []
    for index in range(length):
        price *= math.exp(rng.gauss(0, 0.014 + 0.011 * math.sin(index / 90 + seed)))
        rows.append(make_candle(symbol, index * step_minutes, price))
    return rows


def make_stump_models(*symbols: str) -> dict[str, list[dict]]:
    """Build a model shared by all ``symbols``, with one decision stump per feature."""
    nodes = []
    for tree_id, (feature, threshold) in enumerate(
        zip(FEATURES, (0.02, 0.02, 0.02, 0.021, 0.019, 4.1, 0.0, 0.0))
    ):
        root_id = 3 * tree_id
        ids = {"model_id": 1, "tree_id": tree_id}
        children = {"left_id": root_id + 1, "right_id": root_id + 2}
        nodes += [
            {
                "node_id": root_id,
                **ids,
                "feature": feature,
                "threshold": threshold,
                **children,
            },
            {"node_id": root_id + 1, **ids, "leaf_value": -0.0003 * 1.4**tree_id},
            {"node_id": root_id + 2, **ids, "leaf_value": 0.0003 * 1.4**tree_id},
        ]
    routes = [
        {"symbol": symbol, "model_id": 1, "base_score": 0.015, "split_op": "<"}
        for symbol in symbols
    ]
    return {"model_routes": routes, "model_nodes": nodes}


def generate_edge_case_topic(seed: int) -> dict[str, list[dict]]:
    """Generate scorer input with revisions, ties, very late candles, a burst, excess history and a fully malformed delivery."""
    rng = random.Random(seed)

    def make_random_candle(symbol: str, minute: int) -> dict:
        close = (
            rng.choice([None, 0.0, -5.0, math.nan])
            if rng.random() < 0.02
            else rng.uniform(98, 103)
        )
        overrides = (
            {"timestamp": rng.choice([None, "", "n/a"])} if rng.random() < 0.05 else {}
        )
        return make_candle(symbol, minute, close, rng.randint(0, 2), **overrides)

    history = [
        make_random_candle(symbol, minute)
        for symbol, length in (("A", 260), ("B", 30))
        for minute in range(length)
    ]
    latest_minute = {"A": 260, "B": 30, "Ç": 0}
    elapsed_seconds = 0
    messages = []
    for offset in range(1_500):
        symbol = rng.choice("AAAABÇ") if offset > 3 else "B"
        latest_minute[symbol] += rng.random() < 0.8
        minute = latest_minute[symbol] - rng.choice(
            [0] * 12 + [1, 3, 100, 150, 179, 180, 181, 240]
        )
        elapsed_seconds += (
            0 if 600 < offset < 800 else rng.choice([0, 20, 60, 60, 30_000])
        )
        delivery = 4 if 900 <= offset < 905 else (2, 3, 7)[min(offset // 450, 2)]
        value = (
            b"{cut"
            if delivery == 4
            else json.dumps(make_random_candle(symbol, minute)).encode()
        )
        appended_at = timestamp_at(elapsed_seconds - rng.choice([0] * 9 + [120]))
        messages.append(
            {
                "msg_offset": offset,
                "delivery": delivery,
                "appended_at": appended_at,
                "value": value,
            }
        )
    return {
        "candle_messages": messages,
        "candle_history": [*history, {}],
        **make_stump_models("A", "Ç"),
    }


def generate_multiweek_topic(seed: int) -> dict[str, list[dict]]:
    """Generate several weeks of scorer input with nulls, duplicate messages and an out-of-order pattern per symbol.

    A has occasional revisions at the history and feature lookback boundaries. B starts with a far-future candle,
    which makes all its other candles late. C periodically sends a burst of candles that exceeds the history limit.
    """
    rng, messages = random.Random(seed), []
    for step in range(700):
        candle_keys = [("A", step), ("B", step or 10**7), ("C", step)]
        if rng.random() < 0.08:
            candle_keys += [
                ("A", step - rng.choice([1, 65, 66, 67, 115, 179, 180, 181, 182])),
                (None, step),
            ]
        if step % 150 == 149:
            candle_keys += [("C", minute) for minute in range(step - 230, step + 20)]
        for symbol, minute in candle_keys:
            null_fields = (
                {rng.choice(["timestamp", "volume", "interval_start"]): None}
                if rng.random() < 0.02
                else {}
            )
            value = json.dumps(
                make_candle(symbol, minute, rng.uniform(98, 103), rng.randint(0, 2))
                | null_fields
            ).encode()
            message = {
                "msg_offset": len(messages),
                "delivery": 0,
                "appended_at": timestamp_at(1_800 * step),
                "value": value,
            }
            messages += [message] * rng.choice([1] * 9 + [2])
    return {"candle_messages": messages, **make_stump_models("A", "B", "C")}
