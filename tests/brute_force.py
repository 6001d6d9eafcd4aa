"""Brute-force Python reference implementations of the scoring rules, for jobs that cannot be expressed in SQL."""

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import groupby

import numpy as np

from tests.support import run_duckdb_query, read_parquet_rows
from wickline.plans.candles_sql import DECODED_CTE
from wickline.schemas import FEATURES, FORECAST


def finite_or_none(value: float | None) -> float | None:
    return value if value is not None and math.isfinite(value) else None


def compute_latest_features(candles: list[dict]) -> dict:
    """Compute the features for the last candle in a series."""
    closes = [None] * 70 + [finite_or_none(candle["close"]) for candle in candles[-70:]]
    volumes = [
        volume
        for candle in candles[-5:]
        if (volume := finite_or_none(candle["volume"])) is not None
    ]
    returns = [
        (
            math.log(close / prev_close)
            if close and prev_close and close / prev_close > 0
            else None
        )
        for prev_close, close in zip(closes, closes[1:])
    ]

    def volatility(periods: int, lag: int = 0) -> float | None:
        window = [
            value
            for value in returns[len(returns) - lag - periods : len(returns) - lag]
            if value is not None
        ]
        return float(np.std(window, ddof=1)) if len(window) > 1 else None

    def rate_of_change(periods: int) -> float | None:
        prev_close = closes[-1 - periods]
        return (
            (closes[-1] - prev_close) / prev_close
            if prev_close and closes[-1] is not None
            else None
        )

    return {
        "close": closes[-1],
        "volume": finite_or_none(candles[-1]["volume"]),
        "log_return": returns[-1],
        "realized_vol_5": volatility(5),
        "realized_vol_22": volatility(22),
        "realized_vol_60": volatility(60),
        "lag_1_vol": volatility(60, 1),
        "lag_5_vol": volatility(60, 5),
        "volume_rolling_mean": sum(volumes) / len(volumes) if volumes else None,
        "roc_5": rate_of_change(5),
        "roc_22": rate_of_change(22),
    }


def classify_risk(forecast: float | None) -> str | None:
    if forecast is None:
        return None
    return "HIGH" if forecast > 0.02 else "MEDIUM" if forecast > 0.01 else "LOW"


class ReferenceTreeScorer:
    """Scores one row at a time by traversing each tree by node id."""

    def __init__(self, routes: list[dict], nodes: list[dict]) -> None:
        self.routes = {route["symbol"]: route for route in routes}
        self.models = defaultdict(lambda: defaultdict(dict))
        for node in nodes:
            self.models[node["model_id"]][node["tree_id"]][node["node_id"]] = node

    def forecast(self, symbol: str, features: dict) -> float | None:
        route = self.routes.get(symbol)
        if (
            route is None
            or not self.models[route["model_id"]]
            or any(features[name] is None for name in FEATURES)
        ):
            return None
        compare = {"<": operator.lt, "<=": operator.le}.get(route["split_op"])
        score = route["base_score"]
        for _, tree in sorted(self.models[route["model_id"]].items()):
            node = tree[min(tree)]
            while node["leaf_value"] is None:
                if (
                    compare is None
                    or node["feature"] not in FEATURES
                    or node["threshold"] is None
                ):
                    return None
                goes_left = compare(
                    np.float32(features[node["feature"]]), np.float32(node["threshold"])
                )
                child_id = node["left_id" if goes_left else "right_id"]
                if child_id not in tree or child_id <= node["node_id"]:
                    return None
                node = tree[child_id]
            score += node["leaf_value"]
        return None if math.isnan(score) else score


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        return datetime.fromisoformat(text or "")
    except ValueError:
        return None


def replay_predictions(
    data_dir: str, batch_key: Callable[[dict], int]
) -> Iterator[dict]:
    """Replay the messages in ``data_dir`` by batch and yield predictions, retaining 180 candles per symbol."""
    scorer = ReferenceTreeScorer(
        read_parquet_rows(data_dir, "model_routes"),
        read_parquet_rows(data_dir, "model_nodes"),
    )
    messages = run_duckdb_query(
        data_dir, f"WITH {DECODED_CTE} SELECT * FROM decoded ORDER BY msg_offset"
    ).to_pylist()
    history = defaultdict(dict)
    for candle in read_parquet_rows(data_dir, "candle_history"):
        if candle["symbol"] is not None and candle["interval_start"] is not None:
            history[candle["symbol"]][candle["interval_start"]] = candle

    def recency_key(candle: dict) -> tuple:
        return candle["timestamp"] is not None, candle["timestamp"] or ""

    for batch_id, batch_messages in groupby(sorted(messages, key=batch_key), batch_key):
        upserted_keys = set()
        for message in batch_messages:
            symbol_history, minute = (
                history[message["symbol"]],
                message["interval_start"],
            )
            symbol_history[minute] = max(
                message, symbol_history.get(minute, message), key=recency_key
            )
            upserted_keys.add((message["symbol"], minute))
        for symbol, minute in upserted_keys:
            candles = [
                history[symbol][start]
                for start in sorted(history[symbol])
                if start <= minute
            ]
            features = compute_latest_features(candles)
            forecast = scorer.forecast(symbol, features)
            yield features | {
                "batch": batch_id,
                "market_timestamp": _parse_timestamp(candles[-1]["timestamp"]),
                "symbol": symbol,
                "interval_start": minute,
                FORECAST: forecast,
                "current_volatility": features["realized_vol_60"],
                "rolling_volatility_5": features["realized_vol_5"],
                "rolling_volatility_22": features["realized_vol_22"],
                "roc": features["roc_5"],
                "risk_signal": classify_risk(forecast),
            }
        for symbol_history in history.values():
            for minute in sorted(symbol_history)[:-180]:
                del symbol_history[minute]
