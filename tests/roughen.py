"""Build a copy of the input tables with synthetic data quality issues for testing."""

import math
import random
from operator import itemgetter
from pathlib import Path

from tests.support import read_parquet_rows, write_tables
from wickline.schemas import TABLE_SCHEMAS

# The columns that are never null.
_NON_NULL_COLUMNS = {
    "feed_frames": {"seq", "conn_id", "received_at"},
    "trades": {"seq", "received_at"},
    "candles": {"seq"},
    "candle_messages": {"msg_offset", "delivery", "appended_at"},
    "candle_history": {"symbol", "interval_start"},
    "model_nodes": {"node_id", "model_id", "tree_id"},
    "watchlist": {"headline"},
    "predictions": {"run_id", "batch_id", "symbol", "interval_start"},
    "batch_log": {"run_id", "batch_id", "timestamp", "runtime_seconds"},
}
# Columns set to the same value in a fraction of the rows to create a hot key.
_HOT_KEY_COLUMNS = {
    "feed_frames": ("conn_id",),
    "trades": ("product_id", "trade_id"),
    "candles": ("symbol", "interval_start"),
    "candle_messages": ("appended_at",),
}


def create_dirty_dataset(data_dir: str, folder: Path) -> str:
    """Copy a data directory in random row order, injecting nulls, non-finite numbers, hot keys and duplicates."""
    rng = random.Random(7)
    tables = {name: read_parquet_rows(data_dir, name) for name in TABLE_SCHEMAS}
    for name, non_null_columns in _NON_NULL_COLUMNS.items():
        corruption_rate, float_replacements = (
            (0.002, [None])
            if name == "model_nodes"
            else (0.01, [None, math.nan, math.inf, -math.inf, 0.0])
        )
        for row in tables[name]:
            for column, value in row.items():
                if column not in non_null_columns and rng.random() < corruption_rate:
                    use_float_replacement = (
                        isinstance(value, float) and column != "latency_seconds"
                    )
                    row[column] = (
                        rng.choice(float_replacements)
                        if use_float_replacement
                        else None
                    )
    for name, columns in _HOT_KEY_COLUMNS.items():
        hot_key_row = tables[name][len(tables[name]) // 2]
        for row in rng.sample(tables[name], len(tables[name]) // 4):
            row.update({column: hot_key_row[column] for column in columns})
    # Predictions that share a key must remain exact duplicates.
    prediction_key = itemgetter("run_id", "batch_id", "symbol", "interval_start")
    predictions_by_key = {prediction_key(row): row for row in tables["predictions"]}
    tables["predictions"] = [
        predictions_by_key[prediction_key(row)] for row in tables["predictions"]
    ]
    for name in ("watchlist", "predictions", "batch_metrics"):
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 10)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)
