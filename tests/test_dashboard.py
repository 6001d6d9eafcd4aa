"""Tests for the dashboard's output tables and its handling of missing input."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    read_parquet_rows,
    write_tables,
)
from wickline.plans import dashboard, dashboard_sql
from wickline.schemas import FORECAST
from wickline.sources.tables import read_table

PANEL_QUERIES = {
    "volatility_series": dashboard_sql.COMPARISON_SERIES,
    "latency_series": dashboard_sql.LATENCY_SERIES,
    "system_series": dashboard_sql.SYSTEM_SERIES,
    "recent_predictions": dashboard_sql.RECENT_PREDICTIONS,
    "recent_metrics": dashboard_sql.RECENT_METRICS,
}


def make_forecast_row(timestamp, symbol, forecast):
    return {"prediction_timestamp": timestamp, "symbol": symbol, FORECAST: forecast}


def read_matrix_symbols(spark, folder):
    return {
        row.column_name: row.symbol
        for row in read_table(spark, str(folder), "forecast_matrix_columns").collect()
    }


def build_matrix_row(spark, folder, symbols):
    """Build a single-row forecast matrix, using each symbol's index as its forecast, and return the row."""
    rows = [
        {"run_id": 1, "batch_id": 1, "interval_start": 0}
        | make_forecast_row("2021-01-04 00:01:04", symbol, float(index))
        for index, symbol in enumerate(symbols)
    ]
    dashboard.volatility_pivot(
        spark, write_tables(folder, predictions=rows), str(folder)
    )
    (matrix_row,) = collect_rows(read_table(spark, str(folder), "forecast_matrix"))
    return matrix_row


def test_refresh_writes_every_panel(spark, tables, tmp_path):
    dashboard.dashboard_refresh(spark, tables, str(tmp_path))

    for name, sql in PANEL_QUERIES.items():
        assert_same_rows(
            read_table(spark, str(tmp_path), name), run_duckdb_query(tables, sql)
        )
    matrix = collect_rows(read_table(spark, str(tmp_path), "forecast_matrix"))
    rows_by_timestamp = {row.pop("prediction_timestamp"): row for row in matrix}
    symbol_by_column = read_matrix_symbols(spark, tmp_path)
    non_null_cells = [
        make_forecast_row(timestamp, symbol_by_column[column], forecast)
        for timestamp, row in rows_by_timestamp.items()
        for column, forecast in row.items()
        if forecast is not None
    ]
    assert_same_rows(
        non_null_cells, run_duckdb_query(tables, dashboard_sql.FORECAST_CELLS)
    )


def test_matrix_columns_map_to_symbols_despite_name_collisions(spark, tmp_path):
    symbols = ["", "A", "A ", "a", "a~2", "prediction_timestamp", "x.`y`"]
    assert list(build_matrix_row(spark, tmp_path, ["a"])) == [
        "prediction_timestamp",
        "a",
    ]
    row = build_matrix_row(spark, tmp_path, symbols)
    symbol_by_column = read_matrix_symbols(spark, tmp_path)

    assert [(symbol_by_column[name], row[name]) for name in list(row)[1:]] == list(
        zip(symbols, range(len(symbols)))
    )
    assert {symbol for name, symbol in symbol_by_column.items() if name != symbol} == {
        "a",
        "prediction_timestamp",
    }


def test_pivot_supports_thousands_of_symbols(spark, tmp_path):
    row = build_matrix_row(spark, tmp_path, [f"S{index:04d}" for index in range(2_001)])
    assert len(row) == 2_002 and row["S2000"] == 2_000


def test_only_table_with_truncated_file_is_treated_as_empty(
    spark, small_tables, tmp_path, caplog
):
    parquet_bytes = Path(small_tables, "predictions.parquet").read_bytes()
    (tmp_path / "predictions.parquet").mkdir()
    (tmp_path / "predictions.parquet" / "a.parquet").write_bytes(parquet_bytes)
    # Deliberately truncate the second file.
    (tmp_path / "predictions.parquet" / "b.parquet").write_bytes(
        parquet_bytes[: len(parquet_bytes) // 2]
    )
    shutil.copy(f"{small_tables}/batch_metrics.parquet", tmp_path)

    tiles_df = dashboard.dashboard_refresh(
        spark, str(tmp_path), str(tmp_path / "out"), small_tables
    )

    assert (
        tiles_df.filter("label = 'total_predictions'").first().shown == "0"
        and "cannot be read" in caplog.text
    )
    assert [
        read_table(spark, str(tmp_path / "out"), name).isEmpty()
        for name in PANEL_QUERIES
    ] == [1, 1, 0, 1, 0]


def test_missing_and_unreadable_tables_are_treated_as_empty(spark, tmp_path, caplog):
    watchlist_dir = write_tables(
        tmp_path / "settings", watchlist=[{"entry": " A ", "headline": True}]
    )
    # Deliberately write a corrupt Parquet file.
    (tmp_path / "batch_metrics.parquet").write_text("not parquet")

    tiles_df = dashboard.dashboard_refresh(
        spark, str(tmp_path), watchlist_dir=watchlist_dir
    )

    assert sorted(map(tuple, tiles_df.collect())) == [
        ("headline", "A", "N/A"),
        ("kpi", "avg_latency", "N/A"),
        ("kpi", "total_predictions", "0"),
    ]
    assert dashboard.NO_PREDICTIONS_MESSAGE in caplog.text


def test_metrics_series_selects_available_columns(spark, tmp_path):
    partial_metrics = pa.table(
        {
            "timestamp": ["2024-01-01T00:00:00Z", "n/a"],
            "p95_latency_seconds": [1.0, 2.0],
        }
    )
    pq.write_table(partial_metrics, tmp_path / "batch_metrics.parquet")
    series_df = dashboard.system_metrics_series(spark, str(tmp_path))
    assert (series_df.columns, series_df.count()) == (
        ["timestamp", "p95_latency_seconds"],
        1,
    )


def test_metrics_without_timestamps_are_ordered_by_first_column(spark, tmp_path):
    pq.write_table(
        pa.table({"total_messages": [5, 9, 7], "batch_id": [3, 1, 2]}),
        tmp_path / "batch_metrics.parquet",
    )
    assert list(
        map(tuple, dashboard.recent_metrics(spark, str(tmp_path), count=2).collect())
    ) == [(1, 9, 1), (2, 7, 2)]
    assert dashboard.system_metrics_series(spark, str(tmp_path)).isEmpty()


def test_preview_returns_up_to_five_stored_rows_per_batch(spark, rough_tables):
    preview = collect_rows(dashboard.batch_preview(spark, rough_tables))
    stored = read_parquet_rows(rough_tables, "predictions")

    batch_sizes = Counter((row["run_id"], row["batch_id"]) for row in stored)
    slots = sorted((row["run_id"], row["batch_id"], row.pop("slot")) for row in preview)
    assert slots == sorted(
        (*batch, slot + 1)
        for batch, size in batch_sizes.items()
        for slot in range(min(size, 5))
    )
    assert Counter(map(repr, preview)) <= Counter(
        repr({name: row[name] for name in preview[0]}) for row in stored
    )
