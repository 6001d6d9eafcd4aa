"""Tests for sink behaviour under reruns, retries and interrupted writes."""

from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests import markets
from tests.support import assert_same_rows, collect_rows, write_tables
from wickline.plans import candles, forecasts
from wickline.runtime import create_scratch_folder
from wickline.schemas import FORECAST, OHLCV
from wickline.sources.sinks import AppendTable, SnapshotTable, publish
from wickline.sources.tables import read_history, read_table
from wickline.sources.upserts import UpsertTable


def ids(df):
    return sorted(row.id for row in df.collect())


def test_interrupted_overwrite_keeps_previous_version_current(spark, tmp_path):
    publish(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish(
            spark.range(8).selectExpr("IF(id = 7, raise_error('cut short'), id) AS id"),
            str(tmp_path),
            "numbers",
        )
    assert ids(read_table(spark, str(tmp_path), "numbers")) == [0, 1]

    publish(spark.range(5, 6), str(tmp_path), "numbers")
    assert ids(read_table(spark, str(tmp_path), "numbers")) == [5]
    assert ids(read_table(spark, str(tmp_path / "_superseded"), "numbers")) == [0, 1]


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id BIGINT")
    assert ids(table.read()) == []
    table.append(spark.range(2), 0)
    table.append(spark.range(9), 0)
    assert ids(table.read(0)) == ids(table.read()) == [0, 1]


def test_retried_batch_reads_same_state_and_writer_prunes_only_its_own_versions(
    spark, tmp_path
):
    SnapshotTable(spark, str(tmp_path), "id BIGINT").replace(spark.range(1), 0)
    state = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    for batch_id in (1, 4, 10):
        state.replace(spark.range(batch_id, batch_id + 1), batch_id)

    assert (ids(state.read(before=10)), ids(state.read())) == ([4], [10])
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "version=0",
        "version=10",
        "version=4",
    ]


def make_partial_candles(spark, minutes):
    """Build one partial candle per minute, starting at the Unix epoch."""
    constants = [
        *(f"1D AS {name}" for name in OHLCV),
        "1L AS trade_count",
        "id AS first_seq",
        "id AS last_seq",
    ]
    return spark.range(minutes, numPartitions=1).selectExpr(
        "'A' AS symbol", "60 * id AS interval_start", *constants
    )


def trade_candles(spark, folder):
    return UpsertTable(
        spark,
        str(folder),
        "trade_candles",
        make_partial_candles(spark, 0).schema.toDDL(),
    )


def trade_counts(spark, folder):
    stored = read_table(spark, str(folder), "trade_candles")
    return [row.trade_count for row in stored.orderBy("interval_start").collect()]


def test_single_candle_upsert_writes_one_row_and_is_idempotent_per_batch(
    spark, tmp_path
):
    for batch_id, minutes in [(0, 1_440), (1, 1), (1, 1), (2, 0)]:
        trade_candles(spark, tmp_path).upsert(
            make_partial_candles(spark, minutes), batch_id
        )

    assert trade_counts(spark, tmp_path) == [2] + [1] * 1_439
    assert (
        sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )
        == 1_441
    )


def test_deltas_merge_into_base_and_writer_prunes_only_its_own_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wickline.sources.upserts.MERGED_RUNS", 2)
    trade_candles(spark, tmp_path).upsert(make_partial_candles(spark, 2))
    table = trade_candles(spark, tmp_path)
    for batch_id in (1, 2, 3, 3, 2, 4, 5, 6):
        table.upsert(make_partial_candles(spark, 1), batch_id)

    assert trade_counts(spark, tmp_path) == [7, 1]
    remaining_dirs = sorted(
        f"{folder.parent.name}/{folder.name}" for folder in tmp_path.rglob("upsert=*")
    )
    assert remaining_dirs == ["base/upsert=5", "deltas/upsert=0", "deltas/upsert=6"]


def test_compaction_rewrites_only_changed_day_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wickline.sources.upserts.MERGED_RUNS", 2)
    table = trade_candles(spark, tmp_path)
    for minutes in (1_441, 1, 1, 1, 0, 0, 0):
        table.upsert(make_partial_candles(spark, minutes))

    assert trade_counts(spark, tmp_path) == [4] + [1] * 1_440
    remaining_dirs = sorted(
        f"{folder.parent.name}/{folder.name}" for folder in tmp_path.rglob("day=*")
    )
    assert remaining_dirs == ["upsert=1/day=1", "upsert=3/day=0"]


def test_tiered_table_layout_is_rejected(spark, tmp_path):
    make_partial_candles(spark, 1).write.parquet(
        f"{tmp_path}/trade_candles.parquet/tier=0/upsert=0"
    )
    for open_table in (trade_candles, trade_counts):
        with pytest.raises(ValueError, match="new folder"):
            open_table(spark, tmp_path)


def test_candle_history_upsert_is_idempotent(spark, tables, tmp_path):
    assert read_history(spark, str(tmp_path)).isEmpty()
    first_result = collect_rows(
        candles.upsert_candle_history(spark, tables, str(tmp_path))
    )
    publish(
        read_table(spark, tables, "candle_messages"), str(tmp_path), "candle_messages"
    )
    assert_same_rows(
        candles.upsert_candle_history(spark, str(tmp_path), str(tmp_path)),
        first_result,
        tolerance=0,
    )


def test_rescoring_upserts_forecasts_affected_by_each_revision(spark, tmp_path):
    series = markets.generate_random_walk("A", 300, seed=1)
    expected = {}
    for minute in (100, 140):
        archive = markets.with_sequence_numbers(
            [*series, markets.make_candle("A", minute, 1.0, version=1)]
        )
        data_dir = write_tables(
            tmp_path / str(minute), candles=archive, **markets.make_stump_models("A")
        )
        rescored = collect_rows(
            forecasts.rescore_revised_candles(spark, data_dir, str(tmp_path))
        )
        assert len(rescored) == 66
        expected |= {row["interval_start"]: row["current_forecast"] for row in rescored}
    stored = read_table(spark, str(tmp_path), "current_forecasts").select(
        "interval_start", FORECAST
    )
    assert sorted(map(tuple, stored.collect())) == sorted(expected.items())


def test_cluster_requires_shared_checkpoint_dir():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session)
