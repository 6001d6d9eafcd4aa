"""Tests for training examples under late candles, revisions and retries, using synthetic market data."""

import json

import pytest

from tests import markets
from tests.support import assert_same_rows, collect_rows, write_tables
from wickline.operators.candles import get_latest_versions
from wickline.operators.features import with_features
from wickline.operators.training import select_examples
from wickline.schemas import CANDLE_KEY, FEATURES
from wickline.sources.tables import read_history, read_table
from wickline.streaming.retraining import Trainer


@pytest.fixture(autouse=True)
def refits(monkeypatch):
    """Stub out refitting and record the number of training examples for each model version."""
    counts = {}
    monkeypatch.setattr(
        Trainer,
        "_refit",
        lambda self, examples, version: counts.update({version: examples.count()}),
    )
    return counts


def make_candle_batch(spark, folder, batch_id, candles):
    messages = [
        {"msg_offset": 1_000 * batch_id + i, "value": json.dumps(row).encode()}
        for i, row in enumerate(candles)
    ]
    return read_table(
        spark,
        write_tables(folder / str(batch_id), candle_messages=messages),
        "candle_messages",
    )


def assert_examples_match_full_series(trainer, folder, candles):
    archive = read_table(
        trainer.spark,
        write_tables(folder / "whole", candles=markets.with_sequence_numbers(candles)),
        "candles",
    )
    examples = select_examples(with_features(get_latest_versions(archive), target=True))
    expected = collect_rows(examples.select(*CANDLE_KEY, *FEATURES, "target"))
    assert_same_rows(
        read_table(trainer.spark, trainer.output_dir, "training_examples"), expected
    )
    assert trainer.ledger.read().first().examples == len(expected)


@pytest.mark.parametrize("step_minutes", [1, 1_440])
def test_very_late_candles_insert_update_and_delete_examples(
    spark, tmp_path, request, step_minutes
):
    if step_minutes > 1:
        request.getfixturevalue("tiny_limits")
    series = markets.generate_random_walk("A", 1_000, seed=1, step_minutes=step_minutes)
    revised, null_close = (
        markets.make_candle("A", i * step_minutes, close, 1)
        for i, close in [(310, 90.0), (700, None)]
    )
    stale = markets.make_candle("A", 320 * step_minutes, 1.0, version=-1)
    batches = [
        series[1:300] + series[301:],
        [series[0], series[300], revised, stale],
        [null_close, series[2]],
    ]
    for batch_id, candles in enumerate(batches):
        trainer = Trainer(spark, f"{tmp_path}/out", None)
        trainer.process(make_candle_batch(spark, tmp_path, batch_id, candles), batch_id)

    assert_examples_match_full_series(trainer, tmp_path, sum(batches, []))


def test_retried_batch_counts_late_examples_towards_refit_once(
    spark, tmp_path, monkeypatch, refits
):
    series = markets.generate_random_walk("A", 600, seed=2)
    history = read_history(
        spark, write_tables(tmp_path / "in", candle_history=series[200:500])
    )
    failing_trainer, trainer = (
        Trainer(spark, f"{tmp_path}/out", None, history) for _ in range(2)
    )

    def upsert_then_fail(changes, batch_id):
        trainer.examples.upsert(changes, batch_id)
        raise InterruptedError

    monkeypatch.setattr(failing_trainer.examples, "upsert", upsert_then_fail)
    for batch_id, candles in enumerate([series[500:], series[:200]]):
        batch = make_candle_batch(spark, tmp_path, batch_id, candles)
        with pytest.raises(InterruptedError):
            failing_trainer.process(batch, batch_id)
        trainer.process(batch, batch_id)

    assert refits == {1: 400 - 82, 2: 600 - 82}
    assert_examples_match_full_series(trainer, tmp_path, series)
