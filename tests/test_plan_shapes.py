"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from wickline.operators.candles import get_archive_tail
from wickline.operators.revisions import rescore_revisions
from wickline.plans import candles, dashboard, features, feed, forecasts, trades
from wickline.sources.models import read_models
from wickline.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or written to Parquet during the test."""
    plans = []

    def spy_on(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(spark.range(0)), "checkpoint", lambda df: df)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans


def test_candles_are_partially_aggregated_before_single_shuffle(
    spark, small_tables, plan_of
):
    plan = plan_of(trades.ohlcv_candles(spark, small_tables))
    assert re.findall(r"HashAggregate|Exchange", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "received_at" not in plan


@pytest.mark.parametrize(
    "job",
    [
        feed.feed_connection_summary,
        feed.heartbeat_outages,
        candles.decode_candle_messages,
    ],
)
def test_payloads_are_parsed_once(spark, small_tables, plan_of, job):
    assert plan_of(job(spark, small_tables)).count("from_json") == 1


def test_features_avoid_python_udfs_and_partition_windows_by_chunk(
    spark, small_tables, plan_of
):
    plan = plan_of(features.feature_vectors(spark, small_tables))
    assert not re.search(r"Arrow|Python", plan)
    assert set(re.findall(r"windowspecdefinition\(symbol#\d+, (\w+)", plan)) == {
        "chunk"
    }
    assert "IsNotNull(symbol)" in plan
    assert "granularity" not in plan


def test_features_need_one_shuffle_and_one_sort(spark, small_tables, plan_of):
    plan = plan_of(features.feature_vectors(spark, small_tables))
    assert re.findall(r"Sort\w* ?[\[(]|Exchange hash", plan) == [
        "Sort [",
        "Exchange hash",
    ]


def test_scoring_replay_runs_no_python_before_model_inference(
    spark, small_tables, plan_of, stored_plans
):
    final_plan = plan_of(forecasts.replay_live_scoring(spark, small_tables))
    assert stored_plans and not re.search(r"Arrow|Python|Pandas", "".join(stored_plans))
    assert re.findall(r"\w*(?:Arrow|Python|Pandas)", final_plan) == ["MapInArrow"]


def test_scoring_replay_explodes_history_after_last_shuffle(
    spark, small_tables, plan_of
):
    last_stage = plan_of(forecasts.replay_live_scoring(spark, small_tables)).partition(
        "Exchange"
    )[0]
    assert re.findall(r"Sort \[|Generate", last_stage) == [
        "Sort [",
        "Generate",
        "Sort [",
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_scoring_replay_repartitions_versions_by_week_unless_skewed(
    spark, small_tables, stored_plans, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr("wickline.operators.hindsight.WEEK_ROWS", 1)
    forecasts.replay_live_scoring(spark, small_tables)
    week_repartition = re.search(
        r"hashpartitioning\(symbol#\d+, week#[^)]*\), REPARTITION",
        "".join(stored_plans),
    )
    assert bool(week_repartition) != crowded


@pytest.mark.parametrize(
    "job",
    [
        trades.trades_to_risk,
        trades.corrected_candles,
        trades.trade_arrival_audit,
        trades.grace_period_losses,
    ],
)
def test_trades_are_parsed_once(spark, small_tables, plan_of, stored_plans, job):
    plans = plan_of(job(spark, small_tables)) + "".join(stored_plans)
    assert len(re.findall(r"FileScan parquet \[[^]]*product_id", plans)) == 1


def test_scoring_adds_no_shuffle(spark, small_tables, plan_of):
    plans = [
        plan_of(job(spark, small_tables))
        for job in (features.feature_vectors, forecasts.forecast_volatility)
    ]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 1]


def test_both_versions_are_rescored_with_one_shuffle_and_one_sort(
    spark, small_tables, plan_of
):
    plan = plan_of(
        rescore_revisions(
            read_table(spark, small_tables, "candles"), read_models(spark, small_tables)
        )
    )
    assert re.findall(r"MapInArrow|Sort\w* ?[\[(]|Exchange hash", plan) == [
        "MapInArrow",
        "Sort [",
        "Exchange hash",
    ]


@pytest.mark.usefixtures("tiny_limits")
def test_no_broadcast_above_size_limit(spark, small_tables, plan_of):
    assert "Broadcast" not in plan_of(features.feature_vectors(spark, small_tables))


def test_top_n_limits_are_applied_per_partition(spark, small_tables, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        dashboard.recent_predictions(spark, small_tables)
    )
    for df in (
        get_archive_tail(read_table(spark, small_tables, "candles")),
        dashboard.batch_preview(spark, small_tables),
    ):
        assert re.search(r"WindowGroupLimit .*Partial", plan_of(df))
