"""Tests for jobs that score the candle archive multiple times. All candles are synthetic."""

import math

import pytest

from tests import markets
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    read_parquet_rows,
    write_tables,
)
from wickline.operators import evaluation
from wickline.operators.ordered.quantiles import with_bracket
from wickline.plans import forecasts, forecasts_sql


@pytest.fixture(scope="module")
def odd_archive(tmp_path_factory):
    """Write an archive covering every kind of candle revision, null keys and numeric edge cases."""
    series = markets.generate_random_walk(
        "A", 900, seed=1
    ) + markets.generate_random_walk("B", 40, seed=2)
    series += [
        row | {"volume": 3e38} for row in markets.generate_random_walk("C", 300, seed=3)
    ]
    series += [
        markets.make_candle("A", 30, 90.0, version=1),
        markets.make_candle("A", 30, 95.0, version=2),
        markets.make_candle("A", 150, 90.0),
        markets.make_candle("A", 250, 90.0, version=-1),
        markets.make_candle("A", 350, 90.0, timestamp=None),
        markets.make_candle("A", 450, math.nan, version=1),
        markets.make_candle("A", 550, None, version=1),
        markets.make_candle("A", 650, series[650]["close"], version=1),
        markets.make_candle("A", 899, 90.0, version=1),
        markets.make_candle("A", 0, 1.0, interval_start=None),
        markets.make_candle(None, 0, 1.0),
        markets.make_candle("unrouted", 0, 1.0),
        markets.make_candle("unrouted", 0, 2.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        candles=markets.with_sequence_numbers(series),
        **markets.make_stump_models(*"ABC"),
    )


@pytest.fixture(scope="module")
def with_copies(odd_archive, tmp_path_factory):
    """Write the same archive with some duplicate rows, which must not affect any result."""
    rows = read_parquet_rows(odd_archive, "candles")
    return write_tables(
        tmp_path_factory.mktemp("copies"),
        candles=rows + rows[::45],
        **markets.make_stump_models(*"ABC"),
    )


def test_feature_importance_computes_exact_medians_from_narrow_brackets(
    spark, odd_archive, with_copies, monkeypatch
):
    in_bracket_fractions = []

    def with_bracket_spy(*args, **kwargs):
        bracketed_df = with_bracket(*args, **kwargs)
        in_bracket_fractions.append(
            bracketed_df.selectExpr(
                "avg(int(value > bracket_low AND value < bracket_high))"
            ).first()[0]
        )
        return bracketed_df

    monkeypatch.setattr(evaluation, "with_bracket", with_bracket_spy)
    assert_same_rows(
        forecasts.feature_importance(spark, with_copies),
        run_duckdb_query(odd_archive, forecasts_sql.IMPORTANCE),
    )
    assert in_bracket_fractions and max(in_bracket_fractions) < 0.1


@pytest.mark.parametrize(
    "chunk_rows", [8_192, 100, 10], ids=["one_chunk", "many_chunks", "crowded_day"]
)
def test_rescoring_pairs_first_and_current_versions(
    spark, odd_archive, with_copies, monkeypatch, chunk_rows
):
    monkeypatch.setattr("wickline.operators.ordered.chunks.CHUNK_ROWS", chunk_rows)
    rescored_df = forecasts.rescore_revised_candles(spark, with_copies)
    assert_same_rows(
        rescored_df, run_duckdb_query(odd_archive, forecasts_sql.RESCORED_CANDLES)
    )
