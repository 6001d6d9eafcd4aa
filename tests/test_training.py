"""Test fitted models against reference implementations where the solution is unique, otherwise by holdout accuracy."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests import markets
from tests.brute_force import ReferenceTreeScorer, classify_risk
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    read_parquet_rows,
    write_tables,
)
from wickline.operators.baselines import GARCH_CHUNK_ROWS, fit_garch
from wickline.plans import features_sql, training, training_sql
from wickline.runtime import SHUFFLE_PARTITIONS, overridden
from wickline.schemas import FORECAST
from wickline.sources.models import list_model_versions, read_models, write_models
from wickline.sources.tables import read_table


def make_edge_case_market():
    """Build two normal series, a sparse one with invalid closes, one too short to train on, and a constant one."""
    sparse = markets.generate_random_walk("holed", 420, seed=3, step_minutes=700)
    for row, close in zip(sparse[50::90], [None, math.nan, 0.0, -1.0]):
        row["close"] = close
    constant = [markets.make_candle("constant", minute, 7.0) for minute in range(250)]
    walks = [
        markets.generate_random_walk(*args)
        for args in (("A", 1_500, 1), ("a ", 182, 2), ("short", 181, 4))
    ]
    return sparse + constant + sum(walks, [])


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    candles = markets.with_sequence_numbers(make_edge_case_market())
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        candles=candles,
        **markets.make_stump_models("A"),
    )


def load_examples_by_symbol(data_dir):
    examples = (
        run_duckdb_query(data_dir, training_sql.SCORABLE_CANDLES)
        .to_pandas()
        .dropna(subset="target")
    )
    return {
        symbol: rows for symbol, rows in examples.groupby("symbol") if len(rows) >= 100
    }


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def get_training_split(examples):
    return examples.iloc[: len(examples) - math.ceil(len(examples) / 5) - 60]


def test_holdout_forecasts_match_saved_models(spark, odd_tables, tmp_path):
    actual = training.train_volatility_models(spark, odd_tables, str(tmp_path))

    models = read_models(spark, str(tmp_path))
    nodes = collect_rows(models.nodes)
    scorer = ReferenceTreeScorer(collect_rows(models.routes), nodes)
    expected = [
        {name: example[name] for name in ("symbol", "interval_start", "target")}
        | {
            "train_rows": len(get_training_split(examples)),
            FORECAST: scorer.forecast(symbol, example),
        }
        for symbol, examples in load_examples_by_symbol(odd_tables).items()
        for example in examples.iloc[len(get_training_split(examples)) + 60 :].to_dict(
            "records"
        )
    ]
    assert set(scorer.routes) == {"A", "a ", "holed", "constant"}
    assert all(math.isfinite(row[FORECAST]) for row in expected)
    assert len({node["node_id"] for node in nodes}) == len(nodes)
    assert_same_rows(actual, expected)


def test_models_beat_mean_baseline_on_holdout_and_training_data(
    spark, large_tables, tmp_path
):
    holdout = (
        training.train_volatility_models(spark, large_tables, str(tmp_path))
        .toArrow()
        .to_pandas()
    )

    train_splits = [
        get_training_split(examples)
        for examples in load_examples_by_symbol(large_tables).values()
    ]
    overall_mean = np.concatenate([split.target for split in train_splits]).mean()
    assert len(holdout) >= 5_000
    assert rmse(holdout[FORECAST] - holdout.target) < 0.85 * rmse(
        overall_mean - holdout.target
    )

    train_df = spark.createDataFrame(
        [row for split in train_splits for row in split.to_dict("records")]
    )
    fitted = (
        read_models(spark, str(tmp_path))
        .score(train_df, ["target"])
        .toArrow()
        .to_pandas()
    )
    symbol_mean_errors = np.concatenate(
        [split.target - split.target.mean() for split in train_splits]
    )
    assert rmse(fitted[FORECAST] - fitted.target) < 0.9 * rmse(symbol_mean_errors)


def test_distributed_training_matches_single_task_training(
    spark, odd_tables, monkeypatch
):
    single_task_rows = collect_rows(
        training.train_volatility_models(spark, odd_tables, trees=7)
    )
    monkeypatch.setattr("wickline.operators.boosting.TASK_ROWS", 50)
    distributed_rows = collect_rows(
        training.train_volatility_models(spark, odd_tables, trees=7)
    )
    assert sorted(map(repr, distributed_rows)) == sorted(map(repr, single_task_rows))


def test_holdout_candles_do_not_leak_into_training(spark, tmp_path):
    series = markets.generate_random_walk("A", 600, seed=5)
    holdout_start = 22 + 518 - math.ceil(518 / 5)
    perturbed = [
        row | {"close": row["close"] * (2 + i % 3)}
        for i, row in enumerate(series[holdout_start:])
    ]
    changed = series[:holdout_start] + perturbed
    node_dfs = []
    for name, candles in (("original", series), ("changed", changed)):
        data_dir = write_tables(
            tmp_path / name, candles=markets.with_sequence_numbers(candles)
        )
        training.train_volatility_models(spark, data_dir, f"{data_dir}/models")
        node_dfs.append(read_models(spark, f"{data_dir}/models").nodes)
    assert_same_rows(*node_dfs, tolerance=0)


def test_fallback_model_beats_mean_baseline_on_unrouted_symbols(
    spark, large_tables, tmp_path
):
    actual = training.train_fallback_model(spark, large_tables, str(tmp_path))

    scorable = run_duckdb_query(large_tables, training_sql.SCORABLE_CANDLES).to_pandas()
    is_routed = scorable.symbol.isin(
        [route["symbol"] for route in read_parquet_rows(large_tables, "model_routes")]
    )
    scored = actual.toArrow().to_pandas()
    assert len(scored) == (~is_routed).sum()
    scored = scored.dropna(subset="target")
    assert len(scored) >= 5_000
    assert rmse(scored[FORECAST] - scored.target) < 0.85 * rmse(
        scorable[is_routed].target.mean() - scored.target
    )


def test_fallback_model_is_loadable_and_not_trained_on_unrouted_symbols(
    spark, odd_tables, tmp_path
):
    actual = training.train_fallback_model(spark, odd_tables, str(tmp_path / "models"))

    models = read_models(spark, str(tmp_path / "models"))
    scorer = ReferenceTreeScorer(
        collect_rows(models.routes), collect_rows(models.nodes)
    )
    expected = [
        {name: row[name] for name in ("symbol", "interval_start", "target")}
        | {
            FORECAST: (forecast := scorer.forecast(row["symbol"], row)),
            "risk_signal": classify_risk(forecast),
        }
        for row in collect_rows(
            run_duckdb_query(odd_tables, training_sql.SCORABLE_CANDLES)
        )
        if row["symbol"] != "A"
    ]
    assert_same_rows(actual, expected)

    subset = markets.with_sequence_numbers(
        [row for row in make_edge_case_market() if row["symbol"] in ("A", "short")]
    )
    data_dir = write_tables(
        tmp_path / "fewer", candles=subset, **markets.make_stump_models("A")
    )
    assert_same_rows(
        training.train_fallback_model(spark, data_dir),
        actual.where("symbol = 'short'"),
        tolerance=0,
    )


def test_fallback_model_returns_no_rows_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        candles=markets.with_sequence_numbers(make_edge_case_market()),
        **markets.make_stump_models("absent"),
    )
    assert training.train_fallback_model(spark, data_dir).isEmpty()


@pytest.mark.parametrize("source", ["tables", "odd_tables"])
def test_walk_forward_folds_rmse_and_depth_selection(spark, request, source, tmp_path):
    data_dir = request.getfixturevalue(source)
    actual = training.walk_forward_tuning(spark, data_dir, str(tmp_path))

    forecasts = (
        read_table(spark, str(tmp_path), "tuning_forecasts").toArrow().to_pandas()
    )
    trials = dict(list(forecasts.groupby(["symbol", "fold"])))
    expected = []
    for symbol, examples in load_examples_by_symbol(data_dir).items():
        folds, rows = 4 * np.arange(len(examples)) // len(examples), []
        for fold, depth in product((1, 2, 3), (2, 4)):
            test_set = examples[folds == fold]
            train_rows = int((folds < fold).sum()) - 60
            if train_rows >= 20:
                trial = trials[symbol, fold].sort_values("interval_start")
                assert list(trial.interval_start) == list(test_set.interval_start)
                rows.append(
                    {
                        "symbol": symbol,
                        "fold": fold,
                        "max_depth": depth,
                        "train_rows": train_rows,
                    }
                    | {
                        "test_rows": len(test_set),
                        "naive_rmse": rmse(test_set.realized_vol_60 - test_set.target),
                    }
                    | {
                        "rmse": rmse(
                            trial[f"forecast_depth_{depth}"].to_numpy()
                            - test_set.target
                        )
                    }
                )
        best_depth = min(
            (2, 4),
            key=lambda depth: sum(
                row["rmse"] for row in rows if row["max_depth"] == depth
            ),
        )
        expected += [row | {"chosen": row["max_depth"] == best_depth} for row in rows]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("source", ["large_tables", "odd_tables"])
def test_linear_fit_matches_least_squares(spark, request, source):
    data_dir = request.getfixturevalue(source)
    expected = []
    for symbol, examples in load_examples_by_symbol(data_dir).items():
        inputs = examples.assign(one=1.0)[
            ["one", "realized_vol_5", "realized_vol_22", "realized_vol_60"]
        ].to_numpy()
        weights, _, rank, _ = np.linalg.lstsq(inputs, examples.target)
        fit = (
            [*weights.tolist(), rmse(inputs @ weights - examples.target)]
            if rank == 4
            else [None] * 5
        )
        names = ("intercept", "coef_5", "coef_22", "coef_60", "rmse")
        expected.append(
            {"symbol": symbol, "examples": len(examples), **dict(zip(names, fit))}
        )
    assert_same_rows(
        training.fit_linear_baseline(spark, data_dir), expected, tolerance=1e-7
    )


def reference_garch(squared_returns, alpha, beta):
    """Compute the log-likelihood and next-period volatility directly from the GARCH(1,1) recursion."""
    long_run_variance = variance = sum(squared_returns) / len(squared_returns)
    log_likelihood = 0.0
    for squared_return in squared_returns:
        log_likelihood -= 0.5 * (math.log(variance) + squared_return / variance)
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * squared_return
            + beta * variance
        )
    return log_likelihood, math.sqrt(variance)


@pytest.mark.parametrize(
    ("source", "chunk_rows"),
    [("tables", None), ("odd_tables", None), ("odd_tables", 200)],
)
def test_garch_fit_maximizes_likelihood(
    spark, request, monkeypatch, source, chunk_rows
):
    if chunk_rows:
        monkeypatch.setattr("wickline.operators.baselines.GARCH_CHUNK_ROWS", chunk_rows)
    data_dir = request.getfixturevalue(source)
    returns = (
        run_duckdb_query(data_dir, features_sql.CANDLE_FEATURES)
        .to_pandas()
        .dropna(subset="log_return")
    )
    by_symbol = returns.sort_values("interval_start").groupby("symbol")
    squared_returns = {symbol: list(rows.log_return**2) for symbol, rows in by_symbol}

    fits = collect_rows(training.fit_garch_baseline(spark, data_dir))

    eligible_symbols = [
        symbol
        for symbol, squares in squared_returns.items()
        if len(squares) >= 100 and any(squares)
    ]
    assert sorted(fit["symbol"] for fit in fits) == eligible_symbols
    for fit in fits:
        squares, alpha, beta = squared_returns[fit["symbol"]], fit["alpha"], fit["beta"]
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert fit["return_count"] == len(squares)
        assert fit["long_run_variance"] == pytest.approx(np.mean(squares), rel=1e-9)
        assert (fit["log_likelihood"], fit["next_volatility"]) == pytest.approx(
            reference_garch(squares, alpha, beta), rel=1e-9
        )
        typical_params = product(
            (0, 0.02, 0.05, 0.1, 0.2), (0.7, 0.85, 0.9, 0.94, 0.97)
        )
        nearby_params = product(
            alpha + np.array([-0.002, 0, 0.002]), beta + np.array([-0.002, 0, 0.002])
        )
        candidates = [
            pair
            for pair in (*typical_params, *nearby_params)
            if min(pair) >= 0 and sum(pair) <= 0.999
        ]
        assert (
            fit["log_likelihood"]
            >= max(reference_garch(squares, *pair)[0] for pair in candidates) - 0.01
        )


def test_garch_carries_state_across_chunks(spark):
    minutes = np.arange(GARCH_CHUNK_ROWS + 500)
    closes = np.exp(
        np.cumsum(
            np.random.default_rng(0).normal(0, (1.1 + np.sin(minutes / 3_000)) / 1e3)
        )
    )
    series = pa.table(
        {"symbol": ["A"] * len(closes), "interval_start": 60 * minutes, "close": closes}
    )

    fit = fit_garch(spark.createDataFrame(series)).first()

    expected = reference_garch(
        (np.log(closes[1:] / closes[:-1]) ** 2).tolist(), fit.alpha, fit.beta
    )
    assert fit.beta > 0.9 and (
        fit.log_likelihood,
        fit.next_volatility,
    ) == pytest.approx(expected, rel=1e-9)


def test_model_ids_follow_symbol_order_regardless_of_partitioning(
    spark, odd_tables, tmp_path
):
    saved_models = []
    for partitions in ("3", "4"):
        with overridden(spark, {SHUFFLE_PARTITIONS: partitions}):
            training.train_volatility_models(spark, odd_tables, str(tmp_path), trees=2)
        saved_models.append(read_models(spark, str(tmp_path)))
    assert [
        row.model_id for row in saved_models[0].routes.orderBy("symbol").collect()
    ] == [0, 1, 2, 3]
    assert_same_rows(saved_models[0].nodes, saved_models[1].nodes, tolerance=0)


def test_nodes_and_routes_are_published_atomically(spark, odd_tables, tmp_path):
    models = read_models(spark, odd_tables)
    with pytest.raises(Exception, match="cut short"):
        write_models(
            models.routes.where("raise_error('cut short') IS NULL"),
            models.nodes.limit(1),
            str(tmp_path),
            1,
        )
    assert list_model_versions(spark, str(tmp_path)) == []
    write_models(models.routes, models.nodes, str(tmp_path), 1)
    assert_same_rows(read_table(spark, str(tmp_path), "model_nodes"), models.nodes)


def test_ewma_carries_state_across_long_series_and_null_runs(spark, tmp_path):
    series = markets.generate_random_walk("A", 40_000, seed=1)
    for row in series[:3] + series[5_000:22_000]:
        row["close"] = None
    data_dir = write_tables(tmp_path, candles=markets.with_sequence_numbers(series))
    variance, expected = None, []
    for previous, row in zip([series[0], *series], series):
        if previous["close"] and row["close"]:
            squared_return = math.log(row["close"] / previous["close"]) ** 2
            variance = (
                squared_return
                if variance is None
                else 0.94 * variance + 0.06 * squared_return
            )
        expected.append(
            {
                "interval_start": row["interval_start"],
                "ewma_volatility": variance and math.sqrt(variance),
            }
        )
    assert_same_rows(
        training.ewma_volatility(spark, data_dir).select(
            "interval_start", "ewma_volatility"
        ),
        expected,
    )
