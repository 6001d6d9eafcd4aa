"""Classical volatility models used as baselines for the tree models."""

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from wickline.functions import rolling
from wickline.functions.columns import alias_expressions, to_named_columns, window_spec
from wickline.functions.numbers import double, finite_or_null
from wickline.kernels.garch import NUM_SWEEPS, bequests, search
from wickline.operators.ordered.chunks import (
    CHUNK_ROWS,
    chunk_window,
    split_into_chunks,
)
from wickline.operators.ordered.newest import get_latest_per_key
from wickline.runtime import (
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
)
from wickline.schemas import CANDLE_KEY, build_double_schema

MIN_OBSERVATIONS = 100
EWMA_DECAY = 0.94

GARCH_CHUNK_ROWS = 100_000

_GARCH_CARRY_SCHEMA = (
    "symbol STRING, chunk BIGINT, bequest ARRAY<STRUCT<own DOUBLE, decay DOUBLE>>"
)
_GARCH_TRIAL_SCHEMA = (
    "symbol STRING, chunk BIGINT, return_count BIGINT, "
    + build_double_schema(
        ["long_run_variance", "alpha", "beta", "log_likelihood", "next_variance"]
    )
)


def _compute_squared_returns(
    candles: DataFrame, chunk_rows: int | None = None
) -> DataFrame:
    """Compute the squared log return of each candle, preserving the grouping by ``chunk``."""
    chunked_df = split_into_chunks(
        candles.selectExpr(*CANDLE_KEY, f"{finite_or_null('close')} AS close"),
        behind=1,
        size=chunk_rows,
    )
    squared_df = chunked_df.selectExpr(
        "*", f"pow({rolling.log_return('close', chunk_window())}, 2) AS square"
    )
    return squared_df.filter("owned").select(*CANDLE_KEY, "chunk", "square")


def ewma(candles: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute the EWMA volatility after each candle, initializing the variance to the first squared return.

    The recurrence is linear, so the variance is a running sum within the row's chunk (``own``) plus the decayed
    variance carried over from preceding chunks (``inherited``), which is computed from one summary row per chunk.
    """
    if not 0 < decay < 1:
        raise ValueError(f"The decay must lie between 0 and 1, not {decay}")
    decay_sql = double(decay)
    digits_per_row = -math.log10(decay)
    # Cap the chunk size so that weights cannot overflow. Beyond the lookback, they underflow double precision.
    chunk_rows = min(math.ceil(250 / digits_per_row), CHUNK_ROWS)
    lookback_rows = math.ceil(330 / digits_per_row)
    running_window = f"OVER ({chunk_window()} ROWS UNBOUNDED PRECEDING)"
    partial_sums_df = (
        _compute_squared_returns(candles, chunk_rows)
        .selectExpr("*", f"count(square) {running_window} AS seen")
        .selectExpr(
            "*",
            f"pow({decay_sql}, seen) * sum((1 - {decay_sql}) * square * pow({decay_sql}, -seen)) {running_window} AS own",
        )
    )
    chunk_aggs = to_named_columns(
        returns="max(seen)",
        ending="max_by(own, interval_start)",
        opening="min_by(square, IF(square IS NULL, NULL, interval_start))",
    )
    symbol_window = f"OVER ({window_spec(['symbol'], 'chunk')})"
    lookback_window = f"OVER ({window_spec(['symbol'], 'through')} RANGE {lookback_rows + chunk_rows} PRECEDING)"
    initial_variance = (
        f"aggregate(filter(recent, it -> it.through <= before), seed * pow({decay_sql}, before), "
        f"(variance, it) -> variance + it.ending * pow({decay_sql}, before - it.through))"
    )
    initial_states_df = (
        partial_sums_df.groupBy("symbol", "chunk")
        .agg(*chunk_aggs)
        .selectExpr(
            "*",
            f"sum(returns) {symbol_window} AS through",
            f"first(opening, true) {symbol_window} AS seed",
        )
        .selectExpr(
            "*",
            "through - returns AS before",
            f"collect_list(IF(returns > 0, struct(through, ending), NULL)) {lookback_window} AS recent",
        )
        .selectExpr("symbol", "chunk", "before", f"{initial_variance} AS inherited")
    )
    volatility = f"IF(before + seen > 0, sqrt(inherited * pow({decay_sql}, seen) + coalesce(own, 0)), NULL)"
    joined_df = partial_sums_df.join(
        initial_states_df.hint("shuffle_hash"), ["symbol", "chunk"]
    )
    return joined_df.selectExpr(*CANDLE_KEY, f"{volatility} AS ewma_volatility")


def fit_garch(candles: DataFrame) -> DataFrame:
    """Fit a variance-targeted GARCH(1,1) model for each symbol by maximum likelihood.

    A symbol that fits in one chunk is optimized within a single task. For longer series, each search sweep sums the
    log-likelihoods of all chunks, with each chunk initialized to the exact final state of the preceding chunks.
    """
    returns_df = materialize(
        _compute_squared_returns(candles)
        .filter(f"{finite_or_null('square')} IS NOT NULL")
        .drop("chunk")
    )
    chunk_aggs = to_named_columns(
        squares="sort_array(collect_list(struct(position, square))).square",
        own_count="count(*)",
        own_sum="sum(square)",
    )
    packed_df = (
        split_into_chunks(returns_df, behind=0, size=GARCH_CHUNK_ROWS)
        .groupBy("symbol", "chunk")
        .agg(*chunk_aggs)
    )
    chunks_df, metrics = materialize_with_metrics(packed_df, any_split="max(chunk) > 0")
    initial_params_df = (
        chunks_df.groupBy("symbol")
        .agg(
            *to_named_columns(
                return_count="sum(own_count)",
                long_run_variance="sum(own_sum) / sum(own_count)",
            )
        )
        .filter(f"return_count >= {MIN_OBSERVATIONS} AND long_run_variance > 0")
        .selectExpr("*", "0D AS alpha", "0D AS beta")
    )
    single_chunk_params_df = initial_params_df.filter(
        f"return_count <= {GARCH_CHUNK_ROWS}"
    )
    single_chunk_fits_df = _refine_garch(
        _with_initial_params(chunks_df, single_chunk_params_df), range(NUM_SWEEPS)
    )
    if not metrics["any_split"]:
        return single_chunk_fits_df
    multi_chunk_fits_df = initial_params_df.filter(f"return_count > {GARCH_CHUNK_ROWS}")
    for sweep in range(NUM_SWEEPS):
        multi_chunk_fits_df = _refine_garch(
            _with_initial_state(
                _with_initial_params(chunks_df, multi_chunk_fits_df), sweep
            ),
            [sweep],
        )
    return single_chunk_fits_df.unionByName(multi_chunk_fits_df)


def _with_initial_params(chunks: DataFrame, fits: DataFrame) -> DataFrame:
    """Join each chunk to its symbol's current parameters, keeping only the symbols in ``fits``."""
    explode_chunks_expr = (
        f"explode(sequence(0, (return_count - 1) DIV {GARCH_CHUNK_ROWS})) AS chunk"
    )
    params_df, _ = materialize_lookup_table(fits.selectExpr("*", explode_chunks_expr))
    return chunks.join(params_df, ["symbol", "chunk"])


def _with_initial_state(chunks: DataFrame, sweep: int) -> DataFrame:
    """Add each chunk's initial state for every candidate beta in a sweep, computed from one summary row per chunk."""
    preceding_window = f"OVER ({window_spec(['symbol'], 'chunk')} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    merge_lambda = "(states, next) -> zip_with(states, next, (state, step) -> state * step.decay + step.own)"
    initial_state_expr = f"aggregate(collect_list(bequest) {preceding_window}, array_repeat(0D, size(bequest)), {merge_lambda}) AS inherited"
    summaries_df = chunks.mapInArrow(
        partial(bequests, sweep=sweep), _GARCH_CARRY_SCHEMA
    )
    initial_states_df, _ = materialize_lookup_table(
        summaries_df.selectExpr("symbol", "chunk", initial_state_expr)
    )
    return chunks.join(initial_states_df, ["symbol", "chunk"])


def _refine_garch(chunks: DataFrame, sweeps: Iterable[int]) -> DataFrame:
    """Resume each symbol's parameter search and keep the (alpha, beta) with the highest log-likelihood over all chunks."""
    candidates_df = (
        chunks.mapInArrow(partial(search, sweeps=sweeps), _GARCH_TRIAL_SCHEMA)
        .groupBy("symbol", "return_count", "long_run_variance", "alpha", "beta")
        .agg(
            *to_named_columns(
                log_likelihood="sum(log_likelihood)",
                next_volatility="sqrt(max_by(next_variance, chunk))",
            )
        )
    )
    return get_latest_per_key(candidates_df, ["symbol"], ["log_likelihood"])


def fit_linear(examples: DataFrame) -> DataFrame:
    """Fit a least-squares regression of the target on the 5-, 22- and 60-row volatilities for each symbol.

    Means and covariances are aggregated in one pass, then the three normal equations are solved by Gaussian
    elimination. The fit is null if a volatility is constant or collinear with the others, up to rounding error.
    """
    variables = {
        "a": "realized_vol_5",
        "b": "realized_vol_22",
        "c": "realized_vol_60",
        "y": "target",
    }
    moments = {
        f"mean_{name}": f"avg({column})" for name, column in variables.items()
    } | {
        f"cov_{u}{v}": f"covar_pop({variables[u]}, {variables[v]})"
        for u in variables
        for v in variables
        if u <= v
    }
    elimination_steps = [
        {
            f"net_{u}{v}": f"cov_{u}{v} - try_divide(cov_a{u} * cov_a{v}, cov_aa)"
            for u, v in ("bb", "bc", "by", "cc", "cy")
        },
        {
            f"rest_c{v}": f"net_c{v} - try_divide(net_bc * net_b{v}, net_bb)"
            for v in "cy"
        },
        {"coef_60": "try_divide(rest_cy, rest_cc)"},
        {"coef_22": "try_divide(net_by - net_bc * coef_60, net_bb)"},
        {"coef_5": "try_divide(cov_ay - cov_ab * coef_22 - cov_ac * coef_60, cov_aa)"},
        {
            "intercept": "mean_y - coef_5 * mean_a - coef_22 * mean_b - coef_60 * mean_c",
            "rmse": "sqrt(greatest(cov_yy - coef_5 * cov_ay - coef_22 * cov_by - coef_60 * cov_cy, 0))",
        },
    ]
    solution_df = examples.groupBy("symbol").agg(
        *to_named_columns(examples="count(*)", **moments)
    )
    for step in elimination_steps:
        solution_df = solution_df.selectExpr("*", *alias_expressions(**step))
    pivots = {"a": "cov_aa", "b": "net_bb", "c": "rest_cc"}
    is_full_rank = " AND ".join(
        f"{pivot} > 1e-12 * cov_{v}{v} + 1e-24 * mean_{v} * mean_{v}"
        for v, pivot in pivots.items()
    )
    result_exprs = {
        name: f"IF({is_full_rank}, {name}, NULL)"
        for name in ("intercept", "coef_5", "coef_22", "coef_60", "rmse")
    }
    return solution_df.filter(f"examples >= {MIN_OBSERVATIONS}").selectExpr(
        "symbol", "examples", *alias_expressions(**result_exprs)
    )
