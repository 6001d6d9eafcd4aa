"""Pairwise correlations of symbol returns.

To avoid a per-minute self-join, returns are partitioned into tiles of one week and two symbol bands (hash buckets).
Each tile is aggregated to one row of moments per pair, and the weekly moments are then merged.
"""

from pyspark.sql import DataFrame

from wickline.functions import rolling
from wickline.functions.columns import to_named_columns
from wickline.functions.numbers import finite_or_null
from wickline.kernels.comoments import MOMENTS, pair_moments
from wickline.operators.ordered.chunks import chunk_window, split_into_chunks
from wickline.runtime import materialize_with_metrics, ensure_parallelism
from wickline.schemas import CANDLE_KEY, DAY, MINUTE, build_double_schema

MIN_SHARED_MINUTES = 60
BAND_SYMBOLS = 256

_PAIR_KEY = ("symbol_a", "symbol_b")
_TILE_KEY = ("week", "low", "high")


def correlate_returns(
    candles: DataFrame, min_minutes: int = MIN_SHARED_MINUTES
) -> DataFrame:
    """Compute volatilities and correlation for each symbol pair with at least ``min_minutes`` of overlapping returns.

    A return is included only if the previous candle is exactly one minute earlier. The correlation is null if either
    symbol's returns are constant.
    """
    window = chunk_window()
    returns, metrics = materialize_with_metrics(
        split_into_chunks(
            candles.selectExpr(*CANDLE_KEY, f"{finite_or_null('close')} AS close"),
            behind=1,
        )
        .selectExpr(
            "*",
            f"{finite_or_null(rolling.log_return('close', window))} AS log_return",
            f"try_subtract(interval_start, {rolling.earlier('interval_start', 1, window)}) AS step",
        )
        .filter(f"owned AND log_return IS NOT NULL AND step = {MINUTE}")
        .select(*CANDLE_KEY, "log_return"),
        bands=f"approx_count_distinct(symbol) DIV {BAND_SYMBOLS} + 1",
    )
    # Intervals starting on different seconds of the minute never align, so the week key includes that offset.
    tiled = (
        returns.selectExpr("*", f"pmod(xxhash64(symbol), {metrics['bands']}) AS band")
        .selectExpr("*", f"explode(sequence(0, {metrics['bands'] - 1})) AS other")
        .selectExpr("*", "least(band, other) AS low", "greatest(band, other) AS high")
        .selectExpr(
            "*",
            f"interval_start DIV {7 * DAY} * {MINUTE} + pmod(interval_start, {MINUTE}) AS week",
        )
    )
    output_schema = f"symbol_a STRING, symbol_b STRING, minutes BIGINT, {build_double_schema(MOMENTS[1:])}"
    weekly_moments = (
        ensure_parallelism(tiled, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(pair_moments, output_schema)
    )
    return _merge_moments(weekly_moments).filter(
        f"shared_minutes >= {max(min_minutes, 2)}"
    )


def _merge_moments(weekly_moments: DataFrame) -> DataFrame:
    """Pool weekly moments per pair. Means are shifted by their minimum so constant returns have exactly 0 variance."""
    over_pair = f"OVER (PARTITION BY {', '.join(_PAIR_KEY)})"
    shifted = weekly_moments.selectExpr(
        "*", *(f"mean_{side} - min(mean_{side}) {over_pair} AS {side}" for side in "ab")
    )

    def pool_comoment(within: str, mean_x: str, mean_y: str) -> str:
        between = f"sum(minutes * {mean_x} * {mean_y}) - sum(minutes * {mean_x}) * sum(minutes * {mean_y}) / sum(minutes)"
        return f"sum({within}) + ({between})"

    moment_aggs = {
        side * 2: pool_comoment(f"squares_{side}", side, side) for side in "ab"
    } | {"ab": pool_comoment("products", "a", "b")}
    return (
        shifted.groupBy(*_PAIR_KEY)
        .agg(*to_named_columns(shared_minutes="sum(minutes)", **moment_aggs))
        .selectExpr(
            *_PAIR_KEY,
            "shared_minutes",
            *(
                f"sqrt(try_divide(greatest({side * 2}, 0), shared_minutes - 1)) AS volatility_{side}"
                for side in "ab"
            ),
            "IF(aa > 0 AND bb > 0, least(greatest(ab / sqrt(aa) / sqrt(bb), -1), 1), NULL) AS correlation",
        )
    )
