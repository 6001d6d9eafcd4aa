"""Rolling-window model features for each symbol's candle series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.functions import rolling
from wickline.functions.columns import alias_expressions, to_named_columns, window_spec
from wickline.functions.numbers import finite_or_null, floor_to_multiple, nan_to_null
from wickline.operators.ordered.chunks import chunk_window, split_into_chunks
from wickline.schemas import CANDLE_KEY, DAY, FEATURES

# Number of preceding candles the features depend on: a lag of 5, a window of 60 returns and one price before those.
LOOKBACK_ROWS = 65
# Number of candles in a series before its first complete set of features.
WARM_UP_ROWS = 22
# Forecast horizon, in candles.
HORIZON = 60

SCORABLE = (
    "(" + " AND ".join(f"{nan_to_null(name)} IS NOT NULL" for name in FEATURES) + ")"
)


def validate_history_depth(depth: int) -> int:
    """Return ``depth``, or raise ``ValueError`` if it is too short to reproduce the features of a full series."""
    if depth < LOOKBACK_ROWS:
        raise ValueError(
            f"A history of {depth} candles is too short: the features look back {LOOKBACK_ROWS}"
        )
    return depth


def add_features(candles: DataFrame, window: str) -> DataFrame:
    """Add ``log_return`` and the eight features, computed over ``window``. Non-finite inputs become null."""
    base_features = {
        "log_return": rolling.log_return("close", window),
        "volume_rolling_mean": rolling.rolling_mean("volume", 5, window),
        **{
            f"roc_{period}": rolling.rate_of_change("close", period, window)
            for period in (5, 22)
        },
    }
    volatility_features = {
        f"realized_vol_{period}": rolling.realized_volatility(
            "log_return", period, window
        )
        for period in (5, 22, 60)
    }
    lag_features = {
        f"lag_{lag}_vol": rolling.earlier("realized_vol_60", lag, window)
        for lag in (1, 5)
    }
    return (
        candles.selectExpr(
            "* EXCEPT (close, volume)",
            *alias_expressions(
                close=finite_or_null("close"), volume=finite_or_null("volume")
            ),
        )
        .selectExpr("*", *alias_expressions(**base_features))
        .selectExpr("*", *alias_expressions(**volatility_features))
        .selectExpr("*", *alias_expressions(**lag_features))
    )


def add_target(features: DataFrame, window: str) -> DataFrame:
    """Add ``target`` and ``target_start`` from ``HORIZON`` rows ahead in ``window``."""
    target_exprs = {
        "target": finite_or_null("realized_vol_60"),
        "target_start": "interval_start",
    }
    lead_exprs = {
        name: f"lead({expr}, {HORIZON}) OVER ({window})"
        for name, expr in target_exprs.items()
    }
    return features.selectExpr("*", *alias_expressions(**lead_exprs))


def with_features(
    candles: DataFrame,
    target: bool = False,
    keys: Sequence[str] = ("symbol",),
    versions: Sequence[str] = (),
) -> DataFrame:
    """Add the features, zero-based series ``position`` and ``chunk`` to candles with one row per key and minute.

    If ``versions`` is given, each minute is deduplicated to the row with the greatest values in those columns. If
    ``target`` is set, also add the label: ``realized_vol_60`` of the candle ``HORIZON`` rows later, at ``target_start``.
    """
    window = chunk_window(keys)
    features = add_features(
        split_into_chunks(
            candles, LOOKBACK_ROWS, HORIZON if target else 0, keys, versions=versions
        ),
        window,
    )
    if target:
        features = add_target(features, window)
    return features.filter("owned").drop("owned")


def compute_features_where(
    candles: DataFrame, condition: str, small: bool
) -> DataFrame:
    """Return the candles matching ``condition``, with their features.

    Series known to be ``small`` are not chunked, and candles before the lookback window of the first matching row
    are skipped.
    """
    if not small:
        return with_features(candles).filter(condition)
    window = window_spec(["symbol"], "interval_start")
    required_candles = (
        candles.selectExpr("*", f"row_number() OVER ({window}) AS place")
        .selectExpr(
            "*",
            f"min(IF({condition}, place, NULL)) OVER (PARTITION BY symbol) AS first_wanted",
        )
        .filter(f"place >= first_wanted - {LOOKBACK_ROWS}")
    )
    return add_features(required_candles, window).filter(condition)


def to_feature_vectors(features: DataFrame) -> DataFrame:
    """Return each candle's ``scorable`` flag and, if set, its feature vector as 32-bit floats in model order."""
    vector_expr = f"CAST(array({', '.join(FEATURES)}) AS ARRAY<FLOAT>)"
    return features.selectExpr(
        *CANDLE_KEY,
        *alias_expressions(
            scorable=SCORABLE, features=f"IF({SCORABLE}, {vector_expr}, NULL)"
        ),
    )


def aggregate_per_feature(
    features: DataFrame, keys: Sequence[str], **statistics: str
) -> DataFrame:
    """Compute ``statistics`` per group and feature. Features are aggregated together; only the results are unpivoted."""
    summary_structs = ", ".join(
        f"struct('{name}' AS feature, {', '.join(alias_expressions(**statistics)).format(name)})"
        for name in FEATURES
    )
    return (
        features.groupBy(*keys)
        .agg(*to_named_columns(summaries=f"array({summary_structs})"))
        .selectExpr(*keys, "inline(summaries)")
    )


def profile_by_day(features: DataFrame) -> DataFrame:
    """Compute the count, null count, min, mean and max of each feature per symbol and day."""
    return aggregate_per_feature(
        features.selectExpr(
            "*", f"{floor_to_multiple('interval_start', DAY)} AS day_start"
        ),
        ["symbol", "day_start"],
        value_count="count({0})",
        null_count="count(*) - count({0})",
        min_value="min({0})",
        mean_value="avg({0})",
        max_value="max({0})",
    )


def estimate_feature_quantiles(features: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate each feature's 5th, 50th and 95th percentiles per symbol, with relative rank error ``1 / accuracy``."""
    percentiles_expr = (
        f"percentile_approx({{0}}, array(0.05D, 0.5D, 0.95D), {accuracy})"
    )
    return (
        aggregate_per_feature(
            features, ["symbol"], value_count="count({0})", estimates=percentiles_expr
        )
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (estimates)",
            "estimates[0] AS p05",
            "estimates[1] AS p50",
            "estimates[2] AS p95",
        )
    )
