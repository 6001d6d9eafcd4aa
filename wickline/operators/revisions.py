"""Rescore candles whose features are affected by a revision."""

from pyspark.sql import DataFrame

from wickline.functions import rolling
from wickline.functions.columns import alias_expressions
from wickline.functions.numbers import finite_or_null
from wickline.functions.risk import DEFAULT_RISK_THRESHOLDS, RiskLevels
from wickline.operators.candles import HAS_CANDLE_KEY
from wickline.operators.features import LOOKBACK_ROWS, add_features
from wickline.operators.ordered.chunks import chunk_window, split_into_chunks
from wickline.operators.scoring import Models
from wickline.schemas import CANDLE_KEY, FEATURES, FORECAST


def rescore_revisions(
    archive: DataFrame, models: Models, risk: RiskLevels = DEFAULT_RISK_THRESHOLDS
) -> DataFrame:
    """Score the first and current versions of each candle that has a revision in its lookback window.

    Features are computed only for the affected candles and their lookback rows. Both versions of a candle are kept
    in one row, so the two series share a single shuffle and sort.
    """
    values_expr = f"struct({finite_or_null('close')} AS close, {finite_or_null('volume')} AS volume)"
    versions = archive.filter(HAS_CANDLE_KEY).select(
        *CANDLE_KEY, "timestamp", "seq", "close", "volume"
    )
    window_spec = chunk_window()
    required_candles = (
        split_into_chunks(
            versions,
            LOOKBACK_ROWS,
            versions=["timestamp", "seq"],
            first=f"min_by({values_expr}, seq)",
        )
        .selectExpr(*CANDLE_KEY, "chunk", "owned", "first", f"{values_expr} AS current")
        .selectExpr("*", "NOT first <=> current AS revised")
        .selectExpr(
            "*",
            f"owned AND {rolling.rolling_aggregate('max(revised)', LOOKBACK_ROWS + 1, window_spec)} AS touched",
        )
        .selectExpr(
            "*",
            f"max(touched) OVER ({window_spec} ROWS BETWEEN CURRENT ROW AND {LOOKBACK_ROWS} FOLLOWING) AS needed",
        )
        .filter("needed")
    )
    features = _add_version_features(
        _add_version_features(required_candles, "first"), "current"
    ).filter("touched")
    return models.score(
        features, ["revised"], risk, prefixes=["first_", "current_"]
    ).selectExpr(
        *CANDLE_KEY,
        "revised",
        f"first_{FORECAST} AS first_forecast",
        "first_risk_signal AS first_risk",
        f"current_{FORECAST} AS current_forecast",
        "current_risk_signal AS current_risk",
    )


def _add_version_features(chunked: DataFrame, version: str) -> DataFrame:
    """Add features computed from the close and volume in the ``version`` struct column, prefixed with its name."""
    features = add_features(chunked.selectExpr("*", f"{version}.*"), chunk_window())
    return features.selectExpr(
        *chunked.columns,
        *alias_expressions(**{f"{version}_{name}": name for name in FEATURES}),
    )
