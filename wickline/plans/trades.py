"""Jobs on raw trades. A trade is valid if it has a product, a parseable timestamp and a finite price and size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.risk import (
    HIGH_RISK_THRESHOLD,
    MEDIUM_RISK_THRESHOLD,
    RiskLevels,
)
from wickline.operators import trades
from wickline.operators.features import with_features
from wickline.operators.scoring import assess_risk
from wickline.runtime import create_scratch_folder, run_concurrently
from wickline.schemas import MINUTE
from wickline.sources.models import read_models
from wickline.sources.sinks import publish
from wickline.sources.tables import read_table, read_watchlist


def trades_to_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    medium: float = MEDIUM_RISK_THRESHOLD,
    high: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Compute the volatility forecast and risk level per symbol and minute from raw trades.

    Minutes without a forecast are retained. Writes ``invalid_trades``, ``trade_candles`` and ``risk_forecasts``.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    (candles, invalid_trades), models = run_concurrently(
        spark,
        lambda: trades.candles_and_invalid_trades(
            read_table(spark, data_dir, "trades")
        ),
        lambda: read_models(spark, data_dir),
    )

    def score_candles() -> DataFrame:
        return assess_risk(
            with_features(candles),
            models,
            ["close", "volume"],
            RiskLevels(medium, high),
        )

    risk_forecasts, *_ = run_concurrently(
        spark,
        lambda: publish(score_candles(), output_dir, "risk_forecasts"),
        lambda: publish(candles, output_dir, "trade_candles"),
        lambda: publish(invalid_trades, output_dir, "invalid_trades"),
    )
    return risk_forecasts


def watched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trades and return the valid ones whose product exactly matches a watchlist symbol."""
    watchlist = read_watchlist(spark, data_dir).toDF("product_id")
    matched_trades = read_table(spark, data_dir, "trades").join(
        watchlist, "product_id", "left_semi"
    )
    return trades.valid_trades(matched_trades).select(
        "seq", "symbol", "trade_time", "interval_start", "price", "size"
    )


def ohlcv_candles(spark: SparkSession, data_dir: str, width: int = MINUTE) -> DataFrame:
    """Build candles of ``width`` seconds from all valid trades. Open and close are determined by arrival order."""
    return trades.build_candles(
        trades.valid_trades(read_table(spark, data_dir, "trades"), width)
    )


def corrected_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild candles from deduplicated trades in event-time order, flagging differences from arrival-order candles."""
    return trades.correct_candles(
        trades.valid_trades(read_table(spark, data_dir, "trades"))
    )


def trade_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, out-of-order and late trades (received after their minute ended) per product."""
    return trades.audit_arrivals(
        trades.type_trades(read_table(spark, data_dir, "trades"))
    )


def approx_trade_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade arrival delay per product, to help choose a grace period for closing candles."""
    return trades.estimate_delays(read_table(spark, data_dir, "trades"))


def grace_period_losses(
    spark: SparkSession,
    data_dir: str,
    grace_seconds: Sequence[int] = (0, 5, 30, 120, 600),
) -> DataFrame:
    """Compute the worst-case data loss for each candidate grace period, with the watermark advancing on every trade."""
    return trades.weigh_grace_periods(
        trades.valid_trades(read_table(spark, data_dir, "trades")), grace_seconds
    )
