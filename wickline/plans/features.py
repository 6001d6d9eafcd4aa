"""Jobs that compute and profile model features from the candle archive."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import features
from wickline.operators.correlations import MIN_SHARED_MINUTES, correlate_returns
from wickline.schemas import CANDLE_KEY, FEATURES
from wickline.sources.archive import read_archive_features, read_archive_series
from wickline.sources.sinks import publish


def candle_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the log return and the eight rolling features of every candle, and write ``candle_features``."""
    features_df = read_archive_features(spark, data_dir).select(
        *CANDLE_KEY, "close", "volume", "log_return", *FEATURES
    )
    return publish(features_df, output_dir, "candle_features")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag scorable candles and assemble their feature vectors in model input order."""
    return features.to_feature_vectors(read_archive_features(spark, data_dir))


def feature_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature per symbol and day to monitor drift and missing values."""
    return features.profile_by_day(read_archive_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature quantiles per symbol to check tree split and risk thresholds against real inputs."""
    return features.estimate_feature_quantiles(read_archive_features(spark, data_dir))


def return_correlations(
    spark: SparkSession, data_dir: str, min_minutes: int = MIN_SHARED_MINUTES
) -> DataFrame:
    """Correlate one-minute returns for each symbol pair to distinguish market-wide from symbol-specific risk."""
    return correlate_returns(read_archive_series(spark, data_dir), min_minutes)
