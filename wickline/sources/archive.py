"""Read the candle archive as time series for the models."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.candles import HAS_CANDLE_KEY, get_latest_versions
from wickline.operators.features import with_features
from wickline.schemas import CANDLE_KEY
from wickline.sources.tables import read_table


def _read_candle_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    archive_df = read_table(spark, data_dir, "candles").filter(HAS_CANDLE_KEY)
    return archive_df.select("seq", "timestamp", *CANDLE_KEY, "close", "volume")


def read_archive_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key, timestamp, close and volume of the latest version of each archived candle."""
    return get_latest_versions(_read_candle_versions(spark, data_dir)).drop("seq")


def read_archive_features(
    spark: SparkSession, data_dir: str, target: bool = False
) -> DataFrame:
    """Read the deduplicated archive with feature columns and, if ``target`` is set, the forward volatility."""
    return with_features(
        _read_candle_versions(spark, data_dir), target, versions=["timestamp", "seq"]
    ).drop("seq")
