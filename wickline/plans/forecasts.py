"""Jobs that score candles with the stored models and evaluate those models."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.risk import (
    HIGH_RISK_THRESHOLD,
    MEDIUM_RISK_THRESHOLD,
    RiskLevels,
)
from wickline.functions.times import bucket_start
from wickline.operators import evaluation, messages
from wickline.operators.candles import HISTORY_DEPTH, HAS_CANDLE_KEY, get_archive_tail
from wickline.operators.hindsight import compute_point_in_time_features
from wickline.operators.reports import RECENCY_COLUMNS, get_latest_per_candle
from wickline.operators.revisions import rescore_revisions
from wickline.operators.scoring import Models, assess_risk, predict
from wickline.runtime import (
    repartition_small_scan,
    materialize,
    create_scratch_folder,
    run_concurrently,
)
from wickline.schemas import CANDLE_KEY, FORECAST
from wickline.sources.archive import read_archive_features
from wickline.sources.models import read_models
from wickline.sources.sinks import publish
from wickline.sources.tables import read_history, read_predictions, read_table
from wickline.sources.upserts import UpsertTable


def _load_features_and_models(
    spark: SparkSession, data_dir: str, target: bool = False
) -> tuple[DataFrame, Models]:
    return run_concurrently(
        spark,
        lambda: read_archive_features(spark, data_dir, target),
        lambda: read_models(spark, data_dir),
    )


def forecast_volatility(
    spark: SparkSession,
    data_dir: str,
    medium: float = MEDIUM_RISK_THRESHOLD,
    high: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Score every archived candle with its symbol's tree model and label the forecast HIGH, MEDIUM or LOW."""
    features, models = _load_features_and_models(spark, data_dir)
    return models.score(features, risk=RiskLevels(medium, high)).drop("has_trees")


def backfill_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    medium: float = MEDIUM_RISK_THRESHOLD,
    high: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Score the full archive in one run and write the candle history that bootstraps the live scorer.

    Writes ``predictions``, ``candle_history`` and ``unkeyed_candles``; a rerun overwrites all three.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    archive = read_table(spark, data_dir, "candles")

    def score_and_publish() -> DataFrame:
        predictions = predict(
            *_load_features_and_models(spark, data_dir), RiskLevels(medium, high)
        )
        return publish(predictions, output_dir, "predictions")

    published_predictions, *_ = run_concurrently(
        spark,
        score_and_publish,
        lambda: publish(get_archive_tail(archive), output_dir, "candle_history"),
        lambda: publish(
            archive.filter(f"NOT {HAS_CANDLE_KEY}"), output_dir, "unkeyed_candles"
        ),
    )
    return published_predictions


def replay_live_scoring(
    spark: SparkSession, data_dir: str, depth: int = HISTORY_DEPTH
) -> DataFrame:
    """Reproduce the output of a scorer on a one-minute trigger, using point-in-time features for each batch."""
    decoded = messages.decode_messages(
        repartition_small_scan(read_table(spark, data_dir, "candle_messages"))
    )
    batched_candles = messages.extract_candles(
        decoded, f"{bucket_start('appended_at')} AS batch_minute"
    )
    features, models = run_concurrently(
        spark,
        lambda: compute_point_in_time_features(
            read_history(spark, data_dir), batched_candles, depth
        ),
        lambda: read_models(spark, data_dir),
    )
    forecasts = assess_risk(features, models, ["batch_minute", "close"])
    return forecasts.selectExpr("batch_minute", "* EXCEPT (batch_minute)")


def rescore_revised_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore candles that revisions may affect, returning the forecast and risk signal before and after.

    The current results are upserted into ``current_forecasts`` by symbol and minute.
    """
    rescored = materialize(
        rescore_revisions(
            read_table(spark, data_dir, "candles"), read_models(spark, data_dir)
        )
    )
    updates = rescored.selectExpr(
        *CANDLE_KEY, f"current_forecast AS {FORECAST}", "current_risk AS risk_signal"
    )
    UpsertTable(
        spark,
        output_dir or create_scratch_folder(spark),
        "current_forecasts",
        updates.schema.toDDL(),
    ).upsert(updates)
    return rescored


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored candles per symbol and break down unscored candles by reason."""
    return evaluation.explain_coverage(*_load_features_and_models(spark, data_dir))


def model_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored candles that visit each tree node to identify dead branches and unused models."""
    return evaluation.count_node_traffic(*_load_features_and_models(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each symbol's forecasts against realized volatility over the next 60 candles and a naive baseline."""
    return evaluation.backtest(*_load_features_and_models(spark, data_dir, target=True))


def risk_signal_accuracy(
    spark: SparkSession,
    data_dir: str,
    medium: float = MEDIUM_RISK_THRESHOLD,
    high: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Build a confusion matrix of predicted versus realized risk levels."""
    return evaluation.build_signal_confusion_matrix(
        *_load_features_and_models(spark, data_dir, target=True),
        RiskLevels(medium, high),
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each symbol's forecasts depend on each of the eight features."""
    return evaluation.measure_importance(*_load_features_and_models(spark, data_dir))


def live_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored forecasts of each scorer run to detect runs with less accurate models."""
    predictions = read_predictions(spark, data_dir).select(
        "symbol", *RECENCY_COLUMNS, FORECAST, "current_volatility"
    )
    return evaluation.evaluate_stored_forecasts(get_latest_per_candle(predictions))
