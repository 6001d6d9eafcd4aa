"""Jobs that fit models to the candle archive.

An example is a candle with all eight features and a target: the volatility of the next 60 candles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.risk import DEFAULT_RISK_THRESHOLDS
from wickline.kernels.boosting import BoostingConfig
from wickline.operators import baselines, model_files, training
from wickline.operators.boosting import fit_boosted_trees
from wickline.operators.features import SCORABLE
from wickline.operators.scoring import Models
from wickline.runtime import materialize, create_scratch_folder, run_concurrently
from wickline.schemas import CANDLE_KEY, FEATURES, FORECAST
from wickline.sources.archive import read_archive_features, read_archive_series
from wickline.sources.models import read_model_files, read_models, write_models
from wickline.sources.sinks import publish
from wickline.sources.tables import read_table

_DEFAULTS = BoostingConfig()


def ewma_volatility(
    spark: SparkSession, data_dir: str, decay: float = baselines.EWMA_DECAY
) -> DataFrame:
    """Forecast volatility from an exponentially weighted moving average of squared returns. No model is required."""
    forecasts = baselines.ewma(read_archive_series(spark, data_dir), decay)
    return forecasts.selectExpr(
        "*", f"{DEFAULT_RISK_THRESHOLDS.signal('ewma_volatility')} AS risk_signal"
    )


def fit_garch_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model for each symbol with at least 100 returns, as a baseline for the tree models."""
    return baselines.fit_garch(read_archive_series(spark, data_dir))


def fit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression on the three realized volatilities for each symbol with at least 100 examples."""
    return baselines.fit_linear(
        training.select_examples(read_archive_features(spark, data_dir, target=True))
    )


def train_volatility_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = _DEFAULTS.trees,
    max_depth: int = _DEFAULTS.max_depth,
) -> DataFrame:
    """Train a boosted-tree model for each symbol with at least 100 examples, and score its holdout set (latest 20%).

    Writes ``model_routes`` and ``model_nodes``, then reloads the models from those tables for scoring.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    examples = training.index_examples(
        read_archive_features(spark, data_dir, target=True)
    )
    train_df, holdout_df = training.split_train_holdout(examples)
    version = write_models(
        *fit_boosted_trees(train_df, BoostingConfig(trees, max_depth)), output_dir
    )
    scored_df = read_models(spark, output_dir, version).score(
        holdout_df, ["train_rows", "target"]
    )
    return scored_df.select(*CANDLE_KEY, "train_rows", "target", FORECAST)


def train_fallback_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = _DEFAULTS.trees,
    max_depth: int = _DEFAULTS.max_depth,
) -> DataFrame:
    """Train a pooled model on the routed symbols, and forecast the scorable candles of unrouted symbols.

    Writes ``model_routes`` and ``model_nodes`` that route those symbols to the new model.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    routed_symbols = read_table(spark, data_dir, "model_routes").selectExpr(
        "symbol", "true AS routed"
    )
    scorable_df = (
        read_archive_features(spark, data_dir, target=True)
        .filter(SCORABLE)
        .select(*CANDLE_KEY, *FEATURES, "target")
    )
    flagged_df = materialize(scorable_df.join(routed_symbols, "symbol", "left"))
    unrouted_df = flagged_df.filter("routed IS NULL")
    model_tables = training.fit_pooled_model(
        training.select_examples(flagged_df.filter("routed")),
        unrouted_df.select("symbol").distinct(),
        BoostingConfig(trees, max_depth),
    )
    scored_df = read_models(
        spark, output_dir, write_models(*model_tables, output_dir)
    ).score(unrouted_df, ["target"])
    return scored_df.filter("has_trees").select(
        *CANDLE_KEY, "target", FORECAST, "risk_signal"
    )


def walk_forward_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = _DEFAULTS.trees,
    depths: Sequence[int] = (2, 4),
) -> DataFrame:
    """Tune each symbol's tree depth by training on an expanding window and testing on the next 25% of its examples.

    Writes the test forecasts used to compute the errors to ``tuning_forecasts``.
    """
    examples = training.index_examples(
        read_archive_features(spark, data_dir, target=True)
    )
    forecasts = training.walk_forward(examples, depths, BoostingConfig(trees))
    return training.choose_depths(
        publish(forecasts, output_dir, "tuning_forecasts"), depths
    )


def import_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert XGBoost models saved as JSON into ``model_routes`` and ``model_nodes``, and list their nodes.

    Reads the ``model_files`` table, falling back to ``<symbol>.json`` files in ``data_dir``. Each symbol is routed to
    its most recently saved valid file. Invalid files are listed in ``rejected_model_files`` with a reason.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    validated_files = materialize(
        model_files.validate_files(read_model_files(spark, data_dir))
    )
    accepted_files = model_files.select_valid_files(validated_files)
    rejected_files = validated_files.filter("reason IS NOT NULL")
    run_concurrently(
        spark,
        lambda: write_models(*model_files.to_model_tables(accepted_files), output_dir),
        lambda: publish(
            rejected_files.select("file_id", "symbol", "saved_at", "reason"),
            output_dir,
            "rejected_model_files",
        ),
    )
    return model_files.list_nodes(accepted_files).drop("root_id")


def promote_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each symbol's latest saved model against its current one on the archive, and promote it if better.

    Returns both errors per symbol, and writes a model set in which all other symbols keep their current models.
    """
    validated_files = materialize(
        model_files.validate_files(read_model_files(spark, data_dir))
    )
    features, current_models, candidate_models = run_concurrently(
        spark,
        lambda: read_archive_features(spark, data_dir, target=True),
        lambda: read_models(spark, data_dir),
        lambda: Models(
            *model_files.to_model_tables(
                model_files.select_valid_files(validated_files).filter("routed")
            )
        ),
    )
    comparison_df = materialize(
        training.compare_models(
            training.select_examples(features), current_models, candidate_models
        )
    )
    promoted_df = comparison_df.filter("promoted")
    promoted_tables = (
        df.join(promoted_df, "model_id", "left_semi")
        for df in (candidate_models.routes, candidate_models.nodes)
    )
    write_models(
        *training.replace_models(current_models, *promoted_tables),
        output_dir or create_scratch_folder(spark),
    )
    return comparison_df.withColumnRenamed("model_id", "file_id")
