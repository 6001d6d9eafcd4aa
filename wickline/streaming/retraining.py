"""Continuous retraining: a trainer that consumes the candle topic, and a scorer that loads the published models.

They run as separate streams with their own checkpoints, so training never blocks scoring.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.columns import to_named_columns
from wickline.functions.risk import DEFAULT_RISK_THRESHOLDS, RiskLevels
from wickline.kernels.boosting import BoostingConfig
from wickline.operators.boosting import fit_boosted_trees
from wickline.operators.candles import HISTORY_DEPTH, get_latest_versions
from wickline.operators.features import HORIZON, LOOKBACK_ROWS
from wickline.operators.ordered.chunks import find_neighbouring_days
from wickline.operators.scoring import Models
from wickline.operators.training import (
    MIN_EXAMPLES,
    replace_models,
    compute_affected_examples,
)
from wickline.runtime import materialize_lookup_table, materialize, run_concurrently
from wickline.schemas import CANDLE_SCHEMA, CANDLE_KEY, FEATURES, build_double_schema
from wickline.sources.models import list_model_versions, read_models, write_models
from wickline.sources.upserts import UpsertTable
from wickline.streaming.candles import MessageJob
from wickline.streaming.scorer import Scorer

log = logging.getLogger(__name__)

RETRAIN_EVERY = 2
REFIT_GROWTH_THRESHOLD = 0.25

_EXAMPLE_SCHEMA = f"symbol STRING, interval_start BIGINT, {build_double_schema([*FEATURES, 'target'])}"
_TRAINING_STATE_SCHEMA = "symbol STRING, examples BIGINT, fitted_on BIGINT, due BOOLEAN"


class Trainer(MessageJob):
    """Upserts each batch's training examples and refits symbols whose example count grew by the fraction ``growth``.

    The latest version of every candle is stored. However late a candle or revision arrives, the affected examples are
    inserted, updated or deleted, so they always match a full recomputation over the series.

    A refit uses all of a symbol's examples. Refits occur at geometric intervals, so their total cost is linear in the
    number of examples. Other symbols keep their current model, initially the one in ``models``. Micro-batch n publishes
    model version n + 1 if it refits any symbol.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        models: Models,
        initial_history: DataFrame | None = None,
        growth: float = REFIT_GROWTH_THRESHOLD,
        settings: BoostingConfig | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.initial_models = models
        self.growth = growth
        self.settings = settings or BoostingConfig()
        self.initial_history = initial_history
        self.ledger = self._state("ledger", _TRAINING_STATE_SCHEMA)
        self.candles = UpsertTable(
            spark, output_dir, "latest_candles", f"msg_offset BIGINT, {CANDLE_SCHEMA}"
        )
        self.examples = UpsertTable(
            spark, output_dir, "training_examples", _EXAMPLE_SCHEMA
        )

    def carried(self, batch_id: int) -> DataFrame | None:
        """Return the initial history, or ``None`` once an earlier micro-batch has stored it."""
        return (
            self.initial_history
            if self.ledger.read(before=batch_id).isEmpty()
            else None
        )

    def take(self, versions: DataFrame, batch_id: int, small: bool) -> None:
        incoming_df = get_latest_versions(versions.drop("is_new"), "msg_offset")
        (keys_df, _), _ = run_concurrently(
            self.spark,
            lambda: materialize_lookup_table(
                incoming_df.selectExpr(*CANDLE_KEY, "true AS arrived")
            ),
            lambda: self.candles.upsert(incoming_df, batch_id),
        )
        changes_df, _ = materialize_lookup_table(self._changed_examples(keys_df))
        # Write the training state first, as it depends on the pre-upsert examples. A retry reuses the written state.
        self.ledger.replace(
            self._counted(changes_df, self.ledger.read(before=batch_id)), batch_id
        )
        (state_df, stats), _ = run_concurrently(
            self.spark,
            lambda: materialize_lookup_table(
                self.ledger.read(before=batch_id + 1), due="count_if(due)"
            ),
            lambda: self.examples.upsert(changes_df, batch_id),
        )
        if stats["due"]:
            self._refit(
                self.examples.read(among=state_df.filter("due").select("symbol")),
                batch_id + 1,
            )
            log.info(
                "Model version %d refits %d of %d symbols",
                batch_id + 1,
                stats["due"],
                stats["rows"],
            )

    def _changed_examples(self, keys_df: DataFrame) -> DataFrame:
        """Recompute the examples affected by the keys in ``keys_df``, using stored candles from the surrounding days."""
        days_df, _ = materialize_lookup_table(
            find_neighbouring_days(
                self.candles.unmerged(), keys_df, LOOKBACK_ROWS + HORIZON
            )
        )
        candles_df = self.candles.read(among=days_df).select(
            *CANDLE_KEY, "close", "volume"
        )
        return compute_affected_examples(
            materialize(candles_df.join(keys_df, list(CANDLE_KEY), "left"))
        )

    def _counted(self, changes_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the training state after applying ``changes_df``, flagging symbols that need a refit as ``due``."""
        added_df = changes_df.selectExpr("symbol", "bigint(target IS NOT NULL)", "0L")
        replaced_df = self.examples.read(
            among=changes_df.select(*CANDLE_KEY)
        ).selectExpr("symbol", "-1L", "0L")
        needs_refit = f"examples >= greatest({MIN_EXAMPLES}, fitted_on + 1, fitted_on * {1 + self.growth})"
        return (
            state_df.drop("due")
            .union(added_df)
            .union(replaced_df)
            .groupBy("symbol")
            .agg(
                *to_named_columns(examples="sum(examples)", fitted_on="max(fitted_on)")
            )
            .selectExpr(
                "symbol",
                "examples",
                f"IF({needs_refit}, examples, fitted_on) AS fitted_on",
                f"{needs_refit} AS due",
            )
        )

    def _refit(self, examples: DataFrame, version: int) -> None:
        published_versions = list_model_versions(self.spark, self.output_dir)
        if version not in published_versions:
            current_models = (
                read_models(self.spark, self.output_dir)
                if published_versions
                else self.initial_models
            )
            fitted_models = fit_boosted_trees(materialize(examples), self.settings)
            write_models(
                *replace_models(current_models, *fitted_models),
                self.output_dir,
                version,
            )


class RefreshingScorer(Scorer):
    """A scorer that loads the latest model version from ``trained_dir`` between micro-batches.

    Predictions include a ``model_version`` column; 0 denotes the initial models.
    """

    prediction_layout = f"{Scorer.prediction_layout}, model_version BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        models: Models,
        initial_history: DataFrame | None = None,
        risk: RiskLevels = DEFAULT_RISK_THRESHOLDS,
        depth: int = HISTORY_DEPTH,
        *,
        trained_dir: str,
    ) -> None:
        super().__init__(spark, output_dir, models, initial_history, risk, depth)
        self.trained_dir = trained_dir
        self._version = None

    def _predict(self, features: DataFrame) -> DataFrame:
        latest_version = max(
            list_model_versions(self.spark, self.trained_dir), default=None
        )
        if latest_version != self._version:
            self.models, self._version = (
                read_models(self.spark, self.trained_dir, latest_version),
                latest_version,
            )
        return (
            super()
            ._predict(features)
            .selectExpr("*", f"{self._version or 0}L AS model_version")
        )
