"""Model evaluation on real features: coverage, accuracy and feature importance."""

from pyspark.sql import Column, DataFrame

from wickline.functions.columns import alias_expressions, to_named_columns
from wickline.functions.numbers import finite_or_null
from wickline.functions.risk import DEFAULT_RISK_THRESHOLDS, RiskLevels
from wickline.kernels.forest import count_visits, measure_shifts
from wickline.operators.features import (
    HORIZON,
    SCORABLE,
    WARM_UP_ROWS,
    aggregate_per_feature,
)
from wickline.operators.ordered.chunks import chunk_window, split_into_chunks
from wickline.operators.ordered.quantiles import CLAMPED_VALUE, with_bracket
from wickline.operators.scoring import Models
from wickline.runtime import materialize_lookup_table, materialize_with_metrics
from wickline.schemas import CANDLE_KEY, FEATURES, FORECAST, build_double_schema


def explain_coverage(features: DataFrame, models: Models) -> DataFrame:
    """Count each symbol's candles with a forecast, and break down the rest by the first applicable reason."""
    outcome_conditions = {
        "forecasts": f"{FORECAST} IS NOT NULL",
        "no_model": "NOT has_trees",
        "warming_up": f"position < {WARM_UP_ROWS}",
        "missing_feature": "NOT scorable",
        "model_failed": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in outcome_conditions.items()
    )
    return (
        models.score(
            features.selectExpr("*", f"{SCORABLE} AS scorable"),
            ["position", "scorable"],
        )
        .selectExpr("symbol", "model_id", f"CASE {when_clauses} END AS outcome")
        .groupBy("symbol", "model_id")
        .agg(
            *to_named_columns(
                candle_count="count(*)",
                **{
                    name: f"count_if(outcome = '{name}')" for name in outcome_conditions
                },
            )
        )
    )


def count_node_traffic(features: DataFrame, models: Models) -> DataFrame:
    """Count how many rows with a forecast pass through each tree node."""
    visits = models.apply(
        features.select(*CANDLE_KEY, *FEATURES),
        count_visits,
        "node_id BIGINT, visits BIGINT",
    )
    totals = visits.groupBy("node_id").agg(*to_named_columns(visits="sum(visits)"))
    return models.nodes.join(totals, "node_id", "left").selectExpr(
        "node_id",
        "model_id",
        "tree_id",
        "leaf_value IS NOT NULL AS is_leaf",
        "coalesce(visits, 0) AS row_count",
    )


def _score_labeled_rows(
    features: DataFrame, models: Models, risk: RiskLevels = DEFAULT_RISK_THRESHOLDS
) -> DataFrame:
    """Score the rows that have a ``target`` and keep those with a forecast."""
    scored = models.score(
        features.filter("target IS NOT NULL"), ["target", "realized_vol_60"], risk
    )
    return scored.filter(f"{FORECAST} IS NOT NULL")


def rmse(forecast: str) -> str:
    """Return the aggregate expression for the root mean squared error of ``forecast`` against ``target``."""
    return f"sqrt(avg(pow({forecast} - target, 2)))"


def _error_metrics(naive_forecast: str) -> list[Column]:
    return to_named_columns(
        pairs="count(*)",
        bias=f"avg({FORECAST} - target)",
        mae=f"avg(abs({FORECAST} - target))",
        rmse=rmse(FORECAST),
        naive_rmse=rmse(naive_forecast),
    )


def backtest(features: DataFrame, models: Models) -> DataFrame:
    """Compute forecast error metrics per symbol, with current volatility as the naive baseline."""
    return (
        _score_labeled_rows(features, models)
        .groupBy("symbol")
        .agg(*_error_metrics("realized_vol_60"))
    )


def build_signal_confusion_matrix(
    features: DataFrame, models: Models, risk: RiskLevels = DEFAULT_RISK_THRESHOLDS
) -> DataFrame:
    """Compute the count and share of each realized risk level, per symbol and forecast risk level."""
    return (
        _score_labeled_rows(features, models, risk)
        .groupBy(
            "symbol",
            "risk_signal",
            *to_named_columns(realized_signal=risk.signal("target")),
        )
        .agg(*to_named_columns(pairs="count(*)"))
        .selectExpr(
            "*", "pairs / sum(pairs) OVER (PARTITION BY symbol, risk_signal) AS share"
        )
    )


def measure_importance(features: DataFrame, models: Models) -> DataFrame:
    """Measure, per symbol and feature, how much forecasts change when the feature is replaced by its lower median."""
    scored = (
        models.score(features, FEATURES)
        .filter(f"{FORECAST} IS NOT NULL")
        .select(*CANDLE_KEY, *FEATURES)
    )
    materialized, metrics = materialize_with_metrics(scored, count="count(*)")
    # Trees compare 32-bit floats and rounding preserves order, so float precision is enough for the medians.
    feature_values = materialized.selectExpr(
        "symbol",
        f"posexplode(array({', '.join(FEATURES)})::ARRAY<FLOAT>) AS (place, value)",
    )
    pivot_aggs = {
        f"typical_{name}": f"max(median) FILTER (WHERE place = {index})"
        for index, name in enumerate(FEATURES)
    }
    medians, _ = materialize_lookup_table(
        with_bracket(
            feature_values, ["symbol", "place"], 0.5, metrics["count"], rough_first=True
        )
        .groupBy("symbol", "place")
        .agg(
            *to_named_columns(
                median=f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {CLAMPED_VALUE})"
            )
        )
        .groupBy("symbol")
        .agg(*to_named_columns(**pivot_aggs))
    )
    shifts = models.apply(
        materialized.join(medians, "symbol"),
        measure_shifts,
        f"symbol STRING, {build_double_schema(FEATURES)}",
    )
    return aggregate_per_feature(
        shifts,
        ["symbol"],
        row_count="count(*)",
        mean_shift="avg({0})",
        max_shift="max({0})",
    )


def evaluate_stored_forecasts(scores: DataFrame) -> DataFrame:
    """Evaluate stored forecasts against the volatility stored ``HORIZON`` candles later, per run and symbol.

    ``scores`` must have one prediction per candle. The later prediction may come from a different run.
    """
    finite_exprs = alias_expressions(
        **{name: finite_or_null(name) for name in (FORECAST, "current_volatility")}
    )
    return (
        split_into_chunks(
            scores.selectExpr("run_id", *CANDLE_KEY, *finite_exprs),
            behind=0,
            ahead=HORIZON,
        )
        .selectExpr(
            "*",
            f"lead(current_volatility, {HORIZON}) OVER ({chunk_window()}) AS target",
        )
        .filter(
            f"owned AND {FORECAST} IS NOT NULL AND current_volatility IS NOT NULL AND target IS NOT NULL"
        )
        .groupBy("run_id", "symbol")
        .agg(*_error_metrics("current_volatility"))
    )
