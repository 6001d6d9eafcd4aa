"""Select training examples, split them chronologically and fit models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from wickline.functions.columns import alias_expressions, to_named_columns
from wickline.functions.numbers import double, finite_or_null
from wickline.kernels.boosting import BoostingConfig
from wickline.operators.boosting import fit_boosted_trees
from wickline.operators.evaluation import rmse
from wickline.operators.features import (
    HORIZON,
    LOOKBACK_ROWS,
    SCORABLE,
    add_features,
    add_target,
)
from wickline.operators.ordered.chunks import chunk_window, split_into_chunks
from wickline.operators.scoring import Models
from wickline.runtime import materialize_lookup_table, materialize, run_concurrently
from wickline.schemas import CANDLE_KEY, FEATURES, FORECAST

MIN_EXAMPLES = 100
MIN_TRAINING_EXAMPLES = 20
HOLDOUT_DIVISOR = 5
FOLDS = 4


def select_examples(features: DataFrame) -> DataFrame:
    """Return the rows that have all eight features and a target."""
    return features.filter(f"{SCORABLE} AND target IS NOT NULL")


def compute_affected_examples(candles: DataFrame) -> DataFrame:
    """Compute features and target from ``HORIZON`` rows before each ``arrived`` candle to ``LOOKBACK_ROWS`` after it.

    The target is null for rows that are not valid examples. ``candles`` may omit rows only if they are more than
    ``LOOKBACK_ROWS + HORIZON`` rows from every candle marked ``arrived``.
    """
    window_spec = chunk_window()
    arrival_window = (
        f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {HORIZON} FOLLOWING"
    )
    return (
        add_target(
            add_features(
                split_into_chunks(candles, LOOKBACK_ROWS, HORIZON), window_spec
            ),
            window_spec,
        )
        .selectExpr(
            "*",
            f"max(IF(arrived, position, NULL)) OVER ({arrival_window}) AS last_arrival",
        )
        .filter(f"owned AND last_arrival >= position - {LOOKBACK_ROWS}")
        .selectExpr(*CANDLE_KEY, *FEATURES, f"IF({SCORABLE}, target, NULL) AS target")
    )


def index_examples(features: DataFrame) -> DataFrame:
    """Materialize the examples and add a zero-based chronological ``index`` and ``example_count`` per symbol.

    Symbols with fewer than ``MIN_EXAMPLES`` examples are dropped.
    """
    chunk_index_expr = f"row_number() OVER ({chunk_window()}) - 1 AS place"
    examples = materialize(
        select_examples(features).selectExpr(
            *CANDLE_KEY, *FEATURES, "target", "chunk", chunk_index_expr
        )
    )
    offsets, _ = materialize_lookup_table(
        examples.groupBy("symbol", "chunk")
        .count()
        .selectExpr(
            "symbol",
            "chunk",
            "sum(count) OVER (PARTITION BY symbol ORDER BY chunk) - count AS earlier",
            "sum(count) OVER (PARTITION BY symbol) AS example_count",
        )
        .filter(f"example_count >= {MIN_EXAMPLES}")
    )
    return examples.join(offsets, ["symbol", "chunk"]).selectExpr(
        "* EXCEPT (earlier, place)", "earlier + place AS index"
    )


def split_train_holdout(indexed_examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set and a holdout of each symbol's latest 20%, adding the ``train_rows`` count.

    The ``HORIZON`` examples between the two are purged to prevent leakage: their targets overlap the holdout candles.
    """
    holdout_size_expr = f"(example_count + {HOLDOUT_DIVISOR - 1}) DIV {HOLDOUT_DIVISOR}"
    with_train_rows = indexed_examples.selectExpr(
        "*", f"example_count - {holdout_size_expr} - {HORIZON} AS train_rows"
    )
    return with_train_rows.filter("index < train_rows"), with_train_rows.filter(
        f"index >= train_rows + {HORIZON}"
    )


def fit_pooled_model(
    examples: DataFrame, symbols: DataFrame, config: BoostingConfig
) -> tuple[DataFrame, DataFrame]:
    """Fit one model on the examples of all symbols. Return a route to it for each of ``symbols``, and its nodes."""
    pooled_routes, nodes = fit_boosted_trees(
        examples.selectExpr("'all' AS symbol", *FEATURES, "target"), config
    )
    route = pooled_routes.first()
    model_id, base_score = (route.model_id, route.base_score) if route else (0, 0.0)
    route_exprs = alias_expressions(
        model_id=f"{model_id}L", base_score=double(base_score), split_op="'<'"
    )
    return symbols.selectExpr("symbol", *route_exprs), nodes


def replace_models(
    models: Models, routes: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert new models by symbol and return the merged routes and nodes. Other symbols keep their existing models.

    New IDs are offset past the retained IDs to avoid collisions, and unreferenced old models are dropped.
    """
    retained_routes = models.routes.join(routes, "symbol", "left_anti")
    retained_nodes = models.nodes.join(retained_routes, "model_id", "left_semi").select(
        nodes.columns
    )
    retained_ids = retained_routes.select("model_id").unionByName(
        retained_nodes.select("model_id", "node_id"), allowMissingColumns=True
    )
    model_offset, node_offset = retained_ids.selectExpr(
        "coalesce(max(model_id) + 1, 0)", "coalesce(max(node_id) + 1, 0)"
    ).first()
    model_offset -= routes.selectExpr("least(min(model_id), 0)").first()[0]
    offsets = {
        "model_id": model_offset,
        "node_id": node_offset,
        "left_id": node_offset,
        "right_id": node_offset,
    }

    def offset_ids(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: df[name] + offset
                for name, offset in offsets.items()
                if name in df.columns
            }
        )

    return retained_routes.unionByName(offset_ids(routes)), retained_nodes.unionByName(
        offset_ids(nodes)
    )


def compare_models(
    examples: DataFrame, current: Models, candidates: Models
) -> DataFrame:
    """Return current and candidate RMSE for each symbol with a candidate, and whether the candidate is ``promoted``.

    RMSE is null if any forecast is missing or non-finite. Promotion requires at least ``MIN_EXAMPLES`` examples and
    a non-null candidate RMSE that is lower than the current RMSE, if there is one.
    """
    passthrough_columns = [*CANDLE_KEY, *FEATURES, "target"]
    eval_examples = examples.join(candidates.routes, "symbol", "left_semi")
    current_scores = current.score(eval_examples, passthrough_columns).selectExpr(
        *passthrough_columns,
        f"{FORECAST} AS incumbent",
        "risk_signal AS incumbent_risk",
    )
    rmse_exprs = {
        name: f"IF(count({finite_or_null(forecast_column)}) = count(*), {rmse(forecast_column)}, NULL)"
        for name, forecast_column in (
            ("current_rmse", "incumbent"),
            ("candidate_rmse", FORECAST),
        )
    }
    metrics = (
        candidates.score(current_scores, ["target", "incumbent", "incumbent_risk"])
        .groupBy("symbol")
        .agg(
            *to_named_columns(
                examples="count(*)",
                **rmse_exprs,
                risk_changes="count_if(NOT risk_signal <=> incumbent_risk)",
            )
        )
    )
    candidate_is_better = "candidate_rmse IS NOT NULL AND (current_rmse IS NULL OR current_rmse > candidate_rmse)"
    return candidates.routes.join(metrics, "symbol", "left").selectExpr(
        "symbol",
        "model_id",
        "coalesce(examples, 0) AS examples",
        *rmse_exprs,
        "coalesce(risk_changes, 0) AS risk_changes",
        f"{candidate_is_better} AND examples >= {MIN_EXAMPLES} AS promoted",
    )


def walk_forward(
    indexed_examples: DataFrame, depths: Sequence[int], config: BoostingConfig
) -> DataFrame:
    """Forecast each fold after the first with models trained on the examples before it, one column per depth.

    Each (fold, symbol) pair is encoded as a synthetic symbol so that all folds are fitted and scored together.
    """
    fold_start_expr = f"(fold * example_count + {FOLDS - 1}) DIV {FOLDS}"
    fold_examples = (
        indexed_examples.selectExpr("*", f"explode(sequence(1, {FOLDS - 1})) AS fold")
        .selectExpr("*", f"{fold_start_expr} - {HORIZON} AS train_rows")
        .filter(f"train_rows >= {MIN_TRAINING_EXAMPLES}")
        .selectExpr(
            "* EXCEPT (symbol)",
            "symbol AS product",
            "concat(string(fold), ':', symbol) AS symbol",
        )
    )
    train_set = fold_examples.filter("index < train_rows")
    test_set = fold_examples.filter(f"{FOLDS} * index DIV example_count = fold")

    def fit_models(depth: int) -> Models:
        return Models(*fit_boosted_trees(train_set, config._replace(max_depth=depth)))

    test_set = test_set.select(
        *CANDLE_KEY, "product", "fold", "train_rows", "target", *FEATURES
    )
    for depth, models in zip(
        depths,
        run_concurrently(
            indexed_examples.sparkSession,
            *(partial(fit_models, depth) for depth in depths),
        ),
    ):
        passthrough_columns = test_set.columns
        test_set = models.score(test_set, passthrough_columns).selectExpr(
            *passthrough_columns, f"{FORECAST} AS forecast_depth_{depth}"
        )
    forecast_columns = [f"forecast_depth_{depth}" for depth in depths]
    return test_set.selectExpr(
        "product AS symbol",
        "fold",
        "interval_start",
        "train_rows",
        "target",
        "realized_vol_60",
        *forecast_columns,
    )


def choose_depths(forecasts: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Compute RMSE per symbol, fold and depth. Each symbol's smallest depth with the lowest mean RMSE is ``chosen``."""
    # Sum the errors for all depths in one aggregation, in the same order, so that identical forecasts tie exactly.
    rmse_map_entries = ", ".join(
        f"{depth}, {rmse(f'forecast_depth_{depth}')}" for depth in depths
    )
    fold_window = "PARTITION BY symbol, max_depth ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return (
        forecasts.groupBy("symbol", "fold", "train_rows")
        .agg(
            *to_named_columns(
                test_rows="count(*)",
                naive_rmse=rmse("realized_vol_60"),
                errors=f"map({rmse_map_entries})",
            )
        )
        .selectExpr("*", "explode(errors) AS (max_depth, rmse)")
        .selectExpr(
            "*", f"struct(avg(rmse) OVER ({fold_window}), max_depth) AS standing"
        )
        .selectExpr(
            "*", "standing = min(standing) OVER (PARTITION BY symbol) AS chosen"
        )
        .select(
            "symbol",
            "fold",
            "max_depth",
            "train_rows",
            "test_rows",
            "naive_rmse",
            "rmse",
            "chosen",
        )
    )
