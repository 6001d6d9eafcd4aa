"""Train one gradient-boosted tree model per symbol, in parallel across symbols.

A model with at most ``TASK_ROWS`` examples is trained in a single task. For larger models, the examples stay
distributed and only their aggregated histograms are collected, once per tree level. Both paths use every example and
produce identical models.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wickline.functions.columns import to_named_columns
from wickline.functions.numbers import double
from wickline.kernels.boosting import (
    NUM_BINS,
    FIXED_POINT_UNIT,
    BoostingConfig,
    Tree,
    compute_bin_edges,
    serialize_model,
    fit_in_memory,
    grow_trees,
    build_histogram,
    assign_bins,
    update_residuals,
    value_counts,
)
from wickline.kernels.forest import build_feature_matrix
from wickline.runtime import materialize_lookup_table, materialize, ensure_parallelism
from wickline.schemas import FEATURES

TASK_ROWS = 500_000
# Number of large models trained concurrently. Limits the histograms and trees transferred per job.
MAX_CONCURRENT_MODELS = 256

# Residuals are checkpointed after this many trees; between checkpoints, each pass reapplies the newer trees.
_TREES_PER_CHECKPOINT = 6
_MODEL_SCHEMA = (
    "symbol STRING, base_score DOUBLE, "
    "nodes ARRAY<STRUCT<tree_id BIGINT, place BIGINT, feature STRING, threshold DOUBLE, leaf_value DOUBLE>>"
)
_SHARD_SCHEMA = "model BIGINT, bins BINARY, residuals BINARY"


def fit_boosted_trees(
    examples: DataFrame, settings: BoostingConfig
) -> tuple[DataFrame, DataFrame]:
    """Fit ``target`` on the eight features for each ``symbol`` and return ``model_routes`` and ``model_nodes`` rows.

    Model IDs are assigned in symbol order. ``examples`` is read several times, so it should be materialized.
    """
    training_df = examples.selectExpr(
        "symbol",
        *(f"float({name}) AS {name}" for name in FEATURES),
        f"bigint(rint(target / {double(FIXED_POINT_UNIT)})) AS units",
    )
    symbol_stats = training_df.groupBy("symbol").agg(
        *to_named_columns(examples="count(*)", total="sum(units)")
    )
    symbol_stats, metrics = materialize_lookup_table(
        symbol_stats.selectExpr(
            "*", "bigint(row_number() OVER (ORDER BY symbol)) - 1 AS model_id"
        ),
        large=f"count_if(examples > {TASK_ROWS})",
    )
    large_symbols = symbol_stats.filter(f"examples > {TASK_ROWS}")
    small_training_df = (
        training_df.join(large_symbols, "symbol", "left_anti")
        if metrics["large"]
        else training_df
    )
    models = (
        ensure_parallelism(small_training_df, "symbol")
        .groupBy("symbol")
        .applyInArrow(lambda group: fit_in_memory(group, settings), _MODEL_SCHEMA)
    )
    pending_symbols = large_symbols.toLocalIterator() if metrics["large"] else iter(())
    while model_batch := list(islice(pending_symbols, MAX_CONCURRENT_MODELS)):
        models = models.unionByName(
            _fit_distributed(training_df, model_batch, settings)
        )

    models_with_ids = materialize(
        models.join(symbol_stats.select("symbol", "model_id"), "symbol")
    )
    tree_offset = f"(model_id * {settings.trees} + tree_id) * {2 << settings.max_depth}"
    nodes = models_with_ids.selectExpr("model_id", "inline(nodes)").selectExpr(
        f"{tree_offset} + place AS node_id",
        "model_id",
        "tree_id",
        "feature",
        "threshold",
        f"IF(leaf_value IS NULL, {tree_offset} + 2 * place, NULL) AS left_id",
        f"IF(leaf_value IS NULL, {tree_offset} + 2 * place + 1, NULL) AS right_id",
        "leaf_value",
    )
    return (
        models_with_ids.selectExpr(
            "symbol", "model_id", "base_score", "'<' AS split_op"
        ),
        nodes,
    )


def _fit_distributed(
    training_df: DataFrame, model_batch: Sequence[Row], settings: BoostingConfig
) -> DataFrame:
    """Train the models in ``model_batch`` on shards of binned examples, without shuffling the shards."""
    symbols = [model["symbol"] for model in model_batch]
    base_scores = [model["total"] // model["examples"] for model in model_batch]
    training_df = training_df.filter(F.col("symbol").isin(symbols))
    edges = _compute_bin_edges(training_df, symbols)

    def bin_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_index, group in _split_by_model(batches, symbols):
            yield _build_shard(
                model_index,
                assign_bins(build_feature_matrix(group), edges[model_index]),
                group["units"].to_numpy() - base_scores[model_index],
            )

    shards = training_df.mapInArrow(bin_examples, _SHARD_SCHEMA)
    rounds: list[list[Tree]] = []
    while len(rounds) < settings.trees:
        num_rounds = min(_TREES_PER_CHECKPOINT, settings.trees - len(rounds))
        new_rounds, shards = _boost(
            materialize(shards), len(symbols), num_rounds, settings
        )
        rounds += new_rounds
    model_tables = [
        serialize_model(*model)
        for model in zip(symbols, base_scores, zip(*rounds), edges)
    ]
    return training_df.sparkSession.createDataFrame(
        pa.concat_tables(model_tables), _MODEL_SCHEMA
    )


def _split_by_model(
    batches: Iterator[pa.RecordBatch], symbols: Sequence[str]
) -> Iterator[tuple[int, pa.Table]]:
    for batch in batches:
        model_indices = pc.index_in(batch["symbol"], pa.array(symbols)).to_numpy()
        for model_index in np.unique(model_indices).tolist():
            yield model_index, pa.table(batch.filter(model_indices == model_index))


def _build_shard(
    model_index: int, bins: np.ndarray, residuals: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "model": [model_index],
            "bins": [bins.tobytes()],
            "residuals": [residuals.tobytes()],
        }
    )


def _compute_bin_edges(training_df: DataFrame, symbols: Sequence[str]) -> np.ndarray:
    """Compute bin edges per model and feature. At edge precision, cardinality stays low regardless of row count."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_index, group in _split_by_model(batches, symbols):
            for model_feature_index, feature_values in enumerate(
                build_feature_matrix(group).T, model_index * len(FEATURES)
            ):
                values, counts = value_counts(feature_values)
                yield pa.record_batch(
                    {
                        "line": np.full(len(values), model_feature_index),
                        "value": values,
                        "count": counts,
                    }
                )

    def select_edges(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("value")
        edges = compute_bin_edges(
            counts["value"].to_numpy(), counts["count"].to_numpy()
        )
        return pa.table(
            {"line": pa.repeat(counts["line"][0], len(edges)), "edge": edges}
        )

    edges = (
        training_df.mapInArrow(count_values, "line BIGINT, value FLOAT, count BIGINT")
        .groupBy("line", "value")
        .agg(*to_named_columns(count="sum(count)"))
        .groupBy("line")
        .applyInArrow(select_edges, "line BIGINT, edge FLOAT")
        .toArrow()
        .sort_by([("line", "ascending"), ("edge", "ascending")])
    )
    return edges["edge"].to_numpy().reshape(len(symbols), len(FEATURES), NUM_BINS - 1)


def _boost(
    shards: DataFrame, num_models: int, num_rounds: int, settings: BoostingConfig
) -> tuple[list[list[Tree]], DataFrame]:
    """Grow ``num_rounds`` more trees per model. Return the new trees and the shards with updated residuals."""
    new_rounds: list[list[Tree]] = []

    def read_updated_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            for model_index, packed_bins, packed_residuals in zip(
                batch["model"].to_pylist(), batch["bins"], batch["residuals"]
            ):
                bins = np.frombuffer(packed_bins.as_buffer(), np.uint8).reshape(
                    len(FEATURES), -1
                )
                residuals = np.frombuffer(packed_residuals.as_buffer(), np.int64)
                new_trees = [trees[model_index] for trees in new_rounds]
                yield model_index, bins, update_residuals(
                    residuals, bins, new_trees, settings.max_depth
                )

    def compute_histograms(partial_trees: list[Tree], level: int) -> np.ndarray:
        shape = (num_models, 2, 1 << level, len(FEATURES), NUM_BINS)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape, np.int64)
            for model_index, bins, residuals in read_updated_shards(batches):
                sums[model_index] += build_histogram(
                    bins, residuals, partial_trees[model_index], level
                )
            nonzero_cells = np.flatnonzero(sums)
            yield pa.record_batch(
                {"cell": nonzero_cells, "amount": sums.ravel()[nonzero_cells]}
            )

        partial_sums = shards.mapInArrow(
            aggregate_partition, "cell BIGINT, amount BIGINT"
        )
        cell_totals = (
            partial_sums.groupBy("cell")
            .agg(*to_named_columns(amount="sum(amount)"))
            .toArrow()
        )
        histograms = np.zeros(shape, np.int64)
        histograms.put(cell_totals["cell"].to_numpy(), cell_totals["amount"].to_numpy())
        return histograms

    for _ in range(num_rounds):
        new_rounds.append(grow_trees(num_models, compute_histograms, settings))
    return new_rounds, shards.mapInArrow(
        lambda batches: (
            _build_shard(*shard) for shard in read_updated_shards(batches)
        ),
        _SHARD_SCHEMA,
    )
