"""Exact running (expanding-window) quantiles at every step of a series."""

import math
from functools import partial

from pyspark.sql import DataFrame

from wickline.functions.columns import to_named_columns
from wickline.functions.numbers import double
from wickline.kernels.ranks import running_statistics
from wickline.operators.ordered.newest import get_latest_per_key
from wickline.operators.ordered.running import partition_by_range
from wickline.runtime import materialize_lookup_table, materialize, ensure_parallelism

TILE_ROWS = 100_000

_RESULT_SCHEMA = (
    "series BIGINT, step BIGINT, value_count BIGINT, mean DOUBLE, quantile DOUBLE"
)


def running_quantile(values: DataFrame, fraction: float) -> DataFrame:
    """Compute the running ``value_count``, ``mean`` and interpolated ``quantile`` per ``series`` and ``step``.

    Nulls are ignored, and all three results are 0 until the first non-null value. A series of up to ``TILE_ROWS`` rows
    is processed in one task; longer series are split into tiles.
    """
    compute_stats = partial(running_statistics, fraction=fraction)
    long_series_counts = values.groupBy("series").count().filter(f"count > {TILE_ROWS}")
    long_series, metrics = materialize_lookup_table(
        long_series_counts, values="sum(count)"
    )
    if not metrics["rows"]:
        return values.groupBy("series").applyInArrow(
            lambda table: compute_stats(table), _RESULT_SCHEMA
        )

    short_series_values = values.join(long_series, "series", "left_anti")
    tiles = _split_into_tiles(
        values.join(long_series, "series", "left_semi"), fraction, metrics["values"]
    )
    partitioned = ensure_parallelism(
        tiles.unionByName(short_series_values, allowMissingColumns=True),
        "series",
        "tile",
    )
    tile_results = partitioned.groupBy("series", "tile").applyInArrow(
        lambda table: compute_stats(table), _RESULT_SCHEMA
    )
    # When a step spans several tiles, only the last tile has its complete result.
    return get_latest_per_key(tile_results, ["series", "step"], ["value_count"])


def _split_into_tiles(values: DataFrame, fraction: float, row_count: int) -> DataFrame:
    """Range-partition series by step into equal-sized tiles, each with the state it needs from earlier tiles.

    A tile of n values moves the quantile by at most n ranks among the earlier values. Rows are therefore also
    range-partitioned by value into equal-sized bands, and a tile receives only the earlier values in the two or three
    bands containing those ranks (as rows with a null step), along with ``earlier_count``, ``earlier_sum`` and
    ``skipped``, the number of earlier values below those bands.

    Tile size grows with the square root of the row count, which keeps the tile-by-band counts table far smaller than
    the input.
    """
    num_partitions = math.ceil(row_count / max(TILE_ROWS, 4 * math.isqrt(row_count)))
    points = materialize(
        values.selectExpr("*", "monotonically_increasing_id() AS serial")
    )
    for sort_column, partition_column in (("value", "band"), ("step", "tile")):
        points = partition_by_range(
            points, ["series", sort_column, "serial"], num_partitions
        ).withColumnRenamed("slab", partition_column)

    tile_band_stats = materialize(
        points.groupBy("series", "tile", "band").agg(
            *to_named_columns(held="count(value)", added="sum(value)")
        )
    )
    over_earlier_tiles = "OVER (PARTITION BY series ORDER BY tile ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    tile_stats = (
        tile_band_stats.groupBy("series", "tile")
        .agg(*to_named_columns(held="sum(held)", added="sum(added)"))
        .selectExpr(
            "series",
            "tile",
            "held AS own_count",
            f"coalesce(sum(held) {over_earlier_tiles}, 0) AS earlier_count",
            f"sum(added) {over_earlier_tiles} AS earlier_sum",
            f"min(tile) {over_earlier_tiles} AS first_tile",
        )
    )
    required_bands = materialize(
        _find_required_bands(tile_band_stats, tile_stats, fraction)
    )
    # Include both tile and band in the join key to spread the few hot bands across all tasks.
    earlier_tiles_expr = "explode(sequence(first_tile, tile - 1))"
    required_tile_bands = required_bands.selectExpr(
        "series", "band", "tile AS target", f"{earlier_tiles_expr} AS tile"
    )
    earlier_values = (
        points.filter("value IS NOT NULL")
        .join(required_tile_bands.hint("shuffle_hash"), ["series", "tile", "band"])
        .selectExpr("series", "target AS tile", "value")
    )
    skipped_counts = required_bands.groupBy("series", "tile").agg(
        *to_named_columns(skipped="min(below)")
    )
    return (
        points.select("series", "tile", "step", "value")
        .unionByName(earlier_values, allowMissingColumns=True)
        .unionByName(
            tile_stats.select("series", "tile", "earlier_count", "earlier_sum"),
            allowMissingColumns=True,
        )
        .unionByName(skipped_counts, allowMissingColumns=True)
    )


def _find_required_bands(
    tile_band_stats: DataFrame, tile_stats: DataFrame, fraction: float
) -> DataFrame:
    """Return the bands whose earlier values each tile needs, with the count of earlier values ``below`` each band."""
    over_band = "OVER (PARTITION BY series, band ORDER BY tile)"
    last_tiles = tile_stats.groupBy("series").agg(
        *to_named_columns(last_tile="max(tile)")
    )
    earlier_band_counts = (
        tile_band_stats.join(last_tiles, "series")
        .selectExpr(
            "*",
            f"sum(held) {over_band} AS so_far",
            f"coalesce(lead(tile) {over_band}, last_tile) AS valid_until",
        )
        .filter("tile < valid_until")
        .selectExpr(
            "series",
            "band",
            "so_far",
            "explode(sequence(tile + 1, valid_until)) AS tile",
        )
    )
    last_rank = f"floor({double(fraction)} * (earlier_count + own_count - 1))"
    return (
        earlier_band_counts.selectExpr(
            "*",
            "sum(so_far) OVER (PARTITION BY series, tile ORDER BY band) - so_far AS below",
        )
        .join(tile_stats.hint("shuffle_hash"), ["series", "tile"])
        .filter(
            f"so_far > 0 AND below + so_far >= {last_rank} - own_count AND below <= {last_rank} + 1"
        )
    )
