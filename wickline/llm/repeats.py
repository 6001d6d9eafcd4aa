"""Number duplicate rows, which share every key and so cannot be spread across partitions by a shuffle.

Duplicates are aggregated into one row with a count, then exploded again. Large groups are split into slices so that
many tasks can explode them in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.runtime import SHUFFLE_PARTITIONS

SLICE_ROWS = 2**16


def is_hot_key(row_count: int) -> bool:
    """Return whether ``row_count`` duplicate rows are too many for one task."""
    return row_count > SLICE_ROWS


def explode_slices(groups: DataFrame, max_count: int) -> DataFrame:
    """Explode each ``document`` into one row per ``slice`` of its ``count``, which must not exceed ``max_count``."""
    if not is_hot_key(max_count):
        return groups.withColumn("slice", F.lit(0).cast("long"))
    sliced = groups.withColumn(
        "slice", F.expr(f"explode(sequence(0, (count - 1) DIV {SLICE_ROWS}))")
    )
    # Without an explicit partition count, AQE would coalesce these tiny partitions back into one task.
    return sliced.repartition(
        int(groups.sparkSession.conf.get(SHUFFLE_PARTITIONS)), "document", "slice"
    )


def explode_repeats(groups: DataFrame, max_count: int) -> DataFrame:
    """Explode each ``document`` into ``count`` rows, numbered from 0 in ``repeat``."""
    repeat_expr = f"explode(sequence(slice * {SLICE_ROWS}, least((slice + 1) * {SLICE_ROWS}, count) - 1))"
    return (
        explode_slices(groups, max_count)
        .withColumn("repeat", F.expr(repeat_expr))
        .drop("slice", "count")
    )


def repeat_slice_index() -> Column:
    """Return the :func:`explode_slices` slice index for a row produced by :func:`explode_repeats`."""
    return F.expr(f"repeat DIV {SLICE_ROWS}")
