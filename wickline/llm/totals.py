"""Cumulative sums over arbitrarily large groups.

Rows are split into range buckets along the sort order. A window function computes the sum within each bucket, and
per-bucket totals provide the offsets between buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.runtime import SHUFFLE_PARTITIONS


def get_range_bits(spark: SparkSession) -> int:
    """Return log2 of a range bucket count large enough to fill the shuffle partitions evenly."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS)).bit_length() + 2


def hash_range_bucket(spark: SparkSession, hash_column: str) -> Column:
    """Map a 64-bit hash to an equal-width range bucket, preserving the hash order."""
    return F.shiftright(hash_column, 64 - get_range_bits(spark))


def with_exclusive_cumsum(
    df: DataFrame,
    name: str,
    amount: Column,
    groups: Sequence[str],
    order: Sequence[str],
    ranged: Column,
) -> DataFrame:
    """Add a column ``name`` with the sum of ``amount`` over the preceding rows of the same group.

    The range bucket ``ranged`` must be non-decreasing along ``order``, and neither it nor ``groups`` may be null.
    ``df`` is read twice.
    """
    df = df.withColumn("range", ranged)
    keys = [*groups, "range"]
    group_window = (
        Window.partitionBy(*groups)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = df.groupBy(*keys).agg(F.sum(amount).alias("range_total"))
    offsets_df = totals_df.select(
        *keys,
        F.zeroifnull(F.sum("range_total").over(group_window)).alias("range_offset")
    )
    cumulative_sum = F.col("range_offset") + F.zeroifnull(
        F.sum(amount).over(bucket_window)
    )
    return (
        df.join(offsets_df, keys)
        .withColumn(name, cumulative_sum)
        .drop("range", "range_offset")
    )
