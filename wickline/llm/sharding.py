"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards; no hash ring or lookup table is needed. Going from n
to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wickline.functions.columns import to_named_columns
from wickline.llm.repeats import is_hot_key, explode_repeats
from wickline.llm.rows import build_row_key, pack_rows, unpack_rows
from wickline.llm.totals import hash_range_bucket, with_exclusive_cumsum
from wickline.runtime import materialize

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each unsigned 64-bit key. Each key takes about ln(num_shards) jumps."""
    shard_ids = np.zeros(len(keys), np.int32)
    active, states = np.arange(len(keys)), keys
    while len(active):
        states = states * _LCG_MULTIPLIER + np.uint64(1)
        targets = (shard_ids[active] + 1.0) * (2.0**31 / ((states >> 33) + 1.0))
        in_range = targets < num_shards
        active = active[in_range]
        states = states[in_range]
        shard_ids[active] = targets[in_range]
    return shard_ids


def compute_shard_id(df: DataFrame, key: str, num_shards: int) -> Column:
    """Return each row's shard id. Integer keys are used as is, others are hashed with XXH64; null maps to shard 0."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    def jump_hash_batch(keys: pa.Array) -> pa.Array:
        return pa.array(
            jump_hash(keys.fill_null(0).to_numpy().view(np.uint64), num_shards)
        )

    is_integral = isinstance(df.select(key).schema[0].dataType, IntegralType)
    numeric_key = (
        F.col(key).cast("long")
        if is_integral
        else F.when(F.col(key).isNotNull(), F.xxhash64(key))
    )
    return F.arrow_udf(jump_hash_batch, "int")(numeric_key)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based, contiguous index within its shard.

    Slots are ordered by a hash of the whole row, so the order is pseudorandom but deterministic, and no single task
    numbers a whole shard or key. Rows with equal keys, including duplicates, share a shard and get different slots;
    null keys map to shard 0. Other values may be null, empty or long. Output columns overwrite input columns of the
    same name. Empty input gives empty output. ``df`` is read three times.
    """
    row_key = build_row_key(df, key)
    sharded = pack_rows(
        df,
        shard=compute_shard_id(df, key, num_shards),
        draw=F.xxhash64(row_key),
        document=row_key,
    )
    cumsum_kwargs = {
        "groups": ["shard"],
        "order": ["draw", "document"],
        "ranged": hash_range_bucket(df.sparkSession, "draw"),
    }
    max_count = (
        sharded.groupBy("draw").count().agg(F.zeroifnull(F.max("count"))).first()[0]
    )
    if is_hot_key(max_count):
        groups = sharded.groupBy("shard", "draw", "document").agg(
            *to_named_columns(row="first(`row`)", count="count(*)")
        )
        with_first_slot = with_exclusive_cumsum(
            materialize(groups), "first_slot", F.col("count"), **cumsum_kwargs
        )
        numbered = explode_repeats(with_first_slot, max_count).withColumn(
            "slot", F.expr("first_slot + repeat")
        )
    else:
        numbered = with_exclusive_cumsum(sharded, "slot", F.lit(1), **cumsum_kwargs)
    return unpack_rows(numbered, "shard", "slot")


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with their old ``shard`` and new ``grown_shard``."""
    sharded = df.withColumns(
        {
            "shard": compute_shard_id(df, key, num_shards),
            "grown_shard": compute_shard_id(df, key, new_num_shards),
        }
    )
    return sharded.filter("shard != grown_shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned as ``shard=<n>`` with files in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")
