"""Mixing sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its queue's cumulative
word count through that document, divided by the source's target weight. Sorting all queues by that time interleaves
them so that every prefix of the mix has the target proportions; the mix is the prefix that fills the budget. Only ids
and sizes are queued and sorted. Texts are joined back at the end.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.columns import to_named_columns
from wickline.llm.repeats import explode_slices, explode_repeats, repeat_slice_index
from wickline.llm.rows import build_row_key, pack_rows, unpack_rows
from wickline.llm.totals import hash_range_bucket, get_range_bits, with_exclusive_cumsum
from wickline.llm.words import WORD_PATTERN
from wickline.runtime import (
    SHUFFLE_PARTITIONS,
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
)

_ITEM_KEYS = ["document", "repeat"]


@dataclass(frozen=True)
class MixPlan:
    """A plan for a mix of about ``words`` words.

    ``items`` has one row per input row, and ``schedule`` has one per selected copy. ``rows`` holds the packed input,
    with identical rows stored once per slice.
    """

    rows: DataFrame
    items: DataFrame
    schedule: DataFrame
    words: float
    id_column: str

    def shares(self) -> DataFrame:
        """Return each input row's id, ``size``, ``source_size``, source ``target``, words ``taken`` and ``copies``."""
        copy_counts_df = self.schedule.groupBy(*_ITEM_KEYS).agg(
            F.count("*").alias("copies")
        )
        return self.items.join(copy_counts_df, _ITEM_KEYS, "left").select(
            F.col("document.id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.zeroifnull("copies")).alias("taken"),
            F.zeroifnull("copies").alias("copies"),
        )

    def documents(self, positions: bool = True) -> DataFrame:
        """Return the input rows in mix order, once per selected copy.

        If ``positions`` is set, add ``epoch`` (the pass over the source) and ``mix_offset`` (the preceding word count).
        """
        selected_df = self.rows.join(
            self.schedule.withColumn("slice", repeat_slice_index()),
            ["document", "slice"],
        )
        # Offsets are evenly distributed, so range partitioning needs no sampling pass over the texts.
        num_partitions = int(selected_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        partition_id = F.least(
            F.floor(F.col("mix_offset") / self.words * num_partitions),
            F.lit(num_partitions - 1),
        ).cast("int")
        sorted_df = selected_df.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("mix_offset")
        return unpack_rows(sorted_df, *(["epoch", "mix_offset"] if positions else []))


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Build a weight table by assigning ``cycle`` round-robin to the sources, in code point order with nulls last."""
    sources_df = documents.select(
        F.struct(F.isnull(source_column), F.col(source_column).alias("name")).alias(
            "source"
        )
    )
    partitioned_df = (
        sources_df.distinct()
        .repartitionByRange("source")
        .withColumn("part", F.spark_partition_id())
    )
    ranked_df = with_exclusive_cumsum(
        materialize(partitioned_df), "rank", F.lit(1), [], ["source"], F.col("part")
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    return ranked_df.select(
        F.col("source.name").alias(source_column), weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget`` words, defaulting to the word count of the corpus.

    ``weights`` has the source column and ``weight``. The budget is allocated by weight, with each source capped at
    ``max_epochs`` times its size; any excess is redistributed among the others. Whole documents are selected, up to
    and including the one that reaches the budget. The same seed gives the same mix under any partitioning.

    Null is treated as a regular source. Multiple weights for a source are summed, and sources without a positive
    weight are excluded. Documents without words are never selected. Duplicate rows and null ids count as separate
    documents; ties in finish time are broken by the seeded random order. Empty input gives an empty mix, and other
    columns pass through unchanged.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    document_key = build_row_key(documents, id_column)
    queue_key = F.struct(F.col(source_column).alias("name")).alias("queue")
    word_count = F.zeroifnull(F.regexp_count(text_column, F.lit(WORD_PATTERN))).cast(
        "long"
    )
    sizes_df = documents.select(
        document_key.alias("document"), queue_key, word_count.alias("size")
    )
    grouped_df, corpus_metrics = materialize_with_metrics(
        sizes_df.groupBy("document", "queue", "size").count(),
        words="coalesce(sum(size * count), 0)",
        largest="coalesce(max(count), 0)",
    )
    items_df = explode_repeats(grouped_df, corpus_metrics["largest"])
    budget = corpus_metrics["words"] if budget is None else budget

    source_weights_df = weights.groupBy(queue_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = (
        items_df.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights_df, "queue", "left")
    )
    targets_df, target_metrics = materialize_lookup_table(
        _with_targets(sources_df, budget, max_epochs), words="coalesce(sum(target), 0D)"
    )
    items_df = items_df.join(targets_df, "queue")
    planned_words = max(target_metrics["words"], 1.0)
    schedule_df = _build_fair_queue(items_df, planned_words, max_epochs, seed).filter(
        F.col("mix_offset") < budget
    )
    packed_df = (
        pack_rows(documents, document=document_key)
        .groupBy("document")
        .agg(*to_named_columns(row="first(`row`)", count="count(*)"))
    )
    return MixPlan(
        explode_slices(packed_df, corpus_metrics["largest"]),
        items_df,
        schedule_df,
        planned_words,
        id_column,
    )


def _with_targets(sources_df: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Compute source targets by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    sources_df = materialize(
        sources_df.withColumn(
            "weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
        )
    )
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.select(
                "queue", "source_size", F.least(cap, weight * level).alias("target")
            )
        level = next_level


def _build_fair_queue(
    items_df: DataFrame, planned_words: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return every candidate copy with its ``mix_offset``, the preceding word count in virtual finish time order."""
    spark = items_df.sparkSession
    copies_df = (
        items_df.filter("size > 0 AND target > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", *_ITEM_KEYS))
    )
    sort_keys = ["draw", *_ITEM_KEYS]
    queued_df = with_exclusive_cumsum(
        copies_df,
        "ahead",
        F.col("size"),
        ["queue", "epoch"],
        sort_keys,
        hash_range_bucket(spark, "draw"),
    )
    finish_time = F.expr("epoch * source_size + ahead + size") / (
        F.col("target") / planned_words
    )
    finish_times_df = materialize(
        queued_df.select(*sort_keys, "epoch", "size", finish_time.alias("finish"))
    )

    # Target weights sum to 1, so the mix grows by at most one word per unit of virtual time and bucket boundaries need
    # no sampling. Buckets widen gradually because queues become exhausted beyond the budget.
    range_bucket = F.floor(
        F.log1p(F.col("finish") / planned_words) * 2 ** get_range_bits(spark)
    )
    offsets_df = with_exclusive_cumsum(
        finish_times_df,
        "mix_offset",
        F.col("size"),
        [],
        ["finish", *sort_keys, "epoch"],
        range_bucket,
    )
    return offsets_df.select(*_ITEM_KEYS, "epoch", "mix_offset")
