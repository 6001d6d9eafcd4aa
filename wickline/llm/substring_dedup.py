"""Exact deduplication of word sequences, using the super-k-mer partitioning of Deorowicz et al. (2015).

1. Split each text into super-k-mers and count the occurrences of every minimiser. A minimiser that occurs once has no
   duplicate windows, so its bucket is pruned without shuffling any text.
2. Shuffle the remaining super-k-mers to their minimiser's bucket as packed strings.
3. Split each hot bucket where its strings differ from its most frequent one. The parts that near-duplicates share are
   split off and deduplicated into a few strings, and the rest goes, still packed, to finer buckets.
4. Sort the windows in each bucket to count them exactly. Buckets that are still hot are partitioned by window across
   all tasks.
5. Emit the windows that occur once and remove all other candidates from their texts. This avoids shuffling results
   back to every copy of a frequent passage.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.columns import with_columns_evaluated_once
from wickline.llm.blocks import apply_blockwise
from wickline.llm.rows import build_row_key
from wickline.llm.super_kmers import (
    cut_repeats,
    find_super_kmers,
    list_grams,
    pack_super_kmers,
    single_windows,
    split_super_kmers,
)
from wickline.runtime import materialize_lookup_table, materialize, releasing_shuffles

BUCKET_SIGHTINGS = 1_024

_SUPER_KMERS_SCHEMA = "struct<minimiser array<bigint>, first array<int>, windows array<smallint>, sightings array<smallint>>"
_PIECES_SCHEMA = (
    "array<struct<minimiser bigint, shift int, windows smallint, packed string>>"
)
_RESULT_SCHEMA = """struct<text string, n_words bigint, n_removed bigint,
                    removed_spans array<struct<first_word bigint, n_words bigint>>>"""


def _find_candidates(texts: DataFrame, window: int, minimiser_words: int) -> DataFrame:
    """Return each document's super-k-mers whose minimiser occurs more than once in the corpus."""
    find_kmers = partial(
        find_super_kmers, window=window, minimiser_words=minimiser_words
    )
    super_kmers = materialize(
        texts.select(
            "document",
            apply_blockwise(find_kmers, _SUPER_KMERS_SCHEMA, "text").alias("all"),
        )
    )
    kmer_arrays = super_kmers.select("document", "all.*")
    occurrences = kmer_arrays.selectExpr("inline(arrays_zip(minimiser, sightings))")
    counts = occurrences.groupBy("minimiser").agg(F.sum("sightings").alias("seen"))
    repeated = materialize(
        counts.filter("seen > 1").selectExpr(
            "minimiser", f"seen > {BUCKET_SIGHTINGS} AS crowded"
        )
    )
    candidates = kmer_arrays.selectExpr(
        "document", "inline(arrays_zip(minimiser, first, windows))"
    ).join(repeated, "minimiser")
    candidate = F.struct("minimiser", "crowded", "first", "windows")
    return materialize(
        candidates.groupBy("document").agg(F.collect_set(candidate).alias("suspects"))
    )


def _pack_candidate_strings(
    texts: DataFrame, candidates: DataFrame, window: int, crowded: bool
) -> DataFrame:
    """Return the candidates in either the hot (``crowded``) or other buckets, with their words as ``packed`` strings."""
    selected = candidates.selectExpr(
        "document", f"filter(suspects, one -> one.crowded = {crowded}) AS suspects"
    )
    strings = apply_blockwise(
        partial(pack_super_kmers, window=window), "array<string>", "text", "suspects"
    )
    return (
        texts.join(selected.filter("size(suspects) > 0"), "document")
        .select(
            "document",
            "suspects.minimiser",
            "suspects.first",
            "suspects.windows",
            strings.alias("packed"),
        )
        .selectExpr(
            "document",
            "inline(arrays_zip(minimiser, first, windows, packed))",
            "1L AS copies",
        )
    )


def _merge_duplicate_strings(strings: DataFrame) -> DataFrame:
    """Deduplicate the strings in each bucket, summing their ``copies`` and keeping the location of one occurrence."""
    location = F.min(F.struct("document", "first")).alias("place")
    deduplicated = strings.groupBy("minimiser", "windows", "packed").agg(
        F.sum("copies").alias("copies"), location
    )
    return deduplicated.select("minimiser", "windows", "packed", "copies", "place.*")


def _split_hot_buckets(
    strings: DataFrame, window: int, minimiser_words: int
) -> DataFrame:
    """Split the strings in hot buckets into distinct pieces, each keyed by the minimiser of a finer bucket."""
    deduplicated = materialize(_merge_duplicate_strings(strings))
    most_frequent = deduplicated.groupBy("minimiser").agg(
        F.max(F.struct("copies", "packed"))["packed"].alias("packed")
    )
    ngrams = apply_blockwise(
        partial(list_grams, minimiser_words=minimiser_words), "array<bigint>", "packed"
    )
    reference_ngrams = most_frequent.select(
        "minimiser", F.array_distinct(ngrams).alias("usual")
    )
    ngram_lookup, _ = materialize_lookup_table(
        reference_ngrams, rows="coalesce(sum(size(usual)), 0)"
    )
    split_kmers = partial(
        split_super_kmers, window=window, minimiser_words=minimiser_words
    )
    pieces = (
        deduplicated.join(ngram_lookup, "minimiser")
        .withColumn(
            "pieces",
            apply_blockwise(
                split_kmers, _PIECES_SCHEMA, "packed", "minimiser", "usual"
            ),
        )
        .selectExpr("document", "first", "copies", "inline(pieces)")
        .withColumn("first", F.expr("first + shift"))
    )
    return materialize(_merge_duplicate_strings(pieces))


def _single_in_crowds(strings: DataFrame, window: int) -> DataFrame:
    """Find the windows that occur once in buckets too large for one task. Duplicates are combined map-side."""
    window_text = f"concat_ws(' ', slice(words, shift + 1, {window}))"
    return (
        with_columns_evaluated_once(
            strings.select("packed", "copies", "document", "first"),
            words="split(packed, ' ')",
        )
        .selectExpr("*", f"explode(sequence(0, size(words) - {window})) AS shift")
        .selectExpr(
            "document", "first + shift AS first", "copies", f"{window_text} AS spelled"
        )
        .groupBy(F.xxhash64("spelled").alias("sort_prefix"), "spelled")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("document", "first")).alias("place"),
        )
        .filter("copies = 1")
        .selectExpr("place.*", "1S AS windows")
    )


def _find_unique_spans(strings: DataFrame, pieces: DataFrame, window: int) -> DataFrame:
    """Return each document's spans of candidate windows that occur only once, in unsplit ``strings`` or ``pieces``."""
    bucket_sizes = pieces.groupBy("minimiser").agg(F.sum("windows").alias("windows"))
    hot_buckets, _ = materialize_lookup_table(
        bucket_sizes.filter(f"windows > {BUCKET_SIGHTINGS * window}").select(
            "minimiser"
        )
    )
    hot_spans = _single_in_crowds(
        pieces.join(hot_buckets, "minimiser", "left_semi"), window
    )
    regular_spans = (
        strings.unionByName(pieces.join(hot_buckets, "minimiser", "left_anti"))
        .drop("windows")
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(
            partial(single_windows, window=window), hot_spans.schema.toNullable()
        )
    )
    span = F.struct("first", "windows")
    return (
        regular_spans.union(hot_spans)
        .groupBy("document")
        .agg(F.collect_list(span).alias("cleared"))
    )


def remove_repeated_windows(
    documents: DataFrame,
    window: int = 35,
    minimiser_words: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs at another position in the corpus.

    Returns each input row's id, remaining text, original ``n_words``, ``n_removed``, and ``removed_spans`` in word
    positions. Words are compared bytewise; hashes are only used for bucketing, and ``minimiser_words`` only affects
    performance. Windows are counted on the original input, and all occurrences are removed, including those in
    duplicate rows.

    Null texts stay null, texts shorter than a window are unchanged, and long texts are not truncated. Null and
    duplicate ids are allowed. Other columns are ignored. Empty input gives empty output.
    """
    if window < 1 or minimiser_words < 1:
        raise ValueError("A window and a minimiser need at least one word")
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    texts = texts.select(build_row_key(texts, "id").alias("document"), "text")
    minimiser_words = min(minimiser_words, window)
    with releasing_shuffles(documents.sparkSession):
        candidates = _find_candidates(texts, window, minimiser_words)
        pieces = _split_hot_buckets(
            _pack_candidate_strings(texts, candidates, window, crowded=True),
            window,
            minimiser_words,
        )
    unique_spans = _find_unique_spans(
        _pack_candidate_strings(texts, candidates, window, crowded=False),
        pieces,
        window,
    )
    dedup_result = apply_blockwise(
        partial(cut_repeats, window=window),
        _RESULT_SCHEMA,
        "text",
        "suspects",
        "cleared",
    )
    # Packing and removal join the texts on the same key so that they reuse one shuffle.
    deduplicated = texts.join(
        candidates.join(unique_spans, "document", "left"), "document", "left"
    ).withColumn("cut", dedup_result)
    output_columns = [
        F.col("document.id").alias(id_column),
        F.col("cut.text").alias(text_column),
    ]
    return deduplicated.select(
        *output_columns, "cut.n_words", "cut.n_removed", "cut.removed_spans"
    )
