"""Near-duplicate detection with SimHash (Charikar, 2002), using a trie self-join on document fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.blocks import apply_blockwise, lengths_to_offsets, concat_ranges
from wickline.llm.components import with_component_leaders
from wickline.llm.hamming_trie import find_hamming_edges
from wickline.llm.rows import build_row_key, pack_rows, unpack_rows
from wickline.llm.words import LOWER_CASE, Words, flatten
from wickline.runtime import materialize, materialize_with_metrics

SHINGLE_SEED = 42


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    data, offsets = flatten(texts)
    words = Words.find(LOWER_CASE.take(data), offsets).single_spaced()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = words.starts[first_words]
    ends = words.ends[first_words + np.repeat(widths, shingle_counts) - 1]
    text_bytes = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    digests = (
        digest(text_bytes[start:end], SHINGLE_SEED)
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(digests, np.uint64, len(starts))

    fingerprints = np.zeros(len(texts), np.uint64)
    non_empty = shingle_counts > 0
    shingle_offsets = lengths_to_offsets(shingle_counts)[:-1][non_empty]
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        fingerprints[non_empty] |= (2 * bit_counts > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text. A bit is 1 if set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, the words of a shingle are joined by a space, and duplicate shingles count each time.
    A text shorter than a shingle is treated as one shingle. A null text or one without words has fingerprint 0.
    """
    return apply_blockwise(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def _cluster_fingerprints(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return each ``document`` with its fingerprint as ``node``, and each distinct node with its cluster ``leader``."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and the distance cannot be negative")
    row_key = build_row_key(documents, id_column)
    fingerprint = simhash_fingerprint(text_column, shingle_words)
    fingerprints = materialize(
        documents.select(row_key.alias("document"), fingerprint.alias("node"))
    )
    candidate = F.min(
        F.struct(F.isnull("document.id").alias("unnamed"), "document")
    ).alias("candidate")
    nodes, metrics = materialize_with_metrics(
        fingerprints.groupBy("node").agg(candidate), count="count(*)"
    )
    return fingerprints, with_component_leaders(
        nodes, find_hamming_edges(nodes, metrics["count"], max_distance)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest id in its component).

    Fingerprints within Hamming distance ``max_distance`` are connected, and are deduplicated before the self-join.
    Null texts and texts without words have fingerprint 0 and are matched as usual; long texts are not truncated.
    Duplicate rows each get a result. Rows with a null id are matched too, and a component with only null ids has a
    null ``component_id``. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints, nodes = _cluster_fingerprints(
        documents, shingle_words, max_distance, id_column, text_column
    )
    return fingerprints.join(nodes, "node").select(
        F.col("document.id").alias(id_column),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("leader.document.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each group from :func:`find_near_duplicate_groups`.

    Ties on the id are broken by content hash, and exact duplicates are kept only once.
    """
    _, nodes = _cluster_fingerprints(
        documents, shingle_words, max_distance, id_column, text_column
    )
    leaders = nodes.select("leader.document").distinct()
    packed = pack_rows(documents, document=build_row_key(documents, id_column))
    return unpack_rows(
        packed.dropDuplicates(["document"]).join(leaders, "document", "left_semi")
    )
