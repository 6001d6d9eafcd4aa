"""Jobs that run each corpus operator with its production settings on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from wickline.llm import (
    licences,
    mixing,
    pieces,
    quality,
    sharding,
    simhash,
    token_files,
)
from wickline.llm.embedding_dedup import find_near_duplicate_vectors
from wickline.llm.line_dedup import remove_repeated_chunks
from wickline.llm.substring_dedup import remove_repeated_windows
from wickline.llm.text_counts import with_text_counts
from wickline.runtime import materialize, create_scratch_folder
from wickline.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3

# DuckDB SQL equivalent of substring_dedup.
SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        AS spelled
    FROM words
), starts AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY spelled) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def _read_texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *more)


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def round_trip_pieces(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return each row's sampled ``piece_ids``, piece count, decoded text and whether the round trip is lossless."""
    vocabulary = pieces.load_vocabulary(
        _resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL)
    )
    tokenized = pieces.encode_and_decode(
        documents.select("doc_id", "text"), vocabulary, alpha, seed
    )
    checks = [
        "bigint(coalesce(array_size(piece_ids), 0)) AS n_pieces",
        "decoded_text <=> text AS lossless",
    ]
    return tokenized.selectExpr("doc_id", "piece_ids", *checks, "decoded_text")


def plan_standard_mix(documents: DataFrame, seed: int = 0) -> mixing.MixPlan:
    """Plan a corpus-sized mix, with source weights cycling through 1, 2, 3 and at most three epochs per source."""
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, max_epochs=MAX_EPOCHS, seed=seed)


def sampled_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Encode every document into a sampled SentencePiece segmentation, and decode it again."""
    return round_trip_pieces(_read_texts(spark, data_dir), tokenizer_dir, alpha, seed)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    return simhash.find_near_duplicate_groups(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def token_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Arrow files of token ids, and read back each document's position and checksum.

    Files are written to ``output_dir``, or to a scratch directory if it is not given.
    """
    output_path = output_dir or create_scratch_folder(spark)
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, BYTE_TOKENIZER)
    token_files.write_token_files(
        _read_texts(spark, data_dir),
        output_path,
        tokenizer_path,
        token_files.PackingConfig(END_ID),
    )
    return token_files.read_checksums(spark, output_path)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks within and across documents, keeping the first occurrence."""
    return remove_repeated_chunks(_read_texts(spark, data_dir))


def licence_scan(
    spark: SparkSession, data_dir: str, prose_rows: int = 1_000
) -> DataFrame:
    """Detect each document's licences, using a classifier trained with ``prose_rows`` corpus lines as prose."""
    documents = _read_texts(spark, data_dir)
    scanner = licences.train_scanner(licences.sample_prose(documents, prose_rows))
    return licences.scan_licences(documents, scanner).drop("text")


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each embedding's group and count of same-label matches with cosine similarity >= ``threshold``."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 35) -> DataFrame:
    """Remove repeated ``window``-word spans, and return each document's word counts and remaining text's SHA-256."""
    normalized_text = (
        r"trim(regexp_replace(text, r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    )
    deduplicated = remove_repeated_windows(_read_texts(spark, data_dir), window)
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(coalesce({normalized_text}, ''), 256) AS kept_sha256",
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after resharding to ``shards + 1``."""
    metadata = _read_texts(spark, data_dir).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) + 1 AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'key' AS law",
    )
    sharded = sharding.assign_shards(materialize(metadata), shards)
    return sharded.withColumn(
        "grown_shard", sharding.compute_shard_id(sharded, "doc_id", shards + 1)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and per-language cutoffs calibrated on the ``labels`` table."""
    text_counts = materialize(
        with_text_counts(_read_texts(spark, data_dir, "lang")).drop("text")
    )
    evaluated = quality.apply_quality_rules(
        text_counts,
        quality.calibrate_cutoffs(text_counts, read_table(spark, data_dir, "labels")),
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return how many words :func:`plan_standard_mix` samples from each document, with its source's size and target."""
    return plan_standard_mix(_read_texts(spark, data_dir, "source"), seed).shares()
