"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the SparkSession, the previous stage's output, and the data directory. Every stage except the last
preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from wickline.llm import jobs
from wickline.llm.line_dedup import without_repeated_chunks
from wickline.llm.quality import filter_by_quality
from wickline.llm.simhash import drop_near_duplicates
from wickline.sources.sinks import publish
from wickline.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (including null and empty texts) or their language's certified cutoffs.

    Languages with too few or no labels use only the base rules. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence, and drop documents with no lines left.

    Null and empty texts pass through unchanged, and identical rows count as one document.
    """
    return without_repeated_chunks(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in mix order, each sampled zero to three times.

    A null source is treated as its own source. Texts with no words are dropped.
    """
    return jobs.plan_standard_mix(docs).documents(positions=False)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a sampled SentencePiece segmentation and its decoded text for each row. Null texts get null ids."""
    return jobs.round_trip_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. The result is empty if the input is empty or a stage drops every row.

    Each stage's output is written as Parquet to ``output_dir`` (scratch space by default) and read by the next stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), output_dir, name)
    return docs
