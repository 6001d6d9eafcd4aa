"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "  Two  WORDS ",
    "nul\x00byte no\xa0break\u2003space Ünï 漢字 🙂 \u2581 <s> <0x41> <|endoftext|>",
    "it's 12ab'll\r\n\r\n  x\u2003 \n y \xa0 z.",
]

# Names that operators use for their intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "range",
    "draw",
    "node",
    "chunks",
    "lines",
    "size",
    "queue",
    "stratum",
    "id",
    "a.b",
]


def split_text_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    syllables = ["ka", "to", "mer", "is", "un", "é", "pra", "le", "ost", "ni"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return create_df(spark, rows, "doc_id BIGINT, text STRING")


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with intermediate columns, plus an unhashable map column."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        | {"tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def keeps_clashes(row: dict) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {node: find_root(node) for node in parents}
