import random
import re
from collections import Counter
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashes,
    generate_prose,
    with_conflicting_columns,
    split_text_words,
)
from tests.support import collect_rows, read_parquet_rows
from wickline.llm import jobs
from wickline.llm.line_dedup import remove_repeated_chunks, without_repeated_chunks
from wickline.sources.tables import read_table


def reference_chunks(text):
    lines = text.split("\n")
    hashes = [0, *(xxhash.xxh64_intdigest(line.encode(), 42) for line in lines)]
    is_candidate = [
        (line_hash ^ prev_hash >> 63) % 2 == 0
        for prev_hash, line_hash in pairwise(hashes)
    ]
    boundaries = [
        0,
        *(
            i
            for i in range(2, len(lines) - 1)
            if is_candidate[i - 1] and not is_candidate[i - 2]
        ),
        len(lines),
    ]
    return [tuple(lines[start:end]) for start, end in pairwise(boundaries)]


def reference_dedup(texts, keep_first=True):
    counts = Counter(chunk for text in texts for chunk in reference_chunks(text or ""))
    seen = set()
    results = []
    for text in texts:
        kept_lines = []
        for chunk in reference_chunks(text or ""):
            is_duplicate = chunk in seen if keep_first else counts[chunk] > 1
            kept_lines += (
                []
                if is_duplicate
                and sum(bool(split_text_words(line)) for line in chunk) > 1
                else chunk
            )
            seen.add(chunk)
        results.append(
            (
                text and "\n".join(kept_lines),
                (text or "").count("\n") + 1 - len(kept_lines),
            )
        )
    return results


def collect_results(df):
    return df.orderBy("doc_id").select("text", "n_removed_lines").collect()


def generate_lines(seed, count):
    rng = random.Random(seed)
    return [generate_prose(rng, 4) for _ in range(count)]


def test_job_matches_reference_and_uses_no_python_udfs(spark, tables):
    texts = [
        row["text"]
        for row in sorted(
            read_parquet_rows(tables, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    result = jobs.line_dedup(spark, tables)
    assert collect_results(result) == reference_dedup(texts)
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_edge_case_long_and_self_repeating_texts(spark, keep_first):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "\n\n\n",
        "\n\n\n",
        "a\nb\n",
        "a\nb \n",
        "\n".join(generate_lines(0, 20_000) * 3),
    ]
    result = remove_repeated_chunks(
        with_conflicting_columns(documents(spark, texts)), keep_first=keep_first
    )
    assert collect_results(result) == reference_dedup(texts, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch, keep_first):
    monkeypatch.setattr(
        "wickline.llm.line_dedup._CHUNK_HASH", "pmod(xxhash64(chunks[n].bytes), 40)"
    )
    texts = [
        "\n".join(generate_lines(seed, 20) + generate_lines(seed % 3 + 20, 12))
        for seed in range(10)
    ]
    result = remove_repeated_chunks(documents(spark, texts), keep_first=keep_first)
    assert collect_results(result) == reference_dedup(texts, keep_first)


@pytest.mark.parametrize("operator", [remove_repeated_chunks, without_repeated_chunks])
def test_full_texts_are_shuffled_once(spark, small_tables, foreign_session, operator):
    result = operator(read_table(spark, small_tables, "documents"))
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_chunk_boundaries_are_shift_invariant(spark):
    passage = generate_lines(0, 60)
    unique_lines = [generate_lines(seed, seed + 5) for seed in range(1, 9)]
    texts = ["\n".join([*lines[5:], *passage, *lines[:5]]) for lines in unique_lines]
    (first_text, _), *remaining_rows = collect_results(
        remove_repeated_chunks(documents(spark, texts), window=3, divisor=3)
    )
    assert first_text == texts[0]
    for (text, num_removed), lines in zip(remaining_rows, unique_lines[1:]):
        assert num_removed >= 45 and set(lines) <= set(text.split("\n"))


def test_drops_fully_duplicated_documents_and_updates_n_chars(spark):
    text = "\n".join(generate_lines(0, 30))
    longer_text = "\n".join(generate_lines(0, 30) + generate_lines(1, 5))
    df = documents(
        spark, [text, text, text, longer_text, None, "x\ny"], [1, 1, 2, 3, 4, None]
    )
    df = with_conflicting_columns(df).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    result = without_repeated_chunks(df)
    rows = sorted(collect_rows(result), key=lambda row: row["doc_id"] or 0)
    assert result.dtypes == df.dtypes and all(map(keeps_clashes, rows))
    assert [row["doc_id"] for row in rows] == [None, 1, 1, 3, 4]
    assert (
        rows[1]["text"] == text
        and rows[3]["n_chars"] == len(rows[3]["text"]) < len(longer_text) / 2
    )
    assert without_repeated_chunks(documents(spark, [])).collect() == []
