import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_text_words,
)
from tests.support import assert_same_rows
from wickline.llm import jobs, substring_dedup
from wickline.llm.substring_dedup import remove_repeated_windows
from wickline.llm.super_kmers import find_super_kmers


def reference_remaining_words(texts, window):
    words_by_doc = [split_text_words(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    removed_by_doc = [
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        for ngrams in ngrams_by_doc
    ]
    return [
        [word for n, word in enumerate(words) if n not in removed_positions]
        for words, removed_positions in zip(words_by_doc, removed_by_doc)
    ]


def test_substring_dedup_job_matches_reference_sql(spark, tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        expected = connection.sql(jobs.SUBSTRING_DEDUP_SQL).to_arrow_table()
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(jobs.substring_dedup(spark, tables), expected)


@pytest.mark.parametrize(
    "window, minimiser_words, crowded_above",
    [(35, 8, 1_024), (35, 8, 3), (6, 2, 40), (1, 8, 9)],
)
def test_dedup_matches_brute_force(
    spark, monkeypatch, window, minimiser_words, crowded_above
):
    monkeypatch.setattr("wickline.llm.substring_dedup.BUCKET_SIGHTINGS", crowded_above)
    rng = random.Random(window)
    passages = [
        generate_prose(rng, length)
        for length in (window - 1, window, window + 1, 3 * window)
    ]
    texts = [
        f"{generate_prose(rng, n % 50)} {passages[n % 4]}\n{generate_prose(rng, n % 7 * 9)}"
        for n in range(120)
    ]
    texts += [generate_prose(rng, 150, vocabulary=4) for _ in range(20)]
    repeated_passage = generate_prose(rng, 40)
    texts += [*EDGE_CASE_TEXTS, "spam " * 3_000, "la " * window, "li " * (window + 1)]
    texts.append(f"{repeated_passage} x " + repeated_passage.replace(" ", " \t"))
    texts.append(f"{generate_prose(rng, 50_000)} {passages[3]}")

    rows = (
        remove_repeated_windows(documents(spark, texts), window, minimiser_words)
        .orderBy("doc_id")
        .collect()
    )
    assert [split_text_words(row.text) for row in rows] == reference_remaining_words(
        texts, window
    )
    for row, text in zip(rows, texts):
        removed_positions = {
            span.first_word + n
            for span in row.removed_spans
            for n in range(span.n_words)
        }
        assert [
            word
            for n, word in enumerate(split_text_words(text))
            if n not in removed_positions
        ] == split_text_words(row.text)
        assert (row.n_words, row.n_removed) == (
            len(split_text_words(text)),
            len(removed_positions),
        )
        assert removed_positions or row.text == text


@pytest.fixture
def spelled_out(monkeypatch):
    """Record how many strings each call to the per-window fallback explodes into individual windows."""
    counts = []
    original_fallback = substring_dedup._single_in_crowds

    def fallback_spy(strings_df, window):
        counts.append(strings_df.count())
        return original_fallback(strings_df, window)

    monkeypatch.setattr(substring_dedup, "_single_in_crowds", fallback_spy)
    return counts


def test_near_duplicates_and_frequent_passage_avoid_per_window_fallback(
    spark, spelled_out
):
    rng = random.Random(0)
    original = generate_prose(rng, 90).split()
    passage = generate_prose(rng, 50)
    texts = [
        " ".join([*original[: n % 90], generate_prose(rng, 1), *original[n % 90 + 1 :]])
        for n in range(2_000)
    ]
    texts += [
        f"{generate_prose(rng, n % 40)} {passage} {generate_prose(rng, n % 30)}"
        for n in range(1_500)
    ]
    rows = remove_repeated_windows(documents(spark, texts)).orderBy("doc_id").collect()
    assert [split_text_words(row.text) for row in rows] == reference_remaining_words(
        texts, 35
    )
    assert spelled_out == [0]


def test_unsplittable_hot_bucket_uses_per_window_fallback(
    spark, monkeypatch, spelled_out
):
    monkeypatch.setattr(substring_dedup, "BUCKET_SIGHTINGS", 20)
    rng = random.Random(0)
    texts = [generate_prose(rng, 60, vocabulary=2) for _ in range(300)]
    rows = (
        remove_repeated_windows(documents(spark, texts), 18, 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [split_text_words(row.text) for row in rows] == reference_remaining_words(
        texts, 18
    )
    assert 0 < sum(row.n_removed for row in rows) < sum(row.n_words for row in rows)
    assert spelled_out[0] > 0


def test_many_windows_share_one_super_kmer():
    super_kmers = find_super_kmers(
        pa.array([generate_prose(random.Random(0), 20_000)]), 35, 8
    )[0].as_py()
    assert (
        sum(super_kmers["windows"]) == 20_000 - 34
        and len(super_kmers["windows"]) < 20_000 / 12
    )


def test_handles_duplicate_rows_edge_case_ids_and_empty_input(spark):
    text_a, text_b, text_c = (
        generate_prose(random.Random(seed), 50) for seed in range(3)
    )
    df = with_conflicting_columns(
        documents(spark, [text_a, text_a, text_b, text_c], [1, 1, 1, None])
    )
    actual = (
        remove_repeated_windows(df)
        .orderBy("doc_id", "text")
        .select("doc_id", "text")
        .collect()
    )
    assert actual == [(None, text_c), (1, ""), (1, ""), (1, text_b)]
    assert remove_repeated_windows(documents(spark, [])).collect() == []
