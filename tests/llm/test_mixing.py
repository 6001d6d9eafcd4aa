import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    keeps_clashes,
    with_conflicting_columns,
    split_text_words,
)
from tests.support import collect_rows, read_parquet_rows
from wickline.llm import jobs
from wickline.llm.mixing import assign_cyclic_weights, plan_mix
from wickline.runtime import SHUFFLE_PARTITIONS, overridden

DOCUMENTS = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS = "source STRING, weight DOUBLE"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def make_skewed_rows():
    rng = random.Random(0)
    counts = {
        "hot": 900,
        "B": 3,
        "a": 60,
        "é": 200,
        "🙂": 110,
        "\uffff": 150,
        None: 120,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    return rows + [(-1, None, "void"), (-2, " ", "hot")]


def assert_source_shares(shares, rows):
    source_by_id = {row[0]: row[2] for row in rows}
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_text_words(text))
    targets = reference_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in shares) == Counter(
        (row[0], len(split_text_words(row[1]))) for row in rows
    )
    for row in shares:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= 3
        sampled_words[source] += row.taken
    max_doc_size = max(row.size for row in shares)
    assert all(
        abs(sampled_words[source] - target) <= 2 * max_doc_size
        for source, target in targets.items()
    )
    assert 0 <= sampled_words.total() - sizes.total() < max_doc_size


def test_job_meets_source_targets(spark, tables):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_parquet_rows(tables, "documents")
    ]
    assert_source_shares(jobs.source_mix(spark, tables).collect(), rows)


def test_mix_redistributes_capped_excess_and_is_deterministic(spark):
    df = create_df(spark, make_skewed_rows(), DOCUMENTS)
    shares = jobs.plan_standard_mix(df).shares().orderBy("doc_id").collect()
    assert_source_shares(shares, make_skewed_rows())
    with overridden(
        spark,
        {
            SHUFFLE_PARTITIONS: "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert (
            jobs.plan_standard_mix(df.repartition(5))
            .shares()
            .orderBy("doc_id")
            .collect()
            == shares
        )
    assert (
        jobs.plan_standard_mix(df, seed=1).shares().orderBy("doc_id").collect()
        != shares
    )


def test_mix_is_ordered_by_virtual_finish_time(spark):
    weights = {"hot": 1.0, "é": 5.0, None: 2.0}
    weights_df = create_df(spark, [*weights.items(), ("a", -1.0), ("B", None)], WEIGHTS)
    mixed_rows = (
        plan_mix(
            create_df(spark, make_skewed_rows(), DOCUMENTS), weights_df, budget=12_000
        )
        .documents()
        .collect()
    )
    emitted_words, finish_times = Counter(), []
    for row in mixed_rows:
        assert row.mix_offset == emitted_words.total()
        emitted_words[row.source] += len(split_text_words(row.text))
        finish_times.append(round(emitted_words[row.source] / weights[row.source], 6))
    assert (
        finish_times == sorted(finish_times)
        and 12_000 <= emitted_words.total() < 12_040
    )
    ids_by_epoch = [
        [row.doc_id for row in mixed_rows if row.source == "é" and row.epoch == epoch]
        for epoch in (0, 1)
    ]
    assert len(set(ids_by_epoch[0])) == 200 and ids_by_epoch[0][:20] != ids_by_epoch[1][
        :20
    ] != sorted(ids_by_epoch[1][:20])


def test_handles_edge_case_rows_duplicates_and_empty_input(spark):
    rows = [(1, "same row", "s"), (1, "same row", "s"), (None, "long " * 100_000, "s")]
    rows += [(2, text, "s") for text in EDGE_CASE_TEXTS]
    df = with_conflicting_columns(create_df(spark, rows, DOCUMENTS))
    mix = plan_mix(df, assign_cyclic_weights(df, [1]), budget=10**9, max_epochs=2)
    mixed_rows = collect_rows(mix.documents(positions=False))
    assert (
        mix.shares().count() == len(rows)
        and list(mixed_rows[0]) == df.columns
        and all(map(keeps_clashes, mixed_rows))
    )
    assert Counter(row["text"] for row in mixed_rows) == Counter(
        [row[1] for row in rows if split_text_words(row[1])] * 2
    )
    empty_mix = jobs.plan_standard_mix(create_df(spark, [], DOCUMENTS))
    assert empty_mix.shares().collect() == empty_mix.documents().collect() == []


def test_slicing_large_duplicate_group_does_not_change_mix(spark, monkeypatch):
    rows = make_skewed_rows() + [(None, "the same row again", "é")] * 800
    df = create_df(spark, rows, DOCUMENTS)
    expected = jobs.plan_standard_mix(df).documents().collect()
    monkeypatch.setattr("wickline.llm.repeats.SLICE_ROWS", 64)
    sliced_mix = jobs.plan_standard_mix(df)
    assert sliced_mix.rows.filter("document.id IS NULL").count() == 13
    assert sliced_mix.documents().collect() == expected
    assert_source_shares(sliced_mix.shares().collect(), rows)
