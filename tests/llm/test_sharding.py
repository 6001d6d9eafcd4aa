import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashes,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_parquet_rows
from wickline.llm import jobs
from wickline.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from wickline.runtime import SHUFFLE_PARTITIONS, overridden


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def slots_are_contiguous(rows):
    slots_by_shard = {row["shard"]: [] for row in rows}
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_reference(keys, n_shards):
    assert jump_hash(np.array(keys, np.uint64), n_shards).tolist() == [
        reference_jump_hash(key, n_shards) for key in keys
    ]


def test_adding_a_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_counts = (
        find_moved_rows(spark.range(34_000), 16, 17, key="id")
        .groupBy("grown_shard")
        .count()
        .collect()
    )
    assert moved_counts == [(16, pytest.approx(2_000, rel=0.1))]


def test_sharding_job_assigns_every_document(spark, tables):
    rows = collect_rows(jobs.document_shards(spark, tables))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(tables, "documents")
    }
    assert len(rows) == len(texts) and slots_are_contiguous(rows)
    for row in rows:
        key, text = row["doc_id"], texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text) + 1,
            zlib.crc32(text),
            "key",
        )
        assert (row["shard"], row["grown_shard"]) == (
            reference_jump_hash(key, 16),
            reference_jump_hash(key, 17),
        )


def test_slots_do_not_depend_on_partitioning(spark):
    expected = sorted(assign_shards(spark.range(-500, 500), 3, "id").collect())
    with overridden(spark, {SHUFFLE_PARTITIONS: "3"}):
        assert (
            sorted(
                assign_shards(
                    spark.range(-500, 500, numPartitions=5), 3, "id"
                ).collect()
            )
            == expected
        )


@pytest.mark.parametrize("key", ["doc_id", "text"])
def test_handles_null_and_duplicate_keys(spark, key):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000] * 2
    rows = collect_rows(
        assign_shards(
            with_conflicting_columns(documents(spark, texts, [None, 5, -5, 5] * 4)),
            4,
            key,
        )
    )
    assert (
        len(rows) == len(texts)
        and slots_are_contiguous(rows)
        and all(map(keeps_clashes, rows))
    )
    assert len({(row[key], row["shard"]) for row in rows}) == len(
        {row[key] for row in rows}
    )
    assert {row["shard"] for row in rows if row[key] is None} == {0}
    assert assign_shards(documents(spark, []), 4, key).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(300), 3, "id"), str(tmp_path / "shards"))
    for shard in range(3):
        shard_table = pq.read_table(
            sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        )
        assert shard_table["slot"].to_pylist() == list(
            range(sum(reference_jump_hash(key, 3) == shard for key in range(300)))
        )


def test_hot_key_is_split_across_tasks_without_changing_slots(spark, monkeypatch):
    df = documents(spark, ["same"] * 3_000, [*range(2_000), *[7] * 1_000])
    expected = sorted(assign_shards(df, 4).collect())
    monkeypatch.setattr("wickline.llm.repeats.SLICE_ROWS", 16)
    actual = (
        assign_shards(df, 4).selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert sorted(row[:-1] for row in actual) == expected
    assert max(Counter(row.task for row in actual if row.doc_id == 7).values()) < 400
