import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    keeps_clashes,
    generate_prose,
    reference_components,
    with_conflicting_columns,
    split_text_words,
)
from tests.support import assert_same_rows, collect_rows, read_parquet_rows
from wickline.llm import jobs
from wickline.llm.components import EDGE_SCHEMA, connected_components
from wickline.llm.hamming_trie import find_hamming_edges
from wickline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from wickline.runtime import overridden


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_text_words(text)]
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_hamming_pairs(fingerprints, max_distance):
    fingerprints = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def reference_groups(texts):
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = reference_components(range(len(texts)), find_hamming_pairs(fingerprints, 3))
    return [
        {"doc_id": n, "fingerprint": f"{value:016x}", "component_id": roots[n]}
        for n, value in enumerate(fingerprints)
    ]


def test_simhash_job_matches_brute_force(spark, tables):
    texts = [
        row["text"]
        for row in sorted(
            read_parquet_rows(tables, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert_same_rows(jobs.simhash_groups(spark, tables), reference_groups(texts))


def test_groups_match_reference_for_edge_case_and_long_texts(spark):
    long_text = generate_prose(random.Random(0), 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "ÜNÏ",
        "ünï",
        long_text,
        f"{long_text} and a tail",
    ]
    assert_same_rows(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, texts))),
        reference_groups(texts),
    )
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "distance, pair_leaves", [(3, 2**15), (3, 100), (0, 2**15), (4, 2**15)]
)
def test_trie_search_components_match_brute_force(
    spark, monkeypatch, distance, pair_leaves
):
    monkeypatch.setattr("wickline.llm.hamming_trie.PAIR_LEAVES", pair_leaves)
    monkeypatch.setattr("wickline.llm.hamming_trie.FRONTIER_PAIRS", 5_000)
    rng, fingerprints = random.Random(distance), set()
    for centre in (rng.getrandbits(64) for _ in range(400)):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
            for n_flips in (0, 3, 4, 5)
        }
    fingerprints |= {
        rng.getrandbits(26) & rng.getrandbits(26) & rng.getrandbits(26)
        for _ in range(130)
    }
    fingerprints = [value - 2**63 for value in fingerprints]
    expected = reference_components(
        fingerprints,
        [
            (fingerprints[a], fingerprints[b])
            for a, b in find_hamming_pairs(fingerprints, distance)
        ],
    )
    edges_df = find_hamming_edges(
        create_df(spark, [(value,) for value in fingerprints], "node BIGINT"),
        len(fingerprints),
        distance,
    )
    assert dict(connected_components(edges_df).collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path_nodes = random.Random(3).sample(range(600), 600)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_300)),
        (7_000, 7_000),
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = sorted(
            connected_components(
                create_df(spark, edges, EDGE_SCHEMA).repartition(8)
            ).collect()
        )
    assert actual == [(node, 0) for node in range(1, 600)] + [
        (node, 1_000) for node in [*range(1_001, 1_300), 5_000]
    ]


def test_dedup_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (
        generate_prose(random.Random(seed), 80) for seed in range(3)
    )
    texts = [text_a, text_a, text_a.replace("a", "A"), text_b, text_b, text_c, None, ""]
    df = documents(spark, texts, [4, 4, 9, None, 7, None, 2, 1])
    deduplicated_rows = collect_rows(drop_near_duplicates(with_conflicting_columns(df)))
    assert sorted((row["doc_id"] or 0, row["text"]) for row in deduplicated_rows) == [
        (0, text_c),
        (1, ""),
        (4, text_a),
        (7, text_b),
    ]
    assert all(map(keeps_clashes, deduplicated_rows))
    groups = sorted(
        (row.doc_id or 0, row.component_id or 0)
        for row in find_near_duplicate_groups(df).collect()
    )
    assert groups == [(0, 0), (0, 7), (1, 1), (2, 1), (4, 4), (4, 4), (7, 7), (9, 4)]
