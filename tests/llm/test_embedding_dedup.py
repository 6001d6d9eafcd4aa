import math

import numpy as np
import pytest

from tests.llm.corpora import create_df, reference_components, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from wickline.llm import embedding_dedup, jobs
from wickline.llm.e8 import NEIGHBOURS, LatticeHash, nearest_e8_point
from wickline.llm.embedding_dedup import find_near_duplicate_vectors

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
RADIUS = math.sqrt(2 * (1 - 0.93))


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_with_cosines(rng, unit_vectors, cosines):
    """Generate vectors with the given cosine similarities to ``unit_vectors``."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def cells_collide(left, right):
    return ((left[..., :1] == right) | (right[..., :1] == left)).any(axis=(-2, -1))


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-4, 4, (2_000, 8))
    nearest = nearest_e8_point(points)
    assert (
        len(NEIGHBOURS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    assert ((points - nearest) @ NEIGHBOURS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("dimension", [64, 384])
def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not(dimension):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(rng.normal(size=(2_000, dimension)))
    similar_vectors = make_vectors_with_cosines(rng, unit_vectors, 0.93)
    cells, similar_cells = (
        LatticeHash().cells(batch, RADIUS) for batch in (unit_vectors, similar_vectors)
    )
    assert (
        cells_collide(cells, similar_cells).mean()
        > 0.97
        > 0.85
        > cells_collide(cells[..., :1], similar_cells[..., :1]).mean()
    )
    assert cells_collide(cells, np.roll(similar_cells, 1, axis=0)).mean() < 0.005
    assert (LatticeHash().cells(unit_vectors[7:8], RADIUS) == cells[7]).all()


@pytest.mark.parametrize(
    "vectors, blocks",
    [(0, 3), (10**4, 3), (10**6, 4), (10**8, 5), (10**10, 6), (10**12, 7)],
)
def test_sized_hash_maintains_recall_as_vector_count_grows(vectors, blocks):
    hasher = LatticeHash.sized_for(vectors, RADIUS)
    rng = np.random.default_rng(4)
    unit_vectors = l2_normalize(rng.normal(size=(600, 64)))
    assert hasher.blocks == blocks
    assert (
        cells_collide(
            *(
                hasher.cells(batch, RADIUS)
                for batch in (
                    unit_vectors,
                    make_vectors_with_cosines(rng, unit_vectors, 0.93),
                )
            )
        ).mean()
        > 0.97
    )


def test_sized_hash_has_low_collision_rate_for_unrelated_vectors():
    unit_vectors = l2_normalize(np.random.default_rng(5).normal(size=(200_000, 64)))

    def collision_rate(hasher):
        _, cell_sizes = np.unique(
            hasher.cells(unit_vectors, RADIUS, tables=1)[:, 0, 0], return_counts=True
        )
        return cell_sizes[cell_sizes > 1].sum() / len(unit_vectors)

    assert collision_rate(LatticeHash.sized_for(len(unit_vectors), RADIUS)) < min(
        0.05, collision_rate(LatticeHash()) / 10
    )
    assert LatticeHash.sized_for(10**9, radius=1.0) == LatticeHash()


@pytest.mark.parametrize(
    "slice_vectors, with_cliques, cell_strangers",
    [(512, False, 0.1), (16, False, 0.1), (16, True, 0.1), (16, False, 1e-5)],
)
def test_colliding_similar_pairs_are_counted_once(
    spark, monkeypatch, slice_vectors, with_cliques, cell_strangers
):
    monkeypatch.setattr("wickline.llm.e8.CELL_STRANGERS", cell_strangers)
    monkeypatch.setattr(
        "wickline.llm.embedding_dedup.PIVOT_CELL_VECTORS", 2 if with_cliques else 10**6
    )
    monkeypatch.setattr("wickline.llm.embedding_dedup.SLICE_VECTORS", slice_vectors)
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.normal(size=(200, 64)))
    base_vectors = np.concatenate((centres, centres, np.tile(centres[0], (150, 1))))
    vectors = np.concatenate(
        (
            centres,
            make_vectors_with_cosines(rng, base_vectors, rng.uniform(0.9, 1, (550, 1))),
            centres[:20],
        )
    )
    vectors = vectors.astype(np.float32).astype(np.float64)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    unit_vectors = l2_normalize(vectors)

    cells = LatticeHash.sized_for(len(unit_vectors), RADIUS).cells(unit_vectors, RADIUS)
    is_similar = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    adjacency = is_similar & cells_collide(cells[:, None], cells[None])
    assert adjacency.sum() / is_similar.sum() > 0.98
    roots = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    degrees = adjacency.sum(axis=1).tolist()
    expected = [
        {
            "vec_id": n,
            "n_links": degrees[n],
            "component_id": roots[n],
            "kept": n == roots[n],
        }
        for n in roots
    ]
    df = create_df(
        spark,
        list(zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist())),
        SCHEMA,
    )
    actual = collect_rows(find_near_duplicate_vectors(df).orderBy("vec_id"))
    if with_cliques:
        # A clique may also contain similar pairs that hashing alone would miss.
        assert all(
            degrees[n] <= row.pop("n_links") <= is_similar[n].sum()
            for n, row in enumerate(actual)
        )
    assert_same_rows(
        actual, [{name: row[name] for name in actual[0]} for row in expected]
    )


def test_large_near_duplicate_cluster_is_counted_without_tiling(spark, monkeypatch):
    tile_dfs = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    rng = np.random.default_rng(3)
    cluster = make_vectors_with_cosines(
        rng, np.tile(l2_normalize(rng.normal(size=64)), (3_000, 1)), 0.9999
    )
    result = find_near_duplicate_vectors(
        create_df(
            spark, [(n, vector, 1) for n, vector in enumerate(cluster.tolist())], SCHEMA
        )
    )
    assert result.groupBy("n_links", "component_id").count().collect() == [
        (2_999, 0, 3_000)
    ]
    assert tile_dfs[0].count() < 3_000


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e30, 2e30], 1),
        (None, [1.0, 2.1], 1),
    ]
    expected = [
        {"vec_id": row[0], "n_links": 0, "component_id": row[0], "kept": True}
        for row in rows
    ]
    expected += [
        {"vec_id": row[0], "n_links": 3, "component_id": 30, "kept": row[0] == 30}
        for row in duplicates
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_df(spark, rows + duplicates, SCHEMA))
        ),
        expected,
    )
    assert find_near_duplicate_vectors(create_df(spark, [], SCHEMA)).collect() == []
    assert (
        find_near_duplicate_vectors(create_df(spark, rows, SCHEMA), label_column=None)
        .filter("n_links = 2")
        .count()
        == 3
    )


def test_job_keeps_all_unrelated_vectors(spark, tables):
    assert jobs.embedding_groups(spark, tables).groupBy(
        "n_links", "kept"
    ).count().collect() == [(0, True, 500)]
