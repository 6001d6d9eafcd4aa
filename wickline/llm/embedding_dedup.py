"""Near-duplicate embedding detection: lattice LSH finds candidates, and double-precision cosines verify them.

Identical vectors are hashed once. Only keys are shuffled to find the cells with collisions, and vectors are shuffled
only to those cells. A large cell is split into slices, and each pair of slices forms a tile for one matrix product.
A pair is counted only in its first shared cell, so tiles emit edge counts and a spanning forest instead of the pairs.

Nearly identical vectors skip pairwise comparison. Vectors within half the threshold angle of a pivot form a clique,
where the triangle inequality guarantees that every pair matches, so only edges leaving the clique need tiles.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.blocks import (
    to_list_array,
    apply_blockwise,
    iter_block_ranges,
    get_lengths,
    offsets_to_parent_indices,
    rebatch_by_group,
)
from wickline.llm.components import EDGE_SCHEMA, union_sets, with_component_leaders
from wickline.llm.e8 import LatticeHash, find_first_shared_cells
from wickline.runtime import materialize, releasing_shuffles

SLICE_VECTORS = 512
PIVOT_CELL_VECTORS = 32

_SMALL_TILE_ROWS = 256
_ROUNDING_MARGIN = 1e-9
_TILE_KEYS = ["cell", "dimension", "label", "low", "high"]
_VALID_VECTOR_CONDITION = """label IS NOT NULL AND exists(vector, value -> value != 0)
             AND forall(vector, value -> value IS NOT NULL AND abs(value) < double('infinity'))"""


def _cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors, clamped to stay above zero."""
    return math.sqrt(2 * max(1 - threshold, 1e-4))


def _normalize_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, and yield each group's row indices and L2-normalized vectors."""
    dimensions = get_lengths(vectors)
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def _hash_to_cells(
    vectors: pa.Array, hashing: LatticeHash, threshold: float
) -> pa.Array:
    keys = np.empty((len(vectors), hashing.tables, 1 + hashing.probes), np.int64)
    for rows, unit_vectors in _normalize_by_dimension(vectors):
        keys[rows] = hashing.cells(unit_vectors, _cosine_to_distance(threshold))
    return to_list_array(keys.ravel(), np.arange(len(vectors) + 1) * keys[0].size)


def _compute_cosines(vectors: pa.Array, partners: pa.Array) -> pa.Array:
    cosines = np.empty(len(vectors))
    for (rows, left), (_, right) in zip(
        _normalize_by_dimension(vectors), _normalize_by_dimension(partners)
    ):
        cosines[rows] = (left * right).sum(axis=1)
    return pa.array(cosines)


def _build_lattice_hash(nodes: DataFrame, threshold: float) -> LatticeHash:
    """Build a hash sized for the largest group of nodes with the same label and dimension."""
    max_group_size = (
        nodes.groupBy("label", F.size("vector"))
        .count()
        .agg(F.zeroifnull(F.max("count")))
        .first()[0]
    )
    return LatticeHash.sized_for(max_group_size, _cosine_to_distance(threshold))


def _assign_cell_members(
    nodes: DataFrame, hashing: LatticeHash, threshold: float
) -> DataFrame:
    """Assign each node to the cells where it collides with another. Large cells use a primary member as ``pivot``."""
    keys = apply_blockwise(
        partial(_hash_to_cells, hashing=hashing, threshold=threshold),
        "array<bigint>",
        "vector",
    )
    entries = (
        nodes.select(
            "node",
            F.xxhash64("label", F.size("vector")).alias("scope"),
            keys.alias("keys"),
        )
        .select("node", "scope", F.posexplode("keys").alias("slot", "key"))
        .selectExpr("node", "slot", "key ^ scope AS cell")
    )
    min_primary_node = F.min(
        F.when(F.col("slot") % (1 + hashing.probes) == 0, F.col("node"))
    ).alias("resident")
    shared_cells = (
        entries.groupBy("cell")
        .agg(F.count("*").alias("size"), min_primary_node)
        .filter("size > 1 AND resident IS NOT NULL")
        .selectExpr("cell", f"IF(size > {PIVOT_CELL_VECTORS}, resident, NULL) AS pivot")
    )
    return materialize(entries.join(materialize(shared_cells), "cell"))


def _assign_cliques(
    nodes: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Assign each node to the smallest pivot of its cells that is safely within half the threshold angle, if any."""
    pivots = nodes.selectExpr(
        "node AS pivot", "label AS pivot_label", "vector AS pivot_vector"
    )
    return materialize(
        members.select("node", "pivot")
        .dropna()
        .distinct()
        .join(nodes, "node")
        .join(pivots, "pivot")
        .filter("label = pivot_label AND size(vector) = size(pivot_vector)")
        .withColumn(
            "cosine",
            apply_blockwise(_compute_cosines, "double", "vector", "pivot_vector"),
        )
        .filter(F.col("cosine") >= math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN)
        .groupBy("node", "copies")
        .agg(F.min("pivot").alias("clique"))
    )


def _build_clique_edges(cliques: DataFrame) -> DataFrame:
    sizes = materialize(cliques.groupBy("clique").agg(F.sum("copies").alias("size")))
    return cliques.join(sizes, "clique").selectExpr(
        "node", "clique AS parent", "size - copies AS links"
    )


def _tiles(nodes: DataFrame, members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Replicate vectors to their tiles. A cell's largest clique has its own slices, paired only with ``loose`` ones."""
    assignments = members.drop("pivot").join(cliques.drop("copies"), "node", "left")
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    ).alias("largest")
    layouts = materialize(
        assignments.groupBy("cell", "clique")
        .count()
        .groupBy("cell")
        .agg(F.sum("count").alias("size"), largest_clique)
        .selectExpr(
            "cell",
            "largest.clique AS core",
            f"ceil(zeroifnull(largest.count) / {SLICE_VECTORS}) AS tight",
            f"ceil((size - zeroifnull(largest.count)) / {SLICE_VECTORS}) AS loose",
        )
        .filter("loose > 0")
    )
    slice_expr = "IF(clique = core, loose + pmod(xxhash64(node), tight), pmod(xxhash64(node), loose)) AS own"
    return (
        assignments.join(layouts, "cell")
        .join(nodes, "node")
        .selectExpr(
            "*",
            slice_expr,
            "explode(sequence(0, loose + IF(clique = core, 0, tight) - 1)) AS other",
        )
        .selectExpr(
            "*",
            "size(vector) AS dimension",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
        )
        .selectExpr(
            *_TILE_KEYS,
            "own",
            "slot",
            "node",
            "coalesce(clique, -1 - node) AS clique",
            "copies",
            "vector",
        )
    )


def _find_similar_pairs(
    block: pa.RecordBatch,
    tile_ids: np.ndarray,
    unit_vectors: np.ndarray,
    hashing: LatticeHash,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that meet ``threshold``, deduplicated so that each pair is counted in only one tile."""
    slice_ids, slots, nodes, cliques = (
        block[name].to_numpy() for name in ("own", "slot", "node", "clique")
    )
    is_diagonal = block["low"].to_numpy() == block["high"].to_numpy()
    is_primary = slots % (1 + hashing.probes) == 0
    left, right = np.nonzero(
        (unit_vectors @ unit_vectors.T >= threshold)
        & (tile_ids[:, None] == tile_ids)
        & (nodes[:, None] < nodes)
    )
    is_candidate = (is_diagonal[left] | (slice_ids[left] != slice_ids[right])) & (
        is_primary[left] | is_primary[right]
    )
    left, right = (
        side[is_candidate & (cliques[left] != cliques[right])] for side in (left, right)
    )
    # Most similar pairs collide in the first table, so check it before computing the rest.
    is_first_collision = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    for n_tables in (1, hashing.tables):
        if len(pending):
            rows, inverse = np.unique(
                [left[pending], right[pending]], return_inverse=True
            )
            cells, (left_idx, right_idx) = hashing.cells(
                unit_vectors[rows], _cosine_to_distance(threshold), n_tables
            ), inverse.reshape(2, -1)
            shared_cells = find_first_shared_cells(cells, left_idx, right_idx)
            keys = cells.reshape(len(rows), -1)
            slot = slots[left[pending]]
            is_first_collision[pending] = (slot < keys.shape[1]) & (
                shared_cells == keys[left_idx, slot % keys.shape[1]]
            )
            pending = pending[shared_cells == 0]
    return left[is_first_collision], right[is_first_collision]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], hashing: LatticeHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield one row per matched vector and tile, with its matching row count and its spanning forest parent."""
    for block, offsets in rebatch_by_group(batches, _TILE_KEYS):
        tile_ids = offsets_to_parent_indices(offsets)
        for start, end in iter_block_ranges(np.diff(offsets), _SMALL_TILE_ROWS):
            row_range = slice(offsets[start], offsets[end])
            for rows, unit_vectors in _normalize_by_dimension(
                block["vector"][row_range]
            ):
                sub_block = block[row_range].take(rows)
                left, right = _find_similar_pairs(
                    sub_block,
                    tile_ids[row_range][rows],
                    unit_vectors,
                    hashing,
                    threshold,
                )
                nodes = sub_block["node"].to_numpy()
                copies = sub_block["copies"].to_numpy()
                roots = np.arange(len(rows))
                degrees = np.zeros(len(rows), np.int64)
                union_sets(roots, left, right)
                np.add.at(degrees, left, copies[right])
                np.add.at(degrees, right, copies[left])
                yield pa.record_batch(
                    {"node": nodes, "parent": nodes[roots], "links": degrees}
                ).filter(degrees > 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    hashing: LatticeHash | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Rows match if their hashes collide, their labels and dimensions are equal, and their cosine similarity is at least
    ``threshold``. Identical vectors always match. Without a ``label_column``, all rows are compared. Cell sizes are not
    capped. The default ``hashing`` is sized for the largest label, with about 99% recall at the threshold at any scale.

    A row has no matches if its label is null or its vector is null, empty or zero, or has a null or non-finite
    element. Duplicate rows match each other and get the same result. A row with a null id matches like any other,
    and is kept only if its component has no id. Other columns are ignored, and an empty table gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    label = F.col(label_column).cast("string") if label_column else F.lit("")
    df = embeddings.select(
        F.col(id_column).alias("id"),
        label.alias("label"),
        F.col(vector_column).alias("vector"),
    )
    is_valid = F.coalesce(F.expr(_VALID_VECTOR_CONDITION), F.lit(False))
    with releasing_shuffles(embeddings.sparkSession):
        nodes = materialize(
            df.filter(is_valid)
            .groupBy("label", "vector")
            .agg(F.min("id").alias("candidate"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        hashing = hashing or _build_lattice_hash(nodes, threshold)
        verify = partial(_verify_candidates, hashing=hashing, threshold=threshold)
        members = _assign_cell_members(nodes, hashing, threshold)
        cliques = _assign_cliques(nodes, members, threshold)
        tiles = (
            _tiles(nodes, members, cliques)
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS)
        )
        edges = materialize(
            tiles.mapInArrow(verify, f"{EDGE_SCHEMA}, links BIGINT").union(
                _build_clique_edges(cliques)
            )
        )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    leaders = with_component_leaders(
        nodes.select("node", "candidate"), edges.select("node", "parent")
    )
    node_results = nodes.join(leaders, "node").join(degrees, "node", "left")
    prefix = F.xxhash64("vector").alias("sort_prefix")
    joined = (
        df.filter(is_valid)
        .select("*", prefix)
        .join(node_results.select("*", prefix), ["sort_prefix", "label", "vector"])
    )
    return (
        joined.selectExpr(
            "id", "copies - 1 + coalesce(links, 0) AS n_links", "leader AS component_id"
        )
        .union(df.filter(~is_valid).selectExpr("id", "0L", "id"))
        .select(
            F.col("id").alias(id_column),
            "n_links",
            "component_id",
            F.expr("id <=> component_id AS kept"),
        )
    )
