"""Connected components of an edge table, without collecting to the driver or skewing tasks on high-degree nodes.

Iterations alternate two steps from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each node is
reattached to its parent's smallest parent, and each task contracts its edges into stars rooted at their smallest nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.blocks import BLOCK_BYTES, rebatch_by_group
from wickline.runtime import materialize, materialize_with_metrics

EDGE_SCHEMA = "node BIGINT, parent BIGINT"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. On entry and exit, ``roots`` maps each index to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return edges with the same connectivity, each from a node to the smallest node in its component."""
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoints.reshape(2, -1))
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[roots[is_leaf]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _contract_to_stars(block)
        for block, _ in rebatch_by_group(batches, ["node"], 8 * BLOCK_BYTES)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its component's smallest node as ``parent``. Root nodes have no row.

    Edges are grouped by ``node``, so put high-degree nodes on the ``parent`` side, as in a spanning forest.
    """
    while True:
        edges = materialize(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        min_parents, parent_metrics = materialize_with_metrics(
            edges.groupBy("node").agg(
                F.min("parent").alias("parent"), F.count("*").alias("parents")
            ),
            torn="count_if(parents > 1)",
        )
        grandparents = min_parents.selectExpr("node AS parent", "parent AS grandparent")
        joined, join_metrics = materialize_with_metrics(
            edges.join(grandparents, "parent", "left"), moved="count(grandparent)"
        )
        if not parent_metrics["torn"] and not join_metrics["moved"]:
            return edges
        edges = joined.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column holding the smallest ``candidate`` in the component of each ``node``."""
    components = nodes.join(connected_components(edges), "node", "left").withColumn(
        "parent", F.coalesce("parent", "node")
    )
    # Materialize the leaders so they get their own shuffle, which Spark needs to split a skewed join.
    leaders = materialize(
        components.groupBy("parent").agg(F.min("candidate").alias("leader"))
    )
    return components.join(leaders, "parent").drop("parent")
