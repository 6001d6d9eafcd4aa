"""Self-join of 64-bit fingerprints by Hamming distance, implemented by traversing node pairs of a binary trie.

A node pair is pruned once the Hamming distance between its paths exceeds the distance budget. Two fingerprints at
distance d differ in at most d // 2 bits in one of their halves. The join therefore uses two tries, one starting
with each half, and halves the budget in the top 32 levels of both. No matches are lost, and in dense regions of a
trie each node is compared with tens of nodes instead of thousands.

Spark expands the top levels until each node pair has few enough leaves for one task. The tasks traverse the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.blocks import offsets_to_parent_indices, rebatch_by_group
from wickline.llm.components import EDGE_SCHEMA, union_sets
from wickline.runtime import materialize_lookup_table, materialize

PAIR_LEAVES = 2**15
FRONTIER_PAIRS = 2**18

_INITIAL_DEPTH = 6
_STRIDE = 4
_NODE_PAIR_KEYS = ["swapped", "depth", "prefix", "flips"]


@dataclass(frozen=True)
class _Tries:
    """Path-compressed tries over groups of sorted paths. Leaves come first in the node arrays.

    ``below`` masks the bits at and below a node's branching level, and ``paths`` holds the bits above it.
    """

    paths: np.ndarray
    below: np.ndarray
    zero: np.ndarray
    one: np.ndarray
    roots: np.ndarray

    @classmethod
    def build(cls, paths: np.ndarray, offsets: np.ndarray) -> "_Tries":
        """Merge adjacent subtries bottom-up. With ``n`` leaves, internal node ``n + i`` branches after leaf ``i``."""
        n_leaves = len(paths)
        masks = paths ^ np.roll(paths, -1)
        masks[offsets[1:] - 1] = 0
        for shift in (1, 2, 4, 8, 16, 32):
            masks |= masks >> shift
        zero, one, first_leaf, last_leaf = (
            np.tile(np.arange(n_leaves), 2) for _ in range(4)
        )
        root_by_start = np.arange(n_leaves)
        root_by_end = np.arange(n_leaves)
        for level_mask in np.unique(masks[masks > 0]):
            leaves = np.flatnonzero(masks == level_mask)
            nodes = n_leaves + leaves
            zero[nodes], one[nodes] = root_by_end[leaves], root_by_start[leaves + 1]
            first_leaf[nodes], last_leaf[nodes] = (
                first_leaf[zero[nodes]],
                last_leaf[one[nodes]],
            )
            root_by_start[first_leaf[nodes]] = root_by_end[last_leaf[nodes]] = nodes
        return cls(
            np.tile(paths, 2),
            np.concatenate((np.zeros_like(masks), masks)),
            zero,
            one,
            root_by_start[offsets[:-1]],
        )

    def close_leaves(
        self, left: np.ndarray, right: np.ndarray, budget: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse down from the given node pairs, and yield the leaf pairs within the distance budget."""
        frontiers = [(left, right)]
        while frontiers:
            left, right = frontiers.pop()
            suffix_mask = self.below[left] | self.below[right]
            diff_bits = (self.paths[left] ^ self.paths[right]) & ~suffix_mask
            in_budget = (np.bitwise_count(diff_bits) <= budget) & (
                np.bitwise_count(diff_bits >> 32) <= budget // 2
            )
            is_match = in_budget & (suffix_mask == 0)
            should_expand = in_budget & (suffix_mask > 0)
            yield left[is_match], right[is_match]
            left, right = self._child_pairs(left[should_expand], right[should_expand])
            for start in range(0, len(left), FRONTIER_PAIRS):
                frontiers.append(
                    (
                        left[start : start + FRONTIER_PAIRS],
                        right[start : start + FRONTIER_PAIRS],
                    )
                )

    def _child_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each self-pair into three child pairs. For two distinct nodes, split the one that branches first."""
        self_pairs, left, right = (
            left[left == right],
            left[left != right],
            right[left != right],
        )
        split_left = self.below[left] >= self.below[right]
        split = np.where(split_left, left, right)
        unsplit = np.where(split_left, right, left)
        return (
            np.concatenate(
                (
                    self.zero[self_pairs],
                    self.one[self_pairs],
                    self.zero[self_pairs],
                    self.zero[split],
                    self.one[split],
                )
            ),
            np.concatenate(
                (
                    self.zero[self_pairs],
                    self.one[self_pairs],
                    self.one[self_pairs],
                    unsplit,
                    unsplit,
                )
            ),
        )


def _traverse_node_pairs(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Finish the traversal below each node pair, and emit a spanning forest of the edges found."""
    for block, offsets in rebatch_by_group(batches, _NODE_PAIR_KEYS):
        paths = block["path"].to_numpy().view(np.uint64)
        paths = paths[np.lexsort((paths, offsets_to_parent_indices(offsets)))]
        tries = _Tries.build(paths, offsets)

        # If two distinct nodes both have leaves, they are the two children of the root of their combined trie.
        flips = block["flips"].to_numpy().view(np.uint64)[offsets[:-1]]
        self_roots = tries.roots[flips == 0]
        cross_roots = tries.roots[tries.below[tries.roots] & flips > 0]
        left = np.concatenate((self_roots, tries.zero[cross_roots]))
        right = np.concatenate((self_roots, tries.one[cross_roots]))
        roots = np.arange(len(paths))
        for leaf_pairs in tries.close_leaves(left, right, budget):
            union_sets(roots, *leaf_pairs)

        fingerprints = np.where(
            block["swapped"].to_numpy(zero_copy_only=False),
            paths << 32 | paths >> 32,
            paths,
        )
        nodes = fingerprints.view(np.int64)
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )


def _expand_node_pairs(
    leaves: DataFrame, depth: int, new_depth: int, budget: int
) -> DataFrame:
    """Replicate each leaf of a node pair to the pairs at ``new_depth`` that contain it and are within the budget.

    A pair is keyed by ``flips``, the bits in which its nodes differ, and ``prefix``, the smaller of their paths.
    """
    bits = [1 << 63 - level for level in range(depth, new_depth)]
    max_flips = budget // 2 if new_depth <= 32 else budget
    flip_masks = np.array(
        [sum(subset) for n in range(max_flips + 1) for subset in combinations(bits, n)],
        np.uint64,
    )
    prefix, paired_prefix = (
        F.shiftright(F.expr(path), 64 - new_depth) for path in ("path", "path ^ flips")
    )
    return (
        leaves.withColumn("step", F.explode(F.lit(flip_masks.view(np.int64))))
        .selectExpr("swapped", "path", "flips | step AS flips")
        .filter(
            f"bit_count(flips) <= {budget} AND bit_count(shiftrightunsigned(flips, 32)) <= {budget // 2}"
        )
        .withColumns(
            {"depth": F.lit(new_depth), "prefix": F.least(prefix, paired_prefix)}
        )
    )


def find_hamming_edges(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return edges that give the same connected components as joining all pairs within ``max_distance``.

    The ``node`` column of ``fingerprints`` holds ``n_fingerprints`` distinct values.
    """
    both_tries = "stack(2, false, node, true, shiftleft(node, 32) | shiftrightunsigned(node, 32)) AS (swapped, path)"
    leaves = fingerprints.selectExpr(both_tries, "0L AS flips")
    depth = 0
    new_depth = max(_INITIAL_DEPTH, (4 * n_fingerprints // PAIR_LEAVES).bit_length())
    completed = []
    while True:
        leaves = _expand_node_pairs(leaves, depth, new_depth, max_distance)
        two_sided = F.expr("flips = 0 OR min(path & flips) != max(path & flips)").alias(
            "two_sided"
        )
        pair_sizes = leaves.groupBy(*_NODE_PAIR_KEYS).agg(
            F.count("*").alias("leaves"), two_sided
        )
        oversized_pairs, metrics = materialize_lookup_table(
            pair_sizes.filter(F.col("leaves") > PAIR_LEAVES)
        )
        if not metrics["rows"]:
            break
        completed.append(leaves.join(oversized_pairs, _NODE_PAIR_KEYS, "left_anti"))
        leaves = materialize(
            leaves.join(
                oversized_pairs.filter("two_sided"), _NODE_PAIR_KEYS, "left_semi"
            )
        )
        depth = new_depth
        new_depth = min(new_depth + _STRIDE, 64)
    partitioned = reduce(DataFrame.unionByName, completed, leaves).repartition(
        *_NODE_PAIR_KEYS
    )
    traverse = partial(_traverse_node_pairs, budget=max_distance)
    return partitioned.sortWithinPartitions(
        "prefix", "flips", "swapped", "depth"
    ).mapInArrow(traverse, EDGE_SCHEMA)
