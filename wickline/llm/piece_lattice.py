"""Sample from the lattice of all segmentations of a text under a SentencePiece vocabulary.

Forward filtering sums the weights of all paths into each position. Backward sampling then samples one piece at a time
from the end, so each segmentation's probability is exactly proportional to its weight (Kudo, 2018).

Every path passes through the positions that no piece can span, so texts are split into units there. The forward pass
runs once per distinct unit in a block; the backward pass runs for every occurrence, with its own random numbers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wickline.llm.blocks import (
    BLOCK_BYTES,
    lengths_to_offsets,
    iter_block_ranges,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
)
from wickline.llm.words import to_binary_array, flatten, numbered, is_code_point_start

# The increment of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_START = -1


@dataclass(frozen=True)
class PieceTrie:
    """An array-backed byte trie. The child of ``node`` is ``slots[bases[node] + byte]``, if its parent is ``node``."""

    slots: np.ndarray
    bases: np.ndarray
    parents: np.ndarray
    pieces: np.ndarray
    inner_pairs: np.ndarray

    @classmethod
    def build(cls, bytes_by_id: dict[int, bytes]) -> "PieceTrie":
        children = [{}]
        parents = [-1]
        pieces = [-1]
        inner_pairs = np.zeros(256 * 256, bool)
        for piece_id, piece_bytes in bytes_by_id.items():
            node = 0
            for byte in piece_bytes:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    parents.append(node)
                    pieces.append(-1)
                node = children[node][byte]
            pieces[node] = piece_id
        inner_pairs[
            [
                256 * left + right
                for piece_bytes in bytes_by_id.values()
                for left, right in pairwise(piece_bytes)
            ]
        ] = True
        slots, bases = [0] * 256, []
        for transitions in children:
            min_byte, max_byte = min(transitions, default=0), max(
                transitions, default=-1
            )
            bases.append(len(slots) - min_byte)
            slots += [
                transitions.get(byte, 0) for byte in range(min_byte, max_byte + 1)
            ]
        return cls(
            *(
                np.array(values, np.int32)
                for values in (slots + [0] * 256, bases, parents, pieces)
            ),
            inner_pairs
        )

    def unit_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return unit offsets: the text boundaries, plus character boundaries whose byte pair occurs in no piece."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inner_pairs.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ) & is_code_point_start(data[1:])
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the last byte position and id of every piece matched within a unit, grouped by length from 1 up."""
        has_next = np.ones(len(data), bool)
        has_next[offsets[1:] - 1] = False
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        matches_by_length = []
        while len(positions):
            children = self.slots.take(self.bases.take(nodes) + data.take(positions))
            exists = self.parents.take(children) == nodes
            piece_ids = self.pieces.take(children)
            matched = np.flatnonzero(exists & (piece_ids >= 0))
            active = np.flatnonzero(exists & has_next.take(positions))
            matches_by_length.append((positions.take(matched), piece_ids.take(matched)))
            positions = positions.take(active) + 1
            nodes = children.take(active)
        return matches_by_length


@dataclass(frozen=True)
class Vocabulary:
    """The model data used by the lattice. The bytes of piece ``i`` are ``spellings[bounds[i]:bounds[i + 1]]``."""

    trie: PieceTrie
    spellings: np.ndarray
    bounds: np.ndarray
    log_probabilities: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    leading_space: bool


@dataclass(frozen=True)
class _Lattice:
    """Edges into node ``n`` start at ``edge_bounds[n]``, with probabilities conditional on a path reaching ``n``."""

    edge_bounds: np.ndarray
    pieces: np.ndarray
    sources: np.ndarray
    chances: np.ndarray
    final_nodes: np.ndarray


def _filter_forward(
    vocabulary: Vocabulary, units: pa.Array, alpha: float | None
) -> _Lattice:
    """Build the lattices of all units. Nodes are ordered by depth in the unit, so each depth is one vectorized step."""
    data, offsets = flatten(units)
    matches = vocabulary.trie.matches(data, offsets)
    needs_fallback = np.ones(len(data), bool)
    for positions, piece_ids in matches[:4]:
        needs_fallback[positions[vocabulary.is_character[piece_ids]]] = False
    layers = [(length, *match) for length, match in enumerate(matches, 1)][::-1]
    layers.append(
        (
            1,
            np.flatnonzero(needs_fallback),
            vocabulary.byte_pieces[data[needs_fallback]],
        )
    )

    depths = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    nodes = np.empty(len(data), np.int64)
    nodes[
        np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
    ] = np.arange(len(data))
    targets = [nodes.take(positions) for _, positions, _ in layers]
    edge_offsets = lengths_to_offsets(np.bincount(np.concatenate(targets)))
    edge_pieces, sources, next_free = (
        *np.empty((2, edge_offsets[-1]), np.int32),
        edge_offsets.copy(),
    )
    for (length, positions, piece_ids), target in zip(layers, targets):
        edges = next_free.take(target)
        edge_pieces[edges], next_free[target] = piece_ids, edges + 1
        sources[edges] = np.where(
            depths.take(positions) < length, _START, nodes.take(positions - length)
        )

    combine = np.maximum if alpha is None else np.logaddexp
    scores = (vocabulary.log_probabilities * (1.0 if alpha is None else alpha)).take(
        edge_pieces
    )
    forward_scores = np.zeros(len(data) + 1)
    for start, end in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
        edges = slice(edge_offsets[start], edge_offsets[end])
        scores[edges] += forward_scores.take(sources[edges])
        forward_scores[start:end] = combine.reduceat(
            scores[edges], edge_offsets[start:end] - edges.start
        )
    scores -= np.repeat(forward_scores[:-1], np.diff(edge_offsets))
    probabilities = (scores == 0).astype(float) if alpha is None else np.exp(scores)
    # The last edge into a node absorbs any probability mass lost to rounding.
    probabilities[edge_offsets[1:] - 1] = np.inf
    return _Lattice(
        edge_offsets, edge_pieces, sources, probabilities, nodes[offsets[1:] - 1]
    )


def _sample_edges(
    lattice: _Lattice, nodes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Sample one incoming edge per node from uniform random draws."""
    edges = lattice.edge_bounds.take(nodes)
    pending, candidates = np.arange(len(nodes)), edges
    while len(pending):
        draws = draws - lattice.chances.take(candidates)
        remaining = np.flatnonzero(draws >= 0)
        pending = pending.take(remaining)
        draws = draws.take(remaining)
        candidates = candidates.take(remaining) + 1
        edges[pending] = candidates
    return edges


def _sample_backward(
    vocabulary: Vocabulary,
    lattice: _Lattice,
    nodes: np.ndarray,
    positions: np.ndarray,
    rng_states: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk back from units ending at ``nodes`` and ``positions``, yielding sampled piece ids and start offsets."""
    lengths = np.diff(vocabulary.bounds)
    while len(nodes):
        draws = (
            mix64(rng_states + positions.view(np.uint64) * _GOLDEN_GAMMA) >> 11
        ).view(np.int64) * 2.0**-53
        edges = _sample_edges(lattice, nodes, draws)
        piece_ids = lattice.pieces.take(edges)
        nodes = lattice.sources.take(edges)
        positions = positions - lengths.take(piece_ids)
        yield piece_ids, positions
        active = np.flatnonzero(nodes != _START)
        nodes = nodes.take(active)
        positions = positions.take(active)
        rng_states = rng_states.take(active)


def sample_pieces(
    vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float | None
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per text and return the piece ids and their per-text offsets.

    Each random draw depends only on the text's seed and the byte position.
    """
    data, offsets = flatten(texts)
    if vocabulary.leading_space:
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
    unit_offsets = vocabulary.trie.unit_bounds(data, offsets)
    rng_states = (seeds - offsets[:-1].view(np.uint64) * _GOLDEN_GAMMA)[
        offsets_to_parent_indices(np.searchsorted(unit_offsets, offsets))
    ]
    sampled_ids = np.full(len(data), -1, np.int32)
    for first, last in iter_block_ranges(np.diff(unit_offsets), 2 * BLOCK_BYTES):
        unit_ids, distinct_units = numbered(
            to_binary_array(data, unit_offsets[first : last + 1])
        )
        lattice = _filter_forward(vocabulary, distinct_units, alpha)
        ends = unit_offsets[first + 1 : last + 1]
        samples = _sample_backward(
            vocabulary,
            lattice,
            lattice.final_nodes[unit_ids],
            ends,
            rng_states[first:last],
        )
        for piece_ids, positions in samples:
            sampled_ids[positions] = piece_ids
    starts = np.flatnonzero(sampled_ids >= 0)
    return sampled_ids.take(starts), np.searchsorted(starts, offsets)


def decode_pieces(
    vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Decode each list of piece ids to bytes, stripping the leading space added by encoding."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < len(vocabulary.bounds) - 1:
        raise ValueError("A piece id is not in the vocabulary")
    lengths = np.diff(vocabulary.bounds).take(ids)
    data = vocabulary.spellings.take(
        concat_ranges(vocabulary.bounds.take(ids), lengths)
    )
    offsets = lengths_to_offsets(lengths)[offsets]
    if vocabulary.leading_space and len(data):
        has_leading_space = (np.diff(offsets) > 0) & (
            data.take(offsets[:-1], mode="clip") == ord(" ")
        )
        data = np.delete(data, offsets[:-1][has_leading_space])
        offsets = offsets - lengths_to_offsets(has_leading_space)
    return to_binary_array(data, offsets)
