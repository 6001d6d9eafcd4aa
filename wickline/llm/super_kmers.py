"""Task-level kernels for substring deduplication, each operating on one block of texts.

A window's minimiser is the smallest hash among its word n-grams, so identical windows have the same minimiser. A
super-k-mer is a run of consecutive windows that share a minimiser, described by the index of its first word
(``first``) and its window count (``windows``).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wickline.llm.blocks import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    get_lengths,
    propagate_nulls,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
    rebatch_by_group,
)
from wickline.llm.words import (
    Words,
    to_binary_array,
    build_range_mask,
    extract_slices,
    flatten,
    hash_ngrams,
    numbered,
    find_true_runs,
)

MAX_SPAN_LENGTH = 1_024


def _leftmost_minima(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``span`` hashes, by their upper 32 bits."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return (keys & 0xFFFFFFFF).view(np.int64)


def _hash_ngrams(words: Words, minimiser_words: int) -> np.ndarray:
    return mix64(hash_ngrams(words.hashes(), minimiser_words))


def find_super_kmers(texts: pa.Array, window: int, minimiser_words: int) -> pa.Array:
    """Return each text's super-k-mers as parallel lists. ``sightings`` counts newly selected minimiser positions."""
    words = Words.find(*flatten(texts))
    ngram_hashes = _hash_ngrams(words, minimiser_words)
    window_starts, offsets = words.windows(window)
    min_indices = _leftmost_minima(ngram_hashes, window - minimiser_words + 1)[
        window_starts
    ]
    minimisers = ngram_hashes[min_indices]
    relative_starts = window_starts - np.repeat(words.bounds[:-1], np.diff(offsets))
    run_starts = np.flatnonzero(
        (relative_starts % MAX_SPAN_LENGTH == 0)
        | (minimisers != np.roll(minimisers, 1))
    )
    columns = {
        "minimiser": minimisers[run_starts].view(np.int64),
        "first": relative_starts[run_starts].astype(np.int32),
        "windows": np.diff(run_starts, append=len(window_starts)).astype(np.int16),
        "sightings": np.add.reduceat(
            np.diff(min_indices, prepend=-1) != 0, run_starts, dtype=np.int16
        ),
    }
    return to_struct_array(
        **{
            name: to_list_array(values, np.searchsorted(run_starts, offsets))
            for name, values in columns.items()
        }
    )


def _get_window_ranges(words: Words, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert each text's listed window ranges to start and end word indices within the block."""
    ranges = lists.flatten()
    starts = ranges.field("first").to_numpy() + np.repeat(
        words.bounds[:-1], get_lengths(lists)
    )
    return starts, starts + ranges.field("windows").to_numpy()


def pack_super_kmers(texts: pa.Array, lists: pa.Array, window: int) -> pa.Array:
    """Return the words of each listed super-k-mer, joined by single spaces."""
    words = Words.find(*flatten(texts)).single_spaced()
    starts, ends = _get_window_ranges(words, lists)
    strings = extract_slices(
        words.data, words.starts[starts], words.ends[ends + window - 2]
    )
    return to_list_array(
        strings.cast(pa.string(), safe=False), lengths_to_offsets(get_lengths(lists))
    )


def list_grams(strings: pa.Array, minimiser_words: int) -> pa.Array:
    """Return the hashes of each string's n-grams of ``minimiser_words`` words."""
    words = Words.find(*flatten(strings))
    ngram_starts, offsets = words.windows(minimiser_words)
    return to_list_array(
        _hash_ngrams(words, minimiser_words)[ngram_starts].view(np.int64), offsets
    )


def _ngram_membership_mask(
    ngram_hashes: np.ndarray, words: Words, lists: pa.Array
) -> np.ndarray:
    """Return a mask of the n-grams whose hash appears in the list for the text they start in."""
    codes, uniques = numbered(
        np.concatenate((ngram_hashes.view(np.int64), lists.flatten().to_numpy()))
    )
    text_indices = np.concatenate(
        (
            offsets_to_parent_indices(words.bounds)[: len(ngram_hashes)],
            offsets_to_parent_indices(lengths_to_offsets(get_lengths(lists))),
        )
    )
    return np.isin(*np.split(text_indices * len(uniques) + codes, [len(ngram_hashes)]))


def split_super_kmers(
    strings: pa.Array,
    minimisers: pa.Array,
    usual: pa.Array,
    window: int,
    minimiser_words: int,
) -> pa.Array:
    """Split packed super-k-mers by a secondary minimiser that ranks the bucket's frequent hashes (``usual``) last.

    Identical windows share a bucket, so they have the same frequent hashes and secondary minimiser. ``shift`` is a
    segment's word offset within its super-k-mer.
    """
    words = Words.find(*flatten(strings))
    ngram_hashes = _hash_ngrams(words, minimiser_words)
    ngram_hashes[_ngram_membership_mask(ngram_hashes, words, usual)] = np.iinfo(
        np.uint64
    ).max
    window_starts, offsets = words.windows(window)
    min_indices = _leftmost_minima(ngram_hashes, window - minimiser_words + 1)[
        window_starts
    ]
    parent_indices = offsets_to_parent_indices(offsets)
    secondary_minimisers = (
        mix64(ngram_hashes[min_indices]).view(np.int64)
        ^ minimisers.to_numpy()[parent_indices]
    )
    shifts = window_starts - words.bounds[parent_indices]
    run_starts = np.flatnonzero(
        (shifts == 0) | (secondary_minimisers != np.roll(secondary_minimisers, 1))
    )
    starts = window_starts[run_starts]
    window_counts = np.diff(run_starts, append=len(window_starts))
    packed = extract_slices(
        words.data,
        words.starts[starts],
        words.ends[starts + window_counts + window - 2],
    )
    segments = to_struct_array(
        minimiser=secondary_minimisers[run_starts],
        shift=shifts[run_starts].astype(np.int32),
        windows=window_counts.astype(np.int16),
        packed=packed.cast(pa.string(), safe=False),
    )
    return to_list_array(segments, np.searchsorted(run_starts, offsets))


def single_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Sort the windows of complete buckets by their words and yield the ranges of windows that occur exactly once."""
    for block, _ in rebatch_by_group(batches, ["minimiser"]):
        words = Words.find(*flatten(block["packed"]))
        window_starts, offsets = words.windows(window)
        window_keys = sliding_window_view(
            words.numbered()[0].astype(np.uint32), window
        )[window_starts].view(f"V{4 * window}")
        _, window_codes, counts = np.unique(
            window_keys.ravel(), return_inverse=True, return_counts=True
        )
        parent_indices = offsets_to_parent_indices(offsets)
        starts, ends = find_true_runs(
            (counts[window_codes] == 1)
            & (block["copies"].to_numpy()[parent_indices] == 1),
            offsets,
        )
        row_indices = parent_indices[starts]
        yield pa.record_batch(
            {
                "document": block["document"].take(row_indices),
                "first": (
                    block["first"].to_numpy()[row_indices]
                    + starts
                    - offsets[row_indices]
                ).astype(np.int32),
                "windows": (ends - starts).astype(np.int16),
            }
        )


def cut_repeats(
    texts: pa.Array, suspects: pa.Array, cleared: pa.Array, window: int
) -> pa.Array:
    """Remove the words, with their trailing whitespace, of every window in ``suspects`` that is not in ``cleared``."""
    data, offsets = flatten(texts)
    words = Words.find(data, offsets)
    num_words = len(words.starts)
    is_candidate, is_unique = (
        build_range_mask(num_words, *_get_window_ranges(words, lists))
        for lists in (suspects, cleared)
    )
    duplicate_starts = np.flatnonzero(is_candidate & ~is_unique)
    starts, ends = find_true_runs(
        build_range_mask(num_words, duplicate_starts, duplicate_starts + window),
        words.bounds,
    )

    span_offsets = np.searchsorted(starts, words.bounds)
    parent_indices = offsets_to_parent_indices(span_offsets)
    removed_lengths = (
        np.minimum(
            np.append(words.starts, len(data))[ends], offsets[parent_indices + 1]
        )
        - words.starts[starts]
    )
    deduplicated = to_binary_array(
        np.delete(data, concat_ranges(words.starts[starts], removed_lengths)),
        offsets - lengths_to_offsets(removed_lengths)[span_offsets],
    )
    return to_struct_array(
        text=propagate_nulls(deduplicated.cast(pa.string(), safe=False), texts),
        n_words=words.counts,
        n_removed=np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        removed_spans=to_list_array(
            to_struct_array(
                first_word=starts - words.bounds[parent_indices], n_words=ends - starts
            ),
            span_offsets,
        ),
    )
