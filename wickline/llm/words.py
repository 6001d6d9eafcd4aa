"""Represent the words in a block of texts as offsets into a single UTF-8 byte array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from wickline.llm.blocks import lengths_to_offsets, concat_ranges, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


WORD_BYTES = ~build_byte_mask(b" \t\n\v\f\r")
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets. Null texts are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. This is the inverse of :func:`flatten`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the given slices of ``data`` as a binary array. Slices may overlap."""
    return to_binary_array(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def numbered(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the integer codes and the unique values."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80


def build_range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build a mask of length ``size`` that is true at positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values in ``mask``, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


@dataclass(frozen=True)
class Words:
    """Word boundaries for a block of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        word_bytes: np.ndarray = WORD_BYTES,
    ) -> "Words":
        starts, ends = find_true_runs(word_bytes.take(data), text_offsets)
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the codes and the unique words. Codes are local to this block."""
        return numbered(extract_slices(self.data, self.starts, self.ends))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        codes, uniques = self.numbered()
        unique_words = uniques.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of ``width`` words within a text, and the per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def single_spaced(self) -> "Words":
        """Return a copy with whitespace normalized to exactly one space after each word."""
        lengths = self.ends - self.starts + 1
        offsets = lengths_to_offsets(lengths)
        data = self.data.take(concat_ranges(self.starts, lengths), mode="clip")
        data[offsets[1:] - 1] = ord(" ")
        return Words(data, offsets[:-1], offsets[1:] - 1, self.bounds)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every complete n-gram of ``width`` words, indexed by start position."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, width):
        hashes = mix64(hashes) + word_hashes[offset : offset + count]
    return hashes
