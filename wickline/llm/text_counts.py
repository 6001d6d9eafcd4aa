"""Per-text counts used to evaluate quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.blocks import (
    to_struct_array,
    apply_blockwise,
    offsets_to_parent_indices,
)
from wickline.llm.rows import pack_rows, unpack_rows
from wickline.llm.words import (
    WORD_BYTES,
    Words,
    build_byte_mask,
    build_range_mask,
    flatten,
    numbered,
    is_code_point_start,
)

_REPEAT_WINDOW_WORDS = 3
_LINE_BYTES = ~build_byte_mask(b"\n")
_COUNTED_BYTES = {
    "word_chars": WORD_BYTES & is_code_point_start(np.arange(256)),
    "n_symbols": build_byte_mask(b"#*$%&|<>"),
    "n_punctuation": build_byte_mask(string.punctuation.encode()),
    "n_capitals": build_byte_mask(string.ascii_uppercase.encode()),
    "n_digits": build_byte_mask(string.digits.encode()),
}
COUNT_COLUMNS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int32
    )
    return sums


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated window.

    Windows are dictionary-encoded one word at a time, starting from the text index, so equal codes mean identical
    windows in the same text.
    """
    word_codes, uniques = words.numbered()
    window_starts, offsets = words.windows(_REPEAT_WINDOW_WORDS)
    window_codes = offsets_to_parent_indices(offsets)
    for position in range(_REPEAT_WINDOW_WORDS):
        window_codes, _ = numbered(
            window_codes * len(uniques) + word_codes[window_starts + position]
        )
        is_repeated = np.bincount(window_codes)[window_codes] > 1
        window_starts = window_starts[is_repeated]
        window_codes = window_codes[is_repeated]
    return _sum_segments(
        build_range_mask(
            len(word_codes), window_starts, window_starts + _REPEAT_WINDOW_WORDS
        ),
        words.bounds,
    )


def _count_lines(
    words: Words, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines = Words.find(words.data, text_offsets, _LINE_BYTES)
    line_codes, uniques = lines.numbered()
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = has_words.copy()
    is_duplicate[
        np.unique(
            offsets_to_parent_indices(lines.bounds) * len(uniques) + line_codes,
            return_index=True,
        )[1]
    ] = False
    return _sum_segments(has_words, lines.bounds), _sum_segments(
        is_duplicate, lines.bounds
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    data, offsets = flatten(texts)
    words = Words.find(data, offsets)
    char_counts = [
        _sum_segments(byte_mask.take(data), offsets)
        for byte_mask in _COUNTED_BYTES.values()
    ]
    counts = (
        words.counts,
        *char_counts,
        *_count_lines(words, offsets),
        _count_repeated_words(words),
    )
    return to_struct_array(**dict(zip(COUNT_COLUMNS, counts)))


def with_text_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``text_hash``, computed over the full text. All counts are 0 for a null or empty text.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in trigrams that occur at least twice in the text. Punctuation, capital and digit
    counts are ASCII-only. Existing columns with the same names as the outputs are replaced.
    """
    return_type = f"struct<{', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}>"
    counts_df = pack_rows(
        documents,
        counts=apply_blockwise(_compute_text_counts, return_type, text_column),
        text_hash=F.xxhash64(text_column),
    )
    return unpack_rows(
        counts_df,
        "text_hash",
        **{name: F.col("counts")[name] for name in COUNT_COLUMNS},
    )
