"""Encode blocks of texts with a ``tokenizers`` model, caching the token ids of each distinct word."""

import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wickline.llm.blocks import to_list_array, lengths_to_offsets, get_lengths
from wickline.llm.words import to_binary_array, build_byte_mask, flatten, numbered

REMEMBERED_WORDS = 1_000_000

_WORDS_PER_CALL = 64
_BPE_EXTRA_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
_LETTER_BYTES = build_byte_mask(string.ascii_letters.encode())
_PUNCTUATION_BYTES = build_byte_mask(string.punctuation.encode())
# The final UTF-8 byte of each whitespace character. There are no whitespace characters above U+3000.
_WHITESPACE_END_BYTES = build_byte_mask(
    bytes(
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    )
)


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray | None:
    """Build a lookup table of the byte pairs between which a text can be split without changing its token ids.

    The byte-level pre-tokenizer always splits between a non-whitespace character and a space, and between a letter and
    punctuation. Return None if no safe rule is known for this tokenizer.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_context_sensitive = any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    has_unsupported_options = any(
        getattr(tokenizer.model, name, True) for name in _BPE_EXTRA_OPTIONS
    )
    covers_all_bytes = all(
        tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
    )
    if (
        not is_plain_byte_level
        or is_context_sensitive
        or has_unsupported_options
        or not covers_all_bytes
        or tokenizer.normalizer is not None
    ):
        return None
    split_table = np.outer(~_WHITESPACE_END_BYTES, build_byte_mask(b" ")) | np.outer(
        _LETTER_BYTES, _PUNCTUATION_BYTES
    )
    for token in added_tokens:
        for pair in pairwise(token.content.encode()):
            split_table[pair] = False
    return split_table.ravel()


class TokenEncoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str, special_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._cuts = _build_safe_split_table(self._tokenizer)
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = [
            len(token_text) for token_text in vocab
        ]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def id_type(self, extra_id: int) -> type:
        """Return the narrowest supported dtype that holds every vocabulary id and ``extra_id``."""
        return (
            np.uint16
            if max(len(self._token_bytes) - 1, extra_id) < 2**16
            else np.uint32
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Null texts are treated as empty."""
        if self._cuts is None:
            ids_per_text = [
                self._tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(ids_per_text), np.uint32
            ), lengths_to_offsets([len(ids) for ids in ids_per_text])
        data, text_offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_codes, uniques = numbered(to_binary_array(data, word_offsets))
        ids = self._ids_of(uniques).take(word_codes)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(get_lengths(ids))[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._words, self._ids = self._words[:0], self._ids[:0]
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self._ids, self._ask(words.take(cache_misses))])
        self._words, self._ids = (
            pa.concat_arrays([self._words, words.take(cache_misses)]),
            ids,
        )
        return self._ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in batches and return each word's ids, recovering word boundaries from token byte lengths."""
        word_strings = (
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        token_ids = []
        for start in range(0, len(word_strings), _WORDS_PER_CALL):
            batch = [word_strings[start : start + _WORDS_PER_CALL]]
            token_ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(token_ids, np.uint32)
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                lengths_to_offsets(get_lengths(words)),
            ),
        )
