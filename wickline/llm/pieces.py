"""SentencePiece encoding with reproducible sampled segmentations, and lossless decoding."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wickline.llm.blocks import (
    to_list_array,
    to_struct_array,
    apply_blockwise,
    lengths_to_offsets,
    get_lengths,
    propagate_nulls,
)
from wickline.llm.piece_lattice import (
    PieceTrie,
    Vocabulary,
    sample_pieces,
    decode_pieces,
)
from wickline.llm.rows import pack_rows, unpack_rows

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a SentencePiece model. Byte fallback is required for lossless decoding.

    Unigram scores are used as is. BPE scores are only merge ranks, so they are converted to probabilities using
    Zipf's law. The model's Unicode normalization is not applied.
    """
    model = SentencePieceProcessor(model_file=model_file)
    piece_ids = range(model.get_piece_size())
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_pieces)):
        raise ValueError(f"{model_file} has no byte fallback")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    texts = {
        piece: model.id_to_piece(piece)
        for piece in piece_ids
        if not any(check(piece) for check in special_checks)
    }
    normal_pieces = {
        piece: text.replace(_SPACE_MARK, " ").encode() for piece, text in texts.items()
    }
    bytes_by_id = normal_pieces | {
        piece: bytes([byte]) for byte, piece in enumerate(byte_pieces)
    }
    bytes_by_id[model.unk_id()] = model.decode([model.unk_id()]).encode()
    all_piece_bytes = [bytes_by_id.get(piece, b"") for piece in piece_ids]

    scores = np.array([model.get_score(piece) for piece in normal_pieces])
    if np.array_equal(scores, np.rint(scores)):
        frequencies = 1 / np.arange(1, len(normal_pieces) + 1)
        scores = np.log(frequencies / frequencies.sum())
    log_probabilities = np.full(len(piece_ids), scores.min())
    log_probabilities[list(normal_pieces)] = scores
    return Vocabulary(
        trie=PieceTrie.build(normal_pieces),
        spellings=np.frombuffer(b"".join(all_piece_bytes), np.uint8),
        bounds=lengths_to_offsets(
            [len(piece_bytes) for piece_bytes in all_piece_bytes]
        ),
        log_probabilities=log_probabilities,
        is_character=np.array([len(texts.get(piece, "")) == 1 for piece in piece_ids]),
        byte_pieces=np.array(byte_pieces, np.int32),
        leading_space=model.encode("a", out_type=str)[0].startswith(_SPACE_MARK),
    )


def _encode(
    vocabulary: Vocabulary, alpha: float | None, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    return propagate_nulls(
        to_list_array(
            *sample_pieces(vocabulary, texts, seeds.to_numpy().view(np.uint64), alpha)
        ),
        texts,
    )


def _decode(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    ids = lists.flatten()
    offsets = lengths_to_offsets(get_lengths(lists))
    if ids.null_count:
        ids, offsets = (
            ids.drop_null(),
            lengths_to_offsets(ids.is_valid().to_numpy(zero_copy_only=False))[offsets],
        )
    decoded = decode_pieces(vocabulary, ids.to_numpy(), offsets)
    return propagate_nulls(
        pa.array(
            [text.decode(errors="replace") for text in decoded.to_pylist()], pa.string()
        ),
        lists,
    )


def _round_trip(
    vocabulary: Vocabulary, alpha: float | None, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    ids = _encode(vocabulary, alpha, texts, seeds)
    return to_struct_array(ids=ids, decoded=_decode(vocabulary, ids))


def _row_seed(key: Column | str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key).alias("row_seed")


def encode(
    vocabulary: Vocabulary,
    text: Column | str,
    key: Column | str,
    alpha: float | None = 0.5,
    seed: int = 0,
) -> Column:
    """Encode the full text as piece ids, sampling a segmentation in proportion to its probability ** ``alpha``.

    Sampling depends only on the text, the row's ``key`` and the ``seed``, so results are stable across retries,
    repartitioning and duplicate rows; all null keys are treated as one key. ``alpha=None`` selects the most probable
    segmentation, breaking ties by the longer last piece. Out-of-vocabulary characters and a literal U+2581 use byte
    fallback. Null text returns null, and empty text returns an empty array.
    """
    return apply_blockwise(
        partial(_encode, vocabulary, alpha), "array<int>", text, _row_seed(key, seed)
    )


def decode(vocabulary: Vocabulary, ids: Column | str) -> Column:
    """Decode piece ids back to the exact text passed to :func:`encode`.

    Null input returns null. Control ids and null elements are skipped, invalid UTF-8 is replaced with U+FFFD, and an
    out-of-vocabulary id raises an error.
    """
    return apply_blockwise(partial(_decode, vocabulary), "string", ids)


def encode_and_decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    alpha: float | None = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``piece_ids`` (see :func:`encode`) and their ``decoded_text`` (see :func:`decode`) in one pass.

    No shuffle is needed. Output columns overwrite input columns of the same name. Empty input gives empty output.
    """
    round_trip = partial(_round_trip, vocabulary, alpha)
    return_type = "struct<ids array<int>, decoded string>"
    encoded = pack_rows(
        documents,
        coded=apply_blockwise(
            round_trip, return_type, text_column, _row_seed(id_column, seed)
        ),
    )
    return unpack_rows(
        encoded, piece_ids=F.col("coded.ids"), decoded_text=F.col("coded.decoded")
    )
