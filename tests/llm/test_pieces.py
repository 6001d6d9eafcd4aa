import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, set_random_generator_seed

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    keeps_clashes,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows
from wickline.llm import jobs, pieces
from wickline.llm.piece_lattice import sample_pieces, decode_pieces


@pytest.fixture(scope="module")
def vocabulary(piece_model):
    return pieces.load_vocabulary(piece_model)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory):
    """Write a synthetic unigram model with byte fallback in protobuf wire format and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, piece_type, score=0.0):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    rng, (normal, unknown, byte) = random.Random(0), (1, 2, 6)
    piece_texts = "_ a b é _a _b ab ba bé _ab aba bab abé _aba".replace(
        "_", "\u2581"
    ).split()
    encoded_pieces = [
        encode_piece("<unk>", unknown),
        *(encode_piece(f"<0x{value:02X}>", byte) for value in range(256)),
    ]
    encoded_pieces += [
        encode_piece(text, normal, -rng.uniform(2, 6)) for text in piece_texts
    ]
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    preserve_whitespace = encode_field(3, b"\x20\x00")
    path = tmp_path_factory.mktemp("unigram") / "unigram.model"
    path.write_bytes(b"".join(encoded_pieces) + byte_fallback + preserve_whitespace)
    return str(path)


def sample_piece_ids(vocabulary, texts, seeds, alpha):
    ids, offsets = sample_pieces(
        vocabulary, pa.array(texts, pa.string()), np.array(seeds, np.uint64), alpha
    )
    return [tuple(part.tolist()) for part in np.split(ids, offsets[1:-1])]


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:length])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[length:])
            )


@pytest.mark.parametrize(
    "text, alpha", [("there", 0.2), ("a  né, b", 0.1), ("abc", 0.0)]
)
def test_sample_frequencies_match_segmentation_probabilities(
    vocabulary, library, text, alpha
):
    paths = list(enumerate_segmentations(library, f" {text}".replace(" ", "\u2581")))
    weights = np.exp(
        [alpha * vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )
    num_samples = 40_000
    counts = Counter(
        sample_piece_ids(
            vocabulary,
            [text] * num_samples,
            np.random.default_rng(0).integers(2**63, size=num_samples),
            alpha,
        )
    )
    assert counts.keys() <= set(paths)
    for path, probability in zip(paths, weights / weights.sum()):
        assert (
            abs(counts[path] - num_samples * probability)
            < 5 * np.sqrt(num_samples * probability) + 2
        )


@pytest.mark.parametrize("text", ["abab", "babé  ab", "ab?漢aba"])
def test_unigram_segmentation_matches_sentencepiece(unigram_model, text):
    vocabulary = pieces.load_vocabulary(unigram_model)
    processor = SentencePieceProcessor(model_file=unigram_model)
    assert sample_piece_ids(vocabulary, [text], [0], None) == [
        tuple(processor.encode(text))
    ]

    texts, alpha = [text] * 20_000, 0.4
    set_random_generator_seed(1)
    expected = Counter(
        map(
            tuple,
            processor.encode(
                texts, enable_sampling=True, nbest_size=-1, alpha=alpha, num_threads=1
            ),
        )
    )
    actual = Counter(
        sample_piece_ids(
            vocabulary,
            texts,
            np.random.default_rng(0).integers(2**63, size=len(texts)),
            alpha,
        )
    )
    assert len(actual) > 5
    for path in actual | expected:
        assert abs(actual[path] - expected[path]) < 5 * np.sqrt(
            actual[path] + expected[path]
        )


def test_returns_most_probable_segmentation_without_sampling(vocabulary, library):
    best = max(
        enumerate_segmentations(library, "\u2581unmerited"),
        key=lambda ids: vocabulary.log_probabilities[list(ids)].sum(),
    )
    assert sample_piece_ids(vocabulary, ["unmerited"] * 2, [1, 2], None) == [best, best]


def test_word_occurrences_are_sampled_independently(vocabulary, library):
    (ids,) = sample_piece_ids(vocabulary, [" ".join(["something"] * 50)], [7], 0.1)
    assert len(set("|".join(library.id_to_piece(list(ids))).split("\u2581"))) > 10


def test_sampling_is_independent_of_block_size(vocabulary, monkeypatch):
    text = generate_prose(random.Random(0), 2_000)
    expected = sample_piece_ids(vocabulary, [text], [7], 0.2)
    monkeypatch.setattr("wickline.llm.piece_lattice.BLOCK_BYTES", 100)
    assert sample_piece_ids(vocabulary, [text], [7], 0.2) == expected


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text(" \u2581\nthe漢🙂"), min_size=1, max_size=5))
def test_any_text_round_trips_independently_of_its_batch(vocabulary, library, texts):
    ids, offsets = sample_pieces(
        vocabulary, pa.array(texts), np.arange(len(texts), dtype=np.uint64), 0.2
    )
    assert [
        text.decode() for text in decode_pieces(vocabulary, ids, offsets).to_pylist()
    ] == texts
    assert library.decode(ids[: offsets[1]].tolist()) in (texts[0], [])
    assert sample_piece_ids(vocabulary, texts[-1:], [len(texts) - 1], 0.2) == [
        tuple(ids[offsets[-2] :])
    ]


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(1), 200_000),
        "a" * 5_000,
        "twice the same",
        "twice the same",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 50, 50, None]
    rows = collect_rows(
        pieces.encode_and_decode(
            with_conflicting_columns(documents(spark, texts, ids)), vocabulary
        )
    )
    assert [row["decoded_text"] for row in rows] == texts
    assert [row["piece_ids"] for row in rows[:2]] == [None, []]
    assert rows[-2]["piece_ids"] == rows[-3]["piece_ids"] and all(
        map(keeps_clashes, rows)
    )
    assert pieces.encode_and_decode(documents(spark, []), vocabulary).collect() == []


def test_sampling_depends_only_on_key_and_seed(spark, vocabulary):
    docs = documents(spark, [generate_prose(random.Random(2), 60)] * 20)

    def collect_piece_ids(df, seed):
        return dict(
            df.select(
                "doc_id", pieces.encode(vocabulary, "text", "doc_id", seed=seed)
            ).collect()
        )

    baseline = collect_piece_ids(docs, 0)
    assert (
        baseline
        == collect_piece_ids(docs.repartition(5), 0)
        != collect_piece_ids(docs, 1)
    )
    assert len(set(map(tuple, baseline.values()))) == 20


def test_decodes_externally_generated_ids(spark, vocabulary, library):
    text = "  Ünï 🙂\tcode"
    id_lists = [
        library.encode(text),
        [1, None, *library.encode("end"), 2],
        [library.piece_to_id("<0xFF>")],
        [],
        None,
    ]
    decoded_df = create_df(
        spark, [(ids,) for ids in id_lists], "ids ARRAY<INT>"
    ).select(pieces.decode(vocabulary, "ids"))
    assert [row[0] for row in decoded_df.collect()] == [text, "end", "\ufffd", "", None]
    with pytest.raises(ValueError, match="vocabulary"):
        decode_pieces(vocabulary, np.array([32_000]), np.array([0, 1]))


def test_job_is_lossless_for_all_documents(spark, tables):
    assert jobs.sampled_pieces(spark, tables).groupBy("lossless").count().collect() == [
        (True, 1_000)
    ]
