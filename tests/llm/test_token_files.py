import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_parquet_rows
from wickline.llm import jobs
from wickline.llm.token_encoder import TokenEncoder
from wickline.llm.token_files import (
    PackingConfig,
    TokenDataset,
    TokenFile,
    read_checksums,
    read_documents,
    write_token_files,
)
from wickline.runtime import overridden

FRAGMENTS = st.sampled_from(
    [*" \n\t\xa0\u2003\x85\x1cas'é1.<|", "'s", "'ll", "<|endoftext|>", "  ", "漢"]
)


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_file(byte_tokenizer)


@pytest.fixture(scope="module")
def encoder(library):
    return TokenEncoder(library.to_str())


def reference_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.text() | st.lists(FRAGMENTS).map("".join), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(library, encoder, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(library, text) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(library, encoder, monkeypatch):
    monkeypatch.setattr("wickline.llm.token_encoder.REMEMBERED_WORDS", 3)
    assert [encode_texts(encoder, [text])[0] for text in EDGE_CASE_TEXTS * 2] == [
        reference_token_ids(library, text) for text in EDGE_CASE_TEXTS * 2
    ]


def test_tokenizer_with_normalizer_uses_full_text_encoding(byte_tokenizer):
    word_tokenizer = Tokenizer.from_file(
        os.path.join(os.path.dirname(byte_tokenizer), "word_bpe_49k.json")
    )
    assert encode_texts(TokenEncoder(word_tokenizer.to_str()), EDGE_CASE_TEXTS) == [
        reference_token_ids(word_tokenizer, text) for text in EDGE_CASE_TEXTS
    ]


def test_special_tokens_can_be_encoded_as_plain_text(library):
    assert (
        50_256
        not in encode_texts(
            TokenEncoder(library.to_str(), special_as_text=True), ["a<|endoftext|>"]
        )[0]
    )


def test_token_dataset_job_matches_reference_tokenizer(spark, tables, library):
    expected, start = [], 0
    for row in sorted(
        read_parquet_rows(tables, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*reference_token_ids(library, row["text"]), 2], "<u4")
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)
    assert_same_rows(jobs.token_dataset(spark, tables), expected)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_by_document_and_by_sequence(
    spark, tmp_path, byte_tokenizer, library, end_id
):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        "# a mark whose id is 2 #",
        generate_prose(random.Random(0), 3_000),
        "again",
        "again",
    ]
    doc_ids = [None, *range(len(texts) - 3), 99, 99]
    output_dir = str(tmp_path / "a folder")
    df = with_conflicting_columns(documents(spark, texts[::-1], doc_ids[::-1]))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = (
            write_token_files(
                df, output_dir, byte_tokenizer, PackingConfig(end_id, 8, 3)
            )
            .orderBy("part")
            .collect()
        )
    Path(output_dir, "part-00000-of-a-lost-attempt.arrows").write_bytes(b"cut off")
    expected = [
        (doc_id, [*reference_token_ids(library, text), end_id])
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert (
        read_documents(spark, output_dir)
        .orderBy("start")
        .select("doc_id", "ids")
        .collect()
        == expected
    )

    tokens = []
    baseline_bytes = pa.total_allocated_bytes()
    for entry in manifest:
        file = TokenFile(f"{output_dir}/{entry.file}")
        sequences = [file[index] for index in range(len(file))]
        assert pa.total_allocated_bytes() <= baseline_bytes
        assert (len(tokens), len(file), file[-1]) == (
            entry.first_token,
            entry.n_sequences,
            sequences[-1],
        )
        assert all(len(values) == len(mask) == 8 for values, mask in sequences)
        tokens += [
            value.as_py()
            for values, mask in sequences
            for value, is_token in zip(values, mask)
            if is_token.as_py()
        ]
    assert len(manifest) > 3 and tokens == [
        token for _, doc_tokens in expected for token in doc_tokens
    ]
    assert [
        token
        for values, mask in TokenDataset(output_dir)
        for token in values.filter(mask).to_pylist()
    ] == tokens


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(
    spark, tmp_path, byte_tokenizer
):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), byte_tokenizer, PackingConfig(2)
        ).collect()
        == []
    )
    assert read_checksums(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["a"]), str(tmp_path), byte_tokenizer, PackingConfig(2)
        )
