"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map for random access.

A dataset is a directory of ``.arrows`` files and a ``manifest.parquet`` that lists them in order. Documents are
concatenated and may span sequences; only a file's last sequence is padded. Each file has these columns:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false on padding;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and the position after each one's EOS token.

Every task attempt writes its own file, and the manifest lists only those from attempts that Spark committed. A lost
executor or a speculative attempt can leave an orphaned file, but never changes the dataset.
"""

import uuid
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.llm.blocks import to_list_array, iter_block_ranges, get_lengths
from wickline.llm.token_encoder import TokenEncoder
from wickline.runtime import SHUFFLE_PARTITIONS
from wickline.sources import folders

_ENCODE_BATCH_SIZE = 2**22
_MANIFEST_SCHEMA = (
    "part BIGINT, file STRING, n_documents BIGINT, n_sequences BIGINT, n_tokens BIGINT"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. The EOS token ``end_id`` follows every document and pads a file's last sequence."""

    end_id: int
    sequence_length: int = 2_048
    batch_sequences: int = 256


class TokenFile:
    """Random-access reader for one memory-mapped file. ``file[i]`` returns a sequence's ids and mask as Arrow views."""

    def __init__(self, path: str) -> None:
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._sequences = range(sum(len(batch) for batch in self._batches))

    def __len__(self) -> int:
        return len(self._sequences)

    def __getitem__(self, sequence: int) -> tuple[pa.Array, pa.Array]:
        batch_index, row_index = divmod(
            self._sequences[sequence], len(self._batches[0])
        )
        return (
            self._batches[batch_index]["input_ids"][row_index].values,
            self._batches[batch_index]["attention_mask"][row_index].values,
        )


class TokenDataset:
    """Random-access reader for all sequences of a locally mounted dataset. Files are memory-mapped lazily."""

    def __init__(self, folder: str) -> None:
        manifest = pq.read_table(f"{folder}/manifest.parquet").sort_by("part")
        self._paths = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._firsts = manifest["first_sequence"].to_pylist()
        self._sequences = range(sum(manifest["n_sequences"].to_pylist()))
        self._open = cache(TokenFile)

    def __len__(self) -> int:
        return len(self._sequences)

    def __getitem__(self, sequence: int) -> tuple[pa.Array, pa.Array]:
        file_index = bisect_right(self._firsts, self._sequences[sequence]) - 1
        return self._open(self._paths[file_index])[
            self._sequences[sequence] - self._firsts[file_index]
        ]


def _sequences(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, layout: PackingConfig
) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=layout.end_id)
    doc_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, length), side="right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(ids)), length
            ),
            "doc_ids": to_list_array(doc_ids, doc_offsets),
            "doc_ends": to_list_array(
                ((doc_ends - 1) % length + 1).astype(np.int32), doc_offsets
            ),
        }
    )


def _pack_sequences(
    batches: Iterable[pa.RecordBatch], encoder: TokenEncoder, layout: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and pack them into batches of ``batch_sequences`` rows. The last batch may be smaller."""
    tokens_per_batch = layout.sequence_length * layout.batch_sequences
    id_type = encoder.id_type(layout.end_id)
    ids = np.empty(0, id_type)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    for batch in batches:
        for start, end in iter_block_ranges(
            get_lengths(batch["text"]), _ENCODE_BATCH_SIZE
        ):
            new_ids, offsets = encoder.encode(batch["text"][start:end])
            doc_ends = np.concatenate(
                (doc_ends, len(ids) + offsets[1:] + np.arange(1, len(offsets)))
            )
            ids = np.concatenate(
                (ids, np.insert(new_ids.astype(id_type), offsets[1:], layout.end_id))
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"][start:end]])
            while len(ids) >= tokens_per_batch:
                num_complete_docs = np.searchsorted(
                    doc_ends, tokens_per_batch, side="right"
                )
                yield _sequences(
                    ids[:tokens_per_batch],
                    doc_ids[:num_complete_docs],
                    doc_ends[:num_complete_docs],
                    layout,
                )
                ids = ids[tokens_per_batch:]
                doc_ids = doc_ids[num_complete_docs:]
                doc_ends = doc_ends[num_complete_docs:] - tokens_per_batch
    if len(ids):
        yield _sequences(ids, doc_ids, doc_ends, layout)


def _get_cached_encoder(shared: Broadcast) -> TokenEncoder:
    """Return this worker's encoder, stored in the broadcast value so that later tasks reuse its word cache."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = TokenEncoder(*shared.value["settings"])
    return shared.value["encoder"]


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    shared: Broadcast,
    layout: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to a token file and yield its manifest row."""
    first_input = next(batches, None)
    if first_input is None:
        return
    packed_batches = _pack_sequences(
        chain([first_input], batches), _get_cached_encoder(shared), layout
    )
    first_packed = next(packed_batches)
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:05d}-{uuid.uuid4().hex}.arrows"
    fs, path = FileSystem.from_uri(f"{folder}/{name}")
    counts = Counter()
    with fs.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_packed.schema
    ) as writer:
        for batch in chain([first_packed], packed_batches):
            writer.write_batch(batch)
            counts["n_documents"] += len(batch["doc_ids"].values)
            counts["n_sequences"] += len(batch)
            counts["n_tokens"] += batch["attention_mask"].values.true_count
    yield pa.RecordBatch.from_pylist([{"part": partition_id, "file": name, **counts}])


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    layout: PackingConfig,
    special_as_text: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, write the tokens in ascending order of integer document id, and return the manifest.

    ``location`` must be a shared directory with no existing dataset, on a file system that PyArrow supports. One file
    is written per range partition. With ``special_as_text``, special tokens inside a text are encoded as plain text.

    A null or empty text produces only the EOS token. Null ids sort first, ties are broken by a hash of the text, and
    duplicate rows are kept. Other columns are ignored. An empty DataFrame produces an empty manifest.
    """
    spark = documents.sparkSession
    if folders.exists(spark, f"{location}/manifest.parquet"):
        raise FileExistsError(f"{location} already holds a dataset")
    folders.create_directory(spark, location)
    settings = (Path(tokenizer_file).read_text(encoding="utf-8"), special_as_text)
    broadcast_settings = spark.sparkContext.broadcast({"settings": settings})
    write_partition = partial(
        _write_file,
        folder=folders.get_qualified_uri(spark, location),
        shared=broadcast_settings,
        layout=layout,
    )
    texts_df = documents.select(
        F.col(id_column).cast("long"), F.make_valid_utf8(text_column)
    ).toDF("doc_id", "text")
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    manifest_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset_columns = {
        f"first_{unit}": F.zeroifnull(F.sum(f"n_{unit}s").over(preceding_window))
        for unit in ("sequence", "token")
    }
    manifest_df.withColumns(offset_columns).write.parquet(
        f"{location}/manifest.parquet"
    )
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per file with its ``part``, name, counts, and starting sequence and token offsets."""
    return spark.read.parquet(f"{location}/manifest.parquet")


def _iter_stored_documents(
    manifest_batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[tuple[pa.Array, int, np.ndarray, np.ndarray]]:
    """Yield the documents that end in each stored batch as (ids, global token offset, tokens, per-document offsets)."""
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest_batches):
        fs, path = FileSystem.from_uri(f"{folder}/{entry['file']}")
        base_offset = entry["first_token"]
        buffered_tokens = []
        with (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_stream(path)
        ) as source:
            for batch in pa.ipc.open_stream(source):
                row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
                doc_ends = (
                    row_indices * batch["input_ids"].type.list_size
                    + batch["doc_ends"].flatten().to_numpy()
                )
                offsets = np.concatenate(
                    ([0], sum(map(len, buffered_tokens)) + doc_ends)
                )
                buffered_tokens.append(
                    batch["input_ids"]
                    .flatten()
                    .filter(batch["attention_mask"].flatten())
                    .to_numpy()
                )
                if len(doc_ends):
                    tokens = np.concatenate(buffered_tokens, dtype="<u4")
                    yield batch["doc_ids"].flatten(), base_offset, tokens, offsets
                    base_offset, buffered_tokens = base_offset + offsets[-1], [
                        tokens[offsets[-1] :]
                    ]


def _read_with_token_column(
    spark: SparkSession,
    location: str,
    column_ddl: str,
    compute: Callable[..., pa.Array],
) -> DataFrame:
    """Read each stored document's id and token range, plus a column computed from the tokens and their offsets."""
    folder = folders.get_qualified_uri(spark, location)
    column_names = ["doc_id", "start", "n_tokens", column_ddl.split()[0]]

    def read_partition(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, base_offset, tokens, offsets in _iter_stored_documents(
            manifest_batches, folder
        ):
            yield pa.record_batch(
                [
                    doc_ids,
                    base_offset + offsets[:-1],
                    np.diff(offsets),
                    compute(tokens, offsets),
                ],
                column_names,
            )

    manifest_df = read_manifest(spark, location).repartition(
        int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return manifest_df.mapInArrow(
        read_partition, f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, {column_ddl}"
    )


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens``, and ``ids`` including EOS."""
    return _read_with_token_column(
        spark,
        location,
        "ids ARRAY<INT>",
        lambda tokens, offsets: to_list_array(tokens.view("<i4"), offsets),
    )


def read_checksums(spark: SparkSession, location: str) -> DataFrame:
    """Like :func:`read_documents`, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian uint32."""

    def compute_checksums(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [zlib.crc32(tokens[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return _read_with_token_column(
        spark, location, "ids_crc32 BIGINT", compute_checksums
    )
