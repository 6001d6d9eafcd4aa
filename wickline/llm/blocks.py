"""Helpers for running NumPy functions on size-bounded blocks, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

BLOCK_BYTES = 2**19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each position between the first and last offset to the index of the item that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def propagate_nulls(values: pa.Array, source: pa.Array) -> pa.Array:
    """Return ``values`` with a null wherever ``source`` is null."""
    return (
        pc.if_else(source.is_valid(), values, pa.scalar(None, values.type))
        if source.null_count
        else values
    )


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def iter_block_ranges(lengths: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges whose total length may exceed ``limit`` by less than their last item."""
    block_ids = lengths_to_offsets(lengths)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(lengths)]
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_blockwise(
    func: Callable[..., pa.Array], result_type: DataType | str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, in blocks sized by the first column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for start, end in iter_block_ranges(get_lengths(arrays[0]), BLOCK_BYTES):
                yield func(*(array[start:end] for array in arrays))
        _release_memory()

    # The UDF is deterministic. Marking it otherwise stops Catalyst from duplicating it in every filter on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        F.struct(*columns)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by non-null ``keys`` into blocks of whole groups, yielding each with its group offsets.

    A block holds about ``limit`` bytes, or one batch if that is larger. The caller must ensure group sizes are bounded.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= limit:
            block = pa.concat_batches(buffered)
            offsets = _find_group_offsets(block, keys)
            buffered = [block[offsets[-2] :]]
            if offsets[-2]:
                yield block[: offsets[-2]], offsets[:-1]
    if any(len(part) for part in buffered):
        block = pa.concat_batches(buffered)
        yield block, _find_group_offsets(block, keys)
    _release_memory()


def _find_group_offsets(block: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(block[key][1:], block[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.concatenate(
        ([0], np.flatnonzero(np.any(key_changes, axis=0)) + 1, [len(block)])
    )
