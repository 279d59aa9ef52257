"""Helpers for converting between Arrow batches and flat NumPy arrays inside Spark tasks.

Ragged arrays are stored as one flat ``values`` array plus ``offsets``: the start of each segment, then the final end.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``batch_bytes`` of ``text``. The row that reaches the limit ends a batch."""
    buffer, remaining_bytes = [], batch_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 8
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], batch_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def stream_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int, chunk_bytes: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Streaming ``rebatch_by_bytes``: each batch yields chunks of about ``chunk_bytes``. Consume batches in order."""
    chunks = rebatch_by_bytes(batches, min(chunk_bytes, batch_bytes))

    def stream_batch(first_chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        remaining_bytes = batch_bytes
        for chunk in chain([first_chunk], chunks):
            yield chunk
            if (remaining_bytes := remaining_bytes - chunk["text"].nbytes) <= 0:
                return

    return map(stream_batch, chunks)


def release_freed_memory() -> None:
    """Return freed memory to the OS. Otherwise Arrow and NumPy retain it, unavailable to each other and to Spark."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Zero-copy inverse of ``strings_to_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in span order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values, their new offsets and their counts. Sorts ``values`` in place."""
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return (
        values[run_offsets[:-1]],
        np.searchsorted(run_offsets, offsets),
        np.diff(run_offsets),
    )


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of consecutive equal elements, and the run offsets."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    offsets = np.flatnonzero(is_run_start)
    return values[offsets[:-1]], offsets


def scatter_add(
    indices: np.ndarray, size: int, *value_arrays: np.ndarray
) -> np.ndarray:
    """Scatter-add each 64-bit array in ``value_arrays`` at ``indices``, giving one row of ``size`` exact sums each."""
    sums = np.zeros((len(value_arrays), size), np.int64)
    for row, values in zip(sums, value_arrays):
        np.add.at(row, indices, values)
    return sums


def group_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a stable argsort of ``shards``, the distinct shard ids, and their offsets in the sorted order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    return order, *run_length_encode(shards[order])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def assign_shards(keys: np.ndarray, shard_count: int | np.ndarray) -> np.ndarray:
    """Hash-partition 64-bit keys uniformly over ``0 .. shard_count - 1``."""
    return (((mix64(keys) >> 32) * np.uint64(shard_count)) >> 32).astype(np.int32)
