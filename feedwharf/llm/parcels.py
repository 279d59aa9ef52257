"""Shuffle large numbers of small entries, such as n-grams, through Spark with low disk usage.

A *message* is one row that packs many entries for one shard as compressed arrays of 64-bit values. A large shuffle runs
in a few *waves*, each covering a subset of the shards, so only that subset's shuffle files are on disk at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.llm.arrays import group_by_shard, release_freed_memory
from feedwharf.session import core_count

SHARD_MESSAGE_SCHEMA = "shard int, kind int, arrays array<binary>"

# Number of entries a task holds in memory at a time.
SHARD_ENTRIES = 700_000

# Every wave rescans the input, so cap the number of waves and require a minimum number of entries per wave.
MOST_WAVES, LEAST_WAVE_ENTRIES = 4, 2_000_000

# A task processes this many shards sequentially, or more if a wave would otherwise exceed the per-core task limit.
TASK_SHARDS, MOST_TASKS_PER_CORE = 8, 4

Batches = Iterator[pa.RecordBatch]


class ShardMessage(NamedTuple):
    """A decoded message, with its arrays decompressed to 64-bit integers."""

    shard: int
    kind: int
    arrays: list[np.ndarray]


@dataclass(frozen=True)
class Wave:
    """One of ``waves`` shuffle passes, to which the ``shards`` are assigned round-robin."""

    shards: int
    number: int = 0
    waves: int = 1

    @property
    def own_shards(self) -> range:
        return range(self.number, self.shards, self.waves)

    def takes(self, shard_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the shard ids that belong to this wave."""
        return np.flatnonzero(
            (np.arange(self.shards) % self.waves == self.number).take(shard_ids)
        )

    def deal(self, shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard in this wave with its indices in ``shard_ids``, if any, in ascending order."""
        order, distinct_shards, offsets = group_by_shard(shard_ids)
        indices_by_shard = dict(
            zip(distinct_shards.tolist(), np.split(order, offsets[1:-1]))
        )
        return (
            (shard, indices_by_shard.get(shard, order[:0])) for shard in self.own_shards
        )

    def deliver(
        self,
        messages_df: DataFrame,
        handler: Callable[[Batches], Batches],
        schema: str = SHARD_MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Shuffle this wave's messages to ``handler``. Each call gets complete shards, sorted by shard and kind."""
        n_cores = core_count(messages_df.sparkSession)
        n_tasks = n_cores * min(
            math.ceil(self.shards / self.waves / n_cores / TASK_SHARDS),
            MOST_TASKS_PER_CORE,
        )
        wave_df = messages_df.filter(F.col("shard") % self.waves == self.number)
        partitioned_df = wave_df.repartitionById(
            n_tasks, (F.col("shard") / self.waves).cast("int") % n_tasks
        )
        return partitioned_df.sortWithinPartitions("shard", "kind").mapInArrow(
            handler, schema
        )


def compute_shard_count(spark: SparkSession, entries: int) -> int:
    """Return the number of shards needed for ``entries``, rounded up to divide evenly across cores and waves."""
    min_shards = core_count(spark) * MOST_WAVES
    return min_shards * max(math.ceil(entries / SHARD_ENTRIES / min_shards), 1)


def plan_waves(n_shards: int, entries: int, wave_entries: int = 0) -> list[Wave]:
    """Plan the waves for shuffling ``entries``, splitting only as far as each wave gets at least ``wave_entries``."""
    n_waves = min(max(entries // max(wave_entries, LEAST_WAVE_ENTRIES), 1), MOST_WAVES)
    return [Wave(n_shards, number, n_waves) for number in range(n_waves)]


def wrapped(
    payloads: Iterable[tuple[int, Sequence[np.ndarray]]], kind: int = 0
) -> pa.RecordBatch:
    """Encode each ``(shard, arrays)`` pair as one compressed message row."""
    rows = [
        (shard, [_compress_array(values) for values in arrays])
        for shard, arrays in payloads
    ]
    return pa.record_batch(
        {
            "shard": pa.array([shard for shard, _ in rows], pa.int32()),
            "kind": pa.array([kind] * len(rows), pa.int32()),
            # Use the same allocator as NumPy, so a large message reuses the memory freed by its source arrays.
            "arrays": pa.array(
                [row[1] for row in rows],
                pa.list_(pa.binary()),
                memory_pool=pa.system_memory_pool(),
            ),
        }
    )


def decode_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[ShardMessage]:
    for batch in batches:
        for shard, kind, arrays in zip(
            batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["arrays"]
        ):
            yield ShardMessage(
                shard,
                kind,
                [_decompress_array(compressed) for compressed in arrays.as_py()],
            )


def decode_messages_by_shard(
    batches: Batches,
) -> Iterator[tuple[int, Iterator[ShardMessage]]]:
    """Yield each shard in a task's partition with an iterator over its decoded messages."""
    release_freed_memory()
    yield from groupby(decode_messages(batches), attrgetter("shard"))
    release_freed_memory()


def _compress_array(values: np.ndarray) -> bytes:
    """Compress 64-bit values by byte plane, dropping all-zero high planes. The first byte is the plane count."""
    n_planes = max(
        math.ceil(int(values.view(np.uint64).max(initial=0)).bit_length() / 8), 1
    )
    planes = values.view(np.uint8).reshape(-1, 8).T[:n_planes].copy()
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.nbytes)
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([n_planes]), *blocks, compressor.flush()])


def _decompress_array(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        values[:, byte_idx] = plane
    return values.view(np.int64).ravel()
