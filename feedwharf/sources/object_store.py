"""Read, write and list individual objects by key from within Spark tasks.

Spark's writers generate their own file names, and its file index collects the full listing on the driver. Staging
needs exact names, and a raw store can be too large to list in one process, so both operations run in tasks here.
"""

import io
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.errors import FileReadError
from feedwharf.folders import Folder
from feedwharf.operators.expand import for_each_task
from feedwharf.operators.joins import join_unique
from feedwharf.scratch import materialize
from feedwharf.session import session_settings

CHUNK_BYTES = 1 << 20
MAX_NAME_BYTES = 255

# Approximate size of the parts, and of the Arrow batches, in which a row's content is sent to Python.
PART_BYTES = 4 << 20

# File systems that expose partially written files and have real directories with naming restrictions.
HIERARCHICAL_SCHEMES = ("file", "hdfs", "viewfs")

# A key segment that is not a valid file name is percent-encoded and split into chunks with these prefixes.
RESERVED_PREFIX = "~~"
PIECE = f"{RESERVED_PREFIX}+"
LAST_PIECE = f"{RESERVED_PREFIX}="
UNFINISHED = f"{RESERVED_PREFIX}?"
SEGMENT_CHUNK_LENGTH = 200


class ObjectStore:
    """Key-based access to the objects under a root path. Any key can be stored, and none can escape the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root).uri.rstrip("/")
        self._has_folders = self.root.partition(":")[0] in HIERARCHICAL_SCHEMES

    def open(self, key: str) -> BinaryIO:
        """Open an object with buffering, since each read may be a request. Raise FileNotFoundError if it is missing."""
        return io.BufferedReader(_StoredFile(self._files, self._path(key)), CHUNK_BYTES)

    @contextmanager
    def create(self, key: str) -> Iterator[BinaryIO]:
        """Write an object atomically, so that failed or duplicate task attempts are safe."""
        path = temp_path = self._path(key)
        if self._has_folders:
            self._files.create_dir(posixpath.dirname(path))
            temp_path = f"{posixpath.dirname(path)}/{UNFINISHED}{uuid.uuid4().hex}"
        with self._files.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as target:
            yield target
        if temp_path != path:
            self._files.move(temp_path, path)

    def copy_from(self, source: BinaryIO, key: str) -> None:
        with self.create(key) as target:
            shutil.copyfileobj(source, target, CHUNK_BYTES)

    def folders(self, prefix: str = "") -> list[str]:
        """Return the names of the directories directly under a prefix."""
        return [
            entry.base_name
            for entry in self._entries(prefix, False)
            if entry.type == fs.FileType.Directory
        ]

    def objects(self, prefix: str) -> Iterator[tuple]:
        """Yield the key, size and modification time of every object under a prefix."""
        for entry in self._entries(prefix, True):
            if entry.is_file and not entry.base_name.startswith(UNFINISHED):
                yield self._key(entry.path), entry.size, entry.mtime.replace(
                    tzinfo=None
                )

    def _entries(self, prefix: str, recursive: bool) -> list[fs.FileInfo]:
        folder = self._path(prefix) if prefix else self._location[1]
        return self._files.get_file_info(
            fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
        )

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        if self.root.startswith("file:"):
            return fs.LocalFileSystem(), self.root.removeprefix("file:")
        return fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", self.root), safe="/:@=")
        )

    @property
    def _files(self) -> fs.FileSystem:
        return self._location[0]

    def _path(self, key: str) -> str:
        encoded_key = (
            "/".join(map(_encode_segment, key.split("/"))) if self._has_folders else key
        )
        return f"{self._location[1]}/{encoded_key}"

    def _key(self, path: str) -> str:
        encoded_key = path[len(self._location[1]) + 1 :]
        return (
            _decode_key(encoded_key)
            if self._has_folders and RESERVED_PREFIX in encoded_key
            else encoded_key
        )


class _StoredFile(io.RawIOBase):
    """Raises ``FileReadError`` on storage failures, so the task is retried instead of treating the file as corrupt."""

    def __init__(self, files: fs.FileSystem, path: str):
        self._path = path
        self._file = None
        with self._reading():
            self._file = files.open_input_file(path)

    def readinto(self, buffer: memoryview) -> int:
        with self._reading():
            return self._file.readinto(buffer)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except ValueError as error:
            # The ZIP reader seeks before the start of a very short archive and expects an OSError.
            raise OSError(str(error)) from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def close(self) -> None:
        if self._file:
            self._file.close()
        super().close()

    @contextmanager
    def _reading(self) -> Iterator[None]:
        try:
            yield
        except FileNotFoundError:
            raise
        except OSError as error:
            raise FileReadError(f"Cannot read {self._path}") from error


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while chunk := stream.read(CHUNK_BYTES):
        yield chunk


def write_objects(df: DataFrame, root: str) -> None:
    """Write each row's text or binary ``content`` to its ``object_key``, streaming in parts to bound Python memory."""
    store = ObjectStore(df.sparkSession, root)

    def write_parts(parts: Iterator[tuple]) -> None:
        for key, num_remaining, first_part in parts:
            with store.create(key) as target:
                target.write(first_part or b"")
                for _, _, part in islice(parts, num_remaining):
                    target.write(part)

    # There is no shuffle, so each row's parts stay contiguous and in order.
    last_index = F.greatest(
        F.floor((F.octet_length("content") - 1) / PART_BYTES), F.lit(0)
    ).cast("int")
    payloads_df = df.select("object_key", F.col("content").cast("binary"))
    parts_df = payloads_df.withColumn(
        "number", F.explode(F.sequence(F.lit(0), last_index))
    )
    content = F.substr("content", F.col("number") * PART_BYTES + 1, F.lit(PART_BYTES))
    with session_settings(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": str(PART_BYTES)}
    ):
        for_each_task(
            parts_df.select(
                "object_key", last_index.alias("further"), content.alias("part")
            ),
            write_parts,
        )


def filter_path_safe_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose ``object_key`` is a valid file path as is and is not a parent directory of another valid key."""
    segments = F.split("object_key", "/")

    def is_valid_name(segment: Column) -> Column:
        return (
            ~segment.isin("", ".", "..")
            & ~segment.contains("\0")
            & (F.octet_length(segment) <= MAX_NAME_BYTES)
        )

    valid_df = df.filter(F.forall(segments, is_valid_name))
    parents = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth), "/")
    )
    parents = valid_df.select(F.explode(parents).alias("object_key"))
    return join_unique(
        valid_df,
        materialize(valid_df.select("object_key").intersect(parents)),
        ["object_key"],
        "left_anti",
    )


def _encode_segment(segment: str) -> str:
    needs_escaping = (
        segment in ("", ".", "..")
        or segment.startswith(RESERVED_PREFIX)
        or "\0" in segment
    )
    if not needs_escaping and len(segment.encode()) <= MAX_NAME_BYTES:
        return segment
    encoded = quote(segment, safe="")
    *chunks, last = [
        encoded[start : start + SEGMENT_CHUNK_LENGTH]
        for start in range(0, len(encoded) or 1, SEGMENT_CHUNK_LENGTH)
    ]
    return "/".join([*(PIECE + chunk for chunk in chunks), LAST_PIECE + last])


def _decode_key(encoded_key: str) -> str:
    segments, encoded_segment = [], ""
    for name in encoded_key.split("/"):
        if name.startswith(PIECE):
            encoded_segment += name.removeprefix(PIECE)
        elif name.startswith(LAST_PIECE):
            segments.append(unquote(encoded_segment + name.removeprefix(LAST_PIECE)))
            encoded_segment = ""
        else:
            segments.append(name)
    return "/".join(segments)
