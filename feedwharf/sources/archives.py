"""Read ZIP archives into DataFrames.

Archives are processed in two passes. The first validates them and returns per-member metadata, which Spark uses to
select members. The second extracts only those members. The first pass never shuffles archive contents, and the second
shuffles at most the selected archives. Decompressed bytes are streamed.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.functions.delimited import FileStats, inspect_text, iter_numbered_blocks
from feedwharf.operators.expand import expand_rows, for_each_row
from feedwharf.operators.joins import join_sort_merge
from feedwharf.operators.wide_rows import join_files_by_key, bloom_filter_files
from feedwharf.session import repartition_paths
from feedwharf.sources.object_store import ObjectStore, iter_chunks
from feedwharf.sources.reader_options import get_dialect_columns

ABSENT = "absent"

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

MEMBER_SCHEMA = """position int, file_name string, size_bytes bigint, record_count bigint, header_line string,
    digest string, problem string"""


class MemberInfo(NamedTuple):
    """First-pass metadata for a member, or a placeholder for an archive that yields no members."""

    position: int | None = None
    file_name: str | None = None
    size_bytes: int | None = None
    record_count: int | None = None
    header_line: str | None = None
    digest: str | None = None
    problem: str | None = None


@dataclass(frozen=True)
class Archives:
    """A set of archives identified by ``archive_key``, with optional metadata columns.

    Archive bytes are read from files of any size in ``store``, from a ``contents`` table that may also hold other
    archives, or otherwise from the ``content`` column of ``rows``.
    """

    rows: DataFrame
    store: ObjectStore | None = None
    contents: DataFrame | None = None

    @classmethod
    def from_table(cls, df: DataFrame) -> "Archives":
        """Create an instance from a DataFrame with ``object_key`` and ``content`` columns."""
        return cls(df.withColumnRenamed("object_key", "archive_key"))

    @classmethod
    def from_files(cls, archives_df: DataFrame, root: str) -> "Archives":
        """Create an instance from the files under ``root`` that ``archives_df`` lists by ``archive_key``."""
        return cls(archives_df, ObjectStore(archives_df.sparkSession, root))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Archives":
        """Apply ``func`` to the archive rows to filter them or add columns."""
        return replace(self, rows=func(self.rows))

    def named_in(self, df: DataFrame) -> "Archives":
        """Select the archives ``df`` lists by ``archive_key`` from the same table or store, with ``df`` as metadata."""
        is_inline = self.store is None and self.contents is None
        return Archives(
            df,
            self.store,
            self.rows.select("archive_key", "content") if is_inline else self.contents,
        )

    def members(
        self,
        keep: Sequence[str] = (),
        digest: str | None = None,
        count_all: bool = True,
    ) -> DataFrame:
        """Validate each archive and return its member metadata, with ``archive_key`` and the ``keep`` columns.

        ``position`` is 1-based, and ``file_name`` is the base name. The ``FileStats`` columns are populated if ``keep``
        includes ``delimiter``, and ``digest`` if a hash algorithm is given. An empty archive produces one row with a
        null position. So does one that is missing or has any unreadable entry, with the reason in ``problem``.
        """
        opener = self._opener
        dialect_cols = get_dialect_columns(list(keep))

        def inspect_archive(
            locator: bytes | str, key: str, *dialect: object
        ) -> list[MemberInfo]:
            def get_stats(chunks: Iterator[bytes], name: str) -> FileStats:
                return (
                    inspect_text(
                        chunks, f"{name} in {key}", *dialect, count_all=count_all
                    )
                    if dialect
                    else FileStats()
                )

            try:
                with _open_zip(opener, locator) as archive:
                    stats = [
                        (entry, _inspect_entry(archive, entry, get_stats, digest))
                        for entry in archive.infolist()
                    ]
            except FileNotFoundError:
                return [MemberInfo(problem=ABSENT)]
            except CORRUPTION_ERRORS as error:
                return [MemberInfo(problem=f"unreadable: {error}")]
            members = [
                (entry.filename.rpartition("/")[2], *values)
                for entry, values in stats
                if _is_member(entry)
            ]
            return [
                MemberInfo(position, *member)
                for position, member in enumerate(members, 1)
            ] or [MemberInfo()]

        key_cols = ["archive_key", *dialect_cols]
        if self.contents is None:
            df = (
                repartition_paths(self.rows, "archive_key") if self.store else self.rows
            )
            return expand_rows(
                df,
                inspect_archive,
                [self._locator, *key_cols],
                MEMBER_SCHEMA,
                ["archive_key", *keep],
            )
        candidates_df = bloom_filter_files(
            self.contents, self.rows, "archive_key", dialect_cols
        )
        inspected_df = expand_rows(
            candidates_df,
            inspect_archive,
            ["content", *key_cols],
            MEMBER_SCHEMA,
            key_cols,
        )
        inspected_df = inspected_df.withColumn("found", F.lit(True))
        members_df = join_sort_merge(
            self.rows.select("archive_key", *keep), inspected_df, key_cols, "left"
        )
        return members_df.withColumn(
            "problem", F.when(F.col("found"), F.col("problem")).otherwise(ABSENT)
        ).drop("found")

    def read_blocks(self, members_df: DataFrame) -> DataFrame:
        """Read selected rows of ``members`` as text blocks, preserving their columns. Requires a ``delimiter``."""
        opener = self._opener
        dialect_cols = get_dialect_columns(members_df.columns)

        def read_members(locator: bytes | str, members: list[dict]) -> Iterator[tuple]:
            for member, stream in _open_members(opener, locator, members):
                name = f"{stream.name} in {member['archive_key']}"
                for block in iter_numbered_blocks(
                    iter_chunks(stream), name, *(member[col] for col in dialect_cols)
                ):
                    yield member, *block

        output_schema = (
            f"member {members_df.schema.simpleString()}, first_line bigint, text string"
        )
        blocks_df = expand_rows(
            self._with_wanted(members_df),
            read_members,
            [self._locator, "wanted"],
            output_schema,
        )
        return blocks_df.select("member.*", "first_line", "text")

    def copy_members(self, members_df: DataFrame, root: str) -> None:
        """Extract the members in ``members_df``, byte for byte, to their ``staged_key`` under ``root``."""
        opener = self._opener
        target_store = ObjectStore(members_df.sparkSession, root)

        def extract_members(locator: bytes | str, members: list[dict]) -> None:
            for member, stream in _open_members(opener, locator, members):
                target_store.copy_from(stream, member["staged_key"])

        archives_df = self._with_wanted(
            members_df.select("archive_key", "position", "size_bytes", "staged_key")
        )
        for_each_row(archives_df.select(self._locator, "wanted"), extract_members)

    def _with_wanted(self, members_df: DataFrame) -> DataFrame:
        """Return one row per archive, with its locator and its selected members collected in ``wanted``.

        Each list is bounded by the archive's central directory, which the task has to hold in memory anyway.
        """
        grouped_df = members_df.groupBy("archive_key").agg(
            F.collect_list(F.struct(*members_df.columns)).alias("wanted"),
            F.sum("size_bytes").alias("size_bytes"),
        )
        if self.store:
            return repartition_paths(grouped_df, "archive_key")
        return join_files_by_key(
            self.named_in(grouped_df).contents, grouped_df, "archive_key"
        )

    @property
    def _locator(self) -> str:
        return "archive_key" if self.store else "content"

    @property
    def _opener(self) -> Callable[..., BinaryIO]:
        return self.store.open if self.store else io.BytesIO


@contextmanager
def _open_zip(
    opener: Callable[..., BinaryIO], locator: bytes | str
) -> Iterator[zipfile.ZipFile]:
    with opener(locator) as stream, zipfile.ZipFile(stream) as archive:
        yield archive


def _open_members(
    opener: Callable[..., BinaryIO], locator: bytes | str, members: list[dict]
) -> Iterator[tuple[dict, BinaryIO]]:
    with _open_zip(opener, locator) as archive:
        entries = list(filter(_is_member, archive.infolist()))
        for member in sorted(members, key=lambda member: member["position"]):
            with archive.open(entries[member["position"] - 1]) as stream:
                yield member, stream


def _is_member(entry: zipfile.ZipInfo) -> bool:
    return not entry.filename.endswith("/")


def _inspect_entry(
    archive: zipfile.ZipFile,
    entry: zipfile.ZipInfo,
    get_stats: Callable,
    digest: str | None,
) -> tuple:
    """Return an entry's size, ``get_stats`` values and digest. The entry is read in full to verify its checksum."""
    hasher = hashlib.new(digest, usedforsecurity=False) if digest else None
    size_bytes = 0

    def read_chunks() -> Iterator[bytes]:
        nonlocal size_bytes
        with archive.open(entry) as stream:
            for chunk in iter_chunks(stream):
                size_bytes += len(chunk)
                if hasher:
                    hasher.update(chunk)
                yield chunk

    chunks = read_chunks()
    stats = get_stats(chunks, entry.filename)
    deque(chunks, maxlen=0)
    return size_bytes, *stats, hasher.hexdigest() if hasher else None
