"""Folder-backed and table-backed staging areas that supply extracted archive members to the load job."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.functions import delimited
from feedwharf.operators.joins import join_sort_merge
from feedwharf.operators.records import files_to_blocks
from feedwharf.operators.wide_rows import join_files_by_key, bloom_filter_files
from feedwharf.sources.csv_files import inspect_files, read_blocks


class Staging(Protocol):
    """Staging area interface for the load job. ``files`` must have ``object_key`` and ``delimiter`` columns."""

    def with_record_counts(self, files: DataFrame) -> DataFrame:
        """Return the readable files with ``record_count`` and, if headers are to be validated, ``header_line``."""

    def blocks(self, files: DataFrame) -> DataFrame:
        """Read the files as text blocks, preserving their metadata columns."""


@dataclass(frozen=True)
class StagedFolder:
    """Files of any size staged under ``root`` by the unpack job. Supports per-file reader ``options``."""

    root: str

    def with_record_counts(self, files: DataFrame) -> DataFrame:
        return (
            inspect_files(files, self.root)
            .filter(F.col("problem").isNull())
            .drop("problem")
        )

    def blocks(self, files: DataFrame) -> DataFrame:
        return read_blocks(files, self.root)


@dataclass(frozen=True)
class StagedTable:
    """Files staged in a table keyed by ``object_key``, with each file's full text in ``content``."""

    contents: DataFrame

    def with_record_counts(self, files: DataFrame) -> DataFrame:
        if "options" in files.columns:
            raise ConfigurationError(
                "Reader options apply to real files; the text in a table is already decoded"
            )
        join_keys = ["object_key", "delimiter"]
        blocks = files_to_blocks(
            bloom_filter_files(self._texts, files, "object_key", ["delimiter"])
        )
        record_count = delimited.record_count(
            "text", delimited.delimiter_pattern("delimiter")
        ).alias("record_count")
        return join_sort_merge(
            files, blocks.select(*join_keys, record_count), join_keys
        )

    def blocks(self, files: DataFrame) -> DataFrame:
        return files_to_blocks(join_files_by_key(self._texts, files, "object_key"))

    @property
    def _texts(self) -> DataFrame:
        return self.contents.select("object_key", "content")
