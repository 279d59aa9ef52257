"""A merge-on-read Parquet table that supports batch upserts by key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwharf.folders import SUCCESS_MARKER_OPTIONS, NO_CHECKSUM_OPTIONS, Folder

WHOLE, CHANGES = "whole", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A table where each merge writes a new versioned directory, committed by Spark's ``_SUCCESS`` marker.

    An interrupted merge therefore leaves the table unchanged. ``combine`` reduces rows to those the table keeps; it
    must be insensitive to row order and duplicates, which makes merges idempotent. Every ``rewrite_every``-th merge
    writes a full snapshot. The others write only a delta, which readers combine with the latest snapshot. Directories
    older than that snapshot are no longer read, and are left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    combine: Callable[[DataFrame], DataFrame]
    rewrite_every: int = 16

    def read(self) -> DataFrame:
        folders = self._current_folders()
        return (
            self.combine(self._scan(folders))
            if len(folders) > 1
            else self._scan(folders)
        )

    def read_uncombined(self) -> DataFrame:
        """Read the stored rows without deduplicating. This avoids a shuffle when duplicate keys are acceptable."""
        return self._scan(self._current_folders())

    def merge(self, updates_df: DataFrame) -> None:
        folders = self._current_folders()
        should_compact = len(folders) >= self.rewrite_every
        merged_df = self.combine(
            self._scan(folders).unionByName(updates_df)
            if should_compact
            else updates_df
        )
        existing_folders = Folder(self.spark, self.path).matches("[0-9]*")
        next_version = (
            int(existing_folders[-1].partition("-")[0]) + 1 if existing_folders else 1
        )
        output_path = (
            f"{self.path}/{next_version:010d}-{WHOLE if should_compact else CHANGES}"
        )
        merged_df.write.options(
            **SUCCESS_MARKER_OPTIONS, **NO_CHECKSUM_OPTIONS
        ).parquet(output_path)

    def _current_folders(self) -> list[str]:
        committed = [
            marker.partition("/")[0]
            for marker in Folder(self.spark, self.path).matches("[0-9]*/_SUCCESS")
        ]
        snapshot_index = max(
            (index for index, name in enumerate(committed) if name.endswith(WHOLE)),
            default=0,
        )
        return committed[snapshot_index:]

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )
