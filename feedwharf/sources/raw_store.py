"""The raw store where feed deliveries land, backed by either files or tables."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.functions.columns import typed_lit
from feedwharf.operators.expand import expand_rows
from feedwharf.session import repartition_paths
from feedwharf.sources.archives import Archives
from feedwharf.sources.object_store import ObjectStore

LISTING_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp_ntz"


class RawStore(Protocol):
    """Interface through which a run accesses the raw store."""

    def listing(self, windows_df: DataFrame) -> DataFrame:
        """List ``object_key``, ``size_bytes`` and ``last_modified`` for at least the objects in the given date ranges.

        ``windows_df`` has ``database_name``, ``feed_name`` and an inclusive range from ``first_day`` to ``last_day``.
        """

    def archives(self, requested_df: DataFrame) -> Archives:
        """Return the archives listed by ``archive_key`` in ``requested_df``, with its columns as metadata."""


@dataclass(frozen=True)
class RawFolder:
    """Raw store backed by files under a root path on any file system or object store."""

    root: str

    def feed_folders(self, spark: SparkSession) -> DataFrame:
        """List the ``database_name`` and ``feed_name`` of every feed directory, including unconfigured feeds."""
        store = ObjectStore(spark, self.root)

        def list_feeds(database: str) -> Iterator[tuple]:
            return ((database, feed) for feed in store.folders(database))

        database_col = F.explode(typed_lit(store.folders(), "array<string>")).alias(
            "database"
        )
        databases_df = repartition_paths(
            spark.range(1, numPartitions=1).select(database_col), "database"
        )
        return expand_rows(
            databases_df,
            list_feeds,
            ["database"],
            "database_name string, feed_name string",
        )

    def listing(self, windows_df: DataFrame) -> DataFrame:
        """List only the requested days, without opening files. Even a single feed is listed in parallel by delivery."""
        store = ObjectStore(windows_df.sparkSession, self.root)

        def list_deliveries(
            database: str, feed: str, first_day: str, last_day: str
        ) -> Iterator[tuple]:
            for day in store.folders(f"{database}/{feed}"):
                if f"ingest_ds={first_day}" <= day <= f"ingest_ds={last_day}":
                    folder = f"{database}/{feed}/{day}"
                    yield from ((f"{folder}/{time}",) for time in store.folders(folder))

        window_cols = ["database_name", "feed_name", "first_day", "last_day"]
        prefixes_df = expand_rows(
            repartition_paths(windows_df, "database_name", "feed_name"),
            list_deliveries,
            window_cols,
            "prefix string",
        )
        objects_df = expand_rows(
            repartition_paths(prefixes_df, "prefix").distinct(),
            store.objects,
            ["prefix"],
            LISTING_SCHEMA,
        )
        return objects_df.filter(keys.is_well_formed("object_key"))

    def archives(self, requested_df: DataFrame) -> Archives:
        return Archives.from_files(requested_df, self.root)


@dataclass(frozen=True)
class RawTables:
    """Raw store backed by an object inventory table and a table of archive ``content`` keyed by ``object_key``."""

    inventory: DataFrame
    contents: DataFrame

    def listing(self, windows_df: DataFrame) -> DataFrame:
        """Return the full inventory, since the caller's join already filters it by feed."""
        return self.inventory

    def archives(self, requested_df: DataFrame) -> Archives:
        return Archives.from_table(self.contents).named_in(requested_df)
