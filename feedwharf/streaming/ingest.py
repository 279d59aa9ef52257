"""Streaming jobs that incrementally update target tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.operators import extracts
from feedwharf.operators.conform import conform_to_schema, with_lineage
from feedwharf.operators.joins import join_sort_merge
from feedwharf.operators.ordered import get_last_row_per_group
from feedwharf.operators.records import files_to_blocks, bind_columns, split_records
from feedwharf.plans.feeds import (
    filter_active_feeds,
    filter_archive_feeds,
    get_pending_objects,
)
from feedwharf.plans.load import get_routed_files
from feedwharf.plans.unpack import members_to_load, report_skipped
from feedwharf.run import Lake, Run
from feedwharf.scratch import materialize
from feedwharf.sources.archives import Archives
from feedwharf.sources.keyed_table import KeyedTable
from feedwharf.sources.reader_options import get_dialect_columns, with_reader_options
from feedwharf.sources.specs import Specs, TableSpec
from feedwharf.sources.target_tables import TargetTables
from feedwharf.streaming.runner import run_available_now

PARTITION_COLUMNS = ("table_name", "source", "partition_day")


class ArchiveStream:
    """Loads the latest delivery for each table partition from archives that may arrive out of order.

    An archive is eligible if it is pending relative to the high-water mark captured when the stream first saw its feed.
    The ``loaded`` table tracks each partition's source archive, so an older delivery that arrives late is not
    unpacked again. It is updated after the partitions are written, so a partially completed batch is reprocessed.
    """

    def __init__(
        self,
        feeds: DataFrame,
        specs: Specs,
        lake: Lake,
        run: Run,
        reader_options: DataFrame | None = None,
    ):
        if unsupported_tables := [
            name for name, spec in specs.items() if not spec.has_partition_per_file
        ]:
            raise ConfigurationError(
                f"A stream cannot keep {unsupported_tables} current: their partitions depend on records"
            )
        self._reader_options = reader_options
        self.tables = TargetTables(
            feeds.sparkSession, lake.tables, specs, extra_columns=("archive_key",)
        )
        self._lake = lake
        self._run = run
        self._folder = lake.stream("archives")
        self._feeds = _with_initial_watermarks(
            filter_archive_feeds(filter_active_feeds(feeds)), f"{self._folder}/marks"
        )
        self.loaded = KeyedTable(
            feeds.sparkSession,
            f"{self._folder}/loaded",
            "table_name string, source string, partition_day string, loaded_key string",
            lambda df: get_last_row_per_group(df, PARTITION_COLUMNS, ["loaded_key"]),
        )

    def consume(self, stream: DataFrame) -> None:
        """Process all available archives from a stream with ``object_key`` and ``content`` columns."""
        run_available_now(
            stream.writeStream.foreachBatch(self.load_batch), f"{self._folder}/progress"
        )

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load one micro-batch, reporting unreadable archives in ``skipped_archives`` under a per-batch run ID."""
        objects = batch_df.select(
            "object_key", "content", F.octet_length("content").alias("size_bytes")
        )
        pending = with_reader_options(
            get_pending_objects(objects, self._feeds, self._run), self._reader_options
        )
        passthrough_columns = ["source", *get_dialect_columns(pending.columns)]
        members = materialize(
            Archives.from_table(pending).members(passthrough_columns, count_all=False)
        )
        report_skipped(
            members,
            self._lake,
            replace(self._run, run_id=f"{self._run.run_id}-batch-{batch_id}"),
        )

        latest_df = join_sort_merge(
            members_to_load(members, self.tables.specs),
            self.loaded.read(),
            PARTITION_COLUMNS,
            "left",
        )
        updates_df = materialize(
            latest_df.filter(
                F.col("loaded_key").isNull()
                | (F.col("archive_key") > F.col("loaded_key"))
            )
        )
        self.tables.load(
            Archives.from_table(batch_df).read_blocks(updates_df),
            self._run,
            files=updates_df,
        ).require_success()
        self.loaded.merge(
            updates_df.select(
                *PARTITION_COLUMNS, F.col("archive_key").alias("loaded_key")
            )
        )


def append_staged_files(
    stream: DataFrame,
    configs: DataFrame,
    spec: TableSpec,
    path: str,
    checkpoint_path: str,
    run: Run,
) -> None:
    """Append one table's records from a stream of ``object_key`` and ``content``, partitioned by business date.

    Spark's file sink commits each batch's files to the table's metadata log, so replays do not create duplicates.
    """
    files = with_lineage(
        get_routed_files(stream.select("object_key", "content"), configs, [spec.name]),
        run,
    )
    df = conform_to_schema(
        bind_columns(split_records(files_to_blocks(files)), spec.source_columns),
        spec.target,
    )
    run_available_now(
        df.writeStream.format("parquet")
        .partitionBy("business_date")
        .option("path", path),
        checkpoint_path,
    )


class UpsertStream:
    """Upserts the latest row version per key from a stream of extract rows that may be duplicated or out of order.

    Keeping the maximum version is idempotent and order-independent, so replays are safe and there is no lateness
    cutoff. ``like`` is any DataFrame with the stream's schema.
    """

    def __init__(self, like: DataFrame, folder: str):
        self._folder = folder
        self.table = KeyedTable(
            like.sparkSession,
            f"{folder}/table",
            self._entries(like).schema,
            lambda df: get_last_row_per_group(df, ["row_key"], [extracts.ROW_VERSION]),
        )

    def consume(self, stream: DataFrame) -> None:
        writer = self._entries(stream).writeStream.foreachBatch(
            lambda batch_df, _: self.table.merge(batch_df)
        )
        run_available_now(writer, f"{self._folder}/progress")

    def _entries(self, df: DataFrame) -> DataFrame:
        return extracts.select_versioned_rows(extracts.filter_dated_rows(df))


def _with_initial_watermarks(feeds: DataFrame, path: str) -> DataFrame:
    """Join current feed settings to the high-water marks stored at ``path``, first saving those of any new feeds."""
    watermark_columns = ["mark_ds", "mark_ts", "mark_date"]
    watermarks = feeds.select("source", *watermark_columns)
    watermark_table = KeyedTable(
        feeds.sparkSession, path, watermarks.schema, lambda df: df.distinct()
    )
    new_watermarks = join_sort_merge(
        watermarks, watermark_table.read(), ["source"], "left_anti"
    )
    if not new_watermarks.isEmpty():
        watermark_table.merge(new_watermarks)
    return materialize(
        join_sort_merge(
            feeds.drop(*watermark_columns), watermark_table.read(), ["source"]
        )
    )
