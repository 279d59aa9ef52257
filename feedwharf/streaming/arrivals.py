"""Streaming monitors for raw store arrival events with ``object_key``, ``size_bytes`` and ``last_modified``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.operators.expand import deduplicate_within_batches
from feedwharf.operators.joins import join_sort_merge
from feedwharf.operators.ordered import get_last_row_per_group, with_preceding_max
from feedwharf.plans.feeds import FEED_FOLDER_COLUMNS, with_key_parts
from feedwharf.scratch import materialize
from feedwharf.session import core_count, session_settings
from feedwharf.sources.keyed_table import KeyedTable
from feedwharf.sources.parquet import read_table, write_partitions
from feedwharf.streaming.runner import run_available_now

# Deduplication state is unbounded (keys never expire), so it must be stored on disk rather than on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class DeliveryMonitor:
    """Maintains ``totals`` per feed folder and day. Keys are deduplicated across batches; late data is never dropped.

    ``state_partitions`` defaults to the number of cores and cannot change after the stream first starts.
    """

    SCHEMA = """database_name string, feed_name string, ingest_ds string, object_count bigint, total_bytes bigint,
        empty_count bigint, late_count bigint, last_ts string, last_arrival timestamp_ntz"""

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._settings = {
            **ROCKSDB_STATE_CONF,
            "spark.sql.shuffle.partitions": str(state_partitions or core_count(spark)),
        }
        # Each update increases the day's object count, so the row with the highest count is the latest.
        self.totals = KeyedTable(
            spark,
            f"{folder}/totals",
            self.SCHEMA,
            lambda df: get_last_row_per_group(
                df, [*FEED_FOLDER_COLUMNS, "ingest_ds"], ["object_count"]
            ),
        )

    def consume(self, stream: DataFrame) -> None:
        objects = with_key_parts(
            deduplicate_within_batches(stream).dropDuplicates(["object_key"])
        )
        totals = objects.groupBy(*FEED_FOLDER_COLUMNS, "ingest_ds").agg(
            F.count("*").alias("object_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(F.col("size_bytes") <= 0).alias("empty_count"),
            F.count_if(
                keys.format_compact_date("last_modified") > F.col("ingest_ds")
            ).alias("late_count"),
            # Cast to int because max over strings requires a sort-based aggregate.
            F.format_string("%06d", F.max(F.col("ingest_ts").cast("int"))).alias(
                "last_ts"
            ),
            F.max("last_modified").alias("last_arrival"),
        )
        writer = totals.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.totals.merge(batch_df)
        )
        with session_settings(self._spark, self._settings):
            run_available_now(writer, f"{self._folder}/progress")


class LateArrivalMonitor:
    """Tracks high-water ``marks`` per feed folder on a stream ordered by arrival time, and stores late objects.

    State is one row per feed folder, stored in a table because a keyed stateful operator would skew all arrivals of
    a busy feed onto one task. Each row also holds the high-water mark from before the latest arrival timestamp: the
    next batch may contain the same timestamp, and simultaneous arrivals are not late relative to each other.
    """

    STAMP = "struct<ds: string, ts: string>"
    MARK_SCHEMA = f"database_name string, feed_name string, last_modified timestamp_ntz, mark {STAMP}, before {STAMP}"
    LATE_SCHEMA = "object_key string, last_modified timestamp_ntz, mark_ds string, mark_ts string, arrival_ds string"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.marks = KeyedTable(
            spark,
            f"{folder}/marks",
            self.MARK_SCHEMA,
            lambda df: get_last_row_per_group(
                df, FEED_FOLDER_COLUMNS, ["last_modified"]
            ),
        )

    def consume(self, stream: DataFrame) -> None:
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: self.add_batch(batch_df)
        )
        run_available_now(writer, f"{self._folder}/progress")

    def late_objects(self) -> DataFrame:
        return read_table(self._spark, f"{self._folder}/late", self.LATE_SCHEMA)

    def add_batch(self, batch_df: DataFrame) -> None:
        """Append only new late objects before advancing the high-water marks, so replaying a batch is idempotent."""
        arrivals = (
            with_key_parts(batch_df)
            .filter(F.col("ingest_ds") <= keys.format_compact_date("last_modified"))
            .select(
                *FEED_FOLDER_COLUMNS,
                "last_modified",
                keys.timestamp_struct().alias("stamp"),
                "object_key",
            )
            .distinct()
        )
        # Break arrival-time ties by ascending ingest timestamp, so only an earlier arrival can make an object late.
        order_by = ["last_modified", "stamp", "object_key"]
        timeline = arrivals.unionByName(
            self._remembered_stamps(), allowMissingColumns=True
        )
        running_max_df = with_preceding_max(
            timeline, FEED_FOLDER_COLUMNS, order_by, F.col("stamp"), "reached"
        )
        running_max_df = materialize(
            running_max_df.filter(F.col("object_key").isNotNull())
        )

        self._divert(running_max_df.filter(F.col("stamp") < F.col("reached")))
        watermark_updates = running_max_df.groupBy(
            *FEED_FOLDER_COLUMNS, "last_modified"
        ).agg(
            F.max(F.greatest("stamp", "reached")).alias("mark"),
            F.min_by("reached", F.struct(*order_by)).alias("before"),
        )
        self.marks.merge(watermark_updates)

    def _remembered_stamps(self) -> DataFrame:
        """Return the stored high-water marks as timeline rows."""
        watermarks = self.marks.read()
        preceding_ts = (
            F.col("last_modified") - F.expr("INTERVAL 1 MICROSECOND")
        ).alias("last_modified")
        return watermarks.select(
            *FEED_FOLDER_COLUMNS, preceding_ts, F.col("before").alias("stamp")
        ).unionByName(
            watermarks.select(
                *FEED_FOLDER_COLUMNS, "last_modified", F.col("mark").alias("stamp")
            )
        )

    def _divert(self, late_df: DataFrame) -> None:
        late_df = late_df.select(
            "object_key",
            "last_modified",
            F.col("reached.ds").alias("mark_ds"),
            F.col("reached.ts").alias("mark_ts"),
            keys.format_compact_date("last_modified").alias("arrival_ds"),
        )
        if min_arrival_ds := late_df.agg(F.min("arrival_ds")).first()[0]:
            existing_df = self.late_objects().filter(
                F.col("arrival_ds") >= min_arrival_ds
            )
            new_df = join_sort_merge(late_df, existing_df, ["object_key"], "left_anti")
            write_partitions(
                new_df, f"{self._folder}/late", ["arrival_ds"], mode="append"
            )
