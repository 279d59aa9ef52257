"""Feed health checks based on the raw store's object listing."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.operators.joins import join_lookup, join_sort_merge
from feedwharf.operators.ordered import with_preceding_max
from feedwharf.plans.feeds import (
    FEED_FOLDER_COLUMNS,
    filter_active_feeds,
    get_eligible_objects,
    is_inactive,
    get_pending_objects,
    with_key_parts,
)
from feedwharf.run import Run
from feedwharf.sources.state import RECORD_KEY, WRITE_ORDER


def inventory(listing: DataFrame, configs: DataFrame) -> DataFrame:
    """List distinct keys with their partition values and status: ``malformed``, ``claimed`` by a feed or ``unclaimed``."""
    segments = F.when(
        keys.is_well_formed("object_key"), keys.split_raw_key("object_key")
    )
    partition_values = keys.parse_partition_values("segments")
    parsed = (
        listing.select("object_key")
        .distinct()
        .withColumn("segments", segments)
        .withColumns(partition_values)
    )
    feed_folders = configs.select(
        *FEED_FOLDER_COLUMNS, F.lit(True).alias("claimed")
    ).distinct()
    status = (
        F.when(F.col("claimed"), "claimed")
        .when(F.col("segments").isNull(), "malformed")
        .otherwise("unclaimed")
    )
    return join_lookup(parsed, feed_folders, FEED_FOLDER_COLUMNS, "left").select(
        "object_key",
        status.alias("status"),
        *partition_values,
        keys.get_file_name("object_key").alias("file_name"),
    )


def compute_feed_totals(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute the count, total size, key range and latest timestamp of each feed's eligible objects.

    ``max_ds`` and ``max_ts`` are independent maxima and may come from different objects; ``last_ts`` is the ingest time
    of the latest object.
    """
    objects = (
        get_eligible_objects(listing, feeds)
        .select("source", "object_key", "size_bytes", "ingest_ts")
        .distinct()
    )
    totals = objects.groupBy("source").agg(
        F.count("*").alias("num_keys"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("object_key").alias("first_key"),
        F.max("object_key").alias("last_key"),
        keys.ingest_ds(F.max("object_key")).alias("max_ds"),
        F.max("ingest_ts").alias("max_ts"),
        keys.ingest_ts(F.max("object_key")).alias("last_ts"),
    )
    return join_sort_merge(feeds.select("source"), totals, ["source"], "left").fillna(0)


def summarize_backlog(listing: DataFrame, feeds: DataFrame, run: Run) -> DataFrame:
    """Summarize each feed's pending objects. A feed is ``stalled`` if all of them fall after its day window."""
    totals = (
        get_pending_objects(listing, feeds, run)
        .select("source", "ingest_ds", "ingest_ts", "object_key", "size_bytes")
        .distinct()
        .groupBy("source")
        .agg(
            F.count("*").alias("pending_keys"),
            F.sum("size_bytes").alias("pending_bytes"),
            F.count_distinct("ingest_ds", "ingest_ts").alias("pending_deliveries"),
            F.min(keys.as_date("ingest_ds")).alias("first_date"),
        )
    )
    status = (
        F.when(is_inactive(), "inactive")
        .when(F.col("mark_date").isNull() | (F.col("mark_ds") > run.today), "bad_mark")
        .when(F.col("first_date").isNull(), "up_to_date")
        .when(F.datediff("first_date", "mark_date") >= F.col("day_limit"), "stalled")
        .otherwise("behind")
    )
    metric_columns = ["pending_keys", "pending_bytes", "pending_deliveries"]
    return (
        join_sort_merge(feeds, totals, ["source"], "left")
        .select(
            "source",
            status.alias("status"),
            *metric_columns,
            keys.format_compact_date("first_date").alias("first_pending_day"),
        )
        .fillna(0, metric_columns)
    )


def find_delivery_gaps(
    listing: DataFrame, feeds: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find each active feed's date ranges with no eligible objects, from ``start_date`` through ``end_date``."""
    active_feeds = filter_active_feeds(feeds)
    delivery_days = (
        get_eligible_objects(listing, active_feeds)
        .filter(
            F.col("ingest_ds").between(f"{start_date:%Y%m%d}", f"{end_date:%Y%m%d}")
        )
        .select("source", "ingest_ds")
        .distinct()
        .select("source", keys.as_date("ingest_ds").alias("day"))
    )
    # A gap is detected from the day after it, so add a sentinel day after end_date per feed to catch trailing gaps.
    days = delivery_days.unionByName(
        active_feeds.select("source", F.lit(end_date + timedelta(days=1)).alias("day"))
    )
    previous_day = F.lag("day").over(Window.partitionBy("source").orderBy("day"))
    return (
        days.withColumn(
            "gap_start", F.coalesce(F.date_add(previous_day, 1), F.lit(start_date))
        )
        .filter(F.col("gap_start") < F.col("day"))
        .select(
            "source",
            keys.format_compact_date("gap_start").alias("first_day"),
            keys.format_compact_date(F.date_sub("day", 1)).alias("last_day"),
            F.datediff("day", "gap_start").alias("day_count"),
        )
    )


def find_late_arrivals(
    listing: DataFrame, feeds: DataFrame, state_records: DataFrame
) -> DataFrame:
    """Find eligible objects whose ingest timestamp was at or before their feed's watermark when they arrived.

    This is an as-of join: a feed's ``state_records`` and arrivals are unioned into one timeline, and each arrival is
    matched to the latest preceding record. No object matches more than one record.
    """
    state_writes = join_lookup(
        state_records, feeds.select(*RECORD_KEY, "source"), RECORD_KEY
    ).select(
        "source",
        F.col("audit_timestamp").alias("moment"),
        F.struct(*WRITE_ORDER, keys.timestamp_struct().alias("mark")).alias("record"),
    )
    arrivals = get_eligible_objects(listing, feeds).select(
        "source",
        F.date_format("last_modified", "yyyyMMddHHmmss").alias("moment"),
        "object_key",
        "last_modified",
        "ingest_ds",
        "ingest_ts",
    )
    # State records have a null object_key and nulls sort first, so a record applies to arrivals in the same second.
    timeline = state_writes.unionByName(arrivals.distinct(), allowMissingColumns=True)
    watermark = F.col("in_force.mark")
    return (
        with_preceding_max(
            timeline, ["source"], ["moment", "object_key"], F.col("record"), "in_force"
        )
        .filter(
            F.col("object_key").isNotNull() & (keys.timestamp_struct() <= watermark)
        )
        .select(
            "source",
            "object_key",
            "last_modified",
            watermark["ds"].alias("mark_ds"),
            watermark["ts"].alias("mark_ts"),
        )
    )


def estimate_size_percentiles(
    listing: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate object size percentiles per feed folder, using mergeable sketches with rank error 1 / ``accuracy``."""
    objects = with_key_parts(
        listing.filter(F.col("size_bytes") > 0)
        .select("object_key", "size_bytes")
        .distinct()
    )
    sizes = F.percentile_approx(
        "size_bytes", [percentile / 100 for percentile in percentiles], accuracy
    )
    return objects.groupBy(*FEED_FOLDER_COLUMNS).agg(
        F.count("*").alias("object_count"),
        *(
            sizes[index].alias(f"p{percentile}_bytes")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("size_bytes").alias("max_bytes"),
    )
