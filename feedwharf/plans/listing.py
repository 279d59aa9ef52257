"""Select the raw objects for a run to process.

A *delivery* is the set of a feed's objects that share an ingest timestamp. Within a feed, keys sort in timestamp order.
The object limit never splits a delivery, because the watermark cannot represent a partially processed one. Limits are
therefore applied to per-delivery counts, at most a million rows per day however many objects arrive, and individual
objects are never ranked.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.functions import keys
from feedwharf.operators.expand import flat_map_sorted_groups
from feedwharf.operators.joins import join_lookup
from feedwharf.operators.ordered import with_row_index, with_preceding_sum
from feedwharf.plans.feeds import (
    FEED_FOLDER_COLUMNS,
    filter_active_feeds,
    get_objects_after_watermark,
    get_pending_objects,
)
from feedwharf.plans.marks import advance_watermarks
from feedwharf.run import Lake, Run
from feedwharf.scratch import materialize
from feedwharf.session import run_jobs_concurrently
from feedwharf.sources.exclusions import get_configured_exclusions
from feedwharf.sources.manifests import LISTING_KIND, write_manifests
from feedwharf.sources.raw_store import RawStore
from feedwharf.sources.reports import materialize_report
from feedwharf.sources.state import StateStore

DELIVERY_KEY = ("source", "ingest_ds", "ingest_ts")
OBJECT_COLUMNS = (*DELIVERY_KEY, "object_key", "size_bytes", "delimiter")
LIMIT_COLUMNS = ("days_past_mark", "day_limit", "object_limit")


class ListingResult(NamedTuple):
    """The objects selected for a run, and the ``compute_key_ranges`` summary for each feed that has any."""

    objects: DataFrame
    summary: DataFrame


def run_listing(
    feeds: DataFrame,
    raw_store: RawStore,
    lake: Lake,
    run: Run,
    skip_gaps: bool = False,
    excluded: DataFrame | None = None,
) -> ListingResult:
    """Select each active feed's new objects, and write its listing manifest and the ``listings`` report.

    With ``skip_gaps``, a feed's day window starts on its first day with pending objects instead of its watermark date.
    Objects matching ``excluded`` on ``source`` and ``object_key`` are dropped and do not count toward the object limit.
    """
    select_objects = new_objects_after_gap if skip_gaps else new_objects
    selected = materialize(
        select_objects(
            raw_store.listing(
                get_day_windows(filter_active_feeds(feeds), run, skip_gaps)
            ),
            feeds,
            run,
            excluded,
        )
    )
    summary, _ = run_jobs_concurrently(
        feeds.sparkSession,
        lambda: materialize_report(
            compute_key_ranges(selected, "source"), lake, "listings", run
        ),
        lambda: write_manifests(selected, lake.manifests, LISTING_KIND, run.run_id),
    )
    return ListingResult(selected, summary)


def get_day_windows(feeds: DataFrame, run: Run, until_today: bool = False) -> DataFrame:
    """Return the range of date partitions that can contain each feed's new objects."""
    days = F.datediff(F.lit(run.clock.date()), "mark_date")
    if not until_today:
        days = F.least(days, F.col("day_limit") - 1).cast("int")
    last_day = keys.format_compact_date(F.date_add("mark_date", days))
    valid_feeds = feeds.filter(F.col("mark_date").isNotNull())
    return valid_feeds.select(
        *FEED_FOLDER_COLUMNS,
        F.col("mark_ds").alias("first_day"),
        last_day.alias("last_day")
    )


def new_objects(
    listing: DataFrame, feeds: DataFrame, run: Run, excluded: DataFrame | None = None
) -> DataFrame:
    """Return the active feeds' pending objects within ``max_days`` of the watermark date, up to the object limit."""
    pending = _drop_excluded(
        get_pending_objects(listing, filter_active_feeds(feeds), run), excluded
    )
    return _apply_object_limit(
        pending.filter(F.col("days_past_mark") < F.col("day_limit"))
    )


def get_new_objects_with_exclusions(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Like ``new_objects``, but drop each feed's ``exclude_keys``.

    The window is one day longer and may extend past today.
    """
    candidates = get_objects_after_watermark(
        listing, filter_active_feeds(feeds)
    ).filter(F.col("days_past_mark") <= F.col("day_limit"))
    return _apply_object_limit(
        _drop_excluded(candidates, get_configured_exclusions(feeds))
    )


def new_objects_after_gap(
    listing: DataFrame, feeds: DataFrame, run: Run, excluded: DataFrame | None = None
) -> DataFrame:
    """Like ``new_objects``, but start the window on the first pending day so that a long gap cannot stall a feed.

    Adds that day as ``window_start`` and its offset from the watermark date as ``days_skipped``.
    """
    pending = _deduplicate_objects(
        _drop_excluded(
            get_pending_objects(listing, filter_active_feeds(feeds), run), excluded
        )
    )
    window_start_aggs = F.min("ingest_ds").alias("window_start"), F.min(
        "days_past_mark"
    ).alias("days_skipped")
    deliveries = join_lookup(
        _count_objects_by_delivery(pending),
        materialize(pending.groupBy("source").agg(*window_start_aggs)),
        ["source"],
    )
    in_window = deliveries.filter(
        F.col("days_past_mark") - F.col("days_skipped") < F.col("day_limit")
    )
    return _select_objects_within_limit(
        pending, in_window, "window_start", "days_skipped"
    )


def plan_catch_up_runs(
    listing: DataFrame, feeds: DataFrame, state: StateStore, lake: Lake, run: Run
) -> DataFrame:
    """Plan the listing runs that process each active feed's backlog, and persist their keys and the final watermarks.

    Returns the keys with their ``run_no``. All runs are planned in a single pass over the listing.
    """
    pending = _deduplicate_objects(
        get_pending_objects(listing, filter_active_feeds(feeds), run)
    )
    schema = "source string, ingest_ds string, ingest_ts string, run_no int"
    run_assignments = materialize(
        flat_map_sorted_groups(
            _count_objects_by_delivery(pending),
            ["ingest_ds", "ingest_ts"],
            _assign_run_numbers,
            schema,
        )
    )
    assigned_keys = join_lookup(
        pending.select(*DELIVERY_KEY, "object_key"), run_assignments, DELIVERY_KEY
    )
    report = materialize_report(assigned_keys, lake, "catch_up_keys", run)
    advance_watermarks(feeds, run_assignments, state, run)
    return report


def compute_key_ranges(objects: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``num_keys``, ``first_key`` and ``last_key`` for each group. ``objects`` must already be deduplicated."""
    return objects.groupBy(*group_columns).agg(
        F.count("*").alias("num_keys"),
        F.min("object_key").alias("first_key"),
        F.max("object_key").alias("last_key"),
    )


def batch_keys(listing: DataFrame, batch_size: int) -> DataFrame:
    """Split the sorted keys of all non-empty objects into numbered batches; only the last batch may be smaller."""
    if batch_size < 1:
        raise ConfigurationError("A batch holds at least one key")
    distinct_keys = (
        listing.filter(F.col("size_bytes") > 0).select("object_key").distinct()
    )
    batch_index = F.floor(F.col("place") / batch_size)
    return with_row_index(distinct_keys, ["object_key"], "place").select(
        "object_key",
        F.concat(F.lit("batch_"), (batch_index + 1).cast("string")).alias("batch_id"),
        (F.col("place") - batch_index * batch_size + 1).cast("int").alias("position"),
    )


def _drop_excluded(objects: DataFrame, excluded: DataFrame | None) -> DataFrame:
    return (
        objects
        if excluded is None
        else join_lookup(objects, excluded, ["source", "object_key"], "left_anti")
    )


def _apply_object_limit(candidates: DataFrame) -> DataFrame:
    objects = _deduplicate_objects(candidates)
    return _select_objects_within_limit(objects, _count_objects_by_delivery(objects))


def _deduplicate_objects(candidates: DataFrame) -> DataFrame:
    return materialize(candidates.select(*OBJECT_COLUMNS, *LIMIT_COLUMNS).distinct())


def _count_objects_by_delivery(objects: DataFrame) -> DataFrame:
    return objects.groupBy(*DELIVERY_KEY, *LIMIT_COLUMNS).agg(
        F.count("*").alias("object_count")
    )


def _select_objects_within_limit(
    objects: DataFrame, deliveries: DataFrame, *feed_columns: str
) -> DataFrame:
    """Select the objects in each feed's deliveries, up to and including the delivery that reaches ``object_limit``."""
    last_deliveries = (
        with_preceding_sum(
            deliveries,
            ["source"],
            ["ingest_ds", "ingest_ts"],
            F.col("object_count"),
            "spent_before",
        )
        .filter(F.col("spent_before") < F.col("object_limit"))
        .groupBy("source", *feed_columns)
        .agg(F.max(keys.timestamp_struct()).alias("last_stamp"))
    )
    return (
        join_lookup(objects, materialize(last_deliveries), ["source"])
        .filter(keys.timestamp_struct() <= F.col("last_stamp"))
        .select(*OBJECT_COLUMNS, *feed_columns)
    )


def _assign_run_numbers(source: str, deliveries: Iterator[tuple]) -> Iterator[tuple]:
    """Assign one feed's sorted deliveries to runs bounded by the object and day limits. Stop at the first empty run.

    Each run's boundary depends on the previous one, so this cannot be expressed as a window function.
    """
    run_no = 1
    watermark_day = 0
    last_day = 0
    run_object_count = 0
    for (
        _,
        ingest_ds,
        ingest_ts,
        day,
        day_limit,
        object_limit,
        object_count,
    ) in deliveries:
        if run_object_count and (
            run_object_count >= object_limit or day - watermark_day >= day_limit
        ):
            run_no = run_no + 1
            watermark_day = last_day
            run_object_count = 0
        if day - watermark_day >= day_limit:
            return
        last_day = day
        run_object_count = run_object_count + object_count
        yield source, ingest_ds, ingest_ts, run_no
