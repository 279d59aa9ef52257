"""Queries on the raw store's object listing, run manifests and watermarks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.plans import listing, listing_checks, marks, run_checks
from feedwharf.plans.expectations import forecast_volumes
from feedwharf.plans.feeds import with_key_parts
from feedwharf.queries.inputs import RUN, Inputs
from feedwharf.sources.manifests import explode_manifests
from feedwharf.sources.object_store import write_objects
from feedwharf.sources.raw_store import RawFolder

FIRST_LISTED_DAY = date(2024, 7, 18)


def list_new_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the listing job and return each active feed's new objects."""
    inputs = Inputs(spark, data_dir)
    new_objects_df = listing.run_listing(
        inputs.feeds, inputs.raw_store, inputs.lake, RUN
    ).objects
    return new_objects_df.select("source", "object_key", "ingest_ds", "ingest_ts")


def list_with_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active feed's new objects, applying its exclusion list and an inclusive window end date."""
    inputs = Inputs(spark, data_dir)
    new_objects_df = listing.get_new_objects_with_exclusions(
        inputs.listing, inputs.feeds
    )
    return new_objects_df.select("source", "object_key", "size_bytes")


def list_after_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active feed's new objects, starting the window on the first date with new data."""
    inputs = Inputs(spark, data_dir)
    new_objects_df = listing.new_objects_after_gap(inputs.listing, inputs.feeds, RUN)
    return new_objects_df.select("source", "object_key", "window_start", "days_skipped")


def catch_up_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounded listing runs that clear each feed's backlog, with the watermark after each run."""
    inputs = Inputs(spark, data_dir)
    planned_objects_df = listing.plan_catch_up_runs(
        inputs.listing, inputs.feeds, inputs.restore_state(), inputs.lake, RUN
    )
    runs_df = listing.compute_key_ranges(planned_objects_df, "source", "run_no")
    return runs_df.withColumns(
        {"mark_ds": keys.ingest_ds("last_key"), "mark_ts": keys.ingest_ts("last_key")}
    )


def batch_listed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the keys of all non-empty objects and split them into numbered batches of 200."""
    return listing.batch_keys(Inputs(spark, data_dir).listing, batch_size=200)


def scan_object_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archives to files by object key, then list one week of date directories without opening any file."""
    inputs = Inputs(spark, data_dir)
    raw_store = RawFolder(inputs.lake.folder("raw"))
    is_file = keys.is_well_formed("object_key") & (
        keys.get_file_name("object_key") != ""
    )
    write_objects(inputs.raw_archives.filter(is_file), raw_store.root)

    scan_windows_df = raw_store.feed_folders(spark).withColumns(
        {"first_day": F.lit("20240722"), "last_day": F.lit("20240728")}
    )
    objects_df = with_key_parts(
        raw_store.listing(scan_windows_df).filter(F.col("size_bytes") > 0)
    )
    return objects_df.select("object_key", "size_bytes", "ingest_ds", "ingest_ts")


def parse_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an inventory of the listed keys, flagging those that are malformed or match no feed."""
    inputs = Inputs(spark, data_dir)
    return listing_checks.inventory(inputs.listing, inputs.configs)


def summarize_feed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's key count, total bytes, first and last key, and latest ingest date and time."""
    inputs = Inputs(spark, data_dir)
    return listing_checks.compute_feed_totals(inputs.listing, inputs.feeds)


def feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's lag and whether its date window has stalled ingestion."""
    inputs = Inputs(spark, data_dir)
    return listing_checks.summarize_backlog(inputs.listing, inputs.feeds, RUN)


def missing_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active feed's delivery gaps over the last 14 days."""
    inputs = Inputs(spark, data_dir)
    return listing_checks.find_delivery_gaps(
        inputs.listing, inputs.feeds, FIRST_LISTED_DAY, date(2024, 7, 31)
    )


def late_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving objects that no run would list because the watermark had passed their directory."""
    inputs = Inputs(spark, data_dir)
    return listing_checks.find_late_arrivals(
        inputs.listing, inputs.feeds, inputs.records
    )


def approx_object_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate object size percentiles per feed directory."""
    return listing_checks.estimate_size_percentiles(Inputs(spark, data_dir).listing)


def forecast_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 3-day forecast of each feed's daily object count, based on the previous 11 days, with actual counts."""
    inputs = Inputs(spark, data_dir)
    return forecast_volumes(
        inputs.listing,
        inputs.configs,
        FIRST_LISTED_DAY,
        date(2024, 7, 28),
        horizon_days=3,
    )


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the manifests into one row per key, retaining empty and malformed manifests."""
    return explode_manifests(Inputs(spark, data_dir).manifests)


def reconcile_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that were skipped, were assigned to multiple runs, or are missing from the raw store."""
    inputs = Inputs(spark, data_dir)
    return run_checks.find_manifest_discrepancies(
        inputs.listing, inputs.feeds, inputs.manifests
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's previous runs, with what they listed and staged and whether the watermark was committed."""
    inputs = Inputs(spark, data_dir)
    return run_checks.run_history(inputs.manifests, inputs.feeds)


def mark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each state key, with counts of watermark advances and rewinds."""
    return marks.summarize_watermarks(Inputs(spark, data_dir).records)


def rewind_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewind the watermarks to before the first object that no run listed, and return the old and new values."""
    inputs = Inputs(spark, data_dir)
    unlisted_df = run_checks.never_listed(
        inputs.listing, inputs.feeds, inputs.manifests
    )
    return marks.rewind_watermarks(
        inputs.feeds, unlisted_df, inputs.restore_state(), RUN
    )
