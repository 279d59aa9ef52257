"""Manifest-based audits of previous runs and their staged files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.operators.joins import join_lookup, join_sort_merge
from feedwharf.plans.feeds import get_eligible_objects, with_key_parts
from feedwharf.plans.load import with_file_metadata, with_load_status
from feedwharf.scratch import materialize
from feedwharf.sources.manifests import (
    LISTING_KIND,
    MEMBERS_KIND,
    get_manifest_keys,
    extract_run_id,
    parse_manifests,
)
from feedwharf.sources.specs import Specs
from feedwharf.sources.staging import Staging


def find_manifest_discrepancies(
    listing: DataFrame, feeds: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Reconcile manifests with the object store and return keys that are ``gone``, ``repeated`` or ``never_listed``."""
    listed_keys = join_lookup(
        get_manifest_keys(manifests, LISTING_KIND),
        feeds.select("source"),
        ["source"],
        "left_semi",
    )
    within_watermark = (keys.timestamp_struct() > keys.timestamp_struct("default")) & (
        keys.timestamp_struct() <= keys.timestamp_struct("mark")
    )
    expected_objects = get_eligible_objects(
        listing,
        feeds,
        ["default_ds", "default_ts", "mark_ds", "mark_ts"],
        where=within_watermark,
    )
    manifest_counts = (
        listed_keys.withColumn("handed", F.lit(True))
        .unionByName(
            expected_objects.select("source", "object_key"), allowMissingColumns=True
        )
        .groupBy("source", "object_key")
        .agg(F.count("handed").alias("manifest_count"))
    )
    existing_keys = listing.select(
        "object_key", F.lit(True).alias("present")
    ).distinct()
    finding = (
        F.when(F.col("present").isNull(), "gone")
        .when(F.col("manifest_count") > 1, "repeated")
        .when(F.col("manifest_count") == 0, "never_listed")
    )
    return (
        join_sort_merge(manifest_counts, existing_keys, ["object_key"], "left")
        .select("source", "object_key", finding.alias("finding"), "manifest_count")
        .filter(F.col("finding").isNotNull())
    )


def never_listed(
    listing: DataFrame, feeds: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Return objects at or before the watermark that no run listed, with their ``source`` and ingest timestamp."""
    return with_key_parts(
        find_manifest_discrepancies(listing, feeds, manifests).filter(
            F.col("finding") == "never_listed"
        )
    )


def run_history(manifests: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per feed and run that wrote a manifest, with its status and its listed and staged key counts.

    The ``status`` is ``broken_manifest`` if any of the run's manifests cannot be parsed, ``nothing_listed`` if it
    listed no well-formed key, and ``committed`` if the feed's watermark has reached its last key. Otherwise it is
    ``uncommitted``: the run was interrupted, or the watermark has since been rewound.
    """
    kind = keys.get_key_segment("manifest_key", 2)
    key_count = F.array_size(F.array_distinct("keys"))
    last_key = F.array_max(F.filter("keys", lambda key: keys.is_well_formed(key)))
    runs = (
        parse_manifests(manifests.filter(kind.isin(LISTING_KIND, MEMBERS_KIND)))
        .groupBy(
            keys.get_key_segment("manifest_key", 1).alias("source"),
            extract_run_id("manifest_key").alias("run_id"),
        )
        .agg(
            F.bool_or(F.col("keys").isNull()).alias("broken"),
            F.sum(F.when(kind == LISTING_KIND, key_count)).alias("listed_keys"),
            F.sum(F.when(kind == MEMBERS_KIND, key_count)).alias("staged_keys"),
            F.max(F.when(kind == LISTING_KIND, last_key)).alias("last_key"),
        )
        .withColumns(
            {
                "ingest_ds": keys.ingest_ds("last_key"),
                "ingest_ts": keys.ingest_ts("last_key"),
            }
        )
    )
    status = (
        F.when(F.col("broken"), "broken_manifest")
        .when(F.col("last_key").isNull(), "nothing_listed")
        .when(keys.timestamp_struct() <= keys.timestamp_struct("mark"), "committed")
        .otherwise("uncommitted")
    )
    return (
        join_lookup(runs, feeds.select("source", "mark_ds", "mark_ts"), ["source"])
        .select(
            "source",
            "run_id",
            status.alias("status"),
            "listed_keys",
            "staged_keys",
            "last_key",
        )
        .fillna(0)
    )


def evaluate_staging_retention(
    files: DataFrame,
    staging: Staging,
    manifests: DataFrame,
    configs: DataFrame,
    specs: Specs,
) -> DataFrame:
    """Return a ``keep`` flag and a ``reason`` for each staged file, without deleting anything.

    A reload only needs the latest file with records for each table and source. Its reason is ``current``, or
    ``never_handed_on`` if no member manifest lists it. Other files are ``superseded``, ``empty`` or ``unrouted``.
    """
    files_with_counts = materialize(
        staging.with_record_counts(with_file_metadata(files, configs, specs))
    )
    files_with_status = with_load_status(files_with_counts, specs)
    member_keys = (
        get_manifest_keys(manifests, MEMBERS_KIND)
        .distinct()
        .withColumn("handed", F.lit(True))
    )
    should_keep = F.col("status") == "loaded"
    reason = (
        F.when(~should_keep, F.col("status"))
        .when(F.col("handed"), "current")
        .otherwise("never_handed_on")
    )
    return join_sort_merge(
        files_with_status, member_keys, ["source", "object_key"], "left"
    ).select(
        "object_key",
        "source",
        "table_name",
        should_keep.alias("keep"),
        reason.alias("reason"),
    )
