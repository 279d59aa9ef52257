"""Read watermarks at the start of a run, update them at the end, and summarize their history."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.functions import keys
from feedwharf.operators.joins import join_sort_merge
from feedwharf.operators.ordered import with_previous_row
from feedwharf.plans.feeds import (
    REWIND_RECORD_TYPE,
    join_objects_to_feeds,
    resolve_feeds,
)
from feedwharf.run import Run
from feedwharf.scratch import materialize
from feedwharf.sources.manifests import LISTING_KIND, get_manifest_keys
from feedwharf.sources.state import RECORD_KEY, SETTINGS, WRITE_ORDER, StateStore

# Regexes that validate manual setting updates. Pattern settings accept any string.
SETTING_PATTERNS = {
    "active": "true|false",
    "ingest_ds": keys.VALID_DATE_PATTERN,
    "ingest_ts": "[0-9]{6}",
    "max_days": "[1-9][0-9]*",
    "max_objects": "[1-9][0-9]*",
}


def start_run(configs: DataFrame, state: StateStore, run: Run) -> DataFrame:
    """Resolve each feed's settings and write them back with the run's timestamp, persisting defaults for new feeds."""
    feeds = resolve_feeds(configs, state.records())
    state.append(_to_state_records(feeds, "mark", F.lit(run.audit_timestamp)))
    return feeds


def write_watermarks(feeds: DataFrame, state: StateStore, run: Run) -> None:
    """Write ``new_ds`` and ``new_ts`` as the watermarks of these feeds, leaving their other settings unchanged."""
    state.append(_to_state_records(feeds, "new", _next_audit_timestamp(run)))


def update_settings(
    feeds: DataFrame, changes: Mapping[str, str | None], state: StateStore, run: Run
) -> None:
    """Validate and persist changes to the ``SETTINGS`` of these feeds. This may advance or rewind a watermark."""
    if unknown := sorted(set(changes) - set(SETTINGS)):
        raise ConfigurationError(
            f"{unknown} are not among the settings {list(SETTINGS)}"
        )
    for name, value in changes.items():
        if name in SETTING_PATTERNS and not re.fullmatch(
            SETTING_PATTERNS[name], value or ""
        ):
            raise ConfigurationError(f"{name} cannot be {value!r}")
    records = _to_state_records(feeds, "mark", _next_audit_timestamp(run))
    state.append(
        records.withColumns({name: F.lit(value) for name, value in changes.items()})
    )


def advance_watermarks(
    feeds: DataFrame, loaded_objects: DataFrame, state: StateStore, run: Run
) -> DataFrame:
    """Advance each active feed's watermark to its latest ingest timestamp in ``loaded_objects``. Never rewinds.

    Returns each feed's ``source``, ``old_ds``, ``old_ts``, ``new_ds``, ``new_ts`` and whether the watermark ``moved``.
    """
    targets = loaded_objects.groupBy("source").agg(
        F.max(keys.timestamp_struct()).alias("target")
    )
    return _write_watermark_updates(
        _plan_watermark_updates(
            feeds, targets, F.col("target") > keys.timestamp_struct("mark")
        ),
        state,
        run,
    )


def rewind_watermarks(
    feeds: DataFrame, missed_objects: DataFrame, state: StateStore, run: Run
) -> DataFrame:
    """Rewind each active feed's watermark to just before its earliest timestamp in ``missed_objects``. Never advances.

    The next run processes those objects and all later ones up to the old watermark in one load, ignoring the feed's
    limits, so that no partition reverts to an older extract. Returns the same columns as ``advance_watermarks``.
    """
    # Decrementing 000000 gives -00001, which sorts before it and keeps the watermark on the missed date.
    previous_ts = F.format_string("%06d", F.col("first.ts").cast("int") - 1)
    earliest_missed = missed_objects.groupBy("source").agg(
        F.min(keys.timestamp_struct()).alias("first")
    )
    targets = earliest_missed.select(
        "source", F.struct("first.ds", previous_ts.alias("ts")).alias("target")
    )
    updates = _plan_watermark_updates(
        feeds, targets, F.col("target") < keys.timestamp_struct("mark")
    )
    old_watermarks = _to_state_records(
        updates.filter(F.col("moved")), "mark", F.lit(run.audit_timestamp)
    )
    state.append(old_watermarks.withColumn("hwm_type", F.lit(REWIND_RECORD_TYPE)))
    return _write_watermark_updates(updates, state, run)


def commit_listed_runs(
    feeds: DataFrame, manifests: DataFrame, state: StateStore, run: Run
) -> DataFrame:
    """Advance each feed's watermark past the keys in its listing manifests, ignoring keys outside its own folder."""
    manifest_keys = get_manifest_keys(manifests, LISTING_KIND).withColumnRenamed(
        "source", "listed_for"
    )
    matched_objects = join_objects_to_feeds(manifest_keys, feeds).filter(
        F.col("source") == F.col("listed_for")
    )
    return advance_watermarks(feeds, matched_objects, state, run)


def summarize_watermarks(state_records: DataFrame) -> DataFrame:
    """Return the current watermark and the write, advance and rewind counts for each watermark ID and type."""
    state_writes = state_records.select(
        *RECORD_KEY, *WRITE_ORDER, F.struct("ingest_ds", "ingest_ts").alias("mark")
    )
    watermark = F.col("mark")
    previous_watermark = F.col("previous.mark")
    return (
        with_previous_row(state_writes, RECORD_KEY, WRITE_ORDER, ["mark"])
        .groupBy(*RECORD_KEY)
        .agg(
            F.max(F.struct(*WRITE_ORDER, "mark")).alias("latest"),
            F.max(watermark).alias("highest"),
            F.count("*").alias("write_count"),
            F.count_if(watermark > previous_watermark).alias("advance_count"),
            F.count_if(watermark < previous_watermark).alias("rewind_count"),
        )
        .select(
            *RECORD_KEY,
            "latest.mark.*",
            "latest.audit_timestamp",
            "write_count",
            "advance_count",
            "rewind_count",
            (F.col("latest.mark") == F.col("highest")).alias("at_highest"),
        )
    )


def _plan_watermark_updates(
    feeds: DataFrame, targets: DataFrame, condition: Column
) -> DataFrame:
    should_update = (F.col("active") & condition).eqNullSafe(True)
    new_watermark = F.when(should_update, F.col("target")).otherwise(
        keys.timestamp_struct("mark")
    )
    joined = join_sort_merge(feeds, targets, ["source"], "left")
    return materialize(
        joined.withColumns(
            {
                "new_ds": new_watermark["ds"],
                "new_ts": new_watermark["ts"],
                "moved": should_update,
            }
        )
    )


def _write_watermark_updates(
    updates: DataFrame, state: StateStore, run: Run
) -> DataFrame:
    write_watermarks(updates.filter(F.col("moved")), state, run)
    old_watermark_columns = (
        F.col("mark_ds").alias("old_ds"),
        F.col("mark_ts").alias("old_ts"),
    )
    return updates.select("source", *old_watermark_columns, "new_ds", "new_ts", "moved")


def _next_audit_timestamp(run: Run) -> Column:
    """Return the later of the run's audit timestamp and that of the feed's last record.

    This prevents an older record from taking precedence over the new one because of clock skew.
    """
    return F.greatest("audit_timestamp", F.lit(run.audit_timestamp))


def _to_state_records(
    feeds: DataFrame, prefix: str, audit_timestamp: Column
) -> DataFrame:
    return feeds.withColumns(
        {
            "ingest_ds": F.col(f"{prefix}_ds"),
            "ingest_ts": F.col(f"{prefix}_ts"),
            "audit_timestamp": audit_timestamp,
        }
    )
