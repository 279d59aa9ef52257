"""Resolve feed settings and match raw objects to their feeds."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.functions.delimited import delimiter_or_default
from feedwharf.functions.readings import parse_column
from feedwharf.operators.joins import join_lookup, join_sort_merge
from feedwharf.run import Run
from feedwharf.scratch import materialize
from feedwharf.sources.state import SETTINGS, WRITE_ORDER

FEED_FOLDER_COLUMNS = ("database_name", "feed_name")
FEED_RECORD_TYPE = "custom"
ARCHIVE_FORMAT = "csv"

# A state record of this type holds a feed's watermark from before it was rewound.
REWIND_RECORD_TYPE = "rewound_from"

CONFIG_SCHEMA = """source string, subtenant string, database_name string, feed_name string, file_format string,
    delimiters string, active boolean, pattern string, ingest_ds string, ingest_ts string, max_days string,
    max_objects string, exclude_keys array<string>"""


def resolve_feeds(configs: DataFrame, state_records: DataFrame) -> DataFrame:
    """Return one row of effective settings per feed: its whole latest state record, or else its deployed defaults.

    The effective watermark becomes ``mark_ds`` and ``mark_ts``, the deployed one ``default_ds`` and ``default_ts``.
    Settings keep their stored values; parsed values are added as ``delimiter``, ``key_pattern``, ``mark_date`` (null
    for an invalid watermark), ``day_limit`` and ``object_limit``. Jobs read the result often, so it is materialized.

    A rewound feed's limits are extended to cover its previous watermark. A run that stopped short of it would overwrite
    a newer extract with an older one.
    """
    deployed = configs.select(
        "source",
        *FEED_FOLDER_COLUMNS,
        "file_format",
        "delimiters",
        "exclude_keys",
        F.col("ingest_ds").alias("default_ds"),
        F.col("ingest_ts").alias("default_ts"),
        F.concat_ws("#", "subtenant", "source", *FEED_FOLDER_COLUMNS).alias("hwm_id"),
        F.lit(FEED_RECORD_TYPE).alias("hwm_type"),
        F.struct(*SETTINGS).alias("defaults"),
    )
    record_type = F.col("hwm_type")
    record = F.struct(*WRITE_ORDER, F.struct(*SETTINGS).alias("stored"))
    stored = (
        state_records.filter(record_type.isin(FEED_RECORD_TYPE, REWIND_RECORD_TYPE))
        .groupBy("hwm_id")
        .agg(
            F.max(F.when(record_type == FEED_RECORD_TYPE, record)).alias("last"),
            F.max(
                F.when(record_type == REWIND_RECORD_TYPE, keys.timestamp_struct())
            ).alias("rewound_from"),
        )
        .select("hwm_id", "last.audit_timestamp", "last.stored", "rewound_from")
    )
    feeds = (
        join_sort_merge(deployed, stored, ["hwm_id"], "left")
        .withColumn("settings", F.coalesce("stored", "defaults"))
        .select(
            "*",
            "settings.*",
            F.when(F.col("stored").isNull(), "default")
            .otherwise("stored")
            .alias("origin"),
        )
        .drop("defaults", "stored", "settings")
        .withColumnsRenamed({"ingest_ds": "mark_ds", "ingest_ts": "mark_ts"})
    )
    is_rewound = keys.timestamp_struct("mark") < F.col("rewound_from")
    days_rewound = F.when(
        is_rewound,
        F.datediff(keys.as_date("rewound_from.ds"), keys.as_date("mark_ds")) + 1,
    )
    derived_columns = {
        "delimiter": delimiter_or_default(F.col("delimiters")),
        "key_pattern": _normalize_pattern(F.col("pattern")),
        "mark_date": keys.as_date("mark_ds"),
        "day_limit": F.greatest(
            parse_column("max_days", "bigint"), F.lit(1), days_rewound
        ),
        "object_limit": F.greatest(
            parse_column("max_objects", "bigint"),
            F.lit(1),
            F.when(is_rewound, sys.maxsize),
        ),
    }
    return materialize(feeds.withColumns(derived_columns).drop("rewound_from"))


def filter_active_feeds(feeds: DataFrame) -> DataFrame:
    return feeds.filter(F.col("active"))


def filter_archive_feeds(feeds: DataFrame) -> DataFrame:
    """Return the feeds that deliver archives of extracts. Other feeds deliver individual files, which are only listed."""
    return feeds.filter(F.col("file_format") == ARCHIVE_FORMAT)


def is_inactive() -> Column:
    """Return a predicate that matches feeds whose ``active`` flag is false or null."""
    return ~F.col("active").eqNullSafe(True)


def with_key_parts(objects: DataFrame, key: str = "object_key") -> DataFrame:
    """Keep objects with a well-formed key, and add ``database_name``, ``feed_name``, ``ingest_ds`` and ``ingest_ts``."""
    # Explode a one-element array to split each key once. Spark would repeat a plain split in every pushed-down filter.
    segments = F.explode(F.array(keys.split_raw_key(key)))
    with_segments = objects.filter(keys.is_well_formed(key)).withColumn(
        "_segments", segments
    )
    return with_segments.withColumns(keys.parse_partition_values("_segments")).drop(
        "_segments"
    )


def join_objects_to_feeds(
    objects: DataFrame,
    feeds: DataFrame,
    feed_columns: Sequence[str] = (),
    key: str = "object_key",
) -> DataFrame:
    """Join objects to feeds by folder, adding each feed's ``source`` and ``feed_columns``."""
    return join_lookup(
        with_key_parts(objects, key),
        feeds.select(*FEED_FOLDER_COLUMNS, "source", *feed_columns),
        FEED_FOLDER_COLUMNS,
    )


def get_eligible_objects(
    listing: DataFrame,
    feeds: DataFrame,
    feed_columns: Sequence[str] = (),
    where: Column | bool = True,
) -> DataFrame:
    """Return the non-empty objects that match their feed's pattern. Listing rows are not deduplicated.

    ``where`` is evaluated before the pattern match, which costs more than all other processing of a key.
    """
    objects = join_objects_to_feeds(
        listing.filter(F.col("size_bytes") > 0), feeds, ["key_pattern", *feed_columns]
    )
    # Unlike rlike, regexp_instr recompiles a pattern only when it differs from the previous row's.
    matches_pattern = F.regexp_instr("object_key", F.col("key_pattern")) > 0
    return objects.filter(F.lit(where) & matches_pattern).drop("key_pattern")


def get_objects_after_watermark(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return eligible objects after a valid watermark, with ``days_past_mark`` and their feed's delimiter and limits."""
    valid_feeds = feeds.filter(F.col("mark_date").isNotNull())
    feed_columns = [
        "delimiter",
        "mark_ds",
        "mark_ts",
        "mark_date",
        "day_limit",
        "object_limit",
    ]
    objects = get_eligible_objects(
        listing,
        valid_feeds,
        feed_columns,
        where=keys.timestamp_struct() > keys.timestamp_struct("mark"),
    )
    return objects.withColumn(
        "days_past_mark", F.datediff(keys.as_date("ingest_ds"), "mark_date")
    )


def get_pending_objects(listing: DataFrame, feeds: DataFrame, run: Run) -> DataFrame:
    """Return the objects waiting to be loaded: those after the watermark, excluding future-dated partitions."""
    return get_objects_after_watermark(listing, feeds).filter(
        F.col("ingest_ds") <= run.today
    )


def _normalize_pattern(pattern: Column) -> Column:
    """Convert a feed's key pattern to a Java regex.

    A missing pattern matches every key. An invalid one matches none, rather than failing the run for all feeds.
    Patterns are often written for Python, so its named group syntax is accepted and only LF terminates a line.
    """
    translated = F.regexp_replace(F.coalesce(pattern, F.lit("")), r"\(\?P<\w+>", "(")
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), translated
    )
    return F.when(compiled.isNull(), "(?!)").otherwise(
        F.concat(F.lit("(?d)"), translated)
    )
