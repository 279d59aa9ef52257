"""Pre-load checks on archives. Each archive is unpacked once, and only member metadata is shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.operators.ordered import get_last_row_per_group, with_previous_row
from feedwharf.plans.feeds import FEED_FOLDER_COLUMNS, with_key_parts
from feedwharf.plans.unpack import feed_archives, with_table_name
from feedwharf.sources.archives import Archives
from feedwharf.sources.specs import Specs

CONTENT_DIGEST = "sha256"


def audit_archives(archives: Archives, specs: Specs) -> DataFrame:
    """Report whether each archive is readable, with counts of routed members, duplicate names and date mismatches."""
    is_misdated = F.col("table_name").isNotNull() & (
        keys.extract_file_date("file_name") != _archive_day()
    )
    metrics = {
        "member_count": F.count("position").cast("int"),
        "unpacked_bytes": F.coalesce(F.sum("size_bytes"), F.lit(0)),
        "routed_count": F.count("table_name").cast("int"),
        "repeated_names": (F.count("position") - F.count_distinct("file_name")).cast(
            "int"
        ),
        "misdated_count": F.count_if(is_misdated).cast("int"),
    }
    is_readable = F.col("problem").isNull()
    status = (
        F.when(~is_readable, "unreadable")
        .when(F.count("position") == 0, "no_members")
        .otherwise("ok")
    )
    return (
        with_table_name(archives.members(), specs)
        .groupBy(F.col("archive_key").alias("object_key"), "problem")
        .agg(
            status.alias("status"),
            *(
                F.when(is_readable, metric).alias(name)
                for name, metric in metrics.items()
            )
        )
        .drop("problem")
    )


def find_staging_collisions(archives: Archives) -> DataFrame:
    """Find staging paths that multiple members would be written to, and count the distinct contents for each."""
    parsed_archives = archives.transform(lambda df: with_key_parts(df, "archive_key"))
    return (
        parsed_archives.members(FEED_FOLDER_COLUMNS, CONTENT_DIGEST)
        .filter(F.col("position").isNotNull())
        .groupBy(*FEED_FOLDER_COLUMNS, _archive_day().alias("folder_date"), "file_name")
        .agg(
            F.count("*").alias("member_count"),
            F.count_distinct("archive_key").alias("archive_count"),
            F.count_distinct("digest").alias("content_count"),
            F.max("archive_key").alias("kept_archive_key"),
        )
        .filter(F.col("member_count") > 1)
    )


def detect_content_changes(
    archives: Archives, configs: DataFrame, specs: Specs
) -> DataFrame:
    """Classify each extract as the ``first`` for its feed and table, ``changed``, or ``unchanged`` (byte-identical)."""
    group_keys = ["source", "table_name"]
    members = with_table_name(
        feed_archives(archives, configs).members(["source"], CONTENT_DIGEST), specs
    )
    routed = members.filter(F.col("table_name").isNotNull()).select(
        *group_keys, "archive_key", "position", "digest"
    )
    extracts = get_last_row_per_group(
        routed, [*group_keys, "archive_key"], ["position"]
    )
    status = (
        F.when(F.col("previous").isNull(), "first")
        .when(F.col("previous.digest") == F.col("digest"), "unchanged")
        .otherwise("changed")
    )
    return with_previous_row(extracts, group_keys, ["archive_key"], ["digest"]).select(
        *group_keys,
        "archive_key",
        F.col("previous.archive_key").alias("previous_key"),
        status.alias("status")
    )


def count_records_by_archive(
    members: DataFrame, specs: Specs, *metadata_columns: str
) -> DataFrame:
    """Return one row per feed and archive, with the record count of each table's last member in ``counts``.

    ``counts`` is a sorted array of (``table_name``, ``record_count``), so its length is bounded by ``specs``.
    """
    group_keys = ["source", "archive_key", "problem", *metadata_columns]
    entry = F.when(
        F.col("table_name").isNotNull(), F.struct("table_name", "record_count")
    )
    return (
        with_table_name(members, specs)
        .groupBy(*group_keys, "table_name")
        .agg(F.max_by("record_count", "position").alias("record_count"))
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list(entry)).alias("counts"))
    )


def detect_volume_drift(
    archives: Archives,
    configs: DataFrame,
    specs: Specs,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Find tables that went missing, appeared, shrank or grew between a feed's consecutive readable archives."""
    members = (
        feed_archives(archives, configs)
        .members(["source", "delimiter"])
        .filter(F.col("problem").isNull())
    )
    pairs = with_previous_row(
        count_records_by_archive(members, specs),
        ["source"],
        ["archive_key"],
        ["counts"],
    )
    tables = (
        pairs.filter(F.col("previous").isNotNull())
        .withColumns(
            {
                "was": F.map_from_entries("previous.counts"),
                "now": F.map_from_entries("counts"),
            }
        )
        .withColumn(
            "table_name", F.explode(F.array_union(F.map_keys("was"), F.map_keys("now")))
        )
    )
    previous_count = F.try_element_at("was", "table_name")
    current_count = F.try_element_at("now", "table_name")
    finding = (
        F.when(current_count.isNull(), "missing")
        .when(previous_count.isNull(), "appeared")
        .when(current_count < min_ratio * previous_count, "shrunk")
        .when(current_count > max_ratio * previous_count, "grown")
    )
    return tables.filter(finding.isNotNull()).select(
        "source",
        "archive_key",
        "table_name",
        finding.alias("finding"),
        previous_count.alias("previous_count"),
        current_count.alias("record_count"),
    )


def _archive_day() -> Column:
    return keys.extract_file_date(keys.get_file_name("archive_key"))
