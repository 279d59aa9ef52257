"""Load staged files into the target tables."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import TableWriteError
from feedwharf.functions import keys
from feedwharf.functions.delimited import delimiter_or_default
from feedwharf.operators.joins import join_lookup, join_sort_merge
from feedwharf.plans.feeds import is_inactive
from feedwharf.run import Lake, Run
from feedwharf.scratch import materialize
from feedwharf.sources.manifests import MEMBERS_KIND, get_manifest_keys
from feedwharf.sources.reader_options import has_bad_header, with_reader_options
from feedwharf.sources.reports import materialize_report
from feedwharf.sources.specs import Specs, partition_day, source_columns
from feedwharf.sources.staging import Staging
from feedwharf.sources.target_tables import TargetTables

log = logging.getLogger(__name__)


def run_load(
    feeds: DataFrame,
    manifests: DataFrame,
    staging: Staging,
    tables: TargetTables,
    lake: Lake,
    run: Run,
) -> DataFrame:
    """Load the files in the active feeds' member manifests, and record each key's status in the ``loads`` report.

    The ``status`` is a value from ``with_load_status``, ``inactive``, or ``missing`` if the key matches no staged file
    of its own feed. Missing keys are skipped without failing the load. Returns the report.
    """
    manifest_files = get_manifest_files(feeds, manifests)
    load_results = load_files(
        manifest_files.filter(F.col("is_wanted")).select("object_key"),
        staging,
        feeds,
        tables,
        run,
    )

    status = F.when(is_inactive(), "inactive").otherwise(
        F.coalesce("status", F.lit("missing"))
    )
    statuses = join_sort_merge(
        manifest_files, load_results, ["source", "object_key"], "left"
    ).select(
        "source", "object_key", status.alias("status"), "table_name", "record_count"
    )
    report = materialize_report(statuses, lake, "loads", run)
    if missing := report.filter(F.col("status") == "missing").first():
        log.warning(
            "Run %s skipped keys such as %s; see %s",
            run.run_id,
            missing.object_key,
            lake.report("loads"),
        )
    return report


def get_manifest_files(feeds: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the keys in each feed's member manifests. ``is_wanted`` is true if the feed is active and owns the key."""
    manifest_files = join_lookup(
        get_manifest_keys(manifests, MEMBERS_KIND),
        feeds.select("source", "active"),
        ["source"],
    )
    should_load = F.col("active") & (
        keys.extract_staging_source("object_key") == F.col("source")
    )
    return materialize(manifest_files.distinct().withColumn("is_wanted", should_load))


def load_files(
    files: DataFrame,
    staging: Staging,
    configs: DataFrame,
    tables: TargetTables,
    run: Run,
    reader_options: DataFrame | None = None,
) -> DataFrame:
    """Overwrite each partition from the non-empty file with the greatest ``object_key`` for that partition.

    This is equivalent to overwriting partitions file by file, but needs only one write. Returns the
    ``with_load_status`` output for the files that exist in staging.
    """
    file_metadata = materialize(
        with_reader_options(
            with_file_metadata(files, configs, tables.specs), reader_options
        )
    )
    load_results = materialize(
        with_load_status(
            materialize(staging.with_record_counts(file_metadata)), tables.specs
        )
    )
    files_to_load = load_results.filter(F.col("status") == "loaded")
    tables.load(
        staging.blocks(files_to_load), run, files=files_to_load
    ).require_success()
    return load_results


def with_load_status(
    files: DataFrame, specs: Specs, order_by: Column | None = None
) -> DataFrame:
    """Add a load ``status`` and ``file_order`` to files that already have a ``record_count`` column.

    ``file_order`` is the string column ``order_by``, which defaults to the object key.
    The ``status`` is ``unrouted``, ``bad_header``, ``empty``, ``superseded`` or ``loaded``.
    """
    is_routed = F.col("table_name").isNotNull()
    skip_reason = F.when(~is_routed, "unrouted")
    if "options" in files.columns:
        skip_reason = skip_reason.when(
            has_bad_header(source_columns(specs)), "bad_header"
        )
    skip_reason = skip_reason.when(F.col("record_count") == 0, "empty")
    files = files.withColumn(
        "file_order", F.col("object_key") if order_by is None else order_by
    )
    latest_keys = (
        files.filter(skip_reason.isNull())
        .groupBy("table_name", "source", partition_day(specs))
        .agg(F.max_by("object_key", "file_order").alias("object_key"))
        .select("object_key", F.lit(True).alias("is_last"))
    )
    status = skip_reason.when(F.col("is_last"), "loaded")
    return (
        join_sort_merge(files, latest_keys, ["object_key"], "left")
        .withColumns(
            {
                "status": status.otherwise("superseded"),
                "record_count": F.when(is_routed, F.col("record_count")),
            }
        )
        .drop("is_last")
    )


def verify_load(statuses: DataFrame, tables: TargetTables) -> DataFrame:
    """Add ``stored_rows`` from the target tables, and raise if it differs from any loaded file's record count."""
    lineage_columns = ["table_name", "source", "input_file_name"]
    stored_counts = (
        tables.read_all("source", "input_file_name")
        .groupBy(lineage_columns)
        .count()
        .withColumn("status", F.lit("loaded"))
    )
    files = statuses.withColumn("input_file_name", keys.get_file_name("object_key"))
    report = join_lookup(
        files, materialize(stored_counts), [*lineage_columns, "status"], "left"
    ).select(*statuses.columns, F.coalesce("count", F.lit(0)).alias("stored_rows"))
    if mismatch := report.filter(
        (F.col("status") == "loaded") & (F.col("stored_rows") != F.col("record_count"))
    ).first():
        raise TableWriteError(
            f"{mismatch.object_key} has {mismatch.record_count} records; {mismatch.stored_rows} are stored"
        )
    return report


def route_files(files: DataFrame, tables: Iterable[str], base_path: str) -> DataFrame:
    """Derive each file's table, business date and target path under ``base_path`` from its name, where possible."""
    file_name = keys.get_file_name("object_key")
    table = F.col("table_name")
    return files.withColumn(
        "table_name", keys.resolve_target_table(file_name, tables)
    ).select(
        "object_key",
        table,
        F.when(table.isNotNull(), keys.format_iso_date(file_name)).alias(
            "business_date"
        ),
        F.concat(F.lit(f"{base_path}/"), table, F.lit("/")).alias("target_path"),
        keys.date_in_name(file_name).alias("name_date"),
    )


def with_file_metadata(
    files: DataFrame, configs: DataFrame, tables: Iterable[str]
) -> DataFrame:
    """Add each staged file's ``source``, ``input_file_name``, ``delimiter`` and ``table_name`` (null if unrouted)."""
    file_name = keys.get_file_name("object_key")
    parsed = files.withColumns(
        {
            "source": keys.extract_staging_source("object_key"),
            "input_file_name": file_name,
            "table_name": keys.resolve_target_table(file_name, tables),
        }
    )
    joined = join_lookup(
        parsed, configs.select("source", "delimiters"), ["source"], "left"
    )
    return joined.withColumn(
        "delimiter", delimiter_or_default(F.col("delimiters"))
    ).drop("delimiters")


def get_routed_files(
    files: DataFrame, configs: DataFrame, tables: Iterable[str]
) -> DataFrame:
    """Apply ``with_file_metadata`` and keep only the files routed to one of the tables."""
    return with_file_metadata(files, configs, tables).filter(
        F.col("table_name").isNotNull()
    )
