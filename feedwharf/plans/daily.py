"""The daily pipeline, from stored watermarks to registered tables: as one job, in steps, or skipping bad archives."""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.operators.joins import join_sort_merge
from feedwharf.operators.ordered import get_last_row_per_group
from feedwharf.operators.setops import union_all
from feedwharf.plans import unpack
from feedwharf.plans.feeds import (
    filter_archive_feeds,
    is_inactive,
    resolve_feeds,
    with_key_parts,
)
from feedwharf.plans.listing import run_listing
from feedwharf.plans.load import with_load_status
from feedwharf.plans.marks import advance_watermarks, start_run, write_watermarks
from feedwharf.run import Lake, Run
from feedwharf.scratch import materialize
from feedwharf.sources.exclusions import get_exclusions_table, get_all_exclusions
from feedwharf.sources.manifests import MEMBERS_KIND, get_manifest_keys
from feedwharf.sources.raw_store import RawStore
from feedwharf.sources.reader_options import with_reader_options
from feedwharf.sources.reports import read_report, materialize_report, write_report
from feedwharf.sources.specs import Specs
from feedwharf.sources.staging import StagedFolder
from feedwharf.sources.state import StateStore
from feedwharf.sources.target_tables import TargetTables

# Schema of the staged file metadata that the unpack step passes to the load step.
STAGED_SCHEMA = "source string, staged_key string, archive_key string, position int, file_name string, delimiter string"


def run_daily(
    configs: DataFrame,
    specs: Specs,
    raw: RawStore,
    lake: Lake,
    database: str,
    run: Run,
    *,
    skip_gaps: bool = False,
    exclude: bool = False,
    reader_options: DataFrame | None = None,
    on_table_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """List, unpack and load the archive feeds' deliveries, advance their watermarks, and return the ``runs`` report.

    All feeds share the same Spark jobs. Archives are validated before staging, so a feed with a missing or unreadable
    archive loads nothing and keeps its watermark while the others continue. If a table write fails, the feeds that
    delivered that table keep their watermarks. If ``exclude`` is set, keys on the feeds' exclude lists are skipped.

    Watermarks advance only after the last table is written, and every earlier step overwrites its own output, so a run
    interrupted at any point can safely be rerun. Test mode does not modify the state store or the catalog.
    """
    spark = configs.sparkSession
    state = StateStore(spark, lake.state)
    tables = TargetTables(spark, lake.tables, specs)
    configs = filter_archive_feeds(configs)
    feeds = (
        resolve_feeds(configs, state.records())
        if lake.test_mode
        else start_run(configs, state, run)
    )

    listing = run_listing(
        feeds,
        raw,
        lake,
        run,
        skip_gaps,
        get_all_exclusions(feeds, lake) if exclude else None,
    )
    archives = listing.objects.select(
        F.col("object_key").alias("archive_key"), "source", "delimiter", "size_bytes"
    )
    staged, skipped = unpack.unpack_sound_feeds(
        with_reader_options(archives, reader_options), specs, raw, lake, run
    )
    files_to_load = materialize(
        unpack.members_to_load(staged, specs).withColumnRenamed(
            "staged_key", "object_key"
        )
    )
    load = tables.load(
        StagedFolder(lake.staging_root).blocks(files_to_load),
        run,
        on_table_written,
        files=files_to_load,
    )

    reason = F.min(F.format_string("%s is %s", "archive_key", "problem")).alias(
        "reason"
    )
    archive_failures = skipped.groupBy("source").agg(reason)
    results = _aggregate_load_totals(files_to_load, load.failed).unionByName(
        archive_failures, allowMissingColumns=True
    )
    outcomes = materialize(_build_feed_outcomes(feeds, listing.summary, results))
    if not lake.test_mode:
        tables.register(database, load.written, files=files_to_load)
        write_watermarks(outcomes.filter(F.col("status") == "succeeded"), state, run)
    return materialize_report(_build_run_report(outcomes), lake, "runs", run)


def run_daily_skipping_bad_archives(
    configs: DataFrame,
    specs: Specs,
    raw: RawStore,
    lake: Lake,
    database: str,
    run: Run,
    **options: object,
) -> DataFrame:
    """Call ``run_daily`` with exclude lists enabled, retrying failed feeds until none is blocked by a bad archive.

    Each missing or unreadable archive is added to its feed's stored exclude list and to the ``excluded_archives``
    report. Returns each feed's final outcome, its ``run_count`` and its number of ``bad_keys``.
    """
    spark = configs.sparkSession
    attempt = run
    reports = []
    skipped = []
    while True:
        report = run_daily(
            configs, specs, raw, lake, database, attempt, exclude=True, **options
        )
        reports.append(report.withColumn("run_count", F.lit(len(reports) + 1)))
        skipped.append(
            read_report(spark, lake, unpack.SKIPPED, attempt, unpack.SKIPPED_SCHEMA)
        )
        if skipped[-1].isEmpty():
            break
        get_exclusions_table(spark, lake).merge(
            skipped[-1].select("source", F.col("archive_key").alias("object_key"))
        )
        configs = materialize(
            join_sort_merge(
                configs,
                skipped[-1].select("source").distinct(),
                ["source"],
                "left_semi",
            )
        )
        attempt = replace(run, run_id=f"{run.run_id}-retry-{len(reports)}")

    excluded = materialize_report(union_all(skipped), lake, "excluded_archives", run)
    counts = excluded.groupBy("source").agg(
        F.count_distinct("archive_key").alias("bad_keys")
    )
    last_runs = get_last_row_per_group(union_all(reports), ["source"], ["run_count"])
    return join_sort_merge(last_runs, counts, ["source"], "left").fillna(0, "bad_keys")


def reconcile_report_with_lake(
    report: DataFrame, configs: DataFrame, specs: Specs, lake: Lake
) -> DataFrame:
    """Replace a run's reported totals and watermarks with the current values in the lake, to expose lost writes.

    ``tables_loaded``, ``rows_loaded`` and ``text_length`` then cover all of a feed's rows, whichever run wrote them.
    """
    spark = report.sparkSession
    totals = (
        TargetTables(spark, lake.tables, specs)
        .totals("source")
        .groupBy("source")
        .agg(
            F.count("*").cast("int").alias("tables_loaded"),
            F.sum("row_count").alias("rows_loaded"),
            F.sum("text_length").alias("text_length"),
        )
    )
    watermarks = resolve_feeds(configs, StateStore(spark, lake.state).records()).select(
        "source", "mark_ds", "mark_ts"
    )
    stored = join_sort_merge(watermarks, totals, ["source"], "left").fillna(0)
    return join_sort_merge(report.drop(*stored.columns[1:]), stored, ["source"]).select(
        *report.columns, "text_length"
    )


def run_unpack_step(
    feeds: DataFrame,
    manifests: DataFrame,
    specs: Specs,
    raw: RawStore,
    lake: Lake,
    run: Run,
    reader_options: DataFrame | None = None,
) -> DataFrame:
    """Unpack the archives in a run's listing ``manifests`` as the daily run would, and return the staged files."""
    archives = with_reader_options(
        unpack.listed_archives(feeds, manifests, "delimiter"), reader_options
    )
    staged, skipped = unpack.unpack_sound_feeds(archives, specs, raw, lake, run)
    write_report(staged, lake, "staged", run)
    unpack.report_unpacked(archives, skipped, lake, run)
    return staged


def run_load_step(
    tables: TargetTables, lake: Lake, run: Run, reader_options: DataFrame | None = None
) -> DataFrame:
    """Load the files staged by ``run_unpack_step`` as the daily run would, and return the ``loads`` report."""
    staging = StagedFolder(lake.staging_root)
    staged = unpack.with_table_name(
        read_report(tables.spark, lake, "staged", run, STAGED_SCHEMA), tables.specs
    )
    staged = staged.withColumnsRenamed(
        {"staged_key": "object_key", "file_name": "input_file_name"}
    )
    # Recount the records, since files may have been repaired or removed between the steps.
    counted = materialize(
        staging.with_record_counts(with_reader_options(staged, reader_options))
    )
    outcomes = materialize(
        with_load_status(counted, tables.specs, unpack.delivery_order())
    )
    files_to_load = outcomes.filter(F.col("status") == "loaded")
    tables.load(
        staging.blocks(files_to_load), run, files=files_to_load
    ).require_success()

    statuses = join_sort_merge(
        staged.select("source", "object_key"),
        outcomes,
        ["source", "object_key"],
        "left",
    )
    statuses = statuses.select(
        "source", "object_key", "status", "table_name", "record_count"
    )
    return materialize_report(statuses.fillna("missing", "status"), lake, "loads", run)


def commit_run(
    feeds: DataFrame, manifests: DataFrame, lake: Lake, run: Run
) -> DataFrame:
    """Commit a run whose steps ran as separate jobs, given its ``manifests``, and return the watermark changes.

    A feed's watermark advances only if the run's reports show that none of its archives was skipped and that the load
    step processed all of its staged files. Committing too early, or after a failure, therefore loses no data.
    """
    spark = feeds.sparkSession
    unpacked = read_report(
        spark, lake, "unpacked", run, "source string, last_key string, skipped bigint"
    )
    loads = read_report(
        spark, lake, "loads", run, "source string, object_key string, status string"
    )
    processed = loads.filter(
        F.col("status").isin("loaded", "superseded", "empty", "unrouted")
    )
    unprocessed = join_sort_merge(
        get_manifest_keys(manifests, MEMBERS_KIND),
        processed,
        ["source", "object_key"],
        "left_anti",
    )
    fully_unpacked = unpacked.filter(F.col("skipped") == 0)
    completed = join_sort_merge(
        fully_unpacked, unprocessed.select("source").distinct(), ["source"], "left_anti"
    )
    return advance_watermarks(
        feeds, with_key_parts(completed, "last_key"), StateStore(spark, lake.state), run
    )


def _aggregate_load_totals(files: DataFrame, failed_tables: Iterable[str]) -> DataFrame:
    failed_table = F.when(
        F.col("table_name").isin(list(failed_tables)), F.col("table_name")
    )
    return files.groupBy("source").agg(
        F.count_distinct("table_name").alias("tables_loaded"),
        F.sum("record_count").alias("rows_loaded"),
        F.concat(F.min(failed_table), F.lit(" could not be written")).alias("reason"),
    )


def _build_feed_outcomes(
    feeds: DataFrame, listing_summary: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each feed with its ``status``, its listing and load totals, and its watermark at the end of the run."""
    status = (
        F.when(is_inactive(), "inactive")
        .when(F.col("num_keys").isNull(), "no_data")
        .when(F.col("reason").isNotNull(), "failed")
        .otherwise("succeeded")
    )
    succeeded = status == "succeeded"
    joined = join_sort_merge(
        join_sort_merge(feeds, listing_summary, ["source"], "left"),
        results,
        ["source"],
        "left",
    )
    return joined.withColumns(
        {
            "status": status,
            "num_keys": F.coalesce("num_keys", F.lit(0)),
            "tables_loaded": F.coalesce(
                F.when(succeeded, F.col("tables_loaded")), F.lit(0)
            ).cast("int"),
            "rows_loaded": F.coalesce(
                F.when(succeeded, F.col("rows_loaded")), F.lit(0)
            ),
            "new_ds": F.when(succeeded, keys.ingest_ds("last_key")).otherwise(
                F.col("mark_ds")
            ),
            "new_ts": F.when(succeeded, keys.ingest_ts("last_key")).otherwise(
                F.col("mark_ts")
            ),
        }
    )


def _build_run_report(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(
        "source",
        "status",
        "num_keys",
        "first_key",
        "last_key",
        "tables_loaded",
        "rows_loaded",
        F.col("new_ds").alias("mark_ds"),
        F.col("new_ts").alias("mark_ts"),
        "reason",
    )
