"""Write-audit-publish workflow that protects live tables from bad full extracts."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.functions import keys
from feedwharf.operators.joins import join_sort_merge
from feedwharf.operators.setops import union_all
from feedwharf.plans.file_checks import detect_header_drift
from feedwharf.plans.load import with_load_status
from feedwharf.run import Lake, Run
from feedwharf.scratch import materialize
from feedwharf.session import run_concurrently
from feedwharf.sources.parquet import partition_discovery, small_write_tasks
from feedwharf.sources.reports import materialize_report
from feedwharf.sources.staging import Staging
from feedwharf.sources.target_tables import TargetTables

PARTITION_COLUMNS = ["table_name", "source"]
PUBLISHED = "published"

# Minimum and maximum ratio of extract rows to live partition rows. Extracts outside this range are not published.
VOLUME_BOUNDS = (0.5, 1.5)


def validate_and_publish(
    files: DataFrame,
    staging: Staging,
    live_tables: TargetTables,
    lake: Lake,
    run: Run,
    volume_bounds: Sequence[float] = VOLUME_BOUNDS,
) -> DataFrame:
    """Validate and load the staged files from ``get_routed_files`` in one run per staging day, oldest first.

    Within a run, the *candidate* for a partition is its latest file with records. All candidates are written to
    ``get_candidate_tables`` and retained there with their object key and status: ``bad_header``, ``shrunk``, ``grown``
    or ``published``. Only ``published`` candidates then overwrite live partitions.

    Returns the union of the runs' ``publications`` reports: each candidate with its ``record_count``, the partition's
    ``rows_before``, and its ``live_file`` and ``live_rows`` as read back after publishing.
    """
    if unsupported_tables := [
        name
        for name, spec in live_tables.specs.items()
        if spec.partition_by != ("source",)
    ]:
        raise ConfigurationError(
            f"Only tables partitioned by source alone can be checked, unlike {unsupported_tables}"
        )
    files_with_counts = materialize(staging.with_record_counts(materialize(files)))
    day_folder = keys.get_key_segment("object_key", 3)
    days = sorted(
        day for (day,) in files_with_counts.select(day_folder).distinct().collect()
    )

    reports = []
    partition_stats = _summarize_live_partitions(live_tables)
    for day_number, day in enumerate(days or [""], 1):
        day_run = replace(run, run_id=f"{run.run_id}-day-{day_number}")
        candidates = with_load_status(
            files_with_counts.filter(day_folder == day), live_tables.specs
        ).filter(F.col("status") == "loaded")
        audited_files = materialize(
            _validate_candidates(
                materialize(candidates),
                staging,
                live_tables,
                partition_stats,
                volume_bounds,
            )
        )
        candidate_tables = get_candidate_tables(live_tables, lake, day_run)
        candidate_tables.load(
            staging.blocks(audited_files), day_run, files=audited_files
        ).require_success()
        _publish(audited_files, candidate_tables, live_tables)

        partition_stats = _summarize_live_partitions(live_tables)
        report = join_sort_merge(
            audited_files, partition_stats, PARTITION_COLUMNS, "left"
        ).select(
            "object_key",
            *PARTITION_COLUMNS,
            "status",
            "record_count",
            "rows_before",
            "live_file",
            "live_rows",
        )
        reports.append(materialize_report(report, lake, "publications", day_run))
    return union_all(reports)


def get_candidate_tables(
    live_tables: TargetTables, lake: Lake, run: Run
) -> TargetTables:
    """Return a run's candidate tables, which add the ``object_key`` and ``check_status`` of each row's source file."""
    folder = f"{lake.folder('candidates')}/{run.run_id}"
    return replace(
        live_tables,
        folder=folder,
        extra_columns=(*live_tables.extra_columns, "object_key", "check_status"),
    )


def _summarize_live_partitions(live_tables: TargetTables) -> DataFrame:
    aggregations = F.max("input_file_name").alias("live_file"), F.sum("count").alias(
        "live_rows"
    )
    file_row_counts = (
        live_tables.read_all("source", "input_file_name")
        .groupBy(*PARTITION_COLUMNS, "input_file_name")
        .count()
    )
    return materialize(file_row_counts.groupBy(PARTITION_COLUMNS).agg(*aggregations))


def _validate_candidates(
    candidates: DataFrame,
    staging: Staging,
    live_tables: TargetTables,
    partition_stats: DataFrame,
    volume_bounds: Sequence[float],
) -> DataFrame:
    header_checks = detect_header_drift(
        staging.blocks(candidates), live_tables.specs
    ).select("object_key", F.col("status").alias("header"))
    baseline_counts = partition_stats.select(
        *PARTITION_COLUMNS, F.col("live_rows").alias("rows_before")
    )
    min_rows, max_rows = (F.col("rows_before") * bound for bound in volume_bounds)
    status = (
        F.when(F.col("header") != "ok", "bad_header")
        .when(F.col("record_count") < min_rows, "shrunk")
        .when(F.col("record_count") > max_rows, "grown")
        .otherwise(PUBLISHED)
    )
    joined_df = join_sort_merge(
        join_sort_merge(candidates, header_checks, ["object_key"], "left"),
        baseline_counts,
        PARTITION_COLUMNS,
        "left",
    )
    return joined_df.withColumns({"status": status, "check_status": status})


def _publish(
    audited_files: DataFrame, candidate_tables: TargetTables, live_tables: TargetTables
) -> None:
    passed_checks = F.col("check_status") == PUBLISHED

    def publish_table(name: str) -> None:
        live_tables.replace_partitions(
            name,
            candidate_dfs[name]
            .filter(passed_checks)
            .drop("object_key", "check_status"),
        )

    table_names = {
        name
        for (name,) in audited_files.filter(passed_checks)
        .select("table_name")
        .distinct()
        .collect()
    }
    candidate_dfs = candidate_tables.read_whole(
        {
            name: [column.name for column in candidate_tables.columns(name)]
            for name in table_names
        }
    )
    with partition_discovery(live_tables.spark), small_write_tasks(live_tables.spark):
        run_concurrently(
            live_tables.spark,
            publish_table,
            [name for name in live_tables.widest_first() if name in table_names],
        )
