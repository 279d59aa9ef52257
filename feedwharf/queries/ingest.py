"""Queries that run the daily ingestion pipeline and its individual stages."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.operators.conform import TargetColumn
from feedwharf.operators.joins import join_sort_merge
from feedwharf.operators.setops import union_all
from feedwharf.plans.daily import (
    reconcile_report_with_lake,
    run_daily,
    run_daily_skipping_bad_archives,
)
from feedwharf.plans.feeds import resolve_feeds
from feedwharf.plans.load import (
    get_manifest_files,
    load_files,
    get_routed_files,
    run_load,
    verify_load,
)
from feedwharf.plans.marks import commit_listed_runs, start_run
from feedwharf.plans.migration import migrate_tables
from feedwharf.plans.publishing import validate_and_publish
from feedwharf.plans.table_checks import summarize_catalog_partitions, compute_freshness
from feedwharf.plans.unpack import run_unpack
from feedwharf.queries.inputs import RUN, Inputs
from feedwharf.run import Lake, Run
from feedwharf.sources.object_store import filter_path_safe_keys, write_objects
from feedwharf.sources.raw_store import RawFolder
from feedwharf.sources.specs import Specs
from feedwharf.sources.target_tables import TargetTables

RECORD_COLUMNS = ("source", "input_file_name", "business_date", "job_id", "row_text")

# Partition overrides for ``load_with_partition_columns``. All other tables are partitioned by source only.
PARTITION_COLUMNS = {
    "vendor_costs": ("source", "vendcost_type", "vendcost_is_promo"),
    "paperwork_batches": ("paperworkbatch_busdate", "source"),
    "sites": ("source", "site_zip"),
    "item_sizes": (),
}


class SimulatedInterruption(Exception):
    """Raised to deliberately abort a run and exercise restart recovery."""


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline against empty tables and return all loaded records."""
    inputs = Inputs(spark, data_dir)
    inputs.restore_state()
    _run_daily(inputs)
    return inputs.tables.read_all(*RECORD_COLUMNS)


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return each archive feed's status, listing summary, load totals and watermark."""
    inputs = Inputs(spark, data_dir)
    inputs.restore_state()
    return reconcile_report_with_lake(
        _run_daily(inputs), inputs.configs, inputs.specs, inputs.lake
    ).drop("reason", "text_length")


def daily_ingest_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archives to date directories, run the daily pipeline on them, and return all loaded records."""
    inputs = Inputs(spark, data_dir)
    raw_store = RawFolder(inputs.lake.folder("raw"))
    write_objects(
        filter_path_safe_keys(
            inputs.table("raw_archives").filter(keys.is_well_formed("object_key"))
        ),
        raw_store.root,
    )
    inputs.restore_state()
    run_daily(
        inputs.configs, inputs.specs, raw_store, inputs.lake, inputs.database, RUN
    )
    return inputs.tables.read_all(*RECORD_COLUMNS)


def ingest_past_bad_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline, retry failed feeds without their bad archives, and return load totals per active feed."""
    inputs = Inputs(spark, data_dir)
    inputs.restore_state()
    report_df = run_daily_skipping_bad_archives(
        inputs.configs,
        inputs.specs,
        inputs.raw_store,
        inputs.lake,
        inputs.database,
        RUN,
    )
    reconciled_df = reconcile_report_with_lake(
        report_df.filter(F.col("status") != "inactive"),
        inputs.configs,
        inputs.specs,
        inputs.lake,
    )
    metric_columns = ["tables_loaded", "rows_loaded", "text_length"]
    return reconciled_df.select(
        "source",
        "status",
        "run_count",
        "bad_keys",
        "num_keys",
        *metric_columns,
        "mark_ds",
        "mark_ts",
    )


def refresh_existing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline against tables preloaded from the staged files and return totals per partition."""
    inputs = Inputs(spark, data_dir)
    _run_load(inputs, replace(RUN, run_id="run-0"))
    inputs.tables.register(inputs.database)
    inputs.restore_state()
    _run_daily(inputs)
    return inputs.tables.totals("source", "job_id", "input_file_name")


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort the daily run after its first table, restart it, and return each partition's totals and watermark."""

    def interrupt_run(table: str) -> None:
        raise SimulatedInterruption(f"Stopped after {table}")

    inputs = Inputs(spark, data_dir)
    state = inputs.restore_state()
    try:
        _run_daily(inputs, on_table_written=interrupt_run)
    except SimulatedInterruption:
        _run_daily(inputs)
    totals_df = inputs.tables.totals("source", "input_file_name")
    watermarks_df = resolve_feeds(inputs.configs, state.records())
    return join_sort_merge(totals_df, watermarks_df, ["source"]).select(
        *totals_df.columns, "mark_ds", "mark_ts"
    )


def resolve_feed_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a run and return each feed's resolved settings and their origin (stored or default)."""
    inputs = Inputs(spark, data_dir)
    return start_run(inputs.configs, inputs.restore_state(), RUN).select(
        "source",
        "hwm_id",
        "origin",
        "active",
        "pattern",
        F.col("mark_ds").alias("ingest_ds"),
        F.col("mark_ts").alias("ingest_ts"),
        "max_days",
        "max_objects",
        F.lit(RUN.audit_timestamp).alias("audit_timestamp"),
    )


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archives from all listing manifests into staging and return the staged files."""
    inputs = Inputs(spark, data_dir)
    staged_df = run_unpack(
        inputs.configs, inputs.manifests, inputs.raw_store, inputs.lake, RUN
    )
    return staged_df.select(
        "source",
        "staged_key",
        "archive_key",
        "size_bytes",
        F.col("digest").alias("md5"),
    )


def load_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files from all member manifests into empty tables and return all loaded records."""
    inputs = Inputs(spark, data_dir)
    _run_load(inputs)
    return inputs.tables.read_all(*RECORD_COLUMNS)


def load_with_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files in two runs into tables with custom partition columns and return all stored records."""
    inputs = Inputs(spark, data_dir)
    specs = {
        name: replace(spec, partition_by=PARTITION_COLUMNS.get(name, spec.partition_by))
        for name, spec in inputs.specs.items()
    }
    tables = replace(inputs.tables, specs=specs)
    files_df = (
        get_manifest_files(inputs.feeds, inputs.manifests)
        .filter(F.col("is_wanted"))
        .select("object_key")
    )
    is_before_cutoff = keys.get_key_segment("object_key", 3) < "business_date=20240717"
    load_files(
        files_df.filter(is_before_cutoff),
        inputs.staging,
        inputs.configs,
        tables,
        replace(RUN, run_id="run-0"),
    )
    load_files(
        files_df.filter(~is_before_cutoff), inputs.staging, inputs.configs, tables, RUN
    )
    tables.register(inputs.database)
    return tables.read_all(
        "partition_values", "source", "input_file_name", "job_id", "row_text"
    )


def migrate_target_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files, migrate three target schemas, and return all records read through the catalog."""
    inputs = Inputs(spark, data_dir)
    _run_load(inputs, replace(RUN, run_id="run-0"))
    inputs.tables.register(inputs.database)
    tables = replace(inputs.tables, specs=_evolve_target_schemas(inputs.specs))
    migrate_tables(tables, inputs.database, inputs.lake, RUN)
    return tables.read_all(
        "source", "input_file_name", "job_id", "row_text", database=inputs.database
    )


def publish_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staging date using write-audit-publish and return all validation results."""
    inputs = Inputs(spark, data_dir)
    files_df = get_routed_files(
        inputs.table("staged_files").select("object_key"), inputs.configs, inputs.specs
    )
    return validate_and_publish(
        files_df, inputs.staging, inputs.tables, inputs.lake, RUN
    )


def load_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files from all member manifests and report each file's status, records read and rows stored."""
    inputs = Inputs(spark, data_dir)
    return verify_load(_run_load(inputs), inputs.tables)


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files from all member manifests and return each partition's age, absolute and relative to its feed."""
    inputs = Inputs(spark, data_dir)
    _run_load(inputs)
    return compute_freshness(inputs.tables, RUN)


def load_in_test_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one staging date in live mode and the next in test mode, and return partition row counts for both."""
    inputs = Inputs(spark, data_dir)
    lakes_by_date = {
        "20240716": inputs.lake,
        "20240717": replace(inputs.lake, test_mode=True),
    }
    staged_keys_df = inputs.table("staged_files").select("object_key")
    for business_date, lake in lakes_by_date.items():
        files_df = staged_keys_df.filter(
            keys.get_key_segment("object_key", 3) == f"business_date={business_date}"
        )
        load_files(
            files_df,
            inputs.staging,
            inputs.configs,
            TargetTables(spark, lake.tables, inputs.specs),
            RUN,
        )

    def read_loaded_rows(lake: Lake) -> DataFrame:
        df = TargetTables(spark, lake.tables, inputs.specs).read_all(
            "source", "input_file_name"
        )
        return df.withColumn(
            "target_path",
            F.concat(F.lit(f"{lake.table_area}/"), "table_name", F.lit("/")),
        )

    loaded_df = union_all([read_loaded_rows(lake) for lake in lakes_by_date.values()])
    return loaded_df.groupBy("target_path", "source", "input_file_name").agg(
        F.count("*").alias("row_count")
    )


def advance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the runs that wrote a listing manifest and return each feed's old and new watermark."""
    inputs = Inputs(spark, data_dir)
    return commit_listed_runs(
        inputs.feeds, inputs.manifests, inputs.restore_state(), RUN
    )


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files, register the tables, and return a summary of each catalog partition."""
    inputs = Inputs(spark, data_dir)
    _run_load(inputs)
    return summarize_catalog_partitions(spark, inputs.tables.register(inputs.database))


def _run_daily(
    inputs: Inputs, on_table_written: Callable[[str], None] | None = None
) -> DataFrame:
    return run_daily(
        inputs.configs,
        inputs.specs,
        inputs.raw_store,
        inputs.lake,
        inputs.database,
        RUN,
        on_table_written=on_table_written,
    )


def _run_load(inputs: Inputs, run: Run = RUN) -> DataFrame:
    return run_load(
        inputs.feeds, inputs.manifests, inputs.staging, inputs.tables, inputs.lake, run
    )


def _evolve_target_schemas(specs: Specs) -> Specs:
    """Return the table specs after a schema change that retypes, adds, reorders and drops columns."""
    column_changes = {
        ("retail_prices", "site_id"): lambda column: [
            column._replace(type_name="bigint")
        ],
        ("retail_prices", "retailprice"): lambda column: [
            column,
            TargetColumn("currency", "string"),
        ],
        ("vendor_costs", "vendcost_type"): lambda column: [
            column._replace(type_name="boolean")
        ],
        ("vendors", "vend_tax_id"): lambda column: [],
    }

    def evolve_columns(name: str) -> tuple[TargetColumn, ...]:
        columns = []
        for column in sorted(
            specs[name].target,
            key=lambda column: (name, column.name) != ("vendor_costs", "ts"),
        ):
            columns += (
                column_changes[name, column.name](column)
                if (name, column.name) in column_changes
                else [column]
            )
        return tuple(columns)

    # Sources will append new columns after the existing ones. Until they do, the missing field is read as null.
    appended_columns = {"retail_prices": ("currency",)}
    return {
        name: replace(
            spec,
            source_columns=spec.source_columns + appended_columns.get(name, ()),
            target=evolve_columns(name),
        )
        for name, spec in specs.items()
    }
