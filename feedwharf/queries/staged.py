"""Queries on staged files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.operators.records import files_to_blocks
from feedwharf.plans import file_checks, run_checks
from feedwharf.plans.load import route_files, get_routed_files
from feedwharf.queries.inputs import RUN, Inputs
from feedwharf.sources.csv_files import (
    parse_blocks,
    read_listed_files,
    read_with_options,
)
from feedwharf.sources.object_store import write_objects
from feedwharf.sources.reports import materialize_report
from feedwharf.sources.specs import parse_type_map

VENDOR_COST_TYPES = """{
    "vendcost_key": {"type": "string", "nullable": true},
    "vendcost_venditem_key": {"type": "string", "nullable": true},
    "vendcost_type": {"type": "string", "nullable": true},
    "vendcost_effdate": {"type": "timestamp", "nullable": true},
    "vendcost_is_promo": {"type": "bool", "nullable": true},
    "vendcost_promo_end_date": {"type": "date", "nullable": true},
    "vendcost_pack_cost": {"type": "double", "nullable": true},
    "vendcost_vendcostzone_key": {"type": "string", "nullable": true},
    "vendcost_site_key": {"type": "string", "nullable": true},
    "vendcost_discontinue": {"type": "bool", "nullable": true},
    "ts": {"type": "string", "nullable": true}
}"""


def route_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the table, business date and target directory from each staged file's name."""
    inputs = Inputs(spark, data_dir)
    return route_files(
        inputs.table("staged_files"), inputs.specs, inputs.lake.table_area
    )


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged retail price extracts to files and read them as string columns with each row's source file."""
    inputs = Inputs(spark, data_dir)
    spec = inputs.specs["retail_prices"]
    files_df = get_routed_files(inputs.staged_files, inputs.configs, [spec.name])
    write_objects(files_df, inputs.lake.root)
    return read_listed_files(
        files_df.select("object_key", "delimiter"), inputs.lake.root, spec.source_schema
    )


def read_csv_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price exports to files, read them with per-source reader options, and report rejected files."""
    inputs = Inputs(spark, data_dir)
    exports_df = inputs.table("price_exports")
    schema = inputs.specs["retail_prices"].source_schema
    write_objects(exports_df, inputs.lake.root)
    files_df = exports_df.select(
        "object_key", keys.extract_staging_source("object_key").alias("source")
    )
    read_result = read_with_options(
        files_df, inputs.lake.root, schema, inputs.table("reader_options")
    )
    rejected_df = materialize_report(
        read_result.rejected, inputs.lake, "rejected_files", RUN
    ).drop("reason")
    return rejected_df.unionByName(
        read_result.rows.withColumn("status", F.lit("ok")), allowMissingColumns=True
    )


def read_csv_with_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all staged vendor cost extracts using a schema built from a JSON type map."""
    inputs = Inputs(spark, data_dir)
    files_df = get_routed_files(inputs.staged_files, inputs.configs, ["vendor_costs"])
    blocks_df = files_to_blocks(files_df.select("object_key", "delimiter", "content"))
    return parse_blocks(blocks_df, parse_type_map(VENDOR_COST_TYPES))


def staging_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged file must be retained for a reload, with the reason."""
    inputs = Inputs(spark, data_dir)
    files_df = inputs.table("staged_files").select("object_key")
    return run_checks.evaluate_staging_retention(
        files_df, inputs.staging, inputs.manifests, inputs.configs, inputs.specs
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each routed file's header differs from its table's source columns."""
    inputs = Inputs(spark, data_dir)
    return file_checks.detect_header_drift(inputs.routed_blocks, inputs.specs)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the valid records from all routed files and return the quarantined records with their reasons."""
    inputs = Inputs(spark, data_dir)
    quarantined_df = file_checks.load_with_quarantine(
        inputs.routed_blocks, inputs.tables, inputs.lake, RUN
    )
    return quarantined_df.select(
        "object_key",
        "record_no",
        "table_name",
        "reason",
        "field_count",
        "column_name",
        "raw_value",
    )


def cast_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would silently become null when cast to the target type, per table and typed column."""
    inputs = Inputs(spark, data_dir)
    return file_checks.count_cast_failures(inputs.routed_blocks, inputs.specs)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of every delivered table: null count, maximum length and approximate distinct count."""
    inputs = Inputs(spark, data_dir)
    return file_checks.profile_columns(inputs.routed_blocks, inputs.specs)
