"""Input tables and run context shared by the queries."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedwharf.functions.readings import parse_column
from feedwharf.operators.records import files_to_blocks
from feedwharf.plans.feeds import CONFIG_SCHEMA, resolve_feeds
from feedwharf.plans.load import get_routed_files
from feedwharf.run import Lake, Run
from feedwharf.scratch import new_scratch_path
from feedwharf.session import spread_scan
from feedwharf.sources.archives import Archives
from feedwharf.sources.raw_store import LISTING_SCHEMA, RawTables
from feedwharf.sources.reader_options import READER_OPTIONS_SCHEMA
from feedwharf.sources.specs import Specs, read_specs
from feedwharf.sources.staging import StagedTable
from feedwharf.sources.state import RECORD_SCHEMA, StateStore
from feedwharf.sources.target_tables import TargetTables

RUN = Run("run-1", datetime(2024, 8, 1, 15, 30))

# The feed whose extracts are stored as tables of string columns.
EXTRACT_SOURCE = "central"

# Read schemas for the fixed-schema tables. Extract tables use the schema of their Parquet files.
SCHEMAS = {
    "object_listing": LISTING_SCHEMA,
    "raw_archives": "object_key string, last_modified timestamp_ntz, content binary",
    "staged_files": "object_key string, content string",
    "price_exports": "object_key string, content binary",
    "reader_options": READER_OPTIONS_SCHEMA,
    "run_manifests": "manifest_key string, body string",
    "feed_configs": CONFIG_SCHEMA,
    "hwm_records": RECORD_SCHEMA,
    "table_specs": """table_name string, source_schema string,
        target_schema array<struct<column_name: string, column_type: string>>, object_per_partition string""",
}


class Inputs:
    """Provides the input tables (one ``<name>.parquet`` each in ``data_dir``) and a new lake for output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.data_dir}/{name}.parquet")

    @cached_property
    def configs(self) -> DataFrame:
        return self.table("feed_configs")

    @cached_property
    def records(self) -> DataFrame:
        return self.table("hwm_records")

    @cached_property
    def listing(self) -> DataFrame:
        return self.table("object_listing")

    @cached_property
    def manifests(self) -> DataFrame:
        return self.table("run_manifests")

    @cached_property
    def staged_files(self) -> DataFrame:
        return spread_scan(self.table("staged_files"), "object_key")

    @cached_property
    def raw_archives(self) -> DataFrame:
        return spread_scan(self.table("raw_archives"), "object_key")

    @cached_property
    def specs(self) -> Specs:
        return read_specs(self.table("table_specs"))

    @cached_property
    def feeds(self) -> DataFrame:
        return resolve_feeds(self.configs, self.records)

    @property
    def paperwork(self) -> DataFrame:
        """The paperwork extracts with a ``bus_date`` column added."""
        return with_bus_date(self.table("paperwork_batches"))

    @property
    def archives(self) -> Archives:
        return Archives.from_table(self.raw_archives)

    @property
    def raw_store(self) -> RawTables:
        return RawTables(self.listing, self.raw_archives)

    @property
    def staging(self) -> StagedTable:
        return StagedTable(self.staged_files)

    @property
    def routed_blocks(self) -> DataFrame:
        """The text blocks of all staged files routed to a known table."""
        return files_to_blocks(
            get_routed_files(self.staged_files, self.configs, self.specs)
        )

    @cached_property
    def lake(self) -> Lake:
        return Lake(new_scratch_path(self.spark, "lake"))

    @property
    def database(self) -> str:
        """A unique catalog database name derived from the lake's root path."""
        return self.lake.root.rpartition("/")[2].replace("-", "_")

    @cached_property
    def tables(self) -> TargetTables:
        return TargetTables(self.spark, self.lake.tables, self.specs)

    def restore_state(self) -> StateStore:
        """Initialize the lake's state store from the input watermark records, leaving the input unmodified."""
        state = StateStore(self.spark, self.lake.state)
        state.restore(self.records)
        return state


def with_bus_date(paperwork_df: DataFrame) -> DataFrame:
    """Add a ``bus_date`` column with each paperwork batch's business date as a ``yyyy-MM-dd`` string."""
    return paperwork_df.withColumn(
        "bus_date", parse_column("paperworkbatch_busdate", "date").cast("string")
    )
