"""Queries that write extracts to Parquet tables and read them by path."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.functions.readings import row_text
from feedwharf.operators import extracts
from feedwharf.operators.setops import union_all
from feedwharf.plans.history import append_once, conform_extracts
from feedwharf.queries.inputs import EXTRACT_SOURCE, RUN, Inputs
from feedwharf.session import run_concurrently
from feedwharf.sources import parquet


def conform_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vendor cost extracts with lineage, in the order and types of their target table."""
    inputs = Inputs(spark, data_dir)
    return conform_extracts(
        inputs.table("vendor_costs"), inputs.specs["vendor_costs"], EXTRACT_SOURCE, RUN
    )


def replace_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item group extracts oldest first, each replacing the one before, and return what is stored."""
    inputs = Inputs(spark, data_dir)
    groups = inputs.table("item_groups")
    spec = inputs.specs["item_groups"]
    path = inputs.tables.path(spec.name)
    for day in extracts.list_extract_dates(groups):
        rows = conform_extracts(
            extracts.get_extract(groups, day), spec, EXTRACT_SOURCE, RUN
        )
        parquet.write_partitions(
            rows, path, ["source"], files_per_partition=spec.files_per_partition
        )
    printed = row_text(column.name for column in spec.data_columns).alias("row_text")
    return inputs.tables.read(spec.name).select(
        "itemgrp_key", "business_date", "source", printed
    )


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the oldest paperwork extract by business date, replace the days since July from the newest, and read it.

    A last batch without rows is reported as no new data and changes nothing.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{inputs.lake.tables}/paperwork_batches"
    oldest, newest = extracts.get_first_and_last_extracts(inputs.paperwork)
    for batch in (
        oldest,
        newest.filter(F.col("bus_date") >= "2024-07-01"),
        newest.filter(F.lit(False)),
    ):
        parquet.write_batch(batch, path, ["bus_date"], rebalance=True)
    stored = parquet.read_table(spark, path, oldest.schema)
    return stored.select(
        "bus_date",
        "paperworkbatch_key",
        "paperworkbatch_warnings",
        "ts",
        "input_file_name",
    )


def append_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each vendor cost extract as a run, submit the newest twice, and return the stored totals of each run."""
    inputs = Inputs(spark, data_dir)
    costs = inputs.table("vendor_costs")
    spec = inputs.specs["vendor_costs"]
    days = extracts.list_extract_dates(costs)
    for day in days + days[-1:]:
        run = replace(RUN, run_id=f"run-{day}")
        rows = conform_extracts(
            extracts.get_extract(costs, day), spec, EXTRACT_SOURCE, run
        )
        append_once(rows, inputs.tables.path(spec.name), ["source"], run)
    stored = inputs.tables.read(spec.name)
    return stored.groupBy("job_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("vendcost_key").alias("key_count"),
        F.sum("vendcost_pack_cost").alias("total_pack_cost"),
    )


def limit_files_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendor costs without a file limit and with limits of 1 and 4, and count rows and files."""
    inputs = Inputs(spark, data_dir)
    costs = extracts.with_file_date(inputs.table("vendor_costs"))
    folder = inputs.lake.tables

    def written(limit: int) -> DataFrame:
        path = f"{folder}/vendor_costs_{limit}"
        if limit == 1:
            parquet.write_compacted(
                spark, f"{folder}/vendor_costs_0", path, ["ingest_ds"], costs.schema
            )
        else:
            parquet.write_partitions(
                costs, path, ["ingest_ds"], files_per_partition=limit
            )
        sizes = parquet.compute_partition_sizes(
            parquet.read_table(spark, path, costs.schema), ["ingest_ds"]
        )
        return sizes.select(F.lit(limit).alias("object_per_partition"), "*")

    with parquet.small_write_tasks(spark), parquet.partition_discovery(spark):
        # The table without a limit comes first: it parts the rows by day, which spares the limit of 1 its shuffle.
        return union_all([written(0), *run_concurrently(spark, written, (1, 4))])


def read_parquet_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the vendor costs by file day and time of delivery, and read the folder of one day."""
    inputs = Inputs(spark, data_dir)
    path = f"{inputs.lake.tables}/vendor_costs"
    costs = extracts.with_file_date(inputs.table("vendor_costs"))
    costs = costs.withColumn("ingest_ts", F.date_format("delivered_at", "HHmmss"))
    parquet.write_partitions(costs, path, ["ingest_ds", "ingest_ts"])
    found = parquet.read_paths(spark, path, ["ingest_ds=20240730"], costs.schema)
    return found.rows.select(
        "ingest_ds", "ingest_ts", "vendcost_key", "vendcost_pack_cost", "ts"
    )


def read_existing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the newest paperwork extract by business date, and read those of some paths and wildcards that exist."""
    inputs = Inputs(spark, data_dir)
    path = f"{inputs.lake.tables}/paperwork_batches"
    batches = extracts.newest_extract(inputs.paperwork)
    parquet.write_partitions(batches, path, ["bus_date"], rebalance=True)
    days = ["2024-06-1*", "2024-07-04", "2024-07-30", "2024-09-01", "2023-*"]
    found = parquet.read_paths(
        spark, path, [f"bus_date={day}" for day in days], batches.schema
    )
    return found.rows.select(
        "bus_date", "paperworkbatch_key", "paperworkbatch_site_key", "ts"
    )
