"""Queries that validate a series of extracts and derive change history and retail reports from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.operators import extracts
from feedwharf.operators.conform import conform_to_schema
from feedwharf.operators.setops import diff_tables
from feedwharf.plans import extract_checks, history, retail
from feedwharf.plans.extract_checks import ForeignKey
from feedwharf.queries.inputs import RUN, Inputs
from feedwharf.session import run_concurrently
from feedwharf.sources.parquet import read_table, write_partitions


def compare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the earliest and latest paperwork extracts, comparing all source columns."""
    batches = Inputs(spark, data_dir).table("paperwork_batches")
    expected, actual = (
        df.select(*extracts.source_columns(batches))
        for df in extracts.get_first_and_last_extracts(batches)
    )
    return diff_tables(expected, actual).select(
        "paperworkbatch_key",
        "paperworkbatch_warnings",
        "ts",
        "expected_count",
        "actual_count",
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a target type for each string column of the paperwork table, tolerating a few invalid values."""
    batches = Inputs(spark, data_dir).table("paperwork_batches")
    return extract_checks.infer_types(
        extracts.filter_dated_rows(batches).select(*extracts.source_columns(batches))
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in each vendor cost extract, distinguishing exact duplicates from conflicting rows."""
    return extract_checks.find_duplicate_keys(
        Inputs(spark, data_dir).table("vendor_costs")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the latest extracts that have no matching parent row."""
    inputs = Inputs(spark, data_dir)
    table_names = (
        "vendor_costs",
        "vendor_items",
        "vendor_costzonesites",
        "item_groups",
    )
    costs, items, zones, groups = run_concurrently(
        spark, extracts.newest_extract, map(inputs.table, table_names)
    )
    return extract_checks.find_orphan_keys(
        {
            "cost_item": ForeignKey(
                costs, "vendcost_venditem_key", items, "venditem_key"
            ),
            "cost_zone": ForeignKey(
                costs,
                "vendcost_vendcostzone_key",
                zones,
                "vendczsites_vendcostzone_key",
            ),
            "item_replacement": ForeignKey(
                items, "venditem_repl_venditem_key", items, "venditem_key"
            ),
            "group_parent": ForeignKey(
                groups, "itemgrp_parent_itemgrp_key", groups, "itemgrp_key"
            ),
        }
    )


def approx_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-extract and cumulative distinct key counts of the vendor cost extracts."""
    inputs = Inputs(spark, data_dir)
    return extract_checks.estimate_key_growth(
        inputs.table("vendor_costs"),
        "vendor_costs",
        inputs.lake.folder("key_summaries"),
    )


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserts, updates and deletes between consecutive vendor cost extracts, with the old and new pack cost."""
    inputs = Inputs(spark, data_dir)
    return history.build_change_feed(
        inputs.table("vendor_costs"), inputs.specs["vendor_costs"]
    ).select(
        "ingest_ds",
        F.col("row_key").alias("vendcost_key"),
        "change",
        F.col("old.vendcost_pack_cost").alias("old_pack_cost"),
        F.col("new.vendcost_pack_cost").alias("new_pack_cost"),
    )


def cost_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of vendor costs and return each version's validity period and pack cost."""
    inputs = Inputs(spark, data_dir)
    path = f"{inputs.lake.tables}/vendor_cost_versions"
    versions = history.build_version_history(
        inputs.table("vendor_costs"), inputs.specs["vendor_costs"]
    )
    write_partitions(versions, path, ["valid_from"])
    stored_versions = read_table(spark, path, versions.schema)
    return stored_versions.select(
        "vendcost_key", "version_no", "valid_from", "valid_to", "vendcost_pack_cost"
    )


def upsert_by_row_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vendor cost extracts into one table in arrival order. Stale rows never overwrite newer versions."""
    inputs = Inputs(spark, data_dir)
    costs = inputs.table("vendor_costs")
    merged_table = history.MergedExtracts(costs, f"{inputs.lake.tables}/vendor_costs")
    for extract_date in extracts.list_dates_by_arrival(costs):
        merged_table.merge(extracts.get_extract(costs, extract_date))
    output_names = (
        "vendcost_key",
        "vendcost_venditem_key",
        "vendcost_effdate",
        "vendcost_pack_cost",
        "ts",
    )
    target_columns = [
        column
        for column in inputs.specs["vendor_costs"].target
        if column.name in output_names
    ]
    return conform_to_schema(
        merged_table.read(),
        [*target_columns, ("last_seen", "string"), ("deleted", "boolean")],
    )


def item_group_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the merchandise hierarchy to each group's root, depth and path, flagging orphans and cycles."""
    return retail.flatten_group_hierarchy(Inputs(spark, data_dir).table("item_groups"))


def vendor_item_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each vendor item to its final replacement, following chains of any length."""
    return retail.resolve_replacement_chains(
        Inputs(spark, data_dir).table("vendor_items")
    )


def site_costs_in_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pack and unit cost for each site and vendor item as of the run timestamp."""
    inputs = Inputs(spark, data_dir)
    tables = (
        inputs.table(name)
        for name in ("vendor_costs", "vendor_costzonesites", "vendor_items")
    )
    return retail.get_effective_costs(*tables, RUN.clock)


def paperwork_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's year-to-date business days with missing or duplicate paperwork."""
    batches = Inputs(spark, data_dir).table("paperwork_batches")
    return retail.find_paperwork_gaps(
        batches, date(RUN.clock.year, 1, 1), RUN.clock.date()
    )
