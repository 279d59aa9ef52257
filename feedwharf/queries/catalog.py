"""Queries that publish extracts as catalog tables and read them the way a downstream job would."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.errors import NoNewDataError
from feedwharf.functions.readings import parse_column
from feedwharf.operators.extracts import (
    newest_extract,
    get_first_and_last_extracts,
    with_file_date,
)
from feedwharf.operators.setops import union_all
from feedwharf.plans.incremental import copy_new_partitions
from feedwharf.queries.inputs import RUN, Inputs
from feedwharf.sources.catalog import CatalogTable, create_database
from feedwharf.sources.parquet import read_table
from feedwharf.sources.state import StateStore

ISO_DATE = "%Y-%m-%d"


def catalog_read_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read four columns from ``retail.item_groups`` and from its production copy, which holds the newer extract."""
    inputs = Inputs(spark, data_dir)
    table = CatalogTable(spark, "retail", "item_groups")
    extract_dfs = get_first_and_last_extracts(with_file_date(inputs.table(table.name)))
    for target, df in zip((table, table.in_production()), extract_dfs):
        folder = inputs.lake.folder(target.database)
        create_database(spark, target.database, folder)
        target.publish(df, f"{folder}/{target.name}", ["ingest_ds"], relocate=True)

    def read_columns(use_prod_data: bool) -> DataFrame:
        columns = [
            "itemgrp_description",
            "itemgrp_key",
            "itemgrp_target_rtl_margin_pct",
            "ts",
        ]
        df = table.read(columns, use_prod_data=use_prod_data, allow_empty=True)
        return df.select(F.lit(use_prod_data).alias("use_prod_data"), "*")

    return read_columns(False).unionByName(read_columns(True))


def catalog_read_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read vendor costs with two partition predicates. A predicate with no matches yields a ``no_new_data`` row."""
    inputs = Inputs(spark, data_dir)
    costs = with_file_date(inputs.table("vendor_costs")).withColumn(
        "cost_type", parse_column("vendcost_type", "bigint")
    )
    table = _create_catalog_table(
        inputs, "vendor_costs", costs, ["ingest_ds", "cost_type"]
    )
    columns = ["ingest_ds", "cost_type", "vendcost_key", "ts"]
    ingest_ds = F.col("ingest_ds")
    predicates = {
        "recent": (ingest_ds >= "20240731")
        | ((F.col("cost_type") == 1) & (ingest_ds == "20240726")),
        "ahead": ingest_ds > RUN.today,
    }

    def read_with_predicate(predicate_name: str) -> DataFrame:
        try:
            status, df = "data", table.read(columns, predicates[predicate_name])
        except NoNewDataError:
            null_columns = (
                F.lit(None).cast(costs.schema[name].dataType).alias(name)
                for name in columns
            )
            status, df = "no_new_data", spark.range(1, numPartitions=1).select(
                *null_columns
            )
        return df.select(
            F.lit(predicate_name).alias("request"), F.lit(status).alias("status"), "*"
        )

    return union_all(
        [read_with_predicate(predicate_name) for predicate_name in predicates]
    )


def predicate_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the latest vendor costs by effective time, using the defaults, a lookback and a multi-day window."""
    inputs = Inputs(spark, data_dir)
    effective_ts = F.date_format(
        parse_column("vendcost_effdate", "timestamp"), "yyyyMMddHHmmssSSS"
    )
    costs = with_file_date(newest_extract(inputs.table("vendor_costs"))).withColumn(
        "eff_stamp", effective_ts
    )
    table = _create_catalog_table(inputs, "vendor_costs", costs, ["ingest_ds"])
    predicate_configs = {
        "default": {},
        "back": {"value": "20240701000000000", "operator": ">=", "increment": -7},
        "window": {"value": "20240603000000000", "increment": 14},
    }
    return _read_per_config(
        table, "eff_stamp", predicate_configs, ["vendcost_key", "ts"]
    )


def predicate_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the latest paperwork by business date, using a single day, a lookback and a multi-day window."""
    inputs = Inputs(spark, data_dir)
    table = _create_catalog_table(
        inputs,
        "paperwork_batches",
        newest_extract(inputs.paperwork),
        ["bus_date"],
        rebalance=True,
    )
    base_config = {"type": "date", "format": ISO_DATE}
    predicate_configs = {
        "same": {**base_config, "value": "2024-07-04", "operator": "=", "increment": 0},
        "back": {
            **base_config,
            "value": "2024-07-31",
            "operator": ">=",
            "increment": -7,
        },
        "window": {
            **base_config,
            "value": "2024-06-28",
            "operator": "<",
            "increment": 5,
        },
    }
    return _read_per_config(
        table, "bus_date", predicate_configs, ["paperworkbatch_key", "ts"]
    )


def predicate_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the latest paperwork by month-end bounds, using the current month, a lookback and a multi-month window."""
    inputs = Inputs(spark, data_dir)
    table = _create_catalog_table(
        inputs,
        "paperwork_batches",
        newest_extract(inputs.paperwork),
        ["bus_date"],
        rebalance=True,
    )
    base_config = {"type": "month", "format": ISO_DATE}
    predicate_configs = {
        "this": {**base_config, "value": "2024-07-15", "operator": ">", "increment": 0},
        "back": {
            **base_config,
            "value": "2024-07-15",
            "operator": "<=",
            "increment": -3,
        },
        "window": {**base_config, "value": "2024-03-31", "increment": 2},
    }
    return _read_per_config(
        table, "bus_date", predicate_configs, ["paperworkbatch_key", "ts"]
    )


def predicate_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the latest paperwork by form version, using an offset bound, a range and an untyped value."""
    inputs = Inputs(spark, data_dir)
    form_version = parse_column("paperworkbatch_paperworkver_key", "bigint")
    batches = newest_extract(inputs.table("paperwork_batches")).withColumn(
        "form_version", form_version
    )
    table = _create_catalog_table(
        inputs, "paperwork_batches", batches, ["form_version"], rebalance=True
    )
    predicate_configs = {
        "back": {"type": "numeric", "value": 40, "increment": -5},
        "window": {"type": "numeric", "value": 8, "increment": 4},
        "untyped": {"type": "plain", "value": 2, "operator": "=", "increment": -1},
    }
    return _read_per_config(
        table, "form_version", predicate_configs, ["paperworkbatch_key", "ts"]
    )


def predicate_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the paperwork with one config that combines string, month and numeric predicates."""
    inputs = Inputs(spark, data_dir)
    submit_status = parse_column("paperworkbatch_submit_status", "bigint")
    batches = with_file_date(inputs.paperwork).withColumn(
        "submit_status", submit_status
    )
    table = _create_catalog_table(
        inputs, "paperwork_batches", batches, ["ingest_ds", "submit_status"]
    )
    predicate_config = {
        "ingest_ds": {
            "type": "string",
            "value": "20240731",
            "operator": ">",
            "increment": 3,
        },
        "bus_date": {
            "type": "month",
            "format": ISO_DATE,
            "value": "2024-07-15",
            "operator": ">",
            "increment": -1,
        },
        "submit_status": {
            "type": "numeric",
            "value": 3,
            "operator": "<",
            "increment": 0,
        },
    }
    return table.read(
        [*predicate_config, "paperworkbatch_key", "ts"],
        predicate_config,
        allow_empty=True,
    )


def catalog_read_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the costs of vendor items that have no replacement in the latest extract."""
    inputs = Inputs(spark, data_dir)
    venditem_key = parse_column("vendcost_venditem_key", "bigint")
    costs = with_file_date(inputs.table("vendor_costs")).withColumn(
        "venditem_key", venditem_key
    )
    table = _create_catalog_table(inputs, "vendor_costs", costs, ["ingest_ds"])
    unreplaced_item_keys = (
        newest_extract(inputs.table("vendor_items"))
        .filter(parse_column("venditem_repl_venditem_key", "bigint").isNull())
        .select(parse_column("venditem_key", "bigint").alias("venditem_key"))
    )
    columns = ["ingest_ds", "venditem_key", "vendcost_key", "vendcost_pack_cost", "ts"]
    return table.read(columns, unreplaced_item_keys, allow_empty=True)


def catalog_read_by_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reread the paperwork partitions that contain a batch with at least two errors and two warnings."""
    inputs = Inputs(spark, data_dir)
    batches = with_file_date(inputs.paperwork)
    partition_columns = ["ingest_ds", "bus_date"]
    table = _create_catalog_table(
        inputs, "paperwork_batches", batches, partition_columns, rebalance=True
    )
    errors = parse_column("paperworkbatch_errors", "bigint")
    warnings = parse_column("paperworkbatch_warnings", "bigint")
    flagged_partitions = batches.filter((errors >= 2) & (warnings >= 2)).select(
        partition_columns
    )
    return table.read(
        [*partition_columns, "paperworkbatch_key", "ts"],
        flagged_partitions,
        allow_empty=True,
    )


def incremental_partition_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy vendor costs downstream in two-day windows and return each day's run number, watermark and row count."""
    inputs = Inputs(spark, data_dir)
    table = _create_catalog_table(
        inputs,
        "vendor_costs",
        with_file_date(inputs.table("vendor_costs")),
        ["ingest_ds"],
    )
    path = inputs.lake.folder("downstream")
    state = StateStore(spark, inputs.lake.state)
    copy_new_partitions(
        table,
        path,
        state,
        RUN,
        consumer="downstream",
        first_mark="20240726",
        window_days=2,
    )
    copied_df = read_table(
        spark, path, "ingest_ds string, run_no int, mark_after string"
    )
    return copied_df.groupBy("ingest_ds", "run_no", "mark_after").agg(
        F.count("*").alias("row_count")
    )


def _create_catalog_table(
    inputs: Inputs,
    name: str,
    rows: DataFrame,
    partition_by: Sequence[str],
    rebalance: bool = False,
) -> CatalogTable:
    table = CatalogTable(inputs.spark, inputs.database, name)
    create_database(inputs.spark, table.database, inputs.lake.tables)
    table.publish(rows, f"{inputs.lake.tables}/{name}", partition_by, rebalance)
    return table


def _read_per_config(
    table: CatalogTable,
    column: str,
    predicate_configs: Mapping[str, Mapping],
    extra_columns: Sequence[str],
) -> DataFrame:
    """Read the table once per predicate config on ``column`` and union the results, tagged with ``config_name``."""

    def read_with_config(name: str) -> DataFrame:
        df = table.read(
            [column, *extra_columns],
            {column: predicate_configs[name]},
            allow_empty=True,
        )
        return df.select(F.lit(name).alias("config_name"), "*")

    return union_all([read_with_config(name) for name in predicate_configs])
