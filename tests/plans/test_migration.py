"""Tests for schema migration of stored tables. All test data is synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from feedwharf.plans.load import load_files
from feedwharf.plans.migration import migrate_tables
from feedwharf.sources.specs import parse_specs
from feedwharf.sources.staging import StagedTable
from feedwharf.sources.target_tables import TargetTables
from tests.support.builders import (
    TABLE_SPECS,
    TABLE_CONFIGS,
    configs,
    list_parquet_files,
    create_df,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_sorted_values

NEW_ITEMS_CONFIG = {
    **TABLE_CONFIGS[0],
    "source_schema": ["Item_Key", "Item_Name", "Unit"],
    "target_schema": [
        ["item_name", "bigint"],
        ["unit", "string"],
        ["item_key", "boolean"],
    ],
}


def load(tables, source, content, run):
    files = [
        (f"staging/{source}/business_date=20240701/20240701{table}.csv", content)
        for table in ("Items", "Sites")
    ]
    files_df = create_df(tables.spark, files, "object_key string, content string")
    load_files(
        files_df.select("object_key"),
        StagedTable(files_df),
        configs(tables.spark),
        tables,
        run,
    )


@pytest.fixture
def tables(spark, lake, run, database):
    """Load and register tables with the old schemas, then return them with the new specs."""
    old_tables = TargetTables(spark, lake.tables, TABLE_SPECS)
    load(old_tables, "007", "h\n1| 042\n5|x\n|", run)
    old_tables.register(database)
    return replace(old_tables, specs=parse_specs([NEW_ITEMS_CONFIG, TABLE_CONFIGS[1]]))


def test_migrates_mixed_schema_partitions_to_new_schema(
    spark, tables, lake, run, database
):
    load(tables, "later", "h\n0|9|kg", run)
    site_files = list_parquet_files(tables.path("sites"))
    type_changes = [
        ("item_name", "string", "bigint", 1),
        ("item_key", "bigint", "boolean", 1),
    ]
    expected_changes = [*type_changes, ("unit", None, "string", None)]
    assert_same_rows(
        migrate_tables(tables, database, lake, run).drop("table_name"), expected_changes
    )

    items_df = spark.table(f"{database}.items")
    migrated_rows = [
        (42, None, True, "007"),
        (None, None, None, "007"),
        (None, None, None, "007"),
    ]
    assert_same_rows(
        items_df.select(*items_df.columns[:3], "source"),
        [*migrated_rows, (9, "kg", False, "later")],
    )
    assert len(list_parquet_files(tables.path("items"))) == 2
    assert list_parquet_files(tables.path("sites")) == site_files

    files_before = list_parquet_files(tables.folder)
    assert migrate_tables(tables, database, lake, run).isEmpty()
    assert list_parquet_files(tables.folder) == files_before
    load(tables, "007", "h\n1|3|l", run)
    tables.register(database)
    assert collect_sorted_values(spark.table(f"{database}.items"), "unit") == [
        "kg",
        "l",
    ]


def test_interrupted_migration_preserves_old_table_and_can_be_retried(
    spark, tables, lake, run, database
):
    # Simulate partial output from a write interrupted during commit.
    write_files(
        Path(tables.folder), {"items.v1/source=007/part-0.parquet": "half a file"}
    )
    assert tables.path("items") == f"{tables.folder}/items"
    assert spark.table(f"{database}.items").count() == 3

    migrate_tables(tables, database, lake, run)
    assert tables.path("items") == f"{tables.folder}/items.v2"
    assert spark.table(f"{database}.items").filter("item_key").count() == 1
