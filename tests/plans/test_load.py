from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from feedwharf import Lake
from feedwharf.errors import TableWriteError
from feedwharf.operators.records import files_to_blocks
from feedwharf.plans.file_checks import load_with_quarantine
from feedwharf.plans.load import load_files, get_routed_files, verify_load
from feedwharf.session import run_concurrently
from feedwharf.sources import object_store
from feedwharf.sources.staging import StagedFolder, StagedTable
from feedwharf.sources.target_tables import TargetTables
from tests.support.builders import (
    TABLE_SPECS,
    configs,
    list_parquet_files,
    make_feed_config,
    create_df,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_sorted_values

FILE_SCHEMA = "object_key string, content string"


def staged(day: str, table: str = "Items") -> str:
    return f"staging/a/business_date={day}/{day}{table}.csv"


@pytest.fixture
def tables(spark, lake):
    return TargetTables(spark, lake.tables, TABLE_SPECS)


@pytest.mark.parametrize("form", ["folder", "table"])
def test_loads_latest_non_empty_file_into_single_parquet_file(
    spark, tables, run, tmp_path, monkeypatch, form
):
    monkeypatch.setattr(object_store, "CHUNK_BYTES", 64)
    files = {
        staged("20240701"): "h\n1,old",
        staged("20240702"): "h\n" + "".join(f"{n},new\n" for n in range(100)),
        staged("20240703"): "h\n",
        staged("20240704", "Other"): "h\n1",
    }
    staged_table = StagedTable(create_df(spark, files.items(), FILE_SCHEMA))
    staging = (
        StagedFolder(write_files(tmp_path, files)) if form == "folder" else staged_table
    )
    keys_df = create_df(
        spark, [(key,) for key in [*files, staged("20240705")]], "object_key string"
    )

    outcomes_df = load_files(
        keys_df, staging, configs(spark, make_feed_config("a")), tables, run
    )
    assert_same_rows(
        verify_load(outcomes_df, tables).select(
            "status", "record_count", "stored_rows"
        ),
        [
            ("superseded", 1, 0),
            ("loaded", 100, 100),
            ("empty", 0, 0),
            ("unrouted", None, 0),
        ],
    )
    assert collect_sorted_values(tables.read("items"), "item_key") == list(range(100))
    assert len(list_parquet_files(tables.folder)) == 1
    with pytest.raises(TableWriteError, match="101 records; 100 are stored"):
        verify_load(
            outcomes_df.withColumn("record_count", F.col("record_count") + 1), tables
        )


def test_date_partitioned_table_keeps_one_extract_per_day(spark, lake, run):
    specs = {
        **TABLE_SPECS,
        "sites": replace(
            TABLE_SPECS["sites"], partition_by=("business_date", "source")
        ),
    }
    files = [
        (staged(day, table), f"h\n{day}")
        for day in ("20240701", "20240702")
        for table in ("Items", "Sites")
    ]
    files_df = create_df(spark, files, FILE_SCHEMA)
    tables = TargetTables(spark, lake.tables, specs)
    load_files(
        files_df.select("object_key"),
        StagedTable(files_df),
        configs(spark, make_feed_config("a")),
        tables,
        run,
    )
    assert collect_sorted_values(tables.read("items"), "item_key") == [20240702]
    assert collect_sorted_values(tables.read("sites"), "site_key") == [
        20240701,
        20240702,
    ]


def test_strict_load_writes_valid_records_and_quarantines_invalid_records(
    spark, tables, lake, run
):
    files = [
        (staged("20240701"), 'h\n1,"two\nlines"\n ,blank key\n3'),
        (staged("20240702"), "h\n,no key\n4,a,b"),
    ]
    blocks_df = files_to_blocks(
        get_routed_files(
            create_df(spark, files, FILE_SCHEMA),
            configs(spark, make_feed_config("a")),
            TABLE_SPECS,
        )
    )
    quarantined_df = load_with_quarantine(blocks_df, tables, lake, run)
    assert_same_rows(
        quarantined_df.select(
            "record_no", "reason", "fields", "column_name", "raw_value"
        ),
        [
            (2, "bad_value", [" ", "blank key"], "item_key", " "),
            (3, "too_few_fields", ["3"], None, None),
            (2, "too_many_fields", ["4", "a", "b"], None, None),
        ],
    )
    assert collect_sorted_values(tables.read_all("row_text"), "row_text") == [
        "1|two\nlines",
        "|no key",
    ]


def test_record_numbers_span_large_file_and_fixed_rerun_clears_quarantine(
    spark, tables, lake, run, tmp_path
):
    lines = ["h", *(f"{n},{'x' * 100}" for n in range(30_000))]
    routed_df = get_routed_files(
        create_df(spark, [(staged("20240701"),)], "object_key string"),
        configs(spark, make_feed_config("a")),
        TABLE_SPECS,
    )
    for last_line, bad_record_numbers in (("short", [30_001]), ("7,repaired", [])):
        staging = StagedFolder(
            write_files(tmp_path, {staged("20240701"): "\n".join([*lines, last_line])})
        )
        assert (
            collect_sorted_values(
                load_with_quarantine(staging.blocks(routed_df), tables, lake, run),
                "record_no",
            )
            == bad_record_numbers
        )


def test_load_overwrites_only_partitions_present_in_file(spark, lake, run, database):
    partition_columns = {"items": ("item_name",), "sites": ()}
    specs = {
        name: replace(spec, partition_by=partition_columns[name])
        for name, spec in TABLE_SPECS.items()
    }
    tables = TargetTables(spark, lake.tables, specs)

    def load_and_register(files):
        files_df = create_df(spark, files.items(), FILE_SCHEMA)
        load_files(
            files_df.select("object_key"),
            StagedTable(files_df),
            configs(spark, make_feed_config("a")),
            tables,
            run,
        )
        tables.register(database)

    load_and_register(
        {
            staged("20240701"): "h\n1,007\n2, x \n3,\n3,",
            staged("20240701", "Sites"): "h\n1",
        }
    )
    unchanged_files = {
        name for name in list_parquet_files(tables.folder) if "item_name=007" in name
    }
    site_files = {
        staged("20240702", "Sites"): "h\n2",
        staged("20240703", "Sites"): "h\n3\n3",
    }
    load_and_register(
        {
            staged("20240702"): "h\n4, x \n5,",
            staged("20240703"): "h\n6,\n7,7",
            **site_files,
        }
    )

    items_df = spark.table(f"{database}.items").select("item_key", "item_name")
    assert_same_rows(items_df, [(1, "007"), (4, " x "), (6, None), (7, "7")])
    assert len(unchanged_files) == 1 and unchanged_files < list_parquet_files(
        tables.folder
    )
    assert collect_sorted_values(spark.table(f"{database}.sites"), "site_key") == [3, 3]
    assert collect_sorted_values(tables.read("sites"), "site_key") == [3, 3]


def test_concurrent_quarantine_and_table_writes_do_not_conflict(spark, tmp_path, run):
    files = [
        (
            f"staging/source {index % 5}/business_date={index}/20240701{table}.csv",
            "h\n1\n2|two",
        )
        for index in range(40)
        for table in ("Items", "Sites")
    ]

    def load_and_count(attempt: int) -> tuple[int, int]:
        session = spark.newSession()
        lake = Lake(str(tmp_path / str(attempt)))
        tables = TargetTables(session, lake.tables, TABLE_SPECS)
        blocks_df = files_to_blocks(
            get_routed_files(
                create_df(session, files, FILE_SCHEMA), configs(session), TABLE_SPECS
            )
        )
        return (
            load_with_quarantine(blocks_df, tables, lake, run).count(),
            tables.read_all().count(),
        )

    assert run_concurrently(spark, load_and_count, range(6)) == 6 * [(80, 80)]


def test_unwritten_tables_are_empty(tables):
    assert tables.totals("source").isEmpty()
    assert tables.read("items").isEmpty()
