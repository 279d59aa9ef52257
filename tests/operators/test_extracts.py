from datetime import datetime

import pytest

from feedwharf.operators import extracts
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.executed import executed_plans

SCHEMA = "key string, name string, note string, ts string, input_file_name string, delivered_at timestamp_ntz"
EARLY = datetime(2024, 7, 2)
LATE = datetime(2024, 7, 3)


@pytest.fixture
def table(spark):
    rows = [
        ("1", "vanished", None, "09", "20240701T.csv", LATE),
        ("2", "old", None, "01", "20240702T.csv", EARLY),
        (" 02", "new", None, "02", "20240702t.csv", EARLY),
        ("3", None, "z", "01", "20240702T.csv", EARLY),
        ("3", "tie", "a", "01", "20240702T.csv", EARLY),
        ("x", "keyless", None, "01", "20240702T.csv", EARLY),
        ("4", "undated", None, "01", "20240799T.csv", EARLY),
    ]
    return create_df(spark, rows, SCHEMA)


def test_orders_extracts_by_file_date_or_arrival_time(table):
    assert extracts.list_extract_dates(table) == ["20240701", "20240702"]
    assert extracts.list_dates_by_arrival(table) == ["20240702", "20240701"]


def test_current_snapshot_deduplicates_latest_extract(table):
    assert_same_rows(
        extracts.get_current_snapshot(table).select("row_key", "name"),
        [(2, "new"), (3, "tie")],
    )


@pytest.mark.parametrize("frequent_keys", [[], [2], [1, 2, 3, 4, 5]])
@pytest.mark.parametrize("otherwise_rare", [True, False])
def test_duplicate_key_stats_do_not_affect_latest_records(
    table, frequent_keys, otherwise_rare
):
    df = extracts.with_file_date(table.union(table))
    duplicate_stats = extracts.DuplicateKeyStats(frequent_keys, otherwise_rare)
    result_df = extracts.get_latest_records(
        df, within=["ingest_ds"], repeats=duplicate_stats
    )
    assert_same_rows(result_df, extracts.get_latest_records(df, within=["ingest_ds"]))


def test_duplicate_estimation_reads_only_key_and_file_name(spark, table, tmp_path):
    table.write.parquet(str(tmp_path / "table"))
    with executed_plans(spark) as plans:
        assert (
            extracts.estimate_duplicate_keys(
                spark.read.parquet(str(tmp_path / "table"))
            ).frequent_keys
            == []
        )
    assert "ReadSchema: struct<key:string,input_file_name:string>" in plans[-1]


def test_current_snapshot_is_empty_without_dated_extracts(table):
    assert extracts.get_current_snapshot(
        table.filter(table.name == "undated")
    ).isEmpty()


def test_scan_pushes_down_extract_filter_and_prunes_columns(spark, table, tmp_path):
    table.write.parquet(str(tmp_path / "table"))
    plan = get_physical_plan(
        extracts.get_current_snapshot(
            spark.read.parquet(str(tmp_path / "table")), ["name"]
        )
    )
    assert "StringStartsWith(input_file_name,20240702)" in plan
    assert (
        "ReadSchema: struct<key:string,name:string,ts:string,input_file_name:string>"
        in plan
    )
