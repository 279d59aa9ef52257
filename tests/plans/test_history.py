import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedwharf.errors import TableWriteError
from feedwharf.operators.extracts import get_extract
from feedwharf.plans import extract_checks, history
from feedwharf.plans.incremental import copy_new_partitions
from feedwharf.sources.catalog import CatalogTable, create_database
from feedwharf.sources.parquet import read_table
from feedwharf.sources.specs import TableSpec
from feedwharf.sources.state import StateStore
from tests.support.builders import list_parquet_files, create_df
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_values,
)
from tests.support.executed import rows_shuffled

SPEC = TableSpec.from_config(
    {
        "table_name": "costs",
        "source_schema": ["key", "cost", "ts"],
        "target_schema": [["key", "bigint"], ["cost", "bigint"], ["ts", "string"]],
    }
)

# Key 1 is reformatted, updated and reverted. Key 2 has a null cost and is deleted, then reinserted.
# Key 3 gets an update with an older timestamp, then is deleted.
EXTRACTS = {
    "20240701": [("1", "5", "01"), ("2", None, "01"), ("3", "7", "05")],
    "20240702": [(" 1", "+5", "02"), ("3", "6", "04"), ("x", "0", "01")],
    "20240704": [("1", "8", "03"), ("1", "9", "02"), ("2", None, "01")],
    "20240705": [("1", "5", "04"), ("2", "unfit", "02")],
}

# SQL expressions for the number of copies per row, covering no hot keys, one hot key and all keys hot.
REPEAT_EXPRESSIONS = ["1", "2", "if(key = '2', 50, 1)", "50"]


@pytest.fixture
def costs(spark):
    rows = [
        (*row, f"{day}Costs.csv", datetime(2024, 7, 6))
        for day, extract in EXTRACTS.items()
        for row in extract
    ]
    return create_df(
        spark,
        rows,
        "key string, cost string, ts string, input_file_name string, delivered_at timestamp_ntz",
    )


@pytest.fixture
def odd_costs(spark):
    # Synthetic edge cases: ties broken by the raw key or cost string, nulls, and an extract with no valid keys.
    rows = [
        ("1", "5", "01", "20240701Costs.csv"),
        ("01", "6", "01", "20240701Costs.csv"),
        ("1", "8", "01", "20240702Costs.csv"),
        ("1 ", "7", "01", "20240702Costs.csv"),
        ("2", "9", None, "20240701Costs.csv"),
        ("2", "10", None, "20240701Costs.csv"),
        ("2", None, "", "20240702Costs.csv"),
        ("2", "3", None, "20240702Costs.csv"),
        (None, "1", "01", "20240703Costs.csv"),
        ("", "1", "01", "20240703Costs.csv"),
        ("2", "", "01", "20240704Costs.csv"),
        ("3", "1", "01", "20240799Costs.csv"),
        ("3", "1", "01", None),
    ]
    return create_df(
        spark, rows, "key string, cost string, ts string, input_file_name string"
    )


def duplicate_rows(df, count_expr: str):
    return df.withColumn("copy", F.explode(F.expr(f"sequence(1, {count_expr})"))).drop(
        "copy"
    )


def create_large_extract(spark, num_rows: int, key_expr: str):
    columns = (
        f"string({key_expr}) AS key",
        "string(id) AS cost",
        "'01' AS ts",
        "'20240701Costs.csv' AS input_file_name",
    )
    return spark.range(num_rows, numPartitions=4).selectExpr(*columns)


def july_date(day: int) -> date:
    return date(2024, 7, day)


def test_change_feed(costs):
    assert_same_rows(
        history.build_change_feed(costs, SPEC).select(
            "ingest_ds", "row_key", "change", "old.cost", "new.cost"
        ),
        [
            ("20240702", 2, "delete", None, None),
            ("20240702", 3, "update", 7, 6),
            ("20240704", 1, "update", 5, 8),
            ("20240704", 2, "insert", None, None),
            ("20240704", 3, "delete", 6, None),
            ("20240705", 1, "update", 8, 5),
        ],
    )


@pytest.mark.parametrize("times", REPEAT_EXPRESSIONS)
def test_change_feed_handles_ties_nulls_and_duplicates(odd_costs, times):
    changes_df = history.build_change_feed(duplicate_rows(odd_costs, times), SPEC)
    assert_same_rows(
        changes_df.select("ingest_ds", "row_key", "change", "old.cost", "new.cost"),
        [
            ("20240702", 1, "update", 5, 7),
            ("20240702", 2, "update", 9, None),
            ("20240703", 1, "delete", 7, None),
            ("20240703", 2, "delete", None, None),
            ("20240704", 2, "insert", None, None),
        ],
    )


@pytest.mark.parametrize("kept", ["false", "key IS NULL", "key = '3'"])
def test_change_feed_is_empty_without_valid_keys_in_dated_extracts(odd_costs, kept):
    assert history.build_change_feed(odd_costs.filter(kept), SPEC).isEmpty()


def test_change_feed_uses_single_shuffle_that_omits_canonical_key_strings(spark):
    plan = get_physical_plan(
        history.build_change_feed(create_large_extract(spark, 100, "id"), SPEC)
    )
    before_shuffle, _ = plan.split(") Exchange")
    assert re.search(
        r"= cast\(row_key#\w+ as string\)\)+ null else key#", before_shuffle
    )


def test_version_history(costs):
    assert_same_rows(
        history.build_version_history(costs, SPEC),
        [
            (1, 1, july_date(1), july_date(4), 5),
            (1, 2, july_date(4), july_date(5), 8),
            (1, 3, july_date(5), None, 5),
            (2, 1, july_date(1), july_date(2), None),
            (2, 2, july_date(4), None, None),
            (3, 1, july_date(1), july_date(2), 7),
            (3, 2, july_date(2), july_date(4), 6),
        ],
    )


@pytest.mark.parametrize("times", REPEAT_EXPRESSIONS)
def test_version_history_handles_ties_nulls_and_duplicates(odd_costs, times):
    assert_same_rows(
        history.build_version_history(duplicate_rows(odd_costs, times), SPEC),
        [
            (1, 1, july_date(1), july_date(2), 5),
            (1, 2, july_date(2), july_date(3), 7),
            (2, 1, july_date(1), july_date(2), 9),
            (2, 2, july_date(2), july_date(3), None),
            (2, 3, july_date(4), None, None),
        ],
    )


@pytest.mark.parametrize("kept", ["false", "key IS NULL", "key = '3'"])
def test_version_history_is_empty_without_valid_keys_in_dated_extracts(odd_costs, kept):
    assert history.build_version_history(odd_costs.filter(kept), SPEC).isEmpty()


def test_version_history_uses_single_shuffle(costs):
    assert (
        get_physical_plan(history.build_version_history(costs, SPEC)).count(
            ") Exchange"
        )
        == 1
    )


def test_hot_key_and_null_keys_do_not_cause_shuffle_skew(spark):
    df = create_large_extract(
        spark, 30_000, "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    )
    with rows_shuffled(spark) as shuffle_row_counts:
        assert history.build_version_history(df, SPEC).toArrow().num_rows == 10_001
    assert 10_001 <= sum(shuffle_row_counts) < 10_100


def test_pre_aggregates_before_shuffle_when_all_keys_have_duplicates(spark):
    df = create_large_extract(spark, 100_000, "id div 10")
    with rows_shuffled(spark) as shuffle_row_counts:
        assert collect_sorted_values(
            history.build_version_history(df, SPEC), "cost"
        ) == list(range(9, 100_000, 10))
    assert 10_000 <= sum(shuffle_row_counts) < 20_100


def test_merge_is_order_independent_and_idempotent(costs, tmp_path):
    merged_extracts = history.MergedExtracts(costs, str(tmp_path))
    for day in ("20240705", "20240702", "20240701", "20240704", "20240702"):
        merged_extracts.merge(get_extract(costs, day))
    assert_same_rows(
        merged_extracts.read().select("row_key", "cost", "last_seen", "deleted"),
        [
            (1, "5", "20240705", False),
            (2, "unfit", "20240705", False),
            (3, "7", "20240702", True),
        ],
    )
    assert collect_sorted_values(merged_extracts.keyless(), "key") == ["x"]


def test_append_is_idempotent_per_run(spark, costs, run, tmp_path):
    path = str(tmp_path / "history")
    other_run = replace(run, run_id="run-2")
    df = history.conform_extracts(get_extract(costs, "20240705"), SPEC, "a", run)
    assert history.append_once(df, path, ["source"], run)
    assert not history.append_once(df, path, ["source"], run)
    assert history.append_once(
        df.withColumn("job_id", F.lit("run-2")), path, ["source"], other_run
    )
    assert collect_sorted_values(read_table(spark, path), "job_id") == [
        "run-1",
        "run-1",
        "run-2",
        "run-2",
    ]
    with pytest.raises(TableWriteError, match="holds 2 rows of run-1, which now has 4"):
        history.append_once(df.union(df), path, ["source"], run)


def test_key_growth_reuses_summaries_of_deleted_extracts(costs, tmp_path):
    extract_checks.estimate_key_growth(
        costs.filter(F.col("input_file_name") < "20240703"), "costs", str(tmp_path)
    )
    summary_files = list_parquet_files(tmp_path)
    growth_df = extract_checks.estimate_key_growth(
        costs.filter(F.col("input_file_name") > "20240702"), "costs", str(tmp_path)
    )
    expected = [
        ("20240701", 3, 3, 3),
        ("20240702", 3, 2, 3),
        ("20240704", 3, 2, 3),
        ("20240705", 2, 2, 3),
    ]
    assert_same_rows(growth_df, expected)
    assert summary_files < list_parquet_files(tmp_path)


def test_copy_interrupted_before_watermark_commit_resumes_without_duplicates(
    spark, lake, run, database
):
    def run_copy(**options):
        window_options = {
            "consumer": "mart",
            "first_mark": "20240726",
            "window_days": 2,
        }
        copy_new_partitions(
            table, lake.folder("mart"), state, run, **window_options, **options
        )

    def interrupt_last_window(run_no):
        if run_no == 3:
            raise InterruptedError

    create_database(spark, database, lake.tables)
    table = CatalogTable(spark, database, "costs")
    state = StateStore(spark, lake.state)
    source_df = create_df(
        spark,
        [(1, "20240726"), (2, "20240728"), (3, "20240801")],
        "n int, ingest_ds string",
    )
    table.publish(source_df, f"{lake.tables}/costs", ["ingest_ds"])
    with pytest.raises(InterruptedError):
        run_copy(on_written=interrupt_last_window)
    assert collect_sorted_values(state.records(), "ingest_ds") == [
        "20240728",
        "20240730",
    ]

    run_copy()
    copied_df = read_table(spark, lake.folder("mart")).select(
        "n", "run_no", "mark_after"
    )
    assert_same_rows(copied_df, [(2, 1, "20240728"), (3, 3, "20240801")])
