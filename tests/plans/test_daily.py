"""Integration tests for the daily pipeline on the local filesystem."""

import json
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext

from feedwharf.plans.daily import (
    reconcile_report_with_lake,
    run_daily,
    run_daily_skipping_bad_archives,
)
from feedwharf.plans.feeds import resolve_feeds
from feedwharf.plans.marks import rewind_watermarks
from feedwharf.sources.object_store import UNFINISHED, ObjectStore
from feedwharf.sources.parquet import read_table
from feedwharf.sources.raw_store import RawFolder
from feedwharf.sources.reader_options import READER_OPTIONS_SCHEMA
from feedwharf.sources.state import StateStore
from feedwharf.sources.target_tables import TargetTables
from tests.support.builders import (
    TABLE_SPECS,
    configs,
    list_parquet_files,
    make_feed_config,
    create_df,
    make_raw_key,
    make_zip_with_bad_checksum,
    write_files,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.executed import executed_plans

DELIVERIES = {
    make_raw_key("a", "20240726"): make_zip(
        ("20240726Items.csv", "h\n1,one\n2,two"), ("20240726Sites.csv", "h\n7")
    ),
    make_raw_key("b", "20240726"): make_zip(
        ("20240726Items.csv", "h\n3,three"), ("readme.txt", "made up")
    ),
}
EXPECTED_ROWS = [
    ("items", "a", "1|one"),
    ("items", "a", "2|two"),
    ("items", "b", "3|three"),
    ("sites", "a", "7"),
]


class Installation:
    def __init__(self, spark, raw: Path, lake, database):
        self.spark = spark
        self.raw = raw
        self.lake = lake
        self.database = database
        self.configs = configs(spark, make_feed_config("a"), make_feed_config("b"))

    def run(self, run, test_mode=False, **options):
        lake = replace(self.lake, test_mode=test_mode)
        return run_daily(
            self.configs,
            TABLE_SPECS,
            RawFolder(str(self.raw)),
            lake,
            self.database,
            run,
            **options,
        )

    def rows(self, area="tables"):
        return TargetTables(self.spark, self.lake.folder(area), TABLE_SPECS).read_all(
            "source", "row_text"
        )

    def marks(self) -> dict:
        state_df = StateStore(self.spark, self.lake.state).records()
        return dict(
            collect_rows(
                resolve_feeds(self.configs, state_df).select("source", "mark_ds")
            )
        )


@pytest.fixture
def site(spark, tmp_path, lake, database):
    write_files(tmp_path / "raw", DELIVERIES)
    return Installation(spark, tmp_path / "raw", lake, database)


def test_initial_load_incremental_load_and_no_data_run(spark, site, lake, run):
    report_df = site.run(run)
    outcomes_df = report_df.select("source", "status", "tables_loaded", "rows_loaded")
    assert_same_rows(outcomes_df, [("a", "succeeded", 2, 3), ("b", "succeeded", 1, 1)])
    assert_same_rows(site.rows(), EXPECTED_ROWS)
    staged_keys = json.loads(
        Path(lake.manifests, "b/unzip_file/run-1.json").read_text()
    )["keys"]
    assert [Path(lake.root, key).read_text() for key in staged_keys] == [
        "h\n3,three",
        "made up",
    ]

    unchanged_files = {
        name
        for name in list_parquet_files(lake.tables)
        if not name.startswith("items/source=a")
    }
    new_deliveries = {
        make_raw_key("a", "20240727"): make_zip(
            ("20240727Items.csv", "h\n9,nine"), ("20240727Sites.csv", "h\n")
        ),
        make_raw_key("b", "20240728"): make_zip(("20240728Sites.csv", "h\n8")),
    }
    write_files(site.raw, new_deliveries)
    site.run(replace(run, run_id="run-2"))
    assert_same_rows(
        site.rows(), [("items", "a", "9|nine"), *EXPECTED_ROWS[2:], ("sites", "b", "8")]
    )
    assert unchanged_files < list_parquet_files(lake.tables)
    assert collect_sorted_values(spark.table(f"{site.database}.sites"), "site_key") == [
        7,
        8,
    ]
    assert collect_sorted_values(spark.table(f"{site.database}.items"), "item_key") == [
        3,
        9,
    ]

    files_before = list_parquet_files(lake.tables)
    assert collect_sorted_values(site.run(replace(run, run_id="run-3")), "status") == [
        "no_data",
        "no_data",
    ]
    assert list_parquet_files(lake.tables) == files_before
    assert site.marks() == {"a": "20240727", "b": "20240728"}


def test_corrupt_archive_fails_only_its_feed(site, lake, run):
    write_files(
        site.raw,
        {
            make_raw_key("a", "20240727"): make_zip_with_bad_checksum(
                "20240727Items.csv"
            )
        },
    )
    failed_feeds = site.run(run).filter("status = 'failed'").collect()
    assert [row.source for row in failed_feeds] == ["a"]
    assert failed_feeds[0].reason.startswith(
        f"{make_raw_key('a', '20240727')} is unreadable"
    )
    assert_same_rows(site.rows(), [("items", "b", "3|three")])
    assert not Path(lake.root, "staging/a").exists()
    assert site.marks() == {"a": "20240725", "b": "20240726"}


def test_table_write_error_fails_only_feeds_loading_that_table(site, lake, run):
    write_files(
        Path(lake.tables), {"sites": "a file where the table's folder should be"}
    )
    report_df = site.run(run).select("source", "status", "reason")
    assert_same_rows(
        report_df,
        [("a", "failed", "sites could not be written"), ("b", "succeeded", None)],
    )
    assert site.marks() == {"a": "20240725", "b": "20240726"}


def test_interrupted_run_keeps_watermarks_and_restart_advances_each_once(
    spark, site, lake, run
):
    def interrupt(table):
        raise InterruptedError(table)

    with pytest.raises(InterruptedError):
        site.run(run, on_table_written=interrupt)
    assert list_parquet_files(lake.tables)
    assert site.marks() == {"a": "20240725", "b": "20240725"}

    site.run(run)
    assert_same_rows(site.rows(), EXPECTED_ROWS)
    assert (
        collect_sorted_values(
            StateStore(spark, lake.state).records(), "ingest_ds"
        ).count("20240726")
        == 2
    )


def test_task_retries_after_partial_writes_are_idempotent(site, lake, run, monkeypatch):
    original_create = ObjectStore.create

    @contextmanager
    def fail_first_attempt(store, key):
        with original_create(store, key) as stream:
            if TaskContext.get().attemptNumber() == 0:
                stream.write(b"half")
                raise ConnectionError("lost on purpose")
            yield stream

    monkeypatch.setattr(ObjectStore, "create", fail_first_attempt)
    site.run(run)
    assert list(Path(lake.root).rglob(f"{UNFINISHED}*"))
    assert_same_rows(site.rows(), EXPECTED_ROWS)
    assert json.loads(Path(lake.manifests, "a/s3_listings/run-1.json").read_text()) == {
        "keys": list(DELIVERIES)[:1]
    }


def test_test_mode_does_not_modify_production_data(spark, site, lake, run):
    site.run(run, test_mode=True)
    assert_same_rows(site.rows("tables_tmp"), EXPECTED_ROWS)
    assert all(path.name.endswith("_tmp") for path in Path(lake.root).iterdir())
    assert not spark.catalog.databaseExists(site.database)


def test_reconciled_report_reflects_missing_data_files(site, lake, run):
    report_df = site.run(run)
    for file in Path(lake.tables, "items/source=a").glob("*.parquet"):
        file.unlink()
    reconciled_df = reconcile_report_with_lake(
        report_df, site.configs, TABLE_SPECS, lake
    ).select("source", "tables_loaded", "rows_loaded", "mark_ds")
    assert_same_rows(reconciled_df, [("a", 1, 1, "20240726"), ("b", 1, 1, "20240726")])


def test_rewind_backfills_missed_object_without_overwriting_newer_partitions(
    spark, site, lake, run
):
    site.configs = configs(
        spark,
        make_feed_config(
            "a", ingest_ds="20240726", ingest_ts="000000", max_days="1", max_objects="1"
        ),
    )
    site.run(run)
    missed_archive = make_zip(
        ("20240720Items.csv", "h\n5,older"), ("20240720notes.txt", "made up")
    )
    write_files(site.raw, {make_raw_key("a", "20240720", "000000"): missed_archive})
    state = StateStore(spark, lake.state)
    timestamps_df = create_df(
        spark,
        [("a", "20240720", "000000")],
        "source string, ingest_ds string, ingest_ts string",
    )
    rewind_watermarks(
        resolve_feeds(site.configs, state.records()), timestamps_df, state, run
    )

    assert_same_rows(
        site.run(replace(run, run_id="run-2")).select("num_keys", "mark_ds"),
        [(2, "20240726")],
    )
    assert Path(
        lake.root, "staging/a/business_date=20240720/20240720notes.txt"
    ).exists()
    assert_same_rows(site.rows(), [row for row in EXPECTED_ROWS if row[1] == "a"])
    assert_same_rows(
        resolve_feeds(site.configs, state.records()).select(
            "day_limit", "object_limit"
        ),
        [(1, 1)],
    )


def test_permanently_excludes_bad_archives_and_retries_only_affected_feeds(
    spark, site, lake, run
):
    configured_exclude_key = make_raw_key("a", "20240725", "130000").removeprefix(
        "db/a/"
    )
    site.configs = configs(
        spark,
        make_feed_config(
            "a", max_objects="1", exclude_keys=[configured_exclude_key, None]
        ),
        make_feed_config("b"),
        make_feed_config("c"),
    )
    corrupt_keys = [
        *(
            make_raw_key("a", "20240725", time)
            for time in ("130000", "140000", "150000")
        ),
        make_raw_key("c", "20240726"),
    ]
    write_files(site.raw, dict.fromkeys(corrupt_keys, b"corrupted on purpose"))

    report_df = run_daily_skipping_bad_archives(
        site.configs, TABLE_SPECS, RawFolder(str(site.raw)), lake, site.database, run
    )
    expected = [
        ("a", "succeeded", 3, 2),
        ("b", "succeeded", 1, 0),
        ("c", "no_data", 2, 1),
    ]
    assert_same_rows(
        report_df.select("source", "status", "run_count", "bad_keys"), expected
    )
    assert (
        collect_sorted_values(
            read_table(spark, lake.report("excluded_archives")), "archive_key"
        )
        == corrupt_keys[1:]
    )
    assert collect_sorted_values(spark.table(f"{site.database}.items"), "job_id") == [
        "run-1",
        "run-1-retry-2",
        "run-1-retry-2",
    ]
    assert collect_sorted_values(
        site.run(replace(run, run_id="run-2"), exclude=True), "status"
    ) == 3 * ["no_data"]


def test_applies_per_feed_reader_options(spark, site, run):
    write_files(
        site.raw,
        {
            make_raw_key("a", "20240726"): make_zip(
                ("20240726Items.csv", "NULL;é".encode("utf-16-be"))
            )
        },
    )
    options = [
        ("a", ";", "UTF-16BE", "NULL", False, None),
        ("b", None, None, None, None, True),
    ]
    report_df = site.run(
        run, reader_options=create_df(spark, options, READER_OPTIONS_SCHEMA)
    )
    assert_same_rows(site.rows(), [("items", "a", "|é")])
    assert (
        report_df.filter("source = 'b'")
        .first()
        .reason.endswith("20240726Items.csv has a bad header")
    )


def test_incremental_load_replaces_partitions_in_tasks_and_keeps_backups(
    spark, site, lake, run
):
    site.run(run)
    write_files(
        site.raw,
        {make_raw_key("a", "20240727"): make_zip(("20240727Items.csv", "h\n9,nine"))},
    )
    with executed_plans(spark) as plans:
        site.run(replace(run, run_id="run-2"))
    assert not [plan for plan in plans if f"Arguments: file:{lake.tables}/" in plan]
    assert collect_sorted_values(spark.table(f"{site.database}.items"), "item_key") == [
        3,
        9,
    ]
    (backup_dir,) = Path(f"{lake.tables}.replaced/items").iterdir()
    assert_same_rows(
        read_table(spark, str(backup_dir)).select("source", "item_key"),
        [("a", 1), ("a", 2)],
    )
