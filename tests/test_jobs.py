"""Check that a stepwise run produces the same final state as the daily job. All data is synthetic."""

from feedwharf.deployment import Deployment
from feedwharf.jobs import Jobs
from feedwharf.plans.feeds import resolve_feeds
from feedwharf.sources.parquet import read_table
from feedwharf.sources.state import StateStore
from tests.support.builders import (
    TABLE_CONFIGS,
    make_feed_config,
    make_raw_key,
    write_files,
    make_zip,
)
from tests.support.compare import assert_same_rows

DELIVERIES = {
    make_raw_key("empty resend", "20240726"): make_zip(
        ("20240726Sites.csv", "h\n1\n2")
    ),
    make_raw_key("empty resend", "20240726", "090000"): make_zip(
        ("20240726Sites.csv", "h\n")
    ),
    make_raw_key("older file", "20240727"): make_zip(("20240727Sites.csv", "h\n3")),
    make_raw_key("older file", "20240728", name="20240720FULL.zip"): make_zip(
        ("20240720Sites.csv", "h\n4")
    ),
    make_raw_key("damaged", "20240726"): make_zip(("20240726Sites.csv", "h\n5")),
    make_raw_key("damaged", "20240727"): b"corrupted on purpose",
}
ROWS = [
    ("sites", "empty resend", "1"),
    ("sites", "empty resend", "2"),
    ("sites", "older file", "4"),
]
EXPECTED_WATERMARKS = [
    ("empty resend", "20240726", "090000"),
    ("older file", "20240728", "080000"),
    ("damaged", "20240725", "120000"),
]


def test_daily_and_stepwise_runs_produce_same_tables_and_watermarks(
    spark, tmp_path, database, run
):
    base_config = {
        "raw": write_files(tmp_path / "raw", DELIVERIES),
        "feeds": [make_feed_config(row[0]) for row in EXPECTED_WATERMARKS],
    }
    for mode, steps in {
        "whole": ["daily"],
        "steps": ["list", "unpack", "load", "commit"],
    }.items():
        config = {
            **base_config,
            "tables": TABLE_CONFIGS,
            "lake": str(tmp_path / mode),
            "database": f"{database}_{mode}",
        }
        jobs = Jobs(spark, Deployment.from_document(config), run)
        for step in steps:
            getattr(jobs, step)()
        assert_same_rows(jobs.tables.read_all("source", "row_text"), ROWS)
        feeds_df = resolve_feeds(
            jobs.deployment.feed_configs(spark),
            StateStore(spark, jobs.lake.state).records(),
        )
        assert_same_rows(
            feeds_df.select("source", "mark_ds", "mark_ts"), EXPECTED_WATERMARKS
        )

    assert read_table(spark, jobs.lake.report("skipped_archives")).count() == 1
    write_files(
        tmp_path / "raw",
        {make_raw_key("damaged", "20240727"): make_zip(("notes.txt", "repaired"))},
    )
    jobs.unpack()
    assert read_table(spark, jobs.lake.report("skipped_archives")).isEmpty()
