"""End-to-end tests that run a deployment's jobs through the CLI."""

import json
import uuid

import pytest

from feedwharf.cli import FEEDS_FAILED, JOB_FAILED, SUCCEEDED, main
from tests.support.builders import (
    TABLE_CONFIGS,
    make_feed_config,
    make_raw_key,
    write_files,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_sorted_values

DELIVERIES = {
    make_raw_key("a", "20240726"): make_zip(
        ("20240726Items.csv", "h\n1,one\n2,two"), ("20240726Sites.csv", "h\n7")
    ),
    make_raw_key("a", "20240728"): make_zip(("20240728Items.csv", "h\n3,three")),
    make_raw_key("damaged", "20240726"): b"corrupted on purpose",
    make_raw_key("stalled", "20240731"): make_zip(("20240731Sites.csv", "h\n8")),
}


@pytest.fixture
def deployment(tmp_path, lake, database):
    config = {
        "raw": write_files(tmp_path / "raw", DELIVERIES),
        "lake": lake.root,
        "database": database,
        "feeds": [
            make_feed_config("a"),
            make_feed_config("damaged"),
            make_feed_config("stalled", max_days=2),
        ],
        "tables": TABLE_CONFIGS,
    }
    write_files(tmp_path, {"deployment.json": json.dumps(config)})
    return str(tmp_path / "deployment.json")


@pytest.fixture
def job(spark, deployment, tmp_path):
    """Return a helper that runs a job, checks its exit code and returns its output DataFrame."""

    def run_job(name, *options, status=SUCCEEDED):
        output_path = str(tmp_path / uuid.uuid4().hex)
        run_args = ["--run-id", "run-1", "--clock", "2024-08-01T17:30+02:00"]
        assert (
            main(
                [name, deployment, *options, *run_args, "--output", output_path], spark
            )
            == status
        )
        return spark.read.parquet(output_path)

    return run_job


def test_daily_run_updates_backlog_and_freshness_reports(job):
    assert collect_sorted_values(job("backlog"), "status") == [
        "behind",
        "behind",
        "stalled",
    ]
    status_df = job("daily", "--skip-gaps", status=FEEDS_FAILED).select(
        "source", "status"
    )
    assert_same_rows(
        status_df, [("a", "succeeded"), ("damaged", "failed"), ("stalled", "succeeded")]
    )
    assert collect_sorted_values(job("backlog"), "status") == [
        "behind",
        "up_to_date",
        "up_to_date",
    ]
    assert_same_rows(
        job("freshness").filter("source = 'a'"),
        [
            ("items", "a", "20240728", "153000", 4, 0),
            ("sites", "a", "20240726", "153000", 6, 2),
        ],
    )


def test_stepwise_run_commits_only_unpacked_and_loaded_feeds(job):
    assert collect_sorted_values(job("list"), "source") == ["a", "damaged"]
    assert job("unpack").count() == 3
    assert collect_sorted_values(job("headers"), "status") == [
        "fewer_columns",
        "fewer_columns",
        "renamed",
    ]
    assert collect_sorted_values(job("casts"), "record_count") == [1, 3]
    assert collect_sorted_values(job("publish"), "status") == 3 * ["bad_header"]
    assert job("commit").filter("moved").isEmpty()
    assert collect_sorted_values(job("load"), "status") == [
        "loaded",
        "loaded",
        "superseded",
    ]
    assert_same_rows(job("register"), [("items", "a", 9, 1), ("sites", "a", 8, 1)])
    assert_same_rows(
        job("commit").filter("moved").select("source", "new_ds"), [("a", "20240728")]
    )


def test_rewinds_watermarks_to_objects_missing_from_manifests(job):
    job("list")
    job("set", "stalled", "ingest_ds=20240801")
    assert_same_rows(
        job("runs").select("source", "status"),
        [("a", "uncommitted"), ("damaged", "uncommitted")],
    )
    rewound_df = job("rewind").filter("moved").select("source", "new_ds", "new_ts")
    assert_same_rows(rewound_df, [("stalled", "20240731", "079999")])


def test_set_updates_feed_settings_and_rejects_invalid_input(spark, deployment, job):
    updated_df = job("set", "a", "active=false", "ingest_ds=20240701", "pattern=a=b")
    assert_same_rows(
        updated_df, [("a", False, "a=b", "20240701", "120000", "10", "100")]
    )
    for invalid_args in (
        ["a", "ingest_ds=20240231"],
        ["a", "colour=red"],
        ["nobody", "active=true"],
    ):
        assert main(["set", deployment, *invalid_args], spark) == JOB_FAILED


def test_history_jobs_process_all_stored_archives(job):
    assert collect_sorted_values(job("audit"), "status") == [
        "ok",
        "ok",
        "ok",
        "unreadable",
    ]
    assert collect_sorted_values(job("unusual").filter("hold"), "source") == ["damaged"]
    assert collect_sorted_values(job("backfill"), "business_date") == [
        "2024-07-26",
        "2024-07-26",
        "2024-07-28",
        "2024-07-31",
    ]
    assert collect_sorted_values(
        job("restore", "--table", "Items", "--as-of", "2999-01-01"), "item_name"
    ) == ["three"]


def test_stream_loads_tables_without_daily_run(spark, job, database):
    loaded_df = job("stream").select("table_name", "source")
    assert_same_rows(loaded_df, [("items", "a"), ("sites", "a"), ("sites", "stalled")])
    assert collect_sorted_values(spark.table(f"{database}.sites"), "site_key") == [7, 8]


def test_unblock_adds_corrupt_archive_to_exclude_list(job):
    assert collect_sorted_values(job("unblock"), "bad_keys") == [0, 0, 1]
    assert collect_sorted_values(job("list"), "source") == ["damaged"]
    assert job("list", "--exclude").isEmpty()
    assert job("migrate").isEmpty()


def test_query_prints_result(spark, data_dir, capsys):
    assert (
        main(["query", "route_staged_files", data_dir, "--show", "2"], spark)
        == SUCCEEDED
    )
    assert "target_path" in capsys.readouterr().out


def test_invalid_arguments_are_reported_on_stderr(spark, deployment, capsys):
    assert main(["daily", f"{deployment}.gone"], spark) == JOB_FAILED
    assert (
        main(["commit", deployment, "--run-id", "run-1", "--test"], spark) == JOB_FAILED
    )
    assert main(["daily", deployment, "--run-id", "../up"], spark) == JOB_FAILED
    with pytest.raises(SystemExit):
        main(["load", deployment], spark)
    stderr = capsys.readouterr().err
    assert all(
        text in stderr
        for text in ("deployment file", "does not move marks", "'../up'", "--run-id")
    )
