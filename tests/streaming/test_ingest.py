import os
from datetime import datetime
from pathlib import Path

from feedwharf.sources.parquet import read_table
from feedwharf.streaming.ingest import ArchiveStream, UpsertStream, append_staged_files
from feedwharf.streaming.replay import replay, replay_in_order
from feedwharf.streaming.runner import (
    read_archive_stream,
    read_inbox_stream,
    run_available_now,
)
from tests.support.builders import (
    TABLE_SPECS,
    configs,
    make_feed_config,
    feeds,
    create_df,
    make_raw_key,
    write_files,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_sorted_values


def simulate_crash_before_commit(checkpoint_dir: str) -> None:
    """Delete the checkpoint's last commit to simulate a crash between processing a batch and committing it."""
    last_commit = max(Path(checkpoint_dir, "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_late_archive_does_not_overwrite_newer_data(spark, lake, run, tmp_path):
    def ingest_archives(archives, watermark_ds):
        job = ArchiveStream(
            feeds(spark, make_feed_config("a b", ingest_ds=watermark_ds)),
            TABLE_SPECS,
            lake,
            run,
        )
        job.consume(
            read_archive_stream(spark, write_files(tmp_path / "raw store", archives))
        )
        return job

    ingest_archives(
        {
            make_raw_key("a b", "20240728"): make_zip(
                ("20240728Items.csv", "h\n1,newest")
            )
        },
        watermark_ds="20240725",
    )
    simulate_crash_before_commit(f"{lake.stream('archives')}/progress")
    later_archives = {
        make_raw_key("a b", "20240726"): make_zip(
            ("20240726Items.csv", "h\n2,older"), ("20240726Sites.csv", "h\n3")
        ),
        make_raw_key("a b", "20240729"): b"corrupted on purpose",
    }
    # The feed's watermark has advanced, but the stream keeps its initial watermark.
    job = ingest_archives(later_archives, watermark_ds="20240730")

    assert collect_sorted_values(job.tables.read_all("row_text"), "row_text") == [
        "1|newest",
        "3",
    ]
    assert collect_sorted_values(
        read_table(spark, lake.report("skipped_archives")), "archive_key"
    ) == [make_raw_key("a b", "20240729")]


def test_adding_or_disabling_feeds_takes_effect_on_restart(spark, lake, run, tmp_path):
    ArchiveStream(feeds(spark, make_feed_config("old")), TABLE_SPECS, lake, run)
    job = ArchiveStream(
        feeds(spark, make_feed_config("old", active=False), make_feed_config("new")),
        TABLE_SPECS,
        lake,
        run,
    )
    archives = {
        make_raw_key(source, "20240726"): make_zip(("20240726Sites.csv", "h\n1"))
        for source in ("old", "new")
    }
    job.consume(read_archive_stream(spark, write_files(tmp_path / "raw", archives)))
    assert collect_sorted_values(job.tables.read("sites"), "source") == ["new"]


def test_append_is_idempotent_on_batch_replay(spark, run, tmp_path):
    inbox, table_path, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "table", "progress")
    )
    schema = "object_key string, content string"
    for day in ("20240701", "20240702"):
        files = [
            (f"staging/a/business_date={day}/{day}{table}.csv", "h\n1\n1")
            for table in ("Sites", "Items")
        ]
        create_df(spark, files, schema).write.mode("append").parquet(inbox)
        stream = read_inbox_stream(spark, inbox, schema)
        append_staged_files(
            stream,
            configs(spark, make_feed_config("a")),
            TABLE_SPECS["sites"],
            table_path,
            checkpoint_dir,
            run,
        )
        simulate_crash_before_commit(checkpoint_dir)
    stored_df = read_table(spark, table_path).select("site_key", "business_date")
    assert_same_rows(stored_df, 2 * [(1, "2024-07-01"), (1, "2024-07-02")])


def test_ordered_replay_delivers_each_row_once_across_batches(spark, tmp_path):
    batches = []

    def collect_batches(stream):
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_sorted_values(batch_df, "at"))
        )
        run_available_now(writer, str(tmp_path))

    timestamps = [datetime(2024, 7, day) for day in range(1, 31)]
    replay_in_order(
        create_df(spark, [(ts,) for ts in reversed(timestamps)], "at timestamp_ntz"),
        collect_batches,
        "at",
    )
    assert len(batches) == 3
    assert [ts for batch in batches for ts in batch] == timestamps


def test_loads_new_archive_with_old_modification_time(spark, lake, run, tmp_path):
    job = ArchiveStream(feeds(spark, make_feed_config("a")), TABLE_SPECS, lake, run)
    for day, file_times in (("20240726", None), ("20240727", (1, 1))):
        root = write_files(
            tmp_path / "raw",
            {make_raw_key("a", day): make_zip((f"{day}Sites.csv", f"h\n{day}"))},
        )
        os.utime(Path(root, make_raw_key("a", day)), file_times)
        job.consume(read_archive_stream(spark, root))
    assert collect_sorted_values(job.tables.read("sites"), "site_key") == [20240727]


def test_upsert_table_stores_all_source_columns(spark, data_dir, tmp_path):
    batches_df = spark.read.parquet(f"{data_dir}/paperwork_batches.parquet")
    job = UpsertStream(batches_df, str(tmp_path))
    replay(batches_df, job.consume, scatter_by=["ts"], waves=1)
    stored_df = spark.read.parquet(*job.table.read().inputFiles())
    assert len(stored_df.drop("row_key").columns) == 39
