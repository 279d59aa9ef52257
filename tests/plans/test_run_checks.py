import json

from feedwharf.plans.run_checks import find_manifest_discrepancies, run_history
from tests.support.builders import (
    make_feed_config,
    feeds,
    create_df,
    listing,
    make_raw_key,
    make_state_record,
)
from tests.support.compare import assert_same_rows

FIRST, SECOND, THIRD, AHEAD = (
    make_raw_key("a", day) for day in ("20240726", "20240727", "20240728", "20240730")
)


def manifests(spark, keys_by_manifest: dict):
    rows = [
        (manifest_key, json.dumps({"keys": keys}))
        for manifest_key, keys in keys_by_manifest.items()
    ]
    return create_df(spark, rows, "manifest_key string, body string")


def create_feed_with_advanced_watermark(spark):
    return feeds(
        spark,
        make_feed_config("a"),
        records=[make_state_record("a", 1, "20240729000000", ingest_ds="20240728")],
    )


def test_manifest_discrepancies_include_duplicate_unlisted_and_missing_keys(spark):
    keys_by_manifest = {
        "a/s3_listings/1.json": [FIRST, FIRST, SECOND],
        "a/s3_listings/2.json": [SECOND, "db/a/gone"],
    }
    objects_df = listing(spark, [FIRST, SECOND, THIRD, AHEAD])
    discrepancies_df = find_manifest_discrepancies(
        objects_df,
        create_feed_with_advanced_watermark(spark),
        manifests(spark, keys_by_manifest),
    ).drop("source")
    assert_same_rows(
        discrepancies_df,
        [(SECOND, "repeated", 2), (THIRD, "never_listed", 0), ("db/a/gone", "gone", 1)],
    )


def test_run_history_reports_status_per_run(spark):
    keys_by_manifest = {
        "a/s3_listings/done.json": [SECOND],
        "a/s3_listings/done.1.json": [FIRST, "zz malformed"],
        "a/unzip_file/done.json": ["staged"],
        "a/s3_listings/stopped.json": [AHEAD],
        "a/s3_listings/idle.json": [],
        "a/s3_listings/broken.json": None,
        "nobody/s3_listings/done.json": [FIRST],
    }
    assert_same_rows(
        run_history(
            manifests(spark, keys_by_manifest),
            create_feed_with_advanced_watermark(spark),
        ).drop("source"),
        [
            ("done", "committed", 3, 1, SECOND),
            ("stopped", "uncommitted", 1, 0, AHEAD),
            ("idle", "nothing_listed", 0, 0, None),
            ("broken", "broken_manifest", 0, 0, None),
        ],
    )
