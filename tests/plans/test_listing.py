import json
from datetime import date, datetime
from pathlib import Path

import pytest

from feedwharf.errors import ConfigurationError
from feedwharf.plans import listing_checks
from feedwharf.plans.listing import (
    batch_keys,
    plan_catch_up_runs,
    new_objects,
    new_objects_after_gap,
    get_new_objects_with_exclusions,
    run_listing,
)
from feedwharf.sources.raw_store import LISTING_SCHEMA, RawFolder
from feedwharf.sources.state import RECORD_SCHEMA, StateStore
from tests.support.builders import (
    make_feed_config,
    feeds,
    create_df,
    listing,
    make_raw_key,
    make_state_record,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_sorted_values


def test_listing_filters_by_watermark_window_pattern_and_run_date(spark, run):
    expected_keys = [
        make_raw_key("a", "20240725", "120001"),
        make_raw_key("a", "20240726", "000000"),
        make_raw_key("b", "20240801"),
    ]
    skipped_keys = [
        make_raw_key("a", "20240725", "120000"),
        make_raw_key("a", "20240724", "230000"),
        make_raw_key("a", "20240727"),
        make_raw_key("a", "20240726", name="notes.txt"),
        make_raw_key("b", "20240802"),
        make_raw_key("off", "20240726"),
    ]
    feeds_df = feeds(
        spark,
        make_feed_config("a", max_days=" 2"),
        make_feed_config("b", max_days=str(2**63 - 1)),
        make_feed_config("off", active=None),
    )
    assert (
        collect_sorted_values(
            new_objects(
                listing(spark, 2 * expected_keys + skipped_keys), feeds_df, run
            ),
            "object_key",
        )
        == expected_keys
    )


def test_listing_applies_per_feed_patterns(spark, run):
    patterns = {
        "none": None,
        "empty": "",
        "named": r"(?P<file_day>\d{8})FULL",
        "other": "full",
        "invalid": "*FULL",
    }
    feeds_df = feeds(
        spark,
        *(
            make_feed_config(source, pattern=pattern)
            for source, pattern in patterns.items()
        ),
    )
    objects_df = listing(
        spark, [make_raw_key(source, "20240726") for source in patterns]
    )
    assert collect_sorted_values(new_objects(objects_df, feeds_df, run), "source") == [
        "empty",
        "named",
        "none",
    ]


@pytest.mark.parametrize(
    ("max_objects", "count"), [("0", 1), ("many", 1), ("2", 3), ("3", 3), ("4", 4)]
)
def test_max_objects_does_not_split_a_delivery(spark, run, max_objects, count):
    days = ["20240726", "20240727", "20240727", "20240728"]
    keys = [
        make_raw_key("a", day, name=f"{index}.zip") for index, day in enumerate(days)
    ]
    result_df = new_objects(
        listing(spark, keys + keys[:1]),
        feeds(spark, make_feed_config("a", max_objects=max_objects)),
        run,
    )
    assert collect_sorted_values(result_df, "object_key") == keys[:count]


def test_excluded_keys_do_not_count_toward_max_objects(spark):
    keys = [make_raw_key("a", day) for day in ("20240726", "20240804", "20240805")]
    excluded_keys = [
        None,
        keys[0].removeprefix("db/a/"),
        keys[0].removeprefix("db/a/"),
        "stale",
    ]
    feeds_df = feeds(
        spark, make_feed_config("a", max_objects="1", exclude_keys=excluded_keys)
    )
    assert collect_sorted_values(
        get_new_objects_with_exclusions(listing(spark, keys), feeds_df), "object_key"
    ) == [keys[1]]


def test_gap_stalls_feed_unless_skipped(spark, run):
    objects_df = listing(
        spark, [make_raw_key("a", day) for day in ("20240729", "20240730", "20240731")]
    )
    feeds_df = feeds(spark, make_feed_config("a", max_days="2"))
    assert new_objects(objects_df, feeds_df, run).isEmpty()
    assert_same_rows(
        listing_checks.summarize_backlog(objects_df, feeds_df, run),
        [("a", "stalled", 3, 30, 3, "20240729")],
    )
    assert_same_rows(
        new_objects_after_gap(objects_df, feeds_df, run).select(
            "ingest_ds", "window_start", "days_skipped"
        ),
        [("20240729", "20240729", 4), ("20240730", "20240729", 4)],
    )


def test_manifest_and_summary_omit_feeds_without_new_keys(spark, run, lake, tmp_path):
    keys = [make_raw_key("a", "20240726"), make_raw_key("a", "20240727")]
    raw_store = RawFolder(
        write_files(
            tmp_path / "raw",
            {**dict.fromkeys(keys, "x"), make_raw_key("idle", "20240726"): ""},
        )
    )
    result = run_listing(
        feeds(spark, make_feed_config("a"), make_feed_config("idle")),
        raw_store,
        lake,
        run,
    )
    assert_same_rows(result.summary, [("a", 2, *keys)])
    assert [
        json.loads(path.read_text()) for path in Path(lake.manifests).rglob("*.json")
    ] == [{"keys": keys}]


def test_catch_up_stops_at_first_empty_run(spark, run, lake):
    ingest_times = [
        ("20240726", "01"),
        ("20240726", "02"),
        ("20240726", "03"),
        ("20240727", "01"),
        ("20240731", "01"),
    ]
    keys = [make_raw_key("a", day, f"{hour}0000") for day, hour in ingest_times]
    state = StateStore(spark, lake.state)
    feeds_df = feeds(spark, make_feed_config("a", max_days="2", max_objects="2"))
    planned_df = plan_catch_up_runs(listing(spark, keys), feeds_df, state, lake, run)
    assert_same_rows(planned_df.select("object_key", "run_no"), zip(keys, [1, 1, 2, 2]))
    assert_same_rows(
        state.records().select("ingest_ds", "ingest_ts"), [("20240727", "010000")]
    )


def test_batch_keys_deduplicates_sorts_and_validates_batch_size(spark):
    objects_df = listing(spark, ["é", "b", "B", "a", "b", "c"])
    expected = [
        ("B", "batch_1", 1),
        ("a", "batch_1", 2),
        ("b", "batch_2", 1),
        ("c", "batch_2", 2),
        ("é", "batch_3", 1),
    ]
    assert_same_rows(batch_keys(objects_df, 2), expected)
    with pytest.raises(ConfigurationError):
        batch_keys(objects_df, 0)


def test_delivery_gaps_include_date_range_boundaries(spark):
    objects_df = listing(
        spark,
        [
            make_raw_key("a", "20240703"),
            make_raw_key("a", "20240704", name="notes.txt"),
        ],
    )
    gaps_df = listing_checks.find_delivery_gaps(
        objects_df,
        feeds(spark, make_feed_config("a"), make_feed_config("b")),
        date(2024, 7, 1),
        date(2024, 7, 4),
    )
    expected = [
        ("a", "20240701", "20240702", 2),
        ("a", "20240704", "20240704", 1),
        ("b", "20240701", "20240704", 4),
    ]
    assert_same_rows(gaps_df, expected)


def test_late_arrivals_use_watermark_as_of_arrival_time(spark):
    records = [
        make_state_record("a", 1, "20240727100000", ingest_ds="20240727"),
        make_state_record("a", 2, "20240727120000", ingest_ds="20240720"),
    ]
    arrivals = [
        (
            make_raw_key("a", "20240726", name=f"{hour}.zip"),
            1,
            datetime(2024, 7, 27, hour),
        )
        for hour in (9, 10, 12)
    ]
    late_df = listing_checks.find_late_arrivals(
        create_df(spark, 2 * arrivals, LISTING_SCHEMA),
        feeds(spark, make_feed_config("a")),
        create_df(spark, records, RECORD_SCHEMA),
    )
    assert_same_rows(
        late_df.select("object_key", "mark_ds"), [(arrivals[1][0], "20240727")]
    )
