from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from feedwharf.plans.feeds import resolve_feeds
from feedwharf.plans.marks import advance_watermarks, rewind_watermarks, start_run
from feedwharf.sources.state import RECORD_SCHEMA, StateStore, get_latest_records
from tests.support.builders import (
    configs,
    list_parquet_files,
    make_feed_config,
    create_df,
    make_state_record,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_sorted_values

INGEST_TIME_SCHEMA = "source string, ingest_ds string, ingest_ts string"


@pytest.fixture
def state(spark, lake):
    return StateStore(spark, lake.state)


def test_start_run_persists_defaults_and_preserves_stored_nulls_and_other_records(
    spark, state, run
):
    records = [
        make_state_record(
            "old", 7, "20240730000000", ingest_ds="20240701", pattern=None
        ),
        make_state_record("old", 6, "20240730000000", ingest_ds="20240729"),
        make_state_record(
            "new", 8, "20240731000000", hwm_type="other", ingest_ds="20240731"
        ),
    ]
    state.restore(create_df(spark, records, RECORD_SCHEMA))
    feeds_df = start_run(
        configs(spark, make_feed_config("old"), make_feed_config("new")), state, run
    )

    assert_same_rows(
        feeds_df.select("source", "origin"), [("old", "stored"), ("new", "default")]
    )
    assert_same_rows(
        get_latest_records(state.records()).select(
            "hwm_type", "audit_timestamp", "ingest_ds", "pattern"
        ),
        [
            ("custom", "20240801153000", "20240701", None),
            ("custom", "20240801153000", "20240725", r"\.zip$"),
            ("other", "20240731000000", "20240731", r"\.zip$"),
        ],
    )
    assert len(set(collect_sorted_values(state.records(), "write_id"))) == 5


def test_corrupt_state_store_fails_run_without_falling_back_to_defaults(
    spark, state, run
):
    # Intentionally corrupt the state store.
    write_files(Path(state.path), {"part-0.parquet": "not Parquet at all"})
    with pytest.raises((PySparkException, Py4JJavaError), match="part-0.parquet"):
        start_run(configs(spark, make_feed_config("a")), state, run)
    assert list_parquet_files(state.path) == {"part-0.parquet"}


def test_advance_watermarks_is_monotonic_and_idempotent_despite_clock_skew(
    spark, state, run
):
    configs_df = configs(
        spark,
        make_feed_config("a"),
        make_feed_config("behind"),
        make_feed_config("off", active=False),
        make_feed_config("idle"),
    )
    state.restore(
        create_df(
            spark,
            [make_state_record("a", 1, "20990101000000", max_days="3")],
            RECORD_SCHEMA,
        )
    )
    ingest_times = [
        ("a", "20240726", "230000"),
        ("a", "20240727", "010000"),
        ("behind", "20240725", "120000"),
    ]
    loaded_df = create_df(
        spark, [*ingest_times, ("off", "20240727", "010000")], INGEST_TIME_SCHEMA
    )

    first_result_df = advance_watermarks(
        resolve_feeds(configs_df, state.records()), loaded_df, state, run
    )
    assert_same_rows(
        first_result_df.filter("moved"),
        [("a", "20240725", "120000", "20240727", "010000", True)],
    )
    assert_same_rows(
        get_latest_records(state.records()).select("ingest_ds", "max_days"),
        [("20240727", "3")],
    )
    assert (
        advance_watermarks(
            resolve_feeds(configs_df, state.records()), loaded_df, state, run
        )
        .filter("moved")
        .isEmpty()
    )


def test_rewinds_watermark_to_just_before_earliest_missed_ingest_time(
    spark, state, run
):
    configs_df = configs(
        spark,
        make_feed_config("a"),
        make_feed_config("midnight"),
        make_feed_config("ahead"),
    )
    missed_times = [
        ("a", "20240720", "080000"),
        ("midnight", "20240701", "000000"),
        ("ahead", "20240730", "080000"),
    ]
    rewind_watermarks(
        resolve_feeds(configs_df, state.records()),
        create_df(spark, missed_times, INGEST_TIME_SCHEMA),
        state,
        run,
    )
    assert_same_rows(
        resolve_feeds(configs_df, state.records()).select(
            "source", "mark_ds", "mark_ts"
        ),
        [
            ("a", "20240720", "079999"),
            ("midnight", "20240701", "-00001"),
            ("ahead", "20240725", "120000"),
        ],
    )
