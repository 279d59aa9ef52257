from datetime import date, datetime, timedelta

import pytest

from feedwharf.plans.expectations import forecast_volumes, detect_delivery_anomalies
from feedwharf.sources.archives import Archives
from tests.support.builders import (
    TABLE_SPECS,
    configs,
    make_feed_config,
    create_df,
    listing,
    make_raw_key,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_rows

ARCHIVE_SCHEMA = (
    "archive_key string, last_modified timestamp_ntz, archive_bytes int, content binary"
)


def make_archive_row(source, day, items=100, sites=0, minute=480, size=1000):
    row_counts = {"Items": items, "Sites": sites}
    members = [
        (f"20240701{table}.csv", "h\n" + "1\n" * count)
        for table, count in row_counts.items()
        if count
    ]
    arrival_time = datetime(2024, 7, day) + timedelta(minutes=minute)
    return (
        make_raw_key(source, f"202407{day:02d}"),
        arrival_time,
        size,
        make_zip(*members),
    )


def test_flags_injected_anomalies_but_not_normal_variation(spark):
    normal_rows = [
        make_archive_row("steady", day, items=100 + day, minute=470 + day)
        for day in range(1, 21)
    ]
    midnight_rows = [
        make_archive_row("night", day, minute=5 if day % 2 else -5)
        for day in range(1, 9)
    ]
    short_history_rows = [
        make_archive_row("young", day, *((0, 5) if day == 1 else (100, 0)))
        for day in range(1, 3)
    ]
    anomalies = {
        "unusual records of items": make_archive_row("steady", 21, items=20),
        "missing records of items": make_archive_row("steady", 22, items=0),
        "unexpected records of sites": make_archive_row("steady", 23, sites=5),
        "unusual arrival, unusual size": make_archive_row(
            "night", 24, minute=720, size=9000
        ),
        "unreadable": (*make_archive_row("young", 25)[:3], b"corrupted on purpose"),
    }
    archives = Archives(
        create_df(
            spark,
            [*normal_rows, *midnight_rows, *short_history_rows, *anomalies.values()],
            ARCHIVE_SCHEMA,
        )
    )
    result_df = detect_delivery_anomalies(
        archives,
        configs(
            spark,
            make_feed_config("steady"),
            make_feed_config("night"),
            make_feed_config("young"),
        ),
        TABLE_SPECS,
    )
    flagged_df = result_df.filter("hold").select("archive_key", "reasons")
    assert_same_rows(
        flagged_df, [(archive[0], reasons) for reasons, archive in anomalies.items()]
    )
    unevaluated_df = result_df.filter("hold IS NULL").select("archive_key", "reasons")
    assert_same_rows(
        unevaluated_df, [(archive[0], "not judged") for archive in short_history_rows]
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outage_and_future_data(spark):
    def get_daily_volume(source, day):
        is_weekend = date(2024, 7, day).weekday() >= 5
        return (
            40
            if day > 19
            else (
                0
                if (source, day) == ("small", 10)
                else (1 if is_weekend else 3) * len(source)
            )
        )

    keys = [
        make_raw_key(source, f"202407{day:02d}", name=str(i))
        for source in ("small", "very large")
        for day in range(6, 23)
        for i in range(get_daily_volume(source, day))
    ]
    feed_configs = configs(
        spark,
        make_feed_config("small"),
        make_feed_config("very large"),
        make_feed_config("silent"),
    )
    forecast_df = forecast_volumes(
        listing(spark, keys),
        feed_configs,
        date(2024, 7, 6),
        date(2024, 7, 19),
        horizon_days=3,
    )
    predicted_volumes = [row[-1] for row in sorted(collect_rows(forecast_df))]
    assert predicted_volumes == pytest.approx([0, 0, 0, 5, 5, 15, 10, 10, 30], rel=0.02)
