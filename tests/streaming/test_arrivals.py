import random
from datetime import datetime

from feedwharf.sources.raw_store import LISTING_SCHEMA
from feedwharf.streaming.arrivals import DeliveryMonitor, LateArrivalMonitor
from feedwharf.streaming.runner import read_inbox_stream
from tests.support.builders import create_df, make_raw_key
from tests.support.compare import assert_same_rows
from tests.support.plain_model import key_parts


def test_deduplicates_notifications_across_restarts(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    on_time = (make_raw_key("a", "20240726", "000900"), 10, datetime(2024, 7, 26, 9))
    years_late = (make_raw_key("a", "20240726", "000100"), 0, datetime(2027, 1, 1))
    for notifications in (
        [years_late, ("malformed", 1, datetime(2024, 7, 26))],
        [on_time, on_time, years_late],
    ):
        create_df(spark, notifications, LISTING_SCHEMA).write.mode("append").parquet(
            inbox
        )
        monitor = DeliveryMonitor(spark, str(tmp_path / "monitor"), state_partitions=2)
        monitor.consume(read_inbox_stream(spark, inbox, LISTING_SCHEMA))
    assert_same_rows(
        monitor.totals.read(),
        [("db", "a", "20240726", 2, 10, 1, 1, "000900", datetime(2027, 1, 1))],
    )


def compute_expected_late_arrivals(arrivals):
    valid_arrivals = [
        (key, key_parts(key), ts)
        for key, _, ts in set(arrivals)
        if key_parts(key)[2] <= f"{ts:%Y%m%d}"
    ]
    for key, parts, ts in valid_arrivals:
        watermark = max(
            (
                other[2:]
                for _, other, other_ts in valid_arrivals
                if other[:2] == parts[:2] and other_ts < ts
            ),
            default=None,
        )
        if watermark and parts[2:] < watermark:
            yield key, ts, *watermark


def test_late_arrivals_do_not_depend_on_batch_boundaries_or_replays(spark, tmp_path):
    rng, arrivals = random.Random(5), []
    for i in range(120):
        hour = i // 20
        day = rng.choice(["20240726"] * 9 + ["20240727"])
        key = make_raw_key(
            rng.choice("ab"), day, f"{max(hour + rng.randint(-2, 1), 0):06d}", str(i)
        )
        arrivals += rng.randint(1, 2) * [(key, 1, datetime(2024, 7, 26, hour))]

    monitor = LateArrivalMonitor(spark, str(tmp_path))
    for start, end in ((0, 45), (45, 50), (50, 110), (50, 110), (110, None)):
        monitor.add_batch(create_df(spark, arrivals[start:end], LISTING_SCHEMA))
    expected = list(compute_expected_late_arrivals(arrivals))
    assert len(expected) > 20
    assert_same_rows(monitor.late_objects().drop("arrival_ds"), expected)
