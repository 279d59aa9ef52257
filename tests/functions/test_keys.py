from pyspark.sql import functions as F

from feedwharf.functions import keys
from tests.support.builders import create_df
from tests.support.compare import collect_rows
from tests.support.plain_text import parse_date


def evaluate(spark, column_fn, texts) -> dict:
    return dict(
        collect_rows(
            create_df(spark, [(text,) for text in texts], "text string").select(
                "text", column_fn("text")
            )
        )
    )


def test_as_date_accepts_only_valid_calendar_dates(spark):
    years = ("0000", "0004", "1900", "2000", "2023", "2024", "2100")
    dates = [
        f"{year}{month:02d}{day:02d}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    dates += [
        "",
        "2024071",
        "202407011",
        "20240701\n",
        " 20240701",
        "2024-7-1",
        "２０２４0701",
    ]
    assert evaluate(spark, keys.as_date, dates) == {
        text: parse_date(text) for text in dates
    }


def test_well_formed_keys(spark):
    expected = {
        "db/feed/ingest_ds=20240701/ingest_ts=000009/a.zip": True,
        "db/feed/ingest_ds=20240701/ingest_ts=999999/": True,
        "d b/f=é/ingest_ds=20240701/ingest_ts=000009/ingest_ts=1/b": True,
        "db/feed/ingest_ds=20240701/ingest_ts=000009": False,
        "db//ingest_ds=20240701/ingest_ts=000009/a": False,
        "db/feed/ingest_ds=20240230/ingest_ts=000009/a": False,
        "db/feed/ingest_ds=20240701/ingest_ts=00009/a": False,
        "top/db/feed/ingest_ds=20240701/ingest_ts=000009/a": False,
    }
    assert evaluate(spark, keys.is_well_formed, expected) == expected


def test_partition_values_keep_leading_zeros_and_ignore_nested_folders(spark):
    key = F.lit("db/f=é/ingest_ds=20240701/ingest_ts=000009/ingest_ts=111111/a.zip")
    values = keys.parse_partition_values(keys.split_raw_key(key)).values()
    actual = spark.range(1).select(
        *values, keys.ingest_ds(key), keys.ingest_ts(key), keys.get_file_name(key)
    )
    assert collect_rows(actual) == [
        ("db", "f=é", "20240701", "000009", "20240701", "000009", "a.zip")
    ]


def test_resolve_target_table_requires_full_file_name_match(spark):
    expected = {
        "20240701Items.csv": "items",
        "20240701VENDOR_ITEMS.CSV": "vendor_items",
        "20240701a.b.csv": "a.b",
        "20240701axb.csv": None,
        "20240701Old_Items.csv": None,
        "20240701Items.csv.bak": None,
        "20240701Items.csv\n": None,
        "20240230Items.csv": None,
        "20240701Itemſ.csv": None,
        "20240701.csv": None,
        "Items.csv": None,
    }
    tables = ["items", "vendor_items", "a.b"]
    assert (
        evaluate(spark, lambda name: keys.resolve_target_table(name, tables), expected)
        == expected
    )


def test_date_in_name_allows_invalid_and_non_leading_dates(spark):
    expected = {
        "copy of 20241301x.csv": "2024-13-01",
        "120240701Items.csv": "1202-40-70",
        "20240701.csv": None,
        "20240701Items.CSV": None,
    }
    assert evaluate(spark, keys.date_in_name, expected) == expected
