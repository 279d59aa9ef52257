"""Small input tables in which nearly every row is an edge case. The data is synthetic and intentionally malformed."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StringType, StructField, StructType

from feedwharf.operators.conform import LINEAGE_COLUMNS
from feedwharf.queries.inputs import SCHEMAS
from tests.support.builders import (
    create_arrow_table,
    make_feed_config,
    make_raw_key,
    make_state_record,
    make_zip_with_bad_checksum,
    make_zip,
)

AMOUNT_TYPE = "decimal(18,5)"

# (source columns, target schema) per table. Target schemas may drop or reorder source columns.
TABLE_SCHEMAS = {
    "Retail_Prices": (
        ["Site", "Note", "Price", "Since"],
        {"site": "string", "since": "timestamp", "price": AMOUNT_TYPE},
    ),
    "Items": (
        ["Key", "Name", "Sold"],
        {"sold": "boolean", "key": "bigint", "name": "string"},
    ),
    "Vendor_Items": (["Key"], {"key": "bigint"}),
    "Vendor_Costs": (["Key", "Item"], {"key": "bigint"}),
}

# ";" is a placeholder for the feed's delimiter.
PRICES_CSV = (
    "\ufeffSite;Note;Price;Since\r\n"
    '007;"two;\r\nlines";.0900;6/1/2023 0:00\r\n'
    "\r\n"
    '"say ""hi""";6" pipe\\;5.;2024-02-29\n'
    "NULL;; 1.000005 ;2023-02-29\n"
    "short\n"
    " \n"
    "long;b;1e3;2024-07-01 10:00:00;extra\n"
    "same;;1;\nsame;;1;"
)
ITEMS_CSV = (
    'name;KEY;sold\n1;Äpfel \U0001f34e;-1\n 2 ;"";No\n9223372036854775808;x\ry;maybe\n'
)
COSTS_CSV = "h\n1;2;0;2024-07-01; True;7/4/2024 9:30;.75000;;;0;00AF\nx;;;never;2;2024-13-01;1e3\n"

FEED_CONFIGS = [
    make_feed_config("north"),
    make_feed_config("007", delimiters=None, pattern=None),
    make_feed_config("so uth=1%", delimiters="\t", max_objects="1"),
    make_feed_config(
        "twin",
        feed_name="north",
        max_days="0",
        ingest_ds="20240726",
        ingest_ts="000000",
    ),
    make_feed_config("corrupt"),
    make_feed_config("absent"),
    make_feed_config("hollow"),
    make_feed_config("idle"),
    make_feed_config("off"),
    make_feed_config("bad_pattern", pattern="("),
    make_feed_config("bad_mark", ingest_ds="20240230"),
    make_feed_config("loose", file_format="json"),
]
STATE_RECORDS = [
    make_state_record("off", 2, "20240730000000", active=None),
    make_state_record("off", 1, "20240730000000"),
    make_state_record("north", 3, "20240730000000", hwm_type="other", active=False),
]


def write_sample_tables(output_dir: Path) -> str:
    archives = _archives()
    staged_files = _staged_files()
    listed_objects = {**archives, make_raw_key("absent", "20240727"): b"gone"}
    tables = {
        "feed_configs": FEED_CONFIGS,
        "hwm_records": STATE_RECORDS,
        "table_specs": [
            _make_spec_row(name, *schemas) for name, schemas in TABLE_SCHEMAS.items()
        ],
        "raw_archives": [
            (key, _get_arrival_time(key), content) for key, content in archives.items()
        ],
        "object_listing": 2
        * [
            (key, len(content), _get_arrival_time(key))
            for key, content in listed_objects.items()
        ],
        "staged_files": staged_files.items(),
        "run_manifests": _manifests(list(listed_objects), list(staged_files)).items(),
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_spec_row(
    table_name: str, source_columns: list[str], target_schema: dict[str, str]
) -> tuple:
    source_schema = StructType(
        [StructField(column, StringType()) for column in source_columns]
    )
    return (
        table_name,
        source_schema.json(),
        list({**target_schema, **LINEAGE_COLUMNS}.items()),
        "1",
    )


def _make_extract_files(
    business_date: str, delimiter: str = ","
) -> list[tuple[str, str]]:
    files = {
        "retail_PRICES.CSV": PRICES_CSV,
        "Items.csv": ITEMS_CSV,
        "Vendor_Costs.csv": COSTS_CSV,
    }
    return [
        (business_date + name, text.replace(";", delimiter))
        for name, text in files.items()
    ]


def _archives() -> dict[str, bytes]:
    baseline_sources = (
        "corrupt",
        "absent",
        "off",
        "bad_pattern",
        "bad_mark",
        "loose",
        "unclaimed",
    )
    return {
        **{
            make_raw_key(source, "20240726"): make_zip(*_make_extract_files("20240726"))
            for source in baseline_sources
        },
        make_raw_key("north", "20240722"): make_zip(*_make_extract_files("20240722")),
        make_raw_key("north", "20240723", name="20240723late.zip"): make_zip(
            ("20240723Retail_Prices.csv", "h\nlate")
        ),
        make_raw_key("north", "20240726"): make_zip(
            *_make_extract_files("20240726"), ("20240726Vendor_Items.csv", "k\n1\n2\n3")
        ),
        make_raw_key("north", "20240726", "090000"): make_zip(
            ("inner/", ""),
            ("inner/20240726Items.csv", "h\n7,first"),
            ("20240726Items.csv", b"h\n8,bad \xff byte"),
            ("20240726Vendor_Items.csv", "header only\n"),
            ("20240725Vendor_Costs.csv", "h\n1\n2\n3\n4"),
            ("20240231Items.csv", "h\n9"),
            ("20240726Items.csv.bak", "h\n9"),
        ),
        make_raw_key("north", "20240727", name="_empty.zip"): b"",
        make_raw_key("north", "20240805"): make_zip(*_make_extract_files("20240805")),
        make_raw_key("007", "20240724", name="deep/er/" + "é" * 200): make_zip(
            *_make_extract_files("20240724", "|")
        ),
        make_raw_key("007", "20240726", name="[a]:*.zip"): make_zip(
            *_make_extract_files("20240726", "|"), ("..", "up")
        ),
        make_raw_key("so uth=1%", "20240726", name="a.zip"): make_zip(
            *_make_extract_files("20240726", "\t")
        ),
        make_raw_key("so uth=1%", "20240726", name="b.zip"): make_zip(
            ("20240726Items.csv", "h\n5\tsame delivery")
        ),
        make_raw_key("so uth=1%", "20240727"): make_zip(
            ("20240727Items.csv", "h\n6\tover budget")
        ),
        make_raw_key("corrupt", "20240727"): make_zip_with_bad_checksum(
            "20240727Items.csv"
        ),
        make_raw_key("corrupt", "20240728"): make_zip(*_make_extract_files("20240728"))[
            :-30
        ],
        make_raw_key("hollow", "20240726"): make_zip(("only/a/folder/", "")),
        "db/north/ingest_ds=20240799/ingest_ts=080000/malformed.zip": make_zip(
            *_make_extract_files("20240726")
        ),
    }


def _get_arrival_time(key: str) -> datetime:
    return datetime(2024, 7, 24, 15, 30, 1 if "late" in key else 0)


def _staged_files() -> dict[str, str]:
    delimiters = {
        "north": ",",
        "007": "|",
        "so uth=1%": "\t",
        "off": ",",
        "stranger": "|",
    }
    files = {
        f"staging/{source}/business_date=20240716/{name}": text
        for source, delimiter in delimiters.items()
        for name, text in _make_extract_files("20240716", delimiter)
    }
    next_day_files = {
        "20240717Items.csv": "Key,Name,Sold,More\n3,newer,y",
        "20240717Retail_Prices.csv": "\n\nsite,note,price,since\n",
        "20240717Vendor_Items.csv": "\ufeff",
        "20240717Vendor_Costs.csv": '"Key",Thing\n4,5',
        "20240717Old_Items.csv": "h\n1",
        "Items.csv": "h\n1",
    }
    return files | {
        f"staging/north/business_date=20240717/{name}": text
        for name, text in next_day_files.items()
    }


def _manifests(raw_keys: list[str], staged_keys: list[str]) -> dict[str, str]:
    manifests = {
        f"{source}/{kind}/run-0.json": json.dumps(
            {"keys": [key for key in keys if key.split("/")[1] == source]}
        )
        for source in (config["source"] for config in FEED_CONFIGS)
        for kind, keys in (("s3_listings", raw_keys), ("unzip_file", staged_keys))
    }
    edge_case_keys = [
        staged_keys[0],
        staged_keys[0],
        staged_keys[3],
        "staging/north/business_date=20240718/20240718Items.csv",
    ]
    return manifests | {
        "north/unzip_file/strays.json": json.dumps({"keys": edge_case_keys}),
        "idle/s3_listings/cut.json": json.dumps({"keys": raw_keys})[:-2],
    }
