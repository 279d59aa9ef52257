"""Builders for small test DataFrames, feeds, archives and table specs. All data is synthetic."""

import io
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwharf.plans.feeds import CONFIG_SCHEMA, resolve_feeds
from feedwharf.sources.raw_store import LISTING_SCHEMA
from feedwharf.sources.specs import parse_specs
from feedwharf.sources.state import RECORD_SCHEMA, SETTINGS

TABLE_CONFIGS = [
    {
        "table_name": "Items",
        "source_schema": ["Item_Key", "Item_Name"],
        "target_schema": [["item_key", "bigint"], ["item_name", "string"]],
        "object_per_partition": "1",
    },
    {
        "table_name": "Sites",
        "source_schema": ["Site_Key"],
        "target_schema": [["site_key", "bigint"]],
        "object_per_partition": "1",
    },
]
TABLE_SPECS = parse_specs(TABLE_CONFIGS)


def create_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def make_feed_config(source: str, **overrides) -> dict:
    """Build a feed config for ``db/<source>/`` with a default watermark of 2024-07-25 12:00:00."""
    return {
        "source": source,
        "subtenant": "stores",
        "database_name": "db",
        "feed_name": source,
        "file_format": "csv",
        "delimiters": ",",
        "active": True,
        "pattern": r"\.zip$",
        "ingest_ds": "20240725",
        "ingest_ts": "120000",
        "max_days": "10",
        "max_objects": "100",
        **overrides,
    }


def make_state_record(
    source: str, write_id: int, audit_timestamp: str, **overrides
) -> dict:
    return {
        "write_id": write_id,
        "hwm_id": f"stores#{source}#db#{source}",
        "hwm_type": "custom",
        "audit_timestamp": audit_timestamp,
        **{name: make_feed_config(source)[name] for name in SETTINGS},
        **overrides,
    }


def configs(spark: SparkSession, *entries: dict) -> DataFrame:
    return create_df(spark, entries, CONFIG_SCHEMA)


def feeds(
    spark: SparkSession, *entries: dict, records: Iterable[dict] = ()
) -> DataFrame:
    return resolve_feeds(
        configs(spark, *entries), create_df(spark, records, RECORD_SCHEMA)
    )


def make_raw_key(
    source: str, day: str, time: str = "080000", name: str | None = None
) -> str:
    return f"db/{source}/ingest_ds={day}/ingest_ts={time}/{day + 'FULL.zip' if name is None else name}"


def listing(spark: SparkSession, keys: Iterable[str]) -> DataFrame:
    return create_df(
        spark, [(key, 10, datetime(2024, 8, 1)) for key in keys], LISTING_SCHEMA
    )


def make_zip(
    *entries: tuple[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from (name, content) entries. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_zip_with_bad_checksum(name: str) -> bytes:
    """Build a ZIP archive with a valid central directory and an intentionally corrupted second entry."""
    archive = make_zip(
        (name, "key\n1\n"), ("notes.txt", "sound"), compression=zipfile.ZIP_STORED
    )
    return archive.replace(b"sound", b"noise")


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def list_parquet_files(directory: str | Path) -> set[str]:
    """Return the relative paths of all Parquet files under a directory. Spark names each output file uniquely."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }
