"""The deployment file: one JSON document with the locations, feeds and tables of an installation."""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedwharf.errors import ConfigurationError
from feedwharf.functions.columns import create_literal_df
from feedwharf.functions.delimited import DEFAULT_OPTIONS
from feedwharf.plans.feeds import CONFIG_SCHEMA
from feedwharf.sources.reader_options import READER_OPTIONS_SCHEMA
from feedwharf.sources.specs import Specs, parse_specs

REQUIRED_FEED_FIELDS = (
    "source",
    "subtenant",
    "database_name",
    "feed_name",
    "ingest_ds",
    "ingest_ts",
)

# Defaults for optional feed fields in a deployment file.
FEED_DEFAULTS = {
    "file_format": "csv",
    "delimiters": None,
    "active": True,
    "pattern": None,
    "max_days": "7",
    "max_objects": "5000",
    "exclude_keys": None,
}


@dataclass(frozen=True)
class Deployment:
    """Deployment settings. ``feeds`` and ``reader_options`` are inline lists or, for large setups, Parquet paths."""

    raw: str
    lake: str
    database: str
    feeds: str | Sequence[Mapping[str, Any]]
    specs: Specs
    reader_options: str | Sequence[Mapping[str, Any]] = ()

    @classmethod
    def from_file(cls, path: str) -> "Deployment":
        try:
            document = json.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, ValueError) as error:
            raise ConfigurationError(
                f"Cannot read the deployment file {path}: {error}"
            ) from error
        return cls.from_document(document)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "Deployment":
        try:
            feeds = document["feeds"]
            return cls(
                raw=document["raw"],
                lake=document["lake"],
                database=document["database"],
                feeds=feeds if isinstance(feeds, str) else _apply_feed_defaults(feeds),
                specs=parse_specs(document["tables"]),
                reader_options=_validate_options(document.get("reader_options") or ()),
            )
        except KeyError as error:
            raise ConfigurationError(
                f"The deployment lacks the field {error}"
            ) from error

    def feed_configs(self, spark: SparkSession) -> DataFrame:
        """Return one configuration row per feed, in the schema the jobs expect."""
        return _to_dataframe(spark, self.feeds, CONFIG_SCHEMA)

    def options_by_source(self, spark: SparkSession) -> DataFrame | None:
        """Return one row per source that overrides the reader options, or None if there are no overrides."""
        return (
            _to_dataframe(spark, self.reader_options, READER_OPTIONS_SCHEMA)
            if self.reader_options
            else None
        )


def _to_dataframe(
    spark: SparkSession, entries: str | Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    if isinstance(entries, str):
        return spark.read.schema(schema).parquet(entries)
    return create_literal_df(spark, list(entries), schema)


def _validate_options(
    entries: str | Sequence[Mapping[str, Any]],
) -> str | Sequence[Mapping[str, Any]]:
    if not isinstance(entries, str):
        if unknown_fields := sorted(
            {name for entry in entries for name in entry}
            - {"source", "sep", *DEFAULT_OPTIONS}
        ):
            raise ConfigurationError(
                f"The reader options have the unknown fields {unknown_fields}"
            )
        if len({entry["source"] for entry in entries}) < len(entries):
            raise ConfigurationError("A source has several entries of reader options")
    return entries


def _apply_feed_defaults(feeds: Sequence[Mapping[str, Any]]) -> list[dict[str, Any]]:
    for feed_number, feed in enumerate(feeds, 1):
        if missing_fields := [
            name for name in REQUIRED_FEED_FIELDS if feed.get(name) is None
        ]:
            raise ConfigurationError(f"Feed {feed_number} lacks {missing_fields}")
        if unknown_fields := sorted(
            set(feed) - {*REQUIRED_FEED_FIELDS, *FEED_DEFAULTS}
        ):
            raise ConfigurationError(
                f"Feed {feed_number} has the unknown fields {unknown_fields}"
            )
    if duplicate_sources := [
        source
        for source, count in Counter(feed["source"] for feed in feeds).items()
        if count > 1
    ]:
        raise ConfigurationError(
            f"Several feeds would write the partitions of {duplicate_sources}"
        )
    return [{**FEED_DEFAULTS, **feed} for feed in feeds]
