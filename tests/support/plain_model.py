"""Pure-Python reference implementation of the archive and delimited-file jobs.

Feeds and files are processed sequentially. Each public method is named after a query and returns its expected rows.
"""

import bz2
import gzip
import hashlib
import io
import json
import re
import zipfile
import zlib
from collections import defaultdict
from functools import cache, cached_property
from itertools import pairwise, zip_longest
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.support.plain_text import (
    ascii_lower,
    parse_csv,
    format_row,
    read,
    parse_date,
)

TODAY = "20240801"


class Extract(NamedTuple):
    """A staged file or archive member routed to a table. ``origin`` is the object key of the file or archive."""

    table: str
    source: str
    origin: str
    name: str
    data: bytes
    lines: list[list[str]]

    @property
    def records(self) -> list[list[str]]:
        return self.lines[1:]

    @property
    def business_date(self) -> str:
        return parse_date(self.name[:8]).isoformat()


def get_file_name(key: str) -> str:
    return key.split("/")[-1]


def key_parts(key: str) -> tuple[str, ...] | None:
    match = re.match(r"([^/]+)/([^/]+)/ingest_ds=([0-9]{8})/ingest_ts=([0-9]{6})/", key)
    return match.groups() if match and parse_date(match[3]) else None


@cache
def unzip(content: bytes) -> list[tuple[str, bytes]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            entries = [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
    except Exception:
        return None
    return [
        (get_file_name(name), data) for name, data in entries if not name.endswith("/")
    ]


def unpack(key: str, content: bytes) -> bytes | None:
    try:
        if not key.endswith(".bz2"):
            return gzip.decompress(content) if key.endswith(".gz") else content
        data = b""
        while content:
            decompressor = bz2.BZ2Decompressor()
            data, content = (
                data + decompressor.decompress(content),
                decompressor.unused_data,
            )
            if not decompressor.eof:
                return None
        return data
    except (EOFError, OSError, zlib.error):
        return None


def get_latest_nonempty_extracts(
    extracts, dedup_key=lambda extract: (extract.table, extract.source)
) -> list[Extract]:
    return list(
        {
            dedup_key(extract): extract for extract in extracts if extract.records
        }.values()
    )


class ReferenceModel:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.specs = {
            spec["table_name"].lower(): spec for spec in self._rows("table_specs")
        }
        self.archives = {row["object_key"]: row for row in self._rows("raw_archives")}
        self.staged = {
            row["object_key"]: row["content"] for row in self._rows("staged_files")
        }
        self.feeds = {config["source"]: config for config in self._rows("feed_configs")}
        feeds_by_id = {
            "{subtenant}#{source}#{database_name}#{feed_name}".format(**f): f
            for f in self.feeds.values()
        }
        for record in sorted(
            self._rows("hwm_records"),
            key=lambda row: (row["audit_timestamp"], row["write_id"]),
        ):
            if record["hwm_type"] == "custom" and record["hwm_id"] in feeds_by_id:
                feeds_by_id[record["hwm_id"]].update(record)

    def daily_ingest(self):
        return self._stored_records(
            extract for *_, loaded in self._daily_run for extract in loaded
        )

    def ingest_run_report(self):
        for feed, status, batch_keys, watermark, loaded in self._daily_run:
            key_range = min(batch_keys, default=None), max(batch_keys, default=None)
            yield feed["source"], status, len(batch_keys), *key_range, len(loaded), sum(
                len(e.records) for e in loaded
            ), *watermark

    def daily_ingest_from_files(self):
        paths = (
            key
            for key in self.archives
            if all(0 < len(name.encode()) < 256 for name in key.split("/"))
        )
        listing = self._by_folder(key for key in paths if self.archives[key]["content"])
        return self._stored_records(
            e for feed in self._archive_feeds for e in self._run_feed(feed, listing)[-1]
        )

    def ingest_past_bad_archives(self):
        for feed in (feed for feed in self._archive_feeds if feed["active"]):
            excluded_keys = {
                f"{feed['database_name']}/{feed['feed_name']}/{key}"
                for key in feed["exclude_keys"] or []
            }
            bad_keys, run_count, status = set(), 0, "failed"
            while status == "failed":
                _, status, batch_keys, watermark, loaded = self._run_feed(
                    feed, self._listed, excluded_keys | bad_keys
                )
                bad_keys = bad_keys | {
                    key for key in batch_keys if self._members(key) is None
                }
                run_count = run_count + 1
            totals = (
                sum(self._totals(extract)[index] for extract in loaded)
                for index in (0, 1)
            )
            yield feed["source"], status, run_count, len(bad_keys), len(
                batch_keys
            ), len(loaded), *totals, *watermark

    def ingest_restart(self):
        for *_, watermark, loaded in self._daily_run:
            yield from (
                (e.table, e.source, e.name, *self._totals(e), *watermark)
                for e in loaded
            )

    def refresh_existing_tables(self):
        partitions = {(e.table, e.source): ("run-0", e) for e in self._staged_load}
        partitions |= {
            (e.table, e.source): ("run-1", e)
            for *_, loaded in self._daily_run
            for e in loaded
        }
        return [
            (*partition, run_id, e.name, *self._totals(e))
            for partition, (run_id, e) in partitions.items()
        ]

    def expand_archives(self):
        staged = {}
        for source in (
            source
            for source, feed in self.feeds.items()
            if feed["file_format"] == "csv"
        ):
            for key in self._manifest_keys[source, "s3_listings"]:
                for name, data in self._members(key) or []:
                    staged_key = f"staging/{source}/business_date={get_file_name(key)[:8]}/{name}"
                    staged[source, staged_key] = (
                        key,
                        len(data),
                        hashlib.md5(data).hexdigest(),
                    )
        return [(*location, *metadata) for location, metadata in staged.items()]

    def load_staged_tables(self):
        return self._stored_records(self._staged_load)

    def load_with_partition_columns(self):
        partition_columns = {
            "vendor_costs": ["source", "vendcost_type", "vendcost_is_promo"],
            "paperwork_batches": ["paperworkbatch_busdate", "source"],
            "sites": ["source", "site_zip"],
            "item_sizes": [],
        }
        partitions = {}
        for run_id in ("run-0", "run-1"):
            for e in self._handed:
                if (e.origin.split("/")[2] < "business_date=20240717") == (
                    run_id == "run-0"
                ):
                    incoming = defaultdict(list)
                    for row in self._typed(e):
                        record = {
                            "source": e.source,
                            **dict(zip(dict(self._target(e.table)), row)),
                        }
                        values = [
                            record[name]
                            for name in partition_columns.get(e.table, ["source"])
                        ]
                        incoming[e.table, *values].append(
                            (
                                format_row(values),
                                e.source,
                                e.name,
                                run_id,
                                format_row(row),
                            )
                        )
                    partitions |= incoming
        return [
            (table, *row) for (table, *_), rows in partitions.items() for row in rows
        ]

    def migrate_target_schemas(self):
        new_types = {
            ("retail_prices", "site_id"): "bigint",
            ("vendor_costs", "vendcost_type"): "boolean",
        }
        for e in self._staged_load:
            for row in self._typed(e):
                values = []
                for name, value in zip(dict(self._target(e.table)), row):
                    column = e.table, name
                    if column == ("vendor_costs", "ts"):
                        values.insert(0, value)
                    elif column == ("retail_prices", "retailprice"):
                        values += [value, None]
                    elif column != ("vendors", "vend_tax_id"):
                        values.append(
                            read(format_row([value]), new_types[column])
                            if column in new_types
                            else value
                        )
                yield e.table, e.source, e.name, "run-0", format_row(values)

    def publish_checked_load(self):
        published = {}
        for day in sorted({key.split("/")[2] for key in self._staged_extracts}):
            for e in get_latest_nonempty_extracts(
                e
                for key, e in self._staged_extracts.items()
                if key.split("/")[2] == day
            ):
                count, (_, previous_count) = len(e.records), published.setdefault(
                    (e.table, e.source), (None, None)
                )
                checks = {
                    "bad_header": list(map(ascii_lower, e.lines[0]))
                    != self._source_columns(e.table),
                    "shrunk": previous_count and count < previous_count / 2,
                    "grown": previous_count and count > previous_count * 1.5,
                    "published": True,
                }
                if (status := next(filter(checks.get, checks))) == "published":
                    published[e.table, e.source] = e.name, count
                yield e.origin, e.table, e.source, status, count, previous_count, *published[
                    e.table, e.source
                ]

    def register_tables(self):
        for extract in self._staged_load:
            yield extract.table, extract.source, len(
                self.specs[extract.table]["target_schema"]
            ), len(extract.records)

    def table_freshness(self):
        for extract in self._staged_load:
            business_date = parse_date(extract.name[:8])
            latest_date = max(
                parse_date(other.name[:8])
                for other in self._staged_load
                if other.source == extract.source
            )
            lag_days = (parse_date(TODAY) - business_date).days, (
                latest_date - business_date
            ).days
            yield extract.table, extract.source, extract.name[:8], "153000", *lag_days

    def staging_retention(self):
        latest_keys = {
            extract.origin
            for extract in get_latest_nonempty_extracts(self._staged_extracts.values())
        }
        for key in self.staged:
            source, extract = key.split("/")[1], self._staged_extracts.get(key)
            if extract is None:
                yield key, source, None, False, "unrouted"
            elif key not in latest_keys:
                yield key, source, extract.table, False, (
                    "superseded" if extract.records else "empty"
                )
            else:
                in_manifest = key in self._manifest_keys[source, "unzip_file"]
                yield key, source, extract.table, True, (
                    "current" if in_manifest else "never_handed_on"
                )

    def load_status_report(self):
        loaded_keys = {extract.origin for extract in self._staged_load}
        for source, feed in self.feeds.items():
            for key in self._manifest_keys[source, "unzip_file"]:
                extract = self._staged_extracts.get(key)
                if not feed["active"]:
                    yield source, key, "inactive", None, None, 0
                elif key not in self.staged or key.split("/")[1] != source:
                    yield source, key, "missing", None, None, 0
                elif extract is None:
                    yield source, key, "unrouted", None, None, 0
                else:
                    count = len(extract.records)
                    status = (
                        "loaded"
                        if key in loaded_keys
                        else "superseded" if count else "empty"
                    )
                    yield source, key, status, extract.table, count, (
                        count if key in loaded_keys else 0
                    )

    def load_in_test_mode(self):
        for prefix, day in (("tables", "20240716"), ("tables_tmp", "20240717")):
            extracts = (
                e
                for key, e in self._staged_extracts.items()
                if key.split("/")[2] == f"business_date={day}"
            )
            yield from (
                (f"{prefix}/{e.table}/", e.source, e.name, len(e.records))
                for e in get_latest_nonempty_extracts(extracts)
            )

    def read_csv_files(self):
        return [
            (e.origin, *row.values())
            for e in self._staged_of("retail_prices")
            for row in self._bound(e)
        ]

    def read_csv_with_options(self):
        columns = self._source_columns("retail_prices")
        options_by_source = defaultdict(dict)
        for row in self._rows("reader_options"):
            options_by_source[row["source"]] = {
                name: value for name, value in row.items() if value not in (None, "")
            }
        for export in self._rows("price_exports"):
            key = export["object_key"]
            nulls = [None] * len(columns)
            options = options_by_source[key.split("/")[1]]
            if (data := unpack(key, export["content"])) is None:
                yield key, "unreadable", *nulls
                continue
            lines = parse_csv(
                data.decode(options.get("encoding", "UTF-8"), "replace"),
                options.get("sep", "|"),
            )
            header = (
                list(map(ascii_lower, lines.pop(0)))
                if lines and options.get("header", True)
                else columns
            )
            if options.get("check_header") and header != columns:
                yield key, "bad_header", *nulls
                continue
            for fields in lines:
                values = [
                    None if field in ("", options.get("null_value")) else field
                    for field in fields
                ]
                yield key, "ok", *(values + nulls)[: len(columns)]

    def read_csv_with_type_map(self):
        types = ["string"] * 3 + [
            "timestamp",
            "boolean",
            "date",
            "double",
            "string",
            "string",
            "boolean",
            "string",
        ]
        for extract in self._staged_of("vendor_costs"):
            for fields in extract.records:
                padded = fields + [""] * len(types)
                yield extract.origin, *(
                    read(field or None, dtype) for field, dtype in zip(padded, types)
                )

    def stream_append_staged_files(self):
        for extract in self._staged_of("retail_prices"):
            yield from (
                (extract.source, extract.name, extract.business_date, *row)
                for row in self._typed(extract)
            )

    def header_drift_report(self):
        for key, extract in self._staged_extracts.items():
            expected = self._source_columns(extract.table)
            actual = [ascii_lower(name) for line in extract.lines[:1] for name in line]
            checks = {
                "no_header": not actual,
                "ok": actual == expected,
                "reordered": sorted(actual) == sorted(expected),
                "more_columns": len(actual) > len(expected),
                "fewer_columns": len(actual) < len(expected),
                "renamed": True,
            }
            mismatches = (
                pos
                for pos, pair in enumerate(zip_longest(actual, expected), 1)
                if pair[0] != pair[1]
            )
            status = next(filter(checks.get, checks))
            yield key, extract.table, status, len(expected), len(actual), next(
                mismatches, None
            )

    def quarantine_bad_records(self):
        for key, extract in self._staged_extracts.items():
            column_count, target_schema = len(
                self._source_columns(extract.table)
            ), self._target(extract.table)
            for row_number, (fields, row) in enumerate(
                zip(extract.records, self._bound(extract)), 1
            ):
                invalid_cols = [
                    name
                    for name, dtype in target_schema
                    if row[name] and read(row[name], dtype) is None
                ]
                if len(fields) != column_count:
                    reason = (
                        "too_few_fields"
                        if len(fields) < column_count
                        else "too_many_fields"
                    )
                    yield key, row_number, extract.table, reason, len(
                        fields
                    ), None, None
                elif invalid_cols:
                    yield key, row_number, extract.table, "bad_value", column_count, invalid_cols[
                        0
                    ], row[
                        invalid_cols[0]
                    ]

    def cast_failure_counts(self):
        for (table, name), values in self._staged_columns.items():
            if (dtype := dict(self._target(table)).get(name, "string")) != "string":
                failed = [
                    value for value in values if value and read(value, dtype) is None
                ]
                yield table, name, dtype, len(values), values.count(None), len(
                    failed
                ), min(failed, default=None)

    def replace_snapshot(self):
        rows = [
            row
            for row in self._rows("item_groups")
            if parse_date(row["input_file_name"][:8])
        ]
        latest_date = max((row["input_file_name"][:8] for row in rows), default="")
        for row in (
            row for row in rows if row["input_file_name"].startswith(latest_date)
        ):
            row_text = format_row(
                [read(row[name], dtype) for name, dtype in self._target("item_groups")]
            )
            yield read(row["itemgrp_key"], "bigint"), parse_date(
                latest_date
            ).isoformat(), "central", row_text

    def audit_archives(self):
        for key in self.archives:
            if (members := self._members(key)) is None:
                yield key, "unreadable", None, None, None, None, None
                continue
            routed = [name for name, _ in members if self._route(name)]
            counts = (
                len(members),
                sum(len(data) for _, data in members),
                len(routed),
                len(members) - len(dict(members)),
            )
            date_mismatch_count = sum(
                name[:8] != get_file_name(key)[:8] for name in routed
            )
            yield key, "ok" if members else "no_members", *counts, date_mismatch_count

    def staging_collisions(self):
        members_by_location = defaultdict(list)
        for key in filter(key_parts, self.archives):
            for name, data in self._members(key) or []:
                members_by_location[
                    *key_parts(key)[:2], get_file_name(key)[:8], name
                ].append((key, data))
        for location, members in members_by_location.items():
            archives, contents = map(set, zip(*members))
            if len(members) > 1:
                yield *location, len(members), len(archives), len(contents), max(
                    archives
                )

    def find_unchanged_members(self):
        for feed in self.feeds.values():
            latest_by_table = {}
            for key in self._readable_keys(feed):
                for table, extract in {
                    e.table: e for e in self._extracts_in(feed, [key])
                }.items():
                    previous, latest_by_table[table] = (
                        latest_by_table.get(table),
                        extract,
                    )
                    status = (
                        "first"
                        if not previous
                        else "unchanged" if previous.data == extract.data else "changed"
                    )
                    yield feed[
                        "source"
                    ], table, key, previous and previous.origin, status

    def table_volume_drift(self):
        for feed in self.feeds.values():
            counts = {
                key: {
                    extract.table: len(extract.records)
                    for extract in self._extracts_in(feed, [key])
                }
                for key in self._readable_keys(feed)
            }
            for previous_key, key in pairwise(counts):
                for table in counts[previous_key] | counts[key]:
                    previous = counts[previous_key].get(table)
                    current = counts[key].get(table)
                    if previous is None or current is None:
                        yield feed["source"], key, table, (
                            "appeared" if previous is None else "missing"
                        ), previous, current
                    elif not previous / 2 <= current <= previous * 1.5:
                        yield feed["source"], key, table, (
                            "shrunk" if current < previous else "grown"
                        ), previous, current

    def backfill_history(self):
        for feed in self.feeds.values():
            extracts = self._extracts_in(feed, self._readable_keys(feed))
            for e in get_latest_nonempty_extracts(
                extracts, lambda extract: (extract.table, extract.business_date)
            ):
                yield e.table, e.source, e.business_date, e.origin, *self._totals(e)

    def restore_table_as_of(self):
        for feed in self.feeds.values():
            candidate_keys = [
                key
                for key in self._readable_keys(feed)
                if key_parts(key)[2] <= "20240724"
            ]
            as_of_keys = [
                key
                for key in candidate_keys
                if str(self.archives[key]["last_modified"]) <= "2024-07-24 15:30:00"
            ]
            for e in get_latest_nonempty_extracts(
                e
                for e in self._extracts_in(feed, as_of_keys)
                if e.table == "retail_prices"
            ):
                yield from (
                    (e.source, e.origin, e.business_date, *row)
                    for row in self._typed(e)
                )

    def stream_ingest_archives(self):
        for feed in (
            feed
            for feed in self.feeds.values()
            if feed["active"] and feed["file_format"] == "csv"
        ):
            pending_keys = [
                key for key in self._readable_keys(feed) if self._is_pending(feed, key)
            ]
            for e in get_latest_nonempty_extracts(
                self._extracts_in(feed, pending_keys)
            ):
                yield from (
                    (e.table, e.source, e.origin, e.name, format_row(row))
                    for row in self._typed(e)
                )

    def exact_column_profile(self):
        for column_key, values in self._staged_columns.items():
            non_null = [value for value in values if value]
            yield *column_key, len(values), values.count(None), max(
                map(len, non_null), default=None
            ), len(set(non_null))

    @cached_property
    def _daily_run(self) -> list[tuple]:
        return [self._run_feed(feed, self._listed) for feed in self._archive_feeds]

    @cached_property
    def _archive_feeds(self) -> list[dict]:
        return [feed for feed in self.feeds.values() if feed["file_format"] == "csv"]

    @cached_property
    def _listed(self) -> dict[tuple, list[str]]:
        return self._by_folder(
            row["object_key"]
            for row in self._rows("object_listing")
            if row["size_bytes"] > 0
        )

    def _run_feed(self, feed: dict, listing: dict, excluded_keys=()) -> tuple:
        """Simulate one ingest run and return (feed, status, batch keys, resulting watermark, loaded extracts)."""
        watermark = feed["ingest_ds"], feed["ingest_ts"]
        max_days, max_objects = (
            max(read(feed[name], "bigint") or 1, 1)
            for name in ("max_days", "max_objects")
        )
        feed_keys = (
            key
            for key in listing[feed["database_name"], feed["feed_name"]]
            if key not in excluded_keys
        )
        pending_keys = [key for key in feed_keys if self._is_pending(feed, key)]
        window_keys = [
            key
            for key in pending_keys
            if (parse_date(key_parts(key)[2]) - parse_date(watermark[0])).days
            < max_days
        ]
        batch_keys = window_keys[:max_objects]
        batch_keys += [
            key
            for key in window_keys[max_objects:]
            if key_parts(key) == key_parts(batch_keys[-1])
        ]
        if not feed["active"] or not batch_keys:
            return feed, "no_data" if feed["active"] else "inactive", [], watermark, []
        if any(self._members(key) is None for key in batch_keys):
            return feed, "failed", batch_keys, watermark, []
        return (
            feed,
            "succeeded",
            batch_keys,
            key_parts(batch_keys[-1])[2:],
            get_latest_nonempty_extracts(self._extracts_in(feed, batch_keys)),
        )

    @staticmethod
    def _is_pending(feed: dict, key: str) -> bool:
        try:
            match = re.search(feed["pattern"] or "", key, re.ASCII)
        except re.error:
            return False
        ingest_time = key_parts(key)[2:]
        watermark = (feed["ingest_ds"], feed["ingest_ts"])
        return (
            bool(match and parse_date(watermark[0]))
            and ingest_time > watermark
            and ingest_time[0] <= TODAY
        )

    @cached_property
    def _manifest_keys(self) -> dict[tuple, list[str]]:
        keys_by_prefix = defaultdict(list)
        for row in self._rows("run_manifests"):
            try:
                keys = json.loads(row["body"])["keys"]
            except (ValueError, KeyError, TypeError):
                continue
            if isinstance(keys, list) and all(isinstance(key, str) for key in keys):
                prefix = tuple(row["manifest_key"].split("/")[:2])
                keys_by_prefix[prefix] = sorted({*keys_by_prefix[prefix], *keys})
        return keys_by_prefix

    @cached_property
    def _staged_extracts(self) -> dict[str, Extract]:
        files = sorted(self.staged.items())
        extracts = (
            self._extract(key.split("/")[1], key, get_file_name(key), text.encode())
            for key, text in files
        )
        return {extract.origin: extract for extract in extracts if extract}

    @cached_property
    def _staged_load(self) -> list[Extract]:
        return get_latest_nonempty_extracts(self._handed)

    @cached_property
    def _handed(self) -> list[Extract]:
        active_sources = {
            source for source, feed in self.feeds.items() if feed["active"]
        }
        manifest_extracts = (
            e
            for e in self._staged_extracts.values()
            if e.origin in self._manifest_keys[e.source, "unzip_file"]
        )
        return [
            extract for extract in manifest_extracts if extract.source in active_sources
        ]

    @cached_property
    def _staged_columns(self) -> dict[tuple, list]:
        columns = defaultdict(list)
        for extract in self._staged_extracts.values():
            for row in self._bound(extract):
                for name, value in row.items():
                    columns[extract.table, name].append(value)
        return columns

    def _staged_of(self, table: str) -> list[Extract]:
        return [
            extract
            for extract in self._staged_extracts.values()
            if extract.table == table
        ]

    def _members(self, key: str) -> list[tuple[str, bytes]] | None:
        return unzip(self.archives[key]["content"]) if key in self.archives else None

    def _readable_keys(self, feed: dict) -> list[str]:
        feed_keys = self._by_folder(self.archives)[
            feed["database_name"], feed["feed_name"]
        ]
        return [key for key in feed_keys if self._members(key) is not None]

    @staticmethod
    def _by_folder(keys) -> dict[tuple, list[str]]:
        keys_by_prefix = defaultdict(list)
        for key in filter(key_parts, sorted(set(keys))):
            keys_by_prefix[key_parts(key)[:2]].append(key)
        return keys_by_prefix

    def _extracts_in(self, feed: dict, keys: list[str]) -> list[Extract]:
        extracts = (
            self._extract(feed["source"], key, name, data)
            for key in keys
            for name, data in self._members(key)
        )
        return [extract for extract in extracts if extract]

    def _extract(
        self, source: str, origin: str, name: str, data: bytes
    ) -> Extract | None:
        delimiter = self.feeds.get(source, {}).get("delimiters") or "|"
        if table := self._route(name):
            return Extract(
                table,
                source,
                origin,
                name,
                data,
                parse_csv(data.decode(errors="replace"), delimiter),
            )
        return None

    def _route(self, name: str) -> str | None:
        table = ascii_lower(name[8:-4])
        return (
            table
            if parse_date(name[:8])
            and table in self.specs
            and ascii_lower(name[-4:]) == ".csv"
            else None
        )

    def _source_columns(self, table: str) -> list[str]:
        return [
            field["name"].lower()
            for field in json.loads(self.specs[table]["source_schema"])["fields"]
        ]

    def _target(self, table: str) -> list[tuple[str, str]]:
        return [
            tuple(column.values()) for column in self.specs[table]["target_schema"][:-7]
        ]

    def _bound(self, extract: Extract) -> list[dict]:
        columns = self._source_columns(extract.table)
        padded = (fields + [""] * len(columns) for fields in extract.records)
        return [
            {name: value or None for name, value in zip(columns, fields)}
            for fields in padded
        ]

    def _typed(self, extract: Extract) -> list[list]:
        target_schema = self._target(extract.table)
        return [
            [read(row[name], dtype) for name, dtype in target_schema]
            for row in self._bound(extract)
        ]

    def _totals(self, extract: Extract) -> tuple[int, int]:
        return len(extract.records), sum(
            len(format_row(row)) for row in self._typed(extract)
        )

    def _stored_records(self, extracts):
        for extract in extracts:
            lineage = extract.source, extract.name, extract.business_date, "run-1"
            yield from (
                (extract.table, *lineage, format_row(row))
                for row in self._typed(extract)
            )

    def _rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.data_dir}/{table}.parquet").to_pylist()
