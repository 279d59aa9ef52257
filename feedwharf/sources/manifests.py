"""Read and write manifests: JSON key lists passed between steps of a run, at ``<source>/<kind>/<run id>.json``."""

import json
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.operators.expand import expand_rows, for_each_group
from feedwharf.session import repartition_paths
from feedwharf.sources.object_store import ObjectStore

# Directory names for the two manifest kinds: raw keys selected by a listing, and staging keys of extracted members.
LISTING_KIND = "s3_listings"
MEMBERS_KIND = "unzip_file"

# A manifest has one key per line between these markers, so it can be read in chunks of ``KEYS_PER_CHUNK`` keys.
OPENING, CLOSING = b'{"keys": [\n', b"\n]}\n"
KEYS_PER_CHUNK = 10_000


def parse_manifests(manifests_df: DataFrame) -> DataFrame:
    """Parse each ``body``, returning ``manifest_key`` and ``keys`` (null unless the body is a valid key list).

    ``from_json`` alone would coerce numbers to strings and ignore trailing text. To catch both, elements are parsed as
    variants, and a sentinel is appended that is only parsed in the expected position if the body is well formed.
    """
    document = F.concat(F.lit("["), "body", F.lit(', {"end_of_manifest": true}]'))
    schema_ddl = "array<struct<keys: array<variant>, end_of_manifest: boolean>>"
    parsed_df = manifests_df.withColumn(
        "parts", F.from_json(document, schema_ddl, {"allowSingleQuotes": "false"})
    )

    elements = F.get("parts", 0)["keys"]
    is_complete = (F.size("parts") == 2) & F.get("parts", 1)["end_of_manifest"]
    all_strings = F.forall(
        elements, lambda element: F.schema_of_variant(element).eqNullSafe("STRING")
    )
    return parsed_df.select(
        "manifest_key",
        F.when(is_complete & all_strings, elements.cast("array<string>")).alias("keys"),
    )


def explode_manifests(manifests_df: DataFrame) -> DataFrame:
    """Return one row per manifest and listed key. Empty or malformed manifests produce one row at position 0."""
    is_valid = F.col("keys").isNotNull()
    return (
        parse_manifests(manifests_df)
        .withColumns(
            {
                "num_keys": F.when(is_valid, F.size("keys")).otherwise(0),
                "valid": is_valid,
            }
        )
        .select(
            "manifest_key",
            "num_keys",
            "valid",
            F.posexplode_outer("keys").alias("index", "object_key"),
        )
        .withColumn("position", F.coalesce(F.col("index") + 1, F.lit(0)))
        .select("manifest_key", "position", "object_key", "num_keys", "valid")
    )


def get_manifest_keys(manifests_df: DataFrame, kind: str) -> DataFrame:
    """Return ``source`` and ``object_key`` from manifests of the given kind, deduplicated within each manifest."""
    return parse_manifests(
        manifests_df.filter(keys.get_key_segment("manifest_key", 2) == kind)
    ).select(
        keys.get_key_segment("manifest_key", 1).alias("source"),
        F.explode(F.array_distinct("keys")).alias("object_key"),
    )


def extract_run_id(manifest_key: str) -> Column:
    """Extract the run ID from a manifest key, ignoring the part number that manifests in older lakes may have."""
    return F.regexp_replace(
        keys.get_file_name(manifest_key), r"(\.[0-9]+)?\.json\z", ""
    )


def read_manifest_files(
    spark: SparkSession, root: str, run_id: str | None = None
) -> DataFrame:
    """Read the manifests under ``root`` as ``manifest_key`` and ``body`` rows.

    If ``run_id`` is given, only that run's manifests are read, without listing the others. A large manifest is split
    into several rows, each with a self-contained body holding a subset of the keys.
    """
    store = ObjectStore(spark, root)

    def read_source(source: str) -> Iterator[tuple]:
        run_keys = (
            f"{source}/{kind}/{run_id}.json" for kind in (LISTING_KIND, MEMBERS_KIND)
        )
        for key in (
            run_keys
            if run_id
            else (key for key, *_ in store.objects(source) if key.endswith(".json"))
        ):
            try:
                with store.open(key) as stream:
                    yield from (
                        (key, body.decode(errors="replace"))
                        for body in _split_manifest(stream)
                    )
            except FileNotFoundError:
                continue

    root_df = spark.range(1, numPartitions=1).select(F.lit("").alias("prefix"))
    sources_df = expand_rows(
        root_df, lambda prefix: zip(store.folders(prefix)), ["prefix"], "source string"
    )
    return expand_rows(
        repartition_paths(sources_df, "source"),
        read_source,
        ["source"],
        "manifest_key string, body string",
    )


def write_manifests(keys_df: DataFrame, root: str, kind: str, run_id: str) -> None:
    """Write one manifest of sorted keys for each ``source`` that has any ``object_key``. ``keys_df`` is read twice.

    Keys are range-partitioned, sorted and encoded in parallel. One task per feed then streams the chunks to its file.
    """
    store = ObjectStore(keys_df.sparkSession, root)

    def write_manifest(source: str, chunks: Iterator[tuple]) -> None:
        with store.create(f"{source}/{kind}/{run_id}.json") as stream:
            for index, (_, _, lines) in enumerate(chunks):
                stream.write((b",\n" if index else OPENING) + lines.encode())
            stream.write(CLOSING)

    sort_cols = ["source", "object_key"]
    sorted_df = (
        keys_df.select(sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    chunks_df = sorted_df.mapInArrow(
        _encode_chunks, "source string, first_key string, lines string"
    )
    for_each_group(chunks_df, ["first_key"], write_manifest)


def _encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = []
        for source, rows in groupby(zip(*batch.to_pydict().values()), itemgetter(0)):
            source_keys = [key for _, key in rows]
            lines = json.dumps(source_keys, separators=(",\n", ":"))[1:-1]
            chunks.append(
                {"source": source, "first_key": source_keys[0], "lines": lines}
            )
        yield pa.RecordBatch.from_pylist(chunks)


def _split_manifest(stream: BinaryIO) -> Iterator[bytes]:
    """Split a manifest into self-contained JSON chunks at line boundaries.

    A manifest in any other format is not split, and a truncated manifest yields a malformed final chunk.
    """
    first_line = stream.readline()
    lines = b"".join(islice(stream, KEYS_PER_CHUNK))
    while first_line == OPENING and lines.endswith(b'",\n'):
        yield first_line + lines.removesuffix(b",\n") + CLOSING
        lines = b"".join(islice(stream, KEYS_PER_CHUNK))
    yield first_line + lines + stream.read()
