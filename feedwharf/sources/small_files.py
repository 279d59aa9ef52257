"""Read and write tables with many small partitions on mounted storage, where per-file overhead dominates.

On such storage Hadoop spawns a process for each file and directory it creates, unless its native library is installed,
and Spark's scan collects all paths on the driver and sets up a reader for each. Here Spark only distributes the rows or
paths, and its tasks open the files with Arrow. The on-disk layout is that of a standard partitioned Parquet table.
"""

import json
import os
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import attrgetter
from pathlib import Path
from statistics import median
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from feedwharf.errors import TableReadError
from feedwharf.folders import Folder
from feedwharf.functions.columns import create_literal_df
from feedwharf.functions.quoting import quote_identifier, quote_identifiers
from feedwharf.operators.expand import BATCH_BYTES, BATCH_ROWS, expand_rows
from feedwharf.scratch import materialize
from feedwharf.session import allocate_tasks, repartition_paths

# Parquet footer metadata key under which Spark stores its schema.
SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"

# The null placeholder and the characters that are percent-encoded in partition directory names.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Use this reader if a table has at least this many files and the median size of the first ones is below this limit.
MANY_FILES, SMALL_FILE_BYTES = 64, 1 << 20

# Minimum number of files, or bytes, that justifies the overhead of a task.
LEAST_TASK_FILES, LEAST_TASK_BYTES = 500, 4 << 20

# Approximate number of tasks per core, shared by all tables that are read together.
TASKS_PER_CORE = 4

# Below this row count, dictionary encoding only increases the file size.
MIN_DICTIONARY_ROWS = 200

# Below this row count, min/max column statistics cost more to write and read than they could save.
MIN_STATISTICS_ROWS = 100

PRIMITIVE_TYPES = (StringType, BooleanType, NumericType, DateType, TimestampType)
CODECS = {
    "snappy": "snappy",
    "gzip": "gzip",
    "zstd": "zstd",
    "none": "none",
    "uncompressed": "none",
}


class RowChunk(NamedTuple):
    """A batch of rows from the named partition or file, with its approximate size in bytes."""

    name: str
    rows: pa.RecordBatch
    size: int


def mounted_folder(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]
) -> Path | None:
    """Return a partitioned table's directory if it is on mounted storage and Arrow writes its values as Spark does."""
    scheme, _, folder = Folder(spark, path).uri.partition(":")
    rebase_modes = {
        spark.conf.get(f"spark.sql.parquet.{kind}RebaseModeInWrite").upper()
        for kind in ("datetime", "int96")
    }
    is_compatible = (
        all(isinstance(field.dataType, PRIMITIVE_TYPES) for field in schema)
        and "LEGACY" not in rebase_modes
    )
    is_partitioned = set() < set(partition_by) < set(schema.names)
    return (
        Path(folder)
        if scheme == "file" and is_compatible and is_partitioned and _get_codec(spark)
        else None
    )


def write_partition_files(
    rows: DataFrame, table: Path, partition_by: Sequence[str], replaced: Path | None
) -> None:
    """Write rows to a partitioned table. Each task writes one file per partition it has rows for.

    Files are staged in a hidden directory and committed only after all rows are written, so a failed job leaves the
    table unchanged. If ``replaced`` is given, existing partitions are overwritten after being moved there intact, into
    a new backup directory for each write. Otherwise the files are appended. Existing files are never deleted.
    """
    is_new = not table.exists()
    write_id = uuid.uuid4().hex
    staging_dir = (table.parent if is_new else table) / f".draft-{write_id}"
    data_schema = StructType(
        [field for field in rows.schema if field.name not in partition_by]
    )
    data_cols = data_schema.names
    footer = {SPARK_SCHEMA_KEY: _serialize_footer_schema(data_schema)}
    codec = _get_codec(rows.sparkSession)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}-{write_id}.parquet"
        for values, chunks in groupby(
            _split_by_partition(batches, data_cols), attrgetter("name")
        ):
            folder = "/".join(
                "=".join(map(_escape_path_name, pair))
                for pair in zip(partition_by, json.loads(values))
            )
            _write_file(
                map(_concat_chunks, _group_chunks(chunks)),
                f"{staging_dir}/{folder}",
                file_name,
                footer,
                codec,
            )
        return iter(())

    value_exprs = (
        f"coalesce(nullif(CAST({name} AS string), ''), '{HIVE_DEFAULT_PARTITION}')"
        for name in quote_identifiers(partition_by)
    )
    keyed_df = rows.withColumn(
        "_partition", F.expr(f"to_json(array({', '.join(value_exprs)}))")
    )
    write_df = keyed_df.sortWithinPartitions("_partition").mapInArrow(
        write_batches, "nothing boolean"
    )
    staging_dir.mkdir(parents=True)
    try:
        write_df.write.format("noop").mode("append").save()
        if is_new:
            (staging_dir / "_SUCCESS").touch()
            staging_dir.rename(table)
        else:
            backup_dir = (
                replaced and f"{replaced}/{datetime.now(UTC):%Y%m%d%H%M%S}-{write_id}"
            )
            _commit_partitions(
                str(staging_dir), str(table), len(partition_by), backup_dir
            )
            (table / "_SUCCESS").touch()
            rows.sparkSession.catalog.refreshByPath(f"file:{table}")
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)


def has_many_small_files(table: Path, partition_by: Sequence[str]) -> bool:
    """Check if ``read_small_files`` suits a table. Streaming sinks are left to Spark, which uses their metadata log."""
    if not table.is_dir() or (table / "_spark_metadata").exists():
        return False
    sample = list(islice(_walk_files(str(table)), MANY_FILES))
    layout_matches = all(
        list(_parse_partition_values(os.path.relpath(path, table)))
        == list(partition_by)
        for path in sample
    )
    return (
        len(sample) == MANY_FILES
        and layout_matches
        and median(map(os.path.getsize, sample)) < SMALL_FILE_BYTES
    )


def list_files(spark: SparkSession, tables: Mapping[str, Path]) -> dict[str, DataFrame]:
    """List the ``path`` of each table's current data files, spread evenly across tasks. One job lists all tables."""

    def list_top_level(folder: str) -> Iterator[tuple]:
        return ((entry.path,) for entry in _iter_visible_entries(folder))

    def list_file_sizes(root: str) -> Iterator[tuple]:
        return (
            (path, os.path.getsize(path))
            for path in (_walk_files(root) if os.path.isdir(root) else [root])
        )

    table_rows = [
        {"table_name": name, "folder": str(folder)} for name, folder in tables.items()
    ]
    roots_df = create_literal_df(spark, table_rows, "table_name string, folder string")
    entries_df = repartition_paths(
        expand_rows(roots_df, list_top_level, ["folder"], "top string", ["table_name"]),
        "top",
    )
    files_df = expand_rows(
        entries_df,
        list_file_sizes,
        ["top"],
        "path string, bytes bigint",
        ["table_name"],
    )
    files_df = materialize(repartition_paths(files_df, "path"))
    workload = F.count("*") / LEAST_TASK_FILES + F.sum("bytes") / LEAST_TASK_BYTES
    task_counts = allocate_tasks(
        spark,
        dict(files_df.groupBy("table_name").agg(workload).collect()),
        TASKS_PER_CORE,
    )
    return {
        name: files_df.where(F.col("table_name") == name).coalesce(
            task_counts.get(name, 1)
        )
        for name in tables
    }


def read_small_files(
    files: DataFrame, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Read one table's files, listed by ``path``, with ``schema``. Columns missing from a file are null."""
    partition_cols = [name for name in schema.names if name in partition_by]
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in partition_cols else f
            for f in schema
        ]
    )
    arrow_schema = to_arrow_schema(read_schema)
    data_cols = {name.lower() for name in schema.names if name not in partition_cols}

    def read_chunks(paths: Iterable[str]) -> Iterator[RowChunk]:
        for path in paths:
            with pa.OSFile(path) as stream:
                # Fetch a small file in a single request instead of one per column.
                source = (
                    pa.BufferReader(stream.read_buffer())
                    if stream.size() < SMALL_FILE_BYTES
                    else stream
                )
                file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
                file_cols = file.schema_arrow.names
                selected_cols = [
                    name for name in file_cols if name.lower() in data_cols
                ] or file_cols[:1]
                for rows in file.iter_batches(
                    BATCH_ROWS, columns=selected_cols, use_threads=False
                ):
                    yield RowChunk(path, rows, rows.get_total_buffer_size())

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _group_chunks(
            read_chunks(path for batch in batches for path in batch["path"].to_pylist())
        ):
            rows = _concat_chunks(group).combine_chunks()
            cols_by_name = {
                name.lower(): column
                for name, column in zip(rows.column_names, rows.columns)
            }
            partition_runs = [
                (_parse_partition_values(chunk.name), chunk.rows.num_rows)
                for chunk in group
            ]
            for name in partition_cols:
                partition_values = chain.from_iterable(
                    [values[name]] * count for values, count in partition_runs
                )
                cols_by_name[name.lower()] = pa.array(
                    list(partition_values), pa.string()
                )
            columns = [
                _cast_to_field(
                    cols_by_name.get(field.name.lower()), field, rows.num_rows
                )
                for field in arrow_schema
            ]
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    cast_exprs = (
        f"CAST({quote_identifier(f.name)} AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
        for f in schema
    )
    return (
        files.select("path")
        .mapInArrow(read_batches, read_schema)
        .selectExpr(*cast_exprs)
    )


def _get_codec(spark: SparkSession) -> str | None:
    return CODECS.get(spark.conf.get("spark.sql.parquet.compression.codec").lower())


def _serialize_footer_schema(schema: StructType) -> str:
    """Serialize a schema exactly as Spark does, so that both writers produce the same footer for the same schema."""
    fields = [
        {
            key: field.jsonValue()[key]
            for key in ("name", "type", "nullable", "metadata")
        }
        for field in schema
    ]
    return json.dumps(
        {"type": "struct", "fields": fields}, separators=(",", ":"), ensure_ascii=False
    )


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[RowChunk]:
    """Split batches by partition. Chunk sizes are prorated by row count, as measuring a slice visits every column."""
    for batch in batches:
        runs = pc.run_end_encode(batch["_partition"])
        rows = batch.select(columns)
        size = batch.nbytes
        ends = runs.run_ends.to_pylist()
        for values, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield RowChunk(
                values,
                rows.slice(start, end - start),
                size * (end - start) // len(batch),
            )


def _group_chunks(chunks: Iterable[RowChunk]) -> Iterator[list[RowChunk]]:
    """Group consecutive chunks with the same schema into about ``BATCH_BYTES``, including per-column overhead."""
    for _, same_schema_chunks in groupby(chunks, lambda chunk: chunk.rows.schema):
        group, size = [], 0
        for chunk in same_schema_chunks:
            group.append(chunk)
            size += chunk.size + 1024 * chunk.rows.num_columns
            if size >= BATCH_BYTES:
                yield group
                group, size = [], 0
        if group:
            yield group


def _concat_chunks(group: list[RowChunk]) -> pa.Table:
    return pa.Table.from_batches([chunk.rows for chunk in group])


def _write_file(
    row_groups: Iterator[pa.Table], folder: str, name: str, footer: dict, codec: str
) -> None:
    """Write a Parquet file atomically via a hidden temp file, so that failed or duplicate task attempts are safe."""
    os.makedirs(folder, exist_ok=True)
    first = next(row_groups)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    options = {
        "compression": codec,
        "use_dictionary": first.num_rows >= MIN_DICTIONARY_ROWS,
        "store_schema": False,
    }
    options["write_statistics"] = first.num_rows >= MIN_STATISTICS_ROWS
    with pa.output_stream(temp_path, None, 1 << 16) as stream, pq.ParquetWriter(
        stream, first.schema, **options
    ) as writer:
        for row_group in chain([first], row_groups):
            writer.write_table(row_group)
        writer.add_key_value_metadata(footer)
    os.rename(temp_path, f"{folder}/{name}")


def _commit_partitions(
    staging_dir: str, table: str, depth: int, kept: str | None
) -> None:
    """Move staged partitions, ``depth`` levels deep, into the table. Existing ones first move to ``kept``, if given."""
    exists_in_table = {
        entry.name: os.path.exists(f"{table}/{entry.name}")
        for entry in _iter_visible_entries(staging_dir)
    }
    if kept and depth == 1 and any(exists_in_table.values()):
        os.makedirs(kept, exist_ok=True)
    for name in exists_in_table:
        staged_path = f"{staging_dir}/{name}"
        target_path = f"{table}/{name}"
        if not exists_in_table[name]:
            os.rename(staged_path, target_path)
        elif depth > 1 or not kept:
            _commit_partitions(
                staged_path, target_path, depth - 1, kept and f"{kept}/{name}"
            )
        else:
            os.rename(target_path, f"{kept}/{name}")
            try:
                os.rename(staged_path, target_path)
            except OSError:
                os.rename(f"{kept}/{name}", target_path)
                raise


def _escape_path_name(text: str) -> str:
    return ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)


def _parse_partition_values(path: str) -> dict[str, str | None]:
    pairs = (folder.partition("=") for folder in path.split("/")[:-1])
    return {
        unquote(name): None if value == HIVE_DEFAULT_PARTITION else unquote(value)
        for name, _, value in pairs
    }


def _iter_visible_entries(folder: str) -> Iterator[os.DirEntry]:
    """Yield directory entries, skipping the marker files, checksums and in-progress writes that readers ignore."""
    with os.scandir(folder) as entries:
        for entry in entries:
            is_marker = entry.name.startswith("_") and "=" not in entry.name
            if not (
                is_marker
                or entry.name.startswith(".")
                or entry.name.endswith("._COPYING_")
            ):
                yield entry


def _walk_files(folder: str) -> Iterator[str]:
    for entry in _iter_visible_entries(folder):
        yield from _walk_files(entry.path) if entry.is_dir() else [entry.path]


def _cast_to_field(
    column: pa.Array | pa.ChunkedArray | None, field: pa.Field, count: int
) -> pa.Array | pa.ChunkedArray:
    """Cast a column to the field's type. Width or unit may differ; incompatible types require a migration."""
    if column is None:
        return pa.nulls(count, field.type)
    type_checks = (
        pa.types.is_timestamp,
        pa.types.is_integer,
        pa.types.is_floating,
        pa.types.is_decimal,
    )
    is_widened = pa.types.is_integer(column.type) and (
        pa.types.is_decimal(field.type) or field.type == pa.float64()
    )
    if (
        column.type == field.type
        or is_widened
        or any(check(column.type) and check(field.type) for check in type_checks)
    ):
        return column.cast(field.type)
    raise TableReadError(
        f"The column {field.name} is stored as {column.type}, not as {field.type}"
    )
