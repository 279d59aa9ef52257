"""Read and write partitioned Parquet tables."""

import logging
import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwharf.errors import ConfigurationError, TableReadError, TableWriteError
from feedwharf.folders import SUCCESS_MARKER_OPTIONS, NO_CHECKSUM_OPTIONS, Folder
from feedwharf.functions.quoting import quote_identifiers
from feedwharf.operators.conform import conform_to_schema
from feedwharf.operators.setops import union_all
from feedwharf.session import core_count, session_settings, unsorted_writes
from feedwharf.sources.small_files import mounted_folder, write_partition_files

log = logging.getLogger(__name__)

# Full rewrites of a table go to sibling directories with this suffix. The latest complete version is current.
VERSION_SUFFIX_PATTERN = re.compile(r"\.v([0-9]+)\Z")

# A task buffers one row group in memory per open file.
ROW_GROUP_BYTES = 16 << 20

# Each compacted partition adds a scan to the query plan, so a job takes just enough to keep the cores busy.
COMPACTION_TASKS_PER_CORE = 4


class PathReadResult(NamedTuple):
    """The rows read from the matching paths, and the patterns that matched nothing."""

    rows: DataFrame
    dropped: list[str]


def write_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    *,
    mode: str = "overwrite",
    files_per_partition: int = 0,
    rebalance: bool = False,
    gathered: bool = False,
    many_small: bool = False,
    replaced: str | None = None,
) -> None:
    """Overwrite or append to the partitions present in ``rows``, depending on ``mode``. Others are left untouched.

    ``files_per_partition`` caps the number of files written per partition, and therefore its write parallelism.
    With 0 there is no limit and no shuffle: each task writes one file per partition it has rows for. If the input
    has many interleaved partitions, ``rebalance`` clusters the rows by partition first, splitting large ones. With
    ``gathered`` the caller guarantees that each partition is already in a single task, so a limit needs no shuffle.
    Set ``many_small`` when file creation dominates the cost: given a file limit and mounted storage, the write then
    uses ``write_partition_files``. That backs up overwritten partitions to the ``replaced`` directory, which must be
    on the same storage and defaults to ``<path>.replaced``.
    """
    if mode not in ("overwrite", "append"):
        raise ConfigurationError(f"The mode is 'overwrite' or 'append', not {mode!r}")
    if mode == "overwrite" and not partition_by:
        raise ConfigurationError(
            f"Overwriting needs a partition column; without one it would remove all of {path}"
        )
    if files_per_partition < 0:
        raise ConfigurationError("A file limit is 0 or more")
    options = {
        "partitionOverwriteMode": "dynamic",
        **SUCCESS_MARKER_OPTIONS,
        **NO_CHECKSUM_OPTIONS,
    }
    options["parquet.block.size"] = str(ROW_GROUP_BYTES)
    # A new table has nothing to overwrite, and appending avoids moving every partition a second time.
    mode = mode if Folder(rows.sparkSession, path).exists() else "append"
    if files_per_partition:
        rows = (
            rows
            if gathered
            else _repartition_with_salt(rows, partition_by, files_per_partition)
        )
        options["maxRecordsPerFile"] = "0"
    elif rebalance:
        rows = rows.hint("rebalance", *partition_by)
    get_mounted_dir = partial(
        mounted_folder, rows.sparkSession, schema=rows.schema, partition_by=partition_by
    )
    table_dir = many_small and files_per_partition and get_mounted_dir(path)
    try:
        with small_write_tasks(rows.sparkSession), unsorted_writes(rows.sparkSession):
            if table_dir and mode == "append":
                write_partition_files(rows, table_dir, partition_by, None)
            elif table_dir and (
                backup_dir := get_mounted_dir(replaced or f"file:{table_dir}.replaced")
            ):
                write_partition_files(rows, table_dir, partition_by, backup_dir)
            else:
                rows.write.mode(mode).options(**options).partitionBy(
                    *partition_by
                ).parquet(path)
    except (PySparkException, Py4JJavaError, OSError) as error:
        raise TableWriteError(f"Cannot write the table at {path}") from error


def write_compacted(
    spark: SparkSession,
    source: str,
    path: str,
    partition_by: Sequence[str],
    schema: StructType | str,
) -> None:
    """Compact each partition of the table at ``source`` into a single file in the table at ``path``.

    Each task reads only the directory of the partition it writes, so there is no shuffle.
    """
    if not partition_by:
        raise ConfigurationError(f"Compacting {source} needs its partition columns")
    folders = [
        f"{source}/{name}"
        for name in Folder(spark, source).matches("/".join("*=*" for _ in partition_by))
    ]
    batch_size = COMPACTION_TASKS_PER_CORE * core_count(spark)
    # Spark runs a union in a single task if every input has exactly one partition. This input has none to avoid that.
    empty_df = read_files(spark, source, [], schema)
    for start in range(0, max(len(folders), 1), batch_size):
        dfs = [
            read_files(spark, source, [folder], schema).coalesce(1)
            for folder in folders[start : start + batch_size]
        ]
        write_partitions(
            union_all([empty_df, *dfs]),
            path,
            partition_by,
            files_per_partition=1,
            gathered=True,
        )


def write_version(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    files_per_partition: int = 0,
) -> None:
    """Replace a table by writing a new version, which becomes current only once complete. Old versions are kept."""
    spark = rows.sparkSession
    if Folder(spark, path).exists():
        path = f"{path}.v{max(_list_versions(spark, path, ''), default=0) + 1}"
    write_partitions(
        rows,
        path,
        partition_by,
        mode="append",
        files_per_partition=files_per_partition,
        many_small=True,
    )


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the table's latest complete version, or the original ``path`` if there is none."""
    complete_versions = _list_versions(spark, path, "/_SUCCESS")
    return f"{path}.v{max(complete_versions)}" if complete_versions else path


def write_batch(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    target: Sequence[Sequence[str]] | None = None,
    **write_options: str | int | bool,
) -> bool:
    """Write a batch with ``write_partitions``, conformed to ``target`` if given. Return False if the batch is empty."""
    rows = rows if target is None else conform_to_schema(rows, target)
    if rows.isEmpty():
        log.info("No new data for %s", path)
        return False
    write_partitions(rows, path, partition_by, **write_options)
    return True


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table. Partition values are typed by ``schema``; without one they stay strings and keep leading zeros.

    If a schema is given and the table does not exist, return an empty DataFrame.
    """
    return read_files(
        spark, path, [path] if Folder(spark, path).exists() else [], schema
    )


def read_paths(
    spark: SparkSession,
    path: str,
    patterns: Sequence[str],
    schema: StructType | str | None = None,
) -> PathReadResult:
    """Read only the table subdirectories that match ``patterns``, preserving the partition columns in their paths."""
    table = Folder(spark, path)
    has_match = {pattern: table.has_match(pattern) for pattern in patterns}
    dropped = [pattern for pattern, exists in has_match.items() if not exists]
    if dropped:
        log.warning(
            "Dropped %d of %d paths below %s that match nothing: %s",
            len(dropped),
            len(has_match),
            path,
            dropped,
        )
    folders = [f"{path}/{pattern}" for pattern, exists in has_match.items() if exists]
    return PathReadResult(read_files(spark, path, folders, schema), dropped)


def read_files(
    spark: SparkSession, base: str, paths: list[str], schema: StructType | str | None
) -> DataFrame:
    """Read files or directories of the table at ``base``, preserving the partition columns in their paths."""
    if not paths:
        if schema is None:
            raise TableReadError(
                f"Nothing to read at {base}, and no schema for an empty result"
            )
        return spark.read.schema(schema).parquet()
    reader = spark.read.option("basePath", base)
    try:
        with partition_discovery(spark):
            return (reader if schema is None else reader.schema(schema)).parquet(*paths)
    except (PySparkException, Py4JJavaError) as error:
        raise TableReadError(f"Cannot read the table at {base}") from error


def compute_partition_sizes(table: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``file_count`` for each partition of a table returned by ``read_table``."""
    files_df = table.groupBy(*partition_by, "_metadata.file_name").count()
    return files_df.groupBy(*partition_by).agg(
        F.sum("count").alias("row_count"), F.count("*").cast("int").alias("file_count")
    )


def small_write_tasks(spark: SparkSession) -> AbstractContextManager:
    """Use smaller write tasks. Spark sizes tasks by bytes, which understates the cost of file opens and encoding."""
    return session_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.files.openCostInBytes": "512k",
        },
    )


def partition_discovery(spark: SparkSession) -> AbstractContextManager:
    """List partitions with one task per core instead of one per directory, and disable type inference and stats."""
    return session_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                core_count(spark)
            ),
            "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
            "spark.sql.hive.gatherFastStats": "false",
        },
    )


def _repartition_with_salt(
    rows: DataFrame, partition_by: Sequence[str], slots: int
) -> DataFrame:
    """Spread each partition over at most ``slots`` tasks. The salt is a row hash, so retries are deterministic."""
    salt = (
        F.pmod(F.xxhash64(*quote_identifiers(rows.columns)), F.lit(slots))
        if slots > 1
        else F.lit("only")
    )
    return rows.repartition(*quote_identifiers(partition_by), salt)


def _list_versions(spark: SparkSession, path: str, holding: str) -> list[int]:
    parent, _, name = path.rpartition("/")
    folders = (
        entry.partition("/")[0]
        for entry in Folder(spark, parent).matches(f"{name}.v*{holding}")
    )
    return [
        int(match[1])
        for folder in folders
        if (match := VERSION_SUFFIX_PATTERN.fullmatch(folder, len(name)))
    ]
