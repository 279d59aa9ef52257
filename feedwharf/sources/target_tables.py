"""Read, write and register the target tables in a storage area, with one folder per configured table."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwharf.errors import TableWriteError
from feedwharf.folders import Folder
from feedwharf.functions import keys
from feedwharf.functions.quoting import quote_identifier, quote_identifiers
from feedwharf.functions.readings import row_text
from feedwharf.operators.conform import TargetColumn, conform_to_schema, with_lineage
from feedwharf.operators.fan_out import fan_out
from feedwharf.operators.joins import join_lookup
from feedwharf.operators.records import (
    BLOCK_COLUMNS,
    bind_columns,
    make_record_splitter,
)
from feedwharf.operators.setops import union_all
from feedwharf.run import Run
from feedwharf.scratch import materialize
from feedwharf.session import run_concurrently
from feedwharf.sources import object_store, small_files
from feedwharf.sources.catalog import (
    CatalogTable,
    create_database,
    materialize_catalog_scan,
)
from feedwharf.sources.parquet import (
    get_current_version_path,
    partition_discovery,
    read_table,
    small_write_tasks,
    write_partitions,
    write_version,
)
from feedwharf.sources.specs import Specs

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """Result of a load: the tables written successfully and the error for each failed table."""

    written: list[str]
    failed: dict[str, TableWriteError]

    def require_success(self) -> None:
        if self.failed:
            raise TableWriteError(
                f"Cannot write the tables {sorted(self.failed)}"
            ) from self.failed[min(self.failed)]


@dataclass(frozen=True)
class TargetTables:
    """Tables with the target schemas from ``specs``, followed by any ``extra_columns`` as strings."""

    spark: SparkSession
    folder: str
    specs: Specs
    extra_columns: tuple[str, ...] = ()

    def path(self, name: str) -> str:
        return get_current_version_path(self.spark, f"{self.folder}/{name}")

    def columns(self, name: str) -> list[TargetColumn]:
        return [
            *self.specs[name].target,
            *(TargetColumn(column, "string") for column in self.extra_columns),
        ]

    def schema(self, name: str) -> StructType:
        return StructType.fromDDL(self._layout(name))

    def load(
        self,
        blocks: DataFrame,
        run: Run,
        on_written: Callable[[str], None] | None = None,
        files: DataFrame | None = None,
    ) -> LoadResult:
        """Overwrite partitions with records parsed from text blocks. Write failures are isolated per table.

        ``blocks`` must have ``table_name``, ``source``, ``input_file_name``, ``file_order`` and the extra columns. It
        is scanned once, then the tables are written concurrently. ``on_written`` is called for each table written.
        If the source ``files`` are provided, tables with one block per partition are written without a shuffle.
        """
        split_records = make_record_splitter()
        multi_block_tables = (
            self.specs if files is None else _find_multi_block_tables(files)
        )

        def load_table(name: str, table_blocks: DataFrame) -> TableWriteError | None:
            try:
                self.write(
                    name,
                    split_records(table_blocks),
                    whole_files=name not in multi_block_tables,
                )
            except TableWriteError as error:
                log.exception("Run %s could not write %s", run.run_id, name)
                return error
            if on_written:
                on_written(name)
            return None

        required_columns = [
            "table_name",
            "source",
            "input_file_name",
            "file_order",
            *self.extra_columns,
            *BLOCK_COLUMNS,
        ]
        blocks = blocks.select(
            *required_columns, *{"options"}.intersection(blocks.columns)
        )
        with small_write_tasks(blocks.sparkSession):
            errors = fan_out(
                with_lineage(blocks, run), "table_name", self.widest_first(), load_table
            )
        return LoadResult(
            written=[name for name, error in errors.items() if not error],
            failed={name: error for name, error in errors.items() if error},
        )

    def write(self, name: str, records: DataFrame, whole_files: bool = False) -> None:
        """Map ``fields`` to columns, conform to the schema and overwrite partitions. Requires lineage columns.

        Each partition keeps only the rows from its latest file by ``file_order``, or all rows if that column is absent.
        """
        spec = self.specs[name]
        df = bind_columns(records.drop("table_name"), spec.source_columns)
        if spec.has_partition_per_file or "file_order" not in records.columns:
            df = conform_to_schema(df, self.columns(name))
        else:
            df = _filter_latest_file_rows(
                conform_to_schema(df, [*self.columns(name), ("file_order", "string")]),
                spec.partition_by,
            )
        self.replace_partitions(
            name, df, gathered=whole_files and spec.has_partition_per_file
        )

    def replace_partitions(
        self, name: str, df: DataFrame, gathered: bool = False
    ) -> None:
        """Overwrite the partitions present in the conformed ``df``. An unpartitioned table is fully overwritten."""
        spec = self.specs[name]
        if spec.partition_by:
            write_options = {
                "files_per_partition": spec.files_per_partition,
                "gathered": gathered,
                "many_small": True,
            }
            write_partitions(
                df,
                self.path(name),
                spec.partition_by,
                replaced=f"{self.folder}.replaced/{name}",
                **write_options,
            )
        else:
            self.rewrite(name, df)
        log.info("Wrote %s in %s", name, self.folder)

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Atomically replace the entire table with a new version."""
        spec = self.specs[name]
        write_version(
            df, f"{self.folder}/{name}", spec.partition_by, spec.files_per_partition
        )

    def widest_first(self) -> list[str]:
        """Return table names by descending column count, so the slowest jobs start first to avoid stragglers."""
        return sorted(self.specs, key=lambda name: -len(self.specs[name].target))

    def stored(self) -> list[str]:
        """Return the names of the tables whose folders exist."""
        folders = set(Folder(self.spark, self.folder).matches("*"))
        return [name for name in self.specs if name in folders]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), self._layout(name))

    def read_whole(self, columns: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
        """Scan the given columns of each table in full. Tables with many small files are listed and read on executors."""

        def find_small_files_folder(name: str) -> Path | None:
            partition_by = self.specs[name].partition_by
            folder = small_files.mounted_folder(
                self.spark, self.path(name), self.schema(name), partition_by
            )
            return (
                folder
                if folder and small_files.has_many_small_files(folder, partition_by)
                else None
            )

        candidates = zip(
            columns, run_concurrently(self.spark, find_small_files_folder, columns)
        )
        folders = {name: folder for name, folder in candidates if folder}
        files = small_files.list_files(self.spark, folders) if folders else {}

        def read_columns(name: str) -> DataFrame:
            if name not in folders:
                return self.read(name).selectExpr(*quote_identifiers(columns[name]))
            partition_by = self.specs[name].partition_by
            required_columns = {
                column.lower() for column in (*columns[name], *partition_by)
            }
            schema = StructType(
                [
                    field
                    for field in self.schema(name)
                    if field.name.lower() in required_columns
                ]
            )
            return small_files.read_small_files(
                files[name], schema, partition_by
            ).selectExpr(*quote_identifiers(columns[name]))

        with partition_discovery(self.spark):
            return dict(
                zip(columns, run_concurrently(self.spark, read_columns, columns))
            )

    def read_all(self, *columns: str, database: str | None = None) -> DataFrame:
        """Union all stored tables, reading from their folders or from the catalog if ``database`` is given.

        The result has ``table_name`` followed by ``columns``: shared string columns, or the serialized ``row_text``
        or ``partition_values``.
        """

        def get_serialized_columns(name: str) -> dict[str, Sequence[str]]:
            spec = self.specs[name]
            return {
                "row_text": [column.name for column in spec.data_columns],
                "partition_values": spec.partition_by,
            }

        def get_required_columns(name: str) -> list[str]:
            return sorted(
                {
                    field
                    for column in columns
                    for field in get_serialized_columns(name).get(column, [column])
                }
            )

        def project_table(name: str) -> DataFrame:
            serialized = get_serialized_columns(name)
            projection = (
                (
                    row_text(serialized[column]).alias(column)
                    if column in serialized
                    else column
                )
                for column in columns
            )
            df = (
                CatalogTable(self.spark, database, name).read(allow_empty=True)
                if database
                else dfs_by_table[name]
            )
            return df.select(F.lit(name).alias("table_name"), *projection)

        names = self.stored()
        dfs_by_table = (
            {}
            if database
            else self.read_whole({name: get_required_columns(name) for name in names})
        )
        with partition_discovery(self.spark):
            tables = run_concurrently(self.spark, project_table, names)
        if not tables:
            return self.spark.createDataFrame(
                [], ", ".join(f"{name} string" for name in ("table_name", *columns))
            )
        return (
            materialize_catalog_scan(union_all(tables))
            if database
            else union_all(tables)
        )

    def totals(self, *columns: str) -> DataFrame:
        """Aggregate ``row_count`` and ``text_length`` (a cheap fingerprint of the values) by table and ``columns``."""
        return (
            self.read_all(*columns, "row_text")
            .groupBy("table_name", *columns)
            .agg(
                F.count("*").alias("row_count"),
                F.sum(F.length("row_text")).alias("text_length"),
            )
        )

    def register(
        self,
        database: str,
        names: Sequence[str] | None = None,
        files: DataFrame | None = None,
    ) -> list[CatalogTable]:
        """Register the named tables (default: all stored tables) and their current partitions in a catalog database.

        Pass the ``files`` loaded since the last registration to add only their partitions to existing tables and
        skip the directory listing.
        """
        is_incremental = files is not None and self.spark.catalog.databaseExists(
            quote_identifier(database)
        )
        partitions_by_table = (
            _collect_partitions_by_table(files) if is_incremental else {}
        )
        create_database(self.spark, database, f"{self.folder}.db")

        def register_table(name: str) -> CatalogTable:
            table = CatalogTable(self.spark, database, name)
            spec = self.specs[name]
            partitions = (
                partitions_by_table.get(name) if spec.has_partition_per_file else None
            )
            table.register(
                self.path(name),
                self.columns(name),
                spec.partition_by,
                written=partitions,
            )
            return table

        with partition_discovery(self.spark):
            return run_concurrently(
                self.spark, register_table, self.stored() if names is None else names
            )

    def _layout(self, name: str) -> str:
        return ", ".join(
            f"{quote_identifier(column.name)} {column.type_name}"
            for column in self.columns(name)
        )


def _find_multi_block_tables(files: DataFrame) -> set[str]:
    """Return tables with a file that may span multiple blocks. Files without a size are table rows and never split."""
    if "size_bytes" not in files.columns:
        return set()
    large_files = files.filter(F.col("size_bytes") > object_store.CHUNK_BYTES)
    return {name for (name,) in large_files.select("table_name").distinct().collect()}


def _filter_latest_file_rows(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Keep the rows with the highest ``file_order`` in each partition. The struct key makes the join null-safe."""
    df = df.withColumn(
        "_partition", F.struct(F.lit(True), *quote_identifiers(partition_by))
    )
    latest_files = materialize(
        df.groupBy("_partition").agg(F.max("file_order").alias("file_order"))
    )
    return join_lookup(
        df, latest_files, ["_partition", "file_order"], "left_semi"
    ).drop("_partition", "file_order")


def _collect_partitions_by_table(files: DataFrame) -> dict[str, list]:
    """Collect the lineage values that identify each loaded file's partition, grouped by table.

    This is safe to collect: the driver has just held as many paths to commit the write.
    """
    ingest_ds = keys.extract_file_date("input_file_name")
    business_date = keys.format_iso_date("input_file_name")
    partition_values = F.struct(
        "source", ingest_ds.alias("ingest_ds"), business_date.alias("business_date")
    )
    return dict(
        files.groupBy("table_name").agg(F.collect_list(partition_values)).collect()
    )
