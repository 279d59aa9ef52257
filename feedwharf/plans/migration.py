"""Schema migration for stored tables and their catalog entries."""

import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwharf.functions.columns import create_literal_df
from feedwharf.functions.quoting import quote_identifier
from feedwharf.functions.readings import build_parse_sql
from feedwharf.operators.conform import TargetColumn
from feedwharf.operators.expand import expand_rows
from feedwharf.operators.setops import union_all
from feedwharf.run import Lake, Run
from feedwharf.scratch import materialize
from feedwharf.session import run_concurrently, repartition_paths
from feedwharf.sources.object_store import ObjectStore
from feedwharf.sources.parquet import partition_discovery, read_files, small_write_tasks
from feedwharf.sources.reports import materialize_report
from feedwharf.sources.small_files import SPARK_SCHEMA_KEY
from feedwharf.sources.target_tables import TargetTables

CHANGE_SCHEMA = "table_name string, column_name string, old_type string, new_type string, nulled_values bigint"


class ColumnChange(NamedTuple):
    """A schema change to one column.

    ``old_type`` is None for an added column and ``new_type`` is None for a dropped column. ``nulled_values`` only
    applies to type changes.
    """

    table_name: str
    column_name: str
    old_type: str | None
    new_type: str | None
    nulled_values: int | None = None


def migrate_tables(
    tables: TargetTables, database: str, lake: Lake, run: Run
) -> DataFrame:
    """Migrate the stored tables to the target schemas in their specs and return the ``migrations`` report.

    Every Parquet footer is checked, so partitions loaded under different schemas end up with the same one. Columns
    are matched by name. Added columns are null, and type changes cast the value to a string and parse it as the new
    type. Tables that already match are skipped. Each migrated table is written as a new version that takes effect only
    once complete, and the catalog is updated afterwards. An interrupted migration therefore leaves every table
    consistent and can be rerun.
    """
    files = materialize(_list_file_schemas(tables))
    table_schemas = files.groupBy("table_name").agg(F.collect_set("layout")).collect()
    to_migrate = {
        name: schemas
        for name, schemas in table_schemas
        if any(
            not _matches_target_schema(tables, name, schema_json)
            for schema_json in schemas
        )
    }

    def migrate_table(name: str) -> list[ColumnChange]:
        dfs = [
            _read_files_with_schema(
                tables, name, schema_json, files, len(to_migrate[name]) == 1
            )
            for schema_json in to_migrate[name]
        ]
        changes = [
            change for df in dfs for change in _get_column_changes(tables, name, df)
        ]
        tables.rewrite(
            name,
            union_all(
                [
                    df.select(*_build_migrated_columns(tables, name, df).values())
                    for df in dfs
                ]
            ),
        )
        return changes

    with partition_discovery(tables.spark), small_write_tasks(tables.spark):
        changes = [
            change._asdict()
            for table_changes in run_concurrently(
                tables.spark, migrate_table, to_migrate
            )
            for change in table_changes
        ]
    changes_df = create_literal_df(tables.spark, changes, CHANGE_SCHEMA)
    totals = changes_df.groupBy(*ColumnChange._fields[:-1]).agg(
        F.sum("nulled_values").alias("nulled_values")
    )
    report = materialize_report(totals, lake, "migrations", run)
    tables.register(database)
    return report


def _list_file_schemas(tables: TargetTables) -> DataFrame:
    """Return the ``table_name``, ``path`` and ``layout`` (Spark schema JSON) of every data file."""
    store = ObjectStore(tables.spark, tables.folder)

    def list_top_level_partitions(table_folder: str) -> list[tuple]:
        partitions = [
            (f"{table_folder}/{name}",)
            for name in store.folders(table_folder)
            if "=" in name
        ]
        return partitions or [(table_folder,)]

    def read_footer_schemas(folder: str) -> Iterator[tuple]:
        for key, _, _ in store.objects(folder):
            if key.endswith(".parquet") and all(
                "=" in segment for segment in key.split("/")[1:-1]
            ):
                with store.open(key) as stream:
                    yield f"{store.root}/{key}", pq.read_metadata(stream).metadata[
                        SPARK_SCHEMA_KEY
                    ].decode()

    stored_tables = [
        {"table_name": name, "table_folder": tables.path(name).rpartition("/")[2]}
        for name in tables.stored()
    ]
    roots = create_literal_df(
        tables.spark, stored_tables, "table_name string, table_folder string"
    )
    folders = repartition_paths(
        expand_rows(
            roots,
            list_top_level_partitions,
            ["table_folder"],
            "folder string",
            ["table_name"],
        ),
        "folder",
    )
    return expand_rows(
        folders,
        read_footer_schemas,
        ["folder"],
        "path string, layout string",
        ["table_name"],
    )


def _matches_target_schema(tables: TargetTables, name: str, schema_json: str) -> bool:
    """Return whether a file schema matches the target schema, including column order.

    Partition columns are ignored because they are not stored in data files.
    """
    expected = [
        entry
        for entry in _get_column_types(tables.schema(name)).items()
        if entry[0] not in tables.specs[name].partition_by
    ]
    return (
        list(_get_column_types(StructType.fromJson(json.loads(schema_json))).items())
        == expected
    )


def _read_files_with_schema(
    tables: TargetTables,
    name: str,
    schema_json: str,
    files: DataFrame,
    has_single_schema: bool,
) -> DataFrame:
    """Read the table's files that have the given schema.

    Collecting the paths is acceptable because Spark's file index holds them for any table it reads.
    """
    matching_files = files.filter(
        (F.col("table_name") == name) & (F.col("layout") == schema_json)
    )
    paths = (
        [tables.path(name)]
        if has_single_schema
        else [path for (path,) in matching_files.select("path").collect()]
    )
    return read_files(
        tables.spark,
        tables.path(name),
        paths,
        StructType.fromJson(json.loads(schema_json)),
    )


def _build_migrated_columns(
    tables: TargetTables, name: str, df: DataFrame
) -> dict[str, Column]:
    """Build the expression that derives each target column from the stored data."""
    old_types = _get_column_types(df.schema, lower=True)
    new_types = _get_column_types(tables.schema(name))

    def build_conversion_sql(column: TargetColumn) -> str:
        if column.name.lower() not in old_types:
            return f"CAST(NULL AS {column.type_name})"
        if old_types[column.name.lower()] == new_types[column.name]:
            return quote_identifier(column.name)
        # The column's time format applies to raw source strings, not to typed values cast to string.
        time_format = (
            column.time_format if old_types[column.name.lower()] == "string" else None
        )
        return build_parse_sql(
            f"CAST({quote_identifier(column.name)} AS string)",
            column.type_name,
            time_format,
        )

    return {
        column.name: F.expr(build_conversion_sql(column)).alias(column.name)
        for column in tables.columns(name)
    }


def _get_column_changes(
    tables: TargetTables, name: str, df: DataFrame
) -> list[ColumnChange]:
    old_types = _get_column_types(df.schema, lower=True)
    new_types = _get_column_types(tables.schema(name), lower=True)
    partition_columns = {column.lower() for column in tables.specs[name].partition_by}
    changed_columns = [
        column
        for column in old_types | new_types
        if old_types.get(column) != new_types.get(column)
        and column not in partition_columns
    ]
    nulled_count_exprs = [
        F.count_if(F.col(quote_identifier(column)).isNotNull() & value.isNull()).alias(
            column.lower()
        )
        for column, value in _build_migrated_columns(tables, name, df).items()
        if column.lower() in old_types and column.lower() in changed_columns
    ]
    nulled_counts = (
        df.agg(*nulled_count_exprs).first().asDict() if nulled_count_exprs else {}
    )
    return [
        ColumnChange(
            name,
            column,
            old_types.get(column),
            new_types.get(column),
            nulled_counts.get(column),
        )
        for column in changed_columns
    ]


def _get_column_types(schema: StructType, lower: bool = False) -> dict[str, str]:
    return {
        field.name.lower() if lower else field.name: field.dataType.simpleString()
        for field in schema
    }
