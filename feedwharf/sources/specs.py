"""Schema and partitioning specs for the configured tables."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedwharf.errors import SchemaError
from feedwharf.functions import keys
from feedwharf.functions.columns import typed_lit
from feedwharf.operators.conform import LINEAGE_COLUMNS, TargetColumn

# Type names supported in a JSON type map.
TYPE_NAMES = {
    "string": StringType(),
    "bool": BooleanType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "date": DateType(),
}

# Lineage columns that hold the extract date.
DAY_COLUMNS = ("business_date", "ingest_ds")


@dataclass(frozen=True)
class TableSpec:
    """Source schema, target schema and partitioning of a table. Table and source column names are lowercase.

    An extract overwrites the partitions it has records for. Tables are partitioned by ``source`` by default, so each
    extract overwrites the feed's previous one. Adding one of the ``DAY_COLUMNS`` limits the overwrite to the extract's
    date. Any other target columns can also be used; with no partition columns, all feeds share a single partition.
    """

    name: str
    source_columns: tuple[str, ...]
    target: tuple[TargetColumn, ...]
    files_per_partition: int = 0
    partition_by: tuple[str, ...] = ("source",)

    def __post_init__(self) -> None:
        if unknown := [
            column.name
            for column in self.data_columns
            if column.name.lower() not in self.source_columns
        ]:
            raise SchemaError(
                f"The target columns {unknown} of {self.name} are neither source columns nor lineage"
            )
        target_names = [column.name for column in self.target]
        if unknown := [name for name in self.partition_by if name not in target_names]:
            raise SchemaError(
                f"The partition columns {unknown} of {self.name} are no target columns"
            )

    @classmethod
    def from_config(cls, entry: Mapping[str, Any]) -> "TableSpec":
        """Parse ``table_name``, ``source_schema``, ``target_schema``, ``object_per_partition`` and ``partition_by``.

        The source schema is either Spark schema JSON or a list of column names. If the target schema has no lineage
        columns, all of them are appended.
        """
        source = _parse_json_if_string(entry["source_schema"])
        source_names = (
            source if isinstance(source, list) else StructType.fromJson(source).names
        )
        target = [TargetColumn(*column) for column in entry["target_schema"]]
        if not any(column.name in LINEAGE_COLUMNS for column in target):
            target += [TargetColumn(*column) for column in LINEAGE_COLUMNS.items()]
        return cls(
            name=entry["table_name"].lower(),
            source_columns=tuple(name.lower() for name in source_names),
            target=tuple(target),
            files_per_partition=int(entry.get("object_per_partition") or 0),
            partition_by=(
                cls.partition_by
                if entry.get("partition_by") is None
                else tuple(entry["partition_by"])
            ),
        )

    @property
    def has_partition_per_file(self) -> bool:
        """Whether a file's source and name determine a single partition for all of its records."""
        return set(self.partition_by) - set(DAY_COLUMNS) == {"source"}

    @property
    def keeps_days(self) -> bool:
        return any(name in DAY_COLUMNS for name in self.partition_by)

    @property
    def source_schema(self) -> StructType:
        return StructType(
            [StructField(name, StringType()) for name in self.source_columns]
        )

    @property
    def data_columns(self) -> list[TargetColumn]:
        """The target columns that come from the source system, excluding lineage columns."""
        return [column for column in self.target if column.name not in LINEAGE_COLUMNS]

    @property
    def typed_columns(self) -> list[TargetColumn]:
        """The non-string data columns, for which a cast can fail."""
        return [column for column in self.data_columns if column.type_name != "string"]


Specs = Mapping[str, TableSpec]


def parse_specs(entries: Iterable[Mapping[str, Any]]) -> Specs:
    return {spec.name: spec for spec in map(TableSpec.from_config, entries)}


def read_specs(specs_df: DataFrame) -> Specs:
    """Collect the deployed specs by table name. They are config, one row per table, needed to build query plans."""
    return parse_specs(row.asDict() for row in specs_df.collect())


def partition_day(specs: Specs) -> Column:
    """Return the date in ``input_file_name`` if ``table_name`` is partitioned by day, otherwise an empty string.

    Files with the same table, source and partition day supersede one another. If partitioning depends on record
    values, no file is known to supersede another, so the file's own ``file_order`` is returned instead.
    """

    def is_table_in(names: Iterable[str]) -> Column:
        return F.array_contains(
            typed_lit(list(names), "array<string>"), F.col("table_name")
        )

    is_record_partitioned = is_table_in(
        name for name, spec in specs.items() if not spec.has_partition_per_file
    )
    is_day_partitioned = is_table_in(
        name for name, spec in specs.items() if spec.keeps_days
    )
    return (
        F.when(is_record_partitioned, F.col("file_order"))
        .when(is_day_partitioned, keys.extract_file_date("input_file_name"))
        .otherwise("")
    )


def source_columns(specs: Specs) -> Column:
    """Look up the source column names for each row's ``table_name``."""
    cols_by_table = {name: spec.source_columns for name, spec in specs.items()}
    return F.try_element_at(
        typed_lit(cols_by_table, "map<string, array<string>>"), "table_name"
    )


def parse_type_map(type_map: str | Mapping[str, Mapping[str, Any]]) -> StructType:
    """Build a schema from a JSON map of column name to ``type``, ``nullable`` and ``metadata``, preserving order."""
    schema = StructType()
    for name, entry in _parse_json_if_string(type_map).items():
        type_name = entry.get("type")
        if type_name not in TYPE_NAMES:
            raise SchemaError(
                f"Column {name} has the unknown type {type_name!r}; use one of {list(TYPE_NAMES)}"
            )
        schema.add(
            name,
            TYPE_NAMES[type_name],
            entry.get("nullable", True),
            entry.get("metadata"),
        )
    return schema


def _parse_json_if_string(value: str | Mapping | list) -> Mapping | list:
    return json.loads(value) if isinstance(value, str) else value
