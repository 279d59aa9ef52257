import pytest
from pyspark.sql.types import StringType, StructField, StructType

from feedwharf.errors import SchemaError
from feedwharf.operators.conform import LINEAGE_COLUMNS
from feedwharf.sources.specs import TableSpec, parse_type_map

TABLE_CONFIG = {
    "table_name": "Items",
    "source_schema": ["Key", "Name"],
    "target_schema": [["key", "bigint"]],
}


def test_spec_lowercases_names_and_appends_lineage_columns():
    spec = TableSpec.from_config(TABLE_CONFIG)
    assert (spec.name, spec.source_columns, spec.files_per_partition) == (
        "items",
        ("key", "name"),
        0,
    )
    assert [column.name for column in spec.target] == ["key", *LINEAGE_COLUMNS]


def test_source_schema_accepts_spark_schema_json():
    schema = StructType(
        [StructField("Key", StringType()), StructField("Name", StringType())]
    )
    assert TableSpec.from_config(
        {**TABLE_CONFIG, "source_schema": schema.json()}
    ) == TableSpec.from_config(TABLE_CONFIG)


def test_rejects_target_column_missing_from_source():
    with pytest.raises(SchemaError, match="price"):
        TableSpec.from_config({**TABLE_CONFIG, "target_schema": [["price", "double"]]})


@pytest.mark.parametrize("partition_by", [[], ["business_date"], ["source", "key"]])
def test_allows_partitioning_by_any_target_columns(partition_by):
    spec = TableSpec.from_config({**TABLE_CONFIG, "partition_by": partition_by})
    assert (spec.partition_by, spec.has_partition_per_file) == (
        tuple(partition_by),
        False,
    )


def test_reports_partition_column_missing_from_target():
    with pytest.raises(SchemaError, match="'name'"):
        TableSpec.from_config({**TABLE_CONFIG, "partition_by": ["source", "name"]})


def test_type_map_preserves_order_nullability_and_metadata():
    type_map = '{"z": {"type": "bool", "nullable": false, "metadata": {"k": 1}}, "a": {"type": "date"}}'
    schema = parse_type_map(type_map)
    assert schema.simpleString() == "struct<z:boolean,a:date>"
    assert [(field.nullable, field.metadata) for field in schema] == [
        (False, {"k": 1}),
        (True, {}),
    ]


def test_rejects_unknown_type_name():
    with pytest.raises(SchemaError, match="money"):
        parse_type_map({"price": {"type": "money"}})
