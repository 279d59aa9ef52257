from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from feedwharf.errors import SchemaError
from feedwharf.operators.conform import LINEAGE_COLUMNS, conform_to_schema, with_lineage
from tests.support.builders import create_df
from tests.support.compare import collect_rows


def test_adds_lineage_columns(spark, run):
    result_df = with_lineage(
        create_df(
            spark,
            [("20240223Items.csv", "north")],
            "input_file_name string, source string",
        ),
        run,
    )
    assert dict(result_df.dtypes) == LINEAGE_COLUMNS
    assert collect_rows(result_df.select(*LINEAGE_COLUMNS)) == [
        (
            "20240223Items.csv",
            "run-1",
            datetime(2024, 8, 1, 15, 30),
            "20240223",
            "153000",
            "2024-02-23",
            "north",
        )
    ]


def test_reorders_casts_and_drops_columns(spark):
    df = create_df(
        spark,
        [("x", "-1", 300, "gone")],
        "Key string, flag string, small int, extra string",
    )
    conformed_df = conform_to_schema(
        df, [("flag", "boolean"), ("key", "bigint"), ("small", "tinyint")]
    )
    assert conformed_df.dtypes == [
        ("flag", "boolean"),
        ("key", "bigint"),
        ("small", "tinyint"),
    ]
    assert collect_rows(conformed_df) == [(True, None, None)]


def test_schema_error_names_missing_column(spark):
    with pytest.raises(SchemaError, match="price"):
        conform_to_schema(
            create_df(spark, [], "key string"), [("key", "bigint"), ("price", "double")]
        )


def test_strict_mode_rejects_invalid_casts_but_allows_nulls(spark):
    target_schema = [("key", "bigint")]
    assert collect_rows(
        conform_to_schema(
            create_df(spark, [("1",), (None,)], "key string"),
            target_schema,
            strict=True,
        )
    ) == [(1,), (None,)]
    with pytest.raises(PySparkException, match="key is no bigint: one"):
        conform_to_schema(
            create_df(spark, [("one",)], "key string"), target_schema, strict=True
        ).collect()
