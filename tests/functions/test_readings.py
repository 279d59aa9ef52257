import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from feedwharf.functions.quoting import quote_identifier, quote_literal
from feedwharf.functions.readings import parse_column, row_text
from tests.support.builders import create_df
from tests.support.compare import collect_rows
from tests.support.plain_text import read

RAW_VALUES = [
    *(
        None,
        "",
        " ",
        "NULL",
        "NaN",
        "Infinity",
        "1e3",
        "0x1F",
        "1,000",
        "1d",
        "\t1",
        "1\n",
        "١",
    ),
    *(
        "0",
        "-0",
        "+7",
        " 007 ",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
    ),
    *(
        ".0900",
        "5.",
        ".",
        "-.000005",
        "1.000004999",
        "9999999999999.999994",
        "9999999999999.999995",
    ),
    *("0" * 50 + "1", "0." + "3" * 60, "1" * 60),
    *("-1", "1", "2", "TRUE", " t", "Yes ", "y", "False", "f", "NO", "n", "on"),
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-07-01 23:59:59",
        "2024-07-01 24:00:00",
        "2024-07-01 10:00:60",
        "0000-01-01",
    ),
    *(
        "2024-7-1",
        "2024-07",
        "2024-07-01T10:00:00",
        "2024-07-01 10:00:00.5",
        "2024-07-01 10:00",
        "9999-12-31",
    ),
    *(
        "6/1/2023 0:00",
        " 06/01/2023 09:05 ",
        "2/30/2023 0:00",
        "13/1/2023 0:00",
        "6/1/2023 24:00",
        "6/1/2023",
    ),
]


def read_all(spark, texts, type_name, time_format=None) -> dict:
    df = create_df(spark, [(text,) for text in texts], "text string")
    return dict(
        collect_rows(df.select("text", parse_column("text", type_name, time_format)))
    )


@pytest.mark.parametrize(
    "type_name",
    ["string", "bigint", "decimal(18,5)", "double", "boolean", "timestamp", "date"],
)
def test_parse_column_matches_reference_implementation(spark, type_name):
    rng = random.Random(1)
    texts = RAW_VALUES + [
        "".join(rng.choices("0159 .+-", k=rng.randint(1, 8))) for _ in range(2000)
    ]
    expected = dict(collect_rows((text, read(text, type_name)) for text in texts))
    assert read_all(spark, texts, type_name) == expected


def test_parses_source_system_formats(spark):
    assert read_all(spark, [".0900"], "decimal(18,5)") == {".0900": Decimal("0.09")}
    assert read_all(spark, ["-1"], "boolean") == {"-1": True}
    assert read_all(spark, ["6/1/2023 0:00"], "timestamp") == {
        "6/1/2023 0:00": datetime(2023, 6, 1)
    }


def test_custom_time_format_overrides_default_formats(spark):
    expected = {" 01.06.2023": date(2023, 6, 1), "2023-06-01": None}
    assert read_all(spark, expected, "date", "dd.MM.yyyy") == expected


def test_serialize_row_renders_null_as_empty_string(spark):
    df = create_df(
        spark,
        [(None, -12, Decimal("0.09"), True)],
        "a string, `b.c` bigint, d decimal(18,5), e boolean",
    )
    assert collect_rows(df.select(row_text(df.columns))) == [("|-12|0.09000|true",)]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "${spark.app.name}", "line\nbreak"]
)
def test_quote_literal_round_trips_special_characters(spark, text):
    assert spark.sql(
        f"SELECT {quote_literal(text)} AS {quote_identifier('a`b')}"
    ).first().asDict() == {"a`b": text}
