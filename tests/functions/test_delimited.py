"""Test regex-based parsing in Spark against a character-by-character reference parser. All data is synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwharf.errors import FileReadError
from feedwharf.functions import delimited
from feedwharf.operators.records import files_to_blocks, bind_columns, split_records
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_text import parse_csv

FILE_SCHEMA = "file int, delimiter string, content string"


def parse_records(spark, text, header=True):
    return split_records(
        files_to_blocks(create_df(spark, [(0, ",", text)], FILE_SCHEMA)), header
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("\ufeffh\r\n\r\na,b\r\n\nc", [("a", "b"), ("c",)]),
        ('h\n"a,\r\nb","say ""hi"""', [("a,\r\nb", 'say "hi"')]),
        ('h\n6" pipe,back\\\n "x",', [('6" pipe', "back\\"), (' "x"', "")]),
        ("h\n \na\rb", [(" ",), ("a\rb",)]),
        ("\n\nh\n", []),
        ("", []),
    ],
)
def test_parses_fields(spark, text, expected):
    assert [
        fields
        for (fields,) in collect_rows(parse_records(spark, text).select("fields"))
    ] == expected


def test_parses_random_files_with_mixed_delimiters_in_one_scan(spark):
    rng, files = random.Random(2), []
    for file_id in range(1500):
        delimiter = rng.choice([",", "|", "\t", ".", "\\", "§", "~|"])
        tokens = ["a", "é", " ", delimiter, delimiter, '"', '""', "\n", "\r\n", "\r"]
        files.append(
            (file_id, delimiter, "".join(rng.choices(tokens, k=rng.randint(0, 25))))
        )
    expected = [
        (file_id, record_no, fields)
        for file_id, delimiter, text in files
        for record_no, fields in enumerate(parse_csv(text, delimiter)[1:], 1)
    ]
    assert_same_rows(
        split_records(files_to_blocks(create_df(spark, files, FILE_SCHEMA))), expected
    )


def test_large_quoted_field_does_not_overflow_stack(spark):
    value = 'line,"\n' * 200_000
    text = 'h\n"' + value.replace('"', '""') + '",end'
    assert collect_rows(parse_records(spark, text).select("fields")) == [
        ((value, "end"),)
    ]


def test_fields_bind_by_position(spark):
    df = bind_columns(
        parse_records(spark, '1\n,NULL\n"",2,3', header=False), ["a", "b"]
    )
    assert collect_rows(df) == [(0, "1", None), (0, None, "NULL"), (0, None, "2")]


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(
    records=st.lists(
        st.lists(st.text('aé,"\r\n', max_size=5), min_size=1, max_size=3), max_size=8
    ),
    chunk_size=st.integers(1, 20),
)
def test_blocks_contain_complete_records_for_any_chunk_size(records, chunk_size):
    lines = (
        ",".join('"' + field.replace('"', '""') + '"' for field in fields)
        for fields in records
    )
    data = ("\ufeff\n" + "\r\n".join(lines)).encode()
    chunks = [
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    ]
    blocks = list(delimited.split_into_blocks(chunks, ","))
    assert all(parse_csv(block, ",") for block in blocks)
    assert [fields for block in blocks for fields in parse_csv(block, ",")] == records
    assert delimited.inspect_text(chunks, "a file", ",").record_count == max(
        len(records) - 1, 0
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=1000)
@given(text=st.text('a,"\r\n', max_size=30), chunk_size=st.integers(1, 12))
def test_block_splitting_preserves_records_with_malformed_quotes(text, chunk_size):
    chunks = [
        text[start : start + chunk_size].encode()
        for start in range(0, len(text), chunk_size)
    ]
    expected = parse_csv(text, ",")
    assert [
        fields
        for block in delimited.split_into_blocks(chunks, ",")
        for fields in parse_csv(block, ",")
    ] == expected
    assert delimited.inspect_text(chunks, "a file", ",").record_count == len(
        expected[1:]
    )


def test_unclosed_quote_does_not_prevent_block_splitting():
    chunks = [b'h\n"stray\n', *[b"a,b\n"] * 200]
    blocks = list(delimited.split_into_blocks(chunks, ","))
    assert "".join(blocks).encode() == b"".join(chunks)
    assert max(map(len, blocks)) < 200


def test_66_mib_quoted_field_is_not_split():
    chunks = [b'h\n1,"', *[(b"x" * 1023 + b"\n") * 1024] * 66, b'"\n', b"2,short\n"]
    assert delimited.inspect_text(chunks, "a file", ",").record_count == 2
    assert all(
        block.count('"') in (0, 2) for block in delimited.split_into_blocks(chunks, ",")
    )


def test_oversized_record_raises_error_with_file_name(monkeypatch):
    monkeypatch.setattr(delimited, "LONGEST_RECORD", 100)
    with pytest.raises(FileReadError, match="notes.csv"):
        delimited.inspect_text([b'h\n"', *[b"a,b\n"] * 200, b'"'], "notes.csv", ",")
