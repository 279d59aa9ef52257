import bz2
import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from feedwharf.errors import FileReadError
from feedwharf.sources import csv_files, object_store
from feedwharf.sources.csv_files import read_csv, read_listed_files, read_with_options
from feedwharf.sources.reader_options import READER_OPTIONS_SCHEMA
from feedwharf.sources.specs import parse_type_map
from tests.support.builders import create_df, write_files
from tests.support.compare import assert_same_rows

SCHEMA = parse_type_map({"name": {"type": "string"}, "sold": {"type": "bool"}})


def test_read_listed_files_applies_delimiter_and_header_options(spark, tmp_path):
    root = write_files(tmp_path, {"a": "x;-1\n", "b": '"y;z";maybe', "empty": ""})
    files_df = create_df(spark, [("a",), ("b",), ("empty",)], "object_key string")
    result_df = read_listed_files(files_df, root, SCHEMA, delimiter=";", header=False)
    assert_same_rows(result_df, [("a", "x", True), ("b", "y;z", None)])
    assert read_listed_files(files_df, root, SCHEMA, delimiter=";").isEmpty()


def test_missing_file_error_includes_path(spark, tmp_path):
    with pytest.raises(PySparkException, match="gone.csv"):
        read_listed_files(
            create_df(spark, [("gone.csv",)], "object_key string"),
            str(tmp_path),
            SCHEMA,
        ).collect()
    with pytest.raises(FileReadError, match="gone.csv"):
        read_csv(spark, str(tmp_path / "gone.csv"), SCHEMA)


def test_read_csv_forwards_reader_options(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a.csv.gz": gzip.compress("h|h\né|y\n".encode("latin-1")),
            "b.csv": "h|h\nN/A|0\n",
        },
    )
    paths = [str(tmp_path / "a.csv.gz"), str(tmp_path / "b.csv")]
    result_df = read_csv(spark, paths, SCHEMA, encoding="ISO-8859-1", nullValue="N/A")
    assert_same_rows(
        result_df, [(f"file:{paths[0]}", "é", True), (f"file:{paths[1]}", None, False)]
    )


def test_header_validation_is_opt_in(spark, tmp_path):
    root = write_files(tmp_path, {"a.csv": "sold|name\nx|1\n"})
    assert_same_rows(read_csv(spark, root, SCHEMA).drop("file_path"), [("x", True)])
    with pytest.raises((PySparkException, Py4JJavaError), match="a.csv"):
        read_csv(spark, root, SCHEMA, enforceSchema=False).collect()


def test_empty_path_list_returns_empty_dataframe_with_schema(spark):
    result_df = read_csv(spark, [], SCHEMA)
    assert result_df.isEmpty()
    assert result_df.dtypes == [
        ("file_path", "string"),
        ("name", "string"),
        ("sold", "boolean"),
    ]


def test_applies_per_source_options_and_drops_records_from_rejected_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(object_store, "CHUNK_BYTES", 7)
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 30)
    options = [
        ("wide", "::", "UTF-16LE", "N/A", None, True),
        ("bare", "", "windows-1252", None, False, True),
        ("odd", None, "no such encoding", None, None, None),
    ]
    valid_files = {
        "wide/a.gz": gzip.compress(
            '\ufeffNAME::sold\n"N/A"::y\nn/a::N/A\n"é::\n"::0'.encode("utf-16-le")
        ),
        "wide/empty.gz": b"",
        "bare/a.bz2": bz2.compress(b"\x80|1\n") + bz2.compress(b"\x81|0\n"),
        "plain/a": "any|header\nN/A|t",
    }
    # Intentionally corrupt or undecodable files.
    unreadable_files = {
        "plain/cut.gz": gzip.compress(b"h\n" + b"a|1\n" * 99)[:-4],
        "plain/text.gz": "h\na|1",
        "plain/cut.bz2": bz2.compress(b"h\na|1\n")[:-1],
        "plain/later.bz2": bz2.compress(b"h\na|1\n")
        + bz2.compress(b"b|1\n").replace(b"BZh", b"BZx"),
        "odd/a": "h\na|1",
    }
    files = {
        **valid_files,
        **unreadable_files,
        "wide/swapped": "sold::name\n1::x".encode("utf-16-le"),
    }
    files_df = create_df(
        spark,
        [(key, key.split("/")[0]) for key in files],
        "object_key string, source string",
    )
    result = read_with_options(
        files_df,
        write_files(tmp_path, files),
        SCHEMA,
        create_df(spark, options, READER_OPTIONS_SCHEMA),
    )

    expected_records = [
        (None, True),
        ("n/a", None),
        ("é::\n", False),
        ("€", True),
        ("\ufffd", False),
        ("N/A", True),
    ]
    assert_same_rows(result.rows.drop("object_key"), expected_records)
    expected_rejections = [
        *((key, "unreadable") for key in unreadable_files),
        ("wide/swapped", "bad_header"),
    ]
    assert_same_rows(result.rejected.dropna().drop("reason"), expected_rejections)
