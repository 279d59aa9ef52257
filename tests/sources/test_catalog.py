from pathlib import Path

import pytest

from feedwharf.errors import NoNewDataError, TableReadError, TableWriteError
from feedwharf.sources.catalog import CatalogTable, create_database
from feedwharf.sources.parquet import write_partitions
from tests.support.builders import list_parquet_files, create_df
from tests.support.compare import get_physical_plan, collect_sorted_values

SCHEMA = "n int, note string, day string, site int"
PARTITION_COLUMNS = ["day", "site"]
ROWS = [
    (1, "it's", "01", 1),
    (2, None, "01", 2),
    (3, "x", "02", 1),
    (4, "x", "02", 2),
    (5, "x", "03", None),
]


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "sales")


@pytest.fixture
def table(spark, database, tmp_path, path):
    create_database(spark, database, str(tmp_path / "database"))
    table = CatalogTable(spark, database, "sales")
    table.publish(create_df(spark, ROWS, SCHEMA), path, PARTITION_COLUMNS)
    return table


def corrupt_partitions(path, *partition_dirs):
    """Corrupt the given partitions so that any read that scans them fails."""
    for partition_dir in partition_dirs:
        for file in Path(path, partition_dir).rglob("*.parquet"):
            file.write_bytes(b"x" * file.stat().st_size)


@pytest.mark.parametrize(
    "where", ["day = '02'", {"day": {"type": "string", "value": "02", "operator": "="}}]
)
def test_read_with_predicate_prunes_partitions_and_columns(table, path, where):
    corrupt_partitions(path, "day=01", "day=03")
    result_df = table.read(["n"], where)
    assert collect_sorted_values(result_df, "n") == [3, 4]
    assert "ReadSchema: struct<n:int>" in get_physical_plan(result_df)


def test_key_filter_scans_only_matching_partitions(spark, table, path):
    corrupt_partitions(path, "day=01/site=2", "day=02/site=1", "day=03")
    keys_df = create_df(
        spark,
        [("01", 1), ("02", 2), ("02", 2), ("03", None)],
        "day string, site bigint",
    )
    assert collect_sorted_values(table.read(where=keys_df), "n") == [1, 4]


def test_large_sparse_key_filter_scans_only_matching_partitions(
    spark, table, path, no_broadcasts
):
    corrupt_partitions(path, "day=01/site=2", "day=02/site=1", "day=03")
    sparse_keys = [(f"0{site % 4}", site) for site in range(6000)]
    assert collect_sorted_values(
        table.read(where=create_df(spark, sparse_keys, "day string, site int")), "n"
    ) == [1, 4]


def test_key_filter_matches_escaped_partition_paths(spark, table, path):
    days = ["a/b=c", "50% + 1", "10:30 ", "a"]
    table.publish(
        create_df(spark, [(10 + n, "x", day, 1) for n, day in enumerate(days)], SCHEMA),
        path,
        PARTITION_COLUMNS,
    )
    assert collect_sorted_values(
        table.read(where=create_df(spark, zip(days[:3]), "day string")), "n"
    ) == [10, 11, 12]


def test_register_adds_explicit_partitions_without_partition_discovery(
    spark, table, path
):
    write_partitions(
        create_df(spark, [(6, "x", "a/b", 1), (7, "x", "05", 1)], SCHEMA),
        path,
        PARTITION_COLUMNS,
    )
    table.register(
        path,
        table.read().dtypes,
        PARTITION_COLUMNS,
        written=[{"day": day, "site": "1"} for day in ("a/b", "01")],
    )
    assert collect_sorted_values(table.read(), "n") == [1, 2, 3, 4, 5, 6]


def test_key_filter_supports_non_partition_columns_and_never_matches_null(spark, table):
    assert collect_sorted_values(
        table.read(where=create_df(spark, [("it's",), (None,)], "note string")), "n"
    ) == [1]


def test_distinguishes_no_new_data_from_read_failure(spark, table):
    for where in ("day > '03'", create_df(spark, [], "day string")):
        with pytest.raises(NoNewDataError):
            table.read(where=where)
    assert table.read(where="day > '03'", allow_empty=True).isEmpty()
    with pytest.raises(TableReadError, match=f"prod_{table.database}.sales"):
        table.read(use_prod_data=True)


def test_reregistering_adds_partitions_and_only_logs_schema_drift(
    spark, table, path, caplog
):
    extra_column_df = create_df(
        spark, [(6, "x", "04", 1, True)], f"{SCHEMA}, added boolean"
    )
    write_partitions(extra_column_df, path, PARTITION_COLUMNS)
    assert collect_sorted_values(table.read(), "n") == [1, 2, 3, 4, 5]

    table.register(path, extra_column_df.drop("added").dtypes, PARTITION_COLUMNS)
    assert not caplog.text
    table.register(path, extra_column_df.dtypes, PARTITION_COLUMNS)
    assert collect_sorted_values(table.read(), "n") == [1, 2, 3, 4, 5, 6]
    assert "added" not in table.read().columns
    assert "('added', 'boolean')" in caplog.text


def test_location_change_requires_relocate_and_preserves_old_files(spark, table, path):
    df = create_df(spark, ROWS[:1], SCHEMA)
    files_before = list_parquet_files(path)
    with pytest.raises(TableWriteError, match="does not stand for"):
        table.publish(df, f"{path}_2", PARTITION_COLUMNS)
    table.register(f"{path}_2", df.dtypes, PARTITION_COLUMNS, relocate=True)
    assert collect_sorted_values(table.read(), "n") == [1]
    assert list_parquet_files(path) == files_before


def test_register_does_not_replace_table_created_elsewhere(spark, table, path):
    spark.sql(f"CREATE TABLE {table.database}.theirs (n int) USING parquet")
    with pytest.raises(TableWriteError):
        CatalogTable(spark, table.database, "theirs").register(
            path, table.read().dtypes, PARTITION_COLUMNS, relocate=True
        )
