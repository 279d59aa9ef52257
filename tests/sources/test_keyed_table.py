import pytest

from feedwharf.operators.ordered import get_last_row_per_group
from feedwharf.sources.keyed_table import KeyedTable
from tests.support.builders import create_df, write_files
from tests.support.compare import assert_same_rows

SCHEMA = "key string, version int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        lambda df: get_last_row_per_group(df, ["key"], ["version"]),
        2,
    )


def test_merge_upserts_rows_and_compaction_limits_directories_read(spark, table):
    assert table.read().isEmpty()
    for batch in (
        [("a", 2), ("b", 1)],
        [("a", 1), ("c", 1)],
        [("b", 3)],
        [("b", 3), ("d", 1)],
    ):
        table.merge(create_df(spark, batch, SCHEMA))
    assert_same_rows(table.read(), [("a", 2), ("b", 3), ("c", 1), ("d", 1)])
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


def test_uncommitted_merge_is_ignored(spark, table, tmp_path):
    table.merge(create_df(spark, [("a", 1)], SCHEMA))
    write_files(tmp_path, {"0000000002-whole/part-0.parquet": "half written"})
    assert_same_rows(table.read(), [("a", 1)])
    table.merge(create_df(spark, [("b", 1)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])
