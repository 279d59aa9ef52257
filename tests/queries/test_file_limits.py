"""Check that tables written with different file limits contain the same rows and that only one write shuffles."""

import pyarrow.parquet as pq
import pytest

from feedwharf.queries.tables import limit_files_per_partition
from feedwharf.sources.parquet import read_table
from tests.support.builders import create_arrow_table
from tests.support.compare import assert_same_rows
from tests.support.executed import executed_plans

SCHEMA = "vendcost_key string, ts string, input_file_name string"

# Synthetic test extracts.
DATED_ROWS = [
    ("1", "01", "20240701Costs.csv"),
    (None, None, "20240701costs.csv"),
    ("", "02", "20240702Costs.csv"),
]
UNDATED_ROWS = [("2", "01", "20240799Costs.csv"), ("3", "01", None)]


def write_duplicated_rows(data_dir, rows) -> str:
    (data_dir / "vendor_costs.parquet").mkdir()
    for name in ("a", "b"):
        pq.write_table(
            create_arrow_table(rows, SCHEMA),
            data_dir / "vendor_costs.parquet" / f"{name}.parquet",
        )
    return str(data_dir)


def test_only_one_of_three_writes_shuffles(spark, tmp_path):
    with executed_plans(spark) as plans:
        limit_files_per_partition(spark, write_duplicated_rows(tmp_path, DATED_ROWS))
    assert sorted("Exchange" in plan for plan in plans if "WriteFiles" in plan) == [
        False,
        False,
        True,
    ]


def test_every_table_preserves_dated_rows_including_nulls_and_duplicates(
    spark, tmp_path
):
    sizes_df = limit_files_per_partition(
        spark, write_duplicated_rows(tmp_path, DATED_ROWS + UNDATED_ROWS)
    )
    assert_same_rows(
        sizes_df.filter("object_per_partition = 1"),
        [(1, "20240701", 4, 1), (1, "20240702", 2, 1)],
    )
    table_paths = {name.partition("/ingest_ds=")[0] for name in sizes_df.inputFiles()}
    assert len(table_paths) == 3
    for path in table_paths:
        assert_same_rows(
            read_table(spark, path), [(*row, row[2][:8]) for row in 2 * DATED_ROWS]
        )


@pytest.mark.parametrize("rows", [[], UNDATED_ROWS])
def test_writes_no_partitions_without_dated_rows(spark, tmp_path, rows):
    assert limit_files_per_partition(
        spark, write_duplicated_rows(tmp_path, rows)
    ).isEmpty()
