import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from feedwharf import session
from feedwharf.sources import small_files
from tests.support.compare import assert_same_rows


def test_multi_table_read_shares_cores_and_includes_all_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(small_files, "LEAST_TASK_FILES", 1)
    monkeypatch.setattr(session, "core_count", lambda spark: 3)
    table_paths = {f"t{i}": tmp_path / f"t{i}" for i in range(16)}
    for path in table_paths.values():
        pq.write_to_dataset(
            pa.table({"n": range(20), "part": range(20)}), path, partition_cols=["part"]
        )

    files_by_table = small_files.list_files(spark, table_paths)
    assert [
        (files_df.rdd.getNumPartitions(), files_df.count())
        for files_df in files_by_table.values()
    ] == 16 * [(1, 20)]
    df = small_files.read_small_files(
        files_by_table["t0"], StructType.fromDDL("n bigint, part int"), ["part"]
    )
    assert_same_rows(df, [(n, n) for n in range(20)])
