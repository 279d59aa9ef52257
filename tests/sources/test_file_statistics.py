import pyarrow.parquet as pq

from feedwharf.sources.parquet import read_table, write_partitions
from tests.support.compare import collect_sorted_values


def test_small_files_omit_statistics_without_affecting_filter_results(spark, tmp_path):
    df = spark.range(1000).selectExpr("id", "IF(id < 5, 'few', 'many') AS part")
    path = tmp_path / "table"
    write_partitions(df, str(path), ["part"], files_per_partition=1, many_small=True)
    column_metadata = {
        file.parent.name: pq.read_metadata(file).row_group(0).column(0)
        for file in path.rglob("*.parquet")
    }
    assert {
        partition: column.is_stats_set for partition, column in column_metadata.items()
    } == {"part=few": False, "part=many": True}
    assert collect_sorted_values(
        read_table(spark, str(path)).filter("id BETWEEN 3 AND 6"), "id"
    ) == [3, 4, 5, 6]
