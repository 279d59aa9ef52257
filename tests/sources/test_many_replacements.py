from feedwharf.sources import small_files
from feedwharf.sources.parquet import read_table, write_partitions
from tests.support.compare import collect_sorted_values


def test_backup_directory_is_created_once_for_all_replaced_partitions(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    created_dirs = []
    original_makedirs = small_files.os.makedirs

    def makedirs_spy(directory, *args, **kwargs):
        created_dirs.append(str(directory))
        original_makedirs(directory, *args, **kwargs)

    monkeypatch.setattr(small_files.os, "makedirs", makedirs_spy)
    for start_id in (0, 20):
        df = spark.range(start_id, start_id + 20).selectExpr("id", "id % 20 AS part")
        write_partitions(df, path, ["part"], files_per_partition=1, many_small=True)
    (backup_dir,) = map(str, (tmp_path / "table.replaced").iterdir())
    assert created_dirs.count(backup_dir) == 1
    assert collect_sorted_values(read_table(spark, backup_dir), "id") == list(range(20))
    assert collect_sorted_values(read_table(spark, path), "id") == list(range(20, 40))
