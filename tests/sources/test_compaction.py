import pytest
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.sources import parquet
from feedwharf.sources.parquet import (
    compute_partition_sizes,
    read_table,
    write_compacted,
    write_partitions,
)
from tests.support.builders import list_parquet_files, create_df
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.executed import stage_widths

SCHEMA = "note string, part string, sub int"


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "source"), str(tmp_path / "compacted")


def test_compacts_to_one_file_per_partition_preserving_special_values_and_duplicates(
    spark, paths
):
    source_path, target_path = paths
    partition_values = ["007", "7", None, "a b", "*", "{a,b}", "x/y=50%"]
    rows = [
        (note, part, sub)
        for note in ("a", "a", "", None)
        for part in partition_values
        for sub in (1, None)
    ]
    for _ in range(2):
        write_partitions(
            create_df(spark, rows, SCHEMA), source_path, ["part", "sub"], mode="append"
        )
    files_before = list_parquet_files(source_path)
    write_compacted(spark, source_path, target_path, ["part", "sub"], SCHEMA)
    compacted_df = read_table(spark, target_path, SCHEMA)
    assert_same_rows(compacted_df, 2 * rows)
    assert collect_sorted_values(
        compute_partition_sizes(compacted_df, ["part", "sub"]), "file_count"
    ) == 2 * len(partition_values) * [1]
    assert list_parquet_files(source_path) == files_before


def test_compaction_uses_one_task_per_partition_and_limits_tasks_per_job(
    spark, paths, monkeypatch
):
    monkeypatch.setattr(parquet, "core_count", lambda spark: 1)
    source_path, target_path = paths
    df = spark.range(300, numPartitions=3).withColumn(
        "part", F.col("id") % (parquet.COMPACTION_TASKS_PER_CORE + 2)
    )
    write_partitions(df, source_path, ["part"])
    with stage_widths(spark) as task_counts:
        write_compacted(spark, source_path, target_path, ["part"], df.schema)
    assert sorted(task_counts) == [2, parquet.COMPACTION_TASKS_PER_CORE]
    assert_same_rows(read_table(spark, target_path, df.schema), df)


def test_compaction_writes_empty_table(spark, paths, tmp_path):
    source_path, target_path = paths
    write_partitions(create_df(spark, [], SCHEMA), source_path, ["part", "sub"])
    write_compacted(spark, source_path, target_path, ["part", "sub"], SCHEMA)
    assert (tmp_path / "compacted" / "_SUCCESS").exists()
    assert read_table(spark, target_path, SCHEMA).isEmpty()


def test_compaction_requires_partition_columns(spark, paths):
    with pytest.raises(ConfigurationError):
        write_compacted(spark, *paths, [], SCHEMA)
