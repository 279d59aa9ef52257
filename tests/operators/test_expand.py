from pathlib import Path

from pyspark.sql import functions as F

from feedwharf.operators import expand
from feedwharf.operators.fan_out import fan_out
from feedwharf.scratch import get_scratch_dir
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, collect_sorted_values


def test_row_expands_to_multiple_batches_or_no_rows(spark, monkeypatch):
    monkeypatch.setattr(expand, "BATCH_BYTES", 1000)
    df = create_df(spark, [("many", 50), ("none", 0), (None, 1)], "name string, n int")
    result_df = expand.expand_rows(
        df, lambda n: ((i,) for i in range(n)), ["n"], "i int", keep=["name"]
    )
    assert_same_rows(result_df, [*(("many", i) for i in range(50)), (None, 0)])


def test_groups_are_complete_and_sorted_across_batches(spark):
    def summarize(key, group):
        values = [value for _, value in group]
        yield key, len(values), values == sorted(values)

    df = spark.range(50_000).select(
        (F.col("id") % 2).cast("string").alias("key"), F.xxhash64("id").alias("value")
    )
    result_df = expand.flat_map_sorted_groups(
        df, ["value"], summarize, "key string, size int, ordered boolean"
    )
    assert_same_rows(result_df, [("0", 25_000, True), ("1", 25_000, True)])


def test_batch_deduplication_keeps_distinct_values_and_removes_most_duplicates(spark):
    df = spark.range(50_000, numPartitions=2).select(
        F.when(F.col("id") % 1000 == 0, F.col("id")).alias("key")
    )
    deduplicated_df = expand.deduplicate_within_batches(df)
    assert_same_rows(deduplicated_df.distinct(), df.distinct())
    assert deduplicated_df.count() < 60


def test_fan_out_routes_rows_by_target_and_removes_scratch_files(spark):
    df = create_df(
        spark,
        [("a/b", 1), ("a/b", 2), ("c", 3), ("unknown", 4), (None, 5)],
        "target string, n int",
    )
    results = fan_out(
        df,
        "target",
        ["c", "unused", "a/b"],
        lambda _, target_df: collect_sorted_values(target_df, "n"),
    )
    assert results == {"a/b": [1, 2], "c": [3]}
    assert not list(Path(get_scratch_dir(spark)).glob("feedwharf/fan-out-*"))
