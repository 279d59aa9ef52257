import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwharf.operators.ordered import (
    get_last_row_per_group,
    with_row_index,
    with_preceding_max,
    with_preceding_sum,
    with_previous_row,
)
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("all_partitions")


@pytest.fixture
def rows(spark):
    """Return skewed, sparse data: one group spans most range partitions, and some partitions have only null values."""
    rng = random.Random(3)
    groups = rng.choices(["a", "hot", "z"], [1, 8, 1], k=800)
    values = (rng.randrange(1000) if rng.random() < 0.01 else None for _ in groups)
    return create_df(
        spark,
        zip(groups, rng.sample(range(800), 800), values),
        "g string, at int, value int",
    )


def test_preceding_max_matches_window_max(rows):
    preceding_window = (
        Window.partitionBy("g").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = with_preceding_max(rows, ["g"], ["at"], F.col("value"), "best")
    assert_same_rows(
        result_df, rows.withColumn("best", F.max("value").over(preceding_window))
    )


def test_previous_row_matches_lag(rows):
    window = Window.partitionBy("g").orderBy("at")
    result_df = with_previous_row(rows, ["g"], ["at"], ["value"]).select(
        "g", "at", "previous.value"
    )
    assert_same_rows(result_df, rows.select("g", "at", F.lag("value").over(window)))


def test_row_index_is_consecutive_across_range_partitions(rows):
    assert_same_rows(
        with_row_index(rows, ["at"], "place").select("at", "place"),
        [(i, i) for i in range(800)],
    )


def test_empty_input_returns_no_rows(rows):
    empty_df = rows.where(F.col("at") < 0)
    assert with_row_index(empty_df, ["at"], "place").isEmpty()
    assert with_previous_row(empty_df, ["g"], ["at"], []).isEmpty()


def test_last_row_per_group_breaks_ties_left_to_right_with_nulls_lowest(spark):
    rows = [
        ("a", "z", None),
        ("a", None, 2),
        ("a", "b", 2),
        ("a", "c", 1),
        (None, "x", None),
    ]
    result_df = get_last_row_per_group(
        create_df(spark, rows, "g string, name string, version int"), ["g"], ["version"]
    )
    assert_same_rows(result_df, [("a", 2, "b"), (None, None, "x")])


def test_preceding_sum_distributes_skewed_group_across_partitions(
    spark, all_partitions
):
    df = spark.range(4000).withColumn("feed", (F.col("id") >= 3990).cast("int"))
    result_df = with_preceding_sum(df, ["feed"], ["id"], F.lit(2), "before")
    assert_same_rows(result_df, [(n, n // 3990, 2 * (n % 3990)) for n in range(4000)])
    assert (
        result_df.where("feed = 0")
        .select(F.spark_partition_id(), "before")
        .toPandas()
        .iloc[:, 0]
        .nunique()
        > 3
    )
