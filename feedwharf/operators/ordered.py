"""Order-dependent operations that scale to groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the data, process each
partition locally, and carry one summary row across each partition boundary, so a large group is spread over many tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwharf.functions.columns import typed_lit
from feedwharf.functions.quoting import quote_identifiers
from feedwharf.scratch import materialize


def get_last_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order_by``, breaking ties by the other columns from left to right.

    Nulls sort first. Map-side aggregation reduces each partition to one row per group before the shuffle.
    """
    other_cols = [
        name for name in df.columns if name not in group_by and name not in order_by
    ]
    last_row = F.max(F.struct(*quote_identifiers([*order_by, *other_cols]))).alias(
        "_best"
    )
    return (
        df.groupBy(*quote_identifiers(group_by))
        .agg(last_row)
        .select(*quote_identifiers(group_by), "_best.*")
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global zero-based row index, ordered by ``order_by``."""
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # Ids are consecutive within a partition, so one offset per partition converts them to global indices.
    offsets, rows_before = {}, 0
    for partition_id, first_id, size in sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets[partition_id] = rows_before - first_id
        rows_before += size
    offsets_array = typed_lit(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ],
        "array<bigint>",
    )
    return partitioned.withColumn(
        output_col, F.col("_id") + F.get(offsets_array, "_range")
    ).drop("_range", "_id")


def with_preceding_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows in each group, or null if there are none.

    Group columns must not be null. Rows that tie on ``order_by`` are ordered non-deterministically.
    Range partitioning samples ``df``, so materialize it first if it is expensive to compute.
    """
    return _with_preceding_aggregate(
        df, group_by, order_by, value, output_col, F.max, F.greatest
    )


def with_preceding_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Like ``with_preceding_max``, but add the sum of the preceding values, or 0 if there are none."""

    def null_safe_sum(*columns: str) -> Column:
        return sum(map(F.zeroifnull, columns))

    return _with_preceding_aggregate(
        df, group_by, order_by, value, output_col, F.sum, null_safe_sum
    )


def with_previous_row(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the prior row's ``order_by`` and ``columns``. ``order_by`` must have no ties."""
    return with_preceding_max(
        df, group_by, order_by, F.struct(*order_by, *columns), "previous"
    )


def _with_preceding_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    aggregate: Callable[..., Column],
    combine: Callable[..., Column],
) -> DataFrame:
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    local_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # Safe to broadcast: only one group can span each partition boundary, so there are fewer rows than partitions.
    prefix_aggregates = (
        partitioned.groupBy(*group_by, "_range")
        .agg(aggregate(value).alias("_summary"))
        .select(
            *group_by,
            "_range",
            aggregate("_summary").over(prefix_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        partitioned.withColumn("_local", aggregate(value).over(local_window))
        .join(F.broadcast(prefix_aggregates), [*group_by, "_range"], "left")
        .select(
            *quote_identifiers(df.columns),
            combine("_local", "_carried").alias(output_col)
        )
    )
