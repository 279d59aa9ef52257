"""Combining and comparing whole tables by column name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError, SchemaError
from feedwharf.functions.quoting import identifiers


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Stack one or more tables that have the same column names, in any order. Halving keeps the plan shallow."""
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    return union_all(tables[:middle]).unionByName(union_all(tables[middle:]))


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, where an empty table may have any columns, or none.

    Columns come in the order of the first table that has rows. If none has, the first table is returned. A table is
    probed for rows only if the answer matters, that is, when the tables do not all look alike.
    """
    if not tables:
        raise ConfigurationError("There is no table to combine")
    if all(table.dtypes == tables[0].dtypes for table in tables):
        return union_all(tables)
    start = next(
        (index for index, table in enumerate(tables) if not table.isEmpty()), None
    )
    if start is None:
        return tables[0]
    kept = [tables[start]]
    for table in tables[start + 1 :]:
        if sorted(table.dtypes) == sorted(kept[0].dtypes) or not table.isEmpty():
            _require_same_names(kept[0], table)
            kept.append(table)
    return union_all(kept)


def table_differences(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """The rows that two tables hold a different number of times, with ``expected_count`` and ``actual_count``.

    Row and column order are ignored and null equals null. Both sides meet in one aggregation, so copies of a row are
    counted before the only shuffle.
    """
    _require_same_names(expected, actual)
    both = expected.withColumn("_expected", F.lit(True)).unionByName(
        actual.withColumn("_expected", F.lit(False))
    )
    is_expected = F.col("_expected")
    return (
        both.groupBy(*identifiers(expected.columns))
        .agg(
            F.count_if(is_expected).alias("expected_count"),
            F.count_if(~is_expected).alias("actual_count"),
        )
        .filter(F.col("expected_count") != F.col("actual_count"))
    )


def _require_same_names(left: DataFrame, right: DataFrame) -> None:
    if sorted(left.columns) != sorted(right.columns):
        raise SchemaError(
            f"The tables differ in the columns {sorted(set(left.columns) ^ set(right.columns))}"
        )
